"""Structured Streaming jobs over raw team messages and arriving feed files.

The topic job parses and transforms each message as it streams in (the
slogan lookup is a broadcast stream-static join) and then drops redeliveries
by (topic, partition, offset), shuffling slim result rows instead of message
texts; processed offsets are kept as intervals. Each micro-batch is written in
``foreachBatch`` to folders named after the batch id, overwritten if the
batch is replayed after a failure, so a restart neither loses nor repeats a
message.

Reports that keep state (running totals, hourly goals, lateness) stream over
the job's outcome folder with one stateful aggregation each, emitted in
update mode; ``final_state`` reads their latest value per key.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.operators import teams as tm
from nestflow.operators.failures import RunLabels, failure_rows
from nestflow.operators.routing import split
from nestflow.session import path_exists
from nestflow.sinks.tables import append_by_name, append_missing, require_tables
from nestflow.streaming import delivered

TOPIC_SCHEMA = ("topic STRING, partition_no INT, msg_offset BIGINT, msg_key STRING, value STRING, "
                "produced_at TIMESTAMP, appended_at TIMESTAMP")
FEED_SCHEMA = ("line_id BIGINT, file_path STRING, line_no INT, line STRING, received_at TIMESTAMP")
MESSAGE_KEYS = ["topic", "partition_no", "msg_offset"]


def read_stored_stream(spark: SparkSession, folder: str, name: str, schema: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored Parquet table ``<folder>/<name>.parquet`` read as a file stream.

    The table may be a folder of part files (new files are picked up as they
    arrive) or a single file, which is then streamed from its parent folder.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    files = spark.read.parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic as a stream in the topic-message layout.

    Needs the Spark Kafka connector on the classpath. Kafka's partition,
    offset, key and value become ``partition_no``, ``msg_offset``, ``msg_key``
    and ``value``; its record timestamp is the broker time ``appended_at``.
    Producers that send their own clock put it in a ``produced_at`` header; without a readable one
    the producer time is null.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets)
           .option("includeHeaders", "true").load())
    return kafka_records_as_messages(raw)


def kafka_records_as_messages(raw: DataFrame) -> DataFrame:
    """Kafka source rows (key, value, topic, partition, offset, timestamp, headers) as topic messages."""
    produced = F.filter(F.col("headers"), lambda h: h["key"] == "produced_at")
    return raw.select(
        F.col("topic"), F.col("partition").alias("partition_no"), F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"),
        F.get(produced, 0)["value"].cast("string").try_cast("timestamp").alias("produced_at"),
        F.col("timestamp").alias("appended_at"))


def read_landing_stream(spark: SparkSession, landing: str, schema: str,
                        max_files_per_trigger: int = 1) -> DataFrame:
    """Files arriving in a landing folder, oldest first, a bounded number per batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false").parquet(landing))


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def outcome_columns(keys: list[str], extra: list[str]) -> list:
    cols = tm.flat_stats(keys, keep_score_on_failure=False)
    return [*cols, *[F.col(c) for c in extra]]


def write_batch_outputs(tagged: DataFrame, out: str, batch_id: int, keys: list[str],
                        extra: list[str], labels: RunLabels) -> None:
    """Outcomes, stats rows and dead letters of one micro-batch, replacing a replay.

    The batch is computed once and cached for the three writes; a batch with
    no rows (one that only moves the watermark) writes nothing.
    """
    tagged = tm.outputs_only(tagged, keys + extra).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if tagged.isEmpty():
            return
        tagged.select(*outcome_columns(keys, extra)).write.mode("overwrite") \
            .parquet(_batch_dir(f"{out}/outcomes", batch_id))
        result = split(tagged)
        result.output.select(*tm.stats_table_row(F.col(tm.STATS), F.lit(labels.run_time))) \
            .write.mode("overwrite").parquet(_batch_dir(f"{out}/stats", batch_id))
        failure_rows(result.failures, labels).write.mode("overwrite") \
            .parquet(_batch_dir(f"{out}/failures", batch_id))
    finally:
        tagged.unpersist()


def publish_batch(spark: SparkSession, out: str, batch_id: int, tables: dict[str, str | None], repeated: bool) -> None:
    """Append a written batch to its tables.

    All rows of a batch carry its own time of processing. When the batch is ``repeated``, that time
    finds the rows that an interrupted append already left in the table, and only the rest is added.
    """
    for kind, stamp in (("stats", "ingestionDate"), ("failures", "dwhCreationDate")):
        folder = _batch_dir(f"{out}/{kind}", batch_id)
        if tables[kind] and path_exists(spark, folder):
            rows = spark.read.parquet(folder)
            if repeated:
                append_missing(spark, tables[kind], rows, stamp)
            else:
                append_by_name(spark, tables[kind], rows)


def run_topic_job(messages: DataFrame, slogan_map: DataFrame, out: str, checkpoint: str, *,
                  labels: RunLabels | None = None, available_now: bool = True,
                  stats_table: str | None = None, failure_table: str | None = None):
    """Stats rows and dead letters from a stream of topic messages.

    ``stats_table`` and ``failure_table`` name existing tables to append them to; nothing starts
    if one is missing. Each batch is first written to its own folders, then appended, so that a
    batch repeated after a crash adds exactly the rows that are missing (see ``publish_batch``).

    With ``available_now`` the call processes everything available and returns;
    otherwise it returns the running query.
    """
    from nestflow.plans.jobs import line_outcomes

    extra = ["msg_key", "produced_at", "appended_at"]
    results = tm.outputs_only(line_outcomes(messages, "value", slogan_map), MESSAGE_KEYS + extra)

    tables = {"stats": stats_table, "failures": failure_table}
    require_tables(messages.sparkSession, *filter(None, tables.values()))

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        outcomes = _batch_dir(f"{out}/outcomes", batch_id)
        repeated = path_exists(session, outcomes)
        seen = delivered.read_seen(session, f"{out}/_delivered", batch_id)
        # The failures are written last, so their mark shows that the whole batch is there.
        if not path_exists(session, _batch_dir(f"{out}/failures", batch_id) + "/_SUCCESS"):
            stamped = replace(labels, run_time=RunLabels().run_time) if labels and any(tables.values()) else labels or RunLabels()
            write_batch_outputs(delivered.unseen(batch, seen), out, batch_id, MESSAGE_KEYS, extra, stamped)
        if path_exists(session, outcomes):
            seen = delivered.with_offsets(seen, session.read.parquet(outcomes))
        delivered.write_seen(seen, f"{out}/_delivered", batch_id)
        publish_batch(session, out, batch_id, tables, repeated)

    return _start(results.writeStream.foreachBatch(handle), checkpoint, available_now)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let a few tasks list many files each, where Spark would start a task for every file.

    A file stream looks up the files of every batch one by one, which takes far less time than a task.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_feed_file_stream(lines: DataFrame, slogan_map: DataFrame, out: str, checkpoint: str, *,
                         labels: RunLabels | None = None, available_now: bool = True):
    """Stats rows and dead letters from feed files as they arrive, one file batch at a time.

    Every line is handled once: the checkpoint records which files were
    committed, and a replayed batch overwrites its own outputs.
    """
    from nestflow.plans.jobs import line_outcomes

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = line_outcomes(batch, "line", slogan_map)
        write_batch_outputs(tagged, out, batch_id, ["line_id", "file_path"], ["received_at"], labels or RunLabels())

    with few_listing_tasks(lines.sparkSession):
        return _start(lines.writeStream.foreachBatch(handle), checkpoint, available_now)


def _start(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def run_update_aggregation(aggregated: DataFrame, out: str, checkpoint: str, *,
                           output_mode: str = "update", available_now: bool = True):
    """Write each micro-batch's changed groups of a streaming aggregation to its own folder."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(out, batch_id))

    writer = aggregated.writeStream.outputMode(output_mode).foreachBatch(handle)
    return _start(writer, checkpoint, available_now)


def final_state(spark: SparkSession, out: str, keys: list[str], schema: str) -> DataFrame:
    """The latest emitted value of every group, read back from the update folders."""
    batches = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(out)
    values = [c for c in batches.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_v")
    return batches.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def stream_outcomes(spark: SparkSession, out: str, schema: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic job's outcome folder read as a stream (for downstream stateful reports)."""
    reader = spark.readStream.schema(f"{schema}, batch_id BIGINT")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{out}/outcomes")

