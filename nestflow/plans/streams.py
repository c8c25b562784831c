"""Streaming jobs and reports over the topic of raw team messages.

The stored topic table is read as a file stream. ``team_stats_stream_job``
is the job itself; the stream reports consume its outcome folder with one
stateful aggregation each and return their final state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.times import utc_day
from nestflow.operators import teams as tm
from nestflow.session import path_exists, scratch_path
from nestflow.sources.tables import read_table
from nestflow.streaming import serving
from nestflow.streaming import topic as st

TEAM_COLUMNS_DDL = (
    "teamName STRING, pipelineStep STRING, exceptionType STRING, teamScore INT, teamTotalGoals BIGINT, "
    "teamSlogan STRING, top_first_name STRING, top_last_name STRING, top_goals INT, top_games INT, "
    "best_first_name STRING, best_last_name STRING, best_assists INT, best_games INT")
TOPIC_OUTCOME_DDL = ("topic STRING, partition_no INT, msg_offset BIGINT, " + TEAM_COLUMNS_DDL
                     + ", msg_key STRING, produced_at TIMESTAMP, appended_at TIMESTAMP")
TEAM_COLUMNS = [c.split()[0] for c in TEAM_COLUMNS_DDL.split(", ")]


# Output folder of the topic job per (application, data folder), reused by later calls.
_TOPIC_OUTPUTS: dict[tuple[str, str], str] = {}


def run_topic_stream(spark: SparkSession, folder: str, state: str | None = None) -> str:
    """Bring the topic job up to date with everything available; return its output folder.

    ``state`` names a shared folder that keeps the job's output and progress, also for later applications.

    Without it, the job keeps within one Spark application one output folder and
    checkpoint per data folder: a later call resumes from the checkpoint and
    processes only messages it has not committed, so the reports below share
    one run of the job instead of each repeating it.
    """
    key = (spark.sparkContext.applicationId, folder)
    out = f"{state}/topic" if state else _TOPIC_OUTPUTS.get(key) or scratch_path(spark, "topic-job")
    if not path_exists(spark, f"{out}/outcomes"):
        # An empty topic has no batch; its readers still need the folder and its columns.
        spark.createDataFrame([], TOPIC_OUTCOME_DDL).write.parquet(f"{out}/outcomes/batch_id=-1")
    messages = st.read_stored_stream(spark, folder, "topic_messages", st.TOPIC_SCHEMA)
    slogans = tm.slogan_table(read_table(spark, folder, "team_slogans"))
    st.run_topic_job(messages, slogans, out, f"{out}/_checkpoint")
    if not state:
        _TOPIC_OUTPUTS[key] = out
    return out


def read_outcomes(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(f"{TOPIC_OUTCOME_DDL}, batch_id BIGINT").parquet(f"{out}/outcomes")


def team_stats_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages become stats rows and dead letters, each message once."""
    out = run_topic_stream(spark, folder)
    return read_outcomes(spark, out).select(*st.MESSAGE_KEYS, *TEAM_COLUMNS)


def _report(spark: SparkSession, aggregated: DataFrame, keys: list[str], schema: str, state: str | None = None) -> DataFrame:
    out = f"{state}/report" if state else scratch_path(spark, "stream-report")
    st.run_update_aggregation(aggregated, f"{out}/state", f"{out}/_checkpoint")
    return st.final_state(spark, f"{out}/state", keys, schema)


def _outcome_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    return st.stream_outcomes(spark, run_topic_stream(spark, folder, state), TOPIC_OUTCOME_DDL)


def stream_dedupe_redeliveries(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Each topic offset once, with how many times it was delivered.

    A later call with the same ``state`` folder goes on from where the last one stopped.
    """
    messages = st.read_stored_stream(spark, folder, "topic_messages", st.TOPIC_SCHEMA)
    counted = (messages
               .groupBy(*st.MESSAGE_KEYS, "appended_at")
               .agg(F.max("msg_key").alias("msg_key"), F.max("value").alias("value"),
                    F.max("produced_at").alias("produced_at"), F.count(F.lit(1)).alias("deliveries")))
    schema = ("topic STRING, partition_no INT, msg_offset BIGINT, appended_at TIMESTAMP, msg_key STRING, "
              "value STRING, produced_at TIMESTAMP, deliveries BIGINT")
    found = _report(spark, counted, [*st.MESSAGE_KEYS, "appended_at"], schema, state)
    return found.select(*st.MESSAGE_KEYS, "msg_key", "value", "produced_at", "appended_at", "deliveries")


def _good(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("pipelineStep").isNull())


def stream_hourly_team_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Good messages and goals per team and producer hour, late messages included.

    A message without a producer time belongs to no hour and is left out.
    """
    hourly = (_good(_outcome_stream(spark, folder))
              .groupBy("teamName", F.window("produced_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("messages"), F.sum("teamTotalGoals").alias("goals"))
              .select("teamName", F.col("w.start").alias("window_start"), "messages",
                      F.col("goals").cast("bigint").alias("goals")))
    return _report(spark, hourly, ["teamName", "window_start"],
                   "teamName STRING, window_start TIMESTAMP, messages BIGINT, goals BIGINT")


def watermarked_hourly_goals(outcomes: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Hourly goals per team of a stream of outcomes, closed by a watermark on producer time.

    Every message within ``delay`` of the latest producer time seen is
    counted. In append mode each window is emitted once, after the watermark
    passes its end, and its state is then dropped, so state stays bounded.
    A message later than the delay is counted only if its window's state is
    still open; otherwise it may be dropped or emitted alone (Structured
    Streaming guarantees the delay in one direction only).
    """
    return (_good(outcomes).withWatermark("produced_at", delay)
            .groupBy("teamName", F.window("produced_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("teamTotalGoals").alias("goals"))
            .select("teamName", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "messages",
                    F.col("goals").cast("bigint").alias("goals")))


def stream_watermarked_goal_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly goals per team, emitted once a window closes under a two-hour watermark."""
    windows = watermarked_hourly_goals(_outcome_stream(spark, folder))
    out = scratch_path(spark, "stream-windows")
    st.run_update_aggregation(windows, f"{out}/state", f"{out}/_checkpoint", output_mode="append")
    schema = "teamName STRING, window_start TIMESTAMP, window_end TIMESTAMP, messages BIGINT, goals BIGINT"
    return spark.read.schema(f"{schema}, batch_id BIGINT").parquet(f"{out}/state").drop("batch_id")


def stream_late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Producer-to-broker lag per partition and broker day; late means over one hour."""
    lag = F.unix_micros("appended_at") - F.unix_micros("produced_at")
    report = (_outcome_stream(spark, folder)
              .groupBy("partition_no", utc_day("appended_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("messages"),
                   F.count(F.when(lag > 3_600_000_000, 1)).alias("late"),
                   F.max(F.floor(lag / 1_000_000)).cast("bigint").alias("max_lag_seconds")))
    return _report(spark, report, ["partition_no", "day"],
                   "partition_no INT, day DATE, messages BIGINT, late BIGINT, max_lag_seconds BIGINT")


def stream_running_team_totals(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Per-team running totals of good reports and goals: the final state.

    A later call with the same ``state`` folder goes on from where the last one stopped.
    """
    totals = (_good(_outcome_stream(spark, folder, state)).groupBy("teamName")
              .agg(F.count(F.lit(1)).alias("reports"), F.sum("teamTotalGoals").cast("bigint").alias("goals"),
                   F.max("produced_at").alias("last_produced")))
    return _report(spark, totals, ["teamName"],
                   "teamName STRING, reports BIGINT, goals BIGINT, last_produced TIMESTAMP", state)


def stream_failure_counts_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters per broker day and failing step."""
    counts = (_outcome_stream(spark, folder).filter(F.col("pipelineStep").isNotNull())
              .groupBy(utc_day("appended_at").alias("day"), "pipelineStep")
              .agg(F.count(F.lit(1)).alias("failures")))
    return _report(spark, counts, ["day", "pipelineStep"], "day DATE, pipelineStep STRING, failures BIGINT")


def live_sessions(outcomes: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Sessions of each team's good reports in a stream of outcomes, split at longer gaps than ``gap``.

    Spark keeps the sessions in state, not their messages, and merges two when a late message
    joins them. Reports without a producer time cannot be placed in time and are left out.
    """
    # A session window ends before its gap is over, a session only after it.
    window = F.session_window("produced_at", f"{gap} 1 microsecond")
    return (_good(outcomes).filter(F.col("produced_at").isNotNull()).groupBy("teamName", window.alias("w"))
            .agg(F.max("produced_at").alias("session_end"), F.count(F.lit(1)).alias("messages"),
                 F.sum("teamTotalGoals").cast("bigint").alias("goals"))
            .select("teamName", F.col("w.start").alias("session_start"), "session_end", "messages", "goals"))


def run_sessions(spark: SparkSession, outcomes: DataFrame, out: str) -> DataFrame:
    """Bring the sessions kept under ``out`` up to date with a stream of outcomes and return them all.

    A merged session replaces others, so every batch writes the whole state; the last one holds.
    """
    st.run_update_aggregation(live_sessions(outcomes), f"{out}/state", f"{out}/_checkpoint", output_mode="complete")
    schema = "teamName STRING, session_start TIMESTAMP, session_end TIMESTAMP, messages BIGINT, goals BIGINT, batch_id BIGINT"
    if not path_exists(spark, f"{out}/state"):
        return spark.createDataFrame([], schema).drop("batch_id")
    batches = spark.read.schema(schema).parquet(f"{out}/state")
    last = batches.agg(F.max("batch_id")).first()[0]
    return batches.filter(F.col("batch_id") == F.lit(last)).drop("batch_id")


def stream_team_sessions(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Live sessions of each team's good reports by producer time, split at gaps over 30 minutes.

    A later call with the same ``state`` folder goes on from where the last one stopped.
    """
    out = f"{state}/sessions" if state else scratch_path(spark, "sessions")
    return run_sessions(spark, _outcome_stream(spark, folder, state), out)


SERVING_DDL = ("teamName STRING, teamScore INT, teamTotalGoals BIGINT, teamSlogan STRING, top_first_name STRING, "
               "top_last_name STRING, top_goals INT, top_games INT, best_first_name STRING, best_last_name STRING, "
               "best_assists INT, best_games INT, produced_at TIMESTAMP, topic STRING, partition_no INT, msg_offset BIGINT")


def stream_current_team_stats(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The newest good report of every team, kept up to date from the topic.

    A later call with the same ``state`` folder goes on from the table stored there.
    """
    out = f"{state}/current" if state else scratch_path(spark, "current")
    serving.run_latest_per_key(_good(_outcome_stream(spark, folder, state)), ["teamName"],
                               ["produced_at", "appended_at", "partition_no", "msg_offset", "topic"], out)
    return serving.read_current(spark, out, SERVING_DDL)


def topic_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, missing offsets and redeliveries."""
    return (read_table(spark, folder, "topic_messages").groupBy("topic", "partition_no")
            .agg(F.min("msg_offset").alias("min_offset"), F.max("msg_offset").alias("max_offset"),
                 F.count_distinct("msg_offset").alias("distinct_offsets"), F.count(F.lit(1)).alias("_rows"))
            .select("topic", "partition_no", "min_offset", "max_offset", "distinct_offsets",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing"),
                    (F.col("_rows") - F.col("distinct_offsets")).alias("redelivered")))


TOPIC_OFFSET_GAPS_SQL = """
SELECT topic, partition_no, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       count(DISTINCT msg_offset) AS distinct_offsets,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing,
       count(*) - count(DISTINCT msg_offset) AS redelivered
FROM topic_messages GROUP BY topic, partition_no
"""
