"""Streaming jobs equal their batch counterparts and survive a restart."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from nestflow.operators import teams as tm
from nestflow.operators.sessions import sessionize
from nestflow.plans import jobs, streams
from nestflow.session import scratch_path
from nestflow.sources.tables import read_table
from nestflow.streaming import topic as st


def batch_topic_outcomes(spark, folder):
    msgs = read_table(spark, folder, "topic_messages").dropDuplicates(st.MESSAGE_KEYS)
    tagged = jobs.line_outcomes(msgs, "value", tm.slogan_table(read_table(spark, folder, "team_slogans")))
    return tagged.select(*tm.flat_stats(st.MESSAGE_KEYS, keep_score_on_failure=False)), msgs


def test_stream_job_equals_batch_and_restart_adds_nothing(spark, odd):
    out = scratch_path(spark, "topic")
    messages = st.read_stored_stream(spark, odd, "topic_messages", st.TOPIC_SCHEMA)
    slogans = tm.slogan_table(read_table(spark, odd, "team_slogans"))
    st.run_topic_job(messages, slogans, out, f"{out}/_ck")
    got = streams.read_outcomes(spark, out).select(*st.MESSAGE_KEYS, *streams.TEAM_COLUMNS)
    want, _ = batch_topic_outcomes(spark, odd)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    before = got.count()
    st.run_topic_job(st.read_stored_stream(spark, odd, "topic_messages", st.TOPIC_SCHEMA),
                     slogans, out, f"{out}/_ck")
    assert streams.read_outcomes(spark, out).count() == before


def test_stream_reports_equal_batch(spark, odd):
    want, msgs = batch_topic_outcomes(spark, odd)
    times = msgs.select(*st.MESSAGE_KEYS, "produced_at", "appended_at")
    good = want.filter(F.col("pipelineStep").isNull()).join(times, st.MESSAGE_KEYS)
    totals = good.groupBy("teamName").agg(F.count(F.lit(1)).alias("reports"),
                                          F.sum("teamTotalGoals").alias("goals"),
                                          F.max("produced_at").alias("last_produced"))
    got = streams.stream_running_team_totals(spark, odd)
    assert got.exceptAll(totals).count() == 0 and totals.exceptAll(got).count() == 0
    # A message without a producer time belongs to no hour.
    hourly = good.filter(F.col("produced_at").isNotNull()).groupBy("teamName", F.date_trunc("hour", "produced_at").alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("messages"), F.sum("teamTotalGoals").alias("goals"))
    got = streams.stream_hourly_team_goals(spark, odd)
    assert got.exceptAll(hourly).count() == 0 and hourly.exceptAll(got).count() == 0


def test_redelivery_counts(spark, odd):
    got = streams.stream_dedupe_redeliveries(spark, odd)
    want = read_table(spark, odd, "topic_messages").groupBy(*st.MESSAGE_KEYS).count()
    pairs = got.select(*st.MESSAGE_KEYS, F.col("deliveries").alias("count"))
    assert pairs.exceptAll(want).count() == 0 and want.exceptAll(pairs).count() == 0


def test_file_stream_resumes_with_only_new_files(spark, sf0001):
    from nestflow.operators.failures import RunLabels
    feed = read_table(spark, sf0001, "team_feed")
    paths = sorted(r.file_path for r in feed.select("file_path").distinct().collect())
    landing, out = scratch_path(spark, "landing"), scratch_path(spark, "feed")
    slogans = tm.slogan_table(read_table(spark, sf0001, "team_slogans"))
    for i, chunk in enumerate([paths[: len(paths) // 2], paths[len(paths) // 2:]]):
        feed.filter(F.col("file_path").isin(chunk)).write.parquet(f"{landing}/arrival-{i}")
        lines = spark.readStream.schema(st.FEED_SCHEMA).option("recursiveFileLookup", "true") \
            .option("maxFilesPerTrigger", 2).parquet(landing)
        st.run_feed_file_stream(lines, slogans, out, f"{out}/_ck", labels=RunLabels())
    got = spark.read.parquet(f"{out}/outcomes").drop("batch_id", "received_at")
    want = jobs.team_stats_batch(feed.select("line_id", "line"), read_table(spark, sf0001, "team_slogans")) \
        .drop("ingestionDate").join(feed.select("line_id", "file_path"), "line_id") \
        .select(*got.columns)
    assert got.count() == feed.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_batch_of_many_files_is_listed_by_few_tasks(spark):
    landing, out = scratch_path(spark, "landing"), scratch_path(spark, "feed-stream")
    # Made-up reports, one in each of 60 files.
    feed = spark.range(60).select(
        F.col("id").alias("line_id"), F.lit("feed/a.ndjson").alias("file_path"), F.lit(1).alias("line_no"),
        F.lit('{"teamName": "A", "teamScore": 1, "scorers": []}').alias("line"), F.timestamp_seconds(F.lit(0)).alias("received_at"))
    feed.repartitionByRange(60, "line_id").write.option("maxRecordsPerFile", 1).parquet(landing)
    slogans = spark.createDataFrame([("A", "Go")], "teamName string, teamSlogan string")
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    query = st.run_feed_file_stream(spark.readStream.schema(st.FEED_SCHEMA).parquet(landing), slogans, out, f"{out}/_ck")
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(i) for job in status.getJobIdsForGroup(str(query.runId)) for i in status.getJobInfo(job).stageIds]
    assert 0 < max(s.numTasks for s in stages if s) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(setting) == before
    assert spark.read.parquet(f"{out}/outcomes").count() == 60


def test_watermark_drops_late_messages_and_emits_closed_windows(spark):
    import datetime as dt
    import glob
    import os
    landing, out = scratch_path(spark, "outcomes"), scratch_path(spark, "windows")
    schema = "teamName string, pipelineStep string, teamTotalGoals bigint, produced_at timestamp"
    utc = dt.timezone.utc
    arrivals = [
        [("A", None, 1, dt.datetime(2026, 9, 1, 10, 5, tzinfo=utc)),
         ("A", None, 2, dt.datetime(2026, 9, 1, 12, 30, tzinfo=utc))],
        # Produced 3.5 hours before the latest time seen: later than the watermark allows.
        [("A", None, 100, dt.datetime(2026, 9, 1, 9, 0, tzinfo=utc)),
         ("A", None, 4, dt.datetime(2026, 9, 1, 15, 10, tzinfo=utc))],
    ]
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/part-{i}")
        for f in glob.glob(f"{landing}/part-{i}/*.parquet"):
            os.utime(f, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(landing)
    st.run_update_aggregation(streams.watermarked_hourly_goals(stream), f"{out}/state", f"{out}/_ck",
                              output_mode="append")
    rows = spark.read.parquet(f"{out}/state").collect()
    got = {(r.window_start.hour, r.messages, r.goals) for r in rows}
    assert (10, 1, 1) in got and (12, 1, 2) in got
    # Each window is written once, and the newest (15:00) is still open: the
    # watermark is 13:10 after the last message.
    assert len(rows) == len({r.window_start for r in rows})
    assert all(r.window_start.hour != 15 for r in rows)


def test_replayed_batch_replaces_its_own_rows(spark, sf0001):
    from nestflow.operators.failures import RunLabels
    msgs = read_table(spark, sf0001, "topic_messages")
    tagged = jobs.line_outcomes(msgs, "value", tm.slogan_table(read_table(spark, sf0001, "team_slogans")))
    out = scratch_path(spark, "replay")
    extra = ["msg_key", "produced_at", "appended_at"]
    for _ in range(2):
        st.write_batch_outputs(tagged, out, 7, st.MESSAGE_KEYS, extra, RunLabels())
    assert spark.read.parquet(f"{out}/outcomes").count() == msgs.count()


def test_kafka_rows_map_to_topic_messages(spark):
    import datetime as dt
    schema = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
              "timestampType int, headers array<struct<key: string, value: binary>>")
    t = dt.datetime(2026, 9, 1, 12, 0, tzinfo=dt.timezone.utc)
    # Made-up Kafka records for the test: one with a producer-time header, one without.
    rows = [(b"A", b'{"teamName": "A"}', "teams", 3, 41, t, 0, [("produced_at", b"2026-09-01 11:00:00")]),
            (None, b"null", "teams", 3, 42, t, 0, [])]
    got = st.kafka_records_as_messages(spark.createDataFrame(rows, schema)).orderBy("msg_offset").collect()
    assert got[0].msg_key == "A" and got[0].value == '{"teamName": "A"}' and got[0].partition_no == 3
    assert got[0].produced_at.hour == 11 and got[1].produced_at is None
    assert [f.name for f in st.kafka_records_as_messages(spark.createDataFrame(rows, schema)).schema] == [
        c.split()[0] for c in st.TOPIC_SCHEMA.split(", ")]


def test_continuous_topic_job_processes_then_stops(spark, sf0001):
    out = scratch_path(spark, "continuous")
    messages = st.read_stored_stream(spark, sf0001, "topic_messages", st.TOPIC_SCHEMA)
    slogans = tm.slogan_table(read_table(spark, sf0001, "team_slogans"))
    query = st.run_topic_job(messages, slogans, out, f"{out}/_ck", available_now=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    distinct = read_table(spark, sf0001, "topic_messages").select(*st.MESSAGE_KEYS).distinct().count()
    assert spark.read.parquet(f"{out}/outcomes").count() == distinct


def test_partitions_that_arrive_late_lose_no_message(spark, tmp_path):
    """The newest partition lands first, the oldest last, with a copy delivered weeks later."""
    start = dt.datetime(2026, 8, 1)
    landing, out = str(tmp_path / "topic"), str(tmp_path / "out")
    slogans = spark.createDataFrame([("A", "Up")], "teamName string, teamSlogan string")
    line = '{"teamName": "A", "teamScore": 1, "scorers": [{"goals": 1}]}'

    def land(partition, days):
        rows = [("t", partition, k, "A", line, start + dt.timedelta(days=days), start + dt.timedelta(days=days)) for k in range(5)]
        spark.createDataFrame(rows, st.TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        st.run_topic_job(st.read_landing_stream(spark, landing, st.TOPIC_SCHEMA), slogans, out, f"{out}/_checkpoint")

    land(2, 60)
    land(1, 30)
    land(0, 0)
    land(1, 50)
    keys = [(r.partition_no, r.msg_offset) for r in spark.read.parquet(f"{out}/outcomes").collect()]
    assert sorted(keys) == [(p, k) for p in range(3) for k in range(5)]


def test_live_sessions_equal_batch_in_any_order_and_across_restarts(spark, tmp_path):
    """Made-up messages land out of order over several runs; some join two sessions that were apart."""
    rng = random.Random(4)
    start = dt.datetime(2026, 8, 1)
    minutes = [0, 30, 61, 90, 200, 231, 232, 215] + [rng.randrange(0, 4000) for _ in range(60)]
    events = [(rng.choice(["A", "A", "B"]), None, k, start + dt.timedelta(minutes=m)) for k, m in enumerate(minutes)]
    events += [("A", "Validate fields", 5, start), ("A", None, 7, None)]
    rng.shuffle(events)
    schema = "teamName string, pipelineStep string, teamTotalGoals bigint, produced_at timestamp"
    landing, out = str(tmp_path / "outcomes"), str(tmp_path / "sessions")
    for k in range(0, len(events), 24):
        spark.createDataFrame(events[k:k + 24], schema).coalesce(2).write.mode("append").parquet(landing)
        got = streams.run_sessions(spark, spark.readStream.schema(schema).parquet(landing), out)
    good = spark.createDataFrame(events, schema).filter("pipelineStep is null and produced_at is not null")
    want = sessionize(good.withColumnRenamed("teamTotalGoals", "goals"), "teamName", "produced_at", 30 * 60, ["goals"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_reports_go_on_from_their_state(spark, sf0001, tmp_path):
    folder, state = str(tmp_path), str(tmp_path / "kept")
    messages = read_table(spark, sf0001, "topic_messages", spread=False)
    read_table(spark, sf0001, "team_slogans").write.parquet(f"{folder}/team_slogans.parquet")
    for part in (0, 1):
        messages.filter(F.col("msg_offset") % 2 == part).write.mode("append").parquet(f"{folder}/topic_messages.parquet")
        got = streams.stream_running_team_totals(spark, folder, state)
    assert sorted(os.listdir(f"{state}/report/_checkpoint/commits"))[-1] != "0"
    want = streams.stream_running_team_totals(spark, sf0001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
