"""Table sinks, the error log, guarded Python maps and dead-letter replay."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from nestflow.operators import pymaps, teams as tm
from nestflow.operators.failures import RunLabels
from nestflow.operators.replay import parse_raw_team_text, parse_team_stats_text
from nestflow.plans import jobs, records, usermaps
from nestflow.session import scratch_path
from nestflow.sinks import logs, tables
from nestflow.sources.literal import records_from_literals
from nestflow.sources.tables import read_table


def fresh_stats_table(spark):
    name = f"stats_{uuid.uuid4().hex[:8]}"
    tables.create_stats_table(spark, name, scratch_path(spark, name))
    return name


def test_missing_table_raises_and_is_not_created(spark, sf0001):
    with pytest.raises(tables.MissingTableError):
        tables.append_by_name(spark, "no_such_table", read_table(spark, sf0001, "stat_history"))
    assert not spark.catalog.tableExists("no_such_table")


def test_batch_job_checks_both_tables_before_writing(spark, sf0001):
    name = fresh_stats_table(spark)
    lines = read_table(spark, sf0001, "team_feed").select("line_id", "line")
    with pytest.raises(tables.MissingTableError):
        jobs.run_batch_job(spark, lines, read_table(spark, sf0001, "team_slogans"), stats_table=name,
                           failure_table="no_failures_here", log_dir=scratch_path(spark, "log"))
    assert spark.table(name).count() == 0


def test_append_twice_doubles_and_nested_fields_land_by_name(spark, sf0001):
    name = fresh_stats_table(spark)
    good = records.good_team_stats(spark, sf0001)
    stats = tm.stats_table_row(F.struct(
        F.col("teamName"), F.col("teamScore"), F.col("teamTotalGoals"), F.col("teamSlogan"),
        # Fields given in another order: they must still land by name.
        F.struct(F.col("top_games").alias("games"), F.col("top_goals").alias("goals"),
                 F.col("top_last_name").alias("lastName"), F.col("top_first_name").alias("firstName"))
        .alias("topScorerStats"),
        F.struct(F.col("best_first_name").alias("firstName"), F.col("best_last_name").alias("lastName"),
                 F.col("best_assists").alias("goalAssists"), F.col("best_games").alias("games"))
        .alias("bestPasserStats")), F.lit(dt.datetime(2027, 7, 1, 6, 0)))
    rows = good.select(*stats)
    tables.append_by_name(spark, name, rows)
    tables.append_by_name(spark, name, rows)
    table = spark.table(name)
    assert table.count() == 2 * good.count()
    first = good.orderBy("record_id").first()
    hit = table.filter((F.col("teamName") == first.teamName) & (F.col("teamTotalGoals") == first.teamTotalGoals)
                       & (F.col("topScorerStats.firstName") == first.top_first_name)).first()
    assert hit.topScorerStats.lastName == first.top_last_name
    assert hit.topScorerStats.goals == first.top_goals and hit.topScorerStats.games == first.top_games


def test_overwrite_day_is_idempotent_and_keeps_other_days(spark, sf0001):
    name = fresh_stats_table(spark)
    old = read_table(spark, sf0001, "stat_history").withColumn("ingestionDay", F.to_date("ingestionDate"))
    tables.append_by_name(spark, name, old)
    day = old.agg(F.max("ingestionDay")).first()[0]
    labels = RunLabels(run_time=dt.datetime.combine(day, dt.time(12), tzinfo=dt.timezone.utc))
    from nestflow.operators.routing import split
    good = split(tm.team_stats(read_table(spark, sf0001, "team_records"),
                               tm.slogan_table(read_table(spark, sf0001, "team_slogans")))).output
    rows = jobs.stats_rows(good, labels)
    tables.overwrite_day(spark, name, rows, day)
    once = spark.table(name).count()
    tables.overwrite_day(spark, name, rows, day)
    assert spark.table(name).count() == once
    assert once == old.filter(F.col("ingestionDay").isNull() | (F.col("ingestionDay") != day)).count() \
        + good.count()


def test_error_log_round_trip_keeps_multiline_messages(spark, sf0001):
    log_dir = scratch_path(spark, "log")
    audit = jobs.format_failure_rows(spark, sf0001)
    logs.write_error_log(audit, log_dir)
    back = logs.read_error_log(spark, log_dir)
    assert back.count() == audit.count()
    msg = back.first().message
    assert msg.startswith("InputElement : ") and "\nStackTrace : " in msg


def test_guarded_map_turns_exceptions_into_failures(spark):
    raw = records_from_literals(spark, [("A", 1, [("x", "y", 2, 0, 0), ("z", "w", 2, 0, 0)]),
                                        ("B", 1, []), ("C", 1, None), ("D", 1, [("x", "y", 0, 0, 0)])])
    rows = {r.record_id: r for r in
            pymaps.map_guarded(raw, usermaps.top_scorer_share, "double", "Share").collect()}
    assert rows[1].result == 0.5 and rows[1].failure is None
    assert rows[2].failure.exceptionType == "ValueError"
    assert rows[3].failure.exceptionType == "TypeError"
    assert rows[4].failure.exceptionType == "ZeroDivisionError"
    assert rows[4].failure.pipelineStep == "Share"


def test_guarded_map_passes_large_integers_beside_nulls(spark):
    big = 2**53 + 1
    rows = spark.createDataFrame([(1, big), (2, None)], "id long, value long").coalesce(1)
    got = {r.id: r for r in pymaps.map_guarded(rows, lambda row: row["value"], "long", "Same").collect()}
    assert (got[1].value, got[1].result) == (big, big)
    assert got[2].value is None and got[2].result is None and got[2].failure is None


def test_guarded_map_fails_only_rows_with_results_of_a_wrong_type(spark):
    rows = spark.createDataFrame([(1,), (2,), (3,)], "id long").coalesce(1)
    results = {1: 7, 2: "seven", 3: [7]}
    got = {r.id: r for r in pymaps.map_guarded(rows, lambda row: results[row["id"]], "long", "Typed").collect()}
    assert got[1].result == 7 and got[1].failure is None
    assert all(got[k].result is None and got[k].failure.pipelineStep == "Typed" for k in (2, 3))


def test_hooks_run_per_worker_partition_and_batch(spark):
    setups = spark.sparkContext.accumulator(0)
    partitions = spark.sparkContext.accumulator(0)
    batches = spark.sparkContext.accumulator(0)

    def on_setup():
        setups.add(1)

    def on_partition():
        partitions.add(1)

    def on_batch(batch):
        batches.add(1)

    raw = records_from_literals(spark, [("A", 1, [("x", "y", 1, 0, 0)])] * 10).repartition(3)
    out = pymaps.map_guarded(raw, usermaps.top_scorer_share, "double", "Share",
                             on_setup=on_setup, on_partition=on_partition, on_batch=on_batch)
    assert out.count() == 10
    assert 1 <= setups.value <= 3 and partitions.value == 3 and batches.value >= 1


def test_side_value_is_visible_to_every_row(spark, sf001):
    got = usermaps.map_with_side_value(spark, sf001)
    want = records.attach_team_slogan(spark, sf001)
    ok = got.filter(F.col("pipelineStep").isNull()).select("record_id", F.col("result").alias("teamSlogan"))
    assert ok.exceptAll(want.filter("has_slogan").select("record_id", "teamSlogan")).count() == 0
    assert ok.count() == want.filter("has_slogan").count()


def test_rendered_inputs_read_back(spark, odd):
    raw = read_table(spark, odd, "team_records")
    rendered = records.render_input_element(spark, odd)
    back = rendered.select("record_id", parse_raw_team_text(F.col("text")).alias("r"))
    joined = back.join(raw, "record_id")
    mism = joined.filter(~(F.col("r.teamName").eqNullSafe(F.col("teamName"))
                           & F.col("r.teamScore").eqNullSafe(F.coalesce(F.col("teamScore"), F.lit(0))))
                         & (F.col("teamName") != "null"))
    assert back.filter(F.col("r").isNull()).count() == 0
    assert mism.count() == 0
    stats = records.render_stats_element(spark, odd)
    parsed = stats.select(parse_team_stats_text(F.col("text")).alias("s"))
    assert parsed.filter(F.col("s").isNull()).count() == 0


def test_replay_covers_every_dead_letter(spark, sf001):
    from nestflow.plans import deadletters
    assert deadletters.replay_dead_letters(spark, sf001).count() == \
        read_table(spark, sf001, "failure_log").count()


def test_failure_sample_is_distinct_reproducible_and_complete(spark, odd):
    from nestflow.plans import deadletters
    rows = deadletters.sample_failures_per_step(spark, odd).collect()
    again = deadletters.sample_failures_per_step(spark, odd).collect()
    src = read_table(spark, odd, "failure_log").filter("pipelineStep is not null").distinct()
    sizes = {r.pipelineStep: r["count"] for r in src.groupBy("pipelineStep").count().collect()}
    got = {}
    for r in rows:
        got[r.pipelineStep] = got.get(r.pipelineStep, 0) + 1
    assert got == {step: min(50, n) for step, n in sizes.items()}
    assert len(set(rows)) == len(rows)
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert spark.createDataFrame(rows, src.schema).exceptAll(src).count() == 0


def test_replay_reruns_each_form_through_the_right_steps(spark, sf001):
    from nestflow.plans import deadletters
    rows = deadletters.replay_dead_letters(spark, sf001).collect()
    for r in rows:
        if r.failed_step == "Validate fields":
            assert r.pipelineStep == "Validate fields"
        elif r.failed_step == "Compute team stats":
            # Stored letters may predate the name rule: such a record now stops earlier.
            assert r.pipelineStep in ("Validate fields", "Compute team stats")
        elif r.failed_step == "Add team slogan":
            assert r.pipelineStep in (None, "Add team slogan", "Replay")
            if r.pipelineStep is None:
                assert r.teamSlogan is not None and r.teamTotalGoals is not None


def test_feed_file_health_adds_up(spark, odd):
    from nestflow.plans import jobs as plan_jobs
    from tests.helpers import assert_same
    health = plan_jobs.feed_file_health(spark, odd)
    totals = plan_jobs.run_reconciliation(spark, odd).first()
    sums = health.agg(*[F.sum(c).alias(c) for c in ("lines", "good_rows", "failed_deserialize",
                                                  "failed_validate", "failed_compute", "failed_slogan")]).first()
    assert sums.asDict() == {k: v for k, v in totals.asDict().items() if k != "input_lines"} | {
        "lines": totals.input_lines}
    assert_same(health.select("file_path", "lines", "received_at"), odd, plan_jobs.FEED_FILE_HEALTH_COUNTS_SQL)
    assert health.filter(F.col("days_late") < 0).count() == 0


def test_compacting_a_day_keeps_every_row_in_fewer_files(spark, sf0001):
    import glob

    name = fresh_stats_table(spark)
    from nestflow.functions.times import utc_day
    old = read_table(spark, sf0001, "stat_history").withColumn("ingestionDay", utc_day("ingestionDate"))
    day = old.groupBy("ingestionDay").count().orderBy(F.col("count").desc()).first().ingestionDay
    for _ in range(3):
        tables.append_by_name(spark, name, old.repartition(4))
    before = spark.table(name).collect()
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").first().data_type
    tables.compact_day(spark, name, day, 1)
    after = spark.table(name).collect()
    assert sorted(map(str, before)) == sorted(map(str, after))
    day_files = glob.glob(f"{location.replace('file:', '')}/ingestionDay={day.isoformat()}/*.parquet")
    assert len(day_files) == 1


def test_a_large_day_is_compacted_into_files_of_bounded_size(spark, sf0001):
    import glob
    import os

    name = fresh_stats_table(spark)
    day = dt.date(2027, 3, 1)
    rows = read_table(spark, sf0001, "stat_history").withColumn("ingestionDay", F.lit(day))
    tables.append_by_name(spark, name, rows.repartition(12))
    before = sorted(map(str, spark.table(name).collect()))
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").first().data_type

    def sizes():
        return [os.path.getsize(f) for f in glob.glob(f"{location.replace('file:', '')}/ingestionDay={day}/*.parquet")]

    total = sum(sizes())
    tables.compact_day(spark, name, day, file_bytes=total // 6)
    assert 3 <= len(sizes()) <= 6 and max(sizes()) < total / 2
    tables.compact_day(spark, name, day)
    assert len(sizes()) == 1
    assert sorted(map(str, spark.table(name).collect())) == before
