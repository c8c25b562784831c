"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from nestflow.plans import history, records


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_broadcasts_the_lookup_and_keeps_the_team_side_unshuffled(spark, sf001):
    text = plan(records.team_stats_transform(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    # The only exchanges belong to the slogan side (its per-name reduction and the broadcast).
    scan_side = text.split("BroadcastExchange")[0]
    assert "Exchange hashpartitioning" not in scan_side.split("BroadcastHashJoin")[-1]


def test_day_filter_reaches_the_scan(spark, sf001):
    df = history.rows_of_day(history._history(spark, sf001), dt.date(2026, 11, 8))
    text = plan(df)
    assert "PushedFilters" in text and "ingestionDate" in text.split("PushedFilters")[1][:300]


def test_reports_prune_columns(spark, sf001):
    df = records.records_per_team(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().toString()
    schemas = [part.split("\n")[0] for part in text.split("ReadSchema:")[1:]]
    assert any("teamName" in s for s in schemas)
    assert not any("scorers" in s for s in schemas)


def test_day_reports_use_utc_days_in_any_session_time_zone(spark, sf001):
    from nestflow.plans import deadletters
    from tests.helpers import assert_same
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert_same(history.stats_daily_counts(spark, sf001), sf001, history.STATS_DAILY_COUNTS_SQL)
        assert_same(deadletters.failure_rate_by_day(spark, sf001), sf001, deadletters.FAILURE_RATE_BY_DAY_SQL)
        day = history.latest_load_day(history._history(spark, sf001))
        assert history.stats_for_day(spark, sf001, day).count() == \
            history._history(spark, sf001).filter(history.day_of(F.col("ingestionDate")) == day).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_day_read_prunes_partitions_of_the_stats_table(spark, sf0001):
    import uuid

    from nestflow.functions.times import utc_day
    from nestflow.session import scratch_path
    from nestflow.sinks import tables
    from nestflow.sources.tables import read_table
    name = f"stats_{uuid.uuid4().hex[:8]}"
    tables.create_stats_table(spark, name, scratch_path(spark, name))
    old = read_table(spark, sf0001, "stat_history").withColumn("ingestionDay", utc_day("ingestionDate"))
    tables.append_by_name(spark, name, old)
    day = history.latest_load_day(old)
    df = history.rows_of_day(spark.table(name), day)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingestionDay" in text and "ingestionDay#" in text.split("PartitionFilters")[1][:200]
    assert df.count() == old.filter(F.col("ingestionDay") == day).count()
