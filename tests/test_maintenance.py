"""Jobs that rewrite days of the stats table, exactly-once appends of the topic, the season load and letter replay."""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import functions as F

from nestflow.functions.times import utc_day
from nestflow.operators import teams as tm
from nestflow.plans import jobs, maintenance, season
from nestflow.session import scratch_path
from nestflow.sinks import tables
from nestflow.sources.tables import read_table
from nestflow.streaming import topic as st
from tests.helpers import assert_same


def stats_table(spark, folder=None):
    name = f"stats_{uuid.uuid4().hex[:8]}"
    tables.create_stats_table(spark, name, scratch_path(spark, name))
    if folder:
        tables.append_by_name(spark, name, read_table(spark, folder, "stat_history").withColumn("ingestionDay", utc_day("ingestionDate")))
    return name


def failure_table(spark):
    name = f"failures_{uuid.uuid4().hex[:8]}"
    tables.create_failure_table(spark, name, scratch_path(spark, name))
    return name


def files_by_day(spark, name):
    rows = spark.table(name).select("ingestionDay", F.col("_metadata.file_path").alias("file")).distinct().collect()
    return {day: {r.file for r in rows if r.ingestionDay == day} for day in {r.ingestionDay for r in rows}}


def same(a, b):
    return a.exceptAll(b.select(*a.columns)).isEmpty() and b.select(*a.columns).exceptAll(a).isEmpty()


def test_refreshed_slogans_match_sql_and_leave_other_days_alone(spark, odd):
    name = stats_table(spark, odd)
    slogans = read_table(spark, odd, "team_slogans")
    before = files_by_day(spark, name)
    days = maintenance.refresh_slogans(spark, name, slogans)
    after = files_by_day(spark, name)
    assert_same(spark.table(name), odd, maintenance.REFRESH_SLOGANS_SQL)
    assert days and all((before[d] == after[d]) == (d not in days) for d in before)
    assert maintenance.refresh_slogans(spark, name, slogans) == []
    assert files_by_day(spark, name) == after


def test_only_the_day_of_a_changed_row_is_rewritten(spark, sf0001):
    name = stats_table(spark, sf0001)
    before = files_by_day(spark, name)
    row = spark.table(name).filter("teamName is not null and ingestionDay is not null").first()
    day = row.ingestionDay
    rows = spark.table(name).withColumn("new", (F.col("ingestionDay") == F.lit(day)) & (F.col("teamName") == row.teamName))
    changed = rows.withColumn("teamScore", F.when(F.col("new"), 77).otherwise(F.col("teamScore")).cast("long"))
    count = spark.table(name).count()
    assert tables.update_days(spark, name, changed, "new") == [day]
    after = files_by_day(spark, name)
    assert {d for d in before if before[d] != after[d]} == {day}
    assert spark.table(name).count() == count and spark.table(name).filter("teamScore = 77").count() > 0


def test_backfill_rebuilds_the_days_of_the_feed(spark, odd):
    name = stats_table(spark, odd)
    feed, slogans = read_table(spark, odd, "team_feed"), read_table(spark, odd, "team_slogans")
    # Made up: a day on which only a broken line arrived, and on which the table has rows.
    day = spark.table(name).join(feed.select(utc_day("received_at").alias("ingestionDay")).distinct(), "ingestionDay", "left_anti") \
        .filter("ingestionDay is not null").first().ingestionDay
    feed = feed.select("line_id", "line", "received_at").unionByName(
        spark.createDataFrame([(-1, "{")], "line_id long, line string").withColumn("received_at", F.lit(day).cast("timestamp")))
    before = files_by_day(spark, name)
    days = maintenance.backfill_days(spark, name, feed, slogans)
    history = read_table(spark, odd, "stat_history").withColumn("ingestionDay", utc_day("ingestionDate"))
    kept = history.filter(F.col("ingestionDay").isNull() | ~F.col("ingestionDay").isin(days))
    good = jobs.line_outcomes(feed, "line", tm.slogan_table(slogans)).filter("failure is null")
    want = kept.unionByName(good.select(*tm.stats_table_row(F.col("stats"), F.col("received_at"))))
    assert same(spark.table(name), want)
    assert day in days and spark.table(name).filter(F.col("ingestionDay") == F.lit(day)).isEmpty()
    after = files_by_day(spark, name)
    assert all(before[d] == after[d] for d in before if d not in days)
    maintenance.backfill_days(spark, name, feed, slogans)
    assert same(spark.table(name), want)
    with pytest.raises(tables.MissingTableError):
        maintenance.backfill_days(spark, "no_such_table", feed, slogans)


@pytest.mark.parametrize("left", [0.0, 0.5, 1.0])
def test_an_interrupted_append_is_completed_once(spark, odd, monkeypatch, left):
    """The first append leaves a part of its rows in the table and fails; the restarted stream adds the rest."""
    names = {"stats_table": stats_table(spark, odd), "failure_table": failure_table(spark)}
    out = scratch_path(spark, "topic")
    slogans = tm.slogan_table(read_table(spark, odd, "team_slogans"))

    def run():
        st.run_topic_job(st.read_stored_stream(spark, odd, "topic_messages", st.TOPIC_SCHEMA), slogans, out, f"{out}/_ck", **names)

    def half(session, table, rows):
        kept = rows.orderBy(*rows.columns[:2]).limit(int(rows.count() * left))
        tables.append_by_name(session, table, kept)
        raise RuntimeError("made up: the append stops here")

    old = spark.table(names["stats_table"]).drop("ingestionDay")
    old = spark.createDataFrame(old.collect(), old.schema)
    with monkeypatch.context() as patch:
        patch.setattr(st, "append_by_name", half)
        with pytest.raises(Exception, match="the append stops here"):
            run()
    run()
    run()
    msgs = read_table(spark, odd, "topic_messages").dropDuplicates(st.MESSAGE_KEYS)
    tagged = jobs.line_outcomes(msgs, "value", slogans)
    good = tagged.filter("failure is null").select(*tm.stats_table_row(F.col("stats"), F.lit(None))).drop("ingestionDate", "ingestionDay")
    table = spark.table(names["stats_table"])
    assert same(table.drop("ingestionDate", "ingestionDay"), old.drop("ingestionDate").unionByName(good))
    assert old.exceptAll(table.drop("ingestionDay")).isEmpty()
    assert table.filter(~F.col("ingestionDay").eqNullSafe(utc_day("ingestionDate"))).isEmpty()
    failures = tagged.filter("failure is not null").select("failure.pipelineStep", "failure.exceptionType", "failure.inputElement")
    assert same(spark.table(names["failure_table"]).select(*failures.columns), failures)


def test_stream_stops_before_writing_without_its_table(spark, odd):
    out, name = scratch_path(spark, "topic"), stats_table(spark)
    messages = st.read_stored_stream(spark, odd, "topic_messages", st.TOPIC_SCHEMA)
    with pytest.raises(tables.MissingTableError):
        st.run_topic_job(messages, tm.slogan_table(read_table(spark, odd, "team_slogans")), out, f"{out}/_ck",
                         stats_table=name, failure_table="no_such_table")
    assert spark.table(name).isEmpty()


def test_replayed_letters_recover_once(spark):
    # Made up: lines as a producer may have wrapped or broken them.
    team = {"teamName": "A", "teamScore": 1, "scorers": [{"scorerFirstName": "x", "goals": 2}]}
    letters = [(1, json.dumps([team, team])), (2, "\t[]\n"), (3, "{"), (4, json.dumps([team, None, [team], {"teamName": "B", "scorers": []}])),
               (5, json.dumps([team]) + " x"), (6, json.dumps([json.dumps(team)])), (7, None), (8, json.dumps([{**team, "teamScore": "x"}]))]
    slogans = spark.createDataFrame([(1, "A", "go")], "slogan_id long, teamName string, teamSlogan string")
    stats, failures = stats_table(spark), failure_table(spark)
    run = season.replay_letters(spark, spark.createDataFrame(letters, "line_id long, line string"), slogans, stats_table=stats, failure_table=failures)
    got = {(r.line_id, r.element_pos): r.pipelineStep for r in run.outcomes.collect()}
    bad = "Deserialize"
    assert got == {(1, 1): None, (1, 2): None, (2, None): bad, (3, None): bad, (4, 1): None, (4, 2): bad, (4, 3): bad,
                   (4, 4): "Compute team stats", (5, None): bad, (6, 1): bad, (7, None): bad, (8, 1): bad}
    assert spark.table(stats).count() == 3 and spark.table(failures).count() == 9
    still = run.open_letters
    assert {r.attempts for r in still.collect()} == {1} and still.count() == 8
    again = season.replay_letters(spark, still, slogans, stats_table=stats, failure_table=failures)
    # The nested array is taken apart now; nothing that was recovered before is loaded again.
    assert [(r.line_id, r.element_pos) for r in again.outcomes.filter("pipelineStep is null").collect()] == [(4, 1)]
    assert {r.attempts for r in again.open_letters.collect()} == {2}
