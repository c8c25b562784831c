"""The team stats transform on hand-built records: golden cases and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nestflow.operators import teams as tm
from nestflow.operators.routing import split
from nestflow.sources.literal import records_from_literals

PSG = [("Kylian", "Mbappe", 15, 6, 13), ("Da Silva", "Neymar", 11, 7, 12),
       ("Angel", "Di Maria", 7, 8, 13), ("Lionel", "Messi", 12, 8, 13), ("Marco", "Verrati", 3, 10, 13)]
REAL = [("Karim", "Benzema", 14, 7, 13), ("Junior", "Vinicius", 9, 6, 12), ("Luca", "Modric", 5, 9, 11),
        ("Silva", "Rodrygo", 7, 5, 13), ("Marco", "Asensio", 6, 3, 13)]


def slogans(spark, rows=(("PSG", "Paris est magique"), ("Real", "Hala Madrid"))):
    data = [(i + 1, name, slogan) for i, (name, slogan) in enumerate(rows)]
    return spark.createDataFrame(data, "slogan_id bigint, teamName string, teamSlogan string")


def run(spark, teams, slogan_rows=None):
    raw = records_from_literals(spark, teams)
    dim = tm.slogan_table(slogans(spark) if slogan_rows is None else slogans(spark, slogan_rows))
    out = tm.team_stats(raw, dim).select(*tm.flat_stats(["record_id"]))
    return {r.record_id: r for r in out.collect()}


def test_golden_no_error(spark):
    rows = run(spark, [("PSG", 30, PSG), ("Real", 25, REAL)])
    psg, real = rows[1], rows[2]
    assert (psg.teamTotalGoals, psg.teamSlogan, psg.top_first_name, psg.top_last_name, psg.top_goals,
            psg.top_games) == (48, "Paris est magique", "Kylian", "Mbappe", 15, 13)
    assert (psg.best_first_name, psg.best_last_name, psg.best_assists, psg.best_games) == (
        "Marco", "Verrati", 10, 13)
    assert (real.teamTotalGoals, real.teamSlogan, real.top_last_name, real.best_last_name,
            real.best_assists, real.best_games) == (41, "Hala Madrid", "Benzema", "Modric", 9, 11)
    assert psg.pipelineStep is None and real.pipelineStep is None


def test_golden_one_error(spark):
    raw = records_from_literals(spark, [("", 30, PSG), ("Real", 25, REAL)])
    result = split(tm.team_stats(raw, tm.slogan_table(slogans(spark))))
    good = result.output.select("teamName").collect()
    bad = result.failures.collect()
    assert [r.teamName for r in good] == ["Real"]
    assert len(bad) == 1
    assert (bad[0].pipelineStep, bad[0].exceptionType, bad[0].message) == (
        "Validate fields", "TeamStatsRawValidatorException", "Team name cannot be null or empty")
    assert bad[0].inputElement.startswith("TeamStatsRaw(teamName=, teamScore=30, scorers=[TeamScorerRaw(")


@pytest.mark.parametrize("teams,step,exc", [
    ([(None, 1, PSG)], "Validate fields", "TeamStatsRawValidatorException"),
    ([("", 1, [])], "Validate fields", "TeamStatsRawValidatorException"),
    ([(" ", 1, PSG)], "Add team slogan", "IllegalArgumentException"),
    ([("psg", 1, PSG)], "Add team slogan", "IllegalArgumentException"),
    ([("PSG", 1, [])], "Compute team stats", "NoSuchElementException"),
    ([("PSG", 1, None)], "Compute team stats", "NullPointerException"),
    ([("PSG", 1, [None])], "Compute team stats", "NullPointerException"),
    ([("PSG", 1, [PSG[0], None])], "Compute team stats", "NullPointerException"),
])
def test_routing_first_failing_step(spark, teams, step, exc):
    row = run(spark, teams)[1]
    assert (row.pipelineStep, row.exceptionType) == (step, exc)
    assert row.teamTotalGoals is None and row.teamSlogan is None and row.top_first_name is None


def test_first_player_wins_ties(spark):
    players = [("B", "b", 3, 1, 1), ("Z", "z", 3, 2, 2), ("C", "c", 1, 2, 3)]
    row = run(spark, [("PSG", 1, players)])[1]
    assert (row.top_first_name, row.best_first_name) == ("B", "Z")


def test_negative_goals_and_single_player(spark):
    rows = run(spark, [("PSG", 1, [("A", "a", -3, 0, 1), ("B", "b", -1, 0, 1)]),
                       ("Real", 2, [("Solo", "s", 4, 5, 6)])])
    assert (rows[1].teamTotalGoals, rows[1].top_first_name) == (-4, "B")
    assert (rows[2].top_first_name, rows[2].best_first_name) == ("Solo", "Solo")


def test_total_does_not_overflow(spark):
    row = run(spark, [("PSG", 1, [("A", "a", 2147483647, 0, 0), ("B", "b", 1, 0, 0)])])[1]
    assert row.teamTotalGoals == 2147483648


def test_null_ints_read_as_zero(spark):
    row = run(spark, [("PSG", None, [("A", "a", None, None, None), ("B", "b", -1, None, 2)])])[1]
    assert (row.teamScore, row.teamTotalGoals, row.top_first_name, row.top_goals, row.top_games) == (
        0, -1, "A", 0, 0)


def test_repeated_records_stay_separate(spark):
    rows = run(spark, [("PSG", 30, PSG), ("PSG", 30, PSG)])
    assert len(rows) == 2 and rows[1].teamTotalGoals == rows[2].teamTotalGoals == 48


def test_slogans_empty_null_and_repeated(spark):
    rows = run(spark, [("PSG", 1, PSG), ("Real", 1, REAL), ("Nice", 1, PSG)],
               slogan_rows=[("PSG", "old"), ("PSG", ""), ("Real", None), ("Nice", "Allez")])
    assert (rows[1].pipelineStep, rows[1].teamSlogan) == (None, "")
    assert (rows[2].pipelineStep, rows[2].exceptionType) == ("Add team slogan", "IllegalArgumentException")
    assert rows[3].teamSlogan == "Allez"


def test_failure_texts(spark):
    raw = records_from_literals(spark, [(None, 3, [("A", "B", 1, 2, 4), None]),
                                        ("X", 3, [("A", "B", 1, 2, 4)])])
    failures = {r.record_id: r for r in
                split(tm.team_stats(raw, tm.slogan_table(slogans(spark)))).failures.collect()}
    assert failures[1].inputElement == (
        "TeamStatsRaw(teamName=null, teamScore=3, scorers=[TeamScorerRaw(scorerFirstName=A, "
        "scorerLastName=B, goals=1, goalAssists=2, games=4), null])")
    assert failures[2].inputElement == (
        "TeamStats(teamName=X, teamScore=3, teamTotalGoals=1, teamSlogan=null, "
        "topScorerStats=TeamTopScorerStats(firstName=A, lastName=B, goals=1, games=4), "
        "bestPasserStats=TeamBestPasserStats(firstName=A, lastName=B, goalAssists=2, games=4))")
    assert failures[2].message == "No slogan for team : X"


def test_outputs_plus_failures_equal_inputs_and_repartitioning_changes_nothing(spark, odd):
    from nestflow.sources.tables import read_table
    raw = read_table(spark, odd, "team_records")
    dim = tm.slogan_table(read_table(spark, odd, "team_slogans"))
    a = tm.team_stats(raw, dim).select(*tm.flat_stats(["record_id"]))
    b = tm.team_stats(raw.repartition(7, "teamName"), dim).select(*tm.flat_stats(["record_id"]))
    result = split(tm.team_stats(raw, dim))
    assert result.output.count() + result.failures.count() == raw.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_unusable_slogan_source_fails_every_remaining_record(spark):
    raw = records_from_literals(spark, [("PSG", 1, PSG), ("", 1, PSG)])
    rows = {r.record_id: r for r in tm.team_stats(raw, None).select(*tm.flat_stats(["record_id"])).collect()}
    assert (rows[1].pipelineStep, rows[1].exceptionType) == ("Add team slogan", "IllegalStateException")
    assert rows[2].pipelineStep == "Validate fields"


def test_flat_columns_have_the_declared_types(spark):
    raw = records_from_literals(spark, [("PSG", 1, PSG)])
    df = tm.team_stats(raw, tm.slogan_table(slogans(spark))).select(*tm.flat_stats(["record_id"]))
    types = dict(df.dtypes)
    assert types["teamScore"] == "int" and types["teamTotalGoals"] == "bigint"
    assert types["top_goals"] == "int" and types["best_assists"] == "int"
    assert df.filter(F.col("pipelineStep").isNull()).count() == 1


def test_lookup_by_shuffle_spreads_the_hot_team_and_gives_the_same_rows(spark, odd):
    from nestflow.sources.tables import read_table
    raw = read_table(spark, odd, "team_records")
    dim = tm.slogan_table(read_table(spark, odd, "team_slogans"))
    small = tm.team_stats(raw, dim).select(*tm.flat_stats(["record_id"])).collect()
    # With Spark's size threshold off, the lookup is a shuffle join.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        large = tm.team_stats(raw, dim).select(*tm.flat_stats(["record_id"]))
        assert "SortMergeJoin" in large._jdf.queryExecution().executedPlan().toString()
        rows = large.collect()
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        hot = raw.groupBy("teamName").count().orderBy(F.desc("count")).first()[0]
        spread = (tm.team_stats(raw.filter(F.col("teamName") == hot), dim)
                  .groupBy(F.spark_partition_id()).count().count())
        assert spread > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert sorted(map(tuple, small)) == sorted(map(tuple, rows))
