"""Approximate reports checked against exact brute-force answers."""

from __future__ import annotations

import math
from collections import Counter

from nestflow.operators import sketches
from nestflow.plans import players
from nestflow.sources.tables import read_table


def test_distinct_players_within_three_percent(spark, sf001):
    exact = players.player_goal_totals(spark, sf001).count()
    row = players.approx_distinct_players(spark, sf001).first()
    assert abs(row.players - exact) <= 0.03 * exact
    assert row.records == read_table(spark, sf001, "team_records").count()


def test_null_aware_digest_separates_swapped_nulls(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    digests = {r[0] for r in df.select(sketches.null_aware_digest(F.col("x"), F.col("y"))).collect()}
    assert len(digests) == 2


def test_heavy_hitters_meet_the_share_bounds(spark, sf001, odd):
    for folder in (sf001, odd):
        names = [r.teamName for r in read_table(spark, folder, "team_records").select("teamName").collect()]
        total, counts = len(names), Counter(names)
        got = {r.teamName: r.records for r in players.approx_heavy_hitter_teams(spark, folder).collect()}
        for name, n in counts.items():
            if n >= 0.01 * total:
                assert name in got
            if n < 0.009 * total:
                assert name not in got
        for name, est in got.items():
            assert abs(est - counts[name]) <= 0.001 * total


def test_heavy_hitters_find_the_hot_key_and_null(spark):
    rows = [("hot",)] * 400 + [(f"k{i}",) for i in range(600)] + [(None,)] * 150
    df = spark.createDataFrame(rows, "name string").repartition(5)
    got = {r.name: r.records for r in sketches.heavy_hitters(df, "name", 0.1).collect()}
    assert "hot" in got and None in got
    assert abs(got["hot"] - 400) <= 1


def test_goal_quantiles_rank_within_one_percent(spark, sf001):
    from nestflow.functions.arrays import array_sum
    from nestflow.operators import teams as tm
    values = sorted(r[0] for r in read_table(spark, sf001, "team_records").filter(tm.usable_scorers())
                    .select(array_sum("scorers", "goals")).collect())
    n = len(values)
    for r in players.approx_team_goal_quantiles(spark, sf001).collect():
        assert r.n == n
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert any(abs(k - target) <= 0.01 * n for k in ranks)
