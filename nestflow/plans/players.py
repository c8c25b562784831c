"""Player-level reports: exploded scorer lists aggregated across records.

Player aggregates group on (team, first, last) or (first, last). Partial
aggregation combines a hot team's many records on the map side, so the
shuffle carries one row per player per partition, not one per appearance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.functions.arrays import array_sum
from nestflow.operators import graph, sketches
from nestflow.operators import teams as tm
from nestflow.session import store
from nestflow.sources.tables import read_table


def appearances(spark: SparkSession, folder: str) -> DataFrame:
    """One row per non-null scorer element: record, team, position and the element."""
    records = read_table(spark, folder, "team_records")
    return (records.select("record_id", "teamName", F.posexplode("scorers").alias("pos", "s"))
            .filter(F.col("s").isNotNull())
            .select("record_id", "teamName", "pos",
                    F.col("s.scorerFirstName").alias("firstName"),
                    F.col("s.scorerLastName").alias("lastName"),
                    F.coalesce(F.col("s.goals"), F.lit(0)).cast("bigint").alias("goals"),
                    F.coalesce(F.col("s.goalAssists"), F.lit(0)).cast("bigint").alias("assists"),
                    F.coalesce(F.col("s.games"), F.lit(0)).cast("bigint").alias("games")))


def player_goal_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Season totals per (team, first, last) as stored, nulls as their own value."""
    return (appearances(spark, folder).groupBy("teamName", "firstName", "lastName")
            .agg(F.sum("goals").alias("goals"), F.sum("assists").alias("assists"),
                 F.sum("games").alias("games"), F.count(F.lit(1)).alias("appearances")))


_APPEARANCES_SQL = """
WITH ap AS (
  SELECT r.teamName, s.scorerFirstName AS firstName, s.scorerLastName AS lastName,
         CAST(coalesce(s.goals, 0) AS BIGINT) AS goals,
         CAST(coalesce(s.goalAssists, 0) AS BIGINT) AS assists,
         CAST(coalesce(s.games, 0) AS BIGINT) AS games
  FROM team_records r, LATERAL (SELECT unnest(r.scorers) AS s) u
  WHERE s IS NOT NULL)
"""

PLAYER_GOAL_TOTALS_SQL = _APPEARANCES_SQL + """
SELECT teamName, firstName, lastName, CAST(sum(goals) AS BIGINT) AS goals,
       CAST(sum(assists) AS BIGINT) AS assists, CAST(sum(games) AS BIGINT) AS games,
       count(*) AS appearances
FROM ap GROUP BY teamName, firstName, lastName
"""


def top_players_by_goals(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` players with most goals; ties by team, last and first name (binary)."""
    totals = player_goal_totals(spark, folder).filter(
        F.col("teamName").isNotNull() & F.col("firstName").isNotNull() & F.col("lastName").isNotNull())
    order = [F.col("goals").desc(), F.col("teamName"), F.col("lastName"), F.col("firstName")]
    # A global top-n: each partition keeps its own n best (TakeOrderedAndProject),
    # so only n rows per partition reach the final task.
    top = totals.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "teamName", "firstName", "lastName", "goals")


TOP_PLAYERS_BY_GOALS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY goals DESC, teamName, lastName, firstName) AS INT) AS rank,
       teamName, firstName, lastName, goals
FROM (""" + PLAYER_GOAL_TOTALS_SQL + """) t
WHERE teamName IS NOT NULL AND firstName IS NOT NULL AND lastName IS NOT NULL
ORDER BY goals DESC, teamName, lastName, firstName LIMIT 100
"""


def player_multi_team(spark: SparkSession, folder: str) -> DataFrame:
    """Players (exact full name) seen under two or more team names."""
    ap = appearances(spark, folder).filter(
        F.col("teamName").isNotNull() & F.col("firstName").isNotNull() & F.col("lastName").isNotNull())
    per_team = ap.groupBy("firstName", "lastName", "teamName").agg(F.count(F.lit(1)).alias("n"))
    return (per_team.groupBy("firstName", "lastName")
            .agg(F.count(F.lit(1)).alias("teams"), F.sum("n").cast("bigint").alias("appearances"))
            .filter(F.col("teams") >= 2))


PLAYER_MULTI_TEAM_SQL = _APPEARANCES_SQL + """
SELECT firstName, lastName, count(DISTINCT teamName) AS teams, count(*) AS appearances
FROM ap WHERE teamName IS NOT NULL AND firstName IS NOT NULL AND lastName IS NOT NULL
GROUP BY firstName, lastName HAVING count(DISTINCT teamName) >= 2
"""


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct (team, first, last) over all records, and the exact record count."""
    records = read_table(spark, folder, "team_records")
    players = (records.select(F.explode("scorers").alias("s"), "teamName")
               .filter(F.col("s").isNotNull())
               .agg(sketches.approx_distinct([F.col("teamName"), F.col("s.scorerFirstName"),
                                              F.col("s.scorerLastName")]).alias("players")))
    return players.select(F.col("players").cast("bigint").alias("players"),
                          records.agg(F.count(F.lit(1))).scalar().alias("records"))


def approx_heavy_hitter_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Team names (null included) holding at least 1% of raw records, one bounded pass."""
    records = read_table(spark, folder, "team_records")
    return sketches.heavy_hitters(records, "teamName", 0.01)


def approx_team_goal_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of total goals over records that yield stats."""
    qs = [0.5, 0.9, 0.99]
    usable = read_table(spark, folder, "team_records").filter(tm.usable_scorers())
    agg = usable.agg(sketches.approx_quantiles(array_sum("scorers", "goals"), qs).alias("v"),
                     F.count(F.lit(1)).alias("n"))
    return agg.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                            F.col("v").alias("value"))), "n") \
        .select(F.col("q").cast("double"), F.col("value").cast("bigint"), F.col("n").cast("bigint"))


def player_teammate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Players linked by sharing a scorer list, grouped into connected components.

    Names are worked on as 64-bit hashes and looked up once at the end.
    """
    first, last = F.col("s.scorerFirstName"), F.col("s.scorerLastName")
    named = F.filter("scorers", lambda s: s["scorerFirstName"].isNotNull() & s["scorerLastName"].isNotNull())
    listed = (read_table(spark, folder, "team_records").select(named.alias("scorers"))
              .select(F.explode("scorers").alias("s"), F.col("scorers")[0].alias("mate")))
    listed = listed.select(
        F.xxhash64(last, first).alias("src"), last.alias("lastName"), first.alias("firstName"),
        F.xxhash64("mate.scorerLastName", "mate.scorerFirstName").alias("dst")).distinct()
    listed = store(listed, "teammates")
    found = graph.connected_components(listed.select("src", "dst"))
    names = store(listed.select(F.col("src").alias("node"), "lastName", "firstName").distinct()
                  .join(found, "node").select("component", "lastName", "firstName"), "players")
    groups = store(names.groupBy("component").agg(
        F.min(F.struct("lastName", "firstName")).alias("c"), F.count(F.lit(1)).alias("size")), "components")
    return (names.join(groups, "component")
            .select("firstName", "lastName", F.col("c.firstName").alias("component_first"),
                    F.col("c.lastName").alias("component_last"), "size"))
