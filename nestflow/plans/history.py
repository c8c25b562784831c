"""Reports over the appended stats table: reruns, latest state, daily views.

The stats table is append-only and day-partitioned; reruns and retried loads
append the same results again with a later ``ingestionDate``. Per-team
questions reduce with ``max`` over an ordered struct, a partial aggregation
that stays bounded however many rows the hot teams have.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.functions.jsoncols import to_compact_json
from nestflow.functions.times import utc_day
from nestflow.operators.duplicates import repeated_digests
from nestflow.sources.tables import read_table

RESULT_COLUMNS = ["teamName", "teamScore", "teamTotalGoals", "teamSlogan",
                  "topScorerStats", "bestPasserStats"]
STATS_COLUMNS = RESULT_COLUMNS + ["ingestionDate"]


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stat_history")


def day_of(ts: Column) -> Column:
    """UTC date of a timestamp."""
    return utc_day(ts)


def dedupe_results(history: DataFrame) -> DataFrame:
    """One row per distinct result, stamped with its earliest load, plus copies."""
    return (history.groupBy(*RESULT_COLUMNS)
            .agg(F.min("ingestionDate").alias("ingestionDate"), F.count(F.lit(1)).alias("copies"))
            .select(*STATS_COLUMNS, "copies"))


def dedupe_stats_reruns(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct stats result once, at its first load time."""
    return dedupe_results(_history(spark, folder))


DEDUPE_STATS_RERUNS_SQL = """
SELECT teamName, teamScore, teamTotalGoals, teamSlogan, topScorerStats, bestPasserStats,
       min(ingestionDate) AS ingestionDate, count(*) AS copies
FROM stat_history
GROUP BY teamName, teamScore, teamTotalGoals, teamSlogan, topScorerStats, bestPasserStats
"""


def latest_per_team(history: DataFrame) -> DataFrame:
    """Per non-null team name, the row loaded last (ties: more goals, then higher score)."""
    order = F.struct(F.col("ingestionDate").alias("_t"), F.col("teamTotalGoals").alias("_g"),
                     F.col("teamScore").alias("_s"), *[F.col(c) for c in STATS_COLUMNS[1:]])
    return (history.filter(F.col("teamName").isNotNull())
            .groupBy("teamName").agg(F.max(order).alias("_w"))
            .select("teamName", *[F.col(f"_w.{c}").alias(c) for c in STATS_COLUMNS[1:]]))


def latest_team_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Current state per team: its most recently ingested stats row."""
    return latest_per_team(_history(spark, folder))


def stats_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct teams and goals per UTC day of the stats table."""
    return (_history(spark, folder).groupBy(day_of(F.col("ingestionDate")).alias("ingestionDay"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("teamName").alias("teams"),
                 F.sum("teamTotalGoals").cast("bigint").alias("goals")))


STATS_DAILY_COUNTS_SQL = """
SELECT CAST(timezone('UTC', ingestionDate) AS DATE) AS ingestionDay, count(*) AS rows,
       count(DISTINCT teamName) AS teams, CAST(sum(teamTotalGoals) AS BIGINT) AS goals
FROM stat_history GROUP BY 1
"""


def rerun_load_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Results loaded more than once: copies, first and last load, distinct days.

    Only rows whose result digest repeats are grouped on the full result.
    """
    history = _history(spark, folder)
    candidates = repeated_digests(history, [F.col(c) for c in RESULT_COLUMNS])
    return (candidates.groupBy(*RESULT_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("ingestionDate").alias("first_load"),
                 F.max("ingestionDate").alias("last_load"),
                 F.count_distinct(day_of(F.col("ingestionDate"))).alias("days"))
            .filter(F.col("copies") >= 2)
            .select("teamName", "teamTotalGoals", "copies", "first_load", "last_load", "days"))


RERUN_LOAD_DETECTION_SQL = """
SELECT teamName, teamTotalGoals, count(*) AS copies, min(ingestionDate) AS first_load,
       max(ingestionDate) AS last_load, count(DISTINCT CAST(timezone('UTC', ingestionDate) AS DATE)) AS days
FROM stat_history
GROUP BY teamName, teamScore, teamTotalGoals, teamSlogan, topScorerStats, bestPasserStats
HAVING count(*) >= 2
"""


def team_goal_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and day, reported goals after removing rerun duplicates."""
    results = dedupe_results(_history(spark, folder)).filter(F.col("teamName").isNotNull())
    return (results.groupBy("teamName", day_of(F.col("ingestionDate")).alias("ingestionDay"))
            .agg(F.count(F.lit(1)).alias("reports"), F.max("teamTotalGoals").alias("max_goals"),
                 F.avg("teamTotalGoals").alias("avg_goals")))


TEAM_GOAL_TREND_SQL = """
SELECT teamName, CAST(timezone('UTC', ingestionDate) AS DATE) AS ingestionDay, count(*) AS reports,
       max(teamTotalGoals) AS max_goals, avg(teamTotalGoals) AS avg_goals
FROM (""" + DEDUPE_STATS_RERUNS_SQL + """) d
WHERE teamName IS NOT NULL GROUP BY 1, 2
"""


def league_goal_leaderboard(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Top ``n`` teams by goals in their latest stats row (ties: name, binary order)."""
    latest = latest_team_stats(spark, folder).filter(F.col("teamTotalGoals").isNotNull())
    order = [F.col("teamTotalGoals").desc(), F.col("teamName")]
    top = latest.orderBy(*order).limit(n)
    top_scorer = F.concat_ws(" ", F.col("topScorerStats.firstName"), F.col("topScorerStats.lastName"))
    top_scorer = F.when(F.col("topScorerStats.firstName").isNotNull()
                        & F.col("topScorerStats.lastName").isNotNull(), top_scorer)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "teamName", "teamTotalGoals", top_scorer.alias("top_scorer"))


def flatten_stats(history: DataFrame) -> DataFrame:
    """The nested stats table as plain columns, with the UTC day."""
    top, best = F.col("topScorerStats"), F.col("bestPasserStats")
    return history.select(
        "teamName", "teamScore", "teamTotalGoals", "teamSlogan",
        top["firstName"].alias("top_first_name"), top["lastName"].alias("top_last_name"),
        top["goals"].alias("top_goals"), top["games"].alias("top_games"),
        best["firstName"].alias("best_first_name"), best["lastName"].alias("best_last_name"),
        best["goalAssists"].alias("best_assists"), best["games"].alias("best_games"),
        "ingestionDate", day_of(F.col("ingestionDate")).alias("ingestionDay"))


def flatten_stats_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every stats row flattened for reporting tools."""
    return flatten_stats(_history(spark, folder))


FLATTEN_STATS_ROWS_SQL = """
SELECT teamName, teamScore, teamTotalGoals, teamSlogan,
       topScorerStats.firstName AS top_first_name, topScorerStats.lastName AS top_last_name,
       topScorerStats.goals AS top_goals, topScorerStats.games AS top_games,
       bestPasserStats.firstName AS best_first_name, bestPasserStats.lastName AS best_last_name,
       bestPasserStats.goalAssists AS best_assists, bestPasserStats.games AS best_games,
       ingestionDate, CAST(timezone('UTC', ingestionDate) AS DATE) AS ingestionDay
FROM stat_history
"""


def rows_of_day(stats: DataFrame, day: dt.date) -> DataFrame:
    """Rows of one UTC day.

    On a table partitioned by ``ingestionDay`` the filter prunes partitions; on
    a flat table it becomes a range on ``ingestionDate`` that the Parquet
    reader uses to skip row groups.
    """
    if "ingestionDay" in stats.columns:
        return stats.filter(F.col("ingestionDay") == F.lit(day))
    start = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    return (stats.filter((F.col("ingestionDate") >= F.lit(start)) & (F.col("ingestionDate") < F.lit(end)))
            .withColumn("ingestionDay", F.lit(day)))


def latest_load_day(stats: DataFrame) -> dt.date | None:
    """The UTC day of the latest load (read from column statistics where possible)."""
    return stats.agg(day_of(F.max("ingestionDate"))).first()[0]


def stats_for_day(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """All stats rows of one day, by default the day of the latest load."""
    history = _history(spark, folder)
    day = day or latest_load_day(history) or dt.date(1970, 1, 1)
    return rows_of_day(history, day).select(*STATS_COLUMNS, "ingestionDay")


STATS_FOR_DAY_SQL = """
SELECT teamName, teamScore, teamTotalGoals, teamSlogan, topScorerStats, bestPasserStats,
       ingestionDate, CAST(timezone('UTC', ingestionDate) AS DATE) AS ingestionDay
FROM stat_history
WHERE CAST(timezone('UTC', ingestionDate) AS DATE) = (SELECT max(CAST(timezone('UTC', ingestionDate) AS DATE)) FROM stat_history)
"""

LATEST_TEAM_STATS_SQL = """
SELECT teamName, teamScore, teamTotalGoals, teamSlogan, topScorerStats, bestPasserStats, ingestionDate
FROM (SELECT *, row_number() OVER (PARTITION BY teamName ORDER BY ingestionDate DESC NULLS LAST,
                                   teamTotalGoals DESC NULLS LAST, teamScore DESC NULLS LAST) AS rn
      FROM stat_history WHERE teamName IS NOT NULL)
WHERE rn = 1
"""

LEAGUE_GOAL_LEADERBOARD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY teamTotalGoals DESC, teamName) AS INT) AS rank, teamName,
       teamTotalGoals,
       CASE WHEN topScorerStats.firstName IS NOT NULL AND topScorerStats.lastName IS NOT NULL
            THEN topScorerStats.firstName || ' ' || topScorerStats.lastName END AS top_scorer
FROM (""" + LATEST_TEAM_STATS_SQL + """) l
WHERE teamTotalGoals IS NOT NULL
ORDER BY teamTotalGoals DESC, teamName LIMIT 20
"""


def league_table(history: DataFrame) -> DataFrame:
    """Each load day's table: every team known by then, ranked by the goals of its latest row.

    Ranks come from counts per goal total, so no task orders all teams of a day. Rows without a name
    or load time are left out.
    """
    loads = (history.filter(F.col("teamName").isNotNull() & F.col("ingestionDate").isNotNull())
             .groupBy("teamName", day_of(F.col("ingestionDate")).alias("last_loaded"))
             .agg(F.max(F.struct("ingestionDate", "teamTotalGoals")).alias("_last"))
             .select("teamName", "last_loaded", F.col("_last.teamTotalGoals").alias("teamTotalGoals")))
    # One row per calendar day with a load, numbered in order.
    every = Window.orderBy("day")
    days = (loads.select(F.col("last_loaded").alias("day")).distinct()
            .select("day", F.row_number().over(every).alias("n"),
                    F.count("day").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_days")))

    # A load holds from its day until the day before the team's next one.
    team = Window.partitionBy("teamName").orderBy("n")
    until = F.coalesce(F.lead("n").over(team) - 1, F.col("_days")).cast("int")
    standing = (loads.join(F.broadcast(days.withColumnRenamed("day", "last_loaded")), "last_loaded")
                .withColumn("_until", until)
                .select("teamName", "teamTotalGoals", "last_loaded", F.explode(F.sequence("n", "_until")).alias("n")))

    ahead = Window.partitionBy("n").orderBy(F.col("_goals").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    totals = (standing.groupBy("n", F.col("teamTotalGoals").alias("_goals")).agg(F.count(F.lit(1)).alias("_teams"))
              .select(F.col("n").alias("_n"), "_goals", (F.coalesce(F.sum("_teams").over(ahead), F.lit(0)) + 1).alias("rank")))
    ranked = standing.join(totals, (F.col("n") == F.col("_n")) & F.col("teamTotalGoals").eqNullSafe(F.col("_goals")))
    return (ranked.withColumn("rank_change", F.lag("rank").over(team) - F.col("rank"))
            .join(F.broadcast(days.select("n", "day")), "n")
            .select("day", "teamName", "teamTotalGoals", "last_loaded", "rank", "rank_change"))


def league_table_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The league table as it stood after every load day, with how far each team climbed since the last."""
    return league_table(_history(spark, folder))


LEAGUE_TABLE_BY_DAY_SQL = """
WITH h AS (SELECT teamName, teamTotalGoals, ingestionDate, CAST(timezone('UTC', ingestionDate) AS DATE) AS loaded
           FROM stat_history WHERE teamName IS NOT NULL AND ingestionDate IS NOT NULL),
days AS (SELECT DISTINCT loaded AS day FROM h),
latest AS (SELECT day, teamName, teamTotalGoals, loaded AS last_loaded FROM days JOIN h ON h.loaded <= days.day
           QUALIFY row_number() OVER (PARTITION BY day, teamName
                                      ORDER BY ingestionDate DESC, teamTotalGoals DESC NULLS LAST) = 1),
ranked AS (SELECT *, rank() OVER (PARTITION BY day ORDER BY teamTotalGoals DESC NULLS LAST) AS rank FROM latest)
SELECT *, lag(rank) OVER (PARTITION BY teamName ORDER BY day) - rank AS rank_change FROM ranked
"""


def export_stats_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """Every stats row as compact JSON, nulls written, ISO-8601 UTC timestamps."""
    row = F.struct(*[F.col(c) for c in STATS_COLUMNS])
    return _history(spark, folder).select(
        to_compact_json(row, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("json"))
