"""Jobs and reports over the typed raw team records and the slogan lookup."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.arrays import array_sum, first_max_position, has_null_element, int_or_zero
from nestflow.functions.jsoncols import raw_team_struct, to_compact_json
from nestflow.functions.render import render_raw_team, render_team_stats
from nestflow.operators import teams as tm
from nestflow.operators.duplicates import repeated_digests
from nestflow.operators.lookup import lookup
from nestflow.operators.routing import FAILURE, failed, passed
from nestflow.schemas import (EXC_NO_SUCH_ELEMENT, EXC_NULL_POINTER, EXC_VALIDATOR,
                              MSG_EMPTY_NAME, MSG_NO_SLOGAN, STEP_VALIDATE)
from nestflow.sources.tables import read_table


RAW_COLUMNS = ["teamName", "teamScore", "scorers"]


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "team_records")


def _slogan_map(spark: SparkSession, folder: str) -> DataFrame:
    return tm.slogan_table(read_table(spark, folder, "team_slogans"))


def transformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """team_records through the whole transform (nested form)."""
    return tm.team_stats(_records(spark, folder), _slogan_map(spark, folder))


def team_stats_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: each raw record routed to its first failing step, or its full stats."""
    return transformed_records(spark, folder).select(*tm.flat_stats(["record_id"]))


# Shared SQL prefix: the winning slogan per exact name and the routed records.
_ROUTED_SQL = """
WITH sl AS (
  SELECT teamName, teamSlogan FROM (
    SELECT teamName, teamSlogan,
           row_number() OVER (PARTITION BY teamName ORDER BY slogan_id DESC) AS rn
    FROM team_slogans WHERE teamName IS NOT NULL) WHERE rn = 1),
base AS (
  SELECT r.record_id, r.teamName, coalesce(r.teamScore, 0) AS teamScore, r.scorers,
         sl.teamSlogan AS slogan, sl.teamName IS NOT NULL AS has_row,
         list_transform(r.scorers, lambda x: coalesce(x.goals, 0)) AS g,
         list_transform(r.scorers, lambda x: coalesce(x.goalAssists, 0)) AS a
  FROM team_records r LEFT JOIN sl ON r.teamName = sl.teamName),
routed AS (
  SELECT *,
    CASE WHEN teamName IS NULL OR teamName = '' THEN 'Validate fields'
         WHEN scorers IS NULL OR list_bool_or(list_transform(scorers, lambda x: x IS NULL))
              OR len(scorers) = 0 THEN 'Compute team stats'
         WHEN slogan IS NULL THEN 'Add team slogan' END AS pipelineStep,
    CASE WHEN teamName IS NULL OR teamName = '' THEN 'TeamStatsRawValidatorException'
         WHEN scorers IS NULL OR list_bool_or(list_transform(scorers, lambda x: x IS NULL))
              THEN 'NullPointerException'
         WHEN len(scorers) = 0 THEN 'NoSuchElementException'
         WHEN slogan IS NULL THEN 'IllegalArgumentException' END AS exceptionType
  FROM base),
stats AS (
  SELECT *,
    list_extract(scorers, list_position(g, list_max(g))) AS top,
    list_extract(scorers, list_position(a, list_max(a))) AS best,
    CAST(list_sum(list_transform(scorers, lambda x: CAST(coalesce(x.goals, 0) AS BIGINT))) AS BIGINT)
      AS total
  FROM routed)
"""

TEAM_STATS_SQL = _ROUTED_SQL + """
SELECT record_id, teamName, pipelineStep, exceptionType, CAST(teamScore AS INT) AS teamScore,
  CASE WHEN pipelineStep IS NULL THEN total END AS teamTotalGoals,
  CASE WHEN pipelineStep IS NULL THEN slogan END AS teamSlogan,
  CASE WHEN pipelineStep IS NULL THEN top.scorerFirstName END AS top_first_name,
  CASE WHEN pipelineStep IS NULL THEN top.scorerLastName END AS top_last_name,
  CASE WHEN pipelineStep IS NULL THEN CAST(coalesce(top.goals, 0) AS INT) END AS top_goals,
  CASE WHEN pipelineStep IS NULL THEN CAST(coalesce(top.games, 0) AS INT) END AS top_games,
  CASE WHEN pipelineStep IS NULL THEN best.scorerFirstName END AS best_first_name,
  CASE WHEN pipelineStep IS NULL THEN best.scorerLastName END AS best_last_name,
  CASE WHEN pipelineStep IS NULL THEN CAST(coalesce(best.goalAssists, 0) AS INT) END AS best_assists,
  CASE WHEN pipelineStep IS NULL THEN CAST(coalesce(best.games, 0) AS INT) END AS best_games
FROM stats
"""


def good_team_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Only the records that pass every step, flat, ready for the stats table."""
    df = transformed_records(spark, folder).filter(passed())
    cols = [c for c in tm.flat_stats(["record_id"])]
    return df.select(*cols).drop("pipelineStep", "exceptionType")


GOOD_TEAM_STATS_SQL = ("SELECT * EXCLUDE (pipelineStep, exceptionType) FROM ("
                       + TEAM_STATS_SQL + ") WHERE pipelineStep IS NULL")


def failed_team_records(spark: SparkSession, folder: str) -> DataFrame:
    """Only the failing records: step, exception and the rendered failed input."""
    return (transformed_records(spark, folder).filter(failed())
            .select("record_id", F.col(f"{FAILURE}.pipelineStep").alias("pipelineStep"),
                    F.col(f"{FAILURE}.exceptionType").alias("exceptionType"),
                    F.col(f"{FAILURE}.inputElement").alias("inputElement")))


def compute_team_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Nested stats of every record with a valid name and usable scorer list."""
    df = tm.compute_team_stats(_records(spark, folder)).filter(passed())
    s = F.col(tm.STATS)
    return df.select("record_id", "teamName", s["teamScore"].alias("teamScore"),
                     s["teamTotalGoals"].alias("teamTotalGoals"),
                     s["teamSlogan"].alias("teamSlogan"),
                     s["topScorerStats"].alias("topScorerStats"),
                     s["bestPasserStats"].alias("bestPasserStats"))


def validate_team_names(spark: SparkSession, folder: str) -> DataFrame:
    """Records rejected by the name rule (null or exactly empty; no trimming)."""
    return (_records(spark, folder).filter(tm.name_is_invalid())
            .select("record_id", "teamName", F.lit(STEP_VALIDATE).alias("pipelineStep"),
                    F.lit(EXC_VALIDATOR).alias("exceptionType"),
                    F.lit(MSG_EMPTY_NAME).alias("message")))


VALIDATE_TEAM_NAMES_SQL = """
SELECT record_id, teamName, 'Validate fields' AS pipelineStep,
       'TeamStatsRawValidatorException' AS exceptionType,
       'Team name cannot be null or empty' AS message
FROM team_records WHERE teamName IS NULL OR teamName = ''
"""


def guard_scorer_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose scorer list cannot yield stats, with the reason."""
    s = F.col("scorers")
    holey = F.coalesce(has_null_element(s), F.lit(False))
    reason = (F.when(s.isNull(), "null list").when(holey, "null element")
              .when(F.size(s) == 0, "empty list"))
    return (_records(spark, folder).select("record_id", reason.alias("reason"),
                                           F.when(s.isNotNull(), F.size(s)).alias("n_scorers"))
            .filter(F.col("reason").isNotNull())
            .select("record_id", "reason",
                    F.when(F.col("reason") == "empty list", EXC_NO_SUCH_ELEMENT)
                    .otherwise(EXC_NULL_POINTER).alias("exceptionType"),
                    F.col("n_scorers").cast("int").alias("n_scorers")))


GUARD_SCORER_LISTS_SQL = """
SELECT record_id, reason,
       CASE WHEN reason = 'empty list' THEN 'NoSuchElementException'
            ELSE 'NullPointerException' END AS exceptionType,
       CAST(len(scorers) AS INT) AS n_scorers
FROM (SELECT record_id, scorers,
        CASE WHEN scorers IS NULL THEN 'null list'
             WHEN list_bool_or(list_transform(scorers, lambda x: x IS NULL)) THEN 'null element'
             WHEN len(scorers) = 0 THEN 'empty list' END AS reason
      FROM team_records)
WHERE reason IS NOT NULL
"""


def _usable(spark: SparkSession, folder: str) -> DataFrame:
    return _records(spark, folder).filter(tm.usable_scorers())


def team_total_goals(spark: SparkSession, folder: str) -> DataFrame:
    """BIGINT goal total of every record with a usable scorer list."""
    return _usable(spark, folder).select("record_id", "teamName",
                                         array_sum("scorers", "goals").alias("teamTotalGoals"))


_USABLE_SQL = """
WITH u AS (
  SELECT *, list_transform(scorers, lambda x: coalesce(x.goals, 0)) AS g,
            list_transform(scorers, lambda x: coalesce(x.goalAssists, 0)) AS a
  FROM team_records
  WHERE scorers IS NOT NULL AND len(scorers) > 0
    AND NOT list_bool_or(list_transform(scorers, lambda x: x IS NULL)))
"""

TEAM_TOTAL_GOALS_SQL = _USABLE_SQL + """
SELECT record_id, teamName, CAST(list_sum(list_transform(g, lambda v: CAST(v AS BIGINT))) AS BIGINT)
       AS teamTotalGoals FROM u
"""


def _winner(spark: SparkSession, folder: str, field: str, out: str) -> DataFrame:
    df = _usable(spark, folder).withColumn("position", first_max_position("scorers", field))
    p = F.get(F.col("scorers"), F.col("position") - 1)
    return df.select("record_id", F.col("position"), p["scorerFirstName"].alias("firstName"),
                     p["scorerLastName"].alias("lastName"), int_or_zero(p[field]).alias(out),
                     int_or_zero(p["games"]).alias("games"))


def team_top_scorer(spark: SparkSession, folder: str) -> DataFrame:
    """Per record, the first player with the most goals."""
    return _winner(spark, folder, "goals", "goals")


def team_best_passer(spark: SparkSession, folder: str) -> DataFrame:
    """Per record, the first player with the most goal assists."""
    return _winner(spark, folder, "goalAssists", "goalAssists")


TEAM_TOP_SCORER_SQL = _USABLE_SQL + """
SELECT record_id, CAST(p AS INT) AS position, scorers[p].scorerFirstName AS firstName,
       scorers[p].scorerLastName AS lastName, CAST(coalesce(scorers[p].goals, 0) AS INT) AS goals,
       CAST(coalesce(scorers[p].games, 0) AS INT) AS games
FROM (SELECT *, list_position(g, list_max(g)) AS p FROM u)
"""

TEAM_BEST_PASSER_SQL = _USABLE_SQL + """
SELECT record_id, CAST(p AS INT) AS position, scorers[p].scorerFirstName AS firstName,
       scorers[p].scorerLastName AS lastName,
       CAST(coalesce(scorers[p].goalAssists, 0) AS INT) AS goalAssists,
       CAST(coalesce(scorers[p].games, 0) AS INT) AS games
FROM (SELECT *, list_position(a, list_max(a)) AS p FROM u)
"""


def attach_team_slogan(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its team's slogan by exact name; never multiplies rows."""
    df = lookup(_records(spark, folder).select("record_id", "teamName"),
                _slogan_map(spark, folder), "teamName")
    return df.select("record_id", "teamName", "teamSlogan",
                     F.col("teamSlogan").isNotNull().alias("has_slogan"))


_SLOGAN_SQL = """
WITH sl AS (
  SELECT teamName, teamSlogan FROM (
    SELECT teamName, teamSlogan,
           row_number() OVER (PARTITION BY teamName ORDER BY slogan_id DESC) AS rn
    FROM team_slogans WHERE teamName IS NOT NULL) WHERE rn = 1)
"""

ATTACH_TEAM_SLOGAN_SQL = _SLOGAN_SQL + """
SELECT r.record_id, r.teamName, sl.teamSlogan, sl.teamSlogan IS NOT NULL AS has_slogan
FROM team_records r LEFT JOIN sl ON r.teamName = sl.teamName
"""


def teams_missing_slogan(spark: SparkSession, folder: str) -> DataFrame:
    """Records with a name whose team has no usable slogan: the lookup's anti side."""
    records = _records(spark, folder).filter(F.col("teamName").isNotNull())
    usable = _slogan_map(spark, folder).filter(F.col("teamSlogan").isNotNull())
    missing = lookup(records.select("record_id", "teamName"), usable, "teamName") \
        .filter(F.col("teamSlogan").isNull())
    return missing.select("record_id", "teamName",
                          F.concat(F.lit(MSG_NO_SLOGAN), F.col("teamName")).alias("message"))


TEAMS_MISSING_SLOGAN_SQL = _SLOGAN_SQL + """
SELECT r.record_id, r.teamName, 'No slogan for team : ' || r.teamName AS message
FROM team_records r LEFT JOIN sl ON r.teamName = sl.teamName
WHERE r.teamName IS NOT NULL AND sl.teamSlogan IS NULL
"""


# SQL text forms of a raw record and of computed stats (null prints as null, ints as numbers).
_RAW_TEXT_SQL = """'TeamStatsRaw(teamName=' || coalesce(r.teamName, 'null')
  || ', teamScore=' || CAST(coalesce(r.teamScore, 0) AS VARCHAR)
  || ', scorers=' || CASE WHEN r.scorers IS NULL THEN 'null' ELSE '[' || array_to_string(
       list_transform(r.scorers, lambda s: CASE WHEN s IS NULL THEN 'null' ELSE
         'TeamScorerRaw(scorerFirstName=' || coalesce(s.scorerFirstName, 'null')
         || ', scorerLastName=' || coalesce(s.scorerLastName, 'null')
         || ', goals=' || CAST(coalesce(s.goals, 0) AS VARCHAR)
         || ', goalAssists=' || CAST(coalesce(s.goalAssists, 0) AS VARCHAR)
         || ', games=' || CAST(coalesce(s.games, 0) AS VARCHAR) || ')' END), ', ') || ']' END
  || ')'"""

_STATS_TEXT_SQL = """'TeamStats(teamName=' || coalesce(teamName, 'null')
  || ', teamScore=' || CAST(teamScore AS VARCHAR) || ', teamTotalGoals=' || CAST(total AS VARCHAR)
  || ', teamSlogan=null, topScorerStats=TeamTopScorerStats(firstName='
  || coalesce(top.scorerFirstName, 'null') || ', lastName=' || coalesce(top.scorerLastName, 'null')
  || ', goals=' || CAST(coalesce(top.goals, 0) AS VARCHAR)
  || ', games=' || CAST(coalesce(top.games, 0) AS VARCHAR)
  || '), bestPasserStats=TeamBestPasserStats(firstName=' || coalesce(best.scorerFirstName, 'null')
  || ', lastName=' || coalesce(best.scorerLastName, 'null')
  || ', goalAssists=' || CAST(coalesce(best.goalAssists, 0) AS VARCHAR)
  || ', games=' || CAST(coalesce(best.games, 0) AS VARCHAR) || '))'"""

RENDER_INPUT_ELEMENT_SQL = "SELECT r.record_id, " + _RAW_TEXT_SQL + " AS text FROM team_records r"

RENDER_STATS_ELEMENT_SQL = _ROUTED_SQL + """
SELECT record_id, """ + _STATS_TEXT_SQL + """ AS text FROM stats
WHERE pipelineStep IS NULL OR pipelineStep = 'Add team slogan'
"""

FAILED_TEAM_RECORDS_SQL = _ROUTED_SQL + """
SELECT s.record_id, s.pipelineStep, s.exceptionType,
  CASE WHEN s.pipelineStep = 'Add team slogan' THEN """ + _STATS_TEXT_SQL.replace("teamName,", "s.teamName,") + """
       ELSE (SELECT """ + _RAW_TEXT_SQL + """ FROM team_records r WHERE r.record_id = s.record_id) END
    AS inputElement
FROM stats s WHERE s.pipelineStep IS NOT NULL
"""

COMPUTE_TEAM_STATS_SQL = _ROUTED_SQL + """
SELECT record_id, teamName, CAST(teamScore AS INT) AS teamScore, total AS teamTotalGoals,
       CAST(NULL AS VARCHAR) AS teamSlogan,
       struct_pack(firstName := top.scorerFirstName, lastName := top.scorerLastName,
                   goals := CAST(coalesce(top.goals, 0) AS INT),
                   games := CAST(coalesce(top.games, 0) AS INT)) AS topScorerStats,
       struct_pack(firstName := best.scorerFirstName, lastName := best.scorerLastName,
                   goalAssists := CAST(coalesce(best.goalAssists, 0) AS INT),
                   games := CAST(coalesce(best.games, 0) AS INT)) AS bestPasserStats
FROM stats WHERE pipelineStep IS NULL OR pipelineStep = 'Add team slogan'
"""


def render_input_element(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw record in its dead-letter text form."""
    return _records(spark, folder).select(
        "record_id", render_raw_team(F.col("teamName"), F.col("teamScore"), F.col("scorers"))
        .alias("text"))


def render_stats_element(spark: SparkSession, folder: str) -> DataFrame:
    """Computed stats (slogan null) of every valid record, in the slogan-failure text form."""
    df = tm.compute_team_stats(_records(spark, folder)).filter(passed())
    return df.select("record_id", render_team_stats(F.col(tm.STATS)).alias("text"))


def team_score_goal_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Reported team score against the goals its scorers add up to."""
    df = _usable(spark, folder).select(
        "record_id", "teamName", int_or_zero(F.col("teamScore")).alias("score"),
        array_sum("scorers", "goals").alias("goals"))
    return df.withColumn("gap", F.col("score").cast("bigint") - F.col("goals"))


TEAM_SCORE_GOAL_GAP_SQL = _USABLE_SQL + """
SELECT record_id, teamName, CAST(coalesce(teamScore, 0) AS INT) AS score,
       CAST(list_sum(list_transform(g, lambda v: CAST(v AS BIGINT))) AS BIGINT) AS goals,
       CAST(coalesce(teamScore, 0) AS BIGINT)
         - CAST(list_sum(list_transform(g, lambda v: CAST(v AS BIGINT))) AS BIGINT) AS gap
FROM u
"""


def scorer_list_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Records per scorer-list length, with null-holding lists and their goals."""
    s = F.col("scorers")
    df = _records(spark, folder).select(
        F.when(s.isNotNull(), F.size(s)).cast("int").alias("n_scorers"),
        F.coalesce(has_null_element(s), F.lit(False)).alias("holey"),
        F.coalesce(array_sum(s, "goals"), F.lit(0).cast("bigint")).alias("goals"))
    return df.groupBy("n_scorers").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("holey"), 1)).alias("with_null_element"),
        F.sum("goals").cast("bigint").alias("goals"))


SCORER_LIST_PROFILE_SQL = """
SELECT CAST(len(scorers) AS INT) AS n_scorers, count(*) AS records,
       count(*) FILTER (WHERE coalesce(list_bool_or(list_transform(scorers, lambda x: x IS NULL)),
                                       false)) AS with_null_element,
       CAST(coalesce(sum(coalesce(list_sum(list_transform(scorers,
            lambda x: CAST(coalesce(x.goals, 0) AS BIGINT))), 0)), 0) AS BIGINT) AS goals
FROM team_records GROUP BY 1
"""


def records_per_team(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per exact team name (null included) and the share of all rows."""
    records = _records(spark, folder)
    counts = records.groupBy("teamName").agg(F.count(F.lit(1)).alias("records"))
    total = records.agg(F.count(F.lit(1))).scalar()
    return counts.select("teamName", "records", (F.col("records") / total).alias("share"))


RECORDS_PER_TEAM_SQL = """
SELECT teamName, count(*) AS records,
       count(*) / (SELECT count(*) FROM team_records)::DOUBLE AS share
FROM team_records GROUP BY teamName
"""


def duplicate_team_records(spark: SparkSession, folder: str) -> DataFrame:
    """Contents sent more than once under different record ids."""
    records = _records(spark, folder)
    # A digest of the raw columns finds the rows that may repeat; only those are
    # rendered as compact JSON, which is equal exactly when name, score and every
    # scorer (order, values, nulls) agree, and grouped on it.
    candidates = repeated_digests(records.select("record_id", *RAW_COLUMNS),
                                  [F.col(c) for c in RAW_COLUMNS])
    return (candidates.select("record_id", "teamName", to_compact_json(raw_team_struct()).alias("_content"))
            .groupBy("_content")
            .agg(F.min("record_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
                 F.first("teamName").alias("teamName"))
            .filter(F.col("copies") >= 2)
            .select("first_id", "copies", "teamName"))


DUPLICATE_TEAM_RECORDS_SQL = """
SELECT min(record_id) AS first_id, count(*) AS copies, any_value(teamName) AS teamName
FROM team_records
GROUP BY teamName, teamScore, to_json(scorers)
HAVING count(*) >= 2
"""


def _canonical_name(names: pd.Series) -> pd.Series:
    return names.map(lambda n: None if n is None
                     else unicodedata.normalize("NFC", n).strip().casefold())


def canonical_team_name(col):
    """NFC form, surrounding white space removed, Unicode case-folded."""
    @F.pandas_udf("string")
    def _canon(names: pd.Series) -> pd.Series:
        return _canonical_name(names)
    return _canon(col)


def team_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw names that differ only by case, surrounding spaces or Unicode form."""
    names = (_records(spark, folder).filter(F.col("teamName").isNotNull())
             .groupBy("teamName").agg(F.count(F.lit(1)).alias("records")))
    # Python normalization runs once per distinct spelling, not once per record.
    canon = names.withColumn("canonical", canonical_team_name(F.col("teamName")))
    return (canon.filter(F.col("canonical") != "")
            .groupBy("canonical")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("records").cast("bigint").alias("records"))
            .filter(F.col("variants") >= 2))


def slogan_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw team name: records, and whether the exact-name lookup finds a slogan."""
    names = (_records(spark, folder).filter(F.col("teamName").isNotNull())
             .groupBy("teamName").agg(F.count(F.lit(1)).alias("records")))
    df = lookup(names, _slogan_map(spark, folder), "teamName")
    return df.select("teamName", "records", F.col("teamSlogan").isNotNull().alias("has_slogan"))


SLOGAN_COVERAGE_SQL = _SLOGAN_SQL + """
SELECT r.teamName, count(*) AS records, bool_or(sl.teamSlogan IS NOT NULL) AS has_slogan
FROM team_records r LEFT JOIN sl ON r.teamName = sl.teamName
WHERE r.teamName IS NOT NULL GROUP BY r.teamName
"""


def slogan_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Names with several slogan rows, and the value the lookup uses."""
    slogans = read_table(spark, folder, "team_slogans").filter(F.col("teamName").isNotNull())
    return (slogans.groupBy("teamName")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.max(F.struct("slogan_id", "teamSlogan"))["teamSlogan"].alias("winner"),
                 F.count_distinct("teamSlogan").alias("distinct_slogans"))
            .filter(F.col("rows") >= 2))


SLOGAN_KEY_CONFLICTS_SQL = """
SELECT s.teamName, s.rows, w.teamSlogan AS winner, s.distinct_slogans FROM (
  SELECT teamName, count(*) AS rows, count(DISTINCT teamSlogan) AS distinct_slogans,
         max(slogan_id) AS top_id
  FROM team_slogans WHERE teamName IS NOT NULL GROUP BY teamName HAVING count(*) >= 2) s
JOIN team_slogans w ON w.slogan_id = s.top_id
"""


def slogan_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every slogan row per exact team name in version order, with what it replaced.

    ``version`` counts a name's rows by slogan_id; ``changed`` is true when the
    slogan differs from the previous version (nulls compared as values);
    ``current`` marks the version the lookup uses.
    """
    from pyspark.sql import Window
    slogans = read_table(spark, folder, "team_slogans").filter(F.col("teamName").isNotNull())
    order = Window.partitionBy("teamName").orderBy("slogan_id")
    previous = F.lag("teamSlogan").over(order)
    latest = F.max("slogan_id").over(Window.partitionBy("teamName"))
    return slogans.select(
        "teamName", F.row_number().over(order).alias("version"), "slogan_id", "teamSlogan", "updated_at",
        previous.alias("previous_slogan"),
        F.when(F.row_number().over(order) == 1, F.lit(False))
        .otherwise(~previous.eqNullSafe(F.col("teamSlogan"))).alias("changed"),
        (F.col("slogan_id") == latest).alias("current"))


SLOGAN_HISTORY_SQL = """
SELECT teamName, row_number() OVER w AS version, slogan_id, teamSlogan, updated_at,
       lag(teamSlogan) OVER w AS previous_slogan,
       CASE WHEN row_number() OVER w = 1 THEN false
            ELSE lag(teamSlogan) OVER w IS DISTINCT FROM teamSlogan END AS changed,
       slogan_id = max(slogan_id) OVER (PARTITION BY teamName) AS current
FROM team_slogans WHERE teamName IS NOT NULL
WINDOW w AS (PARTITION BY teamName ORDER BY slogan_id)
"""


def serialize_team_records_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw record as compact JSON with all fields present, nulls written."""
    return _records(spark, folder).select("record_id", to_compact_json(raw_team_struct()).alias("json"))
