"""The team stats transform: validate, compute stats, add the slogan.

Per raw team record (``teamName``, ``teamScore``, ``scorers``) the transform
either produces the stats (total goals, top scorer, best passer, slogan) or
routes the record to the first step that rejects it:

==================  ================================  ===========================
step                exception                         condition
==================  ================================  ===========================
Validate fields     TeamStatsRawValidatorException    name null or exactly ""
Compute team stats  NullPointerException              list null or holds a null
Compute team stats  NoSuchElementException            list empty
Add team slogan     IllegalArgumentException          no slogan, or a null one
Add team slogan     IllegalStateException             the slogan source is unusable
==================  ================================  ===========================

All aggregates run inside one record's array, the lookup is a broadcast of
one row per team name, and other columns (ids, file coordinates) pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.functions.arrays import array_sum, first_max_by, has_null_element, int_or_zero
from nestflow.functions.render import render_raw_team, render_team_stats
from nestflow.functions.times import utc_day
from nestflow.operators import lookup as lk
from nestflow.operators.routing import FAILURE, Rule, check, passed
from nestflow.schemas import (EXC_ILLEGAL_ARGUMENT, EXC_ILLEGAL_STATE, EXC_NO_SUCH_ELEMENT,
                              EXC_NULL_POINTER, EXC_VALIDATOR, MSG_BAD_SLOGAN_FILE,
                              MSG_EMPTY_NAME, MSG_NO_SLOGAN, STEP_COMPUTE, STEP_SLOGAN,
                              STEP_VALIDATE)

STATS = "stats"
SLOGAN = "teamSlogan"


def raw_element() -> Column:
    """Rendered raw record, the ``inputElement`` of the first two steps."""
    return render_raw_team(F.col("teamName"), F.col("teamScore"), F.col("scorers"))


def name_is_invalid() -> Column:
    name = F.col("teamName")
    return name.isNull() | (name == "")


def scorers_null_or_holey() -> Column:
    scorers = F.col("scorers")
    return scorers.isNull() | F.coalesce(has_null_element(scorers), F.lit(False))


def scorers_empty() -> Column:
    return F.size(F.col("scorers")) == 0


def usable_scorers() -> Column:
    """Scorer list non-null, non-empty and without null elements."""
    return ~scorers_null_or_holey() & ~scorers_empty()


def validate_rules() -> list[Rule]:
    return [Rule(STEP_VALIDATE, EXC_VALIDATOR, name_is_invalid(),
                 F.lit(MSG_EMPTY_NAME), raw_element())]


def compute_rules() -> list[Rule]:
    return [Rule(STEP_COMPUTE, EXC_NULL_POINTER, scorers_null_or_holey(), None, raw_element()),
            Rule(STEP_COMPUTE, EXC_NO_SUCH_ELEMENT, scorers_empty(), None, raw_element())]


def top_scorer(p: Column) -> Column:
    """Top-scorer struct of the winning scorer element ``p``."""
    return F.struct(p["scorerFirstName"].alias("firstName"), p["scorerLastName"].alias("lastName"),
                    int_or_zero(p["goals"]).alias("goals"), int_or_zero(p["games"]).alias("games"))


def best_passer(p: Column) -> Column:
    """Best-passer struct of the winning scorer element ``p``."""
    return F.struct(p["scorerFirstName"].alias("firstName"), p["scorerLastName"].alias("lastName"),
                    int_or_zero(p["goalAssists"]).alias("goalAssists"),
                    int_or_zero(p["games"]).alias("games"))


def stats_struct(top: Column, best: Column) -> Column:
    """The nested stats record of a raw team, slogan still null, from its two winners."""
    return F.struct(
        F.col("teamName").alias("teamName"),
        int_or_zero(F.col("teamScore")).alias("teamScore"),
        array_sum(F.col("scorers"), "goals").alias("teamTotalGoals"),
        F.lit(None).cast("string").alias("teamSlogan"),
        top_scorer(top).alias("topScorerStats"),
        best_passer(best).alias("bestPasserStats"),
    )


def compute_team_stats(raw: DataFrame, where: Column | None = None) -> DataFrame:
    """Validate and compute: raw columns plus ``failure`` and nested ``stats``.

    Each winner is searched for once, in its own projection; its fields are
    then read from that one element. With ``where``, only the rows it selects
    are validated and computed; the others keep their failure and get no stats.
    """
    rules = validate_rules() + compute_rules()
    if where is not None:
        rules = [Rule(r.step, r.exception, where & r.when, r.message, r.element) for r in rules]
    df = check(raw, rules)
    scorers = F.col("scorers")
    df = df.withColumns({"_top": F.when(passed(), first_max_by(scorers, "goals")),
                         "_best": F.when(passed(), first_max_by(scorers, "goalAssists"))})
    selected = passed() if where is None else passed() & where
    stats = F.when(selected, stats_struct(F.col("_top"), F.col("_best")))
    return df.select(*[c for c in df.columns if c not in ("_top", "_best")], stats.alias(STATS))


def slogan_table(slogans: DataFrame) -> DataFrame:
    """One (teamName, teamSlogan) per exact name: the row with the greatest slogan_id."""
    return lk.latest_per_key(slogans, "teamName", "slogan_id", [SLOGAN])


def add_slogan(df: DataFrame, slogan_map: DataFrame | None) -> DataFrame:
    """The slogan step over the output of ``compute_team_stats``.

    ``slogan_map`` has one row per ``teamName`` with ``teamSlogan``. Pass None
    when the slogan source could not be read: every record still standing then
    fails with ``IllegalStateException``.
    """
    stats_text = render_team_stats(F.col(STATS))
    if slogan_map is None:
        df = df.withColumn(SLOGAN, F.lit(None).cast("string"))
        rule = Rule(STEP_SLOGAN, EXC_ILLEGAL_STATE, F.lit(True), F.lit(MSG_BAD_SLOGAN_FILE),
                    stats_text)
    else:
        df = lk.lookup(df, slogan_map.select("teamName", SLOGAN), "teamName")
        rule = Rule(STEP_SLOGAN, EXC_ILLEGAL_ARGUMENT, F.col(SLOGAN).isNull(),
                    F.concat(F.lit(MSG_NO_SLOGAN), F.col("teamName")), stats_text)
    df = check(df, [rule])
    return df.withColumns({STATS: F.when(passed(), F.col(STATS).withField(SLOGAN, F.col(SLOGAN))),
                           SLOGAN: F.when(passed(), F.col(SLOGAN))})


def team_stats(raw: DataFrame, slogan_map: DataFrame | None) -> DataFrame:
    """The whole transform: raw columns plus ``failure``, ``stats`` and ``teamSlogan``."""
    return add_slogan(compute_team_stats(raw), slogan_map)


def outputs_only(tagged: DataFrame, keys: list[str]) -> DataFrame:
    """The transform's result without its inputs: what the sinks and flat outputs read.

    Persist this rather than the whole tagged frame, so a cached batch holds
    no raw JSON text or scorer lists.
    """
    return tagged.select(*keys, "teamName", "teamScore", FAILURE, STATS, SLOGAN)


def flat_stats(keys: list[str], *, keep_score_on_failure: bool = True) -> list[Column]:
    """Flat output columns of the transform after the given key columns.

    Failed rows keep their name and score (a missing score reads as 0) and have
    null stats; ``keep_score_on_failure`` False nulls the score too, as for rows
    that could not be parsed.
    """
    s = F.col(STATS)
    score = int_or_zero(F.col("teamScore"))
    return [*[F.col(k) for k in keys],
            F.col("teamName"),
            F.col(f"{FAILURE}.pipelineStep").alias("pipelineStep"),
            F.col(f"{FAILURE}.exceptionType").alias("exceptionType"),
            (score if keep_score_on_failure else F.col("teamScore")).alias("teamScore"),
            s["teamTotalGoals"].alias("teamTotalGoals"),
            s["teamSlogan"].alias("teamSlogan"),
            s["topScorerStats"]["firstName"].alias("top_first_name"),
            s["topScorerStats"]["lastName"].alias("top_last_name"),
            s["topScorerStats"]["goals"].alias("top_goals"),
            s["topScorerStats"]["games"].alias("top_games"),
            s["bestPasserStats"]["firstName"].alias("best_first_name"),
            s["bestPasserStats"]["lastName"].alias("best_last_name"),
            s["bestPasserStats"]["goalAssists"].alias("best_assists"),
            s["bestPasserStats"]["games"].alias("best_games")]


def stats_table_row(stats: Column, ingestion_date: Column) -> list[Column]:
    """Columns of the stats table for a nested stats struct and a run stamp."""
    top, best = stats["topScorerStats"], stats["bestPasserStats"]
    return [stats["teamName"].alias("teamName"),
            stats["teamScore"].cast("bigint").alias("teamScore"),
            stats["teamTotalGoals"].cast("bigint").alias("teamTotalGoals"),
            stats["teamSlogan"].alias("teamSlogan"),
            F.struct(top["firstName"].alias("firstName"), top["lastName"].alias("lastName"),
                     top["goals"].cast("bigint").alias("goals"),
                     top["games"].cast("bigint").alias("games")).alias("topScorerStats"),
            F.struct(best["firstName"].alias("firstName"), best["lastName"].alias("lastName"),
                     best["goalAssists"].cast("bigint").alias("goalAssists"),
                     best["games"].cast("bigint").alias("games")).alias("bestPasserStats"),
            ingestion_date.cast("timestamp").alias("ingestionDate"),
            utc_day(ingestion_date.cast("timestamp")).alias("ingestionDay")]
