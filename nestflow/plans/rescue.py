"""Records whose team has no slogan only because its name is spelt differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.operators import teams as tm
from nestflow.operators.failures import RunLabels, failure_rows
from nestflow.operators.lookup import lookup
from nestflow.operators.routing import Rule, check, passed, split
from nestflow.plans.jobs import stats_rows
from nestflow.plans.records import canonical_team_name
from nestflow.schemas import EXC_ILLEGAL_ARGUMENT, MSG_NO_SLOGAN, STEP_SLOGAN
from nestflow.session import store
from nestflow.sinks.tables import append_by_name, require_tables


def known_spellings(names: DataFrame, slogans: DataFrame) -> DataFrame:
    """Per distinct ``teamName``: how many known names are alike, and one of them with its slogan.

    Names are alike if they differ only by case, surrounding white space or Unicode form. ``slogans``
    has one row per exact name.
    """
    canonical = canonical_team_name(F.col("teamName")).alias("_canonical")
    known = (slogans.select(F.struct(F.col("teamName").alias("matched_name"), F.col(tm.SLOGAN).alias("_slogan")).alias("_known"), canonical)
             .filter("_canonical != ''").groupBy("_canonical")
             .agg(F.count(F.lit(1)).alias("candidates"), F.min("_known").alias("_known")))
    return (names.select("teamName").distinct().select("teamName", canonical).join(known, "_canonical")
            .select("teamName", "candidates", "_known.*"))


def rescue_misnamed(spark: SparkSession, records: DataFrame, slogans: DataFrame, *, stats_table: str, failure_table: str,
                    labels: RunLabels | None = None) -> DataFrame:
    """Try the records without a slogan again under the one known name that theirs stands for.

    Rescued rows go to ``stats_table`` under the matched name, all others to ``failure_table``; both
    must exist. A name that could mean several known ones is never guessed. Returns one row per
    record tried, with ``record_id``, the number of ``candidates`` and the ``matched_name``.
    """
    require_tables(spark, stats_table, failure_table)
    labels = labels or RunLabels()
    current = tm.slogan_table(slogans)
    served = current.filter(F.col(tm.SLOGAN).isNotNull()).select("teamName")
    computed = tm.compute_team_stats(records.select("record_id", "teamName", "teamScore", "scorers").join(served, "teamName", "left_anti"))
    # Names are brought to one form once per spelling, not once per record.
    spellings = known_spellings(records.join(served, "teamName", "left_anti"), current)
    tried = lookup(computed.filter(passed()), spellings, "teamName").fillna(0, ["candidates"])
    lost = (F.col("candidates") != 1) | F.col("_slogan").isNull()
    tried = check(tried, [Rule(STEP_SLOGAN, EXC_ILLEGAL_ARGUMENT, lost, F.concat(F.lit(MSG_NO_SLOGAN), F.col("teamName")),
                               tm.render_team_stats(F.col(tm.STATS)))])
    tried = store(tried.select("record_id", "teamName", "teamScore", "candidates", "failure",
                               F.when(passed(), F.col("matched_name")).alias("matched_name"),
                               F.when(passed(), F.col(tm.STATS).withField(tm.SLOGAN, F.col("_slogan"))).alias(tm.STATS)), "rescue")
    result = split(tried)
    renamed = result.output.withColumn(tm.STATS, F.col(tm.STATS).withField("teamName", F.col("matched_name")))
    append_by_name(spark, stats_table, stats_rows(renamed, labels))
    append_by_name(spark, failure_table, failure_rows(result.failures, labels))
    flat = tried.select("matched_name", "candidates", *tm.flat_stats(["record_id"]))
    return flat.select("record_id", "teamName", "matched_name", "candidates", *flat.columns[4:])
