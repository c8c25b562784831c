"""The season's team reports from every intake, each distinct report once, and the replay of malformed lines."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.arrays import int_or_zero
from nestflow.functions.jsoncols import raw_team_struct, to_compact_json
from nestflow.operators import parsing
from nestflow.operators import teams as tm
from nestflow.operators.failures import RunLabels, failure_rows
from nestflow.operators.routing import check, split
from nestflow.plans.jobs import flat_outcomes, stats_rows
from nestflow.session import store
from nestflow.sinks.tables import append_by_name, require_tables
from nestflow.streaming.topic import MESSAGE_KEYS

INTAKES = ["records", "feed", "documents", "topic"]


def intake_reports(records: DataFrame, lines: DataFrame, documents: DataFrame, messages: DataFrame) -> DataFrame:
    """``(intake, malformed, text, teamName, teamScore, scorers)`` of every report, however it arrived.

    Messages delivered again count once. Missing numbers are 0 in every intake, so that equal
    reports have equal values.
    """
    scorers = F.transform("scorers", lambda s: F.when(s.isNotNull(), F.struct(
        s["scorerFirstName"].alias("scorerFirstName"), s["scorerLastName"].alias("scorerLastName"),
        *[int_or_zero(s[n]).alias(n) for n in ("goals", "goalAssists", "games")])))
    typed = records.select(F.lit(False).alias("malformed"), F.lit(None).cast("string").alias("text"), "teamName",
                           int_or_zero(F.col("teamScore")).alias("teamScore"), scorers.alias("scorers"))
    once = messages.select(*MESSAGE_KEYS, "value").dropDuplicates(MESSAGE_KEYS)
    parsed = [typed, parsing.parse_team_lines(lines.select(F.col("line").alias("text")), "text"),
              parsing.explode_team_documents(documents.select("body"), "body", text="text"),
              parsing.parse_team_lines(once.select(F.col("value").alias("text")), "text")]
    return reduce(DataFrame.unionByName, [
        p.select(F.lit(name).alias("intake"), "malformed", F.when(F.col("malformed"), F.col("text")).alias("text"), *parsing.RAW_FIELDS)
        for name, p in zip(INTAKES, parsed)])


def load_season(spark: SparkSession, reports: DataFrame, slogans: DataFrame, *, failure_table: str,
                labels: RunLabels | None = None) -> DataFrame:
    """The transform over each distinct report, with how often every intake delivered it.

    ``reports`` comes from ``intake_reports``. Reports are the same when all their values agree,
    in order; they are matched by a SHA-256 of their JSON form, and copies are merged before they
    are shuffled. Malformed input goes to the existing ``failure_table`` at step ``Deserialize``.
    """
    require_tables(spark, failure_table)
    reports = store(reports, "reports")
    unusable = check(reports.filter("malformed"), [parsing.deserialize_rule("text")])
    append_by_name(spark, failure_table, failure_rows(split(unusable).failures, labels or RunLabels()))

    counts = [F.count(F.when(F.col("intake") == name, 1)).alias(f"in_{name}") for name in INTAKES]
    distinct = (reports.filter("not malformed").groupBy(F.sha2(to_compact_json(raw_team_struct()), 256).alias("digest"))
                .agg(F.any_value(raw_team_struct()).alias("report"), *counts).select("report.*", *[f"in_{n}" for n in INTAKES]))
    columns = [f"in_{name}" for name in INTAKES]
    flat = tm.team_stats(distinct, tm.slogan_table(slogans)).select(*tm.flat_stats(columns))
    return flat.select(*[c for c in flat.columns if c not in columns], *columns)


@dataclass
class Replay:
    """What a replay gave per letter and element, and the letters that are still open."""

    outcomes: DataFrame
    open_letters: DataFrame


def replay_letters(spark: SparkSession, letters: DataFrame, slogans: DataFrame, *, stats_table: str, failure_table: str,
                   labels: RunLabels | None = None) -> Replay:
    """Read malformed lines again, taking apart those that wrap their records in a JSON array.

    ``letters`` has ``line_id``, ``line`` and optionally ``attempts``. Each element is judged as a
    line. Good rows are appended to ``stats_table``, everything else to ``failure_table``; both
    must exist. ``open_letters`` has what is still malformed, one row per element with one more
    attempt: replaying those never loads a recovered record again.
    """
    require_tables(spark, stats_table, failure_table)
    labels = labels or RunLabels()
    tries = F.col("attempts") if "attempts" in letters.columns else F.lit(0)
    elements = parsing.explode_team_documents(letters.select("line_id", tries.alias("attempts"), "line"), "line",
                                              keep_empty=True, text="text")
    checked = check(elements, [parsing.deserialize_rule("text")])
    tagged = tm.team_stats(checked, tm.slogan_table(slogans))
    tagged = store(tagged.select("line_id", "element_pos", "attempts", "text", "malformed", "teamName", "teamScore",
                                 "failure", tm.STATS, tm.SLOGAN), "replay")
    result = split(tagged)
    append_by_name(spark, stats_table, stats_rows(result.output, labels))
    append_by_name(spark, failure_table, failure_rows(result.failures, labels))
    still = tagged.filter("malformed").select("line_id", F.col("text").alias("line"), (F.col("attempts") + 1).alias("attempts"))
    return Replay(flat_outcomes(tagged, ["line_id", "element_pos"]), still)
