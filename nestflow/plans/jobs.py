"""The batch jobs: JSON lines or documents in, stats rows and dead letters out.

``run_batch_job`` is the whole job: it parses the lines, runs the guarded
chain once, and fans the single tagged result out to three sinks (stats
table, dead-letter table, error log). The result is written once to the shared
folder; the three sinks, the counts and the returned outcomes read it from there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.operators import parsing
from nestflow.operators import teams as tm
from nestflow.operators.failures import RunLabels, failure_rows
from nestflow.operators.routing import FAILURE, Rule, check, failed, passed, split, union_failures
from nestflow.plans.feeds import slogan_singleton_rows
from nestflow.schemas import (EXC_MALFORMED, MSG_MALFORMED, STEP_COMPUTE, STEP_DESERIALIZE,
                              STEP_SLOGAN, STEP_VALIDATE)
from nestflow.session import scratch_path, store
from nestflow.sinks import logs
from nestflow.sinks.tables import append_by_name, require_tables
from nestflow.sources.tables import read_table


def malformed_element_rule() -> Rule:
    """A document or array element that is not a usable team object."""
    return Rule(STEP_DESERIALIZE, EXC_MALFORMED, F.col("malformed"), F.lit(MSG_MALFORMED))


def line_outcomes(lines: DataFrame, text: str, slogan_map: DataFrame | None) -> DataFrame:
    """Parse JSON text rows and run the transform; malformed rows fail at ``Deserialize``."""
    parsed = check(parsing.parse_team_lines(lines, text), [parsing.deserialize_rule(text)])
    return tm.team_stats(parsed, slogan_map)


def flat_outcomes(tagged: DataFrame, keys: list[str]) -> DataFrame:
    """Flat team columns after ``keys``; unparsable rows have null name and score."""
    return tagged.select(*tm.flat_stats(keys, keep_score_on_failure=False))


def team_stats_batch(lines: DataFrame, slogans: DataFrame, labels: RunLabels | None = None) -> DataFrame:
    """Per feed line: the team columns of the transform and the run's ``ingestionDate``."""
    labels = labels or RunLabels()
    tagged = line_outcomes(lines, "line", tm.slogan_table(slogans))
    return flat_outcomes(tagged, ["line_id"]).withColumn(
        "ingestionDate", F.lit(labels.run_time).cast("timestamp"))


@dataclass
class BatchRun:
    """What a run produced: per-line outcomes and the row count of each outcome."""

    outcomes: DataFrame
    counts: dict[str, int]


def stats_rows(good: DataFrame, labels: RunLabels) -> DataFrame:
    """Stats-table rows (wide ints, nested winners, run stamp and day) of good rows."""
    return good.select(*tm.stats_table_row(F.col(tm.STATS), F.lit(labels.run_time)))


def run_batch_job(spark: SparkSession, lines: DataFrame, slogans: DataFrame | None, *, stats_table: str,
                  failure_table: str, log_dir: str, labels: RunLabels | None = None,
                  slogan_map: DataFrame | None = None) -> BatchRun:
    """The whole batch job over ``lines`` (``line_id``, ``line``) and the slogan table.

    Pass ``slogan_map`` (one row per ``teamName``) instead of ``slogans`` when
    the slogans come from a file; with neither, the slogan source counts as
    unusable and every record that reaches the slogan step fails there.
    Both target tables must exist; nothing is written otherwise.
    """
    labels = labels or RunLabels()
    require_tables(spark, stats_table, failure_table)
    lookup_map = slogan_map if slogan_map is not None else (
        tm.slogan_table(slogans) if slogans is not None else None)
    tagged = store(tm.outputs_only(line_outcomes(lines, "line", lookup_map), ["line_id"]), "outcomes")
    result = split(tagged)
    append_by_name(spark, stats_table, stats_rows(result.output, labels))
    audit = failure_rows(result.failures, labels)
    append_by_name(spark, failure_table, audit)
    logs.write_error_log(audit, log_dir)
    counts = outcome_counts(tagged)
    outcomes = flat_outcomes(tagged, ["line_id"]).withColumn(
        "ingestionDate", F.lit(labels.run_time).cast("timestamp"))
    return BatchRun(outcomes, counts)


def run_batch_job_from_files(spark: SparkSession, lines_path: str, slogan_file: str, *, stats_table: str,
                             failure_table: str, log_dir: str, labels: RunLabels | None = None) -> BatchRun:
    """The batch job reading its two inputs from files.

    ``lines_path`` holds JSON-lines team files; a line's id is its position in
    the read (stable for a given set of files). ``slogan_file`` is the one-line
    JSON object of team name to slogan; if it is unusable (zero or several
    lines, not an object of strings), every record reaching the slogan step
    fails with ``IllegalStateException``.
    """
    labels = labels or RunLabels()
    from nestflow.sources import files
    lines = files.read_lines(spark, lines_path).withColumn("line_id", F.monotonically_increasing_id())
    docs = files.read_documents(spark, slogan_file).withColumn("file_id", F.lit(0).cast("bigint"))
    slogan_map = slogan_file_map(docs.select("file_id", "body"), 0)
    return run_batch_job(spark, lines.select("line_id", "line"), None, stats_table=stats_table,
                         failure_table=failure_table, log_dir=log_dir, labels=labels, slogan_map=slogan_map)


def outcome_counts(tagged: DataFrame) -> dict[str, int]:
    """Good rows and failures per step, in one aggregation."""
    step = F.col(f"{FAILURE}.pipelineStep")
    row = tagged.agg(
        F.count(F.lit(1)).alias("input_lines"),
        F.count(F.when(passed(), 1)).alias("good_rows"),
        *[F.count(F.when(step == s, 1)).alias(n) for s, n in _STEP_COUNTS]).first()
    return row.asDict()


_STEP_COUNTS = [(STEP_DESERIALIZE, "failed_deserialize"), (STEP_VALIDATE, "failed_validate"),
                (STEP_COMPUTE, "failed_compute"), (STEP_SLOGAN, "failed_slogan")]


def run_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """One row auditing a run over the whole feed: every line is one good row or one failure."""
    lines = read_table(spark, folder, "team_feed").select("line_id", "line")
    tagged = line_outcomes(lines, "line", tm.slogan_table(read_table(spark, folder, "team_slogans")))
    step = F.col(f"{FAILURE}.pipelineStep")
    return tagged.agg(
        F.count(F.lit(1)).alias("input_lines"),
        F.count(F.when(passed(), 1)).alias("good_rows"),
        *[F.count(F.when(step == s, 1)).alias(n) for s, n in _STEP_COUNTS])


def team_stats_from_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The transform over files that each hold one JSON array of raw team records."""
    docs = read_table(spark, folder, "team_documents").select("doc_id", "body")
    elements = check(parsing.explode_team_documents(docs, "body"), [malformed_element_rule()])
    tagged = tm.team_stats(elements, tm.slogan_table(read_table(spark, folder, "team_slogans")))
    return flat_outcomes(tagged, ["doc_id", "element_pos"])


def slogan_file_map(files: DataFrame, file_id: int) -> DataFrame | None:
    """The slogan map of one stored file read as a one-line side input, or None if unusable."""
    rows = slogan_singleton_rows(files.filter(F.col("file_id") == F.lit(file_id)).select("file_id", "body"))
    first = rows.select("ok").first()
    if first is None or not first["ok"]:
        return None
    return rows.select("teamName", "teamSlogan")


def latest_slogan_file(files: DataFrame) -> int:
    """The most recently written slogan file (greatest file_id on a tie)."""
    return files.orderBy(F.col("written_at").desc_nulls_last(), F.col("file_id").desc()).first()["file_id"]


def team_stats_with_slogan_file(spark: SparkSession, folder: str, file_id: int | None = None) -> DataFrame:
    """The transform with slogans from one stored slogan file (default: the latest written).

    An unusable file fails every record that reaches the slogan step with
    ``IllegalStateException``, as the one-line side input demands.
    """
    files = read_table(spark, folder, "slogan_files")
    file_id = latest_slogan_file(files) if file_id is None else file_id
    tagged = tm.team_stats(read_table(spark, folder, "team_records"), slogan_file_map(files, file_id))
    return tagged.select(*tm.flat_stats(["record_id"]))


def _source_failures(tagged: DataFrame, source: str, source_id) -> DataFrame:
    return tagged.filter(failed()).select(
        F.lit(source).alias("source"), source_id.alias("source_id"),
        F.col(f"{FAILURE}.pipelineStep").alias("pipelineStep"),
        F.col(f"{FAILURE}.exceptionType").alias("exceptionType"))


def failures_union(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters of every intake (records, feed lines, topic messages), duplicates kept."""
    slogans = tm.slogan_table(read_table(spark, folder, "team_slogans"))
    records = tm.team_stats(read_table(spark, folder, "team_records"), slogans)
    feed = line_outcomes(read_table(spark, folder, "team_feed").select("line_id", "line"), "line", slogans)
    topic = line_outcomes(read_table(spark, folder, "topic_messages")
                          .select("partition_no", "msg_offset", "value"), "value", slogans)
    return union_failures(
        _source_failures(records, "records", F.col("record_id").cast("string")),
        _source_failures(feed, "feed", F.col("line_id").cast("string")),
        _source_failures(topic, "topic", F.concat_ws(":", F.col("partition_no").cast("string"),
                                                     F.col("msg_offset").cast("string"))))


def format_failure_rows(spark: SparkSession, folder: str, labels: RunLabels | None = None) -> DataFrame:
    """The dead-letter rows a run over the typed records would append."""
    labels = labels or RunLabels()
    tagged = tm.team_stats(read_table(spark, folder, "team_records"),
                           tm.slogan_table(read_table(spark, folder, "team_slogans")))
    return failure_rows(split(tagged).failures, labels)


def failure_error_log(spark: SparkSession, folder: str, labels: RunLabels | None = None) -> DataFrame:
    """Write the run's error log from the executors, then read it back."""
    labels = labels or RunLabels()
    log_dir = scratch_path(spark, "error-log")
    logs.write_error_log(format_failure_rows(spark, folder, labels), log_dir)
    return logs.read_error_log(spark, log_dir)


def feed_file_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed file: lines, outcome of each step, and how late the file arrived.

    The file's date is the ``yyyy/MM/dd`` part of its path; ``days_late`` is how
    many UTC days after that date its first line was received.
    """
    from nestflow.functions.times import utc_day
    feed = read_table(spark, folder, "team_feed").select("line_id", "file_path", "line", "received_at")
    tagged = line_outcomes(feed, "line", tm.slogan_table(read_table(spark, folder, "team_slogans")))
    step = F.col(f"{FAILURE}.pipelineStep")
    per_file = tagged.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(passed(), 1)).alias("good_rows"),
        *[F.count(F.when(step == s, 1)).alias(n) for s, n in _STEP_COUNTS],
        F.min("received_at").alias("received_at"))
    path_day = F.to_date(F.regexp_extract("file_path", r"(\d{4}/\d{2}/\d{2})", 1), "yyyy/MM/dd")
    return per_file.select("*", path_day.alias("file_day")).withColumn(
        "days_late", F.datediff(utc_day("received_at"), F.col("file_day")))


FEED_FILE_HEALTH_COUNTS_SQL = """
SELECT file_path, count(*) AS lines, min(received_at) AS received_at
FROM team_feed GROUP BY file_path
"""


def json_line_file_outcomes(spark: SparkSession, path: str, slogans: DataFrame) -> DataFrame:
    """Per line of the JSON-lines files under ``path``: the team columns of the transform.

    Lines are keyed by the file they came from and their 1-based line number,
    read from the files themselves.
    """
    from nestflow.sources import files
    lines = files.read_numbered_lines(spark, path)
    tagged = line_outcomes(lines, "line", tm.slogan_table(slogans))
    return flat_outcomes(tagged, ["file_path", "line_no"])
