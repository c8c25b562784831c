"""Reports over the dead-letter table, and the replay of dead letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.render import failure_log_message, render_team_stats
from nestflow.operators import sampling
from nestflow.operators import teams as tm
from nestflow.operators.asof import next_later
from nestflow.operators.lookup import lookup
from nestflow.operators.parsing import deserialize_rule, parse_team_lines
from nestflow.operators.replay import parse_raw_team_text, parse_team_stats_text
from nestflow.operators.routing import FAILURE, Rule, check, failed
from nestflow.plans.history import day_of
from nestflow.schemas import FAILURE_COLUMNS
from nestflow.sources.tables import read_table


# Step and label of dead letters whose input text is in no known record form.
STEP_REPLAY = "Replay"
EXC_UNREADABLE = "UnreadableInputElement"


def _failures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "failure_log")


def failure_summary_by_step(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters per day, job, step and exception type."""
    return (_failures(spark, folder)
            .groupBy(day_of(F.col("dwhCreationDate")).alias("day"), "jobName", "pipelineStep",
                     "exceptionType")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.count_distinct("inputElement").alias("distinct_inputs")))


FAILURE_SUMMARY_BY_STEP_SQL = """
SELECT CAST(timezone('UTC', dwhCreationDate) AS DATE) AS day, jobName, pipelineStep, exceptionType,
       count(*) AS failures, count(DISTINCT inputElement) AS distinct_inputs
FROM failure_log GROUP BY 1, 2, 3, 4
"""


def failure_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, good stats rows against dead letters and the failure share."""
    good = (read_table(spark, folder, "stat_history").filter(F.col("ingestionDate").isNotNull())
            .groupBy(day_of(F.col("ingestionDate")).alias("day")).agg(F.count(F.lit(1)).alias("good")))
    bad = (_failures(spark, folder).filter(F.col("dwhCreationDate").isNotNull())
           .groupBy(day_of(F.col("dwhCreationDate")).alias("day")).agg(F.count(F.lit(1)).alias("failed")))
    both = good.join(bad, "day", "full_outer")
    g, f = F.coalesce(F.col("good"), F.lit(0)), F.coalesce(F.col("failed"), F.lit(0))
    return both.select("day", g.cast("bigint").alias("good"), f.cast("bigint").alias("failed"),
                       (f / (g + f)).cast("double").alias("failure_rate"))


FAILURE_RATE_BY_DAY_SQL = """
WITH g AS (SELECT CAST(timezone('UTC', ingestionDate) AS DATE) AS day, count(*) AS good FROM stat_history
           WHERE ingestionDate IS NOT NULL GROUP BY 1),
     f AS (SELECT CAST(timezone('UTC', dwhCreationDate) AS DATE) AS day, count(*) AS failed FROM failure_log
           WHERE dwhCreationDate IS NOT NULL GROUP BY 1)
SELECT coalesce(g.day, f.day) AS day, CAST(coalesce(good, 0) AS BIGINT) AS good,
       CAST(coalesce(failed, 0) AS BIGINT) AS failed,
       coalesce(failed, 0) / (coalesce(good, 0) + coalesce(failed, 0))::DOUBLE AS failure_rate
FROM g FULL OUTER JOIN f ON g.day = f.day
"""


def trace_signature(trace):
    """First line of a stack trace, trailing white space removed."""
    return F.regexp_replace(F.substring_index(trace, "\n", 1), r"\s+$", "")


def failure_trace_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters grouped by exception type and the headline of their trace."""
    return (_failures(spark, folder)
            .groupBy("exceptionType", trace_signature(F.col("stackTrace")).alias("signature"))
            .agg(F.count(F.lit(1)).alias("failures"), F.min("dwhCreationDate").alias("first_seen"),
                 F.max("dwhCreationDate").alias("last_seen")))


FAILURE_TRACE_SIGNATURES_SQL = r"""
SELECT exceptionType,
       regexp_replace(split_part(stackTrace, chr(10), 1), '\s+$', '') AS signature,
       count(*) AS failures, min(dwhCreationDate) AS first_seen, max(dwhCreationDate) AS last_seen
FROM failure_log GROUP BY 1, 2
"""


def failed_team_name(element):
    """Team name inside a rendered input: after ``teamName=``, up to ``, teamScore=``."""
    start = F.instr(element, "teamName=")
    rest = F.when(start > 0, F.substring(element, start + F.lit(9), F.length(element)))
    return F.when(F.instr(rest, ", teamScore=") > 0, F.substring_index(rest, ", teamScore=", 1))


def failing_team_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Team names that fail most, read from the failed inputs' text."""
    df = _failures(spark, folder).select(failed_team_name(F.col("inputElement")).alias("team"),
                                         "pipelineStep")
    return (df.filter(F.col("team").isNotNull()).groupBy("team")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.count_distinct("pipelineStep").alias("steps")))


FAILING_TEAM_RANKING_SQL = """
SELECT team, count(*) AS failures, count(DISTINCT pipelineStep) AS steps FROM (
  SELECT pipelineStep,
         CASE WHEN strpos(inputElement, 'teamName=') > 0
                   AND strpos(substr(inputElement, strpos(inputElement, 'teamName=') + 9),
                              ', teamScore=') > 0
              THEN substr(substr(inputElement, strpos(inputElement, 'teamName=') + 9), 1,
                          strpos(substr(inputElement, strpos(inputElement, 'teamName=') + 9),
                                 ', teamScore=') - 1) END AS team
  FROM failure_log) t
WHERE team IS NOT NULL GROUP BY team
"""


def failure_recovery_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Per team, how many dead letters a later load followed, the longest wait, and what is still open.

    A missing name (the text ``null`` or an empty one) never recovers.
    """
    team = failed_team_name(F.col("inputElement"))
    failures = (_failures(spark, folder).select(team.alias("team"), F.col("dwhCreationDate").alias("time"))
                .filter(F.col("team").isNotNull()).groupBy("team", "time").agg(F.count(F.lit(1)).alias("copies")))
    loads = read_table(spark, folder, "stat_history").select(F.col("teamName").alias("team"), F.col("ingestionDate").alias("time"))
    found = next_later(failures, loads.filter(~F.col("team").isin("null", "")), "team", "time")
    recovered = F.col("next_time").isNotNull()
    wait = F.unix_micros("next_time") - F.unix_micros("time")
    copies = F.col("copies")
    return found.groupBy("team").agg(
        F.sum(copies).alias("failures"), F.sum(F.when(recovered, copies).otherwise(0)).alias("recovered"),
        F.sum(F.when(recovered, 0).otherwise(copies)).alias("still_open"),
        F.floor(F.max(wait) / 1_000_000).cast("bigint").alias("longest_wait_seconds"),
        F.min(F.when(~recovered, F.col("time"))).alias("oldest_open"))


FAILURE_RECOVERY_BY_TEAM_SQL = """
WITH named AS (
  SELECT dwhCreationDate AS t, substr(inputElement, strpos(inputElement, 'teamName=') + 9) AS rest
  FROM failure_log WHERE strpos(inputElement, 'teamName=') > 0),
failures AS (SELECT t, substr(rest, 1, strpos(rest, ', teamScore=') - 1) AS team FROM named WHERE strpos(rest, ', teamScore=') > 0),
waits AS (
  SELECT team, t, (SELECT min(ingestionDate) FROM stat_history h WHERE h.teamName = f.team AND h.ingestionDate > f.t
                   AND f.team NOT IN ('null', '')) AS next
  FROM failures f)
SELECT team, count(*) AS failures, count(next) AS recovered, count(*) - count(next) AS still_open,
       CAST(floor(max(epoch_us(next) - epoch_us(t)) / 1000000) AS BIGINT) AS longest_wait_seconds,
       min(CASE WHEN next IS NULL THEN t END) AS oldest_open
FROM waits GROUP BY team
"""


def trace_letters(letters: DataFrame, lines: DataFrame, slogans: DataFrame) -> DataFrame:
    """Each distinct ``inputElement`` of the dead letters, with the feed line that it came from.

    ``letters`` are stored dead letters; those of a run over ``lines`` are added to them. A line is
    known by the text that its dead letter has or would have. Of several equal lines the earliest
    received one counts as the source. Texts are matched by their SHA-256, so that the texts of good
    lines are not shuffled.
    """
    parsed = check(parse_team_lines(lines, "line"), [deserialize_rule("line")])
    current = tm.slogan_table(slogans).filter(F.col(tm.SLOGAN).isNotNull()).select("teamName")
    tried = lookup(tm.compute_team_stats(parsed), current, "teamName", found="_has_slogan")
    rendered = tried.select("line_id", "file_path", "line_no", "received_at", (failed() | ~F.col("_has_slogan")).alias("_letter"),
                            F.coalesce(F.col(f"{FAILURE}.inputElement"), render_team_stats(F.col(tm.STATS))).alias("_text"))
    source = F.struct("received_at", "line_id", "file_path", "line_no")
    texts = rendered.select(F.sha2("_text", 256).alias("_digest"), F.when(F.col("_letter"), F.col("_text")).alias("inputElement"),
                            F.col("_letter").cast("int").alias("_letters"), source.alias("_source"))
    stored = letters.select(F.sha2("inputElement", 256).alias("_digest"), "inputElement", F.lit(1).alias("_letters"))
    return (texts.unionByName(stored, allowMissingColumns=True).groupBy("_digest")
            .agg(F.max("inputElement").alias("inputElement"), F.sum("_letters").alias("dead_letters"),
                 F.count("_source").alias("source_lines"), F.min("_source").alias("_first"))
            .filter(F.col("dead_letters") > 0)
            .select("inputElement", "dead_letters", "source_lines", "_first.line_id", "_first.file_path", "_first.line_no"))


def trace_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters of the failure table and of the feed, traced back to the feed's files and lines."""
    return trace_letters(_failures(spark, folder), read_table(spark, folder, "team_feed"), read_table(spark, folder, "team_slogans"))


def dedupe_failure_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct dead-letter row once, with how often it occurs."""
    return _failures(spark, folder).groupBy(*FAILURE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


DEDUPE_FAILURE_ROWS_SQL = """
SELECT featureName, pipelineStep, jobName, inputElement, exceptionType, stackTrace,
       componentType, dwhCreationDate, count(*) AS copies
FROM failure_log GROUP BY ALL
"""


def format_failure_log_text(spark: SparkSession, folder: str) -> DataFrame:
    """The error-log message of every dead-letter row."""
    return _failures(spark, folder).select(
        "pipelineStep", "exceptionType", "dwhCreationDate",
        failure_log_message(F.col("inputElement"), F.col("stackTrace")).alias("message"))


FORMAT_FAILURE_LOG_TEXT_SQL = """
SELECT pipelineStep, exceptionType, dwhCreationDate,
       'InputElement : ' || coalesce(inputElement, 'null') || chr(10) || 'StackTrace : '
         || coalesce(stackTrace, 'null') AS message
FROM failure_log
"""


def sample_failures_per_step(spark: SparkSession, folder: str, per_step: int = 50,
                             seed: int = 7) -> DataFrame:
    """A seeded random sample of up to ``per_step`` distinct dead letters per step."""
    rows = _failures(spark, folder).filter(F.col("pipelineStep").isNotNull()).select(*FAILURE_COLUMNS)
    return sampling.sample_per_group(rows, "pipelineStep", per_step, seed).select(*FAILURE_COLUMNS)


def replay_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters turned back into records and rerun with today's slogans.

    Raw-form inputs (``TeamStatsRaw(...)``, from the first two steps) go through
    the whole transform again; stats-form inputs (``TeamStats(...)``, from the
    slogan step) hold computed stats, so only the slogan step is rerun.
    Inputs in neither form are kept with step ``Replay`` so nothing is lost.
    Each input is parsed once and all rows go through one pass.
    """
    keys = ["replay_id", "failed_step", "failed_type"]
    failures = _failures(spark, folder).select(
        F.xxhash64(*FAILURE_COLUMNS).alias("replay_id"),
        F.col("pipelineStep").alias("failed_step"), F.col("exceptionType").alias("failed_type"),
        parse_raw_team_text(F.col("inputElement")).alias("_raw"),
        parse_team_stats_text(F.col("inputElement")).alias("_stats"))
    rows = failures.select(
        *keys, "_stats", F.col("_raw").isNotNull().alias("_is_raw"),
        F.coalesce(F.col("_raw.teamName"), F.col("_stats.teamName")).alias("teamName"),
        F.coalesce(F.col("_raw.teamScore"), F.col("_stats.teamScore")).alias("teamScore"),
        F.col("_raw.scorers").alias("scorers"))
    rows = check(rows, [Rule(STEP_REPLAY, EXC_UNREADABLE, ~F.col("_is_raw") & F.col("_stats").isNull())])
    computed = tm.compute_team_stats(rows, where=F.col("_is_raw"))
    computed = computed.withColumn(tm.STATS, F.coalesce(F.col(tm.STATS), F.col("_stats")))
    slogans = tm.slogan_table(read_table(spark, folder, "team_slogans"))
    return tm.add_slogan(computed, slogans).select(*tm.flat_stats(keys, keep_score_on_failure=False))
