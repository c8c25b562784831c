"""Readers for files as they are stored: JSON lines and whole JSON documents.

* ``read_lines``: one row per text line, split across tasks like any text
  file; each row carries its file path.
* ``read_numbered_lines``: the same with 1-based line numbers.
* ``read_documents``: one row per file holding its whole text, for files that
  each hold one JSON document (an array of teams, a slogan object).
* ``read_team_json_lines``: typed raw team records from JSON-lines files. By
  default a malformed line fails the whole read, as a strict loader does;
  ``strict=False`` marks it instead so the job can dead-letter it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.operators import parsing


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_path, line)`` for every line of the text files under ``path``."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_path"),
                                        F.col("value").alias("line"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(file_path, body)``: each file's whole text."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("body"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_path, line_no, line)`` with 1-based line numbers; large files are read by several tasks.

    Spark reads a file in blocks and keeps the order of lines inside each. The lines of all blocks
    are counted first; a line's number is its place in its block after those of the blocks before.
    Lines end at line feeds, and a carriage return before one is dropped.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_place"), F.regexp_replace("value", r"\r$", "").alias("line"))
    blocks = lines.groupBy("file_path", "_block").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select("file_path", "_block", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (lines.join(shifts, ["file_path", "_block"])
            .select("file_path", (F.col("_place") + F.col("_shift") + 1).cast("int").alias("line_no"), "line"))


def fail_on(condition: Column, message: Column) -> Column:
    """A filter predicate that stops the job with ``message`` on the first matching row.

    It sits in a filter, not a projection, so that column pruning cannot
    remove it from a plan whose output does not use the checked column.
    """
    return F.when(condition, F.raise_error(message)).otherwise(F.lit(True))


def read_team_json_lines(spark: SparkSession, path: str, *, strict: bool = True) -> DataFrame:
    """Typed raw team records, one per line, with ``file_path`` and ``malformed``."""
    parsed = parsing.parse_team_lines(read_lines(spark, path), "line")
    if strict:
        message = F.concat(F.lit("Error Json deserialization: "), F.col("file_path"), F.lit(": "),
                           F.coalesce(F.col("line"), F.lit("null")))
        parsed = parsed.filter(fail_on(F.col("malformed"), message))
    return parsed
