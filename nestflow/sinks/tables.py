"""Appends to existing catalog tables, by column name, never creating them.

Writes go through ``INSERT INTO ... BY NAME`` so that columns and nested
struct fields land by name; a positional insert can silently swap two string
fields of the same type. A missing table is an error, never created on the
fly, and a job checks all its targets before writing any of them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.session import store
from nestflow.schemas import FAILURE_TABLE_DDL, STATS_TABLE_DDL

# Size of the files that a compacted day is written in: what Spark reads as one split.
FILE_BYTES = 128 << 20


class MissingTableError(RuntimeError):
    """A target table of an append does not exist."""


def create_stats_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the nested stats table, partitioned by the UTC day of ``ingestionDate``."""
    spark.sql(f"CREATE TABLE {name} ({STATS_TABLE_DDL}) USING parquet "
              f"PARTITIONED BY (ingestionDay) LOCATION '{location}'")


def create_failure_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the dead-letter table."""
    spark.sql(f"CREATE TABLE {name} ({FAILURE_TABLE_DDL}) USING parquet LOCATION '{location}'")


def require_tables(spark: SparkSession, *names: str) -> None:
    """Raise ``MissingTableError`` unless every named table exists."""
    missing = [n for n in names if not spark.catalog.tableExists(n)]
    if missing:
        raise MissingTableError(f"target tables do not exist: {', '.join(missing)}")


def _view(df: DataFrame) -> str:
    name = f"nestflow_rows_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(name)
    return name


def append_by_name(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Append ``rows`` to an existing table, matching columns and struct fields by name."""
    require_tables(spark, table)
    view = _view(rows)
    try:
        spark.sql(f"INSERT INTO {table} BY NAME SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def overwrite_day(spark: SparkSession, table: str, rows: DataFrame, day: dt.date) -> None:
    """Replace the ``ingestionDay`` partition ``day`` of ``table`` with ``rows``.

    Other partitions are untouched, so a rerun of the same run gives the same
    table. Every row must belong to ``day``.
    """
    require_tables(spark, table)
    view = _view(rows.drop("ingestionDay"))
    try:
        spark.sql(f"INSERT OVERWRITE {table} PARTITION (ingestionDay = DATE'{day.isoformat()}') "
                  f"BY NAME SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def replace_days(spark: SparkSession, table: str, rows: DataFrame, days: list[dt.date | None]) -> None:
    """Replace the ``ingestionDay`` partitions ``days`` of ``table`` with ``rows``, in one write.

    Every row must belong to one of the days (None is the partition without a day). A day without
    rows ends up empty, and all other days keep their files. The rows are written to the shared
    folder first, so they may come from the table itself; a run that stops halfway is repaired by
    running it again.
    """
    require_tables(spark, table)
    rows = store(rows, "days")
    filled = {r[0] for r in rows.select("ingestionDay").distinct().collect()}
    view, mode = _view(rows), "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    try:
        spark.conf.set(mode, "dynamic")
        spark.sql(f"INSERT OVERWRITE {table} BY NAME SELECT * FROM {view}")
    finally:
        spark.conf.set(mode, before)
        spark.catalog.dropTempView(view)
    stored = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for day in days:
        if day not in filled and f"ingestionDay={day}" in stored:
            overwrite_day(spark, table, rows.filter("false"), day)


def update_days(spark: SparkSession, table: str, updated: DataFrame, changed: str) -> list[dt.date | None]:
    """Write updated rows back to ``table``, rewriting only the days that hold a changed one.

    ``updated`` has every row of the table with its new values and a boolean column ``changed``.
    Returns the rewritten days.
    """
    days = [r[0] for r in updated.filter(changed).select("ingestionDay").distinct().collect()]
    if days:
        day = F.col("ingestionDay")
        touched = day.isin([d for d in days if d]) | (day.isNull() if None in days else F.lit(False))
        replace_days(spark, table, updated.filter(touched).drop(changed), days)
    return days


def append_missing(spark: SparkSession, table: str, rows: DataFrame, stamp: str) -> None:
    """Append the rows that ``table`` lacks: what an earlier, interrupted append of them left out.

    Rows are told from others by their time ``stamp``, which all rows of one append share and no
    other append uses. Equal rows are counted, not merged.
    """
    require_tables(spark, table)
    keys = [c for c in (stamp, "ingestionDay") if c in rows.columns]
    present = spark.table(table).join(F.broadcast(rows.select(*keys).distinct()), keys, "left_semi")
    append_by_name(spark, table, store(rows.exceptAll(present.select(*rows.columns)), "missing"))


def compact_day(spark: SparkSession, table: str, day: dt.date, files: int | None = None, *,
                file_bytes: int = FILE_BYTES) -> None:
    """Rewrite one ``ingestionDay`` partition of ``table`` into fewer files, keeping every row.

    The size of the partition sets their number, one for each ``file_bytes``, so that a task's share
    stays the same however large the day is; ``files`` asks for a fixed number instead. The rows are
    written to the shared folder first, as Spark will not overwrite a table while reading it.
    """
    require_tables(spark, table)
    rows = store(spark.table(table).filter(F.col("ingestionDay") == F.lit(day)), "compaction")
    if files is None:
        stored = rows.select("_metadata.file_path", "_metadata.file_size").distinct()
        size = stored.agg(F.sum("file_size")).first()[0] or 0
        rows = rows.coalesce(max(1, -(-size // file_bytes)))
    else:
        rows = rows.repartition(files)
    overwrite_day(spark, table, rows, day)
