"""Stored tables of a data folder, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# Tables whose rows carry nested scorer lists or JSON text, where per-row work dominates.
HEAVY_ROW_TABLES = frozenset({"team_records", "team_feed", "topic_messages", "team_documents"})


def read_table(spark: SparkSession, folder: str, name: str, *, spread: bool | None = None) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``.

    Tables with heavy rows are spread over the cores when they arrive as one
    split (see ``spread_small_input``); ``spread`` overrides that choice.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if spread if spread is not None else name in HEAVY_ROW_TABLES:
        return spread_small_input(df)
    return df


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a table that arrives as a single split over the cores.

    A table stored as one Parquet row group is read by one task, leaving the
    per-record JSON and array work on a single core. One split is at most one
    row group or one ``maxPartitionBytes`` chunk, so the added shuffle is
    small; tables in several splits are returned unchanged and get none.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if cores > 1 and df.rdd.getNumPartitions() == 1:
        return df.repartition(cores)
    return df


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"
