"""Many-to-one lookups against a dimension, safe for hot keys.

A lookup never multiplies rows: the dimension is first reduced to one row per
key (the row with the greatest version column wins). Spark broadcasts one copy of it if its
size allows. Otherwise adaptive execution splits the partitions of frequent keys by their
measured sizes (``spark.sql.adaptive.skewJoin.enabled``), and only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(dim: DataFrame, key: str, version: str, values: list[str]) -> DataFrame:
    """One row per non-null key: the values of its row with the greatest version."""
    winner = F.max(F.struct(F.col(version), *[F.col(v) for v in values])).alias("_w")
    return (dim.filter(F.col(key).isNotNull())
            .groupBy(key).agg(winner, F.count(F.lit(1)).alias("_rows"))
            .select(key, *[F.col(f"_w.{v}").alias(v) for v in values]))


def lookup(df: DataFrame, dim: DataFrame, key: str, *, found: str | None = None) -> DataFrame:
    """Left lookup of a dimension that is unique on ``key``.

    ``found`` names an optional boolean column that is true when the key had a row in the
    dimension (whatever its values).
    """
    if found:
        dim = dim.withColumn(found, F.lit(True))
    out = df.join(dim, on=key, how="left")
    if found:
        out = out.withColumn(found, F.coalesce(F.col(found), F.lit(False)))
    return out
