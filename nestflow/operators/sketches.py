"""Bounded-memory summaries for whole-table questions.

* ``heavy_hitters``: Spark's frequent-items sketch.
* ``approx_distinct``: HyperLogLog++ over a null-aware 64-bit row digest.
* ``approx_quantiles``: Spark's percentile sketch.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_aware_digest(*cols: Column) -> Column:
    """64-bit digest of a tuple in which a null differs from every value.

    Spark's hash skips null inputs, so the null flags are hashed alongside the
    values: ``(a, null)`` and ``(null, a)`` get different digests.
    """
    return F.xxhash64(*cols, *[c.isNull() for c in cols])


def approx_distinct(cols: list[Column], rsd: float = 0.01) -> Column:
    """Aggregate column: approximate count of distinct tuples (nulls are values)."""
    return F.approx_count_distinct(null_aware_digest(*cols), rsd)


def heavy_hitters(df: DataFrame, col: str, min_share: float) -> DataFrame:
    """Values of ``col`` (null included) making up at least ``min_share`` of the rows.

    Spark's frequent-items sketch counts in one pass with bounded memory. A value is reported
    from 95% of the share on, so that the sketch's error hides none. Columns: the value column
    and ``records`` (the estimate).
    """
    kept = math.ceil(2 / min_share)
    top = df.agg(F.expr(f"approx_top_k({col}, {kept}, {50 * kept})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (top.select(F.explode("top").alias("t"), "total").filter(F.col("t.count") >= 0.95 * min_share * F.col("total"))
            .select(F.col("t.item").alias(col), F.col("t.count").alias("records")))


def approx_quantiles(values: Column, quantiles: list[float], accuracy: int = 10_000) -> Column:
    """Aggregate column: an array of approximate quantiles, rank error <= n / accuracy."""
    return F.percentile_approx(values, quantiles, accuracy)
