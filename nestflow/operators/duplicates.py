"""Exact duplicate detection that shuffles wide rows only when they may repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.operators.sketches import null_aware_digest


def repeated_digests(df: DataFrame, content: list[Column]) -> DataFrame:
    """Rows of ``df`` that may have a copy: those whose 64-bit content digest repeats.

    The digest count shuffles 8 bytes per row. Equal digests of different content are always
    separated by the caller's exact grouping.
    """
    keyed = df.withColumn("_digest", null_aware_digest(*content))
    repeated = (keyed.groupBy("_digest").agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") >= 2).select("_digest"))
    return keyed.join(repeated, "_digest", "left_semi").drop("_digest")
