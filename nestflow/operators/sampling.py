"""Seeded per-group samples without gathering a group into one task.

Each row gets a deterministic pseudo-random rank from a seeded hash of its
content, so the sample does not depend on partitioning, and copies of a row
share a rank. Only distinct hashes are ranked, first per (group, salt) bucket and
then per group. The few rows with a chosen hash are found by a broadcast join and
deduplicated with partial aggregation, so copies never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALTS = 64


def sample_per_group(df: DataFrame, group: str, k: int, seed: int, *, salts: int = SALTS) -> DataFrame:
    """Up to ``k`` distinct rows per value of ``group``, chosen at random but reproducibly."""
    cols = [F.col(c) for c in df.columns]
    rank_key = F.xxhash64(F.lit(seed), *cols, *[c.isNull() for c in cols])
    keyed = df.withColumn("_r", rank_key).withColumn("_salt", F.pmod(F.col("_r"), F.lit(salts)))
    ranks = keyed.select(group, "_salt", "_r").distinct()
    for bucket in ([group, "_salt"], [group]):
        ranks = ranks.withColumn("_n", F.row_number().over(Window.partitionBy(*bucket).orderBy("_r"))).filter(F.col("_n") <= k).drop("_n")
    # At most k rows per group.
    chosen = F.broadcast(ranks.select(F.col(group).alias("_g"), F.col("_r").alias("_chosen")))
    return (keyed.join(chosen, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_r") == F.col("_chosen")))
            .select(*df.columns).distinct())
