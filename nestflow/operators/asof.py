"""As-of joins: for each row, the next later time at which another table has the same key.

Times are cut into buckets. Within a bucket, rows and times of a key are put in order together;
what lies beyond it comes from one value per key and bucket, the earliest time in any later bucket.
So a frequent key is spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_later(rows: DataFrame, others: DataFrame, key: str, time: str, bucket_seconds: int = 86_400) -> DataFrame:
    """``rows`` with ``next_time``, the earliest strictly later ``time`` of ``others`` with the same ``key``.

    Both tables have the columns ``key`` and ``time``. ``next_time`` is null if there is none, or
    if the row's own key or time is null. Repeated rows stay; repeated times count once.
    """
    bucket = F.floor(F.unix_micros(time) / (bucket_seconds * 1_000_000)).alias("_bucket")
    times = others.filter(F.col(key).isNotNull() & F.col(time).isNotNull()).select(key, time).distinct().select("*", bucket)
    placed = rows.select(F.struct("*").alias("_row"), key, time, bucket)

    # Latest first, so that each frame only grows. Times are compared as numbers, ties left out.
    onward = Window.partitionBy(key, "_bucket").orderBy(-F.unix_micros(time)).rangeBetween(Window.unboundedPreceding, -1)
    both = placed.withColumn("_other", F.lit(None).cast("timestamp")).unionByName(
        times.withColumn("_other", F.col(time)), allowMissingColumns=True)
    within = both.withColumn("_near", F.min("_other").over(onward)).filter("_row is not null")

    buckets = both.groupBy(key, "_bucket").agg(F.min("_other").alias("_first"))
    after = Window.partitionBy(key).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.withColumn("_far", F.min("_first").over(after)).filter("_far is not null").select(key, "_bucket", "_far")
    found = F.when(F.col(time).isNotNull() & F.col(key).isNotNull(), F.coalesce("_near", "_far"))
    return within.join(carried, [key, "_bucket"], "left").select("_row.*", found.alias("next_time"))
