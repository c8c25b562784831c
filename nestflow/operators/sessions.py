"""Gap-based sessions per key without putting a whole key into one window.

A session is a maximal run of a key's events, in time order, whose
consecutive timestamps differ by at most ``gap``. Ordering all events of a
hot key in one window partition would send that key to a single task, so the
events are cut into (key, time bucket) partitions; each bucket learns the last
timestamp and the last session start of the key's earlier buckets from a
per-key summary that has one row per non-empty bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def sessionize(events: DataFrame, key: str, ts: str, gap_seconds: int, sums: list[str],
               bucket_seconds: int | None = None) -> DataFrame:
    """One row per session: key, session_start, session_end, messages and the summed columns.

    Buckets (default: the gap length) only decide how the work is spread; any
    size gives the same sessions. Smaller buckets mean smaller window
    partitions and more rows in the per-key bucket summary.
    """
    bucket_seconds = bucket_seconds or gap_seconds
    micros = F.unix_micros(F.col(ts))
    ev = events.select(key, ts, *sums).withColumn("_b", F.floor(micros / F.lit(bucket_seconds * 1_000_000)))
    within = Window.partitionBy(key, "_b").orderBy(ts)
    # Starts that can be decided inside a bucket (all but possibly its first event).
    ev = ev.withColumn("_prev", F.lag(ts).over(within))
    buckets = (ev.groupBy(key, "_b")
               .agg(F.max(ts).alias("_last"),
                    F.max(F.when(F.col("_prev").isNotNull()
                                 & (F.unix_micros(F.col(ts)) - F.unix_micros(F.col("_prev"))
                                    > gap_seconds * 1_000_000), F.col(ts))).alias("_inner_start"),
                    F.min(ts).alias("_first")))
    across = Window.partitionBy(key).orderBy("_b")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_prev_last", F.lag("_last").over(across))
    first_starts = (F.col("_prev_last").isNull()
                    | (F.unix_micros(F.col("_first")) - F.unix_micros(F.col("_prev_last"))
                       > gap_seconds * 1_000_000))
    buckets = buckets.withColumn("_bucket_start", F.greatest(
        F.when(first_starts, F.col("_first")), F.col("_inner_start")))
    buckets = buckets.withColumn("_carried", F.max("_bucket_start").over(earlier))
    joined = ev.join(buckets.select(key, "_b", "_prev_last", "_carried"), [key, "_b"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    is_start = prev.isNull() | (F.unix_micros(F.col(ts)) - F.unix_micros(prev) > gap_seconds * 1_000_000)
    running = F.max(F.when(is_start, F.col(ts))).over(within.rowsBetween(Window.unboundedPreceding, 0))
    tagged = joined.withColumn("session_start", F.coalesce(running, F.col("_carried")))
    return (tagged.groupBy(key, "session_start")
            .agg(F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("messages"),
                 *[F.sum(c).cast("bigint").alias(c) for c in sums]))
