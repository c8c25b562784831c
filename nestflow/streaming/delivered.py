"""Which topic offsets were processed before, kept as intervals.

Offsets of a partition arrive almost without gaps, so a few intervals say what a row for each
message would. They are cut at blocks of ``BLOCK`` offsets: no task orders more than one block at a
time, and a message is compared only with the intervals of its own. The intervals grow with
the gaps between offsets, by one for each full block, and not with the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.session import path_exists

KEYS = ["topic", "partition_no"]
BLOCK = 1 << 16
SCHEMA = "topic STRING, partition_no INT, block BIGINT, first_offset BIGINT, last_offset BIGINT"


def _block(size: int):
    return F.floor(F.col("msg_offset") / size).alias("block")


def unseen(messages: DataFrame, seen: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each message once, without those whose offset lies in one of the intervals."""
    placed = messages.dropDuplicates([*KEYS, "msg_offset"]).select("*", _block(block)).alias("m")
    same = F.expr("m.topic = s.topic and m.partition_no = s.partition_no and m.block = s.block "
                  "and m.msg_offset between s.first_offset and s.last_offset")
    return placed.join(seen.alias("s"), same, "left_anti").drop("block")


def with_offsets(seen: DataFrame, messages: DataFrame, block: int = BLOCK) -> DataFrame:
    """The intervals joined with the offsets of further messages."""
    points = messages.select(*KEYS, _block(block), F.col("msg_offset").alias("first_offset"), F.col("msg_offset").alias("last_offset"))
    order = Window.partitionBy(*KEYS, "block").orderBy("first_offset", "last_offset")
    before = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("first_offset") <= before + 1, 0).otherwise(1)
    runs = seen.unionByName(points).withColumn("apart", apart).withColumn("run", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy(*KEYS, "block", "run").agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
            .drop("run"))


def read_seen(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """What was processed before a batch. It stays the same when the batch is repeated."""
    path = _slot(folder, batch_id - 1)
    if batch_id and path_exists(spark, path):
        return spark.read.schema(SCHEMA).parquet(path)
    return spark.createDataFrame([], SCHEMA)


def write_seen(seen: DataFrame, folder: str, batch_id: int) -> None:
    """What was processed up to and with a batch. Only this and the state before it are kept."""
    seen.coalesce(max(1, seen.sparkSession.sparkContext.defaultParallelism)).write.mode("overwrite").parquet(_slot(folder, batch_id))


def _slot(folder: str, batch_id: int) -> str:
    return f"{folder}/{'even' if batch_id % 2 == 0 else 'odd'}"
