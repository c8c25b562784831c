"""Tables that a stream keeps up to date, with one row per key.

Each micro-batch merges its rows into the table and writes the result beside the one before, so a
reader always finds a whole table, and a batch repeated after a crash starts from the same one.
The work of a batch grows with the number of keys, not with the messages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.session import path_exists

VERSION = "version"


def newest(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the row that is greatest by ``order``; null is less than any value."""
    values = [c for c in rows.columns if c not in keys and c not in order]
    return (rows.groupBy(*keys).agg(F.max(F.struct(*order, *values)).alias("_row"))
            .select(*[F.col(c) if c in keys else F.col(f"_row.{c}") for c in rows.columns]))


def run_latest_per_key(rows: DataFrame, keys: list[str], order: list[str], out: str) -> None:
    """Merge everything that a stream has now into the table under ``out``.

    The order of arrival, repeated rows and restarts do not change the table.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _slot(out, batch_id - 1)
        if batch_id and path_exists(spark, before):
            batch = batch.unionByName(spark.read.schema(batch.schema).parquet(before))
        newest(batch, keys, order).withColumn(VERSION, F.lit(batch_id)).write.mode("overwrite").parquet(_slot(out, batch_id))

    rows.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out}/_checkpoint") \
        .trigger(availableNow=True).start().awaitTermination()


def read_current(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The table as the last whole batch left it; empty before the first one."""
    whole = [_slot(out, n) for n in (0, 1) if path_exists(spark, f"{_slot(out, n)}/_SUCCESS")]
    tables = [spark.read.schema(f"{schema}, {VERSION} LONG").parquet(path) for path in whole]
    if not tables:
        return spark.createDataFrame([], schema)
    return max(tables, key=lambda t: t.agg(F.max(VERSION)).first()[0] or 0).drop(VERSION)


def _slot(out: str, batch_id: int) -> str:
    return f"{out}/{'even' if batch_id % 2 == 0 else 'odd'}"
