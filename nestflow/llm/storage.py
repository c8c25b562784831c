"""Stored tables, and a bounded filter for large key sets."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words of 64 bits in a key filter: as many small rows are broadcast.
FILTER_WORDS = 1 << 18
MOST_FILTER_WORDS = 1 << 21


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts of a few rows, so that a task holds few texts as Python objects at a time.

    Memory of finished batches goes back to the system, as Spark keeps its Python workers for later tasks.
    """
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
        pa.default_memory_pool().release_unused()


def filter_words(keys: int) -> int:
    """The size of a filter that lets one in sixteen other keys pass, within a bound on what is broadcast.

    Beyond the bound more rows pass, which the exact join that follows drops.
    """
    return min(MOST_FILTER_WORDS, max(1 << 10, keys // 4))


def key_filter(keys: DataFrame, key: str, words: int = FILTER_WORDS) -> DataFrame:
    """A bit set of the values of a long column, of at most ``words`` rows."""
    slot = F.xxhash64(key)
    return (keys.select(_word(slot, words).alias("_word"), _bit(slot).alias("_bit"))
            .groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits")))


def keep_possible(df: DataFrame, bits: DataFrame, key: Column, others: bool = False,
                  words: int = FILTER_WORDS) -> DataFrame:
    """The rows whose key may be in the bit set: all that are, and a few that are not.

    It drops rows where they are read, before a join by the exact key shuffles the rest.
    With ``others`` all rows stay and a column ``possible`` tells them apart. ``words`` is the
    size that the bit set was made with.
    """
    slot = F.xxhash64(key)
    found = (df.withColumn("_word", _word(slot, words)).withColumn("_bit", _bit(slot))
             .join(F.broadcast(bits), "_word", "left" if others else "inner")
             .withColumn("possible", F.expr("coalesce(getbit(_bits, _bit) = 1, false)"))
             .drop("_word", "_bit", "_bits"))
    return found if others else found.filter("possible").drop("possible")


def without_ids(docs: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """The rows of ``docs`` whose id is not in the one column of ``ids``.

    Only rows whose id may be in it are shuffled. Rows without an id stay.
    """
    marked = keep_possible(docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id")),
                           key_filter(ids.toDF("id"), "id"), F.col("id"), others=True)
    found = marked.filter("possible").join(ids.toDF("id"), "id", "left_anti")
    return marked.filter("not possible").select("row.*").unionByName(found.select("row.*"))


def _word(slot: Column, words: int) -> Column:
    return F.pmod(F.shiftright(slot, 6), F.lit(words)).cast("int")


def _bit(slot: Column) -> Column:
    return F.pmod(slot, F.lit(64)).cast("int")
