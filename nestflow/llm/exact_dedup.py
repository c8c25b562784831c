"""Exact duplicates by progressive refinement: length, then a hash of the start, then of all.

Each step passes on only the texts that still have a possible copy. Texts themselves are
never shuffled: lengths and hashes are, and a bounded bit set tells the next step which
texts to read on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.storage import keep_possible, key_filter, read_table
from nestflow.session import store

START_CHARS = 200


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The exact-copy groups of the stored ``documents``."""
    return exact_copies(read_table(spark, folder, "documents"))


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)``, one row per input row.

    Rows with identical texts form a group, null counting as the empty text. The row with
    the largest id stays. Rows that repeat both the text and the largest id are one document
    and all say ``kept``. A null id stays only in a group without any other. Other columns
    are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    groups = store(_copied_texts(texts), "groups")
    hashed = texts.select("id", F.sha2("text", 256).alias("text_sha256"))
    keep = F.coalesce("keep", "id")
    return (hashed.join(groups, "text_sha256", "left")
            .select(F.col("id").alias(id_column), keep.alias("keep_id"),
                    F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                    F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256"))


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, each document once, with all their columns."""
    groups = store(_copied_texts(docs.select(F.col(id_column).alias("id"),
                                             F.coalesce(text_column, F.lit("")).alias("text"))), "groups")
    columns = docs.columns
    digest = F.sha2(F.coalesce(text_column, F.lit("")), 256)
    marked = keep_possible(docs.select(F.struct(*columns).alias("row"), digest.alias("text_sha256")),
                           key_filter(groups, "text_sha256"), F.col("text_sha256"), others=True)
    alone = marked.filter("not possible").select("row.*")
    copied = (marked.filter("possible").join(groups, "text_sha256", "left")
              .filter(F.col("copies").isNull() | F.col(f"row.{id_column}").eqNullSafe(F.col("keep"))))
    # Repeated rows of the kept id are one document; they are reduced before they are shuffled.
    once = copied.groupBy("text_sha256", F.col(f"row.{id_column}")).agg(F.first("row").alias("row")).select("row.*")
    return alone.unionByName(once)


def _copied_texts(texts: DataFrame) -> DataFrame:
    """``(text_sha256, keep, copies)`` of every text that more than one row has."""
    length = F.octet_length("text").alias("length")
    start = F.xxhash64(F.octet_length("text"), F.left("text", F.lit(START_CHARS))).alias("start")
    sizes = texts.groupBy(length).count().filter("count > 1")
    by_length = keep_possible(texts, key_filter(sizes, "length"), F.octet_length("text"))
    starts = by_length.groupBy(start).count().filter("count > 1")
    by_start = keep_possible(texts, key_filter(starts, "start"), start)
    return (by_start.groupBy(F.sha2("text", 256).alias("text_sha256"))
            .agg(F.max("id").alias("keep"), F.count("*").alias("copies")).filter("copies > 1"))
