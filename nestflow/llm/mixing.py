"""Mixes sources to target weights by weighted sampling without replacement.

Every document draws an exponential key that its quality divides (Efraimidis and Spirakis,
2006). A source first repeats whole epochs; what its target still lacks is filled in the
order of the keys. Running sums are taken over slices of the keys, so that no source, however
large, is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.llm.storage import read_table
from nestflow.session import store

MAX_EPOCHS = 3
KEY_SLICES = 1024
WORD = r"[^\x20\x09-\x0D]+"


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ``documents`` mixed with the weights 1, 2, 3, repeating over the sources."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, cycled_weights(docs))


def cycled_weights(docs: DataFrame, source_column: str = "source") -> DataFrame:
    """``(source, weight)``: 1, 2, 3, 1, ... over the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return (docs.select(F.col(source_column).alias("source")).distinct()
            .select("source", ((place - 1) % 3 + 1).alias("weight")))


def text_quality(text: Column) -> Column:
    """The part of a text that is neither a digit nor a symbol, between 0.1 and 1."""
    marks = F.length(text) - F.length(F.translate(text, "0123456789#$%&*+/<=>@[]^_{|}~!", ""))
    return F.greatest(F.lit(0.1), 1 - F.coalesce(marks / F.greatest(F.length(text), F.lit(1)), F.lit(0.0)))


def mix_sources(docs: DataFrame, weights: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", seed: int = 1) -> DataFrame:
    """``(id, size, source_size, target, taken)``, one row per input row.

    ``weights`` has one row ``(source, weight)`` per source. The sources share as many words
    as all documents have, in proportion to their weights. None gets more than
    ``MAX_EPOCHS`` times its own; the excess goes to the others by weight. ``taken`` counts
    the words that the mix takes of the document, with repeats; the document that reaches a
    source's target is taken up to it. A null text has size 0, a null source is a source.
    Repeated rows are documents of their own. The same input and seed give the same mix.
    """
    sized = store(_sized(docs, id_column, text_column, source_column, seed).drop("row"), "sized")
    return _taken(sized, _slice_plan(sized, weights)).select(F.col("id").alias(id_column), "size", "source_size", "target", "taken")


def take_mix(docs: DataFrame, weights: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             source_column: str = "source", seed: int = 1) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with all their columns and ``mix_taken``, the words taken.

    A column ``mix_taken`` of ``docs`` is replaced.
    """
    sized = _sized(docs.drop("mix_taken"), id_column, text_column, source_column, seed)
    plan = _slice_plan(store(sized.select("source", "slice", "size"), "sizes"), weights)
    return _taken(sized, plan).filter("taken > 0").select("row.*", F.col("taken").alias("mix_taken"))


def _sized(docs: DataFrame, id_column: str, text_column: str, source_column: str, seed: int) -> DataFrame:
    """``(row, id, source, size, key, slice)``: each document with its words, its draw and the slice of that."""
    text = F.col(text_column)
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    # A number of 53 random bits, strictly between 0 and 1.
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_column), F.length(text)), F.lit(2**53)) + 0.5) / 2.0**53
    return docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), _never_null(source_column).alias("source"),
                       size.alias("size"), (-F.log(draw) / text_quality(text)).alias("key")).withColumn(
        "slice", F.floor((1 - F.exp(-F.col("key"))) * KEY_SLICES).cast("int"))


def _slice_plan(sized: DataFrame, weights: DataFrame) -> DataFrame:
    """Per slice of a source: the words before it and in it, and what the source gives beyond whole epochs."""
    slices = store(sized.groupBy("source", "slice").agg(F.sum("size").alias("within")), "slices")
    targets = _targets(slices.groupBy("source").agg(F.sum("within").alias("source_size")),
                       weights.select(_never_null("source").alias("source"), "weight"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    return store(slices.withColumn("before", F.coalesce(F.sum("within").over(earlier), F.lit(0)))
                 .join(targets, "source").withColumn("epochs", epochs)
                 .withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")), "plan")


def _taken(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows with ``taken``. Only the slice in which a source's sum reaches its target is put in order."""
    rows = sized.join(plan, ["source", "slice"])
    reached = F.expr("before < rest and rest < before + within")
    so_far = Window.partitionBy("source", "slice").orderBy("key", "id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    start = F.col("before") + F.sum("size").over(so_far) - F.col("size")
    ordered = rows.filter(reached).withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - start)))
    others = rows.filter(~reached).withColumn("part", F.expr("if(before < rest, size, 0L)"))
    return ordered.unionByName(others).withColumn("taken", (F.col("epochs") * F.col("size") + F.col("part")).cast("long"))


def _never_null(source: str) -> Column:
    return F.concat(F.when(F.col(source).isNull(), "-").otherwise("+"), F.coalesce(source, F.lit("")))


def _targets(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """``(source, source_size, target)``.

    Targets are ``level * weight`` up to a cap. Sources reach their caps in the order of cap
    over weight; the level is right at the first source that the sources before it leave
    below its cap.
    """
    order = Window.orderBy("ratio", "source")
    earlier, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    all_rows = Window.partitionBy()
    capped = (sizes.join(weights, "source").withColumn("cap", MAX_EPOCHS * F.col("source_size"))
              .withColumn("ratio", F.col("cap") / F.col("weight")))
    level = (F.sum("source_size").over(all_rows) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))) \
        / F.sum("weight").over(onward)
    levels = capped.withColumn("level", level)
    right = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "source", "level"))).over(all_rows)
    return levels.withColumn("level", right["level"]).select(
        "source", "source_size", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target"))
