"""Near duplicates by the Jaccard similarity of word n-grams, found with a prefix-tree join.

All n-gram sets follow one global order, the most common n-grams first. Sets that are
similar enough must share one of their rarest n-grams, so only sets with a rare n-gram in
common become candidates; a parity sketch of each set rules out most of those. The
candidates of a set are then stored in a prefix tree, which counts the overlap of shared
beginnings once and leaves subtrees whose remaining lengths cannot reach the threshold.

Large groups of near copies would give a pair for each two members. They are first linked
through a few small stars; after that only pairs from different components are candidates.
The components are those of all links, whatever part of them was followed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.llm import prefix_tree
from nestflow.llm.shingles import shingle_sets
from nestflow.llm.storage import in_slices, keep_possible, key_filter, read_table, without_ids
from nestflow.operators.graph import connected_components
from nestflow.session import store

# Most n-grams whose frequency is told to every task: those above this share of all.
COMMON_LIMIT = 1 << 17
SKETCH_LONGS = 8
# The sets of larger buckets are first linked to one central set; each set takes part in a few.
LARGE_BUCKET = 16
STARS_PER_SET = 4
# Rarer n-grams of its set that each bucket member carries, to tell that a pair was met before.
BEFORE = 4
# Candidates of one set that share a tree.
TREE_SETS = 256


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The components of near-duplicate texts in the stored ``documents``."""
    return similar_text_components(read_table(spark, folder, "documents"))


def one_of_each_component(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that link to a smaller id, with all their columns."""
    found = similar_text_components(docs, id_column, text_column)
    dropped = store(found.filter(F.col(id_column) != F.col("component_id")).select(id_column).distinct(), "dropped")
    return without_ids(docs, dropped, id_column)


def similar_text_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            width: int = 5, percent: int = 80) -> DataFrame:
    """``(id, n_shingles, component_id)``, one row per input row.

    Two texts are linked when their sets of ``width``-word shingles have
    ``100 * intersection >= percent * union``; ``component_id`` is the smallest id that
    links reach. A text of fewer words is one shingle. A null, empty or blank text has no
    shingle and no link. Rows with equal sets are linked, also when ids or rows repeat; a
    null id never names a component that has another id. Other columns are ignored, and an
    empty table gives an empty result. Shingles and sets are compared by 64-bit hashes.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    order = _common_shingles(texts, width)
    signed = store(texts.mapInArrow(partial(_sign, order, width, percent),
                                    "id long, n int, key long, rare array<long>, sketch array<long>, outline array<long>"), "signed")
    sets = store(signed.filter("n > 0").groupBy("key").agg(
        F.min("id").alias("id"), *[F.any_value(c).alias(c) for c in ("n", "rare", "sketch", "outline")]), "sets")
    members = _bucket_members(sets)

    def links(pairs: DataFrame) -> DataFrame:
        alike = store(_alike_in_outline(store(pairs, "pairs"), sets, percent), "alike")
        return store(_verified(texts, sets, alike, order, width, percent), "links")

    near = links(_star_pairs(members, percent))
    joined = store(connected_components(near), "joined")
    rest = links(_pairs_between(members, joined, percent))
    edges = joined.select(F.col("node").alias("src"), F.col("component").alias("dst")).unionByName(rest)
    found = connected_components(edges).withColumnRenamed("node", "key")

    labelled = store(sets.select("key", "id").join(found, "key", "left")
                     .withColumn("component", F.coalesce("component", "key")), "labelled")
    smallest = store(labelled.groupBy("component").agg(F.min("id").alias("component_id")), "smallest")
    labels = store(labelled.join(smallest, "component").select("key", "component_id"), "labels")
    return (signed.select("id", "n", "key").join(labels, "key", "left")
            .select(F.col("id").alias(id_column), F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))


def _common_shingles(texts: DataFrame, width: int) -> Broadcast:
    """The n-grams above a fixed share of all, by value, with their ranks by frequency.

    Each task keeps Misra-Gries counters, which can miss at most a ``COMMON_LIMIT``-th of
    its n-grams for any one of them; at most ``COMMON_LIMIT`` can pass the same share of
    the total. Any order gives right results, this one keeps buckets small.
    """
    counts = texts.select("text").mapInArrow(partial(_count_frequent, width), "shingle long, count long")
    summed = store(counts.groupBy("shingle").agg(F.sum("count").alias("count")), "counts")
    total = summed.filter("shingle is null").agg(F.sum("count")).first()[0] or 0
    common = summed.filter(F.col("shingle").isNotNull() & (F.col("count") > max(2, total // COMMON_LIMIT))).toArrow()
    values = common["shingle"].to_numpy().view(np.uint64)
    ranks = np.lexsort((values, common["count"].to_numpy())).argsort()
    by_value = np.argsort(values)
    return texts.sparkSession.sparkContext.broadcast((values[by_value], ranks[by_value]))


def _count_frequent(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    values, counts, total = np.empty(0, np.uint64), np.empty(0, np.int64), 0
    waiting, size = [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        every = np.concatenate([values, *waiting])
        weights = np.concatenate([counts, np.ones(size, np.int64)])
        by_value = np.argsort(every)
        every, weights = every[by_value], weights[by_value]
        first = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1])))
        every, weights = every[first], np.add.reduceat(weights, first)
        if len(every) > COMMON_LIMIT:
            weights = weights - np.partition(weights, -COMMON_LIMIT - 1)[-COMMON_LIMIT - 1]
        return every[weights > 0], weights[weights > 0]

    for batch in in_slices(batches):
        for found in shingle_sets(batch["text"].to_pylist(), width):
            waiting.append(found)
            size += len(found)
            total += len(found)
            if size > COMMON_LIMIT:
                values, counts = merged()
                waiting, size = [], 0
    if size:
        values, counts = merged()
    yield pa.RecordBatch.from_pydict({"shingle": pa.array([None], pa.int64()), "count": [total]})
    for start in range(0, len(values), 50_000):
        part = slice(start, start + 50_000)
        yield pa.RecordBatch.from_pydict({"shingle": values[part].view(np.int64), "count": counts[part]})


def _rarest_last(order: tuple[np.ndarray, np.ndarray], found: np.ndarray) -> np.ndarray:
    """A set in the global order: common n-grams by falling frequency, then all others by value."""
    values, ranks = order
    if not len(values):
        return found
    at = np.minimum(np.searchsorted(values, found), len(values) - 1)
    common = values[at] == found
    return np.concatenate([found[common][np.argsort(-ranks[at[common]])], found[~common]])


def _set_key(found: np.ndarray) -> int:
    """A hash of a whole set, from the sum of its scrambled members and its size."""
    with np.errstate(over="ignore"):
        mixed = (found ^ (found >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
        total = np.sum(mixed ^ (mixed >> np.uint64(32)), dtype=np.uint64) + np.uint64(len(found))
    return int(total.view(np.int64))


def _sign(order: Broadcast, width: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        sizes, keys, rare, sketches, outlines = [], [], [], [], []
        for found in shingle_sets(batch["text"].to_pylist(), width):
            size = len(found)
            # Similar sets share at least one of this many of their last members.
            reach = size - -(-percent * size // 100) + 1 if size else 0
            sizes.append(size)
            keys.append(_set_key(found) if size else None)
            rare.append(_rarest_last(order.value, found)[size - reach:].view(np.int64))
            outlines.append(_parities(found, max(SKETCH_LONGS, 1 << (size // 32).bit_length())))
            sketches.append(np.bitwise_xor.reduce(outlines[-1].reshape(-1, SKETCH_LONGS)))
        yield pa.RecordBatch.from_pydict({
            "id": batch["id"], "n": pa.array(sizes, pa.int32()), "key": pa.array(keys, pa.int64()),
            "rare": _lists(rare), "sketch": _lists(sketches), "outline": _lists(outlines)})


def _parities(found: np.ndarray, longs: int) -> np.ndarray:
    """A bit for each slot of the hash range: whether it holds an odd number of members.

    The exclusive or of both halves is the same for half as many slots.
    """
    odd = np.bincount((found & np.uint64(64 * longs - 1)).astype(np.int64), minlength=64 * longs) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays], dtype=np.int64))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int64), *arrays]))


def _bucket_members(sets: DataFrame) -> DataFrame:
    """``(token, size, key, n, sketch, common, onward, before)``: the sets that hold each shared rare n-gram.

    N-grams held by exactly the same sets, as those of one repeated passage, make one bucket.
    ``common`` counts the rare n-grams that a set shares with any other, ``onward`` those from
    this bucket on, with the smallest buckets first. ``before`` has the buckets just before it.
    """
    held = sets.select("key", F.explode("rare").alias("token"))
    buckets = (held.groupBy("token").agg(F.count("key").alias("size"), F.bit_xor("key").alias("who"))
               .filter("size > 1").groupBy("size", "who").agg(F.min("token").alias("token"), F.count("*").alias("tokens"))
               .select("token", "size", "tokens"))
    buckets = store(buckets, "buckets")
    members = keep_possible(held, key_filter(buckets, "token"), F.col("token")).join(buckets, "token")
    order = Window.partitionBy("key").orderBy("size", "token")
    placed = members.select(
        "token", "size", "key",
        F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("common"),
        F.sum("tokens").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("onward"),
        F.collect_list("token").over(order.rowsBetween(-BEFORE, -1)).alias("before"))
    # Sketches come last, so that only sets are shuffled with them.
    return store(placed.join(sets.select("key", "n", "sketch"), "key"), "members")


_DIFFERENT_BITS = "(" + " + ".join(f"bit_count(a.sketch[{k}] ^ b.sketch[{k}])" for k in range(SKETCH_LONGS)) + ")"


def _fewest_shared(percent: int, both: str, larger: str) -> str:
    """How many rare n-grams similar sets share at least, by the sum of their sizes and the larger one."""
    return f"(ceil({percent} * ({both}) / {100 + percent}.0) - ceil({percent} * {larger} / 100.0) + 1)"


def _may_be_similar(percent: int, shared: str) -> str:
    """Whether two sets ``a`` and ``b`` can reach the threshold, by sizes, sketches and a bound on shared n-grams.

    The bits that differ between two parity sketches are no more than the members in which
    the sets differ, of which similar sets have at most a fixed part of both sizes.
    """
    return (f"100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n) "
            f"and least(a.{shared}, b.{shared}) >= {_fewest_shared(percent, 'a.n + b.n', 'greatest(a.n, b.n)')} "
            f"and {_DIFFERENT_BITS} * {100 + percent} <= {100 - percent} * (a.n + b.n)")


def _star_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs that link the sets of large buckets: a few for each set, none for each two.

    A pair may be left out here, so those whose sketches look unlike are.
    """
    half = 32.0 * SKETCH_LONGS
    likely = f"{_DIFFERENT_BITS} <= {half} * (1 - exp(-{100 - percent} * (a.n + b.n) / {(100 + percent) * half}))"
    chosen = (members.filter(F.col("size") > LARGE_BUCKET).groupBy("key")
              .agg(F.slice(F.array_sort(F.collect_set("token")), 1, STARS_PER_SET).alias("token"))
              .select("key", F.explode("token").alias("token")))
    stars = store(members.join(chosen, ["key", "token"]), "stars")
    # The original of a group of near copies has the fewest rare n-grams of its own.
    own = F.expr(f"n - ceil({percent} * n / 100.0) + 1 - common")
    centres = store(stars.groupBy("token").agg(
        F.min_by(F.struct("key", "n", "sketch", "common"), F.struct(own, "key")).alias("c")).select("token", "c.*"), "centres")
    return (stars.alias("a").join(centres.alias("b"), "token")
            .filter("a.key <> b.key").filter(_may_be_similar(percent, "common")).filter(likely)
            .select(F.col("b.key").alias("probe"), F.col("a.key").alias("other")).distinct())


def _pairs_between(members: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a bucket but no component yet.

    In each bucket, only sets outside its largest component look for partners. A pair is met
    in the smallest bucket that both share, where enough n-grams must lie ahead of it. Most of
    their other buckets are left out, as one just before it is shared too.
    """
    placed = store(members.join(joined.withColumnRenamed("node", "key"), "key", "left")
                   .withColumn("component", F.coalesce("component", "key")), "placed")
    largest = (placed.groupBy("token", "component").count().groupBy("token")
               .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("kinds"))
               .filter("kinds > 1").select("token", "main"))
    placed = store(placed.join(store(largest, "largest"), "token")
                   .withColumn("aside", F.col("component") != F.col("main")), "placed")
    pairs = (placed.filter("aside").alias("a").join(placed.alias("b"), F.expr(
        "a.token = b.token and a.component <> b.component and (not b.aside or a.key < b.key) "
        "and not arrays_overlap(a.before, b.before) and " + _may_be_similar(percent, "onward"))))
    return pairs.select(F.least("a.key", "b.key").alias("probe"), F.greatest("a.key", "b.key").alias("other")).distinct()


def _alike_in_outline(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose outlines, sketches as long as the sets need, differ in few enough bits."""
    outlines = sets.select("key", "n", "outline")
    both = (pairs.join(outlines.toDF("probe", "n", "a"), "probe")
            .join(outlines.toDF("other", "m", "b"), "other"))
    # Of two lengths, the longer outline is folded to the shorter.
    half = "zip_with(slice({0}, 1, size({1})), slice({0}, size({1}) + 1, size({1})), (x, y) -> x ^ y)"
    a, b = (f"if(size({x}) > size({y}), {half.format(x, y)}, {x})" for x, y in ("ab", "ba"))
    different = f"aggregate(zip_with({a}, {b}, (x, y) -> bit_count(x ^ y)), 0, (sum, x) -> sum + x)"
    return both.filter(f"{different} * {100 + percent} <= {100 - percent} * (n + m)").select("probe", "other")


def _verified(texts: DataFrame, sets: DataFrame, pairs: DataFrame, order: Broadcast, width: int,
              percent: int) -> DataFrame:
    """The pairs that are linked, as ``(src, dst)``."""
    needed = pairs.select(F.col("probe").alias("key")).unionByName(pairs.select(F.col("other").alias("key"))).distinct()
    needed = store(sets.select("key", "id").join(needed, "key"), "needed")
    read = keep_possible(texts, key_filter(needed.select(F.coalesce("id", F.lit(0)).alias("id")), "id"),
                         F.coalesce("id", F.lit(0)))
    whole = read.mapInArrow(partial(_whole_sets, order, width), "key long, members array<long>")
    whole = store(keep_possible(whole, key_filter(needed, "key"), F.col("key")).groupBy("key")
                  .agg(F.any_value("members").alias("members")), "whole")
    both = (pairs.join(whole.select(F.col("key").alias("other"), F.col("members").alias("other_members")), "other")
            .join(whole.select(F.col("key").alias("probe"), F.col("members").alias("probe_members")), "probe"))
    return both.select("probe", "other", "probe_members", "other_members").mapInArrow(
        partial(_search_trees, percent), "src long, dst long")


def _whole_sets(order: Broadcast, width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        found = [s for s in shingle_sets(batch["text"].to_pylist(), width) if len(s)]
        yield pa.RecordBatch.from_pydict({
            "key": pa.array([_set_key(s) for s in found], pa.int64()),
            "members": _lists([_rarest_last(order.value, s).view(np.int64) for s in found])})


def _search_trees(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stores the candidates of each set in a tree and searches it with that set."""
    for batch in in_slices(batches):
        probes = batch["probe"].to_numpy()
        others = batch["other"].to_numpy()
        members, wholes = batch["other_members"], batch["probe_members"]
        src, dst = [], []
        starts = np.flatnonzero(np.concatenate(([True], probes[1:] != probes[:-1]))) if len(probes) else []
        for start, end in zip(starts, [*starts[1:], len(probes)]):
            probe = wholes[int(start)].values.to_numpy().view(np.uint64)
            for low in range(start, end, TREE_SETS):
                rows = range(low, min(end, low + TREE_SETS))
                tree = prefix_tree.build([members[k].values.to_numpy().view(np.uint64) for k in rows])
                for k in prefix_tree.similar(tree, probe, percent):
                    src.append(probes[start])
                    dst.append(others[rows[k]])
        yield pa.RecordBatch.from_pydict({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})
