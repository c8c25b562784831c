"""Compresses vectors to short codes: one codebook index for each part of a vector.

The nearest codebook entry is found by equal-average search. Two parts whose component sums
differ by s are at least s * s / length apart, so the entries are sorted by their sums and tried
outward from a part's own sum until that bound exceeds the best distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.storage import read_table
from nestflow.llm.vectors import matrix, totals_by_label, whole_vectors
from nestflow.session import store


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The codes of the stored ``embeddings``."""
    return encode_vectors(read_table(spark, folder, "embeddings"))


def encode_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
                   size: int = 64, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """``(id, code, error, label_error, codebooks_sha256)``, one row per usable vector.

    Usable are vectors of ``size`` components, none null or non-finite; they are compared as whole
    numbers ``floor(scale * x)`` and cut into equal parts. A codebook starts with the parts of
    the smallest ids, equal ids ordered by vector; with fewer vectors it is shorter. In each round all parts take their
    nearest entry, the first of equally near ones, and each used entry moves to the rounded-down
    mean of its parts. ``code`` has two hex digits per part, ``error`` is the sum of the squared
    distances and ``label_error`` its sum over the rows with an equal label, null being one.
    Repeated rows count each on their own, null ids come last, other columns are ignored, and an
    empty table gives an empty result.
    """
    rows = store(whole_vectors(table.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"),
                                            F.col(label_column).alias("label")), "vector", size, scale), "vectors")
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    length, entries = size // parts, len(first)
    # By part, entry and position.
    books = np.array([r["vector"] for r in first], np.int64).reshape(entries, parts, length).transpose(1, 0, 2)
    for _ in range(rounds if entries else 0):
        counts, sums = totals_by_label(rows.select("vector"), partial(_used_entries, books), parts * entries, length)
        means = sums // np.maximum(counts, 1)[:, None]
        moved = np.where(counts[:, None] > 0, means, books.reshape(-1, length)).reshape(books.shape)
        if np.array_equal(moved, books):
            break
        books = moved

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    coded = store(rows.mapInArrow(partial(_encode, books), f"id {types['id']}, label {types['label']}, code string, error long"), "codes")
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_column), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each part's nearest entry, the lowest of equally near ones, and the squared distance."""
    length = book.shape[1]
    order = np.argsort(book.sum(1), kind="stable")
    entries, sums, own = book[order], book[order].sum(1), parts.sum(1)
    best, index = np.full(len(parts), np.iinfo(np.int64).max // length), np.full(len(parts), len(book))
    above = np.searchsorted(sums, own)
    # The parts whose search goes on in each direction, and the next entry of each part there.
    searches = [(np.arange(len(parts)), above, 1), (np.arange(len(parts)), above - 1, -1)]
    while searches:
        onward = []
        for rows, place, step in searches:
            inside = (place >= 0) & (place < len(book))
            rows, place = rows[inside], place[inside]
            near = (own[rows] - sums[place]) ** 2 <= length * best[rows]
            rows, place = rows[near], place[near]
            if len(rows):
                distance = ((parts[rows] - entries[place]) ** 2).sum(1)
                better = (distance < best[rows]) | ((distance == best[rows]) & (order[place] < index[rows]))
                best[rows[better]], index[rows[better]] = distance[better], order[place][better]
                onward.append((rows, place + step, step))
        searches = onward
    return index, best


def _used_entries(books: np.ndarray, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """A label for each entry of each codebook, and the parts that are nearest to it."""
    count, entries, length = books.shape
    parts = matrix(batch["vector"], count * length).reshape(-1, count, length)
    labels = [k * entries + nearest_entries(parts[:, k], books[k])[0] for k in range(count)]
    return np.concatenate(labels), np.concatenate([parts[:, k] for k in range(count)])


def _encode(books: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count, _, length = books.shape
    for batch in batches:
        parts = matrix(batch["vector"], count * length).reshape(-1, count, length)
        found = [nearest_entries(parts[:, k], books[k]) for k in range(count)]
        codes = np.stack([index for index, _ in found], 1).astype(np.uint8)
        yield pa.RecordBatch.from_pydict({"id": batch["id"], "label": batch["label"], "code": [row.tobytes().hex() for row in codes],
                                          "error": np.sum([distance for _, distance in found], axis=0)})
