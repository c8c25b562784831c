"""Vectors as whole numbers: the usable rows of a table, numpy blocks of them, and exact sums by label."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Larger components are taken as this, so that squared distances stay exact in 64 bits.
LARGEST = 1 << 24


def whole_vectors(table: DataFrame, vector_column: str, size: int, scale: int) -> DataFrame:
    """The rows with ``size`` components, none null or non-finite, each turned into ``floor(scale * x)``.

    All other columns stay as they are.
    """
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))

    def whole(x):
        return F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), scale * x.cast("double")))).cast("int")

    return table.filter((F.size(vector) == size) & finite).withColumn(vector_column, F.transform(vector, whole))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A column of lists of ``size`` numbers as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size).astype(np.int64)


def totals_by_label(table: DataFrame, labelled: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
                    labels: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Per label, how many rows have it and their sum by component.

    ``labelled`` gives the labels of a batch and the rows that they belong to. Each task adds
    up its own rows, so what is shuffled depends on the number of labels alone.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((labels, size + 1), np.int64)
        for batch in batches:
            label, rows = labelled(batch)
            if len(label):
                order = np.argsort(label, kind="stable")
                first = np.flatnonzero(np.diff(label[order], prepend=-1))
                totals[label[order][first], 0] += np.diff(first, append=len(label))
                totals[label[order][first], 1:] += np.add.reduceat(rows[order], first)
        used = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_pydict({"label": pa.array(used, pa.int32()),
                                          "totals": pa.array(list(totals[used]), pa.list_(pa.int64()))})

    parts = table.mapInArrow(add, "label int, totals array<long>")
    summed = parts.select("label", F.posexplode("totals").alias("place", "total")).groupBy("label", "place").agg(F.sum("total"))
    found = np.zeros((labels, size + 1), np.int64)
    for label, place, total in summed.collect():
        found[label, place] = total
    return found[:, 0], found[:, 1:]
