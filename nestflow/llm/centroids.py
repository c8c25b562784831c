"""Clusters vectors around centroids and looks again only at vectors whose bounds have run out.

A scanned vector has a gap between the distances to its own and to the second-nearest centroid.
While the centroids drift, it cannot change its cluster before the drift has used up that gap.
Each cluster therefore orders its vectors by gap plus the drift so far, as a heap does: those at
the top, which its accumulated drift has passed, are popped and compared with all centroids.

The heaps lie in storage, as runs sorted by cluster and key. A popped vector is written to the
next run with a new key. Its old entry stays below the mark that the drift has passed and is never
read as valid again, so no run is ever rewritten and no task holds a whole cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.storage import read_table
from nestflow.llm.vectors import matrix, totals_by_label, whole_vectors
from nestflow.session import store

# Distances are rounded to the safe side by this share of them.
ROUNDING = 1e-9
_LONGEST = 2**63 - 1


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ``embeddings`` around 8 centroids."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))


def cluster_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", size: int = 64,
                    clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3) -> DataFrame:
    """``(id, cluster, distance, cluster_inertia, inertia, centroid_sha256)``, one row per usable vector.

    Usable are vectors of ``size`` components, none null or non-finite; they are compared as whole
    numbers ``floor(scale * x)``. The first centroids are the vectors whose ``seed:id`` has the
    smallest SHA-256; with fewer vectors there are fewer. In each round all vectors take their
    nearest centroid, the first of equally near ones, and each centroid moves to the rounded-down
    mean of its vectors. ``distance`` is squared; the inertias are its sums over the cluster and
    over all, null beyond 64 bits. Repeated rows count each on their own, null ids come last
    among the first centroids, other columns are ignored, and an empty table gives an empty result.
    """
    rows = whole_vectors(table.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")), "vector", size, scale)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(len(first), size)
    clusters = len(first)
    id_type = rows.schema["id"].dataType.simpleString()
    entry = f"id {id_type}, vector array<int>, previous int, cluster int, key double"

    counts, sums = np.zeros(clusters, np.int64), np.zeros((clusters, size), np.int64)
    drift = passed = np.zeros(clusters)
    runs: list[DataFrame] = []
    popped = rows.withColumn("previous", F.lit(None).cast("int"))
    for round_ in range(rounds + 1):
        scanned = popped.mapInArrow(partial(_scan, centroids, drift, passed), entry).sortWithinPartitions("cluster", "key")
        runs.append(store(scanned, "run"))
        if round_ == rounds or not clusters:
            break
        moved = runs[-1].filter(~F.col("previous").eqNullSafe(F.col("cluster")))
        # A moved vector counts for its new cluster and against the one it left.
        came = totals_by_label(moved.select("vector", "cluster"), partial(_labelled, "cluster", size), clusters, size)
        left = totals_by_label(moved.filter("previous is not null").select("vector", "previous"),
                               partial(_labelled, "previous", size), clusters, size)
        counts, sums = counts + came[0] - left[0], sums + came[1] - left[1]
        means = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
        steps = np.sqrt(((means - centroids) ** 2).sum(1))
        if not steps.any():
            break
        # The own centroid moves away, the nearest other one comes closer.
        others = np.array([np.delete(steps, c).max(initial=0) for c in range(clusters)])
        centroids, before = means, passed
        drift = drift + (steps + others) * (1 + ROUNDING)
        passed = drift * (1 + ROUNDING)
        popped = _between(runs, before, passed).select("id", "vector", F.col("cluster").alias("previous"))

    final = _between(runs, passed, np.full(clusters, np.inf)).select("id", "vector", "cluster")
    found = store(final.mapInArrow(partial(_distances, centroids), f"id {id_type}, cluster int, distance long"), "distances")
    inertias = {c: int(total) for c, total in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    inertia = sum(inertias.values())
    about = [(c, _long(inertias.get(c, 0)), _long(inertia),
              hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c in range(clusters)]
    summary = table.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(summary), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _between(runs: list[DataFrame], low: np.ndarray, high: np.ndarray) -> DataFrame:
    """The entries of all heaps with keys above ``low`` and up to ``high`` of their cluster."""
    every = reduce(DataFrame.unionByName, runs)
    if not len(low):
        return every
    marks = every.sparkSession.createDataFrame(
        [(c, float(a), float(b)) for c, (a, b) in enumerate(zip(low, high))], "cluster int, low double, high double")
    # The outer limits let Spark skip the parts of sorted runs that no cluster needs.
    near = every.filter((F.col("key") > float(low.min())) & (F.col("key") <= float(high.max())))
    return near.join(F.broadcast(marks), "cluster").filter("key > low and key <= high").drop("low", "high")


def _scan(centroids: np.ndarray, drift: np.ndarray, passed: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares vectors with all centroids and gives them their keys."""
    for batch in batches:
        vectors = matrix(batch["vector"], centroids.shape[1])
        nearest, cluster = np.full(len(vectors), _LONGEST), np.zeros(len(vectors), np.int32)
        second = np.full(len(vectors), np.inf)
        for c, centroid in enumerate(centroids):
            distance = ((vectors - centroid) ** 2).sum(1)
            closer = distance < nearest
            second = np.where(closer, np.where(nearest == _LONGEST, np.inf, nearest), np.minimum(second, distance))
            nearest, cluster = np.where(closer, distance, nearest), np.where(closer, np.int32(c), cluster)
        gap = np.sqrt(second) * (1 - ROUNDING) - np.sqrt(nearest) * (1 + ROUNDING)
        # A vector without a gap is due as soon as any centroid moves, which is by 1 at least.
        key = np.maximum(drift[cluster] + gap, np.nextafter(passed[cluster], np.inf))
        yield pa.RecordBatch.from_pydict({"id": batch["id"], "vector": batch["vector"], "previous": batch["previous"],
                                          "cluster": cluster, "key": key})


def _labelled(label: str, size: int, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch[label].to_numpy(), matrix(batch["vector"], size)


def _distances(centroids: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        away = matrix(batch["vector"], centroids.shape[1]) - centroids[batch["cluster"].to_numpy()]
        yield pa.RecordBatch.from_pydict({"id": batch["id"], "cluster": batch["cluster"], "distance": (away ** 2).sum(1)})


def _long(value: int) -> int | None:
    return value if value <= _LONGEST else None
