"""Text quality by a regularised quadratic discriminant over document statistics.

Each class is a normal distribution of transformed statistics, with a covariance shrunk
towards a multiple of the identity. The score compares the two log densities; their
Mahalanobis distances use Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.language import is_held_out
from nestflow.llm.shingles import word_hashes
from nestflow.llm.storage import read_table
from nestflow.session import store

SHRINKAGE = 0.05
# Classes of bytes whose shares are statistics: capitals, digits, white space, bytes of
# letters beyond ASCII, marks of prose, and all other marks.
BYTE_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r", bytes(range(128, 256)), b".,;:'\"()-?",
                b"!#$%&*+/<=>@[\\]^_`{|}~"]
STATISTICS = len(BYTE_CLASSES) + 4


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the stored ``documents``, learned from two thirds of their ``labels``."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    measured = store(statistics(docs), "statistics")
    model = fit(measured, labels.filter(~is_held_out(F.col("doc_id"), 3, 1)))
    return score(measured, model).select("doc_id", is_held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score",
                                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log determinants of the classes 0 and 1."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    log_determinants: list[float]
    log_odds: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        density = [-0.5 * (((rows - m) @ f.T) ** 2).sum(axis=1) - 0.5 * d
                   for m, f, d in zip(self.means, self.factors, self.log_determinants)]
        # Statistics are correlated, so densities are less certain than they look.
        return 1 / (1 + np.exp(-np.clip((density[1] - density[0] + self.log_odds) / STATISTICS, -500, 500)))


def statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, statistics)`` of every whole text; null counts as empty. Other columns are ignored."""
    id_type = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(_measure, f"id {id_type}, statistics array<double>").withColumnRenamed("id", id_column))


def fit(measured: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality") -> Discriminant | None:
    """The model of all labelled documents; None unless both classes occur.

    Only sums over rows reach the driver. Null labels are ignored; a repeated label counts again.
    """
    rows = labels.select(id_column, F.col(label_column).cast("int").alias("label")).filter("label in (0, 1)")
    sums = (measured.join(rows, id_column).select("label", "statistics")
            .mapInArrow(_sum_moments, "label int, place int, value double")
            .groupBy("label", "place").agg(F.sum("value").alias("value")).orderBy("label", "place").collect())
    moments = [np.array([r["value"] for r in sums if r["label"] == label]) for label in (0, 1)]
    if not all(map(len, moments)):
        return None
    means, factors, determinants = [], [], []
    for m in moments:
        mean = m[1:STATISTICS + 1] / m[0]
        covariance = m[STATISTICS + 1:].reshape(STATISTICS, STATISTICS) / m[0] - np.outer(mean, mean)
        level = max(np.trace(covariance) / STATISTICS, 1e-3)
        factor = np.linalg.cholesky((1 - SHRINKAGE) * covariance + SHRINKAGE * level * np.eye(STATISTICS))
        means.append(mean)
        factors.append(np.linalg.inv(factor))
        determinants.append(2 * float(np.log(np.diag(factor)).sum()))
    return Discriminant(means, factors, determinants, float(np.log(moments[1][0] / moments[0][0])))


def score(measured: DataFrame, model: Discriminant | None, id_column: str = "doc_id") -> DataFrame:
    """``(id, score)``: the higher, the more likely class 1; 0.5 for all without a model."""
    id_type = measured.schema[id_column].dataType.simpleString()
    return (measured.select(F.col(id_column).alias("id"), "statistics")
            .mapInArrow(partial(_score, model), f"id {id_type}, score double").withColumnRenamed("id", id_column))


def _class_matrix() -> np.ndarray:
    matrix = np.zeros((256, len(BYTE_CLASSES)))
    for k, members in enumerate(BYTE_CLASSES):
        matrix[list(members), k] = 1
    return matrix


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    classes = _class_matrix()
    for batch in batches:
        rows = np.zeros((len(batch), STATISTICS))
        for k, text in enumerate(batch["text"].to_pylist()):
            data = (text or "").encode("utf-8", "surrogatepass")
            counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ classes
            words, _ = word_hashes([data.lower()])
            size, total = len(words), max(len(data), 1)
            repeats = np.count_nonzero(words[1:] == words[:-1]) / max(size, 1)
            varied = np.log1p(len(np.unique(words))) / np.log1p(max(size, 1))
            rows[k] = [*np.log(counts / total + 0.002), np.log1p(size), np.log1p(total / max(size, 1)), 5 * varied,
                       np.log(repeats + 0.01)]
        offsets = np.arange(0, rows.size + 1, STATISTICS, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(offsets, rows.ravel())],
                                         names=["id", "statistics"])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, STATISTICS)


def _sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((2, 1 + STATISTICS + STATISTICS**2))
    for batch in batches:
        rows, labels = _matrix(batch), batch["label"].to_numpy()
        for label in (0, 1):
            own = rows[labels == label]
            sums[label] += np.concatenate(([len(own)], own.sum(axis=0), (own.T @ own).ravel()))
    for label in (0, 1):
        if sums[label][0]:
            yield pa.RecordBatch.from_pydict({"label": pa.array([label] * sums.shape[1], pa.int32()),
                                              "place": pa.array(range(sums.shape[1]), pa.int32()), "value": sums[label]})


def _score(model: Discriminant | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = model.scores(_matrix(batch)) if model else np.full(len(batch), 0.5)
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores)], names=["id", "score"])
