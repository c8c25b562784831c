"""Vector clusters and codes against plain-Python versions that compare every vector with everything."""

from __future__ import annotations

import hashlib
import math
import random
import struct

import pytest

from nestflow.llm import centroids, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, id string, cluster int, vector string, key int"


def near(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def digest(*rows):
    return hashlib.sha256(",".join(str(x) for row in rows for x in row).encode()).hexdigest()


def whole(rows, size, scale):
    return [(i, [math.floor(scale * x) for x in v], label) for i, v, label in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]


def clustered(rows, size, k, rounds):
    kept = whole(rows, size, 1024)
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centres = [v for _, v, _ in first]
    for round_ in range(rounds + 1):
        own = [min(range(len(centres)), key=lambda c: (near(v, centres[c]), c)) for _, v, _ in kept]
        for c in range(len(centres)) if round_ < rounds else ():
            members = [v for (_, v, _), o in zip(kept, own) if o == c]
            if members:
                centres[c] = [sum(column) // len(members) for column in zip(*members)]
    away = [near(v, centres[c]) for (_, v, _), c in zip(kept, own)]
    return sorted((i, c, d, sum(e for e, o in zip(away, own) if o == c), sum(away), digest(centres[c]))
                  for (i, _, _), c, d in zip(kept, own, away))


def coded(rows, size, parts, entries, rounds):
    kept, n = whole(rows, size, 4096), size // parts
    cut = [[v[k * n:k * n + n] for k in range(parts)] for _, v, _ in kept]
    first = sorted(range(len(kept)), key=lambda r: (kept[r][0], kept[r][1]))[:entries]
    books = [[cut[r][k] for r in first] for k in range(parts)]

    def nearest(part, book):
        return min((near(part, e), j) for j, e in enumerate(book))

    for _ in range(rounds):
        for k, book in enumerate(books):
            own = [nearest(c[k], book)[1] for c in cut]
            for j in range(len(book)):
                members = [c[k] for c, o in zip(cut, own) if o == j]
                if members:
                    book[j] = [sum(column) // len(members) for column in zip(*members)]
    found = [[nearest(c[k], books[k]) for k in range(parts)] for c in cut]
    errors = [sum(d for d, _ in f) for f in found]
    return sorted((i, "".join(f"{j:02x}" for _, j in f), e,
                   sum(x for x, (_, _, other) in zip(errors, kept) if other == label),
                   digest(*[entry for book in books for entry in book]))
                  for (i, _, label), f, e in zip(kept, found, errors))


def made_up(seed, count, size, spread):
    """Vectors in loose groups, with ties, repeated vectors, large components and unusable rows."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-spread, spread) for _ in range(size)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, spread / 4) for x in rng.choice(centres)], rng.choice([None, 1, 2])) for i in range(count)]
    rows += [(count + i, rows[i % 3][1], None) for i in range(9)] + [(count + 20 + i, [0.0] * size, 7) for i in range(4)]
    odd = [None, [], [1.0], [float("nan")] * size, [None] * size, [float("inf")] + [0.0] * (size - 1), [0.5] * (size + 1)]
    # Components are single-precision in the table.
    return [(i, v and [x if x is None else single(x) for x in v], label)
            for i, v, label in rows + [(900 + i, v, 1) for i, v in enumerate(odd)]]


def single(x):
    return struct.unpack("f", struct.pack("f", x))[0]


def frame(spark, rows):
    """Vectors with further columns whose names the operators also use inside."""
    return spark.createDataFrame([(*r, "x", 5, "y", 3) for r in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("seed,count,spread,k", [(1, 300, 0.5, 8), (2, 120, 0.004, 8), (3, 60, 90.0, 3), (4, 3, 1.0, 8)])
def test_clusters_equal_full_comparison(spark, seed, count, spread, k):
    rows = made_up(seed, count, 16, spread)
    got = centroids.cluster_vectors(frame(spark, rows), size=16, clusters=k)
    assert sorted(map(tuple, got.collect())) == clustered(rows, 16, k, 10)


@pytest.mark.parametrize("seed,count,spread", [(1, 200, 0.5), (2, 90, 0.001), (3, 3, 40.0)])
def test_codes_equal_full_comparison(spark, seed, count, spread):
    rows = made_up(seed, count, 32, spread)
    got = vector_codes.encode_vectors(frame(spark, rows), size=32, parts=8)
    assert sorted(map(tuple, got.collect())) == coded(rows, 32, 8, 16, 6)


@pytest.mark.parametrize("operator", [centroids.cluster_vectors, vector_codes.encode_vectors])
def test_without_usable_vectors_there_is_no_row(spark, operator):
    assert operator(frame(spark, [(1, None, 1), (2, [1.0], None)])).count() == 0
    assert operator(frame(spark, []).limit(0)).count() == 0
    assert operator(frame(spark, [(1, [0.25] * 64, None)])).count() == 1


def test_stored_vectors(spark, odd):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    assert sorted(map(tuple, centroids.embedding_clusters(spark, odd).collect())) == clustered(rows, 64, 8, 10)
    assert sorted(map(tuple, vector_codes.embedding_codes(spark, odd).collect())) == coded(rows, 64, 8, 16, 6)
