"""Repeated passages against a version that looks up every run of words, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest

from nestflow.llm import repeats

SCHEMA = "doc_id long, text string, id string, row int, anchor int"


def brute_force(rows, width):
    """What is left of each text when words are looked up in all documents with smaller ids."""
    largest = 2**63 - 1
    starts = {}
    for i, text in rows:
        words = (text or "").encode().split()
        for k in range(len(words) - width + 1):
            run = tuple(words[k:k + width])
            starts[run] = min(starts.get(run, largest), largest if i is None else i)
    out = []
    for i, text in rows:
        words = (text or "").encode().split()
        gone = {k + j for k in range(len(words) - width + 1) for j in range(width)
                if starts[tuple(words[k:k + width])] < (largest if i is None else i)}
        out.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out, key=str)


def made_up(seed, documents, vocabulary, shared):
    """Texts that share passages, with whole copies, repetitions inside a text, and odd rows."""
    rng = random.Random(seed)

    def text(n):
        return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))

    passages = [text(rng.randrange(5, 60)) for _ in range(shared)]
    rows = []
    for i in range(documents):
        parts = [text(rng.randrange(0, 40)) if rng.random() < 0.5 else rng.choice(passages) for _ in range(rng.randrange(1, 6))]
        rows.append((i * 7 % documents, rng.choice([" ", "\n", "\t  "]).join(parts)))
    rows += [(1000 + i, rows[i][1]) for i in range(5)] + [rows[3], (rows[4][0], text(50) + " " + passages[0])]
    odd = [None, "", " \n", "one", " ".join(["="] * 400), " ".join(["= -"] * 90), " ".join(["="] * 13), "é ü " * 20, "x" * 5000]
    return rows + [(2000 + i, t) for i, t in enumerate(odd + odd)] + [(None, passages[0] * 2), (None, passages[0] * 2)]


@pytest.mark.parametrize("seed,vocabulary,width,group", [(1, 500, 13, 1 << 17), (2, 3, 13, 1 << 17), (3, 500, 13, 4), (4, 2, 6, 30)])
def test_words_left_equal_a_full_lookup(spark, seed, vocabulary, width, group):
    rows = made_up(seed, 150, vocabulary, 12)
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(3)
    got = repeats.without_repeats(docs, width=width, group_strands=group)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows, width)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert repeats.without_repeats(docs).count() == 0


def test_stored_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    got = repeats.without_repeats(docs)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force([(r.doc_id, r.text) for r in docs.collect()], 13)
