"""Benchmark items in texts against a full alignment of every item with every text, on made-up rows."""

from __future__ import annotations

import random
import time

from nestflow.llm import decontamination


def fewest_edits(item, text):
    """The fewest edits between the item and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(item, 1):
        before, row[0] = row[:], i
        for j, other in enumerate(text, 1):
            row[j] = min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (letter != other))
    return min(row)


def allowed(item):
    grams = {item[k:k + 12] for k in range(len(item) - 11)}
    return min(len(item) * 6 // 100, (len(grams) - 1) // 12)


def edited(rng, text, edits):
    letters = list(text)
    for _ in range(edits):
        k = rng.randrange(len(letters))
        letters[k:k + 1] = rng.choice([[], ["q"], [letters[k], "z"]])
    return "".join(letters)


def test_items_equal_a_full_alignment(spark):
    rng = random.Random(5)

    def words(n):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8))) for _ in range(n))

    stem = words(8)
    items = [words(12) for _ in range(8)] + [f"{stem} {words(6)}" for _ in range(8)] + ["=" * 60, "ab " * 15]
    texts = [f"{words(5)} {edited(rng, rng.choice(items), rng.randrange(0, 9))} {words(5)}" for _ in range(60)]
    texts += [f"{words(3)} {stem} {words(3)}", "=" * 200, "ab " * 40, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_leaks(docs, bench).collect()}
    want = {}
    for i, text in enumerate(texts):
        for k, item in enumerate(items):
            edits = fewest_edits(item, text or "")
            if edits <= allowed(item):
                want[i, k] = edits
    assert got == want


def test_short_items_match_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "So: who wrote the iliad? Homer"), (2, "xwho wrote the iliad?"), (3, "Who wrote\tthe Iliad?"),
                                  (4, "a cat"), (5, "concat")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, "Who wrote the Iliad?"), (8, "cat"), (9, " cat"), (10, " "), (11, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()}
    assert got == {(1, 7), (3, 7), (4, 8), (4, 9)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, bench).collect()} == {2, 5}


def test_shared_stems_and_repetitive_texts_stay_cheap():
    rng = random.Random(6)
    stem = "which of the following statements about the made-up town is true: "
    items = decontamination.Items.of([(stem + "".join(rng.choice("abcdefghij ") for _ in range(90))).encode() for _ in range(1000)]
                                     + [b"=" * 80])
    start = time.process_time()
    assert list(items.matches(f"a text with {stem} and an answer".encode())) == []
    assert [k for k, _, _ in items.matches(b"=" * 20_000)] == [1000]
    assert time.process_time() - start < 0.5
