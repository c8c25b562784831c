"""Near and exact duplicates against brute-force versions, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from nestflow.llm import exact_dedup, ngram_join, prefix_tree
from nestflow.llm.shingles import shingle_sets

SCHEMA = "doc_id long, text string, id string, key long"


def frame(spark, texts):
    """Documents with further columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def word_sets(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def linked_components(texts):
    sets = [word_sets(t) for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((label[a], label[b]), reverse=True)
                label = [new if x == old else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def near_copies(rng, size, copies, changes):
    base = [f"w{rng.randrange(10_000)}" for _ in range(size)]
    out = []
    for _ in range(copies):
        words = list(base)
        for _ in range(rng.randrange(changes + 1)):
            words[rng.randrange(size)] = f"w{rng.randrange(10_000)}"
        out.append(" ".join(words))
    return out


def test_shingle_counts_match_plain_python():
    odd = ["", None, " \t", "a", "A b  c\td\x0be", "x" * 600 + " b c d e f", "\x85a b\xa0c d e f", "a b c d e a b c d e"]
    assert [len(s) for s in shingle_sets(odd, 5)] == [len(word_sets(t)) for t in odd]


def test_tree_finds_what_pairwise_comparison_finds():
    rng = random.Random(1)
    sets = [np.array(sorted(rng.sample(range(60), rng.randrange(1, 50))), np.uint64) for _ in range(60)]
    sets += [s[:-1] for s in sets if len(s) > 6] + [np.arange(50, dtype=np.uint64)]
    tree = prefix_tree.build(sets)
    for probe in sets:
        want = {k for k, s in enumerate(sets) if 100 * len(np.intersect1d(s, probe)) >= 80 * len(np.union1d(s, probe))}
        assert set(prefix_tree.similar(tree, probe, 80)) == want


def test_components_match_brute_force(spark):
    rng = random.Random(2)
    passage = " ".join(f"p{k}" for k in range(30))
    texts = near_copies(rng, 60, 60, 4) + near_copies(rng, 200, 12, 9) + near_copies(rng, 8, 6, 1)
    texts += [f"{passage} " + " ".join(f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(4, 60))) for _ in range(25)]
    texts += ["", None, "  ", "one two", "One  two", "one", texts[0], texts[0].upper(), "a " * 4000]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_text_components(frame(spark, texts)).collect()}
    assert got == linked_components(texts)
    kept = ngram_join.one_of_each_component(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "id", "key"]
    assert {r.doc_id for r in kept.collect()} == {c for _, c in got.values()}


def test_exact_copies(spark):
    texts = ["b", "a", "a", "b ", None, "", "a" * 500 + "x", "a" * 500 + "y", "a" * 500 + "x", "A"]
    want = {}
    for i, t in enumerate(texts):
        same = [k for k, u in enumerate(texts) if (u or "") == (t or "")]
        want[i] = (max(same), len(same), i == max(same), hashlib.sha256((t or "").encode()).hexdigest())
    docs = frame(spark, texts)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.exact_copies(docs).collect()}
    assert got == want
    # Repeated rows of the kept document are one document.
    once = exact_dedup.without_copies(docs.unionByName(docs))
    assert sorted(r.doc_id for r in once.collect()) == sorted(i for i, w in want.items() if w[2])


def test_empty_tables(spark):
    docs = frame(spark, ["a"]).filter("false")
    assert ngram_join.similar_text_components(docs).count() == 0
    assert exact_dedup.exact_copies(docs).count() == 0 and exact_dedup.without_copies(docs).count() == 0
