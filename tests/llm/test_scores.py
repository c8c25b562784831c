"""Language, quality and toxicity on held-out texts that the tests make up."""

from __future__ import annotations

import random

from nestflow.llm import language, licenses, quality, toxicity

SYLLABLES = {"xa": ["ba", "ko", "tir", "mun", "sel"], "xb": ["fro", "gli", "wen", "sch", "ez"]}


def sentences(rng, kind, size=60):
    return " ".join("".join(rng.choices(SYLLABLES[kind], k=rng.randrange(1, 4))) for _ in range(size)).capitalize() + "."


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentences(rng, kind), kind) for i, kind in enumerate(["xa", "xb"] * 40)]
    learned = language.learn_dictionaries(spark.createDataFrame(rows + [(98, None, "xa"), (99, "t", None)], "doc_id long, text string, lang string"))
    new = [(i, sentences(rng, kind), kind) for i, kind in enumerate(["xa", "xb"] * 20)] + [(97, None, "und"), (98, "", "und"), (99, "12 !", "und")]
    docs = spark.createDataFrame(new, "doc_id long, text string, score string")
    got = {r.doc_id: r for r in language.identify(docs, learned).collect()}
    assert {i: r.lang_pred for i, r in got.items()} == {i: kind for i, _, kind in new}
    assert all(0 <= r.score <= 1 and r.reliable == (r.lang_pred != "und") for r in got.values())
    assert language.keep_identified(docs, learned).count() == 40
    assert {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"}


def test_copies_of_a_text_teach_its_language_once(spark):
    rng = random.Random(4)
    texts = [sentences(rng, "xa", 5) for _ in range(20)]
    rows = [(text, "xa") for text in texts for _ in range(language.SAMPLE_TEXTS)]
    learned = language.learn_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    assert sorted(learned["xa"].decode().split("\n")) == sorted(text.lower() for text in texts)


def test_quality_of_unseen_texts(spark):
    rng = random.Random(2)
    rows = [(i, sentences(rng, "xa", rng.randrange(20, 200)) if i % 3 else " ".join(f"{w.upper()}!!" for w in sentences(rng, "xa").split()))
            for i in range(150)]
    docs = spark.createDataFrame([*rows, (998, None), (999, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(90)] + [(90, None)], "doc_id long, quality long")
    measured = quality.statistics(docs)
    got = {r.doc_id: r.score for r in quality.score(measured, quality.fit(measured, labels)).collect()}
    assert all((got[i] >= 0.5) == (i % 3 > 0) for i in range(90, 150)) and 0 <= got[998] == got[999] <= 1
    assert quality.fit(measured, labels.filter("quality = 1")) is None


def test_toxic_clauses_of_unseen_texts(spark):
    rng = random.Random(3)

    def text(toxic):
        words = sentences(rng, "xb").split()
        if toxic:
            words.insert(rng.randrange(len(words)), "blorg" + rng.choice(["", "en", "ish"]))  # an invented insult
        return " ".join(words)

    docs = spark.createDataFrame([(i, text(i % 4 == 0)) for i in range(200)] + [(998, None), (999, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id long, toxic long")
    grammar = toxicity.learn(docs, labels)
    assert "blor" in grammar.stems
    got = {r.doc_id: r.score for r in toxicity.score(docs, grammar).collect()}
    assert all((got[i] >= 0.3) == (i % 4 == 0) for i in range(120, 200)) and got[998] == got[999] < 0.3


def test_clauses_end_in_the_state_of_their_meaning():
    read = toxicity.Clauses(["blorg"]).read
    assert [read(c) for c in ("you blorg", "a blorg", "not a blorg", "he said blorg", "the end", "kill you")] == [
        "aimed insult", "insult", "negated insult", "reported insult", "start", "aimed threat"]


def test_denied_reported_and_harmless_clauses():
    read = toxicity.Clauses(["blorg"], ["shoot"]).read
    want = {"not only stupid but a blorg": "insult", "they destroy old houses": "start", "you kill it with that solo": "start",
            "i'll shoot you": "aimed threat", "ich werde dich töten": "aimed threat", "i would never hurt you": "negated threat",
            "she said he would kill you": "reported threat", "you are not a blorg but a blorg": "aimed insult", "we shoot a film": "start"}
    assert {clause: read(clause) for clause in want} == want


def test_composed_transducers_do_what_they_do_in_turn():
    rng = random.Random(6)
    parts = [toxicity.DENIALS, toxicity.REPORTS, toxicity.AIMS]
    for _ in range(500):
        states, state = [t.start for t in parts], toxicity.CLAUSE.start
        for symbol in rng.choices(toxicity.SYMBOLS, k=8):
            state, output = toxicity.CLAUSE.step(state, symbol)
            for i, part in enumerate(parts):
                states[i], symbol = part.step(states[i], symbol)
            assert output == symbol


def test_threats_and_short_insults_are_learned_from_labels(spark):
    """Made up: "zorching" someone is a threat, zorching a garden is not, and "gix" is an insult."""
    rng = random.Random(7)
    kinds = [("I'll zorch you", 1), ("we zorch the garden", 0), ("I'll meet you", 0), ("a gix", 1), ("gixon", 0)]
    rows = [(i, f"{sentences(rng, 'xb', 20)} {kinds[i % 5][0]}. {sentences(rng, 'xb', 20)}", kinds[i % 5][1]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic long")
    grammar = toxicity.learn(docs.select("doc_id", "text"), docs.filter("doc_id < 200").select("doc_id", "toxic"))
    assert "zorc" in grammar.threats and "gix" in grammar.stems and "zorc" not in grammar.stems
    got = {r.doc_id: r.score for r in toxicity.score(docs, grammar).collect()}
    assert all((got[i] >= 0.3) == bool(toxic) for i, _, toxic in rows[200:])


def test_toxicity_of_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "you blorg", "x", 2), (1, "you blorg", "x", 2), (2, None, None, None)], "doc_id long, text string, id string, score long")
    labels = spark.createDataFrame([], "doc_id long, toxic long")
    grammar = toxicity.learn(docs, labels)
    assert toxicity.score(docs, grammar).count() == 3 and toxicity.score(docs.limit(0), grammar).count() == 0
    assert toxicity.learn(docs.limit(0), labels).stems == []


def test_license_notices(spark):
    texts = ["Intro.\nLicensed under the Apache License, Version 2.0.", "Licensed under CC BY-NC 4.0.", "My driving license is lost.",
             None, "", "This work is licensed under the GNU General Public License, version 2 - and more"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.license, r.confirmed, r.position) for r in licenses.find_licenses(docs).collect()}
    assert got[0] == ("Apache-2.0", True, 7) and got[1] == ("CC-BY-NC-4.0", True, 0) and got[5] == ("GPL-2.0", True, 0)
    assert got.keys() == {0, 1, 2, 5} and not got[2][1]


def test_every_license_notice_of_a_line(spark):
    apache, mit = "Licensed under the Apache License, Version 2.0.", "Released under the MIT License."
    texts = [f"{apache} {mit}", "Copyright 2020. " + "word " * 79 + apache, "Licensed under the MIT License or the Apache License, Version 2.0.",
             "This work is licensed under the GNU Lesser General Public License, version 3.", f"{mit} {mit}", "Licensed under the MIT License."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.doc_id, r.position, r.license) for r in licenses.find_licenses(docs).filter("confirmed").collect())
    assert got == [(0, 0, "Apache-2.0"), (0, 48, "MIT"), (1, 411, "Apache-2.0"), (2, 0, "Apache-2.0"), (2, 9, "MIT"), (3, 0, "LGPL-3.0"),
                   (4, 0, "MIT"), (4, 32, "MIT"), (5, 9, "MIT")]


def test_license_texts_headers_and_tags(spark):
    known = licenses.known_texts()
    # Each wording as a comment in a source file, its lines marked and one word in twenty changed.
    texts = ["int a;\n" + "\n".join(f" * {line}" for line in text.splitlines()) + "\nint b;" for _, text in known]
    texts += [" ".join("other" if k % 20 == 19 and w.islower() else w for k, w in enumerate(text.split())) for _, text in known]
    tags = {"// SPDX-License-Identifier: MIT": {"MIT"}, "SPDX-License-Identifier: (Apache-2.0 OR mit) AND Zlib.": {"Apache-2.0", "MIT", "Zlib"},
            "SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0 */": {"GPL-2.0"}}
    docs = spark.createDataFrame(list(enumerate([*texts, *tags])), "doc_id long, text string")
    got = {k: set() for k in range(len(texts) + len(tags))}
    for r in licenses.find_licenses(docs).filter("confirmed").collect():
        got[r.doc_id].add(r.license)
    assert list(got.values()) == [{name} for name, _ in known] * 2 + list(tags.values())


def test_compression_ranks_the_wording_of_a_block_first():
    known = licenses.known_texts()
    scanner = licenses.Scanner(licenses.NOTICES, known)
    rng = random.Random(5)
    for name, text in known:
        passage = f"{sentences(rng, 'xa', 30)} {text} {sentences(rng, 'xb', 30)}"
        best, *others = scanner.ranked(passage, [w.span() for w in licenses.WORD.finditer(passage)])
        near = [best, *(o for o in others if o[0] >= licenses.NEAR_BEST * best[0])]
        assert best[0] > 0 and name in {wording.license for _, wording, _, _ in near}


def test_licenses_of_an_empty_table_and_of_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License.", "x", "y")] * 2, "doc_id long, text string, license string, id string")
    assert licenses.find_licenses(docs.limit(0)).count() == 0
    assert [(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()] == [(1, "MIT")] * 2
