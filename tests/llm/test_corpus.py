"""Mixing, leaks, archives and chats: exact counts and round trips on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

from nestflow.llm import chat, decontamination, mixing, warc


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 90), rng.choice(["a", "a", "a", "b", None])) for i in range(400)]
    rows += [(900, None, "a"), (901, "", "b"), (902, "one two", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, mixing.cycled_weights(docs)).collect()
    source = {i: s for i, _, s in rows}
    size = {s: sum(len((t or "").split()) for _, t, u in rows if u == s) for s in set(source.values())}
    total, taken, target = sum(size.values()), dict.fromkeys(size, 0), {}
    for r in mix:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken <= 3 * r.size and r.source_size == size[source[r.doc_id]]
    assert all(abs(taken[s] - target[s]) <= 1 for s in size) and abs(sum(target.values()) - total) < 1e-6
    assert target["c"] == 6
    open_sources = {s: target[s] / w for s, w in {"a": 1, "b": 2, None: 1}.items() if target[s] < 3 * size[s] - 1e-6}
    assert max(open_sources.values()) - min(open_sources.values()) < 1e-6
    again = mixing.mix_sources(docs.repartition(7), mixing.cycled_weights(docs)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, mix))
    assert mixing.mix_sources(docs.filter("false"), mixing.cycled_weights(docs)).count() == 0


def test_leaks_are_found_after_edits(spark):
    rng = random.Random(2)

    def words(n):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(n))

    item = words(30)
    edited = item[:50] + item[52:100].upper() + "zz" + item[100:]
    broken = "".join(c if k % 7 else "#" for k, c in enumerate(item))
    texts = [words(200), f"{words(40)}\n{item} {words(9)}", edited, f"{words(400)} {edited}", broken, item[:90], None, ""]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, item long")
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "short")], "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.edits) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert got == {1: (5, 0), 2: (5, 4), 3: (5, 4)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()} == {0, 4, 5, 6, 7}
    assert decontamination.find_leaks(docs, benchmark.filter("false")).count() == 0


def test_alignment_counts_edits():
    assert decontamination.align(b"abcdefgh", b"xxabcXdefgh", 0, 4, 3) == (1, 3)
    assert decontamination.align(b"abcdefgh", b"xxabdefgh", 0, 4, 3)[0] == 1
    assert decontamination.align(b"abcdefgh", b"zzzzzzzzzz", 0, 2, 3) is None


def test_archives_round_trip(spark, tmp_path):
    long = "é<p>" * 90_000 + "WARC/1.1\r\nWARC-Type: response\r\n\r\n" + "z" * 300_000
    pages = [(1, "http://a/ b", "x" * 1000), (2, None, "x" * 1000), (3, "u", "x" * 999), (4, "u", "x" * 999), (5, "u", None), (6, "u", ""),
             (7, "u", long), (8, "u", long), (9, "WARC/1.1\r\n", "WARC/1.1\r\n\r\n\r\n"), (10, "u", "a\r\n\r\n")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = {r.page_id: tuple(r)[1:] for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    refers = {1: 2, 7: 8}
    for page, _, html in pages:
        data = (html or "").encode()
        assert got[page] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if page in refers else "response", refers.get(page))
    chunks = warc.read_chunks(spark, str(tmp_path / "w")).filter("fields['Page-ID'] = '8'").collect()
    assert "".join(c.data for c in sorted(chunks, key=lambda c: c.chunk)) == long


def test_events_fold_into_final_messages(spark):
    control = "</s>[INST] <|end|> <\\|x [\\INST]"  # control strings, some with backslashes before
    events = [(1, 1, "message", "user", "helo"), (1, 2, "delta", "assistant", "Hi"), (1, 3, "delta", "assistant", " there"),
              (1, 4, "edit", "user", control), (1, 5, "delta", "assistant", "No"), (1, 6, "regenerate", "assistant", None),
              (1, 7, "delta", "assistant", control), (2, None, None, None, None)]
    log = spark.createDataFrame(events, "conv_id long, sequence long, kind string, role string, text string")
    parts = chat.format_events(log)
    assert [control in r.formatted for r in parts.collect()] == [False] * 3
    got = {r.conv_id: r for r in chat.formatted_digests(parts).collect()}
    turns = f"user\n{control}\nassistant\n{control}\n"
    assert (got[1].n_turns, got[1].turns_sha256) == (2, hashlib.sha256(turns.encode()).hexdigest())
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(control), hashlib.sha256(control.encode()).hexdigest())
    assert (got[2].n_turns, got[2].loss_chars) == (1, 0)
    assert chat.formatted_digests(chat.format_events(log.filter("false"))).count() == 0


def test_mix_keeps_columns_with_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c", "s", 5, 6, 7), (2, "d e", None, 8, 9, 10)],
                                 "doc_id long, text string, source string, _id int, id int, mix_taken int")
    got = mixing.take_mix(docs, mixing.cycled_weights(docs))
    assert got.columns == ["doc_id", "text", "source", "_id", "id", "mix_taken"]
    assert {(r.doc_id, r["_id"], r["id"]) for r in got.collect()} <= {(1, 5, 6), (2, 8, 9)}
