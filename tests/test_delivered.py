"""Processed offsets as intervals against a set of all offsets, on messages made up for the test."""

from __future__ import annotations

import random

from nestflow.streaming import delivered


def test_intervals_keep_every_offset_and_grow_with_gaps(spark, tmp_path):
    rng = random.Random(8)
    known, folder = set(), str(tmp_path)
    for batch in range(4):
        offsets = [("t", p, k) for p in (0, 1) for k in range(batch * 100, batch * 100 + 140) if rng.random() < 0.97]
        rows = spark.createDataFrame([(*o, f"v{o[2]}") for o in offsets + offsets[:20]], "topic string, partition_no int, msg_offset long, value string")
        for _ in range(2):
            # The second turn repeats the batch, as after a crash.
            seen = delivered.read_seen(spark, folder, batch)
            new = delivered.unseen(rows, seen, block=64)
            assert sorted((r.topic, r.partition_no, r.msg_offset) for r in new.collect()) == sorted(set(offsets) - known)
            delivered.write_seen(delivered.with_offsets(seen, new, block=64), folder, batch)
        known |= set(offsets)
    kept = delivered.read_seen(spark, folder, 4).collect()
    assert {(r.topic, r.partition_no, k) for r in kept for k in range(r.first_offset, r.last_offset + 1)} == known
    starts = sum((t, p, k - 1) not in known or k % 64 == 0 for t, p, k in known)
    assert len(kept) == starts
