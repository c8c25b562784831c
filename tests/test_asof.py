"""The next later time of a key against a search through all times, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from nestflow.operators.asof import next_later


@pytest.mark.parametrize("bucket", [60, 3600, 10_000_000])
def test_next_later_equals_a_full_search(spark, bucket):
    rng = random.Random(bucket)
    start = dt.datetime(1969, 12, 31, 22)

    def rows(count):
        return [(rng.choice(["a", "a", "b", "c", None]), None if rng.random() < 0.05 else
                 start + dt.timedelta(seconds=rng.randrange(0, 20_000, 50), microseconds=rng.choice([0, 1]))) for _ in range(count)]

    left, right = rows(400), rows(60)
    schema = "team string, time timestamp"
    got = next_later(spark.createDataFrame([(*r, k) for k, r in enumerate(left)], schema + ", next long"),
                     spark.createDataFrame(right, schema), "team", "time", bucket)
    want = {k: min((u for other, u in right if other == team and u and t and team and u > t), default=None) for k, (team, t) in enumerate(left)}
    assert {r["next"]: r.next_time for r in got.collect()} == want
    assert got.count() == len(left)
