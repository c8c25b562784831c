"""Connected components and sessions against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import random

from nestflow.operators import graph, sessions
from nestflow.plans import players
from nestflow.sources.tables import read_table


def union_find_components(groups):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups:
        members = list(members)
        for m in members:
            find(m)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for x in parent:
        comps.setdefault(find(x), []).append(x)
    return {x: (min(c), len(c)) for c in comps.values() for x in c}


def test_teammate_components_match_union_find(spark, sf001):
    groups = []
    for r in read_table(spark, sf001, "team_records").select("scorers").collect():
        if r.scorers:
            nodes = {(s.scorerLastName, s.scorerFirstName) for s in r.scorers
                     if s is not None and s.scorerFirstName is not None and s.scorerLastName is not None}
            if nodes:
                groups.append(sorted(nodes))
    want = union_find_components(groups)
    got = {(r.lastName, r.firstName): ((r.component_last, r.component_first), r.size)
           for r in players.player_teammate_components(spark, sf001).collect()}
    assert got == want


def test_components_on_a_long_chain(spark):
    # A path 0-1-2-...-199: the slowest shape for plain label propagation.
    edges = spark.createDataFrame([(i + 1, i) for i in range(199)], "src long, dst long")
    assert {(r.node, r.component) for r in graph.connected_components(edges).collect()} == {(i, 0) for i in range(200)}


def test_components_over_several_tasks_match_one_task(spark):
    rng = random.Random(4)
    # One node with many neighbours, a sparse random graph, a loop and a repeated edge.
    pairs = [(7, n) for n in range(100, 160)] + [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)]
    pairs += [(5, 5), (7, 100)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    want = union_find_components(pairs)
    for size in (1000, 20):
        got = {r.node: r.component for r in graph.connected_components(edges, edges_per_task=size).collect()}
        assert got == {node: component for node, (component, _) in want.items()}


def brute_sessions(events, gap):
    out = {}
    for key in {k for k, _, _ in events}:
        times = sorted((t, v) for k, t, v in events if k == key)
        start, last, n, total = None, None, 0, 0
        for t, v in times:
            if last is None or (t - last).total_seconds() > gap:
                if start is not None:
                    out[(key, start)] = (last, n, total)
                start, n, total = t, 0, 0
            last, n, total = t, n + 1, total + v
        out[(key, start)] = (last, n, total)
    return out


def test_sessions_match_brute_force(spark):
    rnd = random.Random(5)
    base = dt.datetime(2026, 7, 1)
    events = []
    for key in ["hot", "a", "b"]:
        t = base
        for _ in range(300 if key == "hot" else 40):
            t += dt.timedelta(minutes=rnd.choice([1, 5, 29, 30, 31, 65, 200, 1500]))
            events.append((key, t, rnd.randint(0, 9)))
    events.append(("a", events[-1][1], 1))  # a repeated timestamp
    df = spark.createDataFrame(events, "k string, ts timestamp, v long")
    want = brute_sessions(events, 30 * 60)
    for bucket in (None, 60, 7200, 86400):
        got = {(r.k, r.session_start): (r.session_end, r.messages, r.v)
               for r in sessions.sessionize(df, "k", "ts", 30 * 60, ["v"], bucket_seconds=bucket).collect()}
        assert got == want, bucket
