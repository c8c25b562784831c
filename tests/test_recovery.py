"""Misnamed teams, traced dead letters, JSON shapes and the serving table, against plain Python."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter, defaultdict

import pytest

from nestflow.operators import teams as tm
from nestflow.operators.jsonshape import json_shapes
from nestflow.operators.routing import failed
from nestflow.plans import deadletters, jobs, rescue, streams
from nestflow.session import scratch_path
from nestflow.sources.tables import read_table
from nestflow.streaming import serving
from tests.helpers import bag, cell
from tests.test_maintenance import failure_table, stats_table


def canonical(name):
    return unicodedata.normalize("NFC", name).strip().casefold()


@pytest.mark.parametrize("folder_name", ["odd", "sf0001"])
def test_misnamed_teams_are_rescued_by_their_only_known_name(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    stats, failures = stats_table(spark), failure_table(spark)
    raw, slogans = read_table(spark, folder, "team_records"), read_table(spark, folder, "team_slogans")
    got = rescue.rescue_misnamed(spark, raw, slogans, stats_table=stats, failure_table=failures).collect()

    current = {r.teamName: r.teamSlogan for r in slogans.filter("teamName is not null").orderBy("slogan_id").collect()}
    alike = defaultdict(list)
    for name in current:
        alike[canonical(name)].append(name)
    # With a slogan for every name, the transform gives the stats of all that can be computed.
    every = spark.createDataFrame([(r.teamName, "x") for r in raw.select("teamName").distinct().collect() if r.teamName is not None],
                                  "teamName string, teamSlogan string")
    full = tm.team_stats(raw, every).select(*tm.flat_stats(["record_id"])).collect()
    want = []
    for r in full:
        if r.pipelineStep or current.get(r.teamName) is not None:
            continue
        names = alike[canonical(r.teamName)] if canonical(r.teamName) else []
        slogan = current[names[0]] if len(names) == 1 else None
        if slogan is None:
            want.append((r.record_id, r.teamName, None, len(names), "Add team slogan", "IllegalArgumentException", r.teamScore, *[None] * 10))
        else:
            want.append((r.record_id, r.teamName, names[0], 1, None, None, r.teamScore, r.teamTotalGoals, slogan, *r[7:]))
    assert bag(got) == bag(want)
    rescued = [w for w in want if w[2] is not None]
    assert rescued and len(rescued) < len(want)
    assert Counter(r.teamName for r in spark.table(stats).collect()) == Counter(w[2] for w in rescued)
    assert spark.table(failures).count() == len(want) - len(rescued)


@pytest.mark.parametrize("folder_name", ["odd", "sf0001"])
def test_dead_letters_are_traced_to_their_first_line(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    lines, slogans = read_table(spark, folder, "team_feed"), read_table(spark, folder, "team_slogans")
    got = deadletters.trace_dead_letters(spark, folder).collect()
    # Without any slogan every line fails, and its dead letter has its text.
    texts = jobs.line_outcomes(lines, "line", tm.slogan_table(slogans.limit(0))).select(
        "failure.inputElement", "received_at", "line_id", "file_path", "line_no").collect()
    dead = jobs.line_outcomes(lines, "line", tm.slogan_table(slogans)).filter(failed()).select("failure.inputElement").collect()
    letters = Counter(r.inputElement for r in [*dead, *read_table(spark, folder, "failure_log").select("inputElement").collect()])
    sources = defaultdict(list)
    for text, *place in texts:
        sources[text].append(tuple(place))
    want = [(text, n, len(sources[text]), *(min(sources[text])[1:] if sources[text] else [None] * 3)) for text, n in letters.items()]
    assert bag(got) == bag(want)
    assert all(r.source_lines for r in got if r.inputElement in {d.inputElement for d in dead})


def test_shapes_of_made_up_lines(spark):
    early, late = dt.datetime(2026, 8, 1), dt.datetime(2026, 8, 2)
    rows = [(' {"a": 1, "b": [{"c": "12"}, {"c": null}, 3.5]} tail', late), ('{"a": 2, "a": true, "": {"b": []}}', early), ('{"a": NaN}', early),
            ("[1]", early), ('{"a": ', early), ("", early), (None, early), ('{"A": ' + "9" * 5000 + "}", None), ('{"a": 1}', early),
            ('{"\\ud800": false}', late), ("{}", early)]
    got = json_shapes(spark.createDataFrame(rows, "line string, at timestamp"), "line", "at")
    assert bag(got.collect()) == bag([
        ("a", "number", 2, 2, early, late), ("a", "boolean", 1, 1, early, early), ("b", "array", 1, 1, late, late),
        ("b[]", "object", 1, 2, late, late), ("b[]", "number", 1, 1, late, late), ("b[].c", "string", 1, 1, late, late),
        ("b[].c", "null", 1, 1, late, late), ("", "object", 1, 1, early, early), (".b", "array", 1, 1, early, early),
        ("A", "number", 1, 1, None, None), ("?", "boolean", 1, 1, late, late)])


@pytest.mark.parametrize("folder_name", ["odd", "sf0001"])
def test_serving_table_holds_the_newest_report(spark, request, folder_name):
    folder, state = request.getfixturevalue(folder_name), scratch_path(spark, "serving")
    first = streams.stream_current_team_stats(spark, folder, state).collect()
    again = streams.stream_current_team_stats(spark, folder, state)
    good = [r for r in streams.read_outcomes(spark, f"{state}/topic").collect() if r.pipelineStep is None]

    def age(r):
        past = dt.datetime(1, 1, 1)
        return r.produced_at or past, r.appended_at or past, r.partition_no, r.msg_offset, r.topic

    newest = {}
    for r in sorted(good, key=age):
        newest[r.teamName] = r
    assert newest and bag(first) == bag([[r[c] for c in again.columns] for r in newest.values()]) == bag(again.collect())


def test_late_and_repeated_rows_leave_the_serving_table_right(spark):
    """Rows land one file at a time, the newest first."""
    folder, out = scratch_path(spark, "landing"), scratch_path(spark, "table")
    schema = "team string, at long, goals long"
    assert serving.read_current(spark, out, schema).isEmpty()
    for rows in ([("a", 5, 1), ("b", None, 2)], [("a", 4, 9), ("b", 1, 3)], [("a", 5, 1), ("c", None, 4)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        serving.run_latest_per_key(spark.readStream.schema(schema).parquet(folder), ["team"], ["at"], out)
    assert {tuple(map(cell, r)) for r in serving.read_current(spark, out, schema).collect()} == {("a", 5, 1), ("b", 1, 3), ("c", None, 4)}
