"""Reading team JSON and slogan documents, checked against plain-Python parsers."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from nestflow.functions import jsoncols as J
from nestflow.operators import parsing
from nestflow.plans import history, records
from nestflow.sources.tables import read_table
from tests import rule_parsers as ref

# Made-up lines for the test: each kind of odd or broken input the reader must handle.
ODD_LINES = [
    '{"teamName": "A", "teamScore": 3, "scorers": [{"scorerFirstName": "x", "goals": 2}]}',
    '{"teamName": "A", "teamScore": "30", "scorers": []} trailing',
    '{"teamName": "A", "teamScore": 12.9, "scorers": null}',
    '{"teamName": "A", "teamScore": -12.9}',
    '{"teamName": 413, "teamScore": 1, "scorers": [null]}',
    '{"teamName": "A", "TeamName": "B", "teamName": "C"}',
    '{"teamName": "A", "teamScore": "x3"}',
    '{"teamName": "A", "teamScore": 8697729779}',
    '{"teamName": "A", "scorers": [{"goals": "1e3"}, {"goals": 2147483648}]}',
    "{'teamName': 'A'}", "[{\"teamName\": \"A\"}]", "null", "", '{"teamName": "A"',
    '  {"teamName": "\\u00e9t\\u00e9", "extra": {"nested": [1, 2]}}  ',
]


def _typed(row):
    if row.malformed:
        return None
    scorers = None if row.scorers is None else [None if s is None else tuple(s) for s in row.scorers]
    return (row.teamName, row.teamScore, scorers)


def test_odd_lines_follow_the_rules(spark):
    df = spark.createDataFrame(list(enumerate(ODD_LINES)), "line_id long, line string")
    got = {r.line_id: _typed(r) for r in parsing.parse_team_lines(df, "line").collect()}
    for i, line in enumerate(ODD_LINES):
        assert got[i] == ref.team_line(line), line


# Made-up slogan documents for the test, one per kind of body.
DOCS = ['{"a": "1", "b": null, "a": "3"}', '{"a":"1"}\n{"b":"2"}', "null", "{}", '["x"]',
        '{"a": 5}', '{"a":"1"', '  {"z": "q", "b": ""}\n', '{\n  "k": "v"\n}\n']


def test_slogan_documents_match_brute_force(spark):
    df = spark.createDataFrame(list(enumerate(DOCS)), "file_id long, body string")
    rows = parsing.string_map_rows(df, F.col("body")).collect()
    for i, body in enumerate(DOCS):
        ok, mapping = ref.string_map(body)
        mine = [r for r in rows if r.file_id == i]
        if not ok:
            assert [(r.ok, r.teamName) for r in mine] == [(False, None)], body
        else:
            assert {r.teamName: r.teamSlogan for r in mine} == mapping and all(r.ok for r in mine)


def test_json_array_documents(spark):
    docs = ['[{"teamName": "A", "teamScore": "2"}, null, {"teamName": "B", "teamScore": "x"}]',
            '{"teamName": "A"}', "[]", '[{"teamName": "A"}] x', '[{"teamName": "A"',
            '  [ {"teamName": 7} ]  ']
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, body string")
    rows = sorted(parsing.explode_team_documents(df, "body").collect(),
                  key=lambda r: (r.doc_id, r.element_pos or 0))
    got = [(r.doc_id, r.element_pos, r.malformed, r.teamName) for r in rows]
    assert got == [(0, 1, False, "A"), (0, 2, True, None), (0, 3, True, None), (1, None, True, None),
                   (3, None, True, None), (4, None, True, None), (5, 1, False, "7")]


def test_serialized_records_parse_back(spark, odd):
    raw = {r.record_id: r for r in read_table(spark, odd, "team_records").collect()}
    for r in records.serialize_team_records_json(spark, odd).collect():
        value = json.loads(r.json)
        assert list(value) == ["teamName", "teamScore", "scorers"]
        src = raw[r.record_id]
        assert value["teamName"] == src.teamName and value["teamScore"] == src.teamScore
        want = None if src.scorers is None else [None if s is None else s.asDict() for s in src.scorers]
        assert value["scorers"] == want


def test_exported_stats_parse_back(spark, odd):
    rows = history.export_stats_ndjson(spark, odd).collect()
    src = read_table(spark, odd, "stat_history").collect()
    assert len(rows) == len(src)
    keys = ["teamName", "teamScore", "teamTotalGoals", "teamSlogan", "topScorerStats",
            "bestPasserStats", "ingestionDate"]
    parsed = [json.loads(r.json) for r in rows]
    assert all(list(p) == keys for p in parsed)
    want = sorted(repr((s.teamName, s.teamTotalGoals, None if s.ingestionDate is None
                        else s.ingestionDate.strftime("%Y-%m-%dT%H:%M:%S.%f"))) for s in src)
    have = sorted(repr((p["teamName"], p["teamTotalGoals"], None if p["ingestionDate"] is None
                        else p["ingestionDate"].rstrip("Z"))) for p in parsed)
    assert want == have


def test_compact_json_writes_nulls(spark):
    df = spark.createDataFrame([(None, 1)], "a string, b int")
    assert df.select(J.to_compact_json(F.struct("a", "b"))).first()[0] == '{"a":null,"b":1}'


def test_forms_that_only_a_cast_reads_are_malformed(spark):
    texts = ["5d", "5f", "0x1p3", "NaN", "5", " 12.9 ", "1e1"]
    lines = spark.createDataFrame([(json.dumps({"teamName": "A", "teamScore": t}),) for t in texts], "line string")
    got = [(r.malformed, r.teamScore) for r in parsing.parse_team_lines(lines, "line").collect()]
    assert got == [(True, None)] * 4 + [(False, 5), (False, 12), (False, 10)]


def test_plain_ints_and_other_numbers_mix_in_a_line(spark):
    texts = ['{"teamName": "A", "teamScore": 5, "scorers": [{"goals": 2}, null]}', '{"teamScore": 5.9}',
             '{"teamScore": "x", "teamScore": 7}', '{"scorers": [{"goals": 1}, {"goals": "3"}]}',
             '{"teamScore": 3000000000}', '{"teamName": "A"']
    lines = spark.createDataFrame(list(enumerate(texts)), "id int, line string")
    got = [(r.malformed, r.teamScore, r.scorers and [x and x.goals for x in r.scorers])
           for r in parsing.parse_team_lines(lines, "line").orderBy("id").collect()]
    assert got == [(False, 5, [2, None]), (False, 5, None), (False, 7, None), (False, 0, [1, 3]), (True, None, None), (True, None, None)]


def test_one_bad_element_leaves_the_others(spark):
    body = '[1, {"teamName": "B", "scorers": []}, {"teamName": "C", "scorers": "x"}]'
    docs = spark.createDataFrame([(1, body)], "doc_id long, body string")
    got = {r.element_pos: (r.malformed, r.teamName) for r in parsing.explode_team_documents(docs, "body").collect()}
    assert got == {1: (True, None), 2: (False, "B"), 3: (True, None)}


def test_a_string_that_holds_an_object_is_malformed_everywhere(spark):
    team = '{"teamName": "{\\"X\\"}"}'
    text = json.dumps(team)
    df = spark.createDataFrame([(1, text, f"[{text}, {team}]")], "id long, line string, body string")
    assert [r.malformed for r in parsing.parse_team_lines(df, "line").collect()] == [True]
    got = {r.element_pos: (r.malformed, r.teamName) for r in parsing.explode_team_documents(df, "body").collect()}
    assert got == {1: (True, None), 2: (False, '{"X"}')}
