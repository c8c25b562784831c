"""Property tests: the transform equals a plain-Python statement of its rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nestflow.operators import teams as tm
from nestflow.sources.literal import records_from_literals

NAMES = st.sampled_from(["PSG", "Real", "psg", " PSG", "", "Nice", "Lens"]) | st.none()
INTS = st.integers(min_value=-5, max_value=5) | st.none() | st.just(2**31 - 1)
PLAYER = st.tuples(st.sampled_from(["A", "B", "C", ""]) | st.none(),
                   st.sampled_from(["x", "y"]) | st.none(), INTS, INTS, INTS)
SCORERS = st.none() | st.lists(st.none() | PLAYER, max_size=5)
RECORDS = st.lists(st.tuples(NAMES, INTS, SCORERS), min_size=1, max_size=40)
SLOGANS = {"PSG": "Paris", "Real": None, "Nice": ""}


def expected(name, score, scorers):
    """(step, exception, total, top, best) by the transform's rules, in plain Python."""
    if name is None or name == "":
        return ("Validate fields", "TeamStatsRawValidatorException", None, None, None)
    if scorers is None or any(p is None for p in scorers):
        return ("Compute team stats", "NullPointerException", None, None, None)
    if not scorers:
        return ("Compute team stats", "NoSuchElementException", None, None, None)
    if SLOGANS.get(name) is None:
        return ("Add team slogan", "IllegalArgumentException", None, None, None)
    goals = [p[2] or 0 for p in scorers]
    assists = [p[3] or 0 for p in scorers]
    top = scorers[goals.index(max(goals))]
    best = scorers[assists.index(max(assists))]
    return (None, None, sum(goals), (top[0], top[1], top[2] or 0, top[4] or 0),
            (best[0], best[1], best[3] or 0, best[4] or 0))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(RECORDS)
def test_transform_matches_rules(spark, teams):
    raw = records_from_literals(spark, teams)
    dim = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(SLOGANS.items())],
                                "slogan_id long, teamName string, teamSlogan string")
    out = tm.team_stats(raw, tm.slogan_table(dim)).select(*tm.flat_stats(["record_id"])).collect()
    assert len(out) == len(teams)
    for row in out:
        name, score, scorers = teams[row.record_id - 1]
        step, exc, total, top, best = expected(name, score, scorers)
        assert (row.pipelineStep, row.exceptionType, row.teamTotalGoals) == (step, exc, total)
        assert row.teamScore == (score or 0)
        if step is None:
            assert (row.top_first_name, row.top_last_name, row.top_goals, row.top_games) == top
            assert (row.best_first_name, row.best_last_name, row.best_assists, row.best_games) == best
            assert row.teamSlogan == SLOGANS[name]


INT_TEXT = st.one_of(
    st.integers(min_value=-2**33, max_value=2**33).map(str),
    st.floats(min_value=-1e10, max_value=1e10, allow_nan=False).map(repr),
    st.sampled_from(['"12"', '"-7.9"', '" 30 "', '"1e3"', '"x3"', '""', "true", "null", '"NaN"',
                     '"Infinity"', "1e2", "-0", "2147483647", "2147483648", "-2147483648", "{}", "[]"]))


@st.composite
def team_lines(draw):
    fields = []
    if draw(st.booleans()):
        fields.append('"teamName": ' + draw(st.sampled_from(['"A"', '""', "null", "7", '"\\u00e9"', "{}"])))
    if draw(st.booleans()):
        fields.append('"teamScore": ' + draw(INT_TEXT))
    if draw(st.booleans()):
        players = []
        for _ in range(draw(st.integers(min_value=0, max_value=3))):
            if draw(st.booleans()):
                players.append("null")
            else:
                players.append('{"scorerFirstName": "p", "goals": %s, "games": %s}'
                               % (draw(INT_TEXT), draw(INT_TEXT)))
        fields.append('"scorers": [' + ", ".join(players) + "]")
    if draw(st.booleans()):
        fields.append('"extra": {"k": [1, 2]}')
    if fields and draw(st.booleans()):
        fields.append(fields[0])
    line = "{" + ", ".join(draw(st.permutations(fields))) + "}"
    return line + draw(st.sampled_from(["", " ", " trailing", "\t"]))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(team_lines(), min_size=1, max_size=30))
def test_json_lines_follow_the_rules(spark, lines):
    from nestflow.operators import parsing
    from tests import rule_parsers as ref
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    for row in parsing.parse_team_lines(df, "line").collect():
        want = ref.team_line(lines[row.line_id])
        got = None if row.malformed else (
            row.teamName, row.teamScore,
            None if row.scorers is None else [None if s is None else tuple(s) for s in row.scorers])
        assert got == want, lines[row.line_id]


@st.composite
def slogan_documents(draw):
    import json
    keys = st.sampled_from(["A", "B", "a", " A", "é", ""])
    values = st.one_of(st.sampled_from(['"x"', '""', "null", '"\\u00e9t\\u00e9"', "5", "[1]"]),
                       st.text(alphabet="ab cç", max_size=4).map(json.dumps))
    pairs = draw(st.lists(st.tuples(keys, values), max_size=5))
    body = "{" + ", ".join(f"{json.dumps(k)}: {v}" for k, v in pairs) + "}"
    return draw(st.sampled_from(["", "\n", "  ", "\n\n"])) + body + draw(
        st.sampled_from(["", "\n", " x", "\n{}", "  \n"]))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(slogan_documents(), min_size=1, max_size=20))
def test_slogan_documents_follow_the_rules(spark, bodies):
    from pyspark.sql import functions as F

    from nestflow.operators import parsing
    from tests import rule_parsers as ref
    df = spark.createDataFrame(list(enumerate(bodies)), "file_id long, body string")
    rows = parsing.string_map_rows(df, F.col("body")).collect()
    for i, body in enumerate(bodies):
        ok, mapping = ref.string_map(body)
        mine = [r for r in rows if r.file_id == i]
        if ok:
            assert {r.teamName: r.teamSlogan for r in mine} == mapping and len(mine) == len(mapping), body
        else:
            assert [(r.ok, r.teamName) for r in mine] == [(False, None)], body


@st.composite
def array_documents(draw):
    elements = draw(st.lists(st.one_of(st.just("null"),
                                       team_lines().map(lambda line: line[:line.rindex("}") + 1])), max_size=4))
    sep = draw(st.sampled_from([", ", ",\n  "]))
    body = "[" + sep.join(elements) + "]"
    return draw(st.sampled_from([body, "  " + body + "\n", body + " x", body[1:-1] if elements else "{}"]))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(array_documents(), min_size=1, max_size=15))
def test_array_documents_follow_the_rules(spark, bodies):
    from nestflow.operators import parsing
    from tests import rule_parsers as ref
    df = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, body string")
    rows = parsing.explode_team_documents(df, "body").collect()
    for i, body in enumerate(bodies):
        want = ref.team_array(body)
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.element_pos or 0)
        if want is None:
            assert [(r.element_pos, r.malformed) for r in mine] == [(None, True)], body
        else:
            got = [None if r.malformed else (r.teamName, r.teamScore, None if r.scorers is None
                                             else [None if s is None else tuple(s) for s in r.scorers])
                   for r in mine]
            assert got == want, body
