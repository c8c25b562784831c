"""Reports without a SQL statement, checked against brute-force Python versions."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

import pytest

from nestflow.plans import jobs, records
from nestflow.sources.tables import read_table
from tests import rule_parsers as ref


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_team_name_variants_match_brute_force(spark, request, tables):
    folder = request.getfixturevalue(tables)
    spellings, rows = defaultdict(set), defaultdict(int)
    for r in read_table(spark, folder, "team_records").select("teamName").collect():
        if r.teamName is None:
            continue
        canon = unicodedata.normalize("NFC", r.teamName).strip().casefold()
        if canon:
            spellings[canon].add(r.teamName)
            rows[canon] += 1
    want = {c: (len(s), rows[c]) for c, s in spellings.items() if len(s) >= 2}
    got = {r.canonical: (r.variants, r.records) for r in records.team_name_variants(spark, folder).collect()}
    assert got == want


def test_slogan_file_runs_follow_each_stored_file(spark, sf001):
    files = {r.file_id: r.body for r in read_table(spark, sf001, "slogan_files").collect()}
    base = {r.record_id: r for r in records.team_stats_transform(spark, sf001).collect()}
    for file_id, body in files.items():
        ok, mapping = ref.string_map(ref.single_line(body))
        rows = jobs.team_stats_with_slogan_file(spark, sf001, file_id).collect()
        assert len(rows) == len(base)
        for r in rows:
            before = base[r.record_id]
            if before.pipelineStep in ("Validate fields", "Compute team stats"):
                assert (r.pipelineStep, r.exceptionType) == (before.pipelineStep, before.exceptionType)
            elif not ok:
                assert (r.pipelineStep, r.exceptionType) == ("Add team slogan", "IllegalStateException")
            elif mapping.get(r.teamName) is None:
                assert (r.pipelineStep, r.exceptionType) == ("Add team slogan", "IllegalArgumentException")
            else:
                assert r.pipelineStep is None and r.teamSlogan == mapping[r.teamName]
                assert r.teamTotalGoals == before.teamTotalGoals or before.pipelineStep == "Add team slogan"


def test_reconciliation_accounts_for_every_line(spark, odd):
    r = jobs.run_reconciliation(spark, odd).first()
    assert r.input_lines == read_table(spark, odd, "team_feed").count()
    assert r.input_lines == (r.good_rows + r.failed_deserialize + r.failed_validate
                             + r.failed_compute + r.failed_slogan)
    bad = sum(1 for x in read_table(spark, odd, "team_feed").select("line").collect()
              if ref.team_line(x.line) is None)
    assert r.failed_deserialize == bad
