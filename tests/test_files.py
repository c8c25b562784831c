"""File readers: JSON lines (strict or marking), numbered lines and whole documents."""

from __future__ import annotations

import os

import pytest

from nestflow.plans import jobs
from nestflow.session import scratch_path
from nestflow.sinks import logs
from nestflow.sources import files


def write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


# Made-up team lines for the test; the last one is deliberately truncated.
GOOD = '{"teamName": "A", "teamScore": 1, "scorers": [{"scorerFirstName": "x", "goals": 3}]}'
BAD = '{"teamName": "B", "teamScore": 2, "scorers": [{"scorerFi'


def test_strict_read_fails_on_a_bad_line(spark):
    folder = scratch_path(spark, "lines")
    write(folder, "a.ndjson", GOOD + "\n" + BAD + "\n")
    with pytest.raises(Exception, match="Error Json deserialization"):
        files.read_team_json_lines(spark, folder).count()


def test_marking_read_keeps_every_line(spark):
    folder = scratch_path(spark, "lines")
    write(folder, "a.ndjson", GOOD + "\n" + BAD + "\n")
    rows = files.read_team_json_lines(spark, folder, strict=False).collect()
    assert sorted(r.malformed for r in rows) == [False, True]
    good = [r for r in rows if not r.malformed][0]
    assert (good.teamName, good.teamScore, good.scorers[0].goals) == ("A", 1, 3)


def test_numbered_lines_and_documents(spark):
    folder = scratch_path(spark, "docs")
    write(folder, "one.json", "[\n  {\"teamName\": \"A\"}\n]\n")
    write(folder, "two.json", "x\ny")
    lines = {(os.path.basename(r.file_path), r.line_no): r.line
             for r in files.read_numbered_lines(spark, folder).collect()}
    assert lines[("one.json", 3)] == "]" and ("one.json", 4) not in lines
    assert lines[("two.json", 2)] == "y"
    docs = {os.path.basename(r.file_path): r.body for r in files.read_documents(spark, folder).collect()}
    assert docs["two.json"] == "x\ny"


def test_one_file_is_numbered_by_several_tasks(spark):
    folder = scratch_path(spark, "long")
    texts = {name: ["é" * (k * 7 % 23) + str(k) for k in range(count)] for name, count in (("a.txt", 300), ("b.txt", 1), ("c.txt", 90))}
    for name, lines in texts.items():
        write(folder, name, ("\r\n" if name == "c.txt" else "\n").join(lines) + "\n" * (name != "b.txt"))
    limit = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(limit)
    try:
        spark.conf.set(limit, "700b")
        assert spark.read.text(f"{folder}/a.txt").rdd.getNumPartitions() > 3
        rows = files.read_numbered_lines(spark, folder).collect()
    finally:
        spark.conf.set(limit, before)
    assert sorted((os.path.basename(r.file_path), r.line_no, r.line) for r in rows) == [
        (name, k + 1, line) for name, lines in texts.items() for k, line in enumerate(lines)]


def test_executor_logging_gathers_nothing(spark, sf0001):
    audit = jobs.format_failure_rows(spark, sf0001)
    logs.log_on_executors(audit)
    assert audit.count() > 0


def test_batch_job_from_files(spark):
    import uuid

    from nestflow.sinks import tables
    folder, slogan_dir = scratch_path(spark, "in"), scratch_path(spark, "slogans")
    # Made-up inputs for the test: two team lines, one malformed, and a one-line slogan file.
    write(folder, "teams.ndjson", GOOD + "\n" + BAD + "\n" + GOOD.replace('"A"', '"C"') + "\n")
    write(slogan_dir, "slogans.json", '{"A": "Allez"}\n')
    stats, fails = f"s_{uuid.uuid4().hex[:8]}", f"f_{uuid.uuid4().hex[:8]}"
    tables.create_stats_table(spark, stats, scratch_path(spark, stats))
    tables.create_failure_table(spark, fails, scratch_path(spark, fails))
    run = jobs.run_batch_job_from_files(spark, folder, f"{slogan_dir}/slogans.json", stats_table=stats,
                                        failure_table=fails, log_dir=scratch_path(spark, "log"))
    assert run.counts == {"input_lines": 3, "good_rows": 1, "failed_deserialize": 1, "failed_validate": 0,
                          "failed_compute": 0, "failed_slogan": 1}
    assert spark.table(stats).first().teamSlogan == "Allez"
    assert sorted(r.pipelineStep for r in spark.table(fails).collect()) == ["Add team slogan", "Deserialize"]


def test_batch_job_with_an_unusable_slogan_file(spark):
    import uuid

    from nestflow.sinks import tables
    folder, slogan_dir = scratch_path(spark, "in"), scratch_path(spark, "slogans")
    write(folder, "teams.ndjson", GOOD + "\n")
    write(slogan_dir, "slogans.json", '{"A": "Allez"}\n{"B": "Go"}\n')
    stats, fails = f"s_{uuid.uuid4().hex[:8]}", f"f_{uuid.uuid4().hex[:8]}"
    tables.create_stats_table(spark, stats, scratch_path(spark, stats))
    tables.create_failure_table(spark, fails, scratch_path(spark, fails))
    jobs.run_batch_job_from_files(spark, folder, f"{slogan_dir}/slogans.json", stats_table=stats,
                                  failure_table=fails, log_dir=scratch_path(spark, "log"))
    assert [r.exceptionType for r in spark.table(fails).collect()] == ["IllegalStateException"]
