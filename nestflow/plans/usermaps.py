"""User Python functions over the raw records, run through the guarded map.

The example functions are ordinary Python that raises on records it cannot
handle; the guarded map turns those exceptions into failure rows that carry
the step name, so one bad record never stops the job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.operators import pymaps
from nestflow.operators import teams as tm
from nestflow.operators.lookup import lookup
from nestflow.operators.routing import FAILURE
from nestflow.sources.tables import read_table

STEP_USER_MAP = "Top scorer share"
STEP_SIDE_MAP = "Slogan of team"


def top_scorer_share(row: dict) -> float:
    """Share of the team's goals scored by its top scorer.

    Raises ``TypeError`` for a missing list or player, ``ValueError`` for an
    empty list and ``ZeroDivisionError`` when the team scored no goals.
    """
    goals = [(p["goals"] or 0) for p in row["scorers"]]
    return max(goals) / sum(goals)


def slogan_of(row: dict, as_of: str) -> str:
    """The slogan joined to the row; ``KeyError`` when its team has none in the table ``as_of`` a time."""
    if row["teamSlogan"] is None:
        raise KeyError(f"no slogan for {row['teamName']!r} as of {as_of}")
    return row["teamSlogan"]


def _flat(df: DataFrame) -> DataFrame:
    return df.select("record_id", "teamName", "result",
                     F.col(f"{FAILURE}.pipelineStep").alias("pipelineStep"),
                     F.col(f"{FAILURE}.exceptionType").alias("exceptionType"),
                     F.col(f"{FAILURE}.message").alias("message"))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "team_records").select("record_id", "teamName", "scorers")


def guarded_python_map(spark: SparkSession, folder: str) -> DataFrame:
    """The top scorer's goal share per record; records it cannot handle become failures."""
    return _flat(pymaps.map_guarded(_records(spark, folder), top_scorer_share, "double", STEP_USER_MAP))


def _open_client() -> None:
    logging.getLogger("nestflow.usermaps").info("worker setup: client opened")


def _start_partition() -> None:
    logging.getLogger("nestflow.usermaps").info("partition started")


def _log_batch(batch) -> None:
    logging.getLogger("nestflow.usermaps").info("processing a batch of %d rows", len(batch))


def map_with_setup_hooks(spark: SparkSession, folder: str) -> DataFrame:
    """The guarded map with per-worker setup, per-partition and per-batch actions."""
    mapped = pymaps.map_guarded(_records(spark, folder), top_scorer_share, "double", STEP_USER_MAP,
                                on_setup=_open_client, on_partition=_start_partition, on_batch=_log_batch)
    return _flat(mapped)


def map_with_side_value(spark: SparkSession, folder: str) -> DataFrame:
    """The guarded map with one shared value, the time of the last slogan update.

    The slogans themselves are a table of any size, so they are joined to the records first.
    """
    slogans = read_table(spark, folder, "team_slogans")
    as_of = str(slogans.agg(F.max("updated_at").cast("string")).first()[0])
    records = lookup(read_table(spark, folder, "team_records").select("record_id", "teamName"),
                     tm.slogan_table(slogans), "teamName")
    return _flat(pymaps.map_guarded(records, slogan_of, "string", STEP_SIDE_MAP, side_value=as_of))
