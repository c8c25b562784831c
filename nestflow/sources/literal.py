"""Raw team records given in code: the built-in demo input of the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from nestflow.schemas import RAW_TEAM

# Demo records: two invented teams; the first team's name is empty,
# so a demo run yields one stats row and one `Validate fields` failure.
DEMO_TEAMS = [
    ("", 4, [("Ada", "Fenwick", 9, 2, 10), ("Brin", "Holloway", 6, 5, 11)]),
    ("Tarn Valley", 12, [("Cato", "Lindqvist", 8, 1, 9), ("Dara", "Okonjo", 3, 7, 12), ("Emre", "Vance", 8, 4, 12)]),
]


def records_from_literals(spark: SparkSession, teams=None, *, with_ids: bool = True) -> DataFrame:
    """A raw-team DataFrame from ``(teamName, teamScore, [(first, last, goals, assists, games)])``.

    ``with_ids`` adds ``record_id`` 1, 2, ... in the given order.
    """
    rows = list(DEMO_TEAMS if teams is None else teams)
    if not with_ids:
        return spark.createDataFrame(rows, RAW_TEAM)
    schema = T.StructType([T.StructField("record_id", T.LongType()), *RAW_TEAM.fields])
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], schema)
