"""The eight audit columns of the dead-letter table."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.functions.render import stack_trace_text

UTC = dt.timezone.utc


@dataclass(frozen=True)
class RunLabels:
    """Labels stamped on every row a run writes.

    ``run_time`` is one instant per run, by default when the labels are made, so a whole run lands in one day
    partition and its rows can be found again.
    """

    feature_name: str = "team_league"
    job_name: str = "team_stats_batch"
    component_type: str = "SPARK"
    run_time: dt.datetime = field(default_factory=lambda: dt.datetime.now(UTC))


def failure_rows(failures: DataFrame, labels: RunLabels) -> DataFrame:
    """Failed rows (with pipelineStep, exceptionType, message, inputElement) as audit rows."""
    return failures.select(
        F.lit(labels.feature_name).alias("featureName"),
        F.col("pipelineStep"),
        F.lit(labels.job_name).alias("jobName"),
        F.col("inputElement"),
        F.col("exceptionType"),
        stack_trace_text(F.col("exceptionType"), F.col("message"), F.col("pipelineStep")).alias("stackTrace"),
        F.lit(labels.component_type).alias("componentType"),
        F.lit(labels.run_time).cast("timestamp").alias("dwhCreationDate"))
