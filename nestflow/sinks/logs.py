"""The error log: one ERROR entry per failure, written by the executors.

Entries are JSON lines, so messages that span several lines survive intact
and the log can be read back as a table; nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.render import failure_log_message

LOG_SCHEMA = "level STRING, message STRING"


def log_entries(failures: DataFrame) -> DataFrame:
    """``(level, message)`` per audit row: labelled input element, line feed, labelled trace."""
    return failures.select(F.lit("ERROR").alias("level"),
                           failure_log_message(F.col("inputElement"), F.col("stackTrace")).alias("message"))


def write_error_log(failures: DataFrame, log_dir: str) -> None:
    """Append one entry per audit row to the log folder."""
    log_entries(failures).write.mode("append").json(log_dir)


def read_error_log(spark: SparkSession, log_dir: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).json(log_dir)


def log_on_executors(failures: DataFrame, logger_name: str = "nestflow.failures") -> None:
    """Send one ERROR record per audit row to the executors' Python logging.

    Each partition logs its own rows where it runs; nothing is gathered on the
    driver. Use ``write_error_log`` for a log that can be read back as a table.
    """
    def emit(rows) -> None:
        import logging
        log = logging.getLogger(logger_name)
        for row in rows:
            log.error(row["message"])

    log_entries(failures).foreachPartition(emit)
