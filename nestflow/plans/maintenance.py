"""Jobs that rewrite days of the stats table: a backfill from the feed, and slogans that changed since."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.times import utc_day
from nestflow.operators import teams as tm
from nestflow.operators.lookup import lookup
from nestflow.operators.routing import split
from nestflow.plans.jobs import line_outcomes
from nestflow.sinks.tables import replace_days, require_tables, update_days


def backfill_days(spark: SparkSession, table: str, feed: DataFrame, slogans: DataFrame) -> list[dt.date]:
    """Rebuild every day on which feed lines arrived from those lines; return the days.

    ``feed`` has ``line`` and ``received_at``, which becomes the ``ingestionDate`` of the line's
    stats. Earlier rows of these days go, even where no line is good. Running it twice gives the same table.
    """
    require_tables(spark, table)
    feed = feed.filter(F.col("received_at").isNotNull())
    days = [r[0] for r in feed.select(utc_day("received_at")).distinct().collect()]
    good = split(line_outcomes(feed.select("line", "received_at"), "line", tm.slogan_table(slogans))).output
    replace_days(spark, table, good.select(*tm.stats_table_row(F.col(tm.STATS), F.col("received_at"))), days)
    return days


def refresh_slogans(spark: SparkSession, table: str, slogans: DataFrame) -> list[dt.date | None]:
    """Give every stored row its team's current slogan; return the days that had to be rewritten.

    A row keeps its slogan if its team has none now or the current one is null.
    """
    require_tables(spark, table)
    current = tm.slogan_table(slogans).withColumnRenamed(tm.SLOGAN, "_current")
    rows = lookup(spark.table(table), current, "teamName")
    new = F.coalesce("_current", tm.SLOGAN)
    updated = rows.withColumn("_changed", ~new.eqNullSafe(F.col(tm.SLOGAN))).withColumn(tm.SLOGAN, new).drop("_current")
    return update_days(spark, table, updated, "_changed")


REFRESH_SLOGANS_SQL = """
WITH current AS (SELECT teamName, teamSlogan FROM team_slogans WHERE teamName IS NOT NULL
                 QUALIFY row_number() OVER (PARTITION BY teamName ORDER BY slogan_id DESC) = 1)
SELECT h.teamName, teamScore, teamTotalGoals, coalesce(c.teamSlogan, h.teamSlogan) AS teamSlogan, topScorerStats,
       bestPasserStats, ingestionDate, CAST(timezone('UTC', ingestionDate) AS DATE) AS ingestionDay
FROM stat_history h LEFT JOIN current c ON h.teamName = c.teamName
"""
