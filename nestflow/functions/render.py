"""Text forms of records stored in the dead-letter table and the error log.

The dead-letter ``inputElement`` column holds the failed record in the
``Class(field=value, ...)`` form of the record classes: null prints as
``null``, ints print as numbers (a missing int is 0), nothing is escaped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nestflow.functions.arrays import int_or_zero

# Templates of the record text forms, field order as in the record classes.
RAW_TEAM_FORM = "TeamStatsRaw(teamName=%s, teamScore=%d, scorers=%s)"
RAW_SCORER_FORM = ("TeamScorerRaw(scorerFirstName=%s, scorerLastName=%s, "
                   "goals=%d, goalAssists=%d, games=%d)")
TEAM_STATS_FORM = ("TeamStats(teamName=%s, teamScore=%d, teamTotalGoals=%d, teamSlogan=%s, "
                   "topScorerStats=%s, bestPasserStats=%s)")
TOP_SCORER_FORM = "TeamTopScorerStats(firstName=%s, lastName=%s, goals=%d, games=%d)"
BEST_PASSER_FORM = "TeamBestPasserStats(firstName=%s, lastName=%s, goalAssists=%d, games=%d)"
LOG_FORM = "InputElement : %s\nStackTrace : %s"


def _nullable(text: Column, value: Column) -> Column:
    return F.when(value.isNull(), F.lit("null")).otherwise(text)


def render_scorer(x: Column) -> Column:
    text = F.format_string(RAW_SCORER_FORM, x["scorerFirstName"], x["scorerLastName"],
                           int_or_zero(x["goals"]), int_or_zero(x["goalAssists"]),
                           int_or_zero(x["games"]))
    return _nullable(text, x)


def render_list(arr: Column, render_element) -> Column:
    """``[a, b]`` of rendered elements, or ``null`` for a null list."""
    joined = F.concat(F.lit("["), F.array_join(F.transform(arr, render_element), ", "), F.lit("]"))
    return _nullable(joined, arr)


def render_raw_team(team_name: Column, team_score: Column, scorers: Column) -> Column:
    """``TeamStatsRaw(...)`` text of a raw team record."""
    return F.format_string(RAW_TEAM_FORM, team_name, int_or_zero(team_score),
                           render_list(scorers, render_scorer))


def render_top_scorer(s: Column) -> Column:
    text = F.format_string(TOP_SCORER_FORM, s["firstName"], s["lastName"],
                           int_or_zero(s["goals"]), int_or_zero(s["games"]))
    return _nullable(text, s)


def render_best_passer(s: Column) -> Column:
    text = F.format_string(BEST_PASSER_FORM, s["firstName"], s["lastName"],
                           int_or_zero(s["goalAssists"]), int_or_zero(s["games"]))
    return _nullable(text, s)


def render_team_stats(stats: Column) -> Column:
    """``TeamStats(...)`` text of a computed stats struct."""
    return F.format_string(TEAM_STATS_FORM, stats["teamName"], int_or_zero(stats["teamScore"]),
                           F.coalesce(stats["teamTotalGoals"], F.lit(0).cast("bigint")),
                           stats["teamSlogan"],
                           render_top_scorer(stats["topScorerStats"]),
                           render_best_passer(stats["bestPasserStats"]))


def failure_log_message(input_element: Column, stack_trace: Column) -> Column:
    """The error-log text: labelled input element, a line feed, labelled trace."""
    return F.format_string(LOG_FORM, input_element, stack_trace)


def stack_trace_text(exception_type: Column, message: Column, step: Column) -> Column:
    """A trace whose first line is ``<type>: <message>`` (or the type alone)."""
    head = F.when(message.isNull(), exception_type).otherwise(
        F.concat_ws(": ", exception_type, message))
    return F.concat(head, F.lit("\n\tat nestflow step "), F.coalesce(step, F.lit("unknown")))
