"""Rendered dead-letter text back into records.

The dead-letter ``inputElement`` holds either a raw team record
(``TeamStatsRaw(...)``) or computed stats (``TeamStats(...)``). Both forms are
read back with regular expressions so that failed records can be rerun after
their cause is fixed. ``null`` in the text reads back as a null value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = r"(-?\d+)"
# Regular expressions of the two record text forms and of one scorer in a list.
RAW_TEAM_PATTERN = r"(?s)^TeamStatsRaw\(teamName=(.*), teamScore=" + _INT + r", scorers=(null|\[.*\])\)$"
SCORER_PATTERN = (r"null(?=, |\]$)|TeamScorerRaw\(scorerFirstName=(.*?), scorerLastName=(.*?), "
                  r"goals=" + _INT + ", goalAssists=" + _INT + ", games=" + _INT + r"\)(?=, |\]$)")
TEAM_STATS_PATTERN = (
    r"(?s)^TeamStats\(teamName=(.*), teamScore=" + _INT + ", teamTotalGoals=" + _INT
    + r", teamSlogan=(.*?), topScorerStats=TeamTopScorerStats\(firstName=(.*?), lastName=(.*?), goals="
    + _INT + ", games=" + _INT + r"\), bestPasserStats=TeamBestPasserStats\(firstName=(.*?), "
    r"lastName=(.*?), goalAssists=" + _INT + ", games=" + _INT + r"\)\)$")


def _text(c: Column) -> Column:
    return F.when(c != "null", c)


def parse_raw_team_text(text: Column) -> Column:
    """``TeamStatsRaw(...)`` text to a raw-team struct, or null if not in that form."""
    matches = text.rlike(RAW_TEAM_PATTERN)
    name = F.regexp_extract(text, RAW_TEAM_PATTERN, 1)
    score = F.regexp_extract(text, RAW_TEAM_PATTERN, 2).cast("int")
    listing = F.regexp_extract(text, RAW_TEAM_PATTERN, 3)
    whole = F.regexp_extract_all(listing, F.lit(SCORER_PATTERN), 0)
    parts = [F.regexp_extract_all(listing, F.lit(SCORER_PATTERN), i) for i in range(1, 6)]
    zipped = F.arrays_zip(whole.alias("w"), *[p.alias(f"g{i}") for i, p in enumerate(parts)])
    scorers = F.transform(zipped, lambda z: F.when(z["w"] != "null", F.struct(
        _text(z["g0"]).alias("scorerFirstName"), _text(z["g1"]).alias("scorerLastName"),
        z["g2"].cast("int").alias("goals"), z["g3"].cast("int").alias("goalAssists"),
        z["g4"].cast("int").alias("games"))))
    team = F.struct(_text(name).alias("teamName"), score.alias("teamScore"),
                    F.when(listing != "null", scorers).alias("scorers"))
    return F.when(matches, team)


def parse_team_stats_text(text: Column) -> Column:
    """``TeamStats(...)`` text to a nested stats struct, or null if not in that form."""
    g = [F.regexp_extract(text, TEAM_STATS_PATTERN, i) for i in range(13)]
    stats = F.struct(
        _text(g[1]).alias("teamName"), g[2].cast("int").alias("teamScore"),
        g[3].cast("bigint").alias("teamTotalGoals"), _text(g[4]).alias("teamSlogan"),
        F.struct(_text(g[5]).alias("firstName"), _text(g[6]).alias("lastName"),
                 g[7].cast("int").alias("goals"), g[8].cast("int").alias("games")).alias("topScorerStats"),
        F.struct(_text(g[9]).alias("firstName"), _text(g[10]).alias("lastName"),
                 g[11].cast("int").alias("goalAssists"), g[12].cast("int").alias("games"))
        .alias("bestPasserStats"))
    return F.when(text.rlike(TEAM_STATS_PATTERN), stats)
