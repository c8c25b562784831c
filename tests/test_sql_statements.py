"""Each report against its SQL statement, on clean and on dirty tables."""

from __future__ import annotations

import pytest

from nestflow.plans import deadletters, history, players, records, streams
from tests.helpers import assert_same

CASES = [
    (records.team_stats_transform, records.TEAM_STATS_SQL),
    (records.good_team_stats, records.GOOD_TEAM_STATS_SQL),
    (records.validate_team_names, records.VALIDATE_TEAM_NAMES_SQL),
    (records.guard_scorer_lists, records.GUARD_SCORER_LISTS_SQL),
    (records.team_total_goals, records.TEAM_TOTAL_GOALS_SQL),
    (records.team_top_scorer, records.TEAM_TOP_SCORER_SQL),
    (records.team_best_passer, records.TEAM_BEST_PASSER_SQL),
    (records.attach_team_slogan, records.ATTACH_TEAM_SLOGAN_SQL),
    (records.teams_missing_slogan, records.TEAMS_MISSING_SLOGAN_SQL),
    (records.team_score_goal_gap, records.TEAM_SCORE_GOAL_GAP_SQL),
    (records.scorer_list_profile, records.SCORER_LIST_PROFILE_SQL),
    (records.records_per_team, records.RECORDS_PER_TEAM_SQL),
    (records.duplicate_team_records, records.DUPLICATE_TEAM_RECORDS_SQL),
    (records.slogan_coverage, records.SLOGAN_COVERAGE_SQL),
    (records.slogan_key_conflicts, records.SLOGAN_KEY_CONFLICTS_SQL),
    (players.player_goal_totals, players.PLAYER_GOAL_TOTALS_SQL),
    (players.top_players_by_goals, players.TOP_PLAYERS_BY_GOALS_SQL),
    (players.player_multi_team, players.PLAYER_MULTI_TEAM_SQL),
    (history.dedupe_stats_reruns, history.DEDUPE_STATS_RERUNS_SQL),
    (history.stats_daily_counts, history.STATS_DAILY_COUNTS_SQL),
    (history.rerun_load_detection, history.RERUN_LOAD_DETECTION_SQL),
    (history.team_goal_trend, history.TEAM_GOAL_TREND_SQL),
    (history.flatten_stats_rows, history.FLATTEN_STATS_ROWS_SQL),
    (deadletters.failure_summary_by_step, deadletters.FAILURE_SUMMARY_BY_STEP_SQL),
    (deadletters.failure_rate_by_day, deadletters.FAILURE_RATE_BY_DAY_SQL),
    (deadletters.failure_trace_signatures, deadletters.FAILURE_TRACE_SIGNATURES_SQL),
    (deadletters.failing_team_ranking, deadletters.FAILING_TEAM_RANKING_SQL),
    (deadletters.dedupe_failure_rows, deadletters.DEDUPE_FAILURE_ROWS_SQL),
    (deadletters.format_failure_log_text, deadletters.FORMAT_FAILURE_LOG_TEXT_SQL),
    (deadletters.failure_recovery_by_team, deadletters.FAILURE_RECOVERY_BY_TEAM_SQL),
    (streams.topic_offset_gaps, streams.TOPIC_OFFSET_GAPS_SQL),
    (records.render_input_element, records.RENDER_INPUT_ELEMENT_SQL),
    (records.render_stats_element, records.RENDER_STATS_ELEMENT_SQL),
    (records.failed_team_records, records.FAILED_TEAM_RECORDS_SQL),
    (records.compute_team_stats, records.COMPUTE_TEAM_STATS_SQL),
    (history.stats_for_day, history.STATS_FOR_DAY_SQL),
    (history.latest_team_stats, history.LATEST_TEAM_STATS_SQL),
    (history.league_goal_leaderboard, history.LEAGUE_GOAL_LEADERBOARD_SQL),
    (records.slogan_history, records.SLOGAN_HISTORY_SQL),
    (history.league_table_by_day, history.LEAGUE_TABLE_BY_DAY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables, query, sql):
    folder = request.getfixturevalue(tables)
    assert_same(query(spark, folder), folder, sql)
