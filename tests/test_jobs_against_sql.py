"""Check that each job expressible in SQL returns the same rows as its reference query in DuckDB."""

import pytest

from quotesieve.plans import (
    audits,
    audits_sql,
    cells,
    cells_sql,
    flows,
    flows_sql,
    history,
    history_sql,
    indexes,
    indexes_sql,
    market,
    market_sql,
    screens_sql,
    snapshots_sql,
    streams,
    streams_sql,
)
from tests.support.tables import assert_same_rows

SQL_BY_JOB = {
    cells.dedup_keep_first: cells_sql.DEDUP_KEEP_FIRST,
    cells.row_shape_filter: cells_sql.ROW_SHAPE_FILTER,
    cells.first_valid_row: cells_sql.FIRST_VALID_ROW,
    cells.union_by_name: cells_sql.UNION_BY_NAME,
    cells.field_group_join: cells_sql.FIELD_GROUP_JOIN,
    cells.flow_lookup_join: cells_sql.FLOW_LOOKUP_JOIN,
    cells.treasury_join: cells_sql.TREASURY_JOIN,
    cells.treasury_as_of: cells_sql.TREASURY_AS_OF,
    cells.clean_numbers: cells_sql.CLEAN_NUMBERS,
    indexes.report_search_index: indexes_sql.REPORT_GRAMS,
    indexes.indexed_keyword_search: screens_sql.KEYWORD_SEARCH,
    indexes.stored_range_screen: screens_sql.RANGE_SCREEN,
    indexes.growing_store_screen: screens_sql.RANGE_SCREEN,
    indexes.indexed_match_counts: screens_sql.MATCH_COUNTS,
    indexes.bucketed_snapshot: snapshots_sql.SNAPSHOT_FROM_CELLS,
    history.flow_history_upsert: history_sql.FLOW_HISTORY,
    history.security_name_history: history_sql.SECURITY_NAME_HISTORY,
    streams.stream_crawl_health: streams_sql.CRAWL_HEALTH,
    streams.stream_latest_quotes: streams_sql.LATEST_QUOTES,
    streams.stream_screen_alerts: streams_sql.SCREEN_ALERTS,
    streams.stream_listing_join: streams_sql.LISTING_PAIRS,
    market.screen_funnel: market_sql.SCREEN_FUNNEL,
    market.screen_restatements: market_sql.SCREEN_RESTATEMENTS,
    market.screen_spells: market_sql.SCREEN_SPELLS,
    market.screen_backtest: market_sql.SCREEN_BACKTEST,
    market.ratio_ranks: market_sql.RATIO_RANKS,
    market.value_frontier: market_sql.VALUE_FRONTIER,
    market.top_movers: market_sql.TOP_MOVERS,
    market.market_breadth: market_sql.MARKET_BREADTH,
    market.price_risk: market_sql.PRICE_RISK,
    flows.flow_rolling_totals: flows_sql.FLOW_ROLLING_TOTALS,
    flows.flow_buying_streaks: flows_sql.FLOW_BUYING_STREAKS,
    flows.heavy_codes_approx: flows_sql.HEAVY_CODES,
    audits.cell_quality_profile: audits_sql.CELL_QUALITY_PROFILE,
    audits.stale_flow_audit: audits_sql.STALE_FLOW_AUDIT,
    audits.masked_ratio_audit: audits_sql.MASKED_RATIO_AUDIT,
    audits.price_change_audit: audits_sql.PRICE_CHANGE_AUDIT,
}

JOBS_THAT_SPLIT_GROUPS = [
    cells.treasury_join,
    indexes.bucketed_snapshot,
    streams.stream_screen_alerts,
    market.ratio_ranks,
    market.value_frontier,
    market.market_breadth,
]


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql(job, result, run_sql):
    expected = run_sql(SQL_BY_JOB[job])
    assert expected
    assert_same_rows(result, expected)


@pytest.mark.parametrize("job", JOBS_THAT_SPLIT_GROUPS)
def test_job_matches_sql_when_groups_exceed_task_size(
    job, result, run_sql, small_tasks
):
    assert_same_rows(result, run_sql(SQL_BY_JOB[job]))
