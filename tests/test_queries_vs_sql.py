"""Queries that SQL can state, compared with DuckDB over the same raw tables."""

import pytest

from helpers import assert_same, duck
from tradescreen import catalog
from tradescreen.operators import bars, grid, refresh
from tradescreen.sources import lists

CASES = {
    "merge_bar_feed": (catalog.merge_bar_feed, bars.MERGE_BAR_FEED_SQL),
    "daily_pct_change": (catalog.daily_pct_change, bars.DAILY_PCT_CHANGE_SQL),
    "available_tickers": (catalog.available_tickers, bars.AVAILABLE_TICKERS_SQL),
    "bar_quality_report": (catalog.bar_quality_report, bars.BAR_QUALITY_REPORT_SQL),
    "bar_revisions": (catalog.bar_revisions, bars.BAR_REVISIONS_SQL),
    "bar_gaps": (catalog.bar_gaps, bars.BAR_GAPS_SQL),
    "late_deliveries": (catalog.late_deliveries, bars.LATE_DELIVERIES_SQL),
    "symbol_freshness": (catalog.symbol_freshness, bars.SYMBOL_FRESHNESS_SQL),
    "clean_watchlists": (catalog.clean_watchlists, lists.CLEAN_WATCHLISTS_SQL),
    "ticker_universe": (catalog.ticker_universe, lists.TICKER_UNIVERSE_SQL),
    "indicator_ranges": (catalog.indicator_ranges, lists.INDICATOR_RANGES_SQL),
    "branch_grid": (catalog.branch_grid, grid.BRANCH_GRID_SQL),
    "generate_branch_grid": (catalog.generate_branch_grid, grid.GENERATE_BRANCH_GRID_SQL),
    "stale_symbols": (catalog.stale_symbols, refresh.STALE_SYMBOLS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, scale, name):
    fn, sql = CASES[name]
    data_dir = f"{data_root}/{scale}"
    assert_same(fn(spark, data_dir), duck(data_dir, sql))
