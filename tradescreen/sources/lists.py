"""Ticker lists and indicator period ranges, read from their line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescreen.functions.columns import clean_symbol, lower_symbol, strip_ws

INDICATOR_LIST = "indicator"
TRADE_LIST = "trade"


def clean_watchlists(watchlists: DataFrame) -> DataFrame:
    """Every list as clean, distinct symbols, each at the first line it occurs on."""
    return (watchlists
            .select("list_name", "line_no", clean_symbol("symbol_text").alias("symbol"))
            .where(F.col("symbol") != "")
            .groupBy("list_name", "symbol")
            .agg(F.min("line_no").alias("line_no")))


def ticker_universe(watchlists: DataFrame) -> DataFrame:
    """Distinct symbols of the indicator and trade lists, with the lists they occur in."""
    listed = (watchlists
              .where(F.col("list_name").isin(INDICATOR_LIST, TRADE_LIST))
              .select("list_name", clean_symbol("symbol_text").alias("symbol"))
              .where(F.col("symbol") != ""))
    return (listed.groupBy("symbol")
            .agg(F.max(F.col("list_name") == INDICATOR_LIST).alias("in_indicator"),
                 F.max(F.col("list_name") == TRADE_LIST).alias("in_trade")))


def universe_lower(watchlists: DataFrame) -> DataFrame:
    """Symbols of the indicator and trade lists in the refresh log's lower-case form."""
    return (watchlists
            .where(F.col("list_name").isin(INDICATOR_LIST, TRADE_LIST))
            .select(lower_symbol("symbol_text").alias("symbol"))
            .where(F.col("symbol") != "")
            .distinct())


def indicator_ranges(specs: DataFrame) -> DataFrame:
    """Period ranges in force: per indicator name (case and white space ignored) the last line wins."""
    return (specs
            .select(F.lower(strip_ws("indicator")).alias("indicator"), "line_no", "begin", "end")
            .groupBy("indicator")
            .agg(F.max_by(F.struct("begin", "end"), "line_no").alias("r"))
            .select("indicator", "r.begin", "r.end"))


def rsi_periods(specs: DataFrame) -> DataFrame:
    """One row per RSI period the ranges allow."""
    return (indicator_ranges(specs)
            .where(F.col("indicator") == "rsi")
            .select(F.explode(F.sequence("begin", "end")).alias("period"))
            .where(F.col("period") >= 1)
            .distinct())


# ---- expected-result SQL (DuckDB, raw tables as views) used to test the readers above -------------

CLEAN_WATCHLISTS_SQL = """
SELECT list_name, upper(regexp_replace(symbol_text, '^\\s+|\\s+$', '', 'g')) AS symbol, min(line_no) AS line_no
FROM watchlists WHERE upper(regexp_replace(symbol_text, '^\\s+|\\s+$', '', 'g')) <> ''
GROUP BY 1, 2
"""

TICKER_UNIVERSE_SQL = """
WITH l AS (SELECT list_name, upper(regexp_replace(symbol_text, '^\\s+|\\s+$', '', 'g')) AS symbol
           FROM watchlists WHERE list_name IN ('indicator', 'trade'))
SELECT symbol, bool_or(list_name = 'indicator') AS in_indicator, bool_or(list_name = 'trade') AS in_trade
FROM l WHERE symbol <> '' GROUP BY symbol
"""

INDICATOR_RANGES_SQL = """
SELECT lower(regexp_replace(indicator, '^\\s+|\\s+$', '', 'g')) AS indicator,
       arg_max(begin, line_no) AS "begin", arg_max("end", line_no) AS "end"
FROM indicator_specs GROUP BY 1
"""
