"""The rule grid and submitted rule ids, as rule tables.

A rule table has one row per rule with typed columns
(branch, indicator, period, indicator_ticker, direction, threshold, days,
trading_ticker). The grid is a product of small dimensions (tickers of two
short lists, a period range, fixed thresholds), generated with explode and
joins of those dimensions; its size is the product of the list sizes and is
independent of the price data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescreen.functions.columns import strip_ws
from tradescreen.functions.rules import (DECIMAL_TEXT, DIRECTIONS, GRID_DAYS, GRID_THRESHOLDS, INT_TEXT,
                                         encode_branch, split_rule_text)
from tradescreen.sources.lists import indicator_ranges


def _parameters(spark) -> DataFrame:
    """threshold x days x direction of the grid: a fixed table of 108 rows in one partition."""
    rows = [(t, k, d) for t in GRID_THRESHOLDS for k in GRID_DAYS for d in DIRECTIONS]
    return spark.createDataFrame(rows, "threshold int, days int, direction string").coalesce(1)


def branch_grid(universe: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every rule: range x indicator ticker x period x threshold x days x direction x trade ticker."""
    spark = universe.sparkSession
    ind = universe.where("in_indicator").select(F.col("symbol").alias("indicator_ticker"))
    trd = universe.where("in_trade").select(F.col("symbol").alias("trading_ticker"))
    periods = ranges.select("indicator", F.explode(F.sequence("begin", "end")).alias("period")).where(
        F.col("begin") <= F.col("end"))
    params = _parameters(spark)
    grid = (periods.crossJoin(F.broadcast(ind)).crossJoin(F.broadcast(params)).crossJoin(F.broadcast(trd)))
    branch = encode_branch(F.col("indicator"), F.col("period"), F.col("indicator_ticker"), F.col("direction"),
                           F.col("threshold"), F.col("days"), F.col("trading_ticker"))
    return grid.select(branch.alias("branch"), "indicator", "period", "indicator_ticker", "direction",
                       "threshold", "days", "trading_ticker")


def generate_branch_grid(universe: DataFrame, ranges: DataFrame, available: DataFrame) -> DataFrame:
    """The grid restricted to rules whose two tickers both have price data."""
    have = available.select("symbol").distinct()
    usable = universe.join(have, "symbol", "left_semi")
    return branch_grid(usable, ranges)


def grid_order(grid: DataFrame, clean_lists: DataFrame) -> DataFrame:
    """Grid rules with their generation-order sort keys (list positions of the two tickers)."""
    ind_pos = (clean_lists.where(F.col("list_name") == "indicator")
               .select(F.col("symbol").alias("indicator_ticker"), F.col("line_no").alias("ind_line")))
    trd_pos = (clean_lists.where(F.col("list_name") == "trade")
               .select(F.col("symbol").alias("trading_ticker"), F.col("line_no").alias("trd_line")))
    return grid.join(F.broadcast(ind_pos), "indicator_ticker").join(F.broadcast(trd_pos), "trading_ticker")


GENERATION_ORDER = ["ind_line", "period", "threshold", "days", "direction", "trd_line"]


def first_rules(grid: DataFrame, clean_lists: DataFrame, n: int) -> DataFrame:
    """The first ``n`` grid rules in generation order (a trial-run sample)."""
    ordered = grid_order(grid, clean_lists)
    return ordered.orderBy(*GENERATION_ORDER).limit(n).select(*grid.columns)


def p(i: int):
    """Field ``i`` of the split rule id (null when absent)."""
    return F.get(F.col("parts"), i)


def decode_rule_ids(rule_ids: DataFrame, specs: DataFrame, available: DataFrame) -> DataFrame:
    """Typed fields of each submitted rule line and whether it can be evaluated.

    Adds ``reason`` (the first failed check, null when valid) next to the
    columns of the decoded table.
    """
    spark = rule_ids.sparkSession
    lines = rule_ids.dropDuplicates(["rule_line_id"])
    parts = split_rule_text(F.col("rule_text"))
    text = strip_ws("rule_text")
    staged = lines.select("rule_line_id", "list_name", "rule_text", text.alias("text"),
                          parts.alias("parts"))
    ranges = indicator_ranges(specs).select(F.col("indicator").alias("ind_key"), "begin", "end")
    have = available.select(F.col("symbol").alias("tk")).distinct()
    staged = (staged
              .withColumn("ind_key", F.lower(p(0)))
              .withColumn("it", F.upper(p(2)))
              .withColumn("tt", F.upper(p(6))))
    staged = staged.join(F.broadcast(ranges), "ind_key", "left")
    # the symbol table grows with the symbol universe: no broadcast hint, AQE picks the join at run time
    staged = (staged.join(have.withColumnRenamed("tk", "it_ok"), F.col("it") == F.col("it_ok"), "left")
              .join(have.withColumnRenamed("tk", "tt_ok"), F.col("tt") == F.col("tt_ok"), "left"))
    period_ok = p(1).rlike(INT_TEXT)
    period = F.when(period_ok, p(1).try_cast("int"))
    thr_ok = p(4).rlike(DECIMAL_TEXT)
    thr = F.when(thr_ok, p(4).try_cast("double"))
    days_ok = p(5).rlike(INT_TEXT)
    days = F.when(days_ok, p(5).try_cast("int"))
    reason = (F.when(F.col("text").isNull() | (F.col("text") == ""), F.lit("empty rule id"))
              .when(F.size("parts") != 7, F.lit("not seven '-' separated fields"))
              .when(F.col("begin").isNull(), F.lit("unknown indicator"))
              .when(period.isNull() | (period < F.col("begin")) | (period > F.col("end")),
                    F.lit("period not an integer in the indicator range"))
              .when(F.col("it_ok").isNull(), F.lit("indicator ticker has no price data"))
              .when(~p(3).isin(*DIRECTIONS), F.lit("direction is not < or >"))
              .when(thr.isNull() | (thr < 0) | (thr > 100), F.lit("threshold not a number from 0 to 100"))
              .when(days.isNull() | (days < 1), F.lit("days not an integer of at least 1"))
              .when(F.col("tt_ok").isNull(), F.lit("trading ticker has no price data")))
    valid = reason.isNull()
    branch = F.concat_ws("-", F.col("ind_key"), p(1), F.col("it"), p(3), p(4), p(5), F.col("tt"))

    def v(c):
        # typed fields are kept for valid rows only
        return F.when(valid, c)

    return staged.select(
        "rule_line_id", "list_name", valid.alias("valid"),
        v(branch).alias("branch"), v(F.col("ind_key")).alias("indicator"), v(period).alias("period"),
        v(F.col("it")).alias("indicator_ticker"), v(p(3)).alias("direction"), v(thr).alias("threshold"),
        v(days).alias("days"), v(F.col("tt")).alias("trading_ticker"),
        "rule_text", reason.alias("reason"))


def rejected_rules(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("valid")).select("rule_line_id", "list_name", "rule_text", "reason")


def valid_rules(decoded: DataFrame) -> DataFrame:
    """Distinct valid rules as a rule table (repeated submissions evaluated once)."""
    return (decoded.where("valid")
            .select("branch", "indicator", "period", "indicator_ticker", "direction", "threshold", "days",
                    "trading_ticker")
            .dropDuplicates(["branch"]))


# ---- expected-result SQL (DuckDB, raw tables as views) used to test the grid ------------------------

_UNIVERSE = """
  u AS (SELECT upper(regexp_replace(symbol_text, '^\\s+|\\s+$', '', 'g')) AS symbol, list_name FROM watchlists
        WHERE list_name IN ('indicator', 'trade')),
  r AS (SELECT lower(regexp_replace(indicator, '^\\s+|\\s+$', '', 'g')) AS indicator,
               arg_max(begin, line_no) AS b, arg_max("end", line_no) AS e FROM indicator_specs GROUP BY 1),
  p AS (SELECT indicator, unnest(range(b, e + 1)) AS period FROM r),
  t AS (SELECT unnest(range(1, 30) || range(75, 100)) AS threshold),
  dr AS (SELECT unnest(['<', '>']) AS direction)"""

BRANCH_GRID_SQL = f"""
WITH {_UNIVERSE},
  it AS (SELECT DISTINCT symbol FROM u WHERE list_name = 'indicator' AND symbol <> ''),
  tt AS (SELECT DISTINCT symbol FROM u WHERE list_name = 'trade' AND symbol <> '')
SELECT concat_ws('-', p.indicator, p.period, it.symbol, dr.direction, t.threshold, 1, tt.symbol) AS branch,
       p.indicator, CAST(p.period AS INTEGER) AS period, it.symbol AS indicator_ticker, dr.direction,
       CAST(t.threshold AS INTEGER) AS threshold, 1 AS days, tt.symbol AS trading_ticker
FROM p, it, t, dr, tt
"""

GENERATE_BRANCH_GRID_SQL = f"""
WITH {_UNIVERSE},
  have AS (SELECT DISTINCT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol FROM bar_feed
           WHERE adj_close IS NOT NULL AND NOT isnan(adj_close) AND adj_close > 0),
  it AS (SELECT DISTINCT symbol FROM u WHERE list_name = 'indicator' AND symbol IN (SELECT symbol FROM have)),
  tt AS (SELECT DISTINCT symbol FROM u WHERE list_name = 'trade' AND symbol IN (SELECT symbol FROM have))
SELECT concat_ws('-', p.indicator, p.period, it.symbol, dr.direction, t.threshold, 1, tt.symbol) AS branch,
       p.indicator, CAST(p.period AS INTEGER) AS period, it.symbol AS indicator_ticker, dr.direction,
       CAST(t.threshold AS INTEGER) AS threshold, 1 AS days, tt.symbol AS trading_ticker
FROM p, it, t, dr, tt
"""
