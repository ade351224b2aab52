"""Current bars from the delivery feed, and data-quality views of the feed.

A symbol is delivered many times, out of order, with repeats and revisions. The
current bar of a (symbol, trading day) is the valid row of the latest delivery.
All views here are hash aggregations keyed by symbol and day (or delivery), so a
symbol that holds a large share of all rows is combined map-side before any
shuffle and never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradescreen.functions.columns import clean_symbol, positive, strip_ws

BAR_COLUMNS = ["symbol", "bar_date", "open", "high", "low", "close", "volume", "fetch_id", "fetched_at"]


def with_validity(feed: DataFrame) -> DataFrame:
    """Feed rows with a cleaned symbol, a validity flag and the reason a row is invalid."""
    adj = F.col("adj_close")
    return (feed
            .withColumn("raw_symbol", F.col("symbol"))
            .withColumn("symbol", clean_symbol("symbol"))
            .withColumn("valid", positive(adj))
            .withColumn("reason",
                        F.when(adj.isNull(), F.lit("adj_close is null"))
                        .when(F.isnan(adj), F.lit("adj_close is NaN"))
                        .when(adj <= 0, F.lit("adj_close is not above 0"))))


def merge_bar_feed(feed: DataFrame) -> DataFrame:
    """One current bar per (symbol, bar_date): the valid row of the latest delivery.

    Latest ``fetched_at`` wins, then the larger ``fetch_id``; exact repeats are
    identical, so they cannot change the winner. ``close`` is the adjusted close.
    ``max`` over a struct is an ordinary aggregate with map-side partial merge.
    """
    return latest_bars(with_validity(feed).where("valid"), "symbol", "bar_date")


def latest_bars(valid: DataFrame, *key: str) -> DataFrame:
    """The bar of the latest delivery for each value of ``key``, from valid feed rows."""
    winner = F.max(F.struct("fetched_at", "fetch_id", "open", "high", "low", "adj_close", "volume")).alias("w")
    return (valid.groupBy(*key).agg(winner)
            .select(*key, "w.open", "w.high", "w.low",
                    F.col("w.adj_close").alias("close"), "w.volume", "w.fetch_id", "w.fetched_at"))


def quarantined_rows(feed: DataFrame) -> DataFrame:
    """Invalid feed rows with the reason they are set aside; they never become bars."""
    return (with_validity(feed).where(~F.col("valid"))
            .select("fetch_id", F.col("raw_symbol").alias("symbol_as_delivered"), "symbol", "bar_date",
                    "open", "high", "low", "close", "adj_close", "volume", "fetched_at", "reason"))


def rebase_bars(feed: DataFrame) -> DataFrame:
    """Current bars with all closes of a symbol on the basis of its last bar.

    Each delivery adjusts its closes as of its own time, so a dividend between
    two deliveries looks like a price move where their bars meet. There, the
    earlier closes are multiplied by the median ratio of both deliveries' closes
    over the days they share. ``linked`` is false where they share none.
    """
    valid = with_validity(feed).where("valid").select("symbol", "fetch_id", "bar_date", "adj_close").distinct()
    by_day = Window.partitionBy("symbol").orderBy("bar_date")
    steps = latest_bars(with_validity(feed).where("valid"), "symbol", "bar_date").select(
        "symbol", "bar_date", "close", F.col("fetch_id").alias("later"), F.lag("fetch_id").over(by_day).alias("earlier"))
    meeting = steps.where("earlier != later").select("symbol", "earlier", "later").distinct()
    before = valid.select("symbol", F.col("fetch_id").alias("earlier"), "bar_date", F.col("adj_close").alias("old"))
    after = valid.select("symbol", F.col("fetch_id").alias("later"), "bar_date", F.col("adj_close").alias("new"))
    ratios = (meeting.join(before, ["symbol", "earlier"]).join(after, ["symbol", "later", "bar_date"])
              .groupBy("symbol", "earlier", "later").agg(F.median(F.col("new") / F.col("old")).alias("ratio")))
    later_bars = Window.partitionBy("symbol").orderBy(F.desc("bar_date")).rowsBetween(Window.unboundedPreceding, -1)
    same_basis = F.col("earlier").isNull() | (F.col("earlier") == F.col("later"))
    return (steps.join(ratios, ["symbol", "earlier", "later"], "left")
            .withColumn("factor", F.coalesce(F.product(F.coalesce("ratio", F.lit(1.0))).over(later_bars), F.lit(1.0)))
            .select("symbol", "bar_date", F.col("close").alias("delivered_close"), (F.col("close") * F.col("factor")).alias("close"),
                    (same_basis | F.col("ratio").isNotNull()).alias("linked")))


def daily_pct_change(bars: DataFrame) -> DataFrame:
    """close / previous bar's close - 1 on each symbol's own trading days."""
    w = Window.partitionBy("symbol").orderBy("bar_date")
    return bars.select("symbol", "bar_date", "close",
                       (F.col("close") / F.lag("close").over(w) - 1).alias("pct_change"))


def available_tickers(bars: DataFrame) -> DataFrame:
    """Symbols that have bars, with first and last bar date and bar count."""
    return bars.groupBy("symbol").agg(F.min("bar_date").alias("first_date"),
                                      F.max("bar_date").alias("last_date"),
                                      F.count("*").alias("bars"))


def bar_quality_report(feed: DataFrame) -> DataFrame:
    """Per symbol: deliveries, rows, repeated rows, invalid rows, bar days, revised days."""
    rows = with_validity(feed)
    raw_cols = ["fetch_id", "raw_symbol", "bar_date", "open", "high", "low", "close",
                "adj_close", "volume", "fetched_at"]
    # Exact row multiplicities first: one row per distinct feed row.
    distinct_rows = (rows.groupBy("symbol", "valid", *raw_cols).agg(F.count("*").alias("copies")))
    per_symbol = (distinct_rows.groupBy("symbol")
                  .agg(F.countDistinct("fetch_id").alias("deliveries"),
                       F.sum("copies").alias("rows"),
                       F.sum(F.col("copies") - 1).alias("repeated_rows"),
                       F.sum(F.when(~F.col("valid"), F.col("copies")).otherwise(0)).alias("invalid_rows")))
    per_day = (distinct_rows.where("valid")
               .groupBy("symbol", "bar_date")
               .agg(F.countDistinct("adj_close").alias("versions"))
               .groupBy("symbol")
               .agg(F.count("*").alias("bar_days"),
                    F.count_if(F.col("versions") > 1).alias("revised_days")))
    return (per_symbol.join(per_day, "symbol", "left")
            .select("symbol", "deliveries", "rows", "repeated_rows", "invalid_rows",
                    F.coalesce("bar_days", F.lit(0)).alias("bar_days"),
                    F.coalesce("revised_days", F.lit(0)).alias("revised_days")))


def bar_revisions(feed: DataFrame, bars: DataFrame) -> DataFrame:
    """Bars whose adjusted close differs between deliveries, with the range of values."""
    versions = (with_validity(feed).where("valid")
                .groupBy("symbol", "bar_date")
                .agg(F.countDistinct("adj_close").alias("versions"),
                     F.min("adj_close").alias("min_adj_close"),
                     F.max("adj_close").alias("max_adj_close"))
                .where(F.col("versions") >= 2))
    return (versions.join(bars.select("symbol", "bar_date", F.col("close").alias("final_close")),
                          ["symbol", "bar_date"], "left")
            .select("symbol", "bar_date", "versions", "min_adj_close", "max_adj_close", "final_close"))


def bar_gaps(bars: DataFrame) -> DataFrame:
    """Calendar days missing strictly inside each symbol's history.

    The calendar is every date with a bar of any symbol; it is bounded by the
    number of trading days, so its index is broadcast. Each bar finds the index
    of its next bar; only real gaps are expanded, so the work is proportional to
    the missing days, never to symbols x calendar.
    """
    calendar = (bars.select("bar_date").distinct()
                .agg(F.sort_array(F.collect_list("bar_date")).alias("days"))
                .select(F.posexplode("days").alias("idx", "bar_date")))
    indexed = bars.select("symbol", "bar_date").join(F.broadcast(calendar), "bar_date")
    w = Window.partitionBy("symbol").orderBy("idx")
    gaps = (indexed.withColumn("next_idx", F.lead("idx").over(w))
            .where(F.col("next_idx") - F.col("idx") > 1)
            .select("symbol", F.explode(F.sequence(F.col("idx") + 1, F.col("next_idx") - 1)).alias("idx")))
    return (gaps.join(F.broadcast(calendar), "idx")
            .select("symbol", F.col("bar_date").alias("missing_date")))


def late_deliveries(feed: DataFrame, min_lag_days: int = 7) -> DataFrame:
    """Deliveries that landed more than ``min_lag_days`` after their newest bar."""
    per_fetch = (feed.groupBy("fetch_id")
                 .agg(F.first(clean_symbol("symbol")).alias("symbol"),
                      F.max("bar_date").alias("newest_bar"),
                      F.max("fetched_at").alias("fetched_at")))
    lag = F.datediff(F.to_date("fetched_at"), F.col("newest_bar"))
    return (per_fetch.withColumn("lag_days", lag.cast("int"))
            .where(F.col("lag_days") > min_lag_days)
            .select("fetch_id", "symbol", "newest_bar", "fetched_at", "lag_days"))


def symbol_freshness(feed: DataFrame, bars: DataFrame, refresh_log: DataFrame) -> DataFrame:
    """Per symbol with bars: last bar date, last delivery (any row) and last logged refresh."""
    last_bar = bars.groupBy("symbol").agg(F.max("bar_date").alias("last_bar_date"))
    last_delivery = (feed.select(clean_symbol("symbol").alias("symbol"), "fetched_at")
                     .groupBy("symbol").agg(F.max("fetched_at").alias("last_delivery")))
    logged = (refresh_log.select(F.upper(strip_ws("symbol")).alias("symbol"), "updated")
              .groupBy("symbol").agg(F.max("updated").alias("log_updated")))
    return (last_bar.join(last_delivery, "symbol", "left").join(logged, "symbol", "left")
            .select("symbol", "last_bar_date", "last_delivery", "log_updated"))


# ---- expected-result SQL (DuckDB, raw tables as views) used to test the queries above --------------

CLEAN_SYMBOL_SQL = "upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g'))"

CURRENT_BARS_SQL = f"""
WITH v AS (
  SELECT {CLEAN_SYMBOL_SQL} AS symbol, bar_date, open, high, low, adj_close, volume, fetch_id, fetched_at
  FROM bar_feed WHERE adj_close IS NOT NULL AND NOT isnan(adj_close) AND adj_close > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at DESC, fetch_id DESC) AS rn
      FROM v)
SELECT symbol, bar_date, open, high, low, adj_close AS close, volume, fetch_id, fetched_at FROM r WHERE rn = 1
"""

MERGE_BAR_FEED_SQL = CURRENT_BARS_SQL

DAILY_PCT_CHANGE_SQL = f"""
WITH b AS ({CURRENT_BARS_SQL})
SELECT symbol, bar_date, close,
       close / lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) - 1 AS pct_change
FROM b
"""

AVAILABLE_TICKERS_SQL = f"""
WITH b AS ({CURRENT_BARS_SQL})
SELECT symbol, min(bar_date) AS first_date, max(bar_date) AS last_date, count(*) AS bars FROM b GROUP BY symbol
"""

BAR_QUALITY_REPORT_SQL = f"""
WITH f AS (
  SELECT *, {CLEAN_SYMBOL_SQL} AS sym,
         coalesce(adj_close IS NOT NULL AND NOT isnan(adj_close) AND adj_close > 0, false) AS valid
  FROM bar_feed),
d AS (SELECT sym, fetch_id, symbol, bar_date, open, high, low, close, adj_close, volume, fetched_at, valid,
             count(*) AS copies
      FROM f GROUP BY ALL),
s AS (SELECT sym, count(DISTINCT fetch_id) AS deliveries, sum(copies) AS rows,
             sum(copies - 1) AS repeated_rows, sum(CASE WHEN valid THEN 0 ELSE copies END) AS invalid_rows
      FROM d GROUP BY sym),
days AS (SELECT sym, bar_date, count(DISTINCT adj_close) AS versions FROM f WHERE valid GROUP BY sym, bar_date),
dd AS (SELECT sym, count(*) AS bar_days, count(*) FILTER (WHERE versions > 1) AS revised_days
       FROM days GROUP BY sym)
SELECT s.sym AS symbol, deliveries, rows, repeated_rows, invalid_rows,
       coalesce(bar_days, 0) AS bar_days, coalesce(revised_days, 0) AS revised_days
FROM s LEFT JOIN dd USING (sym)
"""

BAR_REVISIONS_SQL = f"""
WITH b AS ({CURRENT_BARS_SQL}),
v AS (SELECT {CLEAN_SYMBOL_SQL} AS symbol, bar_date, adj_close FROM bar_feed
      WHERE adj_close IS NOT NULL AND NOT isnan(adj_close) AND adj_close > 0),
g AS (SELECT symbol, bar_date, count(DISTINCT adj_close) AS versions, min(adj_close) AS min_adj_close,
             max(adj_close) AS max_adj_close FROM v GROUP BY symbol, bar_date HAVING count(DISTINCT adj_close) >= 2)
SELECT g.*, b.close AS final_close FROM g LEFT JOIN b USING (symbol, bar_date)
"""

BAR_GAPS_SQL = f"""
WITH b AS ({CURRENT_BARS_SQL}),
cal AS (SELECT DISTINCT bar_date FROM b),
span AS (SELECT symbol, min(bar_date) AS lo, max(bar_date) AS hi FROM b GROUP BY symbol)
SELECT s.symbol, c.bar_date AS missing_date
FROM span s JOIN cal c ON c.bar_date > s.lo AND c.bar_date < s.hi
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.symbol = s.symbol AND b.bar_date = c.bar_date)
"""

LATE_DELIVERIES_SQL = f"""
WITH d AS (SELECT fetch_id, any_value({CLEAN_SYMBOL_SQL}) AS symbol, max(bar_date) AS newest_bar,
                  max(fetched_at) AS fetched_at FROM bar_feed GROUP BY fetch_id)
SELECT fetch_id, symbol, newest_bar, fetched_at,
       CAST(date_diff('day', newest_bar, CAST(fetched_at AS DATE)) AS INTEGER) AS lag_days
FROM d WHERE date_diff('day', newest_bar, CAST(fetched_at AS DATE)) > 7
"""

SYMBOL_FRESHNESS_SQL = f"""
WITH b AS ({CURRENT_BARS_SQL}),
lb AS (SELECT symbol, max(bar_date) AS last_bar_date FROM b GROUP BY symbol),
ld AS (SELECT {CLEAN_SYMBOL_SQL} AS symbol, max(fetched_at) AS last_delivery FROM bar_feed GROUP BY 1),
lg AS (SELECT {CLEAN_SYMBOL_SQL} AS symbol, max(updated) AS log_updated FROM refresh_log GROUP BY 1)
SELECT lb.symbol, last_bar_date, last_delivery, log_updated
FROM lb LEFT JOIN ld USING (symbol) LEFT JOIN lg USING (symbol)
"""
