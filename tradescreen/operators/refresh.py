"""Price refresh: which symbols are stale, their new bars, and the refresh log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescreen.functions.columns import lower_symbol, positive
from tradescreen.sources.lists import universe_lower
from tradescreen.sources.payloads import good_payloads, parse_price_payloads

HISTORY_DAYS = 9125  # 25 years of history are requested per symbol
CUTOFF_HOUR = 16


def cutoff(as_of: dt.datetime) -> dt.datetime:
    """16:00 of as_of's day when as_of is at or after 16:00, else 16:00 of the day before."""
    day = as_of.date() if as_of.hour >= CUTOFF_HOUR else as_of.date() - dt.timedelta(days=1)
    return dt.datetime.combine(day, dt.time(CUTOFF_HOUR))


def latest_log(refresh_log: DataFrame) -> DataFrame:
    """Latest non-null refresh time per lower-case symbol."""
    return (refresh_log.select(lower_symbol("symbol").alias("symbol"), "updated")
            .groupBy("symbol").agg(F.max("updated").alias("updated")))


def stale_symbols(watchlists: DataFrame, refresh_log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Listed symbols with no refresh at or after the cut-off (absent ones included)."""
    fresh = latest_log(refresh_log).where(F.col("updated") >= F.lit(cutoff(as_of)))
    return universe_lower(watchlists).join(fresh, "symbol", "left_anti")


def load_times(payloads: DataFrame) -> DataFrame:
    """Latest landing time of a good response per lower-case symbol."""
    return (good_payloads(payloads).select(lower_symbol("symbol").alias("symbol"), "requested_at")
            .groupBy("symbol").agg(F.max("requested_at").alias("loaded")))


def upsert_refresh_log(refresh_log: DataFrame, loads: DataFrame) -> DataFrame:
    """The log after recording load times: update known symbols, insert new ones."""
    log = (refresh_log.select(lower_symbol("symbol").alias("symbol"), "updated")
           .groupBy("symbol").agg(F.max("updated").alias("logged")))
    return (log.join(loads, "symbol", "full_outer")
            .select("symbol", F.greatest("logged", "loaded").alias("updated")))


def refresh_bars(watchlists: DataFrame, refresh_log: DataFrame, payloads: DataFrame, as_of: dt.datetime
                 ) -> DataFrame:
    """Bars of the stale symbols from landed responses, one per (symbol, date).

    Dates run from as_of's date minus 25 years to as_of's date; rows without a
    positive close are skipped; the latest response wins, then the larger payload id.
    """
    stale = stale_symbols(watchlists, refresh_log, as_of)
    end = as_of.date()
    start = end - dt.timedelta(days=HISTORY_DAYS)
    rows = (parse_price_payloads(payloads)
            .withColumn("key", F.lower("symbol"))
            .join(stale.withColumnRenamed("symbol", "key"), "key", "left_semi")
            .where(F.col("date").between(F.lit(start), F.lit(end)) & positive(F.col("close"))))
    win = F.max(F.struct("requested_at", "payload_id", "open", "high", "low", "close", "volume")).alias("w")
    return (rows.groupBy("symbol", "date").agg(win)
            .select("symbol", "date", "w.open", "w.high", "w.low", "w.close", "w.volume", "w.payload_id", "w.requested_at"))


def current_bars(feed_bars: DataFrame, loaded: DataFrame) -> DataFrame:
    """Bars of the feed and of loaded responses together.

    Where both have a day of a symbol, the one that landed later is taken whole,
    the response on a tie. Columns: those that rules are evaluated on.
    """
    values = ("open", "high", "low", "close", "volume")
    feed = feed_bars.select("symbol", "bar_date", F.struct(F.col("fetched_at").alias("landed"), F.lit(0).alias("response"), *values).alias("bar"))
    rows = loaded.select("symbol", F.col("date").alias("bar_date"),
                         F.struct(F.col("requested_at").alias("landed"), F.lit(1).alias("response"), *values).alias("bar"))
    return feed.unionByName(rows).groupBy("symbol", "bar_date").agg(F.max("bar").alias("bar")).select(
        "symbol", "bar_date", *[f"bar.{v}" for v in values])


def loaded_symbols(bars: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The symbols that received bars in a refresh, loaded at the time of the refresh."""
    return bars.select(F.lower("symbol").alias("symbol")).distinct().withColumn("loaded", F.lit(as_of).cast("timestamp_ntz"))


# ---- expected-result SQL (DuckDB, raw tables as views) used to test the queries above --------------

STALE_SYMBOLS_SQL = """
WITH u AS (SELECT DISTINCT lower(regexp_replace(symbol_text, '^\\s+|\\s+$', '', 'g')) AS symbol FROM watchlists
           WHERE list_name IN ('indicator', 'trade')),
l AS (SELECT lower(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol, max(updated) AS updated
      FROM refresh_log GROUP BY 1)
SELECT symbol FROM u WHERE symbol <> ''
  AND symbol NOT IN (SELECT symbol FROM l WHERE updated >= TIMESTAMP '2025-01-01 16:00:00')
"""
