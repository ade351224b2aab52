"""Monthly summaries of rules that share few ticker pairs, such as submitted lists.

The grid puts many rules on each signal series, so its series are stored and
shuffled day by day. In a submitted list nearly every rule has a ticker pair of
its own. Here each rule's signals are found beside the bars of its indicator
ticker and sent to the traded ticker as bits, two a calendar day; the days both
tickers share are matched there. No pair is ever expanded into rows by day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescreen.operators.kernel import month_segments, pattern_summaries
from tradescreen.operators.rsi import rsi_matrix
from tradescreen.session import compute_partitions

# A ticker with more rules than this is split over several groups; bounds the memory of a task.
RULES_PER_GROUP = 1024
SIGNAL_SCHEMA = "branch string, trading_ticker string, days int, first_day int, traded binary, beyond binary"
MONTH_SCHEMA = "branch string, win long, n_all long, n_nn long, gross double, worst double, in_market long"


def _with_bars(rules: DataFrame, all_rules: DataFrame, bars: DataFrame, ticker: str, run, schema: str) -> DataFrame:
    """``run(bars, rules)`` for the rules of each ticker, in groups of bounded size; ``all_rules`` are counted for it."""
    counts = all_rules.groupBy(ticker).agg(F.ceil(F.count("*") / RULES_PER_GROUP).cast("int").alias("n_buckets"))
    dealt = rules.join(counts, ticker).withColumn("bucket", F.pmod(F.xxhash64("branch"), F.col("n_buckets")).cast("int")).drop("n_buckets")
    own = (bars.select(F.col("symbol").alias(ticker), F.unix_date("bar_date").alias("day"), "close").join(counts, ticker)
           .withColumn("bucket", F.explode(F.sequence(F.lit(0), F.col("n_buckets") - 1))).drop("n_buckets"))
    # toDF gives both sides fresh column identities: they descend from the same rule table
    n, key = compute_partitions(rules.sparkSession), [ticker, "bucket"]
    left = own.toDF(*own.columns).repartition(n, *key)
    right = dealt.toDF(*dealt.columns).repartition(n, *key)
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(run, schema)


def signal_bits(bars: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
    """Per rule of one indicator ticker: its trading days, and those with the RSI beyond the threshold, as bits from ``first_day`` on."""
    if bars.empty or rules.empty:
        return pd.DataFrame(columns=[c.split()[0] for c in SIGNAL_SCHEMA.split(", ")], dtype=object)
    bars = bars.sort_values("day")
    day = bars["day"].to_numpy(dtype=np.int64)
    periods = np.unique(rules["period"].to_numpy(dtype=np.int64))
    rsi = rsi_matrix(bars["close"].to_numpy(dtype=float), periods)
    place = day - day[0]

    def bits(flags):
        out = np.zeros(place[-1] + 1, bool)
        out[place] = flags
        return np.packbits(out).tobytes()

    beyond = []
    for period, direction, threshold in zip(rules["period"], rules["direction"], rules["threshold"]):
        values = rsi[:, np.searchsorted(periods, period)]
        beyond.append(bits(values < threshold if direction == "<" else values > threshold))
    return pd.DataFrame({"branch": rules["branch"].to_numpy(), "trading_ticker": rules["trading_ticker"].to_numpy(), "days": rules["days"].to_numpy(),
                         "first_day": np.int32(day[0]), "traded": bits(True), "beyond": beyond})


def monthly_summaries(bars: pd.DataFrame, signals: pd.DataFrame) -> pd.DataFrame:
    """Per rule of one traded ticker and month: counts, return and drawdown over the days both tickers have a bar."""
    names = [c.split()[0] for c in MONTH_SCHEMA.split(", ")]
    found = []
    bars = bars.sort_values("day")
    all_days, all_closes = bars["day"].to_numpy(dtype=np.int64), bars["close"].to_numpy(dtype=float)
    for branch, days, first_day, traded, beyond in zip(*(signals[c] for c in ("branch", "days", "first_day", "traded", "beyond"))):
        traded, beyond = (np.unpackbits(np.frombuffer(b, np.uint8)).astype(bool) for b in (traded, beyond))
        place = all_days - first_day
        shared = (place >= 0) & (place < len(traded))
        shared[shared] = traded[place[shared]]
        day, close = all_days[shared], all_closes[shared]
        if not len(day):
            continue
        # the condition is met on a day that ends a run of at least `days` days beyond the threshold
        here = np.arange(len(day))
        run = here - np.maximum.accumulate(np.where(beyond[place[shared]], -1, here))
        held = np.r_[False, run[:-1] >= days].astype(float)
        pct = np.r_[np.nan, close[1:] / close[:-1] - 1]
        month = month_segments(day)
        starts = np.flatnonzero(np.r_[True, month[1:] != month[:-1]])
        ends = np.r_[starts[1:], len(day)]
        out = pattern_summaries(pct, held, held, np.array([False]), np.array([0.5]), starts, ends, with_trough=False)
        found.append((np.full(len(starts), branch, object), month[starts], ends - starts, *(out[c][:, 0] for c in names[3:])))
    if not found:
        return pd.DataFrame(columns=names, dtype=object)
    return pd.DataFrame({c: np.concatenate(parts) for c, parts in zip(names, zip(*found))})


def month_stats(bars: DataFrame, rules: DataFrame) -> DataFrame:
    """Per (rule, month): the summary that monthly metrics are made from, as for the grid.

    ``rules`` is read several times, so it should be stored.
    """
    wanted = rules.select("branch", "indicator_ticker", "trading_ticker", "period", "direction", F.col("threshold").cast("double").alias("threshold"), "days")
    signals = _with_bars(wanted, wanted, bars, "indicator_ticker", signal_bits, SIGNAL_SCHEMA)
    stats = _with_bars(signals, wanted, bars, "trading_ticker", monthly_summaries, MONTH_SCHEMA)
    return stats.withColumn("month", F.add_months(F.lit("1970-01-01").cast("date"), F.col("win").cast("int"))).drop("win")
