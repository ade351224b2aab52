"""How much a walk-forward study gains from prices that arrived only later.

A delivery can correct or re-adjust bars of years ago, so choosing rules from
today's bars uses knowledge nobody had at the time. Here each anchor chooses
from the bars that had landed by then.

Bars change little from one anchor to the next. Each symbol's history is
therefore kept as versions, rows that say from which anchor on a bar and its
RSI values hold, and the RSI is recomputed only from the first changed bar on.
A pair of tickers then replays the versions anchor by anchor and evaluates its
rules on every anchor's back window.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescreen import storage
from tradescreen.operators import walkforward as wf
from tradescreen.operators.bars import latest_bars, with_validity
from tradescreen.operators.kernel import pattern_summaries
from tradescreen.operators.rsi import relative_strength, smoothed_moves
from tradescreen.operators.signals import PAIR_KEY
from tradescreen.session import compute_partitions

VERSION_SCHEMA = "symbol string, day int, known_from int, close double, rsi array<double>"
STATS_SCHEMA = "branch string, idx long, n_all long, n_nn long, gross double, worst double, in_market long"


def landed_bars(feed: DataFrame, anchors: list[dt.date]) -> DataFrame:
    """Per symbol, day and anchor index ``known_from``: the latest bar landed between the anchor before and this one.

    Anchors ascend. Deliveries of the last anchor's day or later are left out.
    """
    spans = [(i + 1, a, b - dt.timedelta(days=1)) for i, (a, b) in enumerate(zip(anchors, anchors[1:]))]
    days = (feed.sparkSession.createDataFrame(spans, "known_from int, first date, last date").coalesce(1)
            .select("known_from", F.explode(F.sequence("first", "last")).alias("landed")))
    valid = (with_validity(feed).where("valid").withColumn("landed", F.to_date("fetched_at"))
             .where(F.col("landed") < F.lit(anchors[-1])).join(F.broadcast(days), "landed", "left")
             .withColumn("known_from", F.coalesce("known_from", F.lit(0))))
    return latest_bars(valid, "symbol", "bar_date", "known_from")


def _versions(periods: np.ndarray):
    """Turn one symbol's landed bars into versions of its bars and RSI values."""

    def run(landed: pd.DataFrame) -> pd.DataFrame:
        day, place = np.unique(landed["day"], return_inverse=True)
        close = np.full(len(day), np.nan)
        ups, downs = np.zeros((2, len(day), len(periods)))
        rsi = np.full((len(day), len(periods)), np.nan)
        frames = []
        for anchor, rows in sorted(landed.groupby("known_from").indices.items()):
            news = landed["close"].to_numpy(dtype=float)[rows]
            differs = news != close[place[rows]]
            changed = place[rows][differs]
            if not len(changed):
                continue
            close[changed] = news[differs]
            known = np.flatnonzero(~np.isnan(close))
            first = int(np.searchsorted(known, changed.min()))
            redo, last = known[first:], known[first - 1]
            before = (close[last], ups[last], downs[last]) if first else None
            ups[redo], downs[redo] = smoothed_moves(close[redo], periods, before)
            values = relative_strength(ups[redo], downs[redo], periods, first)
            same = (values == rsi[redo]) | (np.isnan(values) & np.isnan(rsi[redo]))
            rsi[redo] = values
            new = redo[~same.all(axis=1) | np.isin(redo, changed)]
            frames.append(pd.DataFrame({"day": day[new], "known_from": anchor, "close": close[new], "rsi": list(rsi[new])}))
        out = pd.concat(frames, ignore_index=True)
        out.insert(0, "symbol", landed["symbol"].iloc[0])
        return out

    return run


def _window_stats(windows: list[tuple[int, int]], periods: np.ndarray):
    """Evaluate the rules of one pair on each anchor's back window, as known at the anchor."""

    def run(versions: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
        nothing = pd.DataFrame({part.split(" ")[0]: [] for part in STATS_SCHEMA.split(", ")}, dtype=object)
        if versions.empty or rules.empty:
            return nothing
        day, place = np.unique(versions["day"], return_inverse=True)
        traded = versions["traded"].to_numpy(dtype=bool)
        closes = versions["close"].to_numpy(dtype=float)
        close, rsi = np.full(len(day), np.nan), np.full((len(day), len(periods)), np.nan)
        has_indicator = np.zeros(len(day), bool)
        changes = versions.groupby("known_from").indices
        margin = int(rules["days"].max()) + 1  # rows before the window that its first day looks back on
        pieces = []
        for idx, (start, end) in enumerate(windows):
            rows = changes.get(idx, np.array([], dtype=int))
            bars, values = rows[traded[rows]], rows[~traded[rows]]
            close[place[bars]] = closes[bars]
            has_indicator[place[values]] = True
            if len(values):
                rsi[place[values]] = np.array([list(v) for v in versions["rsi"].iloc[values]], dtype=float)
            shared = np.flatnonzero(has_indicator & ~np.isnan(close) & (day <= end))
            first = int(np.searchsorted(day[shared], start))
            if first < len(shared):
                lead = min(first, margin)
                take = shared[first - lead:]
                pieces.append((idx, lead, len(take), close[take], rsi[take]))
        if not pieces:
            return nothing
        idx, lead, length = (np.array([p[k] for p in pieces]) for k in range(3))
        prices, strength = (np.concatenate([p[k] for p in pieces]) for k in (3, 4))
        pos = np.arange(len(prices)) - np.repeat(np.cumsum(length) - length, length)
        inside = pos >= np.repeat(lead, length)
        pct = np.full(len(prices), np.nan)
        pct[1:] = prices[1:] / prices[:-1] - 1
        pct[pos == 0] = np.nan
        n_days = length - lead
        ends = np.cumsum(n_days)
        frames = []
        for (period, back), own in rules.groupby(["period", "days"]):
            values = strength[:, np.searchsorted(periods, period)]
            earlier = np.full((back, len(values)), np.nan)
            for k in range(1, back + 1):
                earlier[k - 1, k:] = values[:-k]
                earlier[k - 1, pos < k] = np.nan
            found = pattern_summaries(pct[inside], earlier.min(axis=0)[inside], earlier.max(axis=0)[inside],
                                      (own["direction"] == "<").to_numpy(), own["threshold"].to_numpy(dtype=float),
                                      ends - n_days, ends, with_trough=False)
            window, rule = np.nonzero(found["gross"] > 1)
            frames.append({"branch": own["branch"].to_numpy(dtype=object)[rule], "idx": idx[window], "n_all": n_days[window]}
                          | {name: found[name][window, rule] for name in ("n_nn", "gross", "worst", "in_market")})
        return pd.DataFrame({name: np.concatenate([f[name] for f in frames]) for name in frames[0]})

    return run


def known_choice(feed: DataFrame, rules: DataFrame, anchors: list[wf.Anchor], periods: list[int], min_cagr: float,
                 top_n: int) -> DataFrame:
    """The rules each anchor picks from the deliveries that landed before it.

    Screened and ranked as in :func:`tradescreen.operators.walkforward.best_rules`.
    ``min_cagr`` must be above 0: rules that earned nothing are left out early.
    """
    if min_cagr <= 0:
        raise ValueError("min_cagr must be above 0")
    n = compute_partitions(feed.sparkSession)
    rsi_periods = np.array(sorted(periods))
    pairs = rules.select(*PAIR_KEY).distinct()
    symbols = pairs.select(F.explode(F.array(*PAIR_KEY)).alias("symbol")).distinct()
    landed = landed_bars(feed, [a.anchor for a in anchors]).join(symbols, "symbol", "left_semi")
    versions = (landed.select("symbol", F.unix_date("bar_date").alias("day"), "known_from", "close").repartition(n, "symbol")
                .groupBy("symbol").applyInPandas(_versions(rsi_periods), VERSION_SCHEMA))
    versions = storage.stored(versions, "known_bars")  # both tickers of a pair read it
    columns = [*PAIR_KEY, "day", "known_from", "close", "rsi", "traded"]
    sides = [pairs.join(versions.withColumnRenamed("symbol", ticker), ticker).withColumn("traded", F.lit(ticker == "trading_ticker"))
             .select(columns) for ticker in PAIR_KEY]
    history = sides[0].union(sides[1]).repartition(n, *PAIR_KEY)
    own = rules.select(*PAIR_KEY, "branch", "period", "days", "direction", "threshold")
    own = own.toDF(*own.columns).repartition(n, *PAIR_KEY)
    epoch = dt.date(1970, 1, 1)
    windows = [((a.back_start - epoch).days, (a.back_end - epoch).days) for a in anchors]
    stats = (history.groupBy(*PAIR_KEY).cogroup(own.groupBy(*PAIR_KEY))
             .applyInPandas(_window_stats(windows, rsi_periods), STATS_SCHEMA))
    return wf.best_rules(wf.window_profile(stats, anchors, "back", "geometric"), min_cagr, top_n)


def compare_choices(days: DataFrame, rules: DataFrame, known: DataFrame, hindsight: DataFrame, anchors: list[wf.Anchor]) -> DataFrame:
    """Per anchor: how many rules both choices hold and share, and how each did in the forward window."""
    either = (known.select("idx", "branch", F.lit(True).alias("known"))
              .join(hindsight.select("idx", "branch", F.lit(True).alias("hindsight")), ["idx", "branch"], "full"))
    held = wf.with_forward_metrics(days, rules, either, anchors, "geometric")
    k, h, cagr = F.col("known"), F.col("hindsight"), F.col("cagr_forward")
    per_anchor = held.groupBy("idx").agg(
        F.count(k).alias("known_rules"), F.count(h).alias("hindsight_rules"), F.count(F.when(k & h, 1)).alias("shared_rules"),
        F.avg(F.when(k, cagr)).alias("known_forward_cagr"), F.avg(F.when(h, cagr)).alias("hindsight_forward_cagr"))
    counts = ["known_rules", "hindsight_rules", "shared_rules"]
    return (wf.anchors_table(days.sparkSession, anchors).join(per_anchor, "idx", "left")
            .select(F.date_format("anchor", "yyyy-MM").alias("period"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
                    "known_forward_cagr", "hindsight_forward_cagr"))
