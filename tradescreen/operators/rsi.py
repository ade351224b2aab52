"""Relative Strength Index with Wilder's smoothing, for many periods at once.

The smoothing is a recursion over each symbol's own bars,
``U_i = (1 - 1/p) U_(i-1) + max(change_i, 0) / p`` (and ``D`` for losses),
seeded at zero. No window frame expresses a recursion, so this is the one
place a grouped pandas function runs: Spark shuffles bars by symbol and each
task receives a symbol's bars (bounded by its number of trading days) as an
Arrow batch; the recursion advances all periods together as one NumPy vector.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescreen.operators.bars import daily_pct_change
from tradescreen.session import compute_partitions

RSI_SCHEMA = "symbol string, bar_date date, period int, rsi double"
PANEL_SCHEMA = "symbol string, bar_date date, close double, pct_change double, rsi array<double>"


def smoothed_moves(close: np.ndarray, periods: np.ndarray, before=None) -> tuple[np.ndarray, np.ndarray]:
    """Smoothed gains and losses after every bar (rows) for every period (columns).

    ``before`` holds the close and the smoothed gains and losses of the bar
    before the first one; without it the series starts here.
    """
    n = len(close)
    p = periods.astype(float)
    change = np.zeros(n)
    change[1:] = close[1:] - close[:-1]
    up, down = np.zeros((2, len(p)))
    if before is not None and n:
        last_close, up, down = before
        change[0] = close[0] - last_close
    gain = np.maximum(change, 0.0)
    loss = np.maximum(-change, 0.0)
    keep = 1.0 - 1.0 / p
    ups = np.empty((n, len(p)))
    downs = np.empty((n, len(p)))
    for i in range(n):
        up = keep * up + gain[i] / p
        down = keep * down + loss[i] / p
        ups[i] = up
        downs[i] = down
    return ups, downs


def relative_strength(ups: np.ndarray, downs: np.ndarray, periods: np.ndarray, first: int = 0) -> np.ndarray:
    """RSI from smoothed gains and losses, rounded half to even to 0.1.

    ``first`` is the place of the first row in the whole series: rows before
    place ``p - 1`` are NaN (null). A bar with no smoothed loss has RSI 100.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        raw = np.where(downs == 0.0, 100.0, 100.0 - 100.0 / (1.0 + ups / downs))
    out = np.rint(raw * 10.0) / 10.0
    place = first + np.arange(len(ups))[:, None]
    out[place < (periods[None, :] - 1)] = np.nan
    return out


def rsi_matrix(close: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """RSI for every bar (rows) of a whole series and every period (columns)."""
    return relative_strength(*smoothed_moves(close, periods), periods)


def _rsi_group(periods: list[int]):
    per = np.asarray(sorted(periods), dtype=np.int64)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bar_date")
        n = len(pdf)
        values = rsi_matrix(pdf["close"].to_numpy(dtype=float), per)
        return pd.DataFrame({
            "symbol": np.repeat(pdf["symbol"].to_numpy(), len(per)),
            "bar_date": np.repeat(pdf["bar_date"].to_numpy(), len(per)),
            "period": np.tile(per.astype(np.int32), n),
            "rsi": values.reshape(-1),
        })

    return run


def rsi_values(bars: DataFrame, periods: list[int]) -> DataFrame:
    """One row per (symbol, bar_date, period) with the rounded RSI (null in the warm-up)."""
    if not periods:
        return bars.sparkSession.createDataFrame([], RSI_SCHEMA)
    n = compute_partitions(bars.sparkSession)
    return (bars.select("symbol", "bar_date", "close").repartition(n, "symbol")
            .groupBy("symbol")
            .applyInPandas(_rsi_group(periods), RSI_SCHEMA))


def period_list(periods_df: DataFrame) -> list[int]:
    """The configured periods as a short Python list (a handful of integers from the spec table)."""
    return sorted(r.period for r in periods_df.collect())


def _with_rsi(periods: list[int]):
    per = np.asarray(periods, dtype=np.int64)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("bar_date")
        values = rsi_matrix(table["close"].to_numpy(), per)
        ends = pa.array(np.arange(len(values) + 1) * len(per), pa.int32())
        return table.append_column("rsi", pa.ListArray.from_arrays(ends, pa.array(values.reshape(-1), from_pandas=True)))

    return run


def panel_by_bar(bars: DataFrame, symbols: DataFrame, periods: list[int]) -> DataFrame:
    """close, daily change and RSI of the given symbols, one row per bar: ``rsi`` holds the values in the order of ``periods``.

    Only bars are shuffled, never a row per period, and all rows of a symbol stay in one partition.
    """
    chosen = bars.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    dealt = chosen.repartition(compute_partitions(bars.sparkSession), "symbol")
    return daily_pct_change(dealt).groupBy("symbol").applyInArrow(_with_rsi(periods), PANEL_SCHEMA)


def panel_rows(panel: DataFrame, periods: list[int]) -> DataFrame:
    """A panel of :func:`panel_by_bar` with one row per (symbol, bar_date, period)."""
    return (panel.select("symbol", "bar_date", "close", "pct_change", F.posexplode("rsi").alias("place", "rsi"))
            .select("symbol", "bar_date", F.get(F.lit(periods), "place").alias("period"), "close", "pct_change", "rsi"))
