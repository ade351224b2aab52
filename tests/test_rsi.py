"""RSI against a plain recursion and hand-checked values."""

import datetime as dt

import numpy as np
import pytest

from tradescreen.operators.bars import daily_pct_change
from tradescreen.operators.rsi import panel_by_bar, panel_rows, rsi_matrix, rsi_values
from tradescreen.sources import files


def plain_rsi(close, p):
    up = down = 0.0
    out = []
    for i, c in enumerate(close):
        change = 0.0 if i == 0 else c - close[i - 1]
        up = (1 - 1 / p) * up + max(change, 0.0) / p
        down = (1 - 1 / p) * down + max(-change, 0.0) / p
        if i < p - 1:
            out.append(None)
        elif down == 0:
            out.append(100.0)
        else:
            out.append(100 - 100 / (1 + up / down))
    return out


def test_matches_plain_recursion():
    rng = np.random.default_rng(7)
    close = 100 + np.cumsum(rng.normal(0, 1, 400))
    periods = np.array([2, 3, 14, 20, 200])
    got = rsi_matrix(close, periods)
    for j, p in enumerate(periods):
        ref = plain_rsi(list(close), int(p))
        for i, r in enumerate(ref):
            if r is None:
                assert np.isnan(got[i, j])
            else:
                assert abs(got[i, j] - r) <= 0.05 + 1e-9
                assert 0 <= got[i, j] <= 100


def test_fixture_values():
    close = np.array([100, 102, 101, 98, 97, 99, 103, 104, 102, 101], dtype=float)
    got = rsi_matrix(close, np.array([2, 3]))
    assert np.isnan(got[0, 0]) and np.isnan(got[1, 1])
    assert list(got[1:, 0]) == pytest.approx([100.0, 50.0, 12.5, 8.3, 60.7, 88.0, 91.1, 44.8, 29.7])
    assert list(got[2:, 1]) == pytest.approx([57.1, 19.5, 14.7, 51.1, 78.5, 82.3, 54.1, 43.0])


def test_flat_and_falling_series():
    assert list(rsi_matrix(np.array([5.0, 5.0, 5.0]), np.array([2]))[:, 0][1:]) == [100.0, 100.0]
    assert list(rsi_matrix(np.array([5.0, 4.0, 3.0]), np.array([2]))[:, 0][1:]) == [0.0, 0.0]


def test_panel_is_kept_by_bar(spark, tmp_path):
    """The panel never joins, groups or shuffles a row per period, and the wide files hold the same values."""
    periods = [2, 5, 3]
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(12)]
    rows = [(s, day, 10.0 + (7 * i + k) % 5) for k, s in enumerate(["A-B", "CCC", "DDD"]) for i, day in enumerate(days)]
    bars = spark.createDataFrame(rows[::-1], "symbol string, bar_date date, close double")
    listed = spark.createDataFrame([("A-B",), ("CCC",), ("CCC",), ("none",)], "symbol string")
    panel = panel_by_bar(bars, listed, periods)
    assert panel.count() == 2 * len(days)
    wanted = rsi_values(bars.where("symbol != 'DDD'"), periods).join(daily_pct_change(bars), ["symbol", "bar_date"])
    got = panel_rows(panel, periods)
    assert sorted(map(str, got.collect())) == sorted(map(str, wanted.select(got.columns).collect()))
    wide = files.panel_wide(spark.createDataFrame([], panel.schema), periods)
    assert not {"Join", "Aggregate", "Exchange"} & set(wide._jdf.queryExecution().toString().replace("(", " ").split())
    files.export_indicator_panel_wide(panel, periods, str(tmp_path / "panel"))
    back = files.read_indicator_panel_wide(spark, str(tmp_path / "panel"), periods)
    assert sorted(map(str, back.collect())) == sorted(map(str, got.where("rsi is not null").select(back.columns).collect()))
