"""Window metric profiles and walk-forward windows on a four-day window."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradescreen.operators import returns as ret
from tradescreen.operators import walkforward as wf

FACTORS = {"x": [1.02, 0.99, 1.00, 1.01], "y": [0.98, 1.00, 1.03, 0.99]}


def stats(spark):
    """Window summaries computed from the factors by the same rules the kernel follows."""
    rows = []
    for branch, fs in FACTORS.items():
        g, peak, worst, low = 1.0, None, None, None
        for f in fs:
            g *= f
            peak = g if peak is None else max(peak, g)
            worst = g / peak if worst is None else min(worst, g / peak)
            low = g if low is None else min(low, g)
        moved = sum(1 for f in fs if f != 1.0)
        rows.append((branch, 0, 4, 4, g, peak, low, worst, moved, dt.date(2020, 1, 6), dt.date(2020, 1, 9)))
    return spark.createDataFrame(rows, "branch string, win long, n_all long, n_nn long, gross double, peak double, "
                                       "low double, worst double, in_market long, first_date date, last_date date")


def by_branch(df):
    return {r.branch: r for r in df.collect()}


def test_geometric(spark):
    m = by_branch(ret.geometric_profile(stats(spark), F.lit(4)))
    assert m["x"].cum_return == pytest.approx(1.9898, abs=1e-4)
    assert m["x"].cagr == pytest.approx(245.998829, rel=1e-6)
    assert m["x"].max_drawdown == pytest.approx(1.0, rel=1e-6)
    assert m["x"].romad == pytest.approx(1952.555173, rel=1e-6)
    assert m["y"].romad == pytest.approx(-33.967082, rel=1e-6)


def test_linear(spark):
    m = by_branch(ret.linear_profile(stats(spark)))
    assert m["x"].cagr == pytest.approx(125.3574, abs=1e-3)
    assert m["x"].max_drawdown == pytest.approx(100.98, abs=1e-3)
    assert m["x"].romad == pytest.approx(1.970489, rel=1e-5)
    assert m["y"].max_drawdown == pytest.approx(98.0, abs=1e-6)


def test_calendar(spark):
    m = by_branch(ret.calendar_profile(stats(spark)))
    assert m["x"].cum_return == pytest.approx(0.019898, abs=1e-6)
    assert m["x"].cagr == pytest.approx(10.009893, rel=1e-5)
    assert m["x"].max_drawdown == pytest.approx(-0.01, abs=1e-9)
    assert m["x"].romad == pytest.approx(1.9898, abs=1e-4)
    assert m["y"].cagr == pytest.approx(-0.081050, abs=1e-5)


def test_anchor_windows():
    a = wf.geometric_anchor(dt.date(2020, 3, 1))
    assert (a.back_start, a.back_end, a.forward_start, a.forward_end) == (
        dt.date(2019, 12, 1), dt.date(2020, 2, 29), dt.date(2020, 3, 1), dt.date(2020, 3, 31))
    e = wf.exact_anchor(dt.date(2020, 3, 1), 90)
    assert e.back_start == dt.date(2019, 12, 2)
    assert len(wf.month_starts("2000-01", "2023-12")) == 288
