"""The rule kernel against hand-computed series and a plain-Python evaluation."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tradescreen.operators import kernel


def days_frame(pct, prev_min, prev_max, start=18000):
    n = len(pct)
    return pd.DataFrame({"day": np.arange(start, start + n), "pct": pct, "prev_min": prev_min, "prev_max": prev_max})


def direct_summary(factors):
    """Plain-Python summary of one window: n, gross, max drawdown, in-market count."""
    gross, peak, worst, low, moved, nn = 1.0, None, None, None, 0, 0
    for f in factors:
        if f is None or (isinstance(f, float) and math.isnan(f)):
            moved += 1
            continue
        nn += 1
        gross *= f
        peak = gross if peak is None else max(peak, gross)
        ratio = gross / peak
        worst = ratio if worst is None else min(worst, ratio)
        low = gross if low is None else min(low, gross)
        if f != 1.0:
            moved += 1
    return {"gross": gross, "worst": worst, "low": low, "in_market": moved, "n_nn": nn}


def test_fixture_two_tickers_across_a_month_end():
    # Series of rule "rsi-2-AAA-<-50-1-BBB" on the shared calendar of AAA and BBB (BBB has no 2020-02-03).
    rsi2 = [np.nan, 100.0, 50.0, 12.5, 8.3, 88.0, 91.1, 44.8, 29.7]
    close = [50, 51, 49, 50, 52, 51, 51, 54, 53]
    dates = pd.to_datetime(["2020-01-27", "2020-01-28", "2020-01-29", "2020-01-30", "2020-01-31",
                            "2020-02-04", "2020-02-05", "2020-02-06", "2020-02-07"])
    pct = [np.nan] + [close[i] / close[i - 1] - 1 for i in range(1, len(close))]
    prev = [np.nan] + rsi2[:-1]
    days = pd.DataFrame({"day": (dates - pd.Timestamp("1970-01-01")).days, "pct": pct,
                         "prev_min": prev, "prev_max": prev})
    rules = pd.DataFrame({"branch": ["L"], "direction": ["<"], "threshold": [50.0]})
    out = kernel.segment_stats(days, rules).sort_values("win").reset_index(drop=True)
    jan, feb = out.iloc[0], out.iloc[1]
    assert jan.n_all == 5 and jan.n_nn == 4
    assert jan.gross == pytest.approx(1.04)
    assert jan.in_market / jan.n_all == pytest.approx(0.4)
    assert jan.worst == 1.0  # no drawdown: +inf calmar
    assert feb.gross == pytest.approx(0.962607, abs=1e-6)
    assert feb.in_market / feb.n_all == pytest.approx(0.5)
    cagr = (feb.gross ** (252 / 4) - 1) * 100
    assert cagr == pytest.approx(-90.936762, abs=1e-5)
    assert cagr / (1 - feb.worst) == pytest.approx(-4910.585174, rel=1e-6)


def test_two_day_condition_uses_window_minimum():
    # Rule "rsi-2-AAA->-75-2-BBB": held when both of the last two RSI values exceed 75.
    close = [50, 51, 49, 50, 52, 51, 51, 54, 53]
    pct = [np.nan] + [close[i] / close[i - 1] - 1 for i in range(1, len(close))]
    rsi2 = [np.nan, 100.0, 50.0, 12.5, 8.3, 88.0, 91.1, 44.8, 29.7]
    win_min = [np.nan] + [min(rsi2[i - 1], rsi2[i]) if not np.isnan(rsi2[i - 1]) else np.nan
                          for i in range(1, len(rsi2))]
    prev_min = [np.nan] + win_min[:-1]
    dates = pd.to_datetime(["2020-01-27", "2020-01-28", "2020-01-29", "2020-01-30", "2020-01-31",
                            "2020-02-04", "2020-02-05", "2020-02-06", "2020-02-07"])
    days = pd.DataFrame({"day": (dates - pd.Timestamp("1970-01-01")).days, "pct": pct,
                         "prev_min": prev_min, "prev_max": prev_min})
    rules = pd.DataFrame({"branch": ["H"], "direction": [">"], "threshold": [75.0]})
    out = kernel.segment_stats(days, rules).sort_values("win").reset_index(drop=True)
    assert out.iloc[0].gross == 1.0 and out.iloc[0].in_market / out.iloc[0].n_all == pytest.approx(0.2)
    assert out.iloc[1].gross == pytest.approx(1.058824, abs=1e-6)
    assert out.iloc[1].in_market / out.iloc[1].n_all == pytest.approx(0.25)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.floats(-0.2, 0.2), min_size=2, max_size=60),
       st.lists(st.integers(0, 59), min_size=1, max_size=6))
def test_folded_windows_equal_direct_summaries(pcts, cuts):
    """Windows folded from segments give the same summary as a direct pass over their days."""
    n = len(pcts)
    rng = np.random.default_rng(len(pcts))
    rsi = rng.uniform(0, 100, n)
    days = days_frame([np.nan] + pcts[1:], rsi, rsi)
    rules = pd.DataFrame({"branch": ["a", "b", "c"], "direction": ["<", ">", "<"],
                          "threshold": [50.0, 30.0, 101.0]})
    bounds = sorted({c % n for c in cuts})
    windows = [(0, 18000, 18000 + n - 1)]
    for k, c in enumerate(bounds):
        windows.append((k + 1, 18000 + c, 18000 + n - 1))
        windows.append((100 + k, 18000, 18000 + c))
    out = kernel.segment_stats(days, rules, windows)
    f = kernel.factor_matrix(days.pct.to_numpy(), rsi, rsi, (rules.direction == "<").to_numpy(),
                             rules.threshold.to_numpy())
    for win, lo, hi in windows:
        for r, branch in enumerate(rules.branch):
            got = out[(out.win == win) & (out.branch == branch)].iloc[0]
            ref = direct_summary(list(f[lo - 18000:hi - 18000 + 1, r]))
            assert got.n_all == hi - lo + 1
            assert got.gross == pytest.approx(ref["gross"], rel=1e-12)
            assert got.in_market == ref["in_market"]
            if ref["worst"] is None:
                assert math.isnan(got.worst)
            else:
                assert got.worst == pytest.approx(ref["worst"], rel=1e-12)
                assert got.low == pytest.approx(ref["low"], rel=1e-12)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([-0.5, 0.0, 0.01, 0.25, math.nan]), st.sampled_from([10.0, 20.0, 20.5, 80.0, math.nan])),
                min_size=1, max_size=70))
def test_shared_patterns_equal_single_rules(rows):
    """Rules evaluated together, pattern by pattern, give what each gives alone, day by day."""
    pct, rsi = map(np.array, zip(*rows))
    days = days_frame(pct, rsi, rsi)
    rules = pd.DataFrame([(f"{d}{t}", d, t) for d in "<>" for t in (5.0, 10.0, 20.0, 20.2, 20.5, 90.0)], columns=["branch", "direction", "threshold"])
    out = kernel.segment_stats(days, rules).set_index(["branch", "win"])
    month = kernel.month_segments(days.day.to_numpy())
    for rule in rules.itertuples():
        for win in set(month.tolist()):
            held = [r < rule.threshold if rule.direction == "<" else r > rule.threshold for r in rsi[month == win]]
            want = direct_summary([f * h + 1.0 for f, h in zip(pct[month == win], held)])
            for name, value in want.items():
                got = out.loc[(rule.branch, win), name]
                assert math.isnan(got) if value is None else got == pytest.approx(value, rel=1e-12), name


def test_first_day_loss_is_no_drawdown():
    days = days_frame([np.nan, -0.02, 0.0], [np.nan, 10.0, 10.0], [np.nan, 10.0, 10.0])
    rules = pd.DataFrame({"branch": ["x"], "direction": ["<"], "threshold": [50.0]})
    out = kernel.segment_stats(days, rules, [(0, 18000, 18002)])
    assert out.iloc[0].gross == pytest.approx(0.98)
    assert out.iloc[0].worst == 1.0
