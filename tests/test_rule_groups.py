"""Equivalent rules, significance, running totals and the walk-forward study against plain evaluations day by day."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradescreen.operators import returns as ret
from tradescreen.operators import walkforward as wf
from tradescreen.operators.portfolio import portfolio
from tradescreen.operators.running import running_total
from tradescreen.operators.signals import daily_returns
from tradescreen.plans.context import ScreenContext


@pytest.fixture(scope="module")
def study(spark, data_root):
    """Series and rules of a few pairs, and the daily rows of every rule."""
    c = ScreenContext(spark, f"{data_root}/sf0.001")
    tickers = [r.trading_ticker for r in c.grid.select("trading_ticker").distinct().orderBy("trading_ticker").limit(3).collect()]
    rules = c.grid.where(F.col("trading_ticker").isin(tickers) & F.col("period").isin(2, 5)
                         & F.col("threshold").isin(1, 2, 3, 20, 28, 75, 80, 98, 99))
    daily = daily_returns(c.grid_series, rules).toPandas().sort_values(["branch", "date"])
    return c.grid_series, rules, {branch: own for branch, own in daily.groupby("branch")}


def test_equivalent_rules_have_equal_signals(study):
    series, rules, daily = study
    groups = {}
    for branch, own in sorted(daily.items()):
        groups.setdefault((branch.rsplit("-", 1)[1], tuple(own.date), tuple(own.condition_met)), []).append(branch)
    want = {(branch, own[0], len(own)) for own in groups.values() for branch in own}
    assert {tuple(row) for row in ret.equivalent_rules(series, rules).collect()} == want
    assert len(groups) < len(want)


def test_significance_equals_a_double_loop(study):
    series, rules, daily = study
    got = {row.branch: row for row in ret.rule_significance(series, rules).collect()}
    assert got.keys() == daily.keys()
    p = np.array(sorted(row.p_value for row in got.values()))
    for branch in random.Random(1).sample(sorted(daily), 25):
        own, row = daily[branch], got[branch]
        factors = own.trade_returns_day.to_numpy(dtype=float)[1:]
        held = own.condition_met.to_numpy()[:-1]
        change = study_changes(study, branch)
        m = len(held)
        sums = [sum(change[(i + k) % m] for i in np.flatnonzero(held)) for k in range(m)]
        want = sum(s >= sums[0] - 1e-9 for s in sums) / m if m else 1.0
        assert row.p_value == pytest.approx(want, abs=1e-12), branch
        assert row.gross_return == pytest.approx(np.prod(factors[~np.isnan(factors)]))
        assert row.hold_return == pytest.approx(math.exp(sum(change)))
        assert row.q_value == pytest.approx(min(v * len(p) / (p <= v).sum() for v in p[p >= row.p_value]))


def study_changes(study, branch):
    """Log returns of the traded ticker on the rule's calendar."""
    _, period, indicator, *_, traded = branch.split("-")
    key = (F.col("indicator_ticker") == indicator) & (F.col("trading_ticker") == traded) & (F.col("period") == int(period))
    return [math.log1p(r.pct) for r in study[0].where(key).orderBy("bar_date").collect()[1:]]


@pytest.mark.parametrize("kind, plain", [("sum", np.cumsum), ("product", np.cumprod), ("max", np.maximum.accumulate), ("min", np.minimum.accumulate)])
def test_running_totals_over_ranges(spark, kind, plain):
    values = [random.Random(6).uniform(0.5, 1.5) for _ in range(60)]
    df = spark.createDataFrame([(i // 7, i, v) for i, v in enumerate(values)], "part int, i int, v double").repartition(4)
    forth = running_total(df, "part", "i", "v", kind, "t").orderBy("i").toPandas().t
    back = running_total(df, "part", F.desc("i"), "v", kind, "t", backwards=True).orderBy(F.desc("i")).toPandas().t
    assert np.allclose(forth, plain(values)) and np.allclose(back, plain(values[::-1]))


def plain_window(own, start, end):
    """Cagr and romad of one rule over a date window, straight from its daily factors; None without rows."""
    own = own[(own.date >= start) & (own.date <= end)]
    if own.empty:
        return None
    f = own.trade_returns_day.to_numpy(dtype=float)
    f = f[~np.isnan(f)]
    cagr = (np.prod(f) ** (252 / len(own)) - 1) * 100
    if not len(f):
        return cagr, None
    equity = np.cumprod(f)
    fall = -(equity / np.maximum.accumulate(equity) - 1).min() * 100
    romad = cagr / fall * math.sqrt(252 / ((end - start).days + 1)) if fall else math.copysign(math.inf, cagr) if cagr else None
    return cagr, romad


def test_walk_forward_and_portfolio_equal_a_plain_study(study):
    series, rules, daily = study
    anchors = [wf.geometric_anchor(d) for d in wf.month_starts("2014-12", "2016-03")]
    chosen, detail = {}, {}
    for a in anchors:
        back = {b: plain_window(own, a.back_start, a.back_end) for b, own in daily.items()}
        good = [(b, x) for b, x in back.items() if x and x[0] >= 10]
        good.sort(key=lambda item: (item[1][1] is None, -round(item[1][1] or 0, 9), item[0]))
        chosen[a.anchor] = [b for b, _ in good[:15]]
        for b, x in good[:15]:
            if ahead := plain_window(daily[b], a.forward_start, a.forward_end):
                detail[a.anchor.strftime("%Y-%m"), b] = (*x, *ahead)
    picked = wf.choose_rules(series, rules, anchors, "geometric", 10.0, 15)
    found = wf.forward_results(series, rules, picked, anchors, "geometric")
    got = {(r.period, r.branch): (r.cagr_back, r.romad_back, r.cagr_forward, r.romad_forward) for r in found.collect()}
    assert len(detail) > 20 and got.keys() == detail.keys()
    for key, values in got.items():
        assert [v is None for v in values] == [v is None for v in detail[key]]
        assert [v or 0 for v in values] == pytest.approx([v or 0 for v in detail[key]], rel=1e-8, abs=1e-8), key
    summary = {r.period: (r.avg_back_cagr, r.avg_forward_cagr) for r in wf.walk_forward_summary(found, anchors).collect()}
    for a in anchors:
        own = [v for (period, _), v in detail.items() if period == a.anchor.strftime("%Y-%m")]
        want = (np.mean([v[0] for v in own]), np.mean([v[2] for v in own])) if own else (None, None)
        assert summary[a.anchor.strftime("%Y-%m")] == (want if want[0] is None else pytest.approx(want))

    last = dt.date(2016, 2, 10)
    result, holdings = portfolio(series, rules, picked, [a.anchor for a in anchors], last)
    factor = {(b, d): f for b, own in daily.items() for d, f in zip(own.date, own.trade_returns_day)}
    dates = sorted({d for _, d in factor if anchors[0].anchor <= d <= last})
    rows, equity, highest = result.orderBy("date").collect(), 1.0, 0.0
    assert [r.date for r in rows] == dates
    for row in rows:
        own = chosen[row.date.replace(day=1)]
        values = [factor.get((b, row.date), 1.0) for b in own]
        mean = np.mean([1.0 if math.isnan(v) else v for v in values]) if own else 1.0
        equity *= mean
        highest = max(highest, equity)
        assert (row.rules, row.factor, row.equity, row.drawdown) == pytest.approx((len(own), mean, equity, equity / highest - 1))
    assert all(0 < r.share <= 1 for r in holdings.collect())
