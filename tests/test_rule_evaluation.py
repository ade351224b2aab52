"""Daily factors and monthly metrics of rules, against a brute-force pandas evaluation."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tradescreen.operators import returns as ret
from tradescreen.operators.rsi import rsi_matrix
from tradescreen.operators.signals import daily_returns
from tradescreen.plans.context import ScreenContext


def brute_force(bars: pd.DataFrame, rule) -> pd.DataFrame:
    ind = bars[bars.symbol == rule.indicator_ticker].sort_values("bar_date")
    rsi = pd.Series(rsi_matrix(ind.close.to_numpy(), np.array([rule.period]))[:, 0], index=ind.bar_date.values)
    trd = bars[bars.symbol == rule.trading_ticker].set_index("bar_date").close
    dates = sorted(set(ind.bar_date) & set(trd.index))
    out = []
    met_prev = 0
    for i, d in enumerate(dates):
        window = [rsi[x] for x in dates[max(0, i - rule.days + 1):i + 1]]
        ok = len(window) == rule.days and all(not math.isnan(v) for v in window)
        if rule.direction == ">":
            met = int(ok and all(v > rule.threshold for v in window))
        else:
            met = int(ok and all(v < rule.threshold for v in window))
        factor = None if i == 0 else met_prev * (trd[d] / trd[dates[i - 1]] - 1) + 1
        out.append((d, met, factor))
        met_prev = met
    return pd.DataFrame(out, columns=["date", "condition_met", "trade_returns_day"])


def monthly(daily: pd.DataFrame) -> dict:
    res = {}
    daily = daily.assign(month=pd.to_datetime(daily.date).dt.to_period("M"))
    for m, g in daily.groupby("month"):
        fs = list(g.trade_returns_day)
        n = len(fs)
        vals = [f for f in fs if f is not None and not (isinstance(f, float) and math.isnan(f))]
        gross = float(np.prod(vals)) if vals else 1.0
        e = np.cumprod(vals) if vals else np.array([])
        dd = float(-np.min(e / np.maximum.accumulate(e) - 1)) if vals else None
        cagr = (gross ** (252 / n) - 1) * 100
        moved = sum(1 for f in fs if f is None or (isinstance(f, float) and math.isnan(f)) or f != 1.0)
        calmar = None if dd is None else (math.inf if dd == 0 else cagr / dd)
        res[m.start_time.date()] = (cagr, moved / n, calmar, gross)
    return res


@pytest.fixture(scope="module")
def ctx(spark, data_root):
    return ScreenContext(spark, f"{data_root}/sf0.01", store_stages=False)


def test_rules_match_brute_force(spark, ctx):
    bars = ctx.bars.toPandas()
    rules = ctx.grid.where(F.col("threshold").isin(25, 80) & F.col("period").isin(2, 14)).orderBy("branch")
    rules = rules.where(F.col("indicator_ticker").isin("IDXQ", "ZCAAA") & F.col("trading_ticker").isin("FINDU", "IDXQ"))
    # two extra rules with a two- and three-day condition and a decimal threshold
    extra = spark.createDataFrame(
        [("rsi-3-ZCAAA-<-40.5-2-FINDU", "rsi", 3, "ZCAAA", "<", 40.5, 2, "FINDU"),
         ("rsi-5-IDXQ->-60-3-IDXQ", "rsi", 5, "IDXQ", ">", 60.0, 3, "IDXQ")],
        "branch string, indicator string, period int, indicator_ticker string, direction string, threshold double, "
        "days int, trading_ticker string")
    rules = rules.withColumn("threshold", F.col("threshold").cast("double")).unionByName(extra)
    series = ctx.series(rules)
    daily = daily_returns(series, rules).toPandas()
    stats = ret.monthly_metrics(ret.month_stats(series, rules)).toPandas()
    counts = ret.signal_counts(series, rules).toPandas().set_index("branch")
    breadth = ret.signal_breadth(series, rules).toPandas().set_index("date").rules
    assert breadth.to_dict() == daily.groupby("date").condition_met.sum().to_dict()
    checked = 0
    for rule in rules.collect():
        want = brute_force(bars, rule)
        met = list(want.condition_met)
        entries = sum(today > yesterday for yesterday, today in zip([0, *met], met))
        assert tuple(counts.loc[rule.branch, ["days", "signal_days", "entries"]]) == (len(met), sum(met), entries)
        got = daily[daily.branch == rule.branch].sort_values("date").reset_index(drop=True)
        assert len(got) == len(want)
        assert list(got.condition_met) == list(want.condition_met)
        for a, b in zip(got.trade_returns_day, want.trade_returns_day):
            if b is None or math.isnan(b):
                assert a is None or math.isnan(a)
            else:
                assert a == pytest.approx(b, rel=1e-12)
        months = monthly(want)
        mine = stats[stats.branch == rule.branch]
        assert len(mine) == len(months)
        for r in mine.itertuples():
            cagr, dim, calmar, gross = months[r.month]
            assert r.gross_return == pytest.approx(gross, rel=1e-10)
            assert r.cagr == pytest.approx(cagr, rel=1e-8, abs=1e-9)
            assert r.days_in_market == pytest.approx(dim)
            if calmar is None:
                assert r.calmar is None or math.isnan(r.calmar)
            else:
                assert r.calmar == pytest.approx(calmar, rel=1e-8, abs=1e-9)
        checked += 1
    assert checked >= 10
