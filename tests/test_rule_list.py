"""Submitted rules are evaluated from signals sent to the traded ticker, with the same result as from a series by day."""

import datetime as dt

import numpy as np

from tradescreen.operators import returns as ret
from tradescreen.operators import rule_list
from tradescreen.operators.rsi import rsi_values
from tradescreen.operators.signals import series_days


def test_summaries_equal_those_of_the_series(spark, monkeypatch):
    monkeypatch.setattr(rule_list, "RULES_PER_GROUP", 3)
    # made-up closes for the test; the two tickers miss different days, and CCC trades in other years
    rng = np.random.default_rng(7)
    first = {"AAA": dt.date(2023, 1, 2), "BBB": dt.date(2023, 1, 20), "CCC": dt.date(2019, 1, 2)}
    bars = spark.createDataFrame([(s, d + dt.timedelta(days=i), float(rng.uniform(5, 15))) for s, d in first.items()
                                  for i in range(120) if rng.random() < 0.8], "symbol string, bar_date date, close double")
    rules = spark.createDataFrame([(f"{p}-{i}-{way}-{t}-{k}-{o}", p, i, way, t, k, o) for p in (2, 5) for i in "AB" for way in "<>"
                                   for t in (40.0, 55.5) for k in (1, 3) for o in "ABC"],
                                  "branch string, period int, i string, direction string, threshold double, days int, o string")
    rules = rules.selectExpr("*", "repeat(i, 3) AS indicator_ticker", "repeat(o, 3) AS trading_ticker").drop("i", "o")
    columns = ["branch", "month", "n_all", "n_nn", "gross", "worst", "in_market"]
    expected = ret.month_stats(series_days(bars, rsi_values(bars, [2, 5]), rules), rules).select(columns)
    found = rule_list.month_stats(bars, rules).select(columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    assert found.select("branch").distinct().count() == 64  # of 96: those on CCC share no day
