"""The last day of a series is found without the days before its window."""

import datetime as dt

from pyspark.sql import functions as F

from tradescreen.operators.rsi import rsi_values
from tradescreen.operators.signals import SERIES_KEY, series_days


def test_latest_day_equals_the_end_of_the_series(spark):
    # made-up closes for the test; BBB has fewer days than the longest window, and ends earlier
    day = dt.date(2024, 1, 1)
    bars = spark.createDataFrame([(s, day + dt.timedelta(days=i), float(10 + i * 7 % 5)) for s, n in (("AAA", 30), ("BBB", 4)) for i in range(n)],
                                 "symbol string, bar_date date, close double")
    rules = spark.createDataFrame([(i, t, 2, k) for i in ("AAA", "BBB") for t in ("AAA", "BBB") for k in (1, 3, 5)],
                                  "indicator_ticker string, trading_ticker string, period int, days int")
    rsi = rsi_values(bars, [2])
    whole = series_days(bars, rsi, rules).groupBy(*SERIES_KEY).agg(F.max(F.struct("bar_date", "cur_max", "cur_min")).alias("last"))
    latest = series_days(bars, rsi, rules, latest=True)
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, whole.select(*SERIES_KEY, "last.*").collect()))
    assert latest.count() == 12
