"""Signal series: the shared calendar of each ticker pair with the RSI test inputs.

A rule ``rsi-p-I-dir-t-k-T`` holds ``T`` the day after the RSI(p) of ``I`` was
beyond ``t`` on each of the last ``k`` rows of the pair's shared calendar.
"Above t on each of the last k rows" equals "the minimum of the last k values
is above t" ("below" uses the maximum), so the windows are computed once per
series (I, T, p, k) and the thresholds and directions of all rules on that
series are applied afterwards. The grid has 108 rules per series, so this
windows about 1% of the rule-days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradescreen.session import compute_partitions

SERIES_KEY = ["indicator_ticker", "trading_ticker", "period", "days"]
PAIR_KEY = ["indicator_ticker", "trading_ticker"]


def pair_calendar(bars: DataFrame, pairs: DataFrame) -> DataFrame:
    """Dates both tickers of a pair have a bar, with the index i and the traded ticker's change.

    ``pct`` is ``c_i / c_(i-1) - 1`` on the pair's own calendar, null for i = 0.
    """
    ind = bars.select(F.col("symbol").alias("indicator_ticker"), "bar_date")
    trd = bars.select(F.col("symbol").alias("trading_ticker"), "bar_date", "close")
    joined = (pairs.select(*PAIR_KEY).distinct()
              .join(ind, "indicator_ticker")
              .join(trd, ["trading_ticker", "bar_date"]))
    w = Window.partitionBy(*PAIR_KEY).orderBy("bar_date")
    return joined.select(*PAIR_KEY, "bar_date", "close",
                         (F.row_number().over(w) - 1).alias("i"),
                         (F.col("close") / F.lag("close").over(w) - 1).alias("pct"))


def window_lengths(rules: DataFrame) -> list[int]:
    """Distinct look-back lengths (rule ``days``); a short list of parameters, not data."""
    return sorted(r.days for r in rules.select("days").distinct().collect())


def series_days(bars: DataFrame, rsi: DataFrame, rules: DataFrame, lengths: list[int] | None = None,
                latest: bool = False) -> DataFrame:
    """One row per (series, date) with today's and yesterday's window extremes.

    ``cur_max``/``cur_min``: max/min RSI over the last ``days`` rows including
    today, null unless all those rows exist and have an RSI. ``prev_max``/
    ``prev_min``: the same for the row before, which decides whether today is
    held. Frame bounds must be literals, so one expression is built per
    distinct ``days`` value. With ``latest`` only the last day of each series is
    returned, without ``prev_max`` and ``prev_min``; no earlier days than its
    window holds are joined.
    """
    if lengths is None:
        lengths = window_lengths(rules)
    keys = rules.select(*SERIES_KEY).distinct()
    cal = pair_calendar(bars, keys)
    if latest:
        newest = F.row_number().over(Window.partitionBy(*PAIR_KEY).orderBy(F.desc("bar_date")))
        cal = cal.withColumn("newest", newest).where(F.col("newest") <= max(lengths, default=1))
    ind_rsi = rsi.select(F.col("symbol").alias("indicator_ticker"), "bar_date", "period", "rsi")
    rows = (cal.join(keys, PAIR_KEY)
            .join(ind_rsi, ["indicator_ticker", "bar_date", "period"], "left")
            .repartition(compute_partitions(bars.sparkSession), *SERIES_KEY))
    w = Window.partitionBy(*SERIES_KEY).orderBy("bar_date")
    cur_max = F.lit(None).cast("double")
    cur_min = F.lit(None).cast("double")
    for k in sorted(lengths, reverse=True):
        if k == 1:
            mx = mn = F.col("rsi")
        else:
            frame = w.rowsBetween(1 - k, 0)
            full = F.count("rsi").over(frame) == k
            mx = F.when(full, F.max("rsi").over(frame))
            mn = F.when(full, F.min("rsi").over(frame))
        cur_max = F.when(F.col("days") == k, mx).otherwise(cur_max)
        cur_min = F.when(F.col("days") == k, mn).otherwise(cur_min)
    if latest:
        ends = rows.select(*SERIES_KEY, "bar_date", "newest", cur_max.alias("cur_max"), cur_min.alias("cur_min"))
        return ends.where("newest = 1").drop("newest")
    staged = rows.select(*SERIES_KEY, "bar_date", "i", "pct", cur_max.alias("cur_max"), cur_min.alias("cur_min"))
    return staged.select("*", F.lag("cur_max").over(w).alias("prev_max"),
                         F.lag("cur_min").over(w).alias("prev_min"))


def condition(direction, threshold, low, high):
    """The rule test on window extremes: '>' needs the minimum above, '<' the maximum below."""
    return F.coalesce(F.when(direction == "<", high < threshold).otherwise(low > threshold), F.lit(False))


def daily_returns(days: DataFrame, rules: DataFrame) -> DataFrame:
    """Each rule's daily condition flag and return factor on its pair calendar.

    ``trade_returns_day = condition_met(i-1) * (c_i / c_(i-1) - 1) + 1``: an idle
    day is exactly 1, the first day of the calendar is null. The fan-out to
    rules is a join on the series key followed by row-wise arithmetic, with no
    shuffle after it.
    """
    r = rules.select(*SERIES_KEY, "branch", "direction", "threshold")
    j = days.join(r, SERIES_KEY)
    d, t = F.col("direction"), F.col("threshold")
    met = condition(d, t, F.col("cur_min"), F.col("cur_max")).cast("int")
    held = condition(d, t, F.col("prev_min"), F.col("prev_max")).cast("int")
    factor = held * F.col("pct") + F.lit(1.0)
    return j.select("branch", F.col("bar_date").alias("date"), met.alias("condition_met"),
                    factor.alias("trade_returns_day"))


def grid_daily_returns_by_month(days: DataFrame, params: DataFrame) -> DataFrame:
    """Daily factors of a full grid, produced in (year, month) order for a partitioned write.

    In a full grid every series carries every (indicator, direction, threshold,
    days) combination, so the series days (one row per series and date) are
    dealt out in ranges of month and series, so that several tasks share a large
    month, and sorted. The parameter table (fixed size, a few hundred rows at
    most) is broadcast. The join keeps the sorted order, so the
    writer partitions by year and month without sorting the rule-days.
    """
    from tradescreen.functions.rules import encode_branch

    n = compute_partitions(days.sparkSession)
    staged = (days.withColumn("year", F.year("bar_date")).withColumn("month", F.month("bar_date"))
              .repartitionByRange(n, "year", "month", *SERIES_KEY).sortWithinPartitions("year", "month"))
    j = staged.join(F.broadcast(params), "days")
    d, t = F.col("direction"), F.col("threshold")
    met = condition(d, t, F.col("cur_min"), F.col("cur_max")).cast("int")
    held = condition(d, t, F.col("prev_min"), F.col("prev_max")).cast("int")
    branch = encode_branch(F.col("indicator"), F.col("period"), F.col("indicator_ticker"), d, t, F.col("days"),
                           F.col("trading_ticker"))
    return j.select(branch.alias("branch"), F.col("bar_date").alias("date"), met.alias("condition_met"),
                    (held * F.col("pct") + F.lit(1.0)).alias("trade_returns_day"), "year", "month")
