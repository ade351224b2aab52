"""Trade a walk-forward study: hold each anchor's chosen rules in equal parts until the next anchor."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescreen import storage
from tradescreen.operators.running import running_total
from tradescreen.operators.signals import SERIES_KEY, condition


def _holding_periods(spark, anchors: list[dt.date], last: dt.date) -> DataFrame:
    """``idx`` of the anchor that decides each calendar month. Anchors are consecutive month starts."""
    return spark.createDataFrame([(i, a) for i, a in enumerate(anchors) if a <= last], "idx long, month date").coalesce(1)


def held_rules(days: DataFrame, rules: DataFrame, chosen: DataFrame, anchors: list[dt.date], last: dt.date) -> DataFrame:
    """The chosen rules on every day of their calendars in their month: ``date``, ``trading_ticker``, ``held``, ``gain``.

    ``gain`` is the day's factor less 1, and 0 where it is null.
    """
    periods = _holding_periods(days.sparkSession, anchors, last)
    # as many rows as anchors times rules chosen per anchor: parameters of the study, not data
    picked = F.broadcast(chosen.join(F.broadcast(periods), "idx").join(rules, "branch").select("month", *SERIES_KEY, "direction", "threshold"))
    held = condition(F.col("direction"), F.col("threshold"), F.col("prev_min"), F.col("prev_max"))
    return (days.where(F.col("bar_date").between(F.lit(anchors[0]), F.lit(last))).withColumn("month", F.trunc("bar_date", "MM"))
            .join(picked, ["month", *SERIES_KEY])
            .select(F.col("bar_date").alias("date"), "trading_ticker", held.alias("held"),
                    F.when(held, F.coalesce("pct", F.lit(0.0))).otherwise(0.0).alias("gain")))


def portfolio(days: DataFrame, rules: DataFrame, chosen: DataFrame, anchors: list[dt.date], last: dt.date) -> tuple[DataFrame, DataFrame]:
    """Daily result of the portfolio, and its holdings.

    ``chosen`` has ``idx`` (place of the anchor in ``anchors``) and ``branch``.
    The result has a row per trading day of any rule from the first anchor to
    ``last``: ``date``, ``rules`` (chosen for the day), ``factor`` (their mean; a
    rule without a factor that day counts as 1, as does a day without rules),
    ``equity`` and ``drawdown`` from the highest equity so far. Holdings have
    ``date``, ``trading_ticker`` and ``share``: the part of the chosen rules that
    hold the ticker.
    """
    spark = days.sparkSession
    held = storage.stored(held_rules(days, rules, chosen, anchors, last), "held_rules")
    counts = chosen.groupBy("idx").agg(F.count("*").alias("rules")).join(_holding_periods(spark, anchors, last), "idx").select("month", "rules")
    series = rules.select(*SERIES_KEY).distinct()
    dates = (days.join(series, SERIES_KEY, "left_semi").where(F.col("bar_date").between(F.lit(anchors[0]), F.lit(last)))
             .select(F.col("bar_date").alias("date")).distinct().withColumn("month", F.trunc("date", "MM"))
             .join(F.broadcast(counts), "month", "left"))
    gains = held.groupBy("date").agg(F.sum("gain").alias("gain"))
    factor = F.coalesce(F.col("gain") / F.col("rules"), F.lit(0.0)) + 1.0
    daily = dates.join(gains, "date", "left").select(
        "date", F.year("date").alias("year"), F.coalesce("rules", F.lit(0)).cast("long").alias("rules"), factor.alias("factor"))
    equity = storage.stored(running_total(storage.stored(daily, "portfolio_days"), "year", "date", "factor", "product", "equity"), "equity")
    result = (running_total(equity, "year", "date", "equity", "max", "highest")
              .select("date", "rules", "factor", "equity", (F.col("equity") / F.col("highest") - 1).alias("drawdown")))
    holdings = (held.where("held").groupBy("date", "trading_ticker").agg(F.count("*").alias("holding")).withColumn("month", F.trunc("date", "MM"))
                .join(F.broadcast(counts), "month").select("date", "trading_ticker", (F.col("holding") / F.col("rules")).alias("share")))
    return result, holdings
