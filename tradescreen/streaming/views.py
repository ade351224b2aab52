"""Views kept current from the bar stream: RSI, rule alerts and monthly metrics.

Each micro-batch recomputes the view only for what its new bars can change:
the RSI of the touched symbols (the recursion restarts from a symbol's first
bar, because a late or revised bar changes every later value), and the rules
whose indicator or trading ticker was touched. Results go to per-batch
folders; the current view is the last version of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescreen import storage
from tradescreen.operators import returns as ret
from tradescreen.operators.rsi import rsi_values
from tradescreen.operators.signals import SERIES_KEY, condition
from tradescreen.plans.context import ScreenContext
from tradescreen.streaming.jobs import _batch_sink, _latest, run_bar_views


def _touched_rules(ctx: ScreenContext, touched: DataFrame) -> DataFrame:
    t = touched.select(F.col("symbol").alias("s"))
    by_ind = ctx.grid.join(t, F.col("indicator_ticker") == F.col("s"), "left_semi")
    by_trd = ctx.grid.join(t, F.col("trading_ticker") == F.col("s"), "left_semi")
    return by_ind.unionByName(by_trd).dropDuplicates(["branch"])


def _touched_series(spark: SparkSession, data_dir: str, bars: DataFrame, touched: DataFrame, latest: bool = False) -> tuple[DataFrame, DataFrame]:
    """Signal series (or only their last days) and rules that a batch changes. Bars of the listed tickers and the rules are stored once, as both are read many times."""
    ctx = ScreenContext(spark, data_dir, store_stages=False)
    ctx.__dict__["bars"] = storage.stored(bars.join(ctx.universe.select("symbol"), "symbol", "left_semi"), "listed_bars")
    rules = storage.stored(_touched_rules(ctx, touched), "touched_rules")
    return ctx.series(rules, ctx.spec_periods(), latest=latest), rules


def run_rsi(spark: SparkSession, data_dir: str, job_dir: str, periods: list[int]) -> None:
    def refresh(spark, bars, touched, batch_id):
        chosen = bars.join(touched, "symbol", "left_semi")
        _batch_sink(f"{job_dir}/rsi")(rsi_values(chosen, periods), batch_id)

    run_bar_views(spark, data_dir, job_dir, refresh)


def current_rsi(spark: SparkSession, job_dir: str) -> DataFrame:
    return _latest(spark, f"{job_dir}/rsi", ["symbol"],
                   "symbol string, bar_date date, period int, rsi double")


def run_alerts(spark: SparkSession, data_dir: str, job_dir: str) -> None:
    def refresh(spark, bars, touched, batch_id):
        last, rules = _touched_series(spark, data_dir, bars, touched, latest=True)
        met = condition(F.col("direction"), F.col("threshold"), F.col("cur_min"), F.col("cur_max"))
        out = last.join(rules, SERIES_KEY).select("branch", F.col("bar_date").alias("date"), met.alias("alert"))
        _batch_sink(f"{job_dir}/alerts")(out, batch_id)

    run_bar_views(spark, data_dir, job_dir, refresh)


def current_alerts(spark: SparkSession, job_dir: str) -> DataFrame:
    latest = _latest(spark, f"{job_dir}/alerts", ["branch"], "branch string, date date, alert boolean")
    return latest.where("alert").select("branch", "date")


def run_monthly(spark: SparkSession, data_dir: str, job_dir: str) -> None:
    def refresh(spark, bars, touched, batch_id):
        days, rules = _touched_series(spark, data_dir, bars, touched)
        _batch_sink(f"{job_dir}/monthly")(ret.monthly_metrics(ret.month_stats(days, rules)), batch_id)

    run_bar_views(spark, data_dir, job_dir, refresh)


def current_monthly(spark: SparkSession, job_dir: str) -> DataFrame:
    return _latest(spark, f"{job_dir}/monthly", ["branch"],
                   "branch string, month date, cagr double, days_in_market double, calmar double, "
                   "gross_return double")
