"""The nightly run: from landed responses to a new walk-forward study, committed as one.

A run writes all its tables to a folder of its own. At the end, one small file
names the tables now in force. Until then readers, and a run after a stop, find
the old state whole.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescreen import storage
from tradescreen.operators import refresh
from tradescreen.operators import walkforward as wf
from tradescreen.operators.rsi import panel_by_bar
from tradescreen.plans.context import ScreenContext
from tradescreen.functions.rules import GRID_DAYS
from tradescreen.sources import files
from tradescreen.sources.payloads import rejected_payloads
from tradescreen.sources.tables import table_path

# Part of the feed's mark: tables of another layout are computed anew, not taken over. Panels have one row per bar.
LAYOUT = "panel-by-bar-"


def committed_state(spark: SparkSession, root: str) -> dict[str, str]:
    """Paths of the tables in force, by name, and the ``feed`` they were made from; empty before the first run."""
    text = storage.read_text(spark, f"{root}/_STATE")
    return json.loads(text) if text else {}


def _written(df: DataFrame, path: str, *partition: str) -> DataFrame:
    df.write.partitionBy(*partition).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _merged(old: DataFrame | None, new: DataFrame, touched: DataFrame, keys: list[str]) -> DataFrame:
    """``new`` rows, and the ``old`` ones none of whose ``keys`` is a touched symbol."""
    if old is None:
        return new
    for key in keys:
        old = old.join(F.broadcast(touched.select(F.col("symbol").alias(key))), key, "left_anti")
    return old.select(new.columns).unionByName(new)


def run_nightly(ctx: ScreenContext, as_of: dt.datetime, root: str, panel_periods: list[int], anchors: list[wf.Anchor],
                min_cagr: float, top_n: int) -> DataFrame:
    """Load stale symbols, update all tables that follow from the prices, and return the study's summary.

    Indicators and signal series are computed anew only for symbols with new bars
    and for pairs that hold one; the rest is taken over from the last run. If the
    feed itself has changed, everything is computed anew.
    """
    spark, tables = ctx.spark, ctx.tables
    state = committed_state(spark, root)
    feed = LAYOUT + storage.fingerprint(spark, [table_path(ctx.data_dir, name) for name in ("bar_feed", "watchlists", "indicator_specs")])
    log = spark.read.parquet(state["refresh_log"]) if state else tables.refresh_log
    run = f"{root}/run-{uuid.uuid4().hex[:12]}"
    new = _written(refresh.refresh_bars(tables.watchlists, log, tables.price_payloads, as_of), f"{run}/new_bars")
    if state.get("feed") == feed and new.isEmpty():
        return spark.read.parquet(state["walk_forward_summary"])

    old = {name: spark.read.parquet(state[name]) for name in ("indicator_panels", "daily_returns")} if state.get("feed") == feed else {}
    touched = new.select("symbol").distinct()
    loaded = new
    if state:  # bars of a response are replaced when the symbol is loaded again
        earlier = spark.read.parquet(state["loaded_bars"]).join(new.select("symbol", "date"), ["symbol", "date"], "left_anti")
        loaded = earlier.select(new.columns).unionByName(new)
    loaded = _written(loaded, f"{run}/loaded_bars")
    _written(rejected_payloads(tables.price_payloads), f"{run}/quarantine")
    _written(refresh.upsert_refresh_log(log, refresh.loaded_symbols(new, as_of)), f"{run}/refresh_log")
    bars = refresh.current_bars(ctx.bars, loaded).repartition("symbol").sortWithinPartitions("symbol", "bar_date")
    bars = _written(bars, f"{run}/bars", "symbol")

    night = ScreenContext(spark, ctx.data_dir, store_stages=False)
    night.__dict__["bars"] = bars
    grid = _written(night.grid, f"{run}/rules")
    night.__dict__["grid"] = grid
    grid.select("branch").write.text(f"{run}/rule_list")

    listed = night.universe.where("in_indicator").select("symbol")
    panels = panel_by_bar(bars, listed.join(touched, "symbol", "left_semi") if old else listed, panel_periods)
    panels = _merged(old.get("indicator_panels"), panels, touched, ["symbol"])
    _written(panels.repartition("symbol").sortWithinPartitions("symbol", "bar_date"), f"{run}/indicator_panels", "symbol")

    rules = grid
    if old:
        of_touched = [grid.join(touched.select(F.col("symbol").alias(key)), key, "left_semi") for key in ("indicator_ticker", "trading_ticker")]
        rules = of_touched[0].unionByName(of_touched[1]).distinct()
    series = _merged(old.get("daily_returns"), night.series(rules, night.spec_periods(), GRID_DAYS), touched, ["indicator_ticker", "trading_ticker"])
    files.write_signal_days(series, f"{run}/daily_returns")
    series = files.read_daily_returns(spark, f"{run}/daily_returns")

    detail = _written(wf.walk_forward_detail(series, grid, anchors, "geometric", min_cagr, top_n), f"{run}/walk_forward_detail")
    summary = _written(wf.walk_forward_summary(detail, anchors), f"{run}/walk_forward_summary")
    names = ("refresh_log", "loaded_bars", "bars", "quarantine", "rules", "rule_list", "indicator_panels", "daily_returns",
             "walk_forward_detail", "walk_forward_summary")
    storage.write_text(spark, f"{root}/_STATE", json.dumps({"feed": feed} | {name: f"{run}/{name}" for name in names}))
    return summary
