"""The nightly run and the refresh: what a run without news, new responses, a stop and empty inputs leave behind."""

import datetime as dt
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tradescreen import catalog, storage
from tradescreen.operators import walkforward as wf
from tradescreen.operators.signals import daily_returns
from tradescreen.plans.context import ScreenContext
from tradescreen.plans.nightly import committed_state, run_nightly
from tradescreen.plans.refresh_job import run_refresh
from tradescreen.sources import files

AS_OF = dt.datetime(2025, 1, 2, 15)


def same_rows(a, b):
    columns = sorted(a.columns)
    return sorted(map(str, a.select(columns).collect())) == sorted(map(str, b.select(columns).collect()))


@pytest.fixture()
def folder(data_root, tmp_path):
    """A copy of the tables whose responses can be changed."""
    return shutil.copytree(f"{data_root}/sf0.001", tmp_path / "tables", copy_function=shutil.copyfile)


def test_nightly_run(spark, folder, tmp_path, monkeypatch):
    anchors = [wf.geometric_anchor(d) for d in wf.month_starts("2024-08", "2024-12")]

    def run(as_of, root):
        return run_nightly(ScreenContext(spark, str(folder)), as_of, str(tmp_path / root), [2, 14], anchors, 10.0, 20)

    table = folder / "price_payloads.parquet"
    every = pd.read_parquet(table)
    every.sort_values("requested_at").head(len(every) // 2).to_parquet(table, coerce_timestamps="us")
    first = run(AS_OF, "state")
    state = committed_state(spark, str(tmp_path / "state"))
    assert first.count() == len(anchors)
    assert same_rows(run(AS_OF, "state"), first) and committed_state(spark, str(tmp_path / "state")) == state

    every.to_parquet(table, coerce_timestamps="us")
    later = AS_OF + dt.timedelta(days=1, hours=2)
    with monkeypatch.context() as stop:  # the last write fails
        stop.setattr(storage, "write_text", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run(later, "state")
    assert committed_state(spark, str(tmp_path / "state")) == state
    assert same_rows(spark.read.parquet(state["walk_forward_summary"]), first)

    updated, anew = run(later, "state"), run(later, "other")
    assert same_rows(updated, anew)
    mine, other = (committed_state(spark, str(tmp_path / root)) for root in ("state", "other"))
    for name in ("bars", "rules", "indicator_panels", "daily_returns", "walk_forward_detail"):
        assert same_rows(spark.read.parquet(mine[name]), spark.read.parquet(other[name])), name
    assert not same_rows(spark.read.parquet(mine["bars"]), spark.read.parquet(state["bars"]))


def test_refresh_without_any_response(spark, data_root, tmp_path):
    tables = ScreenContext(spark, f"{data_root}/sf0.001").tables
    loaded = run_refresh(tables.watchlists, tables.refresh_log, tables.price_payloads.limit(0), AS_OF, str(tmp_path))
    assert loaded.collect() == []
    log = storage.read_published(spark, str(tmp_path / "refresh_log"))
    known = tables.refresh_log.select(F.lower(F.trim("symbol"))).distinct().count()
    assert log.count() == known


def test_stored_daily_returns_expand_to_the_same_rows(spark, data_root):
    c = ScreenContext(spark, f"{data_root}/sf0.001")
    catalog.evaluate_daily_returns(spark, f"{data_root}/sf0.001")
    path = c.output_path("daily_returns")
    rules = c.grid.where("threshold in (20, 80) and period = 5")
    stored = files.read_daily_returns(spark, path)
    assert same_rows(daily_returns(stored, rules), daily_returns(c.grid_series, rules))
    others = {f for f in stored.inputFiles() if "year=2021/month=3/" not in f}
    files.write_signal_days(c.grid_series.where("year(bar_date) = 2021 and month(bar_date) = 3"), path)
    after = files.read_daily_returns(spark, path)
    assert {f for f in after.inputFiles() if "year=2021/month=3/" not in f} == others
    assert after.count() == c.grid_series.count()


def test_screen_reuses_its_stages(spark, data_root):
    first = catalog.end_to_end_screen(spark, f"{data_root}/sf0.001")
    again = catalog.end_to_end_screen(spark, f"{data_root}/sf0.001")
    assert sorted(first.inputFiles()) == sorted(again.inputFiles())
