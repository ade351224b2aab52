"""Price files, closes on one basis and signal horizons against plain Python."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from tradescreen.operators import returns as ret
from tradescreen.operators.bars import rebase_bars
from tradescreen.operators.signals import daily_returns
from tradescreen.plans.context import ScreenContext
from tradescreen.sources import files


def test_read_price_files(spark, tmp_path):
    # made-up prices, two of them damaged on purpose
    header = files.PRICE_FILE_HEADER
    (tmp_path / "abcde.U.csv").write_text(f"{header}\n20200102 00:00,1.1,2,0.5,0.1,7\n20200103 00:00,,,,1e-3,\n")
    (tmp_path / "A%2FB-C.csv").write_text(f"{header}\r\n20200102 00:00,1,2,3,4,5\r\n20201302 00:00,1,2,3,4,5\r\n20200106 00:00,x,2,3,4,5\r\n")
    (tmp_path / "other.csv").write_text("date,close\n20200102 00:00,1\n")
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "last_updated.csv").write_text("symbol,updated\nabcde.u,2020-01-01\n")
    got = {tuple(r) for r in files.read_price_files(spark, str(tmp_path)).collect()}
    first, second = dt.date(2020, 1, 2), dt.date(2020, 1, 3)
    assert got == {("ABCDE.U", first, 1.1, 2.0, 0.5, 0.1, 7), ("ABCDE.U", second, None, None, None, 0.001, None),
                   ("A/B-C", first, 1.0, 2.0, 3.0, 4.0, 5)}
    left = {(r.file, r.line.split(" ")[0], r.reason) for r in files.unreadable_price_lines(spark, str(tmp_path)).collect()}
    assert {line[1:] for line in left if line[0].startswith("A")} == {("20201302", "date can't be parsed"), ("20200106", "fields can't be parsed")}
    assert {line[2] for line in left if line[0] == "other.csv"} == {"file has no price header"}
    bars, unreadable = files.take_over_price_files(spark, str(tmp_path))
    assert {tuple(r) for r in bars.collect()} == got
    assert {(r.file, r.line.split(" ")[0], r.reason) for r in unreadable.collect()} == left
    # only the names of the files are grouped, and no line is sorted or shuffled for a join
    plan = files.read_price_files(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "FileScan text" not in bars._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rebased_closes(spark, data_root, folder):
    c = ScreenContext(spark, f"{data_root}/{folder}", store_stages=False)
    feed = c.feed.withColumn("symbol", F.upper(F.trim("symbol"))).where("adj_close > 0 and not isnan(adj_close)").toPandas()
    deliveries, current = {}, {}
    for r in feed.itertuples():
        deliveries.setdefault((r.symbol, r.fetch_id), {})[r.bar_date] = r.adj_close
        current.setdefault(r.symbol, {}).setdefault(r.bar_date, []).append((r.fetched_at, r.fetch_id, r.adj_close))
    want = {}
    for symbol, days in current.items():
        factor, later = 1.0, None
        for day in sorted(days, reverse=True):
            _, fetch, close = max(days[day])
            if later is not None:
                old, new = deliveries[symbol, fetch], deliveries[symbol, later[1]]
                shared = [new[d] / old[d] for d in new.keys() & old.keys()] if fetch != later[1] else [1.0]
                want[symbol, later[0]][2] = bool(shared)
                factor *= statistics.median(shared) if shared else 1.0
            want[symbol, day] = [close, close * factor, True]
            later = day, fetch
    rows = rebase_bars(c.feed).collect()
    assert len(rows) == len(want)
    for r in rows:
        close, rebased, linked = want[r.symbol, r.bar_date]
        assert (r.delivered_close, r.linked) == (close, linked) and r.close == pytest.approx(rebased, rel=1e-9)


def test_signal_horizons(spark, data_root):
    c = ScreenContext(spark, f"{data_root}/sf0.001")
    ticker = c.grid.agg(F.min("trading_ticker")).first()[0]
    rules = c.grid.where((F.col("trading_ticker") == ticker) & F.col("period").isin(2, 9) & F.col("threshold").isin(1, 25, 80))
    closes = {r.bar_date: r.close for r in c.bars.where(F.col("symbol") == ticker).collect()}
    got = {(r.branch, r.horizon): r for r in ret.signal_horizons(c.grid_series, rules, c.bars).collect()}
    daily = daily_returns(c.grid_series, rules).toPandas().sort_values("date")
    assert len(got) == 20 * daily.branch.nunique()
    for branch, own in daily.groupby("branch"):
        price, met = [closes[d] for d in own.date], list(own.condition_met)
        for h in (1, 7, 20):
            row = got[branch, h]
            every = [b / a - 1 for a, b in zip(price, price[h:])]
            after = [x for x, m in zip(every, met) if m]
            assert row.signals == len(after) and row.any_day_return == pytest.approx(statistics.mean(every))
            if not after:
                assert row.mean_return is None and row.win_share is None
            else:
                assert row.mean_return == pytest.approx(statistics.mean(after), abs=1e-12)
                assert row.win_share == pytest.approx(sum(x > 0 for x in after) / len(after))
