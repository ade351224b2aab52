"""Streams over tables that arrive in several files and runs, on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradescreen import storage
from tradescreen.operators.bars import merge_bar_feed
from tradescreen.operators.refresh import load_times, upsert_refresh_log
from tradescreen.operators.returns import month_stats, monthly_metrics
from tradescreen.operators.rsi import rsi_values
from tradescreen.operators.signals import daily_returns
from tradescreen.plans.context import ScreenContext
from tradescreen.sources.payloads import parse_price_payloads
from tradescreen.sources.tables import SCHEMAS, read_table
from tradescreen.streaming import jobs, views


def arrive(spark, folder, name, *files):
    """Add one file per list of rows to a table."""
    for rows in files:
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def delivery(fetch_id, symbol, first_day, landed):
    """Made-up closes of 30 days."""
    days = [dt.date(2024, 1, 1) + dt.timedelta(first_day + i) for i in range(30)]
    return [(fetch_id, symbol, day, 1.0, 2.0, 1.0, 1.5, 5.0 + (day.day * 7 + fetch_id) % 5, 10, dt.datetime(2024, 6, landed)) for day in days]


def text(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def run_twice(spark, tmp_path):
    """Runs a bar stream on three files, then on two more, one of them an old delivery that comes late."""
    def run(job, output):
        arrive(spark, tmp_path, "watchlists", [("indicator", 1, "AAA"), ("trade", 1, "BBB"), ("trade", 2, "AAA")])
        arrive(spark, tmp_path, "indicator_specs", [(1, "RSI", 2, 3)])
        arrive(spark, tmp_path, "bar_feed", delivery(1, "AAA", 0, 3), delivery(2, "BBB", 0, 3), delivery(3, "CCC", 0, 3))
        job(spark, str(tmp_path), f"{tmp_path}/job")
        assert len(storage.list_names(spark, f"{tmp_path}/job/{output}")) == 1  # a backlog is worked off in one go
        arrive(spark, tmp_path, "bar_feed", delivery(4, "BBB", 20, 5), delivery(5, "AAA", 10, 1))
        job(spark, str(tmp_path), f"{tmp_path}/job")
        assert len(storage.list_names(spark, f"{tmp_path}/job/{output}")) == 2
        return ScreenContext(spark, str(tmp_path), store_stages=False), f"{tmp_path}/job"

    return run


def test_bars(spark, run_twice):
    ctx, job = run_twice(jobs.run_bar_feed_upsert, "bar_changes")
    assert text(jobs.current_bars(spark, job)) == text(merge_bar_feed(ctx.feed))


def payload(number, symbol, day):
    """A made-up vendor response with one bar."""
    body = '{"historical": [{"date": "2024-01-%02d", "adjClose": 9.5}]}' % day
    return number, symbol, dt.datetime(2024, 1, day), 200, body


def test_refresh_log(spark, tmp_path):
    folder, job = str(tmp_path), f"{tmp_path}/job"
    arrive(spark, folder, "price_payloads", [payload(1, "AAA", 9)], [payload(2, "bbb", 5)])
    jobs.run_refresh_log(spark, folder, job)
    assert len(storage.list_names(spark, f"{job}/load_changes")) == 1
    arrive(spark, folder, "price_payloads", [payload(3, " aaa", 2)], [payload(4, "BBB", 7)])
    jobs.run_refresh_log(spark, folder, job)
    log = spark.createDataFrame([("ccc", None)], SCHEMAS["refresh_log"])
    expected = upsert_refresh_log(log, load_times(read_table(spark, folder, "price_payloads")))
    assert text(jobs.current_refresh_log(spark, job, log)) == text(expected)


def test_payload_ingest(spark, tmp_path):
    folder, job = str(tmp_path), f"{tmp_path}/job"
    arrive(spark, folder, "price_payloads", [payload(1, "AAA", 9)], [payload(2, "bbb", 5)])
    jobs.run_payload_ingest(spark, folder, job)
    assert len(storage.list_names(spark, f"{job}/rows")) == 1
    arrive(spark, folder, "price_payloads", [payload(1, "AAA", 9)], [payload(3, "AAA", 7)])
    jobs.run_payload_ingest(spark, folder, job)
    assert text(jobs.ingested_rows(spark, job)) == text(parse_price_payloads(read_table(spark, folder, "price_payloads")))


def test_payloads_of_one_file_are_parsed_by_many_tasks(spark, tmp_path, monkeypatch):
    folder, job, parts = str(tmp_path), f"{tmp_path}/job", []
    read = jobs.read_payloads

    def watched(payloads):
        parts.extend(row[0] for row in payloads.select(F.spark_partition_id()).distinct().collect())
        return read(payloads)

    monkeypatch.setattr(jobs, "read_payloads", watched)
    arrive(spark, folder, "price_payloads", [payload(i, "AAA", 1 + i % 28) for i in range(100)] + [(100, "BBB", dt.datetime(2024, 1, 1), 200, "{}")])
    jobs.run_payload_ingest(spark, folder, job)
    assert len(parts) > 8
    assert jobs.ingested_rows(spark, job).count() == 100
    assert [row.payload_id for row in spark.read.parquet(f"{job}/quarantine").collect()] == [100]


def test_rsi(spark, run_twice):
    ctx, job = run_twice(lambda s, folder, job: views.run_rsi(s, folder, job, [2, 3]), "rsi")
    assert text(views.current_rsi(spark, job)) == text(rsi_values(ctx.bars, [2, 3]))


def test_monthly_metrics(spark, run_twice):
    ctx, job = run_twice(views.run_monthly, "monthly")
    expected = monthly_metrics(month_stats(ctx.grid_series, ctx.grid))
    assert text(views.current_monthly(spark, job)) == text(expected)


def test_alerts(spark, run_twice):
    ctx, job = run_twice(views.run_alerts, "alerts")
    days = daily_returns(ctx.grid_series, ctx.grid).toPandas()
    last = days.sort_values("date").groupby("branch").tail(1)
    expected = {(row.branch, row.date) for row in last.itertuples() if row.condition_met}
    assert expected and {tuple(row) for row in views.current_alerts(spark, job).collect()} == expected
