"""Jobs write what they promise, restarts skip what is done, and streams read tables of many files."""

import datetime as dt

from tradescreen import catalog, storage
from tradescreen.plans.context import ScreenContext
from tradescreen.plans.refresh_job import run_refresh
from tradescreen.streaming import jobs


def sorted_rows(df, columns):
    return sorted(map(str, df.select(*columns).collect()))


def test_late_payloads_are_ingested(spark, data_root, tmp_path):
    """Five files, the newest responses first."""
    payloads = ScreenContext(spark, f"{data_root}/sf0.001").tables.price_payloads.orderBy("requested_at").toPandas()
    table = tmp_path / "price_payloads.parquet"
    table.mkdir()
    size = -(-len(payloads) // 5)
    for part in reversed(range(5)):
        rows = payloads.iloc[part * size:(part + 1) * size]
        rows.to_parquet(table / f"part-{4 - part}.parquet", coerce_timestamps="us")
    jobs.run_payload_ingest(spark, str(tmp_path), str(tmp_path / "job"))
    expected = catalog.parse_price_payloads(spark, f"{data_root}/sf0.001")
    found = jobs.ingested_rows(spark, str(tmp_path / "job"))
    assert sorted_rows(found, expected.columns) == sorted_rows(expected, expected.columns)


def test_second_refresh_loads_nothing_again(spark, data_root, tmp_path):
    tables = ScreenContext(spark, f"{data_root}/sf0.001").tables
    as_of = dt.datetime(2025, 1, 2, 15)
    runs = [run_refresh(tables.watchlists, tables.refresh_log, tables.price_payloads, as_of, str(tmp_path)).count()
            for _ in range(2)]
    assert runs[0] > 0 and runs[1] == 0


def test_outputs_are_written_and_replaced(spark, tmp_path):
    context = ScreenContext(spark, str(tmp_path))
    first, second = (spark.createDataFrame([(symbol, value)], "symbol string, n int") for symbol, value in (("007", 1), ("B", 2)))
    assert context.publish(first, "out", partition=("symbol",)).collect() == [("007", 1)]
    assert context.publish(second, "out", partition=("symbol",)).collect() == [("B", 2)]
    folder = storage.job_dir(spark, "outputs")
    own = [name for name in storage.list_names(spark, folder) if storage.exists(spark, f"{folder}/{name}/out")]
    assert [tuple(row) for row in storage.read_published(spark, f"{folder}/{own[0]}/out").select("symbol", "n").collect()] == [("B", 2)]
