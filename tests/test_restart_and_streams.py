"""Restarted runs and streaming jobs end with exactly the rows of their batch counterparts."""

import tempfile

import pytest

from tradescreen import catalog
from tradescreen.plans.resumable import Stopped


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def same_rows(a, b):
    a = a.select(*b.columns)
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_grid_evaluation_resumes_after_a_stop(spark, small):
    root = tempfile.mkdtemp()
    with pytest.raises(Stopped):
        catalog.resume_grid_evaluation(spark, small, job_dir=root, stop_after=2)
    # made-up rows standing for a batch cut off mid-write (no commit marker)
    spark.createDataFrame([("x", None, 0.0, 0.0, None, 1.0)],
                          "branch string, month date, cagr double, days_in_market double, calmar double, "
                          "gross_return double").write.parquet(f"{root}/batch=4")
    final = catalog.resume_grid_evaluation(spark, small, job_dir=root)
    assert same_rows(final, catalog.evaluate_grid(spark, small))


def test_bar_stream_equals_batch_merge(spark, small):
    assert same_rows(catalog.stream_bar_feed_upsert(spark, small), catalog.merge_bar_feed(spark, small))


def test_rsi_stream_equals_batch(spark, small):
    assert same_rows(catalog.stream_rsi_update(spark, small), catalog.rsi_values_all(spark, small))


def test_refresh_log_stream_equals_batch(spark, small):
    assert same_rows(catalog.stream_refresh_log(spark, small), catalog.upsert_refresh_log(spark, small))
