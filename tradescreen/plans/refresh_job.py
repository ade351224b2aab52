"""The refresh job: load stale symbols from landed responses, store their bars, update the log.

A rerun after a stop loads only the symbols that are still stale: the log
written by the previous run is the one it checks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from tradescreen import storage
from tradescreen.operators import refresh
from tradescreen.sources import files
from tradescreen.sources.payloads import rejected_payloads


def run_refresh(watchlists: DataFrame, refresh_log: DataFrame, payloads: DataFrame, as_of: dt.datetime,
                job_dir: str) -> DataFrame:
    """Refresh, writing bars per symbol, the quarantine and a new version of the log.

    The log in ``job_dir/refresh_log`` (when present) takes precedence over the
    given one, so a rerun continues from the last completed refresh.
    """
    spark = watchlists.sparkSession
    log_path = f"{job_dir}/refresh_log"
    current = storage.read_published(spark, log_path)
    log = current if current is not None else refresh_log
    bars = refresh.refresh_bars(watchlists, log, payloads, as_of)
    stale = refresh.stale_symbols(watchlists, log, as_of)
    storage.publish_table(rejected_payloads(payloads), f"{job_dir}/quarantine")
    files.write_per_key(bars.drop("requested_at"), f"{job_dir}/bars", "symbol", "date", fmt="csv")
    stored = files.read_price_folder(spark, f"{job_dir}/bars").join(stale.selectExpr("upper(symbol) AS symbol"), "symbol", "left_semi")
    loaded = refresh.loaded_symbols(bars, as_of)
    storage.publish_table(refresh.upsert_refresh_log(log, loaded), log_path)
    return stored.select("symbol", "date", "open", "high", "low", "close", "volume", "payload_id")
