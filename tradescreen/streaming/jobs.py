"""Streaming jobs over arriving deliveries and responses.

Each job reads a raw table as a file stream and checkpoints under a job folder
on shared storage, so a restart after a stop neither loses nor repeats a
micro-batch. A micro-batch takes all files that have arrived and is reduced on
its own, so its cost follows what arrived, not what is stored. Results go to a
folder named by the batch id and are overwritten on replay, which makes them
idempotent. The ``current_*`` readers merge these folders into the current table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradescreen import storage
from tradescreen.operators.bars import latest_bars, merge_bar_feed, with_validity
from tradescreen.operators.refresh import load_times, upsert_refresh_log
from tradescreen.session import compute_partitions
from tradescreen.sources.payloads import price_rows, read_payloads, rejects
from tradescreen.sources.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table read as a stream of arriving files: a folder of part files, or one file."""
    reader = spark.readStream.schema(SCHEMAS[name])
    path = table_path(data_dir, name)
    if storage.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _batch_sink(path: str):
    """A foreachBatch writer that replaces the folder of the batch id (idempotent on replay)."""
    def write(df: DataFrame, batch_id: int) -> None:
        out = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _run(stream: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None]) -> None:
    """Hand what has arrived since the last run to ``write``, and return when it is done."""
    (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
     .trigger(availableNow=True).start().awaitTermination())


def _changes(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All per-batch outputs of a folder; no rows before the first batch."""
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema + ", batch_id long")
    return spark.read.schema(schema + ", batch_id long").parquet(path)


def _latest(spark: SparkSession, path: str, key: list[str], schema: str) -> DataFrame:
    """The rows of each key's last batch. A batch gives all rows of the keys it holds."""
    changes = _changes(spark, path, schema)
    if len(storage.list_names(spark, path)) > 1:
        newest = F.max("batch_id").over(Window.partitionBy(*key))
        changes = changes.withColumn("newest", newest).where("batch_id = newest").drop("newest")
    return changes.drop("batch_id")


# ---- current bars ------------------------------------------------------------------------------

BARS_SCHEMA = ("symbol string, bar_date date, open double, high double, low double, close double, volume bigint, "
               "fetch_id bigint, fetched_at timestamp_ntz")


def run_bar_feed_upsert(spark: SparkSession, data_dir: str, job_dir: str) -> None:
    """Store the winning delivery of every day that a batch brings; invalid rows go to ``quarantine``."""

    def write(feed: DataFrame, batch_id: int) -> None:
        _batch_sink(f"{job_dir}/bar_changes")(merge_bar_feed(feed), batch_id)
        _batch_sink(f"{job_dir}/quarantine")(with_validity(feed).where(~F.col("valid")).drop("valid"), batch_id)

    _run(stream_table(spark, data_dir, "bar_feed"), f"{job_dir}/_checkpoints/bars", write)


def current_bars(spark: SparkSession, job_dir: str) -> DataFrame:
    """The latest delivery among the winners of all batches, however late it arrived."""
    winners = _changes(spark, f"{job_dir}/bar_changes", BARS_SCHEMA)
    if len(storage.list_names(spark, f"{job_dir}/bar_changes")) == 1:
        return winners.drop("batch_id")
    return latest_bars(winners.withColumnRenamed("close", "adj_close"), "symbol", "bar_date")


# ---- payloads and refresh log ------------------------------------------------------------------

PRICE_ROWS_SCHEMA = ("payload_id bigint, symbol string, date date, open double, high double, low double, "
                     "close double, volume bigint, requested_at timestamp_ntz")


def run_payload_ingest(spark: SparkSession, data_dir: str, job_dir: str) -> None:
    """Parse arriving responses, however late; readers keep one row per response and date.

    A large file may hold all its rows in one block, which a single task reads.
    So responses are dealt out first, and each is parsed once for both outputs.
    """

    def write(payloads: DataFrame, batch_id: int) -> None:
        responses = read_payloads(payloads.repartition(compute_partitions(spark), "payload_id")).persist()
        try:
            _batch_sink(f"{job_dir}/rows")(price_rows(responses), batch_id)
            _batch_sink(f"{job_dir}/quarantine")(rejects(responses), batch_id)
        finally:
            responses.unpersist()

    _run(stream_table(spark, data_dir, "price_payloads"), f"{job_dir}/_checkpoints/payloads", write)


def ingested_rows(spark: SparkSession, job_dir: str) -> DataFrame:
    return _latest(spark, f"{job_dir}/rows", ["payload_id"], PRICE_ROWS_SCHEMA)


LOADS_SCHEMA = "symbol string, loaded timestamp_ntz"


def run_refresh_log(spark: SparkSession, data_dir: str, job_dir: str) -> None:
    """Store the latest good-response time of every symbol that a batch brings."""

    def write(payloads: DataFrame, batch_id: int) -> None:
        _batch_sink(f"{job_dir}/load_changes")(load_times(payloads), batch_id)

    _run(stream_table(spark, data_dir, "price_payloads"), f"{job_dir}/_checkpoints/log", write)


def current_refresh_log(spark: SparkSession, job_dir: str, refresh_log: DataFrame) -> DataFrame:
    loads = _changes(spark, f"{job_dir}/load_changes", LOADS_SCHEMA).groupBy("symbol").agg(F.max("loaded").alias("loaded"))
    return upsert_refresh_log(refresh_log, loads)


# ---- derived views refreshed per micro-batch ---------------------------------------------------

def run_bar_views(spark: SparkSession, data_dir: str, job_dir: str, refresh) -> None:
    """Upsert bars and, per micro-batch, refresh a derived view for the symbols the batch touched.

    ``refresh(spark, bars, touched, batch_id)`` receives the current bars (all
    batches so far) and the touched symbols, and writes its own output.
    """

    def write(feed: DataFrame, batch_id: int) -> None:
        _batch_sink(f"{job_dir}/bar_changes")(merge_bar_feed(feed), batch_id)
        touched = _changes(spark, f"{job_dir}/bar_changes", BARS_SCHEMA).where(F.col("batch_id") == batch_id).select("symbol").distinct()
        refresh(spark, current_bars(spark, job_dir), touched, batch_id)

    _run(stream_table(spark, data_dir, "bar_feed"), f"{job_dir}/_checkpoints/bars", write)
