"""Declared schemas of the raw input tables and a reader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BAR_FEED = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

PRICE_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

REFRESH_LOG = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("updated", T.TimestampNTZType()),
])

WATCHLISTS = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("symbol_text", T.StringType()),
])

RULE_IDS = T.StructType([
    T.StructField("rule_line_id", T.LongType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("rule_text", T.StringType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
])

INDICATOR_SPECS = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("indicator", T.StringType()),
    T.StructField("begin", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
])

SCHEMAS = {
    "bar_feed": BAR_FEED,
    "price_payloads": PRICE_PAYLOADS,
    "refresh_log": REFRESH_LOG,
    "watchlists": WATCHLISTS,
    "rule_ids": RULE_IDS,
    "indicator_specs": INDICATOR_SPECS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """The raw tables of one data folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
