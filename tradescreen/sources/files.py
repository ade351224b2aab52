"""Stored layouts: per-key files, partitioned daily returns and monthly metrics, wide panels.

Every writer replaces only what it writes: with dynamic partition overwrite a
symbol's folder (or a year/month of returns) is replaced whole and the others
are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradescreen import storage


def _dynamic(df: DataFrame):
    return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def write_per_key(df: DataFrame, path: str, key: str, order: str, fmt: str = "csv") -> None:
    """One folder per key value, rows in ``order`` (oldest first), each key replaced whole.

    Rows are clustered by key (one writer task per key's rows) and sorted within
    the task, so a key's rows land in date order in its files.
    """
    out = df.repartition(key).sortWithinPartitions(key, order)
    writer = _dynamic(out).partitionBy(key).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)


def read_price_folder(spark: SparkSession, path: str) -> DataFrame:
    """Price rows of a folder with one ``symbol=<S>`` folder of CSV files per symbol; no rows if it holds none."""
    return spark.read.option("header", True).schema(
        "date date, open double, high double, low double, close double, volume bigint, payload_id bigint, symbol string").csv(path)


PRICE_FILE_HEADER = "date,open,high,low,close,volume"
REFRESH_LOG_FILE = "last_updated.csv"


def _unescaped(name):
    """Percent escapes resolved; null if one is malformed. A plus sign stays."""
    return F.try_url_decode(F.regexp_replace(name, r"\+", "%2B"))


def _price_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a price-file folder: ``file``, its ``symbol``, ``line``, the parsed fields and the reason if it can't be read."""
    text = (spark.read.option("pathGlobFilter", "*.csv").text(path)
            .select(F.col("_metadata.file_name").alias("uri"), F.trim(F.regexp_replace("value", "\r$", "")).alias("line")).where("line != ''"))
    is_header = F.col("line") == PRICE_FILE_HEADER
    name = F.regexp_replace("file", r"\.csv$", "")
    names = (text.groupBy("uri").agg(F.bool_or(is_header).alias("is_price_file"))
             .select("uri", "is_price_file", _unescaped("uri").alias("file")).where(F.col("file") != REFRESH_LOG_FILE)
             .withColumn("symbol", F.upper(F.coalesce(_unescaped(name), name))))
    fields = F.from_csv("line", "day string, open double, high double, low double, close double, volume bigint, unparsed string",
                        {"columnNameOfCorruptRecord": "unparsed"})
    day = F.regexp_extract("fields.day", r"^((?!0000)\d{8}) 00:00$", 1)
    day = F.concat_ws("-", F.substring(day, 1, 4), F.substring(day, 5, 2), F.substring(day, 7, 2))
    # names are few beside lines, so no line is shuffled to learn about its file
    return (text.where(~is_header).join(F.broadcast(names), "uri").withColumn("fields", fields)
            .withColumn("date", day.try_cast("date"))
            .withColumn("reason", F.when(~F.col("is_price_file"), "file has no price header")
                        .when(F.col("fields.unparsed").isNotNull(), "fields can't be parsed")
                        .when(F.col("date").isNull(), "date can't be parsed")))


def _readable(lines: DataFrame) -> DataFrame:
    return lines.where("reason is null").select("symbol", "date", *[f"fields.{c}" for c in ("open", "high", "low", "close", "volume")])


def _unreadable(lines: DataFrame) -> DataFrame:
    return lines.where("reason is not null").select("file", "line", "reason")


def read_price_files(spark: SparkSession, path: str) -> DataFrame:
    """Bars of a folder with one ``<symbol>.csv`` per ticker, dates written as ``YYYYMMDD 00:00``.

    The symbol is the file name, percent escapes resolved, in upper case. Lines
    that can't be parsed are left out; :func:`unreadable_price_lines` lists them.
    The folder's refresh log is not read as prices.
    """
    return _readable(_price_lines(spark, path))


def unreadable_price_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a price-file folder that :func:`read_price_files` leaves out: ``file``, ``line`` and ``reason``."""
    return _unreadable(_price_lines(spark, path))


def take_over_price_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """What :func:`read_price_files` and :func:`unreadable_price_lines` return, from lines that are parsed and stored once."""
    lines = _price_lines(spark, path).select("file", "symbol", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"), "reason", "date", "fields")
    lines = storage.stored(lines, "price_lines")
    return _readable(lines), _unreadable(lines)


def write_signal_days(series: DataFrame, path: str) -> None:
    """The signal series by year and month; only the months present in ``series`` are replaced.

    This is how daily factors are stored: the factor of any rule on a day follows
    from the day's change and extremes, so one row serves all rules of a series,
    and :func:`tradescreen.operators.signals.daily_returns` expands it on reading.
    """
    staged = series.withColumn("year", F.year("bar_date")).withColumn("month", F.month("bar_date"))
    _dynamic(staged.sortWithinPartitions("year", "month")).partitionBy("year", "month").parquet(path)


def write_daily_returns(df: DataFrame, path: str) -> None:
    """Daily factors partitioned by year and month (month not zero-padded).

    Only the year/month partitions present in ``df`` are replaced. Rows are
    ordered by year and month inside each task, so every task keeps one open
    file at a time; input already in that order is not sorted again.
    """
    if "year" not in df.columns:
        df = df.withColumn("year", F.year("date"))
    if "month" not in df.columns:
        df = df.withColumn("month", F.month("date"))
    staged = df.sortWithinPartitions("year", "month")
    _dynamic(staged).partitionBy("year", "month").parquet(path)


def read_daily_returns(spark: SparkSession, path: str) -> DataFrame:
    """Stored daily factors with ``year`` and ``month`` discovered from the folders."""
    return spark.read.parquet(path)


def write_monthly(df: DataFrame, path: str) -> None:
    """Monthly metrics partitioned by year."""
    staged = df.withColumn("year", F.year("month")).sortWithinPartitions("year", "branch", "month")
    _dynamic(staged).partitionBy("year").parquet(path)


def read_monthly(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("year")


def write_report_csv(df: DataFrame, path: str) -> None:
    """A small report as one CSV file with a header (the report is bounded by its top-N)."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


# ---- wide indicator panels ---------------------------------------------------------------------

def panel_wide(panel: DataFrame, periods: list[int]) -> DataFrame:
    """One row per (symbol, bar_date): close, pct_change and an rsi_<p> column per period.

    ``panel`` has one row per bar, with the RSI values in the order of ``periods``.
    """
    return panel.select("symbol", "bar_date", "close", "pct_change", *[F.get("rsi", F.lit(i)).alias(f"rsi_{p}") for i, p in enumerate(periods)])


def export_indicator_panel_wide(panel: DataFrame, periods: list[int], path: str) -> None:
    """Write one CSV folder per symbol (header, dates as yyyy-MM-dd), oldest first, each replaced whole."""
    write_per_key(panel_wide(panel, periods), path, "symbol", "bar_date", fmt="csv")


def wide_schema(periods: list[int]) -> T.StructType:
    fields = [T.StructField("bar_date", T.StringType()), T.StructField("close", T.DoubleType()),
              T.StructField("pct_change", T.DoubleType())]
    fields += [T.StructField(f"rsi_{p}", T.DoubleType()) for p in periods]
    return T.StructType(fields)


def read_indicator_panel_wide(spark: SparkSession, path: str, periods: list[int]) -> DataFrame:
    """Read the per-symbol CSVs with declared types and turn rsi_<p> columns into (period, rsi) rows.

    The symbol comes from the file path (``symbol=<S>`` folder); rows with a
    null rsi are dropped.
    """
    raw = (spark.read.schema(wide_schema(periods)).option("header", True).csv(path + "/symbol=*")
           .withColumn("symbol", F.regexp_extract(F.col("_metadata.file_path"), r"symbol=([^/]+)/", 1)))
    raw = raw.withColumn("symbol", F.expr("url_decode(symbol)"))
    long = raw.select("symbol", F.to_date("bar_date", "yyyy-MM-dd").alias("bar_date"),
                      F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.col(f"rsi_{p}").alias("rsi"))
                                          for p in periods])).alias("r"))
    return long.select("symbol", "bar_date", "r.period", "r.rsi").where(F.col("rsi").isNotNull())
