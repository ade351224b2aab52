"""Landed vendor responses (JSON text) turned into typed price rows, or quarantined.

A good response is HTTP 200 with a JSON object whose ``historical`` is a
non-empty array of bar objects (newest first). ``from_json`` parses every body
on the executors; malformed or cut-off text parses to null and is reported
with a reason instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradescreen.functions.columns import clean_symbol

BAR_OBJECT = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adjClose", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])
BODY = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("historical", T.ArrayType(BAR_OBJECT)),
    T.StructField("Error Message", T.StringType()),
    T.StructField("unparsed", T.StringType()),
])
# The fields that tell whether a response is good.
OUTLINE = T.StructType([
    T.StructField("historical", T.ArrayType(T.StructType([T.StructField("date", T.StringType())]))),
    T.StructField("unparsed", T.StringType()),
])
STRICT = {"columnNameOfCorruptRecord": "unparsed", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
DATE_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _opened(payloads: DataFrame, schema: T.StructType = BODY) -> DataFrame:
    """The responses with their parsed body as ``j``."""
    return payloads.withColumn("j", F.from_json("body", schema, STRICT))


def _is_object():
    """Whether a parsed body is a JSON object."""
    # text is also given as unparsed if it is valid JSON but a field has another type
    valid = F.col("j.unparsed").isNull() | F.expr("try_parse_json(body) IS NOT NULL")
    return F.coalesce(F.col("body").rlike(r"^\s*\{") & valid, F.lit(False))


def _dated_bars():
    """The bars of a good response whose date is valid, with the adjusted close as ``close``; null for others."""
    def typed(b):
        day = F.when(b["date"].rlike(DATE_TEXT), b["date"]).try_cast("date")
        return F.struct(day.alias("date"), b["open"].alias("open"), b["high"].alias("high"), b["low"].alias("low"),
                        b["adjClose"].alias("close"), b["volume"].alias("volume"))

    return F.when((F.col("http_status") == 200) & _is_object(),
                  F.filter(F.transform("j.historical", typed), lambda b: b["date"].isNotNull()))


def _reason():
    """Why a response has no ``bars``: the first reason that applies, null if it has some."""
    return (F.when(F.size("bars") > 0, F.lit(None))
            .when(F.col("http_status") != 200, F.concat(F.lit("http status "), F.col("http_status").cast("string")))
            .when(F.col("body").isNull(), F.lit("empty body"))
            .when(~_is_object(), F.lit("malformed JSON"))
            .when(F.col("j.`Error Message`").isNotNull(), F.lit("vendor error message"))
            .when(F.col("j.historical").isNull(), F.lit("no historical array"))
            .when(F.size("j.historical") == 0, F.lit("empty historical array"))
            .otherwise(F.lit("no bar with a valid date")))


def read_payloads(payloads: DataFrame) -> DataFrame:
    """One row per response: its typed ``bars``, and the ``reason`` if it yields none.

    Bodies are parsed where they are read: only typed bars are shuffled to find
    responses that landed twice.
    """
    return (_opened(payloads).withColumn("bars", _dated_bars())
            .select("payload_id", clean_symbol("symbol").alias("symbol"), "requested_at", "http_status", "bars", _reason().alias("reason"))
            .dropDuplicates(["payload_id"]))


def price_rows(responses: DataFrame) -> DataFrame:
    """One typed row per (payload, bar date) of :func:`read_payloads`."""
    rows = responses.select("payload_id", "symbol", "requested_at", F.inline("bars"))
    return (rows.dropDuplicates(["payload_id", "symbol", "requested_at", "date"])
            .select("payload_id", "symbol", "date", "open", "high", "low", "close", "volume", "requested_at"))


def rejects(responses: DataFrame) -> DataFrame:
    """The responses of :func:`read_payloads` that yield no price rows, with the reason."""
    return responses.where("reason IS NOT NULL").select("payload_id", "symbol", "http_status", "reason")


def parse_price_payloads(payloads: DataFrame) -> DataFrame:
    """One typed row per (payload, bar date); the adjusted close replaces the raw close."""
    return price_rows(read_payloads(payloads.where("http_status = 200")))


def good_payloads(payloads: DataFrame) -> DataFrame:
    """Responses with status 200 and a JSON object with a non-empty history; those that landed twice come twice."""
    return (_opened(payloads.where("http_status = 200"), OUTLINE).where((F.size("j.historical") > 0) & _is_object())
            .select("payload_id", "symbol", "requested_at"))


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Every response that yields no price rows, with the first reason that applies."""
    return rejects(read_payloads(payloads))
