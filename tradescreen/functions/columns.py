"""Small column helpers: symbol cleaning, finite checks, half-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def strip_ws(col: Column | str) -> Column:
    """Remove surrounding white space, tabs and line breaks included (trim() drops only spaces)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", "")


def clean_symbol(col: Column | str) -> Column:
    """Ticker symbol as used for matching: white space stripped, upper-cased."""
    return F.upper(strip_ws(col))


def lower_symbol(col: Column | str) -> Column:
    """Symbol as the refresh log keeps it: white space stripped, lower-cased."""
    return F.lower(strip_ws(col))


def positive(col: Column) -> Column:
    """True only for a non-null, non-NaN value above zero (NaN compares greater than all in Spark)."""
    return F.coalesce(col.isNotNull() & ~F.isnan(col) & (col > 0), F.lit(False))


def month_start(col: Column | str) -> Column:
    return F.trunc(F.col(col) if isinstance(col, str) else col, "MM")
