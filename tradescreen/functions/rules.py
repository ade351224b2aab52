"""Rule ids: ``indicator-period-indicator_ticker-direction-threshold-days-trading_ticker``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradescreen.functions.columns import strip_ws

# Thresholds of the generated grid: RSI levels 1-29 (oversold side) and 75-99
# (overbought side); a rule looks at one day; both directions are tried.
GRID_THRESHOLDS = list(range(1, 30)) + list(range(75, 100))
GRID_DAYS = [1]
DIRECTIONS = ["<", ">"]

RULE_COLUMNS = ["branch", "indicator", "period", "indicator_ticker", "direction",
                "threshold", "days", "trading_ticker"]


def encode_branch(indicator, period, indicator_ticker, direction, threshold, days, trading_ticker) -> Column:
    """Join the seven fields with '-'; integer columns print without a decimal part."""
    return F.concat_ws("-", F.lower(indicator), period.cast("string"), indicator_ticker, direction,
                       threshold.cast("string"), days.cast("string"), trading_ticker)


INT_TEXT = r"^[0-9]+$"
DECIMAL_TEXT = r"^[0-9]+(\.[0-9]+)?$"


def split_rule_text(text: Column) -> Column:
    """The trimmed rule text split on '-' (null for null input)."""
    return F.split(strip_ws(text), "-")
