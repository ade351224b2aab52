"""Rule returns rolled up by month or by date window, and the risk metric profiles.

Rule-days are never shuffled: the signal series are co-grouped with their
rules (one Spark group per series, split into buckets when a series carries
very many rules) and the NumPy kernel returns one summary row per rule and
month or window. Everything downstream is plain column arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradescreen import storage
from tradescreen.functions.columns import INF
from tradescreen.operators import kernel
from tradescreen.operators.running import running_total
from tradescreen.operators.signals import SERIES_KEY
from tradescreen.session import compute_partitions

# A series with more rules than this is split over several groups.
MAX_RULES_PER_GROUP = 4096
GROUP_KEY = SERIES_KEY + ["bucket"]
METRIC_COLUMNS = ["branch", "month", "cagr", "days_in_market", "calmar", "gross_return"]


def _buckets(days: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Salt series that carry many rules: rules spread over buckets, series days copied to each."""
    counts = (rules.groupBy(*SERIES_KEY).agg(F.count("*").alias("n_rules"))
              .withColumn("n_buckets", F.ceil(F.col("n_rules") / MAX_RULES_PER_GROUP).cast("int")))
    r = (rules.join(counts, SERIES_KEY)
         .withColumn("bucket", F.pmod(F.xxhash64("branch"), F.col("n_buckets")).cast("int")))
    d = (days.join(counts.select(*SERIES_KEY, "n_buckets"), SERIES_KEY)
         .withColumn("bucket", F.explode(F.sequence(F.lit(0), F.col("n_buckets") - 1))))
    return d, r


def _cogroup(days: DataFrame, rules: DataFrame, fn, schema: str,
             fields: tuple[str, ...] = ("pct", "prev_min", "prev_max")) -> DataFrame:
    d, r = _buckets(days, rules)
    # toDF gives both sides fresh column identities: they descend from the same rule table
    left = d.select(*GROUP_KEY, F.unix_date("bar_date").alias("day"), *fields)
    left = left.toDF(*left.columns)
    right = r.select(*GROUP_KEY, "branch", "direction", F.col("threshold").cast("double").alias("threshold"))
    right = right.toDF(*right.columns)
    n = compute_partitions(days.sparkSession)
    left = left.repartition(n, *GROUP_KEY)
    right = right.repartition(n, *GROUP_KEY)
    return left.groupBy(*GROUP_KEY).cogroup(right.groupBy(*GROUP_KEY)).applyInPandas(fn, schema)


def _stats_fn(windows=None, columns: list[str] | None = None):
    """A two-argument cogroup function (PySpark passes the key as well to three-argument ones).

    ``columns`` keeps only the summary fields a caller needs, which cuts the
    Arrow traffic back to the JVM.
    """
    with_trough = columns is None or "trough_day" in columns

    def run(days, rules):
        out = kernel.segment_stats(days, rules, windows, with_trough)
        return out if columns is None else out[columns]

    return run


# Fields monthly metrics need from the kernel.
MONTH_FIELDS = ["branch", "win", "n_all", "n_nn", "gross", "worst", "in_market"]


def _schema(columns: list[str]) -> str:
    types = dict(part.split(" ") for part in kernel.STATS_SCHEMA.split(", "))
    return ", ".join(f"{c} {types[c]}" for c in columns)


def _dates(stats: DataFrame) -> DataFrame:
    return (stats.withColumn("first_date", F.date_from_unix_date("first_day"))
            .withColumn("last_date", F.date_from_unix_date("last_day"))
            .withColumn("trough_date", F.date_from_unix_date("trough_day"))
            .drop("first_day", "last_day", "trough_day"))


def month_stats(days: DataFrame, rules: DataFrame, full: bool = False) -> DataFrame:
    """Per (rule, calendar month with calendar rows): counts and drawdown summary.

    By default only the fields monthly metrics use are returned; ``full`` adds
    peak, low, first/last date and trough date.
    """
    month = F.add_months(F.lit("1970-01-01").cast("date"), F.col("win").cast("int"))
    if full:
        stats = _dates(_cogroup(days, rules, _stats_fn(), kernel.STATS_SCHEMA))
    else:
        stats = _cogroup(days, rules, _stats_fn(None, MONTH_FIELDS), _schema(MONTH_FIELDS))
    return stats.withColumn("month", month).drop("win")


def window_stats(days: DataFrame, rules: DataFrame, windows: list[tuple[int, object, object]],
                 columns: list[str] | None = None) -> DataFrame:
    """Per (rule, window): counts and drawdown summary over inclusive date windows.

    ``windows`` is a list of (win_id, first_date, last_date); its length is a
    parameter of the study (e.g. two windows per anchor month), not data.
    """
    import datetime as _dt

    epoch = _dt.date(1970, 1, 1)
    spec = [(int(w), (a - epoch).days, (b - epoch).days) for w, a, b in windows]
    lo = min(w[1] for w in windows)
    hi = max(w[2] for w in windows)
    inside = days.where(F.col("bar_date").between(F.lit(lo), F.lit(hi)))
    if columns is None:
        return _dates(_cogroup(inside, rules, _stats_fn(spec), kernel.STATS_SCHEMA))
    stats = _cogroup(inside, rules, _stats_fn(spec, columns), _schema(columns))
    for day_col, date_col in (("first_day", "first_date"), ("last_day", "last_date"), ("trough_day", "trough_date")):
        if day_col in columns:
            stats = stats.withColumn(date_col, F.date_from_unix_date(day_col)).drop(day_col)
    return stats


EXTREMES = ("cur_min", "cur_max", "prev_min", "prev_max")


def signal_counts(days: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: calendar rows, days with the condition met, and entries (first days of a run of signals)."""
    return _cogroup(days, rules, kernel.signal_counts, "branch string, days long, signal_days long, entries long", EXTREMES)


def signal_breadth(days: DataFrame, rules: DataFrame) -> DataFrame:
    """Per date: how many rules have their condition met."""
    counts = _cogroup(days, rules, kernel.signal_breadth, "day int, rules long", EXTREMES)
    return counts.groupBy(F.date_from_unix_date("day").alias("date")).agg(F.sum("rules").alias("rules"))


def equivalent_rules(days: DataFrame, rules: DataFrame) -> DataFrame:
    """Rules that signal on exactly the same days for the same traded ticker, each with the first of its group.

    Rules are equal if their fingerprints are: sums of 128 bits over the days
    that signal and of 64 bits over the calendar. No rule is expanded over days.
    """
    prints = _cogroup(days, rules, kernel.signal_fingerprints, "branch string, signals long, check long, calendar long", ("cur_min", "cur_max", "prev_min", "prev_max"))
    key = ["trading_ticker", "calendar", "signals", "check"]
    known = storage.stored(prints.join(rules.select("branch", "trading_ticker"), "branch"), "signal_fingerprints")
    groups = known.groupBy(*key).agg(F.min("branch").alias("representative"), F.count("*").alias("group_size"))
    return known.join(groups, key).select("branch", "representative", "group_size")


P_VALUE_RANGES = 1000


def rule_significance(days: DataFrame, rules: DataFrame) -> DataFrame:
    """How likely each rule's return is luck: its signals against the same signals at every other timing.

    ``p_value`` is the share of all shifts of a rule's signals that did at least
    as well. ``q_value`` corrects it for the number of rules (Benjamini and
    Hochberg): the share of false finds to expect among rules at least as good.
    """
    tested = storage.stored(_cogroup(days, rules, kernel.timing_significance, "branch string, gross_return double, hold_return double, p_value double",
                                     ("pct", "cur_min", "cur_max", "prev_min", "prev_max")), "tested_rules")
    # many rules share a p-value, so the correction runs over distinct values
    values = tested.groupBy("p_value").agg(F.count("*").alias("rules")).withColumn(
        "part", F.floor(F.col("p_value") * P_VALUE_RANGES).cast("int"))
    ranked = storage.stored(running_total(values, "part", "p_value", "rules", "sum", "as_low"), "ranked_p_values")
    expected = ranked.withColumn("expected", F.col("p_value") * F.lit(tested.count()) / F.col("as_low"))
    corrected = running_total(expected, "part", F.desc("p_value"), "expected", "min", "q_value", backwards=True)
    return tested.join(corrected.select("p_value", "q_value"), "p_value").select("branch", "gross_return", "hold_return", "p_value", "q_value")


def signal_horizons(days: DataFrame, rules: DataFrame, bars: DataFrame, horizons: int = 20) -> DataFrame:
    """How long each rule's signal stays useful: the traded ticker's mean return 1 to ``horizons`` shared trading days later.

    ``any_day_return`` is the mean over all days, signal or not, to compare with.
    """
    close = bars.select(F.col("symbol").alias("trading_ticker"), "bar_date", "close")
    priced = days.drop("close").join(close, ["trading_ticker", "bar_date"])

    def run(own_days, own_rules):
        return kernel.signal_horizons(own_days, own_rules, horizons)

    return _cogroup(priced, rules, run, "branch string, horizon int, signals long, mean_return double, win_share double, any_day_return double",
                    (*EXTREMES, "close"))


def equity_curve(days: DataFrame, rules: DataFrame) -> DataFrame:
    """Running equity, peak and drawdown of every rule on every day of its calendar."""
    curve = _cogroup(days, rules, kernel.equity_curve, kernel.CURVE_SCHEMA)
    return curve.select("branch", F.date_from_unix_date("day").alias("date"), "equity", "peak", "drawdown")


# ---- metric profiles over a summary row -------------------------------------------------------

def _drawdown(stats_worst: Column, n_nn: Column) -> Column:
    return F.when(n_nn > 0, F.lit(1.0) - stats_worst)


def monthly_metrics(stats: DataFrame) -> DataFrame:
    """cagr (252-day year, percent), days in market, calmar and gross return per rule and month."""
    n, g = F.col("n_all"), F.col("gross")
    cagr = (F.pow(g, F.lit(252.0) / n) - 1) * 100
    dd = _drawdown(F.col("worst"), F.col("n_nn"))
    calmar = F.when(dd.isNull(), F.lit(None).cast("double")).when(dd == 0, F.lit(INF)).otherwise(cagr / dd)
    return stats.select("branch", "month", cagr.alias("cagr"), (F.col("in_market") / n).alias("days_in_market"),
                        calmar.alias("calmar"), g.alias("gross_return"))


def _signed_inf(x: Column) -> Column:
    return F.when(x > 0, F.lit(INF)).when(x < 0, F.lit(-INF))


def geometric_profile(stats: DataFrame, window_days: Column) -> DataFrame:
    """Return, geometric cagr, drawdown and RoMaD in percent over a window (default walk-forward profile)."""
    n, g = F.col("n_all"), F.col("gross")
    cagr = (F.pow(g, F.lit(252.0) / n) - 1) * 100
    mdd = _drawdown(F.col("worst"), F.col("n_nn")) * 100
    romad = (F.when(mdd.isNull(), F.lit(None).cast("double"))
             .when(mdd == 0, _signed_inf(cagr))
             .otherwise(cagr / mdd * F.sqrt(F.lit(252.0) / window_days)))
    return stats.select("*", n.alias("days"), ((g - 1) * 100).alias("cum_return"), cagr.alias("cagr"),
                        mdd.alias("max_drawdown"), (F.col("in_market") / n * 100).alias("percent_days_in_market"),
                        romad.alias("romad"))


def linear_profile(stats: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Return, linear cagr, lowest equity (percent of start) and RoMaD over a window.

    With ``skip_nulls`` False a null factor counts as 1 (it then opens the
    window at equity 1); with True null factors are left out of n and E.
    """
    g = F.col("gross")
    if skip_nulls:
        n = F.col("n_nn")
        low = F.col("low")
    else:
        n = F.col("n_all")
        low = F.when(F.col("n_all") > F.col("n_nn"), F.least(F.col("low"), F.lit(1.0))).otherwise(F.col("low"))
    cagr = F.when(n > 0, (g - 1) / n * 252 * 100)
    romad = F.when(low.isNotNull() & (low != 0), (g - 1) * 100 / low)
    return stats.select("*", n.alias("days"), ((g - 1) * 100).alias("cum_return"), cagr.alias("cagr"),
                        (low * 100).alias("max_drawdown"), romad.alias("romad"))


def calendar_profile(stats: DataFrame) -> DataFrame:
    """Return, calendar-time cagr, drawdown and RoMaD over a window, all as fractions."""
    g = F.col("gross")
    s = F.datediff("last_date", "first_date")
    cagr = F.when(s > 0, F.pow(g, F.lit(365.25) / s) - 1)
    dd = _drawdown(F.col("worst"), F.col("n_nn"))
    romad = (F.when(dd.isNull(), F.lit(None).cast("double"))
             .when(dd == 0, _signed_inf(g - 1))
             .otherwise((g - 1) / dd))
    return stats.select("*", (g - 1).alias("cum_return"), cagr.alias("cagr"), (-dd).alias("max_drawdown"),
                        romad.alias("romad"))
