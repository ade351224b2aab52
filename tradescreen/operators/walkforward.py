"""Walk-forward studies: at each anchor month pick the best rules of a look-back
window and report how they did in the following window.

Anchors and windows are rows, never a driver loop: all anchors are evaluated in
one plan. Each window's rule summaries come from the series kernel, which folds
the pieces between window boundaries, so overlapping windows never copy rule-days.
Per anchor the top N rules are picked with a ranking window partitioned by
anchor (a partial top-k runs before the shuffle), and forward metrics are
computed only for rules some anchor picked.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradescreen import storage
from tradescreen.operators import returns as ret
from tradescreen.operators.signals import SERIES_KEY


def add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 + n, 12)
    return dt.date(y, m + 1, 1)


def month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def month_end(d: dt.date) -> dt.date:
    return d.replace(day=calendar.monthrange(d.year, d.month)[1])


def month_starts(first: str, last: str) -> list[dt.date]:
    """First days of the months from 'YYYY-MM' to 'YYYY-MM' inclusive."""
    a = dt.date(int(first[:4]), int(first[5:7]), 1)
    b = dt.date(int(last[:4]), int(last[5:7]), 1)
    out = []
    while a <= b:
        out.append(a)
        a = add_months(a, 1)
    return out


@dataclass(frozen=True)
class Anchor:
    anchor: dt.date
    back_start: dt.date
    back_end: dt.date
    forward_start: dt.date
    forward_end: dt.date


def geometric_anchor(d: dt.date, back_days: int = 90, forward_days: int = 30, to_month_end: bool = False) -> Anchor:
    """Back: first of the month of d - back_days to d - 1; forward: d to d + forward_days
    (or to the end of that month)."""
    fwd_end = d + dt.timedelta(days=forward_days)
    return Anchor(d, month_start(d - dt.timedelta(days=back_days)), d - dt.timedelta(days=1), d,
                  month_end(fwd_end) if to_month_end else fwd_end)


def whole_month_anchor(d: dt.date, days: int = 1080) -> Anchor:
    """Back: first of the month of d - days to d - 1; forward: d to the end of the month of d + days."""
    return Anchor(d, month_start(d - dt.timedelta(days=days)), d - dt.timedelta(days=1), d,
                  month_end(d + dt.timedelta(days=days)))


def exact_anchor(d: dt.date, days: int = 3650) -> Anchor:
    """Back: d - days to d - 1; forward: d to d + days."""
    return Anchor(d, d - dt.timedelta(days=days), d - dt.timedelta(days=1), d, d + dt.timedelta(days=days))


def anchors_table(spark, anchors: list[Anchor]) -> DataFrame:
    rows = [(i, a.anchor, a.back_start, a.back_end, a.forward_start, a.forward_end) for i, a in enumerate(anchors)]
    return spark.createDataFrame(rows, "idx int, anchor date, back_start date, back_end date, "
                                       "forward_start date, forward_end date").coalesce(1)


def _side_windows(anchors: list[Anchor], side: str) -> list[tuple[int, dt.date, dt.date]]:
    if side == "back":
        return [(i, a.back_start, a.back_end) for i, a in enumerate(anchors)]
    return [(i, a.forward_start, a.forward_end) for i, a in enumerate(anchors)]


PROFILES = {"geometric", "linear", "linear_skip_nulls", "calendar"}
# Summary fields each profile reads from the kernel.
PROFILE_FIELDS = {
    "geometric": ["branch", "win", "n_all", "n_nn", "gross", "worst", "in_market"],
    "linear": ["branch", "win", "n_all", "n_nn", "gross", "low"],
    "linear_skip_nulls": ["branch", "win", "n_all", "n_nn", "gross", "low"],
    "calendar": ["branch", "win", "n_nn", "gross", "worst", "first_day", "last_day"],
}


def window_metrics(days: DataFrame, rules: DataFrame, anchors: list[Anchor], side: str, profile: str) -> DataFrame:
    """Metrics of every rule over each anchor's back or forward window: (idx, branch, metrics)."""
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; expected one of {sorted(PROFILES)}")
    stats = (ret.window_stats(days, rules, _side_windows(anchors, side), PROFILE_FIELDS[profile])
             .withColumnRenamed("win", "idx"))
    return window_profile(stats, anchors, side, profile)


def window_profile(stats: DataFrame, anchors: list[Anchor], side: str, profile: str) -> DataFrame:
    """The metrics of a profile from the summaries of rules over the anchors' windows."""
    spark = stats.sparkSession
    lengths = spark.createDataFrame(
        [(i, (b - a).days + 1) for i, a, b in _side_windows(anchors, side)], "idx long, w_days int").coalesce(1)
    stats = stats.join(F.broadcast(lengths), "idx")
    if profile == "geometric":
        return ret.geometric_profile(stats, F.col("w_days"))
    if profile == "linear":
        return ret.linear_profile(stats, skip_nulls=False)
    if profile == "linear_skip_nulls":
        return ret.linear_profile(stats, skip_nulls=True)
    return ret.calendar_profile(stats)


def choose_rules(days: DataFrame, rules: DataFrame, anchors: list[Anchor], profile: str, min_cagr: float, top_n: int) -> DataFrame:
    """The rules each anchor picks on its back window (see :func:`best_rules`)."""
    return best_rules(window_metrics(days, rules, anchors, "back", profile), min_cagr, top_n)


def best_rules(back: DataFrame, min_cagr: float, top_n: int) -> DataFrame:
    """Each anchor's best rules by their back metrics: ``idx``, ``branch``, ``cagr_back``, ``romad_back``.

    Rules with back rows and back cagr >= min_cagr are ranked per anchor by back
    romad, +inf first and null last, ties by branch; the top N are chosen.
    """
    rank = Window.partitionBy("idx").orderBy(F.desc_nulls_last("romad"), "branch")
    chosen = (back.where(F.col("cagr") >= min_cagr)
              .withColumn("rn", F.row_number().over(rank)).where(F.col("rn") <= top_n)
              .select("idx", "branch", F.col("cagr").alias("cagr_back"), F.col("romad").alias("romad_back")))
    return storage.stored(chosen, "chosen_rules")  # read more than once; the back windows are costly


def with_forward_metrics(days: DataFrame, rules: DataFrame, chosen: DataFrame, anchors: list[Anchor], profile: str) -> DataFrame:
    """The chosen (``idx``, ``branch``) rows that have forward rows, with their forward cagr and romad."""
    fwd_rules = rules.join(chosen.select("branch").distinct(), "branch", "left_semi")
    fwd = (window_metrics(days, fwd_rules, anchors, "forward", profile)
           .select("idx", "branch", F.col("cagr").alias("cagr_forward"), F.col("romad").alias("romad_forward")))
    return chosen.join(fwd, ["idx", "branch"])


def forward_results(days: DataFrame, rules: DataFrame, chosen: DataFrame, anchors: list[Anchor], profile: str) -> DataFrame:
    """The chosen rules that have forward rows, with ``period`` and their forward cagr and romad."""
    table = anchors_table(days.sparkSession, anchors)
    return (with_forward_metrics(days, rules, chosen, anchors, profile)
            .join(F.broadcast(table.select("idx", "anchor")), "idx")
            .select("idx", F.date_format("anchor", "yyyy-MM").alias("period"), "branch", "cagr_back", "romad_back",
                    "cagr_forward", "romad_forward"))


def walk_forward_detail(days: DataFrame, rules: DataFrame, anchors: list[Anchor], profile: str, min_cagr: float,
                        top_n: int, candidates: DataFrame | None = None) -> DataFrame:
    """Per (anchor, chosen rule): back and forward cagr and romad.

    ``candidates`` (default: every rule) go through :func:`choose_rules`; those
    chosen are inner-joined to the rules that have forward rows.
    """
    pool = rules if candidates is None else rules.join(candidates.select("branch"), "branch", "left_semi")
    chosen = choose_rules(days, pool, anchors, profile, min_cagr, top_n)
    return forward_results(days, pool, chosen, anchors, profile)


def walk_forward_summary(detail: DataFrame, anchors: list[Anchor], keep: DataFrame | None = None) -> DataFrame:
    """One row per anchor: mean back and forward cagr over its chosen rules (null when none).

    ``keep`` optionally restricts the anchors (rows with an ``idx`` column).
    """
    spark = detail.sparkSession
    table = anchors_table(spark, anchors)
    if keep is not None:
        table = table.join(keep.select("idx").distinct(), "idx", "left_semi")
    avg = detail.groupBy("idx").agg(F.avg("cagr_back").alias("avg_back_cagr"),
                                    F.avg("cagr_forward").alias("avg_forward_cagr"))
    return (table.join(avg, "idx", "left")
            .select(F.date_format("anchor", "yyyy-MM").alias("period"), "avg_back_cagr", "avg_forward_cagr"))


def anchors_with_back_rows(days: DataFrame, anchors: list[Anchor]) -> DataFrame:
    """Anchor indexes whose back window holds at least one rule-day."""
    spark = days.sparkSession
    table = anchors_table(spark, anchors)
    return (_dates_in_windows(days.select("bar_date").distinct(), table, "back_start", "back_end")
            .select("idx").distinct())


def _dates_in_windows(dates: DataFrame, table: DataFrame, start: str, end: str) -> DataFrame:
    """Range join of dates to windows, as an equi-join on month followed by the exact date test."""
    months = table.select("idx", start, end,
                          F.explode(F.sequence(F.trunc(start, "MM"), F.trunc(end, "MM"),
                                               F.expr("interval 1 month"))).alias("m"))
    return (dates.withColumn("m", F.trunc("bar_date", "MM"))
            .join(F.broadcast(months), "m")
            .where(F.col("bar_date").between(F.col(start), F.col(end))))


def rows_per_date(days: DataFrame, rules: DataFrame) -> DataFrame:
    """Rule-days per calendar date over all rules, without expanding rules over days."""
    per_series = rules.groupBy(*SERIES_KEY).agg(F.count("*").alias("n_rules"))
    return (days.select(*SERIES_KEY, "bar_date").join(per_series, SERIES_KEY)
            .groupBy("bar_date").agg(F.sum("n_rules").alias("rows")))


def anchor_windows(days: DataFrame, rules: DataFrame, anchors: list[Anchor]) -> DataFrame:
    """Each anchor's windows with the number of rule-days in them (0 when none)."""
    spark = days.sparkSession
    table = anchors_table(spark, anchors)
    per_date = rows_per_date(days, rules)
    back = (_dates_in_windows(per_date, table, "back_start", "back_end")
            .groupBy("idx").agg(F.sum("rows").alias("back_rows")))
    fwd = (_dates_in_windows(per_date, table, "forward_start", "forward_end")
           .groupBy("idx").agg(F.sum("rows").alias("forward_rows")))
    return (table.join(back, "idx", "left").join(fwd, "idx", "left")
            .select("anchor", "back_start", "back_end", "forward_start", "forward_end",
                    F.coalesce("back_rows", F.lit(0)).cast("long").alias("back_rows"),
                    F.coalesce("forward_rows", F.lit(0)).cast("long").alias("forward_rows")))


def covered_anchors(days: DataFrame, anchors: list[dt.date], span_days: int = 1080) -> DataFrame:
    """Whether every calendar month from the first of the month of d - span to the end of
    the month of d + span has at least one rule-day."""
    spark = days.sparkSession
    present = days.select(F.trunc("bar_date", "MM").alias("m")).distinct().withColumn("has", F.lit(True))
    rows = [(a, month_start(a - dt.timedelta(days=span_days)), month_start(a + dt.timedelta(days=span_days)))
            for a in anchors]
    table = spark.createDataFrame(rows, "anchor date, first_month date, last_month date").coalesce(1)
    months = table.select("anchor", F.explode(F.sequence("first_month", "last_month",
                                                         F.expr("interval 1 month"))).alias("m"))
    return (months.join(F.broadcast(present), "m", "left")
            .groupBy("anchor").agg(F.min(F.coalesce("has", F.lit(False))).alias("covered")))


def active_branches(days: DataFrame, rules: DataFrame, back_end: dt.date) -> DataFrame:
    """Rules with at least one rule-day in the calendar month that contains ``back_end``."""
    first = month_start(back_end)
    series = (days.where(F.col("bar_date").between(F.lit(first), F.lit(month_end(back_end))))
              .select(*SERIES_KEY).distinct())
    return rules.join(series, SERIES_KEY, "left_semi").select("branch")
