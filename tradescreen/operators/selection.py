"""Selection over monthly metrics: period roll-ups, screens, rankings and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD_COLUMNS = ["cagr", "days_in_market", "calmar", "gross_return_percent"]


def month_range(start: str, end: str) -> tuple[dt.date, dt.date]:
    """'YYYY-MM' bounds as first days of their months."""
    a = dt.date(int(start[:4]), int(start[5:7]), 1)
    b = dt.date(int(end[:4]), int(end[5:7]), 1)
    return a, b


def window_months(monthly: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Months of the range that have a row for any branch."""
    return monthly.where(F.col("month").between(F.lit(start), F.lit(end))).select("month").distinct()


def period_metrics(monthly: DataFrame, start: dt.date, end: dt.date, rows: DataFrame | None = None) -> DataFrame:
    """Roll months up into period metrics for branches complete in the window.

    The window's months are those with a row for any branch of ``monthly``;
    ``rows`` (default ``monthly``) may be a subset of branches, e.g. the chosen
    ones, so that only they are aggregated. Output: branch, months, cagr (linear
    percent per year), days_in_market (mean), calmar (cagr over the loss from
    starting capital, floored at 1%), gross_return_percent.
    """
    rows = monthly if rows is None else rows
    m = window_months(monthly, start, end).agg(F.count("*").alias("m"))
    inside = rows.where(F.col("month").between(F.lit(start), F.lit(end)))
    w = Window.partitionBy("branch").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = inside.select("branch", "month", "gross_return", "days_in_market",
                            F.product("gross_return").over(w).alias("equity"))
    per = (running.groupBy("branch")
           .agg(F.count("*").alias("n"), F.max_by("equity", "month").alias("gross"),
                F.min("equity").alias("low"), F.avg("days_in_market").alias("days_in_market")))
    complete = per.crossJoin(F.broadcast(m)).where(F.col("n") == F.col("m"))
    gross_pct = (F.col("gross") - 1) * 100
    cagr = gross_pct / (F.col("m") / 12)
    drawdown = F.greatest((1 - F.col("low")) * 100, F.lit(1.0))
    return complete.select("branch", F.col("m").cast("int").alias("months"), cagr.alias("cagr"),
                           "days_in_market", (cagr / drawdown).alias("calmar"),
                           gross_pct.alias("gross_return_percent"))


def back_forward_selection(monthly: DataFrame, back: tuple[str, str], forward: tuple[str, str],
                           top_n: int = 25_000, min_cagr: float = 1.0, min_days_in_market: float = 0.03
                           ) -> DataFrame:
    """Screen and rank on the back period; report the chosen branches on the forward period.

    Forward metrics are computed only for the chosen branches (semi-join before
    aggregating) and left-joined, so a branch incomplete forward keeps null
    forward columns. A last row ``avg`` holds each column's mean over non-null values.
    """
    b0, b1 = month_range(*back)
    f0, f1 = month_range(*forward)
    back_m = period_metrics(monthly, b0, b1)
    chosen = (back_m.where((F.col("cagr") >= min_cagr) & (F.col("days_in_market") >= min_days_in_market))
              .orderBy(F.desc("cagr"), "branch").limit(top_n))
    forward_rows = monthly.join(chosen.select("branch"), "branch", "left_semi")
    fwd = period_metrics(monthly, f0, f1, rows=forward_rows)
    report = (chosen.select("branch", *[F.col(c).alias(f"back_{c}") for c in PERIOD_COLUMNS])
              .join(fwd.select("branch", *[F.col(c).alias(f"forward_{c}") for c in PERIOD_COLUMNS]), "branch", "left"))
    value_cols = [f"{side}_{c}" for side in ("back", "forward") for c in PERIOD_COLUMNS]
    avg = report.agg(*[F.avg(c).alias(c) for c in value_cols]).select(F.lit("avg").alias("branch"), *value_cols)
    return report.select("branch", *value_cols).unionByName(avg)


def compounded_factor(monthly: DataFrame, start: dt.date, end: dt.date, rows: DataFrame | None = None) -> DataFrame:
    """Product of gross returns over the range (gaps skipped); null without a row in its last month."""
    rows = monthly if rows is None else rows
    last = (monthly.where(F.col("month").between(F.lit(start), F.lit(end)))
            .agg(F.max("month").alias("last_month")))
    inside = rows.where(F.col("month").between(F.lit(start), F.lit(end)))
    per = inside.groupBy("branch").agg(F.product("gross_return").alias("g"), F.max("month").alias("mx"))
    return (per.crossJoin(F.broadcast(last))
            .select("branch", F.when(F.col("mx") == F.col("last_month"), F.col("g")).alias("factor")))


def compound_selection(monthly: DataFrame, back: tuple[str, str], forward: tuple[str, str],
                       top_n: int = 100) -> DataFrame:
    """Top branches by compounded back factor, with their compounded forward factor and summary rows."""
    b0, b1 = month_range(*back)
    f0, f1 = month_range(*forward)
    chosen = (compounded_factor(monthly, b0, b1).where(F.col("factor").isNotNull())
              .orderBy(F.desc("factor"), "branch").limit(top_n)
              .select("branch", F.col("factor").alias("back_period_returns")))
    fwd = compounded_factor(monthly, f0, f1, rows=monthly.join(chosen.select("branch"), "branch", "left_semi"))
    report = chosen.join(fwd.select("branch", F.col("factor").alias("forward_period_returns")), "branch", "left")
    cols = ["back_period_returns", "forward_period_returns"]
    portion = {"back_period_returns": (b1 - b0).days / 365, "forward_period_returns": (f1 - f0).days / 365}
    avg = report.agg(*[((F.avg(c) - 1) * 100).alias(c) for c in cols])
    avg_row = avg.select(F.lit("avg").alias("branch"), *cols)
    portion_row = avg.select(F.lit("portion_of_year").alias("branch"),
                             *[F.lit(portion[c]).alias(c) for c in cols])
    cagr_row = avg.select(F.lit("cagr").alias("branch"),
                          *[(F.col(c) / F.lit(portion[c]) if portion[c] else F.lit(None).cast("double")).alias(c)
                            for c in cols])
    return report.select("branch", *cols).unionByName(avg_row).unionByName(portion_row).unionByName(cagr_row)


def top_by(df: DataFrame, metric: str, n: int) -> DataFrame:
    """The n rows with the largest metric, ties by branch; with their rank 1..n."""
    top = df.orderBy(F.desc(metric), "branch").limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(metric), "branch")).cast("int"))


def best_per_pair(period: DataFrame, rules: DataFrame) -> DataFrame:
    """Per (indicator ticker, trading ticker): the branch with the highest cagr, ties by branch."""
    j = period.join(rules.select("branch", "indicator_ticker", "trading_ticker"), "branch")
    w = Window.partitionBy("indicator_ticker", "trading_ticker").orderBy(F.desc("cagr"), "branch")
    return (j.withColumn("rn", F.row_number().over(w)).where("rn = 1")
            .select("indicator_ticker", "trading_ticker", "branch", "cagr", "calmar"))


def parameter_sensitivity(period: DataFrame, rules: DataFrame, min_cagr: float = 1.0,
                          min_days_in_market: float = 0.03) -> DataFrame:
    """Mean back-period results per (period, direction, threshold) of complete branches."""
    j = period.drop("period").join(rules.select("branch", "period", "direction", "threshold"), "branch")
    screened = (F.col("cagr") >= min_cagr) & (F.col("days_in_market") >= min_days_in_market)
    return (j.groupBy("period", "direction", "threshold")
            .agg(F.count("*").alias("branches"), F.avg("cagr").alias("mean_cagr"),
                 F.avg("calmar").alias("mean_calmar"),
                 F.avg(screened.cast("double")).alias("share_screened")))
