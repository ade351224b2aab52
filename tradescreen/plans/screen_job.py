"""The whole screen as one restartable job: raw deliveries -> selection report.

Stages (current bars, rule list, monthly metrics, report) are stored under a
job folder on shared storage; a restart reads every stage that committed and
recomputes only the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradescreen.operators import returns as ret
from tradescreen.operators import selection as sel
from tradescreen.plans.context import ScreenContext
from tradescreen.plans.stages import stage
from tradescreen.sources import files


def report_name(back, forward, top_n, min_cagr, min_dim) -> str:
    """File name of a selection report, built from its parameters."""
    return (f"selection_back_{back[0]}_{back[1]}_forward_{forward[0]}_{forward[1]}"
            f"_top_{top_n}_min_cagr_{min_cagr:g}_min_dim_{min_dim:g}")


def run_screen(ctx: ScreenContext, job_dir: str, back, forward, top_n: int, min_cagr: float,
               min_days_in_market: float) -> DataFrame:
    spark = ctx.spark
    bars_path = f"{job_dir}/bars"
    bars = stage(spark, bars_path, lambda: ctx.bars,
                 lambda df, p: files.write_per_key(df, p, "symbol", "bar_date", fmt="parquet"),
                 lambda s, p: s.read.parquet(p))
    ctx.__dict__["bars"] = bars  # later stages read the stored bars
    rules_path = f"{job_dir}/rules"
    stage(spark, rules_path, lambda: ctx.grid, lambda df, p: df.write.mode("overwrite").parquet(p),
          lambda s, p: s.read.parquet(p))
    monthly_path = f"{job_dir}/monthly_metrics"
    monthly = stage(spark, monthly_path, lambda: ret.monthly_metrics(ret.month_stats(ctx.grid_series, ctx.grid)),
                    files.write_monthly, files.read_monthly)
    report_path = f"{job_dir}/reports/{report_name(back, forward, top_n, min_cagr, min_days_in_market)}"
    report_schema = ("branch string, back_cagr double, back_days_in_market double, back_calmar double, "
                     "back_gross_return_percent double, forward_cagr double, forward_days_in_market double, "
                     "forward_calmar double, forward_gross_return_percent double")
    return stage(spark, report_path,
                 lambda: sel.back_forward_selection(monthly, back, forward, top_n, min_cagr, min_days_in_market),
                 files.write_report_csv,
                 lambda s, p: s.read.schema(report_schema).option("header", True).csv(p))
