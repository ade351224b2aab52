"""Runs that commit their results in batches and resume after a stop.

A batch is one Spark job writing one output folder; when the write returns the
run marks the folder complete (``_COMMITTED``). On restart, marked batches are
skipped; a batch folder without the marker was cut off mid-write and is
overwritten whole.
Batches are a handful of large distributed jobs, not a loop over rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescreen import storage
from tradescreen.operators import returns as ret
from tradescreen.operators import walkforward as wf
from tradescreen.operators.signals import SERIES_KEY
from tradescreen.plans.context import ScreenContext


class Stopped(RuntimeError):
    """Raised when a run is told to stop after a number of batches (used to rehearse restarts)."""


def _replace(df: DataFrame):
    """A writer that clears the batch folder first, discarding files a stopped run left behind."""
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def committed(spark: SparkSession, root: str) -> list[str]:
    return sorted(n for n in storage.list_names(spark, root) if storage.is_complete(spark, f"{root}/{n}"))


def read_committed(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """Rows of the committed batches (None when there are none)."""
    names = committed(spark, root)
    if not names:
        return None
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*[f"{root}/{n}" for n in names])


def rule_batches(rules: DataFrame, n_batches: int) -> DataFrame:
    """Assign rules to batches by series, so each series is evaluated in exactly one batch."""
    return rules.withColumn("batch", F.pmod(F.xxhash64(*SERIES_KEY), F.lit(n_batches)).cast("int"))


def evaluate_grid_in_batches(ctx: ScreenContext, root: str, n_batches: int = 8,
                             stop_after: int | None = None) -> DataFrame:
    """Monthly metrics of the grid, committed per batch of rules; resumes where it stopped."""
    spark = ctx.spark
    done = set(committed(spark, root))
    batched = rule_batches(ctx.grid, n_batches)
    periods = ctx.spec_periods()
    written = 0
    for b in range(n_batches):
        name = f"batch={b}"
        if name in done:
            continue
        if stop_after is not None and written >= stop_after:
            raise Stopped(f"stopped before batch {b}")
        rules = batched.where(F.col("batch") == b).drop("batch")
        series = ctx.series(rules, periods, [1])
        _replace(ret.monthly_metrics(ret.month_stats(series, rules))).parquet(f"{root}/{name}")
        storage.mark_complete(spark, f"{root}/{name}")
        written += 1
    return read_committed(spark, root).drop("batch")


def walk_forward_in_batches(ctx: ScreenContext, root: str, anchors: list[wf.Anchor], profile: str,
                            min_cagr: float, top_n: int, anchors_per_batch: int = 96,
                            stop_after: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Walk-forward detail committed per batch of anchors (each anchor whole in one batch).

    Returns (summary over all anchors, stored detail). The summary is rebuilt
    from all committed detail on every run.
    """
    spark = ctx.spark
    detail_root = f"{root}/detail"
    done = set(committed(spark, detail_root))
    written = 0
    for start in range(0, len(anchors), anchors_per_batch):
        name = f"batch={start // anchors_per_batch}"
        if name in done:
            continue
        if stop_after is not None and written >= stop_after:
            raise Stopped(f"stopped before {name}")
        chunk = anchors[start:start + anchors_per_batch]
        detail = wf.walk_forward_detail(ctx.grid_series, ctx.grid, chunk, profile, min_cagr, top_n)
        _replace(detail.drop("idx")).partitionBy("period").parquet(f"{detail_root}/{name}")
        storage.mark_complete(spark, f"{detail_root}/{name}")
        written += 1
    detail_schema = ("branch string, cagr_back double, romad_back double, cagr_forward double, "
                     "romad_forward double, batch int, period string")
    stored = read_committed(spark, detail_root, detail_schema)
    if stored is None:
        stored = spark.createDataFrame([], detail_schema)
    stored = stored.select("period", "branch", "cagr_back", "romad_back", "cagr_forward",
                                             "romad_forward")
    table = wf.anchors_table(spark, anchors).select(F.date_format("anchor", "yyyy-MM").alias("period"))
    avg = stored.groupBy("period").agg(F.avg("cagr_back").alias("avg_back_cagr"),
                                       F.avg("cagr_forward").alias("avg_forward_cagr"))
    return table.join(avg, "period", "left"), stored
