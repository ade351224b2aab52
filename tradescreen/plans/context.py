"""The screening context: the derived tables every rule query starts from.

Built lazily from one data folder; nothing runs until a query is evaluated.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescreen.operators import bars as bars_ops
from tradescreen.operators import grid as grid_ops
from tradescreen.operators.rsi import period_list, rsi_values
from tradescreen.operators.signals import series_days, window_lengths
from tradescreen import storage
from tradescreen.functions.rules import GRID_DAYS
from tradescreen.operators import returns as ret
from tradescreen.plans.stages import parquet_stage, stage
from tradescreen.session import apply_job_conf
from tradescreen.sources import files, lists
from tradescreen.sources.tables import SCHEMAS, Tables, table_path


def code_version() -> str:
    """A short hash of this package's source, so stages made by other code are not reused."""
    import pathlib

    h = hashlib.sha1()
    root = pathlib.Path(__file__).resolve().parents[1]
    for path in sorted(root.rglob("*.py")):
        h.update(path.relative_to(root).as_posix().encode())
        h.update(path.read_bytes())
    return h.hexdigest()[:12]


class ScreenContext:
    """Raw tables of a folder and the derived bars, lists and rule grid.

    With ``store_stages`` (the default) the costly derived tables (current bars,
    the rule grid, the signal series and the monthly metrics) are written once
    to a stage folder under the shared storage root, keyed by a fingerprint of
    the input files, and read back: every later plan starts from the stored
    table instead of re-deriving it, and a rerun on unchanged inputs reuses them.
    """

    def __init__(self, spark: SparkSession, data_dir: str, store_stages: bool = True):
        self.spark = apply_job_conf(spark)
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir)
        self.store_stages = store_stages

    @cached_property
    def stage_root(self) -> str:
        """Stage folder keyed by the inputs and by the code that derives the stages."""
        key = storage.fingerprint(self.spark, [table_path(self.data_dir, n) for n in sorted(SCHEMAS)])
        return storage.job_dir(self.spark, "stages", f"{key}-{code_version()}")

    def output_path(self, name: str) -> str:
        """Where the job output ``name`` for this data folder is kept."""
        return storage.job_dir(self.spark, "outputs", hashlib.sha1(self.data_dir.encode()).hexdigest()[:12], name)

    def publish(self, df: DataFrame, name: str, fmt: str = "parquet", partition: tuple[str, ...] = ()) -> DataFrame:
        """Write a job's output as the current version of ``name`` for this data folder.

        Returns the rows as written where the format keeps their types, else ``df``.
        """
        path = storage.publish_table(df, self.output_path(name), fmt, partition)
        if fmt != "parquet":
            return df
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def _stored(self, name: str, build):
        if not self.store_stages:
            return build()
        return parquet_stage(self.spark, f"{self.stage_root}/{name}", build)

    @cached_property
    def feed(self) -> DataFrame:
        return self.tables.bar_feed

    @cached_property
    def bars(self) -> DataFrame:
        return self._stored("bars", lambda: bars_ops.merge_bar_feed(self.feed))

    @cached_property
    def universe(self) -> DataFrame:
        return lists.ticker_universe(self.tables.watchlists)

    @cached_property
    def clean_lists(self) -> DataFrame:
        return lists.clean_watchlists(self.tables.watchlists)

    @cached_property
    def ranges(self) -> DataFrame:
        return lists.indicator_ranges(self.tables.indicator_specs)

    @cached_property
    def available(self) -> DataFrame:
        return bars_ops.available_tickers(self.bars)

    @cached_property
    def grid(self) -> DataFrame:
        return self._stored("grid", lambda: grid_ops.generate_branch_grid(self.universe, self.ranges,
                                                                          self.available))

    @cached_property
    def decoded_rules(self) -> DataFrame:
        return grid_ops.decode_rule_ids(self.tables.rule_ids, self.tables.indicator_specs, self.available)

    def spec_periods(self) -> list[int]:
        return period_list(lists.rsi_periods(self.tables.indicator_specs))

    def rsi_for(self, rules: DataFrame, periods: list[int] | None = None) -> DataFrame:
        """RSI of the rules' indicator tickers, for the periods the rules use."""
        if periods is None:
            periods = sorted(r.period for r in rules.select("period").distinct().collect())
        symbols = rules.select(F.col("indicator_ticker").alias("symbol")).distinct()
        return rsi_values(self.bars.join(symbols, "symbol", "left_semi"), periods)

    def series(self, rules: DataFrame, periods: list[int] | None = None, lengths: list[int] | None = None,
               latest: bool = False) -> DataFrame:
        """Signal series days of a rule table (see :func:`series_days`).

        ``periods`` and ``lengths`` may be given when known from the parameters;
        otherwise they are read from the rule table (a few small integers).
        """
        if lengths is None:
            lengths = window_lengths(rules)
        return series_days(self.bars, self.rsi_for(rules, periods), rules, lengths, latest)

    @cached_property
    def grid_series(self) -> DataFrame:
        return self._stored("grid_series", lambda: self.series(self.grid, self.spec_periods(), GRID_DAYS))

    def monthly_by_year(self) -> str:
        """The stored monthly metrics of every grid rule, in folders by year: the path of the table."""
        path = f"{self.stage_root}/monthly_metrics"
        stage(self.spark, path, lambda: ret.monthly_metrics(ret.month_stats(self.grid_series, self.grid)),
              files.write_monthly, files.read_monthly)
        return path

    @cached_property
    def monthly(self) -> DataFrame:
        """Monthly metrics of every grid rule."""
        if not self.store_stages:
            return ret.monthly_metrics(ret.month_stats(self.grid_series, self.grid))
        return files.read_monthly(self.spark, self.monthly_by_year())
