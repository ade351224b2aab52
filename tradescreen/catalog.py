"""Named jobs: one function per query, each taking (spark, data_dir) and returning a DataFrame.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``. Each job
builds its plan from those tables with the default parameters of the study it
belongs to; the operators it calls take explicit parameters for other runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescreen import storage
from tradescreen.operators import bars as bars_ops
from tradescreen.operators import grid as grid_ops
from tradescreen.operators import returns as ret
from tradescreen.operators import rule_list
from tradescreen.operators import selection as sel
from tradescreen.operators.rsi import panel_by_bar, panel_rows, rsi_values
from tradescreen.operators.signals import PAIR_KEY, daily_returns, pair_calendar
from tradescreen.plans.context import ScreenContext

# Study defaults.
BACK = ("2010-02", "2015-12")
FORWARD = ("2015-01", "2018-06")
TOP_N = 25_000
MIN_CAGR = 1.0
MIN_DAYS_IN_MARKET = 0.03
COMPOUND_BACK = ("2020-02", "2020-12")
COMPOUND_FORWARD = ("2021-01", "2021-03")
COMPOUND_TOP_N = 100
WINDOW = (dt.date(2020, 1, 1), dt.date(2020, 12, 31))
PANEL_PERIODS = list(range(2, 201))


def _ctx(spark: SparkSession, data_dir: str) -> ScreenContext:
    return ScreenContext(spark, data_dir)


# ---- bars and lists ---------------------------------------------------------------------------

def merge_bar_feed(spark, data_dir):
    """Current bars, written per symbol; invalid deliveries go to the ``bar_quarantine`` output."""
    c = _ctx(spark, data_dir)
    c.publish(bars_ops.quarantined_rows(c.feed), "bar_quarantine")
    return c.publish(c.bars.repartition("symbol").sortWithinPartitions("symbol", "bar_date"), "bars", partition=("symbol",))


def daily_pct_change(spark, data_dir):
    return bars_ops.daily_pct_change(_ctx(spark, data_dir).bars)


def available_tickers(spark, data_dir):
    return _ctx(spark, data_dir).available


def bar_quality_report(spark, data_dir):
    return bars_ops.bar_quality_report(_ctx(spark, data_dir).feed)


def bar_revisions(spark, data_dir):
    c = _ctx(spark, data_dir)
    return bars_ops.bar_revisions(c.feed, c.bars)


def bar_gaps(spark, data_dir):
    return bars_ops.bar_gaps(_ctx(spark, data_dir).bars)


def rebase_bars(spark, data_dir):
    return bars_ops.rebase_bars(_ctx(spark, data_dir).feed)


def late_deliveries(spark, data_dir):
    return bars_ops.late_deliveries(_ctx(spark, data_dir).feed)


def symbol_freshness(spark, data_dir):
    c = _ctx(spark, data_dir)
    return bars_ops.symbol_freshness(c.feed, c.bars, c.tables.refresh_log)


def indicator_ranges(spark, data_dir):
    return _ctx(spark, data_dir).ranges


def clean_watchlists(spark, data_dir):
    return _ctx(spark, data_dir).clean_lists


def ticker_universe(spark, data_dir):
    return _ctx(spark, data_dir).universe


def common_dates(spark, data_dir):
    """Shared trading days of every indicator/trade pair with bars (zero when none)."""
    c = _ctx(spark, data_dir)
    have = c.universe.join(c.available.select("symbol"), "symbol", "left_semi")
    pairs = (have.where("in_indicator").select(F.col("symbol").alias("indicator_ticker"))
             .crossJoin(F.broadcast(have.where("in_trade").select(F.col("symbol").alias("trading_ticker")))))
    cal = pair_calendar(c.bars, pairs)
    shared = cal.groupBy(*PAIR_KEY).agg(F.count("*").alias("shared_days"), F.min("bar_date").alias("first_date"),
                                        F.max("bar_date").alias("last_date"))
    return (pairs.join(shared, PAIR_KEY, "left")
            .select(*PAIR_KEY, F.coalesce("shared_days", F.lit(0)).alias("shared_days"), "first_date", "last_date"))


# ---- indicators -------------------------------------------------------------------------------

def rsi_values_all(spark, data_dir):
    c = _ctx(spark, data_dir)
    return rsi_values(c.bars, c.spec_periods())


def _stored_panel(c: ScreenContext) -> DataFrame:
    """The indicator panel, one row per bar, written per symbol and oldest first."""
    symbols = c.universe.where("in_indicator").select("symbol")
    panel = panel_by_bar(c.bars, symbols, PANEL_PERIODS).sortWithinPartitions("symbol", "bar_date")
    return c.publish(panel, "indicator_panels", partition=("symbol",))


def build_indicator_panel(spark, data_dir):
    """The indicator panel by bar and period. It is stored with one row per bar, which expands on reading."""
    return panel_rows(_stored_panel(_ctx(spark, data_dir)), PANEL_PERIODS)


# ---- rule tables ------------------------------------------------------------------------------

def branch_grid(spark, data_dir):
    c = _ctx(spark, data_dir)
    return grid_ops.branch_grid(c.universe, c.ranges)


def generate_branch_grid(spark, data_dir):
    """The rule grid; its rule ids become the current ``rule_list``, one per line."""
    c = _ctx(spark, data_dir)
    c.publish(c.grid.select("branch"), "rule_list", "text")
    return c.grid


def decode_rule_ids(spark, data_dir):
    return _ctx(spark, data_dir).decoded_rules.drop("rule_text", "reason")


def rejected_rules(spark, data_dir):
    return grid_ops.rejected_rules(_ctx(spark, data_dir).decoded_rules)


# ---- rule evaluation --------------------------------------------------------------------------

def evaluate_daily_returns(spark, data_dir):
    """Daily factors of every grid rule. They are also stored by year and month, as signal days that expand on reading."""
    from tradescreen.sources import files

    c = _ctx(spark, data_dir)
    files.write_signal_days(c.grid_series, c.output_path("daily_returns"))
    return daily_returns(c.grid_series, c.grid)


def _grid_monthly(c: ScreenContext, rules: DataFrame | None = None, series: DataFrame | None = None) -> DataFrame:
    rules = c.grid if rules is None else rules
    series = c.grid_series if series is None else series
    return ret.monthly_metrics(ret.month_stats(series, rules))


def evaluate_grid(spark, data_dir):
    """Monthly metrics of the grid, written once, by year: the stored stage is the job's output."""
    c = _ctx(spark, data_dir)
    storage.point_at(spark, c.output_path("monthly_metrics"), c.monthly_by_year())
    return c.monthly


def equivalent_rules(spark, data_dir):
    """Groups of rules that are one bet: they always signal together for the same traded ticker."""
    c = _ctx(spark, data_dir)
    return ret.equivalent_rules(c.grid_series, c.grid)


def rule_significance(spark, data_dir):
    """Skill or luck: each rule's return against its own signals at every other timing."""
    c = _ctx(spark, data_dir)
    return ret.rule_significance(c.grid_series, c.grid)


def evaluate_rule_list(spark, data_dir):
    """Monthly metrics of submitted rules; lines that are no valid rule go to the ``rejected_rules`` output."""
    c = _ctx(spark, data_dir)
    c.publish(grid_ops.rejected_rules(c.decoded_rules), "rejected_rules")
    rules = storage.stored(grid_ops.valid_rules(c.decoded_rules), "submitted_rules")
    return ret.monthly_metrics(rule_list.month_stats(c.bars, rules))


def sample_grid_run(spark, data_dir, n: int = 1000):
    c = _ctx(spark, data_dir)
    rules = grid_ops.first_rules(c.grid, c.clean_lists, n)
    return _grid_monthly(c, rules, c.series(rules))


def rule_signal_counts(spark, data_dir):
    c = _ctx(spark, data_dir)
    return ret.signal_counts(c.grid_series, c.grid)


def signal_horizons(spark, data_dir):
    """Mean return 1 to 20 trading days after each rule's signals, and after any day."""
    c = _ctx(spark, data_dir)
    return ret.signal_horizons(c.grid_series, c.grid, c.bars)


def equity_drawdown_curve(spark, data_dir):
    c = _ctx(spark, data_dir)
    return ret.equity_curve(c.grid_series, c.grid)


ALL_TIME = (dt.date(1900, 1, 1), dt.date(2999, 12, 31))


def _whole_history(c: ScreenContext) -> DataFrame:
    return ret.window_stats(c.grid_series, c.grid, [(0, *ALL_TIME)])


def branch_max_drawdown(spark, data_dir):
    s = _whole_history(_ctx(spark, data_dir))
    dd = F.when(F.col("n_nn") > 0, 1 - F.col("worst"))
    return s.select("branch", dd.alias("max_drawdown"), F.when(dd.isNotNull(), F.col("trough_date")).alias("trough_date"))


def top_rules_by_return(spark, data_dir, n: int = 100):
    s = _whole_history(_ctx(spark, data_dir)).select("branch", F.col("gross").alias("total"))
    return sel.top_by(s, "total", n).select("branch", "total", "rank")


def returns_in_range(spark, data_dir, ticker: str = "IDXQ", start=dt.date(2020, 1, 1), end=dt.date(2020, 12, 31)):
    """Daily factors of a date range for the rules of one indicator ticker; the filters reach the series scan."""
    c = _ctx(spark, data_dir)
    rules = c.grid.where(F.col("indicator_ticker") == ticker)
    # the stored series already carry yesterday's window extremes, so filtering them by date
    # (pushed down to the Parquet scan) loses nothing at the start of the range
    days = c.grid_series.where((F.col("indicator_ticker") == ticker)
                               & F.col("bar_date").between(F.lit(start), F.lit(end)))
    return daily_returns(days, rules)


def dense_monthly_metrics(spark, data_dir):
    """Every grid rule on every month any rule has, with neutral values filled in."""
    c = _ctx(spark, data_dir)
    monthly = c.monthly
    months = monthly.agg(F.sort_array(F.collect_set("month")).alias("months"))
    dense = (c.grid.select("branch").crossJoin(F.broadcast(months))
             .select("branch", F.explode("months").alias("month")))
    j = dense.join(monthly.withColumn("present", F.lit(True)), ["branch", "month"], "left")

    def fill(col, default):
        v = F.col(col)
        return F.when(v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")), F.lit(default)).otherwise(v).alias(col)

    return j.select("branch", "month", fill("cagr", 0.0), fill("days_in_market", 0.0), fill("calmar", 0.0),
                    fill("gross_return", 1.0), F.col("present").isNull().alias("filled"))


def monthly_matrix(spark, data_dir, n: int = 10):
    """Month x branch export of monthly metrics for the top ``n`` rules by total return."""
    c = _ctx(spark, data_dir)
    chosen = [r.branch for r in top_rules_by_return(spark, data_dir, n).select("branch").collect()]
    monthly = c.monthly.where(F.col("branch").isin(chosen))
    cell = F.struct("cagr", "days_in_market", "calmar", "gross_return")
    return monthly.groupBy("month").pivot("branch", chosen).agg(F.first(cell)).orderBy("month")


# ---- selection --------------------------------------------------------------------------------

def back_forward_selection(spark, data_dir):
    """Selection report, also written as CSV under a name that gives its periods and limits."""
    c = _ctx(spark, data_dir)
    report = storage.stored(
        sel.back_forward_selection(c.monthly, BACK, FORWARD, TOP_N, MIN_CAGR, MIN_DAYS_IN_MARKET), "selection")
    name = "_".join(map(str, ("selection", *BACK, *FORWARD, TOP_N, MIN_CAGR, MIN_DAYS_IN_MARKET)))
    c.publish(report.coalesce(1), name, "csv")
    return report


def period_metrics(spark, data_dir):
    monthly = _ctx(spark, data_dir).monthly
    return sel.period_metrics(monthly, *sel.month_range(*BACK))


def compound_selection(spark, data_dir):
    return sel.compound_selection(_ctx(spark, data_dir).monthly, COMPOUND_BACK, COMPOUND_FORWARD, COMPOUND_TOP_N)


def period_compound(spark, data_dir):
    return sel.compounded_factor(_ctx(spark, data_dir).monthly, *sel.month_range(*COMPOUND_BACK))


def best_rule_per_pair(spark, data_dir):
    c = _ctx(spark, data_dir)
    return sel.best_per_pair(period_metrics(spark, data_dir), c.grid)


def parameter_sensitivity(spark, data_dir):
    c = _ctx(spark, data_dir)
    return sel.parameter_sensitivity(period_metrics(spark, data_dir), c.grid, MIN_CAGR, MIN_DAYS_IN_MARKET)


PERCENTILES = [1, 5, 25, 50, 75, 95, 99]


def approx_back_cagr_percentiles(spark, data_dir):
    """Approximate percentiles of back-period cagr (rank error well under 1% of the count)."""
    pm = period_metrics(spark, data_dir)
    q = pm.agg(F.percentile_approx("cagr", [p / 100 for p in PERCENTILES], 10_000).alias("q"))
    ps = F.array(*[F.lit(p) for p in PERCENTILES])
    return q.select(F.arrays_zip(ps.alias("p"), F.col("q").alias("value")).alias("z")).select(
        F.inline("z")).select(F.col("p").cast("int").alias("p"), "value")


def approx_monthly_return_quantiles(spark, data_dir):
    monthly = _ctx(spark, data_dir).monthly
    q = F.percentile_approx("gross_return", [0.25, 0.5, 0.75], 10_000)
    return (monthly.groupBy("month").agg(F.count("*").alias("branches"), q.alias("q"))
            .select("month", "branches", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


def approx_signal_breadth(spark, data_dir):
    """Rules signalling per date. A rule has one row per date, so adding up the counts of all
    signal series gives the distinct count, exact at no extra cost."""
    c = _ctx(spark, data_dir)
    return ret.signal_breadth(c.grid_series, c.grid)


# ---- ingest and refresh -----------------------------------------------------------------------

AS_OF = dt.datetime(2025, 1, 2, 15, 0, 0)


def parse_price_payloads(spark, data_dir):
    """Price rows of landed responses; those that yield none go to the ``rejected_payloads`` output."""
    from tradescreen.sources.payloads import parse_price_payloads as parse, rejected_payloads as rejected
    c = _ctx(spark, data_dir)
    c.publish(rejected(c.tables.price_payloads), "rejected_payloads")
    return parse(c.tables.price_payloads)


def rejected_payloads(spark, data_dir):
    from tradescreen.sources.payloads import rejected_payloads as rejected
    return rejected(_ctx(spark, data_dir).tables.price_payloads)


def stale_symbols(spark, data_dir):
    from tradescreen.operators.refresh import stale_symbols as stale
    t = _ctx(spark, data_dir).tables
    return stale(t.watchlists, t.refresh_log, AS_OF)


def upsert_refresh_log(spark, data_dir):
    from tradescreen.operators.refresh import load_times, upsert_refresh_log as upsert
    c = _ctx(spark, data_dir)
    return c.publish(upsert(c.tables.refresh_log, load_times(c.tables.price_payloads)), "refresh_log")


# ---- walk-forward -----------------------------------------------------------------------------

def _wf():
    from tradescreen.operators import walkforward as wf
    return wf


def _geometric_anchors(to_month_end: bool = False):
    wf = _wf()
    return [wf.geometric_anchor(d, 90, 30, to_month_end) for d in wf.month_starts("2000-01", "2023-12")]


def _window_profile(spark, data_dir, profile: str, columns: list[str]):
    wf = _wf()
    c = _ctx(spark, data_dir)
    window = [wf.Anchor(WINDOW[0], WINDOW[0], WINDOW[1], WINDOW[0], WINDOW[1])]
    m = wf.window_metrics(c.grid_series, c.grid, window, "back", profile)
    return m.select("branch", *columns)


def window_metrics_geometric(spark, data_dir):
    return _window_profile(spark, data_dir, "geometric",
                           ["days", "cum_return", "cagr", "max_drawdown", "percent_days_in_market", "romad"])


def window_metrics_linear(spark, data_dir):
    return _window_profile(spark, data_dir, "linear", ["days", "cum_return", "cagr", "max_drawdown", "romad"])


def window_metrics_calendar(spark, data_dir):
    return _window_profile(spark, data_dir, "calendar", ["cum_return", "cagr", "max_drawdown", "romad"])


def anchor_windows(spark, data_dir):
    c = _ctx(spark, data_dir)
    return _wf().anchor_windows(c.grid_series, c.grid, _geometric_anchors())


def covered_anchors(spark, data_dir):
    wf = _wf()
    c = _ctx(spark, data_dir)
    return wf.covered_anchors(c.grid_series, wf.month_starts("2006-02", "2023-12"), 1080)


def active_branches(spark, data_dir):
    c = _ctx(spark, data_dir)
    return _wf().active_branches(c.grid_series, c.grid, dt.date(2018, 12, 31))


def walk_forward_detail(spark, data_dir):
    c = _ctx(spark, data_dir)
    d = _wf().walk_forward_detail(c.grid_series, c.grid, _geometric_anchors(), "geometric", 10.0, 100)
    return d.drop("idx")


def walk_forward(spark, data_dir):
    wf = _wf()
    c = _ctx(spark, data_dir)
    anchors = _geometric_anchors()
    detail = wf.walk_forward_detail(c.grid_series, c.grid, anchors, "geometric", 10.0, 100)
    detail = storage.stored(detail, "walk_forward_detail")
    c.publish(detail.drop("idx"), "walk_forward_detail", partition=("period",))
    return c.publish(wf.walk_forward_summary(detail, anchors), "walk_forward_summary")


def nightly_run(spark, data_dir, state_dir: str | None = None):
    """Refresh stale symbols and redo the study on the new prices; a run without news returns the last results."""
    from tradescreen.plans.nightly import run_nightly

    c = _ctx(spark, data_dir)
    return run_nightly(c, AS_OF, state_dir or c.output_path("nightly"), PANEL_PERIODS, _geometric_anchors(), 10.0, 100)


def walk_forward_portfolio(spark, data_dir):
    """Daily equity of trading the walk-forward study; the holdings go to the ``portfolio_holdings`` output."""
    from tradescreen.operators.portfolio import portfolio

    wf = _wf()
    c = _ctx(spark, data_dir)
    anchors = _geometric_anchors()
    chosen = wf.choose_rules(c.grid_series, c.grid, anchors, "geometric", 10.0, 100)
    result, holdings = portfolio(c.grid_series, c.grid, chosen, [a.anchor for a in anchors], dt.date(2023, 12, 31))
    c.publish(holdings, "portfolio_holdings")
    return result


def walk_forward_hindsight(spark, data_dir):
    """The study's choices next to those possible with the deliveries landed by each anchor."""
    from tradescreen.operators.hindsight import compare_choices, known_choice

    wf = _wf()
    c = _ctx(spark, data_dir)
    anchors = _geometric_anchors()
    known = known_choice(c.feed, c.grid, anchors, c.spec_periods(), 10.0, 100)
    hindsight = wf.choose_rules(c.grid_series, c.grid, anchors, "geometric", 10.0, 100)
    return compare_choices(c.grid_series, c.grid, known, hindsight, anchors)


def walk_forward_month_end(spark, data_dir):
    wf = _wf()
    c = _ctx(spark, data_dir)
    anchors = _geometric_anchors(to_month_end=True)
    detail = wf.walk_forward_detail(c.grid_series, c.grid, anchors, "geometric", 10.0, 100)
    return wf.walk_forward_summary(detail, anchors, keep=wf.anchors_with_back_rows(c.grid_series, anchors))


def walk_forward_linear_months(spark, data_dir):
    wf = _wf()
    c = _ctx(spark, data_dir)
    covered = wf.covered_anchors(c.grid_series, wf.month_starts("2006-02", "2023-12"), 1080)
    dates = sorted(r.anchor for r in covered.where("covered").select("anchor").collect())
    anchors = [wf.whole_month_anchor(d, 1080) for d in dates]
    if not anchors:
        return spark.createDataFrame([], "period string, avg_back_cagr double, avg_forward_cagr double")
    detail = wf.walk_forward_detail(c.grid_series, c.grid, anchors, "linear", 5.0, 5000)
    return wf.walk_forward_summary(detail, anchors)


def _single_anchor(spark, data_dir, profile: str):
    wf = _wf()
    c = _ctx(spark, data_dir)
    a = wf.exact_anchor(dt.date(2019, 1, 1), 3650)
    active = wf.active_branches(c.grid_series, c.grid, a.back_end)
    return wf.walk_forward_detail(c.grid_series, c.grid, [a], profile, 5.0, 5000, candidates=active).drop("idx")


def walk_forward_linear_exact(spark, data_dir):
    return _single_anchor(spark, data_dir, "linear_skip_nulls")


def walk_forward_calendar(spark, data_dir):
    return _single_anchor(spark, data_dir, "calendar")


# ---- jobs that store stages -------------------------------------------------------------------

def refresh_prices(spark, data_dir, job_dir: str | None = None):
    """Refresh job into a new job folder under the shared storage root (or ``job_dir``)."""
    from tradescreen.plans.refresh_job import run_refresh

    t = _ctx(spark, data_dir).tables
    job_dir = job_dir or storage.fresh_dir(spark, "refresh_prices")
    return run_refresh(t.watchlists, t.refresh_log, t.price_payloads, AS_OF, job_dir)


def end_to_end_screen(spark, data_dir, job_dir: str | None = None):
    """Raw deliveries to the selection report, each stage stored and reused on restart."""
    from tradescreen.plans.screen_job import run_screen

    c = _ctx(spark, data_dir)
    return run_screen(c, job_dir or f"{c.stage_root}/end_to_end_screen", BACK, FORWARD, TOP_N, MIN_CAGR, MIN_DAYS_IN_MARKET)


def stored_returns_round_trip(spark, data_dir, year: int = 2021, job_dir: str | None = None):
    """Store the daily factors by year and month, then read back one year with partition pruning."""
    from tradescreen.sources import files

    from tradescreen.operators.signals import grid_daily_returns_by_month

    c = _ctx(spark, data_dir)
    path = f"{job_dir or storage.fresh_dir(spark, 'daily_returns')}/daily_returns"
    params = c.grid.select("indicator", "direction", "threshold", "days").distinct()
    files.write_daily_returns(grid_daily_returns_by_month(c.grid_series, params), path)
    back = files.read_daily_returns(spark, path).where(F.col("year") == year)
    return back.select("branch", "date", "condition_met", "trade_returns_day", F.col("year").cast("int"),
                       F.col("month").cast("int"))


def export_indicator_panel(spark, data_dir, path: str):
    """Write the indicator panel as one wide CSV per symbol at ``path``."""
    from tradescreen.sources import files

    files.export_indicator_panel_wide(_stored_panel(_ctx(spark, data_dir)), PANEL_PERIODS, path)


def indicator_panel_round_trip(spark, data_dir, job_dir: str | None = None):
    """Export the wide panel, read it back with declared types and unpivot the RSI columns."""
    from tradescreen.sources import files

    path = f"{job_dir or storage.fresh_dir(spark, 'indicator_panel')}/panel"
    export_indicator_panel(spark, data_dir, path)
    return files.read_indicator_panel_wide(spark, path, PANEL_PERIODS)


def resume_grid_evaluation(spark, data_dir, job_dir: str | None = None, stop_after: int | None = None):
    """Grid evaluation committed per batch of rules; call again with the same folder to resume."""
    from tradescreen.plans.resumable import evaluate_grid_in_batches

    root = job_dir or storage.fresh_dir(spark, "grid_evaluation")
    return evaluate_grid_in_batches(_ctx(spark, data_dir), root, stop_after=stop_after)


def resume_walk_forward(spark, data_dir, job_dir: str | None = None, stop_after: int | None = None):
    """Walk-forward committed per batch of anchors; call again with the same folder to resume."""
    from tradescreen.plans.resumable import walk_forward_in_batches

    root = job_dir or storage.fresh_dir(spark, "walk_forward")
    summary, _ = walk_forward_in_batches(_ctx(spark, data_dir), root, _geometric_anchors(), "geometric", 10.0,
                                         100, stop_after=stop_after)
    return summary


# ---- streaming --------------------------------------------------------------------------------

def _stream_dir(spark, name: str, job_dir: str | None) -> str:
    return job_dir or storage.fresh_dir(spark, name)


def stream_bar_feed_upsert(spark, data_dir, job_dir: str | None = None):
    from tradescreen.streaming import jobs
    job_dir = _stream_dir(spark, "stream_bars", job_dir)
    jobs.run_bar_feed_upsert(spark, data_dir, job_dir)
    return jobs.current_bars(spark, job_dir)


def stream_payload_ingest(spark, data_dir, job_dir: str | None = None):
    from tradescreen.streaming import jobs
    job_dir = _stream_dir(spark, "stream_payloads", job_dir)
    jobs.run_payload_ingest(spark, data_dir, job_dir)
    return jobs.ingested_rows(spark, job_dir)


def stream_refresh_log(spark, data_dir, job_dir: str | None = None):
    from tradescreen.streaming import jobs
    job_dir = _stream_dir(spark, "stream_refresh_log", job_dir)
    jobs.run_refresh_log(spark, data_dir, job_dir)
    return jobs.current_refresh_log(spark, job_dir, _ctx(spark, data_dir).tables.refresh_log)


def stream_rsi_update(spark, data_dir, job_dir: str | None = None):
    from tradescreen.streaming import views
    job_dir = _stream_dir(spark, "stream_rsi", job_dir)
    views.run_rsi(spark, data_dir, job_dir, _ctx(spark, data_dir).spec_periods())
    return views.current_rsi(spark, job_dir)


def stream_rule_alerts(spark, data_dir, job_dir: str | None = None):
    from tradescreen.streaming import views
    job_dir = _stream_dir(spark, "stream_alerts", job_dir)
    views.run_alerts(spark, data_dir, job_dir)
    return views.current_alerts(spark, job_dir)


def stream_monthly_metrics(spark, data_dir, job_dir: str | None = None):
    from tradescreen.streaming import views
    job_dir = _stream_dir(spark, "stream_monthly", job_dir)
    views.run_monthly(spark, data_dir, job_dir)
    return views.current_monthly(spark, job_dir)
