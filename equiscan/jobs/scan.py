"""Jobs of the momentum screen: indicators, snapshot, candidates, thresholds, selection and the
reports, funnel, backtest and parameter grid built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from equiscan.config import DEFAULT_AS_OF, ScanConfig
from equiscan.operators.indicators import indicator_panel as _panel
from equiscan.operators.report import format_scan_report, watchlist_history
from equiscan.operators.screen import approx_gain_thresholds as _approx_thresholds
from equiscan.operators.snapshot import latest_bars as _latest
from equiscan.plans import scan as plan
from equiscan.sources import load_bars, load_securities


def indicator_panel(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """Every stored bar with the screen's rolling indicators."""
    return _panel(load_bars(spark, tables_dir), cfg)


def market_snapshot(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """Per ticker, each indicator's last non-null value: what the screen filters."""
    return plan.snapshot_of(load_bars(spark, tables_dir), cfg)


def latest_bars(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """Per ticker, its literal last bar with indicators, and its bar count."""
    return _latest(_panel(load_bars(spark, tables_dir), cfg))


def stages(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig()) -> plan.ScanStages:
    return plan.run_stages(load_bars(spark, tables_dir), load_securities(spark, tables_dir), cfg)


def screen_candidates(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """Snapshots passing the base filter, exclusions and trend rule: the threshold population."""
    return stages(spark, tables_dir, cfg).candidates


def gain_thresholds(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """The exact percentile thresholds of the three gains over the candidates, with counts."""
    return stages(spark, tables_dir, cfg).thresholds


def horizon_leaders(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """Per horizon, the candidates whose gain reaches its threshold."""
    return plan.horizon_leaders(stages(spark, tables_dir, cfg))


def momentum_scan(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """The flagship screen: liquidity, range, price, exclusions and trend, then the top gainers of
    any horizon by percentile, numbered by one-month gain."""
    return plan.selection(stages(spark, tables_dir, cfg))


def scan_report(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """The screen's result as the printed report."""
    return format_scan_report(momentum_scan(spark, tables_dir, cfg))


def export_watchlist(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig(),
                     as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The one-line watchlist of the selection and its dated file name; write it with
    :func:`equiscan.sinks.write_watchlist`."""
    return plan.export_watchlist(momentum_scan(spark, tables_dir, cfg), as_of)


def scan_dropouts(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """For every ticker with bars, where it leaves the screen, or ``selected``."""
    return plan.scan_dropouts(stages(spark, tables_dir, cfg), cfg)


def scan_funnel(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """Tickers left after each stage of the screen, as one row."""
    return plan.scan_funnel(plan.scan_dropouts(stages(spark, tables_dir, cfg), cfg))


def approx_gain_thresholds(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """Sketch-based thresholds, within 0.1 % of the candidate count of the exact rank."""
    return _approx_thresholds(stages(spark, tables_dir, cfg).candidates, cfg)


def approx_momentum_scan(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """The screen under sketch-based thresholds."""
    return plan.approx_momentum_scan(stages(spark, tables_dir, cfg), cfg)


def scan_parameter_grid(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """The screen under twelve settings of minimum ADR, trend rule and industry exclusion."""
    return plan.scan_parameter_grid(stages(spark, tables_dir, cfg), cfg)


def scan_history(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """The screen replayed as of every stored trading date."""
    return plan.scan_history(load_bars(spark, tables_dir), load_securities(spark, tables_dir), cfg)


def scan_forward_returns(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """What each selection of the backtest returned over the ticker's next 21, 63 and 126 bars."""
    return plan.scan_forward_returns(load_bars(spark, tables_dir), load_securities(spark, tables_dir), cfg)


def grid_backtest(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """The twelve settings compared by what their picks returned over the following month."""
    return plan.grid_backtest(load_bars(spark, tables_dir), load_securities(spark, tables_dir), cfg)


def watchlist_stays(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """When each ticker entered and left the watchlist."""
    return plan.watchlist_stays(scan_history(spark, tables_dir, cfg), load_bars(spark, tables_dir))


def scan_watchlist_history(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """The watchlist line and file name of every scan date; write them with
    :func:`equiscan.sinks.write_text_files`."""
    return watchlist_history(plan.scan_history(load_bars(spark, tables_dir), load_securities(spark, tables_dir), cfg,
                                               ["exchange", "asset_class"]))


def sector_selection_counts(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """Candidates, selected tickers and their median one-month gain per sector and industry."""
    return plan.sector_selection_counts(stages(spark, tables_dir, cfg))
