"""Jobs that test the screen on the refreshed store, brought to today's share basis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equiscan.config import RefreshConfig, ScanConfig
from equiscan.jobs.refresh import refreshed_with_splits, split_adjusted_bars
from equiscan.plans import backtest as plan
from equiscan.schemas import BAR_COLUMNS
from equiscan.session import pin
from equiscan.sources import load_securities


def split_scan_impact(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig(),
                      refresh: RefreshConfig = RefreshConfig()) -> DataFrame:
    """The picks that splits in the stored history fake, hide or move."""
    return plan.split_scan_impact(refreshed_with_splits(spark, tables_dir, refresh), load_securities(spark, tables_dir), cfg)[0]


def _adjusted(spark: SparkSession, tables_dir: str, refresh: RefreshConfig) -> DataFrame:
    return pin(split_adjusted_bars(spark, tables_dir, refresh).select(*BAR_COLUMNS))


def portfolio_backtest(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig(),
                       refresh: RefreshConfig = RefreshConfig()) -> DataFrame:
    """The worth of an account that always holds the screen's picks, on every trading date."""
    return plan.portfolio_backtest(_adjusted(spark, tables_dir, refresh), load_securities(spark, tables_dir), cfg)


def walk_forward_backtest(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig(),
                          refresh: RefreshConfig = RefreshConfig()) -> DataFrame:
    """Whether choosing the screen's setting each month by past returns beats the default setting."""
    return plan.walk_forward_backtest(_adjusted(spark, tables_dir, refresh), load_securities(spark, tables_dir), cfg)
