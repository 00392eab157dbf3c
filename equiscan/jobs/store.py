"""Jobs over the bar store itself: history facts, the audit, deletions and orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equiscan.config import AuditConfig
from equiscan.operators import audit as ops
from equiscan.operators import quality
from equiscan.operators.freshness import history_coverage as _coverage
from equiscan.operators.freshness import last_bar_dates as _last
from equiscan.plans import refresh as plan
from equiscan.sources import load_bars, load_securities, read_table
from equiscan.sources.lists import listed_tickers
from equiscan.sources.lists import read_ticker_list as _read_list


def last_bar_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored bar date of every ticker."""
    return _last(load_bars(spark, tables_dir))


def history_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First date, last date and bar count of every stored ticker."""
    return _coverage(load_bars(spark, tables_dir))


def audit_incomplete_history(spark: SparkSession, tables_dir: str, cfg: AuditConfig = AuditConfig()) -> DataFrame:
    """Tickers old enough to be complete that hold too few bars."""
    return plan.audit_flags(load_bars(spark, tables_dir), cfg)


def audit_and_repair(spark: SparkSession, tables_dir: str, cfg: AuditConfig = AuditConfig()) -> DataFrame:
    """The store without the bars of the tickers the audit flags."""
    _, remaining = plan.audit_and_repair(load_bars(spark, tables_dir), cfg)
    return remaining


def read_ticker_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hand-edited ticker list as clean tickers, one per non-blank line."""
    return _read_list(read_table(spark, tables_dir, "ticker_list_lines"))


def delete_listed_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store without the bars of the tickers in the ticker list file."""
    listed = listed_tickers(read_table(spark, tables_dir, "ticker_list_lines"))
    return ops.delete_tickers(load_bars(spark, tables_dir), listed)


def clear_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store emptied, schema kept."""
    return ops.clear_bars(load_bars(spark, tables_dir))


def validate_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars whose values break or mislead the screen, with the rule each breaks."""
    return quality.validate_bars(load_bars(spark, tables_dir))


def orphan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers with bars but no security row, and securities without bars."""
    return ops.orphan_report(load_bars(spark, tables_dir), load_securities(spark, tables_dir, ["ticker"]))
