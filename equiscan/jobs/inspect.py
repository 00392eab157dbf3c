"""Jobs of the ticker inspector and the ticker lookup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.config import ScanConfig
from equiscan.operators.indicators import indicator_panel
from equiscan.operators.inspect import INSPECT_COLUMNS, criteria_report
from equiscan.operators.report import format_inspect_report
from equiscan.operators.snapshot import latest_bars
from equiscan.sources import load_bars, load_securities, read_table
from equiscan.sources.lists import listed_tickers


def _inspect(bars: DataFrame, securities: DataFrame, cfg: ScanConfig) -> DataFrame:
    return criteria_report(latest_bars(indicator_panel(bars, cfg)), securities, cfg).select(*INSPECT_COLUMNS)


def inspect_tickers(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """Bar count, latest-bar metrics and a verdict per screen rule for every ticker with bars and
    a security row."""
    return _inspect(load_bars(spark, tables_dir), load_securities(spark, tables_dir), cfg)


def inspect_ticker_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2026, 6, 30),
                         ticker: str | None = None, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """The inspector as of a past date: later bars play no part, securities are taken as they are now. With
    ``ticker``, only that one's row."""
    bars = load_bars(spark, tables_dir).where(F.col("date") <= F.lit(as_of))
    if ticker is not None:
        bars = bars.where(F.col("ticker") == ticker)
    return _inspect(bars, load_securities(spark, tables_dir), cfg)


def inspect_report(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """The inspector's printed form of :func:`inspect_tickers`."""
    return format_inspect_report(inspect_tickers(spark, tables_dir, cfg))


def inspect_listed_tickers(spark: SparkSession, tables_dir: str, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """The inspector for the tickers of the ticker list file only. The bars are narrowed to the
    listed tickers before the indicators (a semi join; indicators still see every bar of a
    listed ticker)."""
    listed = listed_tickers(read_table(spark, tables_dir, "ticker_list_lines"))
    bars = load_bars(spark, tables_dir).join(listed, "ticker", "left_semi")
    return _inspect(bars, load_securities(spark, tables_dir), cfg)


def ticker_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored bars, with sector and industry, of the tickers named in the list file."""
    listed = listed_tickers(read_table(spark, tables_dir, "ticker_list_lines"))
    secs = load_securities(spark, tables_dir, ["ticker", "sector", "industry"]).join(listed, "ticker", "left_semi")
    return load_bars(spark, tables_dir).join(secs, "ticker", "inner")
