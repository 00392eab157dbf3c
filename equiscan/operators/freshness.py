"""Per-ticker history facts of the bar store, and the refresh plan derived from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.functions import required_date

NEW, STALE, CURRENT = "new", "stale", "current"
STATUSES = (NEW, STALE, CURRENT)


def last_bar_dates(bars: DataFrame, tickers: DataFrame | None = None) -> DataFrame:
    """Latest stored date per ticker, optionally only for ``tickers`` (a semi join)."""
    if tickers is not None:
        bars = bars.join(tickers.select("ticker"), "ticker", "left_semi")
    return bars.groupBy("ticker").agg(F.max("date").alias("last_date"))


def history_coverage(bars: DataFrame) -> DataFrame:
    """First and last date and row count per ticker; rows with missing prices count."""
    return bars.groupBy("ticker").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("record_count"))


def classify_freshness(securities: DataFrame, last_dates: DataFrame, as_of: dt.date) -> DataFrame:
    """Every security as ``new`` (no bars), ``stale`` (last bar before the required date) or
    ``current``. Bars of tickers outside the dimension play no part."""
    need = required_date(as_of)
    last = F.col("last_date")
    return securities.select("ticker").join(last_dates, "ticker", "left").select(
        "ticker", "last_date",
        F.when(last.isNull(), F.lit(NEW)).when(last < F.lit(need), F.lit(STALE))
        .otherwise(F.lit(CURRENT)).alias("status"))


def plan_fetch(freshness: DataFrame, as_of: dt.date, backfill_days: int) -> DataFrame:
    """Start date of the download per new or stale ticker: ``as_of - backfill_days`` for a new
    one, the day after its last bar for a stale one. Current tickers are omitted."""
    start = F.when(F.col("status") == NEW, F.lit(as_of - dt.timedelta(days=backfill_days))).otherwise(
        F.date_add(F.col("last_date"), 1))
    return freshness.where(F.col("status") != CURRENT).select(
        "ticker", "status", "last_date", start.alias("start_date"))


def newer_than_stored(rows: DataFrame, last_dates: DataFrame) -> DataFrame:
    """The rows dated after their ticker's last stored date; all rows of a ticker without one."""
    stored = (rows["ticker"] == last_dates["ticker"]) & (rows["date"] <= last_dates["last_date"])
    return rows.join(last_dates, stored, "left_anti")
