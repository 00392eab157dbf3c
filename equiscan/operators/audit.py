"""The completeness audit of the bar store and the deletion of listed tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.config import AuditConfig


def flag_incomplete(coverage: DataFrame, cfg: AuditConfig = AuditConfig()) -> DataFrame:
    """Tickers whose first bar is more than ``min_age_days`` before ``as_of`` yet hold fewer than
    ``min_rows`` bars: old enough to be complete, but short."""
    age = F.datediff(F.lit(cfg.as_of), F.col("first_date"))
    return coverage.where((age > cfg.min_age_days) & (F.col("record_count") < cfg.min_rows)).select(
        "ticker", "first_date", "record_count")


def delete_tickers(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Bars of every ticker not in ``tickers`` (exact, case-sensitive match); an empty list
    removes nothing."""
    return bars.join(tickers.select("ticker"), "ticker", "left_anti")


def clear_bars(bars: DataFrame) -> DataFrame:
    """No rows, same schema."""
    return bars.where(F.lit(False))


def orphan_report(bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Tickers on one side only: ``bars_only`` with their bar count, ``dimension_only`` with 0."""
    counts = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("bar_count"))
    listed = securities.select("ticker").distinct().withColumn("_listed", F.lit(True))
    both = counts.join(listed, "ticker", "full")
    return both.where(F.col("bar_count").isNull() | F.col("_listed").isNull()).select(
        "ticker",
        F.when(F.col("_listed").isNull(), F.lit("bars_only")).otherwise(F.lit("dimension_only")).alias("side"),
        F.coalesce(F.col("bar_count"), F.lit(0)).cast("bigint").alias("bar_count"))
