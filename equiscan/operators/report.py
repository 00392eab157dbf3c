"""Printed forms of the scan and inspector results, and the watchlist line."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscan.functions import currency, percent

NOT_ENOUGH_DATA = "N/A (Not enough data)"


def format_scan_report(results: DataFrame) -> DataFrame:
    """Currency and percent strings for each selected ticker; a missing number prints ``N/A``."""
    return results.select(
        "rank",
        "ticker",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        currency("close", 2).alias("close"),
        percent("adr_percent").alias("adr_percent"),
        currency("avg_dollar_volume", 0).alias("avg_dollar_volume"),
        percent("gain_1m").alias("gain_1m"),
        percent("gain_3m").alias("gain_3m"),
        percent("gain_6m").alias("gain_6m"),
        "sector",
        "industry",
    )


def format_inspect_report(inspected: DataFrame) -> DataFrame:
    """The inspector's printed values: a missing moving average or gain reads
    ``N/A (Not enough data)``; the moving-average verdict carries its reason."""
    return inspected.select(
        "ticker",
        F.col("bar_count").cast("string").alias("bar_count"),
        currency("close", 2).alias("close"),
        currency("ma200", 2, NOT_ENOUGH_DATA).alias("ma200"),
        currency("avg_dollar_volume", 0).alias("avg_dollar_volume"),
        percent("adr_percent").alias("adr_percent"),
        percent("gain_1m", NOT_ENOUGH_DATA).alias("gain_1m"),
        percent("gain_3m", NOT_ENOUGH_DATA).alias("gain_3m"),
        percent("gain_6m", NOT_ENOUGH_DATA).alias("gain_6m"),
        "price_check",
        "volume_check",
        "adr_check",
        "sector_check",
        "industry_check",
        F.concat_ws(" ", "ma_check", "ma_reason").alias("ma_check"),
    )


def watchlist_lines(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One ``watchlist`` per value of ``by``: per asset class in ascending order, ``###<class>s`` followed by
    ``EXCHANGE:TICKER`` in rank order, all joined by commas. Without results there is no row. A line is
    one value by nature, so its two small levels are ordered in memory."""
    def joined(items: Column, text: Callable[[Column], Column]) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(items)), text), ",")

    item = F.struct("rank", F.concat_ws(":", "exchange", "ticker").alias("item"))
    per_class = results.groupBy(*by, "asset_class").agg(joined(item, lambda s: s["item"]).alias("items"))
    line = per_class.groupBy(*by).agg(joined(F.struct("asset_class", "items"), lambda s: F.concat(
        F.lit("###"), s["asset_class"], F.lit("s,"), s["items"])).alias("watchlist"))
    return line.where(F.col("watchlist") != "")


def watchlist(results: DataFrame, as_of: dt.date) -> DataFrame:
    """The selection's watchlist line with the name of its dated file, as ``(file_name, watchlist)``."""
    return watchlist_lines(results).select(F.lit(f"scan_results_{as_of.isoformat()}.txt").alias("file_name"), "watchlist")


def watchlist_history(results: DataFrame) -> DataFrame:
    """The same for every ``scan_date`` of a backtest."""
    name = F.concat(F.lit("scan_results_"), F.date_format("scan_date", "yyyy-MM-dd"), F.lit(".txt"))
    return watchlist_lines(results, ["scan_date"]).select("scan_date", name.alias("file_name"), "watchlist")
