"""Landed vendor deliveries.

Each download request returns bars for a batch of tickers from a start date to the fetch day, so
the same bar arrives in many deliveries; the latest delivery that carries an open wins.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.functions import nan_to_null

VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]
WIDE_FIELDS = ["Open", "High", "Low", "Close", "Volume"]


def has_open(c: str = "open"):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def _conformed_values() -> list:
    return [
        nan_to_null("open").alias("open"),
        nan_to_null("high").alias("high"),
        nan_to_null("low").alias("low"),
        nan_to_null("close").alias("close"),
        nan_to_null("volume").cast("bigint").alias("volume"),
    ]


def conform_vendor_bars(vendor: DataFrame, as_of: dt.date | None = None,
                        since: dt.date | None = None, distinct: bool = True) -> DataFrame:
    """Vendor rows in the store's bar shape: rows without an open dropped, NaN as NULL, the date
    as the bar's calendar day, volume truncated to BIGINT, one row per request, ticker and date
    (exact copies of a landed response count once). With ``as_of``, bars after it are skipped
    at the scan; with ``since``, bars before it. Exact copies stay without ``distinct``, which spares
    a shuffle of all rows where a later step ignores them."""
    if as_of is not None:
        vendor = vendor.where(F.col("bar_time") < F.lit(as_of + dt.timedelta(days=1)))
    if since is not None:
        vendor = vendor.where(F.col("bar_time") >= F.lit(since))
    rows = vendor.where(has_open()).select(
        "request_id", "fetched_at", "ticker", F.to_date("bar_time").alias("date"), *_conformed_values())
    return rows.dropDuplicates(["request_id", "ticker", "date"]) if distinct else rows


def latest_vendor_bars(conformed: DataFrame, deliveries: bool = True) -> DataFrame:
    """One bar per ticker and day: the latest delivery (greatest ``fetched_at``, then
    ``request_id``) with an open. The column ``deliveries`` counts the requests that delivered it;
    it can be left out. Exact copies of rows change nothing.

    A grouped ``max`` of a struct, so it combines map-side: a ticker delivered in every run
    costs one partial row per task and day, not one row per delivery in the shuffle."""
    winner = F.max(F.struct("fetched_at", "request_id", *VALUE_COLUMNS)).alias("_w")
    counted = [F.size(F.collect_set("request_id")).cast("bigint").alias("deliveries")] if deliveries else []
    return conformed.groupBy("ticker", "date").agg(winner, *counted).select(
        "ticker", "date", *[F.col(f"_w.{c}").alias(c) for c in VALUE_COLUMNS],
        F.col("_w.fetched_at").alias("fetched_at"), F.col("_w.request_id").alias("request_id"),
        *(["deliveries"] if deliveries else []))


def vendor_restatements(conformed: DataFrame) -> DataFrame:
    """Bars delivered by two or more requests with differing values (NULL equals only NULL):
    intraday partial bars, corrections and split-adjusted history."""
    values = F.struct(*VALUE_COLUMNS)
    per_bar = conformed.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(values).alias("versions"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min("close").alias("close_min"),
        F.max("close").alias("close_max"),
    )
    return per_bar.where((F.col("deliveries") >= 2) & (F.col("versions") >= 2))


def unpivot_frame(wide: pd.DataFrame, time_col: str = "bar_time") -> pd.DataFrame:
    """One request's frame as the download client returns it, with a column ``<Field>_<ticker>`` for each
    field and ticker, back to one row per bar time and ticker. Cells without an open give no row.

    A request holds a few hundred tickers, so its frame fits a task; use it in ``applyInPandas``."""
    columns = [c for c in wide.columns if c.partition("_")[0] in WIDE_FIELDS and "_" in c]
    long = wide.set_index(time_col)[columns]
    long.columns = pd.MultiIndex.from_tuples([tuple(c.lower().split("_", 1)[:1]) + (c.split("_", 1)[1],) for c in columns],
                                             names=["field", "ticker"])
    if columns:
        long = long.stack("ticker", future_stack=True)
    return long.reindex(columns=VALUE_COLUMNS).dropna(subset=["open"]).reset_index().reindex(
        columns=["ticker", time_col, *VALUE_COLUMNS])


def conform_unpivoted(long: DataFrame) -> DataFrame:
    """Unpivoted rows in the store's bar shape, keyed by request, ticker and date."""
    return long.select("request_id", "ticker", F.to_date("bar_time").alias("date"), *_conformed_values())
