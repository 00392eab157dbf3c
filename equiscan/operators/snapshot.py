"""Per-ticker reductions of the indicator panel.

Both are grouped aggregates by ticker, so they reuse the panel's partitioning by ticker and add no
shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.operators.indicators import INDICATOR_COLUMNS
from equiscan.schemas import BAR_COLUMNS

SNAPSHOT_COLUMNS = [
    "close",
    "ma200",
    "avg_dollar_volume",
    "adr_percent",
    "gain_1m",
    "gain_3m",
    "gain_6m",
]


def last_non_null(c: str, order: str = "date"):
    """The value of ``c`` on the latest row where it is not NULL."""
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def market_snapshot(panel: DataFrame, key: str = "ticker") -> DataFrame:
    """One row per ticker holding each column's last non-null value, separately per column, so a
    row can mix dates: a NULL last close gives the previous close."""
    return panel.groupBy(key).agg(
        F.max("date").alias("date"), *[last_non_null(c).alias(c) for c in SNAPSHOT_COLUMNS]
    )


def latest_bars(panel: DataFrame, key: str = "ticker") -> DataFrame:
    """The literal last row of each ticker, NULLs included, with its bar count."""
    cols = [c for c in BAR_COLUMNS + INDICATOR_COLUMNS if c != key]
    return panel.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.col("date")).alias("_last"), F.count(F.lit(1)).alias("bar_count")
    ).select(key, *[F.col(f"_last.{c}").alias(c) for c in cols], "bar_count")
