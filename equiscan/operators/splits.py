"""Finds share splits in the stored bars and brings prices and volumes to today's share basis.

The store keeps a bar as it was first delivered, while the vendor restates the whole history after
a split. So the ratio of the stored to the vendor's latest open jumps at a split, together with
the stored price itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiscan.schemas import BAR_COLUMNS

#: A jump of the ratio between these bounds is a correction, not a split.
SMALLEST_SPLIT = (0.8, 1.2)


def with_splits(bars: DataFrame, latest: DataFrame) -> DataFrame:
    """Adds ``split``, the factor of the split that follows a bar (else null), and ``split_factor``, the
    product of the ticker's splits from that bar on (1 without any).

    ``latest`` holds the vendor's latest bar per ticker and date. Bars without a positive open on both
    sides say nothing about splits, but are adjusted with the others. The windows hold one ticker's
    bars, at most one per trading day."""
    vendor = latest.select("ticker", "date", F.col("open").alias("_vendor"))
    known = (F.col("open") > 0) & (F.col("_vendor") > 0) & ~F.isnan("open") & ~F.isnan("_vendor")
    rated = bars.join(vendor, ["ticker", "date"], "left").withColumn(
        "_at", F.when(known, F.struct((F.col("open") / F.col("_vendor")).alias("ratio"), "open")))
    # From the newest bar back, so that both frames grow by a row at a time.
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("date"))
    later = F.last("_at", ignorenulls=True).over(newest_first.rowsBetween(Window.unboundedPreceding, -1))
    jump, step = F.col("_at.ratio") / F.col("_later.ratio"), F.col("_at.open") / F.col("_later.open")
    low, high = SMALLEST_SPLIT
    is_split = ((jump >= high) | (jump <= low)) & (F.abs(F.ln(step / jump)) < F.abs(F.ln(step)))
    since = newest_first.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (rated.withColumn("_later", later).withColumn("split", F.when(is_split, jump))
            .withColumn("split_factor", F.coalesce(F.product("split").over(since), F.lit(1.0)))
            .drop("_vendor", "_at", "_later"))


def on_todays_basis(bars: DataFrame) -> DataFrame:
    """The bars of :func:`with_splits` with prices divided and volumes multiplied by ``split_factor``."""
    factor = F.col("split_factor")
    prices = {c: F.col(c) / factor for c in ("open", "high", "low", "close")}
    # A volume without a split stays exact, also above 2**53.
    volume = F.when(factor == 1, F.col("volume")).otherwise(F.round(F.col("volume") * factor).cast("bigint"))
    return bars.withColumns(prices | {"volume": volume}).select(*BAR_COLUMNS, "split_factor")
