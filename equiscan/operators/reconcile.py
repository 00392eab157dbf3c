"""Comparisons of bar stores: with the vendor's latest values, and of two ways to refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscan.operators.freshness import last_bar_dates
from equiscan.schemas import BAR_COLUMNS
from equiscan.sources.vendor import latest_vendor_bars

VALUES = BAR_COLUMNS[2:]


def compare_stores(stored: DataFrame, one: DataFrame, other: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Two stores that hold the bars ``stored`` and, beside them, ``one`` and ``other``: per bar an outcome
    (``same``, ``different``, or ``<name>_only``) and both stores' values. Two nulls are equal.

    The bars held by both are not compared, so only what was added is moved."""
    a, b = names

    def values(name: str, frame: str | None) -> list[Column]:
        return [F.col(f"{frame}.{v}" if frame else v).alias(f"{name}_{v}") for v in VALUES]

    both = stored.select("ticker", "date", F.lit("same").alias("outcome"), *values(a, None), *values(b, None))
    x, y = (rows.select("ticker", "date", F.struct(*VALUES).alias(n)) for rows, n in ((one, a), (other, b)))
    equal = F.lit(True)
    for v in VALUES:
        equal = equal & F.col(f"{a}.{v}").eqNullSafe(F.col(f"{b}.{v}"))
    outcome = (F.when(F.col(b).isNull(), f"{a}_only").when(F.col(a).isNull(), f"{b}_only")
               .when(equal, "same").otherwise("different"))
    added = x.join(y, ["ticker", "date"], "full").select(
        "ticker", "date", outcome.alias("outcome"), *values(a, a), *values(b, b))
    return both.unionByName(added)


def reconcile_store(bars: DataFrame, conformed: DataFrame) -> DataFrame:
    """Per ticker with stored and vendor bars, how its history differs from the vendor's latest closes:
    dates ``compared`` and ``differing`` with the first and last of these and the ratio of the closes
    there, and vendor dates up to the last stored one that the store is ``missing``.

    A refresh appends only later dates, so such tickers stay wrong until they are loaded anew. Vendor rows
    of tickers without stored bars leave before the rest is reduced to one bar a day."""
    held = conformed.join(last_bar_dates(bars), "ticker")
    latest = latest_vendor_bars(held.where(F.col("date") <= F.col("last_date")), deliveries=False)
    sides = latest.select("ticker", "date", F.col("close").alias("_vendor")).join(
        bars.select("ticker", "date", F.col("close").alias("_stored"), F.lit(True).alias("_held")), ["ticker", "date"], "left")
    differs = F.when(F.col("_stored") != F.col("_vendor"), F.col("date"))
    found = sides.groupBy("ticker").agg(
        F.count(F.col("_stored") + F.col("_vendor")).alias("compared"), F.count(differs).alias("differing"),
        F.min(differs).alias("first_differing"), F.max(differs).alias("last_differing"),
        F.max_by(F.try_divide("_stored", "_vendor"), differs).alias("last_ratio"),
        F.count_if(F.col("_held").isNull()).alias("missing"))
    # Tickers whose vendor bars are all newer than the stored ones have nothing to compare.
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("compared", "differing", "missing")]
    return held.select("ticker").distinct().join(found, "ticker", "left").select(
        "ticker", counts[0], counts[1], "first_differing", "last_differing", "last_ratio", counts[2])


def needs_reload(report: DataFrame) -> DataFrame:
    """The tickers of :func:`reconcile_store` that differ from the vendor or miss bars."""
    return report.where((F.col("differing") > 0) | (F.col("missing") > 0)).select("ticker")
