"""Checks of the security dimension against the rules its writers keep."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscan.config import ASSET_CLASSES, EXCHANGES


class InvalidSecurities(ValueError):
    """Raised when the security dimension breaks a rule."""


def validate_securities(securities: DataFrame) -> DataFrame:
    """(ticker, rule, rows) per broken rule: ``symbol`` (empty, or containing ``$``, ``.`` or
    white space), ``exchange``, ``asset_class`` (not an allowed value) and ``duplicate`` (the
    ticker is on more than one row). A clean table gives no rows."""
    t = F.col("ticker")
    bad_symbol = F.coalesce(
        (t == "") | t.contains("$") | t.contains(".") | t.rlike(r"[\s\p{Z}]"), F.lit(True))
    checks = F.array(
        F.when(bad_symbol, F.lit("symbol")),
        F.when(~F.coalesce(F.col("exchange").isin(*EXCHANGES), F.lit(False)), F.lit("exchange")),
        F.when(~F.coalesce(F.col("asset_class").isin(*ASSET_CLASSES), F.lit(False)), F.lit("asset_class")),
    )
    per_rule = (securities.select("ticker", F.explode(checks).alias("rule"))
                .where(F.col("rule").isNotNull())
                .groupBy("ticker", "rule").agg(F.count(F.lit(1)).alias("rows")))
    duplicates = (securities.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"))
                  .where(F.col("rows") > 1).select("ticker", F.lit("duplicate").alias("rule"), "rows"))
    return per_rule.unionByName(duplicates)


def validate_bars(bars: DataFrame) -> DataFrame:
    """One row per bar and rule it breaks: ``missing`` (a value is null), ``price`` (a price is not
    positive), ``range`` (high below low, or open or close outside of them) and ``volume`` (negative).
    ``later_bars`` tells how far back in the ticker's rolling windows the bar lies."""
    o, h, low, c, v = (F.col(x) for x in ("open", "high", "low", "close", "volume"))

    def any_of(*tests: Column) -> Column:
        return reduce(Column.__or__, [F.coalesce(t, F.lit(False)) for t in tests])

    rules = {"missing": any_of(*[x.isNull() for x in (o, h, low, c, v)]),
             "price": any_of(*[x <= 0 for x in (o, h, low, c)]),
             "range": any_of(h < low, o > h, c > h, o < low, c < low), "volume": any_of(v < 0)}
    later = Window.partitionBy("ticker").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    broken = F.array_compact(F.array(*[F.when(test, F.lit(rule)) for rule, test in rules.items()]))
    return bars.withColumn("later_bars", F.count("*").over(later)).select(
        "ticker", "date", F.explode(broken).alias("rule"), "open", "high", "low", "close", "volume", "later_bars")


def assert_valid_securities(securities: DataFrame) -> None:
    """Fails the job when the dimension breaks any rule."""
    report = validate_securities(securities)
    if not report.isEmpty():
        sample = [tuple(r) for r in report.limit(20).collect()]
        raise InvalidSecurities(f"security dimension breaks its rules, e.g. {sample}")
