"""The security dimension built from the two exchange directories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscan.config import DIRECTORY_FOOTER, OTHER_EXCHANGE_CODES

NASDAQ, OTHER = "nasdaq", "other"


def classify_asset(etf: Column) -> Column:
    """``Fund`` when the ETF flag is exactly ``Y``; ``Stock`` otherwise, NULL included."""
    return F.when(F.coalesce(etf == "Y", F.lit(False)), F.lit("Fund")).otherwise(F.lit("Stock"))


def _venue(code: Column) -> Column:
    lookup = F.create_map(*[F.lit(x) for kv in OTHER_EXCHANGE_CODES.items() for x in kv])
    return F.try_element_at(lookup, code)


def listing_lines(nasdaq: DataFrame, other: DataFrame) -> DataFrame:
    """Every line of both files as (source, line_no, symbol, exchange, asset_class); exchange is
    NULL for an other-file line whose venue code is not kept."""
    a = nasdaq.select(F.lit(NASDAQ).alias("source"), "line_no", F.col("symbol").alias("symbol"),
                      F.lit("NASDAQ").alias("exchange"), classify_asset(F.col("etf")).alias("asset_class"))
    b = other.select(F.lit(OTHER).alias("source"), "line_no", F.col("act_symbol").alias("symbol"),
                     _venue(F.col("exchange")).alias("exchange"), classify_asset(F.col("etf")).alias("asset_class"))
    return a.unionByName(b)


def listing_candidates(lines: DataFrame) -> DataFrame:
    """Lines on a kept venue, symbols as they are, before cleaning and dedupe."""
    return lines.where(F.col("exchange").isNotNull()).select(
        "source", "line_no", F.col("symbol").alias("ticker"), "exchange", "asset_class")


def bad_symbol(symbol: Column) -> Column:
    """A preferred ($), class or unit (.) symbol, or the file footer."""
    return symbol.contains("$") | symbol.contains(".") | symbol.contains(DIRECTORY_FOOTER)


def _precedence() -> Column:
    """NASDAQ lines win over other-file lines, then the earlier line."""
    return F.struct(F.when(F.col("source") == NASDAQ, 0).otherwise(1).alias("_src"), F.col("line_no"))


def _clean(candidates: DataFrame) -> DataFrame:
    t = F.col("ticker")
    return candidates.where(t.isNotNull() & (t != "") & ~bad_symbol(t))


def winning_lines(candidates: DataFrame) -> DataFrame:
    """One line per distinct ticker (case-sensitive), by precedence. A grouped min of a struct,
    so repeated symbols combine map-side."""
    best = F.min(F.struct(_precedence().alias("_p"), "source", "exchange", "asset_class")).alias("_b")
    return _clean(candidates).groupBy("ticker").agg(best).select(
        "ticker", F.col("_b.source").alias("source"), F.col("_b._p.line_no").alias("line_no"),
        F.col("_b.exchange").alias("exchange"), F.col("_b.asset_class").alias("asset_class"))


def build_universe(candidates: DataFrame) -> DataFrame:
    """The security dimension: one row per ticker, sector and industry not looked up yet."""
    return winning_lines(candidates).select(
        "ticker", "exchange", "asset_class",
        F.lit(None).cast("string").alias("sector"), F.lit(None).cast("string").alias("industry"))


def rejected_listings(lines: DataFrame) -> DataFrame:
    """Every line that does not become a security, with the first reason: ``venue``,
    ``no_symbol``, ``bad_symbol`` or ``duplicate``."""
    winners = winning_lines(listing_candidates(lines)).select(
        "source", "line_no", F.lit(True).alias("_won"))
    s = F.col("symbol")
    reason = (F.when(F.col("exchange").isNull(), F.lit("venue"))
              .when(s.isNull() | (s == ""), F.lit("no_symbol"))
              .when(bad_symbol(s), F.lit("bad_symbol"))
              .when(F.col("_won").isNull(), F.lit("duplicate")))
    return (lines.join(winners, ["source", "line_no"], "left")
            .select("source", "line_no", "symbol", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def universe_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """Tickers added, removed, or changed in exchange or asset class between two dimensions."""
    n = new.select("ticker", F.col("exchange").alias("new_exchange"),
                   F.col("asset_class").alias("new_asset_class"), F.lit(True).alias("_n"))
    o = old.select("ticker", F.col("exchange").alias("old_exchange"),
                   F.col("asset_class").alias("old_asset_class"), F.lit(True).alias("_o"))
    t = n.join(o, "ticker", "full")
    same = (F.col("new_exchange").eqNullSafe(F.col("old_exchange"))
            & F.col("new_asset_class").eqNullSafe(F.col("old_asset_class")))
    change = (F.when(F.col("_o").isNull(), F.lit("added")).when(F.col("_n").isNull(), F.lit("removed"))
              .when(~same, F.lit("changed")))
    return t.select("ticker", change.alias("change"), "old_exchange", "new_exchange",
                    "old_asset_class", "new_asset_class").where(F.col("change").isNotNull())
