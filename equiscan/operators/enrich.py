"""Filling sector and industry of the security dimension from profile lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscan.config import SECTOR_ERROR, SECTOR_NONE
from equiscan.schemas import SECURITY_COLUMNS


def needs_profile(sector: Column | None = None) -> Column:
    """Sector not looked up yet: NULL or exactly empty (a sector of spaces is not empty)."""
    s = sector if sector is not None else F.col("sector")
    return s.isNull() | (s == "")


def missing_profiles(securities: DataFrame) -> DataFrame:
    return securities.where(needs_profile()).select("ticker")


def chosen_profiles(parsed: DataFrame) -> DataFrame:
    """Per ticker, the pair to apply: the first lookup (by fetch time) whose sector is neither
    NULL nor empty, else the last lookup. A grouped aggregate, combined map-side."""
    pair = F.struct(F.col("sector").alias("sector"), F.col("industry").alias("industry"))
    useful = ~needs_profile()
    return parsed.groupBy("ticker").agg(
        F.min_by(pair, F.when(useful, F.col("fetched_at"))).alias("_first"),
        F.max_by(pair, F.col("fetched_at")).alias("_last"),
    ).select("ticker", F.coalesce("_first", "_last").alias("_p"))


def apply_profiles(securities: DataFrame, parsed: DataFrame) -> DataFrame:
    """Overwrites sector and industry together on rows that need a profile and have a lookup;
    every other row keeps all its values."""
    chosen = chosen_profiles(parsed)
    t = securities.join(chosen, "ticker", "left")
    take = needs_profile() & F.col("_p").isNotNull()
    return t.select(
        "ticker", "exchange", "asset_class",
        F.when(take, F.col("_p.sector")).otherwise(F.col("sector")).alias("sector"),
        F.when(take, F.col("_p.industry")).otherwise(F.col("industry")).alias("industry"),
    ).select(*SECURITY_COLUMNS)


def enrichment_progress(securities: DataFrame) -> DataFrame:
    """Securities and funds per profile state; always the four states."""
    s = F.col("sector")
    state = (F.when(needs_profile(), F.lit("missing")).when(s == SECTOR_NONE, F.lit("none"))
             .when(s == SECTOR_ERROR, F.lit("error")).otherwise(F.lit("filled")))
    t = securities.select(state.alias("state"), (F.col("asset_class") == "Fund").alias("fund"))
    states = ["missing", "filled", "none", "error"]
    aggs = []
    for name in states:
        aggs += [F.count_if(F.col("state") == name).alias(f"{name}_n"),
                 F.count_if((F.col("state") == name) & F.coalesce(F.col("fund"), F.lit(False))).alias(f"{name}_f")]
    stacked = ", ".join(f"'{n}', {n}_n, {n}_f" for n in states)
    return t.agg(*aggs).selectExpr(f"stack({len(states)}, {stacked}) AS (state, securities, funds)").select(
        "state", F.col("securities").cast("bigint"), F.col("funds").cast("bigint"))
