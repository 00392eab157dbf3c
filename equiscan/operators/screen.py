"""The momentum screen over per-ticker snapshots.

Predicates are Column expressions so the inspector's verdicts and the funnel counts use exactly
the rules the screen applies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscan.config import ScanConfig
from equiscan.operators.quantiles import QuantileSpec, approx_quantiles, exact_quantiles
from equiscan.operators.ranking import number_rows

GAIN_COLUMNS = ["gain_1m", "gain_3m", "gain_6m"]
THRESHOLD_COLUMNS = ["gain_1m_threshold", "gain_3m_threshold", "gain_6m_threshold"]
COUNT_COLUMNS = ["n_1m", "n_3m", "n_6m"]


def attach_securities(snapshot: DataFrame, securities: DataFrame) -> DataFrame:
    """Inner join on ticker: tickers missing from the dimension drop out."""
    return snapshot.join(securities, "ticker", "inner")


def volume_ok(cfg: ScanConfig) -> Column:
    return F.col("avg_dollar_volume") >= F.lit(cfg.min_avg_dollar_volume)


def adr_ok(cfg: ScanConfig) -> Column:
    return F.col("adr_percent") >= F.lit(cfg.min_adr_percent)


def price_ok(cfg: ScanConfig) -> Column:
    return F.col("close") >= F.lit(cfg.min_close)


def base_ok(cfg: ScanConfig) -> Column:
    """Liquidity, range and price minimums; a missing value fails (the result is NULL)."""
    return volume_ok(cfg) & adr_ok(cfg) & price_ok(cfg)


def not_listed(c: str, values: Sequence[str]) -> Column:
    """True unless ``c`` is exactly one of ``values``; NULL is kept, an empty list keeps all."""
    if not values:
        return F.lit(True)
    return ~F.coalesce(F.col(c).isin(list(values)), F.lit(False))


def sector_ok(cfg: ScanConfig) -> Column:
    return not_listed("sector", cfg.excluded_sectors)


def industry_ok(cfg: ScanConfig) -> Column:
    return not_listed("industry", cfg.excluded_industries)


def exclusions_ok(cfg: ScanConfig) -> Column:
    return sector_ok(cfg) & industry_ok(cfg)


def trend_ok(cfg: ScanConfig) -> Column:
    """Close at or above the moving average, or no moving average yet; always true when the
    filter is off."""
    if not cfg.use_ma_filter:
        return F.lit(True)
    return F.coalesce(F.col("close") >= F.col("ma200"), F.col("ma200").isNull())


def candidate_ok(cfg: ScanConfig) -> Column:
    return F.coalesce(base_ok(cfg), F.lit(False)) & exclusions_ok(cfg) & trend_ok(cfg)


def screen_candidates(joined: DataFrame, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    return joined.where(candidate_ok(cfg))


def threshold_specs(cfg: ScanConfig) -> list[QuantileSpec]:
    return [QuantileSpec(t, g, p) for t, g, (_, _, p) in zip(THRESHOLD_COLUMNS, GAIN_COLUMNS, cfg.horizons())]


def _rename_counts(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({f"{t}_n": n for t, n in zip(THRESHOLD_COLUMNS, COUNT_COLUMNS)})


def gain_thresholds(candidates: DataFrame, cfg: ScanConfig = ScanConfig(),
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact interpolated percentile of each gain over the candidates, with the value counts."""
    q = exact_quantiles(candidates, threshold_specs(cfg), group_cols)
    return _rename_counts(q).select(*group_cols, *THRESHOLD_COLUMNS, *COUNT_COLUMNS)


def approx_gain_thresholds(candidates: DataFrame, cfg: ScanConfig = ScanConfig(),
                           group_cols: Sequence[str] = (), accuracy: int = 1_000) -> DataFrame:
    """Like :func:`gain_thresholds`, from bounded-size sketches in a single pass."""
    q = approx_quantiles(candidates, threshold_specs(cfg), group_cols, accuracy)
    return _rename_counts(q).select(*group_cols, *THRESHOLD_COLUMNS, *COUNT_COLUMNS)


def with_thresholds(candidates: DataFrame, thresholds: DataFrame,
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """Adds the thresholds of each candidate's group. Without groups the single threshold row
    becomes literals. Groups are scan dates and settings, a few thousand at most, so they are broadcast."""
    g = list(group_cols)
    cols = [*g, *THRESHOLD_COLUMNS]
    if g:
        return candidates.join(F.broadcast(thresholds.select(*cols)), g, "inner")
    row = thresholds.first()
    return candidates.withColumns(
        {t: F.lit(row[t] if row is not None else None).cast("double") for t in THRESHOLD_COLUMNS})


def reaches(gain: str, threshold: str) -> Column:
    """Gain at or above the threshold; NULL on either side fails."""
    return F.coalesce(F.col(gain) >= F.col(threshold), F.lit(False))


def any_horizon() -> Column:
    """One horizon is enough; a single predicate, so no union or dedupe is needed."""
    out = F.lit(False)
    for g, t in zip(GAIN_COLUMNS, THRESHOLD_COLUMNS):
        out = out | reaches(g, t)
    return out


def select_leaders(candidates: DataFrame, thresholds: DataFrame,
                   group_cols: Sequence[str] = ()) -> DataFrame:
    return with_thresholds(candidates, thresholds, group_cols).where(any_horizon())


def rank_order() -> list[Column]:
    """Gain over one month, highest first and missing last, ties broken by ticker."""
    return [F.col("gain_1m").desc_nulls_last(), F.col("ticker").asc()]


def rank_results(selected: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    return number_rows(selected, rank_order(), group_cols, "rank")


def horizon_leaders(candidates: DataFrame, thresholds: DataFrame,
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per candidate and horizon whose gain reaches that horizon's threshold."""
    g = list(group_cols)
    with_t = with_thresholds(candidates, thresholds, g)
    cells = [F.when(reaches(gc, t), F.struct(F.lit(h).alias("horizon"), F.col(gc).alias("gain"),
                                               F.col(t).alias("threshold")))
             for gc, t, h in zip(GAIN_COLUMNS, THRESHOLD_COLUMNS, ["1m", "3m", "6m"])]
    return (with_t.select(*g, "ticker", F.explode(F.array(*cells)).alias("_l"))
            .where(F.col("_l").isNotNull())
            .select(*g, "ticker", "_l.horizon", "_l.gain", "_l.threshold"))
