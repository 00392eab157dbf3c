"""The ticker inspector: the latest bar's metrics and a verdict per screen rule, without the
percentile test, for every ticker at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscan.config import ScanConfig
from equiscan.operators import screen

INSPECT_COLUMNS = ["ticker", "bar_count", "date", "close", "ma200", "avg_dollar_volume",
                   "adr_percent", "gain_1m", "gain_3m", "gain_6m", "price_check", "volume_check",
                   "adr_check", "sector_check", "industry_check", "ma_check", "ma_reason"]


def verdict(ok: Column) -> Column:
    """PASS when ``ok`` is true; FAIL when false or NULL."""
    return F.when(F.coalesce(ok, F.lit(False)), F.lit("PASS")).otherwise(F.lit("FAIL"))


def criteria_report(latest: DataFrame, securities: DataFrame, cfg: ScanConfig = ScanConfig()) -> DataFrame:
    """``latest`` holds each ticker's last bar with indicators and ``bar_count``; tickers without
    a security row, or with fewer bars than the dollar-volume window, give no row."""
    joined = (latest.where(F.col("bar_count") >= F.lit(cfg.dollar_volume_window))
              .join(securities.select("ticker", "sector", "industry"), "ticker", "inner"))
    if cfg.use_ma_filter:
        ma_ok = F.coalesce(screen.trend_ok(cfg), F.lit(False))
        ma_check = verdict(ma_ok)
        ma_reason = F.when(ma_ok, F.lit("(Above MA or MA is N/A)")).otherwise(F.lit("(Below MA)"))
    else:
        ma_check, ma_reason = F.lit("INACTIVE"), F.lit("")
    return joined.select(
        "ticker", "bar_count", "date", "close", "ma200", "avg_dollar_volume", "adr_percent",
        "gain_1m", "gain_3m", "gain_6m",
        verdict(screen.price_ok(cfg)).alias("price_check"),
        verdict(screen.volume_ok(cfg)).alias("volume_check"),
        verdict(screen.adr_ok(cfg)).alias("adr_check"),
        verdict(screen.sector_ok(cfg)).alias("sector_check"),
        verdict(screen.industry_ok(cfg)).alias("industry_check"),
        ma_check.alias("ma_check"),
        ma_reason.alias("ma_reason"),
    )
