"""The incremental bar refresh.

For one ``as_of`` day: every security is ``new`` (no stored bars; load from ``as_of`` minus the
backfill), ``stale`` (load from the day after its last bar) or ``current`` (nothing). For each
ticker and day in its window, the latest vendor delivery with an open is appended. Appended rows
are strictly newer than the ticker's stored bars, so a rerun after appending yields nothing and
stored bars are never restated.

Plan shape: vendor rows from the plan's earliest start date on (a bound pushed to the scan) are joined to
the per-security plan, a frame the size of the security dimension, so that only rows inside their
ticker's own window go on. These are reduced to one winning bar per ticker and day, by a grouped max that
combines map-side, so a ticker delivered in every run does not skew the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.config import AuditConfig, RefreshConfig
from equiscan.operators.audit import delete_tickers, flag_incomplete
from equiscan.operators.freshness import (
    CURRENT,
    STATUSES,
    classify_freshness,
    history_coverage,
    last_bar_dates,
    plan_fetch,
)
from equiscan.schemas import BAR_COLUMNS
from equiscan.session import pin
from equiscan.sources.vendor import conform_vendor_bars, has_open, latest_vendor_bars


@dataclass
class RefreshStages:
    freshness: DataFrame
    plan: DataFrame
    rows: DataFrame


def refresh_stages(bars: DataFrame, securities: DataFrame, vendor: DataFrame,
                   cfg: RefreshConfig = RefreshConfig()) -> RefreshStages:
    """The refresh's frames. The freshness (one row per security) is pinned. Vendor rows meet the plan
    before they are reduced, so only rows that a ticker's own start date asks for are shuffled,
    however old the start date of some long-delisted ticker is."""
    freshness = pin(classify_freshness(securities, last_bar_dates(bars), cfg.as_of))
    plan = plan_fetch(freshness, cfg.as_of, cfg.backfill_days)
    earliest = plan.agg(F.min("start_date")).first()[0]
    conformed = conform_vendor_bars(vendor, cfg.as_of, since=earliest, distinct=False)
    asked = conformed.join(plan.select("ticker", "start_date"), "ticker").where(F.col("date") >= F.col("start_date"))
    return RefreshStages(freshness, plan, latest_vendor_bars(asked, deliveries=False))


def refresh_bars(bars: DataFrame, securities: DataFrame, vendor: DataFrame,
                 cfg: RefreshConfig = RefreshConfig()) -> DataFrame:
    """The rows to append to the store."""
    return refresh_stages(bars, securities, vendor, cfg).rows.select(*BAR_COLUMNS)


def store_after_refresh(bars: DataFrame, appended: DataFrame) -> DataFrame:
    """The store with the appended rows; keys never collide because appended rows are newer."""
    return bars.select(*BAR_COLUMNS).unionByName(appended.select(*BAR_COLUMNS))


def refresh_summary(stages: RefreshStages) -> DataFrame:
    """Securities, securities with appended rows, and appended rows per status; three rows."""
    per_ticker = stages.rows.groupBy("ticker").agg(F.count(F.lit(1)).alias("_rows"))
    t = stages.freshness.join(per_ticker, "ticker", "left")
    aggs = []
    for s in STATUSES:
        is_s = F.col("status") == s
        aggs += [F.count_if(is_s).alias(f"{s}_t"),
                 F.count_if(is_s & F.col("_rows").isNotNull()).alias(f"{s}_w"),
                 F.coalesce(F.sum(F.when(is_s, F.col("_rows"))), F.lit(0)).alias(f"{s}_r")]
    stacked = ", ".join(f"'{s}', {s}_t, {s}_w, {s}_r" for s in STATUSES)
    return t.agg(*aggs).selectExpr(
        f"stack({len(STATUSES)}, {stacked}) AS (status, tickers, tickers_with_rows, rows)"
    ).select("status", *[F.col(c).cast("bigint").alias(c) for c in ("tickers", "tickers_with_rows", "rows")])


def refresh_dropped_rows(stages: RefreshStages, vendor: DataFrame, cfg: RefreshConfig = RefreshConfig()) -> DataFrame:
    """Every distinct vendor row (request, ticker, day) that the refresh does not append, with the
    first reason that applies: ``not_listed``, ``no_open``, ``current``, ``out_of_window`` or
    ``superseded``.

    Vendor rows are shuffled by their whole key, once for dropping copies and for leaving out the appended
    rows, so a ticker delivered in every run is spread. What is known of a ticker is one small row.
    """
    key = ["request_id", "ticker", "date"]
    rows = (vendor.select("request_id", "fetched_at", "ticker", F.to_date("bar_time").alias("date"),
                          has_open().alias("_has_open"))
            .dropDuplicates(key).join(stages.rows.select(*key), key, "left_anti"))
    starts = stages.plan.select("ticker", "start_date")
    known = stages.freshness.select("ticker", "status").join(starts, "ticker", "left")
    in_window = F.col("date").between(F.col("start_date"), F.lit(cfg.as_of))
    reason = (F.when(F.col("status").isNull(), F.lit("not_listed"))
              .when(~F.col("_has_open"), F.lit("no_open"))
              .when(F.col("status") == CURRENT, F.lit("current"))
              .when(~in_window, F.lit("out_of_window"))
              .otherwise(F.lit("superseded")))
    return rows.join(known, "ticker", "left").select("request_id", "fetched_at", "ticker", "date", reason.alias("reason"))


def check_append_batch(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys of a batch that conflict with the store (``stored``) or repeat within the batch
    (``repeated``), with the number of batch rows holding the key."""
    keys = batch.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("copies"))
    # Only stored keys the batch also holds are kept (a semi-join filters the store as it is
    # scanned), so the store is never deduplicated as a whole.
    held = (stored.select("ticker", "date").join(keys.select("ticker", "date"), ["ticker", "date"], "left_semi")
            .distinct().withColumn("_stored", F.lit(True)))
    t = keys.join(held, ["ticker", "date"], "left")
    reason = F.when(F.col("_stored"), F.lit("stored")).when(F.col("copies") > 1, F.lit("repeated"))
    return t.select("ticker", "date", reason.alias("reason"), "copies").where(F.col("reason").isNotNull())


# ---------------------------------------------------------------------------------------------
# Audit and repair

def audit_flags(bars: DataFrame, cfg: AuditConfig = AuditConfig()) -> DataFrame:
    return flag_incomplete(history_coverage(bars), cfg)


def audit_and_repair(bars: DataFrame, cfg: AuditConfig = AuditConfig()) -> tuple[DataFrame, DataFrame]:
    """(flagged tickers, remaining bars): the bars of flagged tickers are removed so the next
    refresh loads them as new."""
    flagged = audit_flags(bars, cfg)
    return flagged, delete_tickers(bars, flagged)
