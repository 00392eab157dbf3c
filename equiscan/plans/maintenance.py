"""Repeated audit, delete and refresh rounds until the store stops changing.

The store of round k is kept as ``base`` (the bars the job started from, never rewritten) minus
the ``removed`` tickers plus the ``added`` rows. Only those two small frames and the per-ticker
coverage change between rounds, and each is pinned in the checkpoint folder, so a round costs
work in proportion to what it changes and the lineage stays short however many rounds run.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.config import AuditConfig, RefreshConfig
from equiscan.operators.audit import flag_incomplete
from equiscan.operators.freshness import classify_freshness, history_coverage, plan_fetch
from equiscan.schemas import BAR_COLUMNS
from equiscan.session import pin
from equiscan.sources.vendor import conform_vendor_bars, latest_vendor_bars

@dataclass
class RepairResult:
    rounds: int
    first_flagged: DataFrame
    store: DataFrame
    coverage: DataFrame
    report: DataFrame


def _merge_coverage(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).groupBy("ticker").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.sum("record_count").cast("bigint").alias("record_count"))


def _same_rows(x: DataFrame, y: DataFrame) -> bool:
    return x.exceptAll(y).isEmpty() and y.exceptAll(x).isEmpty()


def repair_until_stable(bars: DataFrame, securities: DataFrame, vendor: DataFrame,
                        audit: AuditConfig = AuditConfig(), refresh: RefreshConfig = RefreshConfig()) -> RepairResult:
    """Rounds of audit (flag short histories), delete (their bars) and refresh (append the new
    rows) until a round leaves the store as it found it."""
    base = bars.select(*BAR_COLUMNS)
    base_cov = pin(history_coverage(base))
    secs = securities.select("ticker")
    listed = conform_vendor_bars(vendor, refresh.as_of, distinct=False).join(secs, "ticker", "left_semi")
    latest = pin(latest_vendor_bars(listed, deliveries=False))
    removed = base.select("ticker").where(F.lit(False))
    added = base.where(F.lit(False))
    first_flagged = None
    for rounds in count(1):
        coverage = _merge_coverage(base_cov.join(removed, "ticker", "left_anti"), history_coverage(added))
        flagged = pin(flag_incomplete(coverage, audit))
        if first_flagged is None:
            first_flagged = flagged
        deleted = (base.join(removed, "ticker", "left_anti").unionByName(added)
                   .join(flagged.select("ticker"), "ticker", "left_semi"))
        kept_cov = coverage.join(flagged, "ticker", "left_anti")
        freshness = classify_freshness(secs, kept_cov.select("ticker", "last_date"), refresh.as_of)
        plan = plan_fetch(freshness, refresh.as_of, refresh.backfill_days)
        appended = (latest.join(plan.select("ticker", "start_date"), "ticker", "inner")
                    .where((F.col("date") >= F.col("start_date")) & (F.col("date") <= F.lit(refresh.as_of)))
                    .select(*BAR_COLUMNS))
        appended = pin(appended)
        unchanged = _same_rows(deleted, appended)
        removed = pin(removed.unionByName(flagged.select("ticker")).distinct())
        added = pin(added.join(flagged.select("ticker"), "ticker", "left_anti").unionByName(appended))
        if unchanged:
            break
    store = base.join(removed, "ticker", "left_anti").unionByName(added)
    final_cov = pin(_merge_coverage(base_cov.join(removed, "ticker", "left_anti"), history_coverage(added)))
    still = flag_incomplete(final_cov, audit).select("ticker", F.lit(True).alias("_still"))
    report = (first_flagged.select("ticker")
              .join(final_cov.select("ticker", "record_count"), "ticker", "left")
              .join(still, "ticker", "left")
              .select("ticker", F.lit(rounds).cast("int").alias("rounds"),
                      F.coalesce(F.col("record_count"), F.lit(0)).cast("bigint").alias("final_record_count"),
                      F.coalesce(F.col("_still"), F.lit(False)).alias("still_flagged")))
    return RepairResult(rounds, first_flagged, store, final_cov, report)
