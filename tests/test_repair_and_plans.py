"""Repair rounds against a brute-force loop, and the shape of the physical plans."""

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from equiscan.config import AuditConfig, RefreshConfig
from equiscan.jobs import refresh as refresh_jobs
from equiscan.operators.indicators import indicator_panel
from equiscan.operators.snapshot import market_snapshot
from equiscan.plans import maintenance
from equiscan.schemas import BAR_COLUMNS
from equiscan.sources import load_bars, load_securities, read_table


def brute_force_repair(bars, secs, vendor, as_of):
    """One round at a time on pandas frames, the store compared as a set of rows."""
    latest = (vendor[vendor.open.notna()].sort_values(["fetched_at", "request_id"])
              .groupby(["ticker", "date"]).tail(1))
    required = as_of - dt.timedelta(days=max(as_of.weekday() - 4, 0))
    store = bars.copy()
    first = None
    for rounds in range(1, 50):
        cov = store.groupby("ticker").agg(first_date=("date", "min"), n=("date", "size")).reset_index()
        flagged = set(cov[((as_of - cov.first_date).apply(lambda d: d.days) > 60) & (cov.n < 220)].ticker)
        if first is None:
            first = flagged
        kept = store[~store.ticker.isin(flagged)]
        last = kept.groupby("ticker").date.max()
        rows = []
        for t in secs:
            if t in last.index:
                if last[t] >= required:
                    continue
                start = last[t] + dt.timedelta(days=1)
            else:
                start = as_of - dt.timedelta(days=730)
            sel = latest[(latest.ticker == t) & (latest.date >= start) & (latest.date <= as_of)]
            rows.append(sel[BAR_COLUMNS])
        new = pd.concat([kept[BAR_COLUMNS], *rows], ignore_index=True)
        key = lambda df: set(map(tuple, df[BAR_COLUMNS].astype(str).values.tolist()))
        changed = key(new) != key(store)
        store = new
        if not changed:
            break
    cov = store.groupby("ticker").agg(first_date=("date", "min"), n=("date", "size"))
    out = {}
    for t in first:
        n = int(cov.n.get(t, 0))
        still = t in cov.index and (as_of - cov.first_date[t]).days > 60 and n < 220
        out[t] = (rounds, n, bool(still))
    return out


def test_repair_until_stable_matches_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    as_of = dt.date(2027, 1, 9)
    bars = load_bars(spark, folder)
    secs = load_securities(spark, folder, ["ticker"])
    vendor = read_table(spark, folder, "vendor_bars")
    result = maintenance.repair_until_stable(bars, secs, vendor, AuditConfig(as_of=as_of), RefreshConfig(as_of=as_of))
    got = {r.ticker: (r.rounds, r.final_record_count, r.still_flagged) for r in result.report.collect()}
    vp = (vendor.select("request_id", "fetched_at", "ticker", F.to_date("bar_time").alias("date"),
                        F.nanvl("open", F.lit(None)).alias("open"), F.nanvl("high", F.lit(None)).alias("high"),
                        F.nanvl("low", F.lit(None)).alias("low"), F.nanvl("close", F.lit(None)).alias("close"),
                        F.nanvl("volume", F.lit(None)).cast("bigint").alias("volume")).toPandas())
    want = brute_force_repair(bars.toPandas(), [r.ticker for r in secs.collect()], vp, as_of)
    assert got == want


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicators_and_snapshot_shuffle_once_without_python(spark, data_root, tmp_path):
    # Read from Parquet so the plan is the production one.
    path = str(tmp_path / "bars")
    load_bars(spark, os.path.join(data_root, "sf0.001")).write.parquet(path)
    bars = spark.read.parquet(path)
    plan = plan_text(market_snapshot(indicator_panel(bars)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Sort [") == 1
    # The running sums and counts, then every lag of them and of the 21-bar low.
    assert plan.count("Window [") == 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ticker_filter_reaches_the_scan(spark, data_root, tmp_path):
    path = str(tmp_path / "bars")
    load_bars(spark, os.path.join(data_root, "sf0.001")).write.parquet(path)
    panel = indicator_panel(spark.read.parquet(path)).where(F.col("ticker") == "ABC")
    assert "PushedFilters: [IsNotNull(ticker), EqualTo(ticker,ABC)]" in plan_text(panel)


def test_refresh_bounds_the_vendor_scan_from_both_sides(spark, data_root):
    plan = plan_text(refresh_jobs.refresh_bars(spark, os.path.join(data_root, "sf0.01")))
    vendor_scans = [line for line in plan.split("\n") if "FileScan" in line and "bar_time" in line]
    assert vendor_scans
    for line in vendor_scans:
        assert "LessThan(bar_time" in line and "GreaterThanOrEqual(bar_time" in line
