"""Properties of the screen on the regular tables: its result does not depend on row order or
partition count; every ticker it selects passes each of the inspector's rules when its latest
bar is complete (so the inspector's metrics are the screen's snapshot); and deleting a ticker's
bars makes the next refresh reload its whole backfill window."""

import datetime as dt
import os

from pyspark.sql import functions as F

from equiscan.config import RefreshConfig
from equiscan.jobs import inspect, scan
from equiscan.operators.audit import delete_tickers
from equiscan.plans import scan as scan_plan
from equiscan.plans.refresh import refresh_bars
from equiscan.schemas import BAR_COLUMNS
from equiscan.sources import load_bars, load_securities, read_table
from equiscan.sources.vendor import conform_vendor_bars, latest_vendor_bars

CHECKS = ["price_check", "volume_check", "adr_check", "sector_check", "industry_check", "ma_check"]


def test_screen_ignores_row_order_and_partitioning(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    bars, secs = load_bars(spark, folder), load_securities(spark, folder)
    base = sorted(tuple(r) for r in scan_plan.momentum_scan(bars, secs).collect())
    assert base
    for n in (1, 5, 23):
        shuffled = bars.orderBy(F.rand(n)).repartition(n)
        got = sorted(tuple(r) for r in scan_plan.momentum_scan(shuffled, secs.repartition(3)).collect())
        assert got == base, n


def test_selected_tickers_pass_the_inspector(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    selected = {r.ticker for r in scan.momentum_scan(spark, folder).collect()}
    snapshot = {r.ticker: r for r in scan.market_snapshot(spark, folder).collect()}
    checked = 0
    for r in inspect.inspect_tickers(spark, folder).collect():
        if r.ticker not in selected:
            continue
        s = snapshot[r.ticker]
        if r.date == s.date and all(r[c] == s[c] for c in ["close", "ma200", "avg_dollar_volume", "adr_percent"]):
            checked += 1
            assert all(r[c] == "PASS" for c in CHECKS), r
    assert checked > 0


def test_delete_then_refresh_restores_the_backfill_window(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    cfg = RefreshConfig()
    bars, secs = load_bars(spark, folder), load_securities(spark, folder, ["ticker"])
    vendor = read_table(spark, folder, "vendor_bars")
    victims = bars.select("ticker").distinct().join(secs, "ticker", "left_semi").orderBy("ticker").limit(3)
    appended = refresh_bars(delete_tickers(bars, victims), secs, vendor, cfg).join(victims, "ticker", "left_semi")
    start = cfg.as_of - dt.timedelta(days=cfg.backfill_days)
    want = (latest_vendor_bars(conform_vendor_bars(vendor, cfg.as_of)).join(victims, "ticker", "left_semi")
            .where((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(cfg.as_of))).select(*BAR_COLUMNS))
    got = appended.select(*BAR_COLUMNS)
    assert want.count() > 0
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
