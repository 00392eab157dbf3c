"""The backtest's reports against plain loops over the same bars, and the files and lists they are written to."""

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pytest

from equiscan import sinks, store
from equiscan.config import ScanConfig
from equiscan.jobs import refresh, runs, scan
from equiscan.operators.quantiles import QuantileSpec, exact_quantiles
from equiscan.operators.reconcile import compare_stores, needs_reload, reconcile_store
from equiscan.plans import scan as plan
from equiscan.sources import load_bars

BAR = "ticker string, date date, open double, high double, low double, close double, volume long"


@pytest.fixture(scope="module")
def landed(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def history(spark, landed):
    return scan.scan_history(spark, landed).collect()


@pytest.fixture(scope="module")
def bars(spark, landed):
    found = defaultdict(list)
    for r in load_bars(spark, landed).orderBy("ticker", "date").collect():
        found[r["ticker"]].append((r["date"], r["close"]))
    return found


def test_forward_returns(spark, landed, history, bars):
    want = {}
    for h in history:
        later = [close for date, close in bars[h["ticker"]] if date > h["scan_date"]]
        ends = [later[n - 1] if len(later) >= n else None for n in (21, 63, 126)]
        want[h["scan_date"], h["ticker"]] = (h["rank"], h["close"], *[c and (c / h["close"] - 1) * 100 for c in ends])
    got = {(r["scan_date"], r["ticker"]): tuple(r)[2:] for r in scan.scan_forward_returns(spark, landed).collect()}
    assert got.keys() == want.keys() and want
    for k, values in want.items():
        assert got[k] == pytest.approx(values)


def test_stays(spark, landed, history, bars):
    days = sorted({d for own in bars.values() for d, _ in own})
    ranks = {(h["ticker"], h["scan_date"]): h["rank"] for h in history}
    want = set()
    for ticker in {t for t, _ in ranks}:
        run = []
        for day in [*days, None]:
            if (ticker, day) in ranks:
                run.append(day)
            elif run:
                want.add((ticker, run[0], run[-1], len(run), min(ranks[ticker, d] for d in run), run[-1] == days[-1]))
                run = []
    assert {tuple(r) for r in scan.watchlist_stays(spark, landed).collect()} == want


def test_watchlists_are_written_from_the_tasks(spark, landed, history):
    folder = tempfile.mkdtemp(prefix="equiscan-lists-")
    for _ in range(2):  # a rerun leaves the same files
        assert runs.export_history(spark, landed, folder) == len({h["scan_date"] for h in history})
        assert len(os.listdir(folder)) == len({h["scan_date"] for h in history})
    last = max(h["scan_date"] for h in history)
    with open(f"{folder}/scan_results_{last}.txt") as f:
        assert f.read() == scan.export_watchlist(spark, landed).first()["watchlist"]


def test_grid_covers_the_backtest(spark, landed, history):
    found = {r["config"]: r for r in scan.grid_backtest(spark, landed).collect()}
    assert len(found) == 12 and found["adr7_maon_bioon"]["picks"] == len(history)
    nothing = plan.grid_backtest(load_bars(spark, landed).where("false"), spark.createDataFrame(
        [], "ticker string, exchange string, asset_class string, sector string, industry string"))
    assert {tuple(r)[1:] for r in nothing.collect()} == {(0, 0, 0, None, None)} and nothing.count() == 12


def test_sector_values_that_look_alike_stay_apart(spark):
    rows = [(f"T{i}", s, "x", g) for i, (s, g) in enumerate(
        [(None, 1.0), (None, 5.0), ("", 7.0), ("N/A", None), ("N/A", 9.0), ("n/a", 0.0), ("N/A", 2.0)])]
    candidates = spark.createDataFrame(rows, "ticker string, sector string, industry string, gain_1m double").selectExpr(
        "*", "CAST(NULL AS DOUBLE) AS gain_3m", "CAST(NULL AS DOUBLE) AS gain_6m")
    stages = plan.ScanStages(None, None, None, candidates, plan.gain_thresholds(candidates, ScanConfig(gain_percentile_1m=0.0)))
    assert {tuple(r) for r in plan.sector_selection_counts(stages).collect()} == {
        (None, "x", 2, 2, 3.0), ("", "x", 1, 1, 7.0), ("N/A", "x", 3, 2, 5.5), ("n/a", "x", 1, 1, 0.0)}


def test_small_and_large_groups_have_equal_quantiles(spark, monkeypatch):
    df = spark.createDataFrame([(g, float(i * 37 % 101)) for g in "ab" for i in range(60 if g == "a" else 7)], "g string, v double")
    specs = [QuantileSpec("q", "v", 0.6)]
    small = sorted(map(tuple, exact_quantiles(df, specs, ["g"]).collect()))
    monkeypatch.setattr("equiscan.operators.quantiles.GATHER_LIMIT", 5)
    assert sorted(map(tuple, exact_quantiles(df, specs, ["g"]).collect())) == small


def day(n):
    return dt.date(2026, 1, n)


def test_reconcile_finds_splits_and_gaps(spark, landed):
    def bar(ticker, n, close):
        return (ticker, day(n), 1.0, 1.0, 1.0, close, 5)

    stored = [bar("SPLIT", n, 10.0 if n < 4 else 5.0) for n in (1, 2, 3, 4)] + [bar("GAP", 1, 1.0), bar("GAP", 4, None)]
    stored += [bar("FINE", 1, 2.0), bar("OLD", 1, 1.0), bar("ALONE", 1, 1.0)]
    vendor = [("SPLIT", n, 5.0) for n in (1, 2, 3, 4, 5)] + [("GAP", n, 1.0) for n in (1, 2, 3, 4)]
    vendor += [("FINE", 1, 2.0), ("FINE", 2, 9.0), ("OLD", 2, 1.0), ("NEW", 1, 1.0)]
    conformed = spark.createDataFrame(
        [(1, dt.datetime(2026, 2, 1), t, day(n), 1.0, 1.0, 1.0, c, 5) for t, n, c in vendor],
        f"request_id long, fetched_at timestamp, {BAR}")
    report = reconcile_store(spark.createDataFrame(stored, BAR), conformed)
    assert {tuple(r) for r in report.collect()} == {
        ("SPLIT", 4, 3, day(1), day(3), 2.0, 0), ("GAP", 1, 0, None, None, None, 2), ("FINE", 1, 0, None, None, None, 0),
        ("OLD", 0, 0, None, None, None, 0)}
    assert {r[0] for r in needs_reload(report).collect()} == {"SPLIT", "GAP"}

    folder = tempfile.mkdtemp(prefix="equiscan-reload-")
    wanted = {r["ticker"] for r in runs.reconcile(spark, landed, landed, f"{folder}/list").collect() if r["differing"] + r["missing"]}
    assert {r["line"] for r in sinks.read_ticker_list_store(spark, f"{folder}/list").collect()} == wanted != set()


def test_stores_are_compared_with_nulls(spark):
    frame = lambda *rows: spark.createDataFrame([("A", day(n), v, None, 1.0, 1.0, 5) for n, v in rows], BAR)
    found = compare_stores(frame((1, None)), frame((2, 1.0), (3, None), (4, 1.0)), frame((2, 1.0), (3, 2.0), (5, None)), ("x", "y"))
    assert {(r["date"].day, r["outcome"], r["x_open"], r["y_open"]) for r in found.collect()} == {
        (1, "same", None, None), (2, "same", 1.0, 1.0), (3, "different", None, 2.0), (4, "x_only", 1.0, None),
        (5, "y_only", None, None)}


def test_listed_tickers_are_loaded_anew(spark, landed):
    folder = tempfile.mkdtemp(prefix="equiscan-repair-")
    listed = sorted({r["ticker"] for r in load_bars(spark, landed).select("ticker").distinct().collect()})[:2]
    with open(f"{folder}/list.txt", "w", newline="") as f:
        f.write(f" {listed[0]}\t\r\n\r{listed[1]}\r{listed[1]}\n \n")
    runs.copy_landed_to_store(spark, landed, folder)
    runs.repair_listed(spark, folder, landed, f"{folder}/list.txt")
    want = refresh.repair_listed_tickers(spark, landed, f"{folder}/list.txt")
    got = load_bars(spark, folder)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert got.where(got["ticker"].isin(listed) & (got["date"] < "2025-01-09")).isEmpty()
    assert runs.quarantine_bars(spark, folder, f"{folder}/bad_bars") == 1 and store.read(spark, f"{folder}/bad_bars").count()
