"""Share splits in the stored bars, and the backtests that need them gone, on bars made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest

from equiscan.jobs import runs
from equiscan.operators.splits import on_todays_basis, with_splits
from equiscan.plans import backtest
from equiscan.schemas import BAR_COLUMNS
from equiscan.sources import load_bars

BAR = "ticker string, date date, open double, high double, low double, close double, volume long"
LISTED = "ticker string, exchange string, asset_class string, sector string, industry string"


def day(n):
    return dt.date(2026, 1, 1) + dt.timedelta(n)


def frame(spark, opens):
    return spark.createDataFrame(
        [(t, day(n), o, o, None, o, v) for t, own in opens.items() for n, (o, v) in enumerate(own) if v != "none"], BAR)


def adjusted(spark, stored, vendor):
    found = on_todays_basis(with_splits(frame(spark, stored), frame(spark, vendor)))
    return {(r["ticker"], (r["date"] - day(0)).days): (r["split_factor"], r["open"], r["volume"]) for r in found.collect()}


def test_splits_are_told_from_corrections(spark):
    nan = float("nan")
    stored = {
        "TWO": [(40.0, 1), (41.0, 3), (20.0, 5), (None, None), (5.0, 7)],  # halves, then quarters
        "MERGED": [(1.0, 15), (10.0, 7)],  # ten shares become one
        "FIXED": [(20.0, 1), (20.5, 1)],  # the vendor corrected a wrong price, no jump in the store
        "GAP": [(20.0, 4), (0.0, 5), (nan, 5), (10.0, 6)],  # the split lies between the usable bars
        "ALONE": [(9.0, 2**60 + 1)],
    }
    vendor = {"TWO": [(5.0, 1), (5.125, 1), (5.0, 1), (5.0, 1), (5.0, 1)], "MERGED": [(10.0, 1), (10.0, 1)],
              "FIXED": [(10.0, 1), (20.5, 1)], "GAP": [(10.0, 1), (10.0, 1), (10.0, 1), (10.0, 1)]}
    got = adjusted(spark, stored, vendor)
    assert [got["TWO", n] for n in range(5)] == [(8.0, 5.0, 8), (8.0, 5.125, 24), (4.0, 5.0, 20), (4.0 / 4, None, None), (1.0, 5.0, 7)]
    assert got["MERGED", 0] == (pytest.approx(0.1), pytest.approx(10.0), 2) and got["MERGED", 1] == (1.0, 10.0, 7)
    assert got["FIXED", 0] == (1.0, 20.0, 1)
    assert got["GAP", 0] == (2.0, 10.0, 8) and got["GAP", 1][0] == got["GAP", 2][0] == 1.0
    assert got["ALONE", 0] == (1.0, 9.0, 2**60 + 1)


def test_adjusting_twice_changes_nothing(spark, data_root):
    landed, folder = os.path.join(data_root, "odd"), tempfile.mkdtemp(prefix="equiscan-splits-")
    runs.copy_landed_to_store(spark, landed, folder)
    impact = runs.scan_without_splits(spark, folder, landed, f"{folder}/lists")
    assert impact.where("adjusted_rank IS NOT NULL").isEmpty() == (not os.path.exists(f"{folder}/lists"))
    before = load_bars(spark, folder).select(*BAR_COLUMNS)
    stores = []
    for _ in range(2):
        runs.adjust_splits(spark, folder, landed)
        stores.append(sorted(map(str, load_bars(spark, folder).select(*BAR_COLUMNS).collect())))
    assert stores[0] == stores[1] != sorted(map(str, before.collect()))


def test_account_follows_the_picks(spark, monkeypatch):
    closes = {"A": [10.0, 20.0, 20.0, 10.0, 10.0], "B": [10.0, None, 5.0, 5.0, 5.0]}
    bars = frame(spark, {t: [(c, 1) for c in own] for t, own in closes.items()})
    picks = spark.createDataFrame([(day(0), "A", 10.0), (day(0), "B", 10.0), (day(1), "B", 10.0), (day(2), "A", 20.0)],
                                  "scan_date date, ticker string, close double")
    monkeypatch.setattr(backtest, "scan_history", lambda *_: picks)
    got = backtest.portfolio_backtest(bars, spark.createDataFrame([], LISTED)).orderBy("scan_date").collect()
    # B has no close on the second day, so only A gains: half the account doubles.
    assert [tuple(r)[1:] for r in got] == [
        (2, 2, 0, 0.0, 1.0, 0.0), (1, 0, 1, 0.5, 1.5, 0.0), (1, 1, 1, -0.5, 0.75, -0.5),
        (0, 0, 1, -0.5, 0.375, -0.75), (0, 0, 0, 0.0, 0.375, -0.75)]


def test_settings_are_chosen_by_known_returns_only(spark, monkeypatch):
    rows = [  # picked on, return, known on
        ("adr5_maon_bioon", (1, 5), 4.0, (1, 30)), ("adr9_maon_bioon", (1, 6), 50.0, (2, 2)),
        ("adr7_maon_bioon", (2, 3), 1.0, (3, 3)), ("adr5_maon_bioon", (2, 4), None, None),
        ("adr5_maon_biooff", (1, 7), 27.0, (2, 3)), ("adr5_maoff_biooff", (1, 7), 27.0, (2, 3)),
        ("adr9_maon_bioon", (1, 8), 4.0, (2, 4)), ("adr9_maon_bioon", (3, 8), 6.0, (4, 4))]
    date = lambda d: d and dt.date(2026, *d)
    picks = spark.createDataFrame([(c, date(on), f"T{i}", True, gain, date(known)) for i, (c, on, gain, known) in enumerate(rows)],
                                  "config string, scan_date date, ticker string, picked boolean, later_gain double, known_on date")
    monkeypatch.setattr(backtest, "grid_picks", lambda *_: picks)
    bars = spark.createDataFrame([(dt.date(2026, m, 2),) for m in (1, 2, 3)], "date date")
    got = backtest.walk_forward_backtest(bars, spark.createDataFrame([], LISTED)).orderBy("month").collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2026, 2, 1), "adr5_maon_bioon", 1, 4.0, 1, 0, None, 1.0),
        (dt.date(2026, 3, 1), "adr5_maoff_biooff", 1, 27.0, 0, 0, None, None)]  # three means of 27 tie
