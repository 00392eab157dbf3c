"""Hand-worked cases of the screen, refresh, universe and audit rules, on small frames built
here. Tickers, prices and payloads are made up for the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from equiscan.config import AuditConfig, RefreshConfig, ScanConfig
from equiscan.functions import required_date
from equiscan.operators.audit import delete_tickers, flag_incomplete
from equiscan.operators.enrich import apply_profiles
from equiscan.operators.freshness import classify_freshness, last_bar_dates, newer_than_stored
from equiscan.operators.indicators import indicator_panel
from equiscan.operators.inspect import criteria_report
from equiscan.operators.report import format_scan_report, watchlist
from equiscan.operators.screen import screen_candidates
from equiscan.operators.snapshot import latest_bars, market_snapshot
from equiscan.operators.universe import build_universe, listing_candidates, listing_lines
from equiscan.plans import scan as scan_plan
from equiscan.plans.refresh import check_append_batch
from equiscan.sources.lists import read_ticker_list
from equiscan.sources.profiles import parse_profiles
from equiscan.sources.vendor import conform_vendor_bars

BARS = "ticker string, date date, open double, high double, low double, close double, volume bigint"
SECS = "ticker string, exchange string, asset_class string, sector string, industry string"
D0 = dt.date(2024, 1, 1)


def day(i):
    return D0 + dt.timedelta(days=i)


def bars_of(spark, rows):
    return spark.createDataFrame(rows, BARS)


def col(df, name, order="date"):
    return [r[name] for r in df.orderBy(order).collect()]


def close_to(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_moving_average_needs_full_window(spark):
    closes = [1, 2, 3, None, 5, 6, 7]
    rows = [("A", day(i), 1.0, 1.0, 1.0, None if c is None else float(c), 1) for i, c in enumerate(closes)]
    cfg = ScanConfig(ma_window=3)
    got = col(indicator_panel(bars_of(spark, rows), cfg), "ma200")
    assert got == [None, None, 2.0, None, None, None, 6.0]


def test_long_moving_average_uses_running_sums_exactly_enough(spark):
    rows = [("A", day(i), 1.0, 1.0, 1.0, float(i % 17) + 0.25, 1) for i in range(300)]
    got = col(indicator_panel(bars_of(spark, rows)), "ma200")
    closes = [float(i % 17) + 0.25 for i in range(300)]
    for i, g in enumerate(got):
        want = None if i < 199 else sum(closes[i - 199:i + 1]) / 200
        assert close_to(g, want, 1e-12)


def test_dollar_volume_windows(spark):
    rows = [("A", day(0), 1.0, 1.0, 1.0, 10.0, 100), ("A", day(1), 1.0, 1.0, 1.0, 20.0, 300)]
    assert col(indicator_panel(bars_of(spark, rows)), "avg_dollar_volume") == [1000.0, 6000.0]
    two = indicator_panel(bars_of(spark, rows), ScanConfig(dollar_volume_window=2))
    assert col(two, "avg_dollar_volume") == [None, 3500.0]


def test_adr_percent(spark):
    rows = [("A", day(0), 1.0, 11.0, 10.0, 1.0, 1), ("A", day(1), 1.0, 12.0, 10.0, 1.0, 1)]
    got = col(indicator_panel(bars_of(spark, rows), ScanConfig(adr_window=2)), "adr_percent")
    assert got[0] is None and close_to(got[1], 15.0)


def test_gain_from_period_low(spark):
    lows = [10.0, 8.0, 9.0]
    rows = [("A", day(i), 1.0, 20.0, lo, 12.0 if i == 2 else 9.0, 1) for i, lo in enumerate(lows)]
    cfg = ScanConfig(gain_window_1m=3, gain_window_3m=3, gain_window_6m=3)
    assert close_to(col(indicator_panel(bars_of(spark, rows), cfg), "gain_1m")[2], 50.0)


def test_zero_low_gives_no_gain_and_no_error(spark):
    rows = [("A", day(i), 1.0, 20.0, lo, 12.0, 1) for i, lo in enumerate([10.0, 0.0, 9.0])]
    cfg = ScanConfig(gain_window_1m=3, gain_window_3m=3, gain_window_6m=3)
    assert col(indicator_panel(bars_of(spark, rows), cfg), "gain_1m")[2] is None


def test_long_minimum_built_from_blocks(spark):
    # Lows with a missing value and a dip, over windows 21, 63 and 126.
    lows = [50.0 + ((i * 37) % 23) for i in range(400)]
    lows[150] = 1.0
    lows[300] = None
    rows = [("A", day(i), 1.0, 100.0, lo, 60.0, 1) for i, lo in enumerate(lows)]
    panel = indicator_panel(bars_of(spark, rows)).orderBy("date").collect()
    for n, c in [(21, "gain_1m"), (63, "gain_3m"), (126, "gain_6m")]:
        for i, r in enumerate(panel):
            window = lows[max(0, i - n + 1):i + 1]
            if i < n - 1 or any(v is None for v in window):
                assert r[c] is None
            else:
                assert close_to(r[c], (60.0 / min(window) - 1) * 100, 1e-12)



@pytest.mark.parametrize("windows", [(3, 7, 11), (2, 5, 40), (4, 4, 9)])
def test_long_minimum_any_windows(spark, windows):
    # Made-up lows with gaps and a zero, on two tickers; the second is shorter than every window
    # but the first.
    lows = [20.0 + ((i * 13) % 17) for i in range(90)]
    lows[10], lows[45], lows[60] = None, 0.0, 2.0
    rows = [("A", day(i), 1.0, 100.0, lo, 30.0, 1) for i, lo in enumerate(lows)]
    rows += [("B", day(i), 1.0, 100.0, 5.0 + i, 30.0, 1) for i in range(5)]
    cfg = ScanConfig(gain_window_1m=windows[0], gain_window_3m=windows[1], gain_window_6m=windows[2])
    panel = indicator_panel(bars_of(spark, rows), cfg)
    for ticker, series in [("A", lows), ("B", [5.0 + i for i in range(5)])]:
        got = panel.where(F.col("ticker") == ticker).orderBy("date").collect()
        for n, c in zip(windows, ["gain_1m", "gain_3m", "gain_6m"]):
            for i, r in enumerate(got):
                window = series[max(0, i - n + 1):i + 1]
                if i < n - 1 or any(v is None for v in window) or min(window) == 0.0:
                    assert r[c] is None, (ticker, n, i)
                else:
                    assert close_to(r[c], (30.0 / min(window) - 1) * 100, 1e-12), (ticker, n, i)

def test_snapshot_takes_last_non_null_and_latest_row_takes_last(spark):
    rows = [("A", day(0), 1.0, 1.0, 1.0, 10.0, 1), ("A", day(1), 1.0, 1.0, 1.0, None, 1)]
    panel = indicator_panel(bars_of(spark, rows))
    snap = market_snapshot(panel).first()
    last = latest_bars(panel).first()
    assert snap["date"] == day(1) and snap["close"] == 10.0
    assert last["date"] == day(1) and last["close"] is None and last["bar_count"] == 2



def test_inspector_skips_histories_shorter_than_the_volume_window(spark):
    # Made-up tickers: A has two bars, B three, C has bars but no security row.
    rows = [("A", day(i), 1.0, 1.0, 1.0, 5.0, 10) for i in range(2)]
    rows += [("B", day(i), 1.0, 1.0, 1.0, 5.0, 10) for i in range(3)]
    rows += [("C", day(i), 1.0, 1.0, 1.0, 5.0, 10) for i in range(3)]
    secs = spark.createDataFrame([("A", "NASDAQ", "Stock", None, None), ("B", "NYSE", "Stock", None, None)], SECS)
    cfg = ScanConfig(dollar_volume_window=3)
    latest = latest_bars(indicator_panel(bars_of(spark, rows), cfg))
    got = {r.ticker: r for r in criteria_report(latest, secs, cfg).collect()}
    assert set(got) == {"B"} and got["B"].bar_count == 3 and got["B"].avg_dollar_volume == 50.0
    assert {r.ticker for r in criteria_report(latest, secs, ScanConfig()).collect()} == {"A", "B"}

def snapshot_row(spark, rows):
    schema = ("ticker string, date date, close double, ma200 double, avg_dollar_volume double, "
              "adr_percent double, gain_1m double, gain_3m double, gain_6m double, "
              "sector string, industry string, exchange string, asset_class string")
    return spark.createDataFrame(rows, schema)


def test_base_filter_bounds_and_nan(spark):
    ok = ("A", day(0), 2.0, None, 5_000_000.0, 7.0, 1.0, 1.0, 1.0, "S", "I", "NYSE", "Stock")
    nan = ("B", day(0), 2.0, None, 5_000_000.0, float("nan"), 1.0, 1.0, 1.0, "S", "I", "NYSE", "Stock")
    from equiscan.functions import nan_to_null
    df = snapshot_row(spark, [ok, nan]).withColumn("adr_percent", nan_to_null("adr_percent"))
    assert [r.ticker for r in screen_candidates(df).collect()] == ["A"]


def test_industry_exclusion_keeps_null_and_other_case(spark):
    rows = [(t, day(0), 5.0, None, 6e6, 8.0, 1.0, 1.0, 1.0, "S", ind, "NYSE", "Stock")
            for t, ind in [("A", "Biotechnology"), ("B", "biotechnology"), ("C", None)]]
    assert sorted(r.ticker for r in screen_candidates(snapshot_row(spark, rows)).collect()) == ["B", "C"]


def test_trend_rule(spark):
    rows = [(t, day(0), c, m, 6e6, 8.0, 1.0, 1.0, 1.0, "S", "I", "NYSE", "Stock")
            for t, c, m in [("A", 10.0, 10.0), ("B", 9.0, 10.0), ("C", 9.0, None)]]
    assert sorted(r.ticker for r in screen_candidates(snapshot_row(spark, rows)).collect()) == ["A", "C"]


def test_thresholds_interpolate_and_select(spark):
    gains = [10.0, 20.0, 30.0, 40.0, None]
    rows = [(f"T{i}", day(0), 5.0, None, 6e6, 8.0, None, g, None, "S", "I", "NYSE", "Stock")
            for i, g in enumerate(gains)]
    cands = snapshot_row(spark, rows)
    from equiscan.operators.screen import gain_thresholds, select_leaders
    thr = gain_thresholds(cands, ScanConfig())
    row = thr.first()
    assert close_to(row["gain_3m_threshold"], 28.0, 1e-9) and row["n_3m"] == 4
    assert row["gain_1m_threshold"] is None and row["n_1m"] == 0
    picked = sorted(r.ticker for r in select_leaders(cands, thr).collect())
    assert picked == ["T2", "T3"]


def test_new_listing_needs_21_bars(spark):
    def run(n):
        rows = [("NEW", day(i), 10.0, 11.0, 10.0 - 0.01 * (n - i), 10.0, 1_000_000) for i in range(n)]
        secs = spark.createDataFrame([("NEW", "NYSE", "Stock", "Tech", "Software")], SECS)
        return scan_plan.momentum_scan(bars_of(spark, rows), secs).count()
    assert run(20) == 0
    assert run(21) == 1


def test_watchlist_groups_by_class(spark):
    res = spark.createDataFrame(
        [(1, "B", "NASDAQ", "Stock"), (2, "A", "NYSE", "Stock"), (3, "C", "AMEX", "Fund")],
        "rank int, ticker string, exchange string, asset_class string")
    row = watchlist(res, dt.date(2027, 1, 9)).first()
    assert row["watchlist"] == "###Funds,AMEX:C,###Stocks,NASDAQ:B,NYSE:A"
    assert row["file_name"] == "scan_results_2027-01-09.txt"
    assert watchlist(res.where("false"), dt.date(2027, 1, 9)).count() == 0


def test_report_formats(spark):
    res = spark.createDataFrame(
        [(1, "A", day(0), 1234.5, 0.125, 5_000_000.0, 0.125, 1234.5, None, None, "I")],
        "rank int, ticker string, date date, close double, adr_percent double, avg_dollar_volume double, "
        "gain_1m double, gain_3m double, gain_6m double, sector string, industry string")
    r = format_scan_report(res).first()
    assert (r.close, r.adr_percent, r.avg_dollar_volume) == ("$1,234.50", "0.12%", "$5,000,000")
    assert (r.gain_1m, r.gain_3m, r.gain_6m, r.date) == ("0.12%", "1234.50%", "N/A", "2024-01-01")


def test_listing_rules(spark):
    nasdaq = spark.createDataFrame(
        [(1, "BRK.B", "N"), (2, "NA", None), (3, "File Creation Time: 0101", None), (4, "SAME", "Y")],
        "line_no bigint, symbol string, etf string")
    other = spark.createDataFrame(
        [(1, "AB", "P", "N"), (2, "CD", "Z", "N"), (3, "X$A", "N", "N"), (4, "SAME", "N", "N")],
        "line_no bigint, act_symbol string, exchange string, etf string")
    uni = {r.ticker: r for r in build_universe(listing_candidates(listing_lines(nasdaq, other))).collect()}
    assert sorted(uni) == ["AB", "NA", "SAME"]
    assert uni["AB"].exchange == "AMEX" and uni["SAME"].exchange == "NASDAQ"
    assert uni["SAME"].asset_class == "Fund" and uni["NA"].asset_class == "Stock"


def test_conform_drops_rows_without_open(spark):
    v = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 9, 12), "A", dt.datetime(2024, 1, 8), None, 2.0, 1.0, 1.5, 10.0),
         (1, dt.datetime(2024, 1, 9, 12), "A", dt.datetime(2024, 1, 9), 1.0, 2.0, 1.0, float("nan"), 10.7)],
        "request_id bigint, fetched_at timestamp, ticker string, bar_time timestamp_ntz, "
        "open double, high double, low double, close double, volume double")
    rows = conform_vendor_bars(v).collect()
    assert len(rows) == 1 and rows[0].close is None and rows[0].volume == 10


def test_required_date_and_freshness(spark):
    fri = dt.date(2024, 1, 5)
    assert required_date(dt.date(2024, 1, 6)) == fri and required_date(dt.date(2024, 1, 7)) == fri
    assert required_date(dt.date(2024, 1, 8)) == dt.date(2024, 1, 8)
    secs = spark.createDataFrame([("A",), ("N",)], "ticker string")
    last = spark.createDataFrame([("A", fri)], "ticker string, last_date date")
    for as_of, want in [(dt.date(2024, 1, 6), "current"), (dt.date(2024, 1, 7), "current"), (dt.date(2024, 1, 8), "stale")]:
        got = {r.ticker: r.status for r in classify_freshness(secs, last, as_of).collect()}
        assert got == {"A": want, "N": "new"}


def test_only_newer_rows_are_kept(spark):
    latest = spark.createDataFrame([("A", dt.date(2024, 1, d)) for d in (4, 5, 8)], "ticker string, date date")
    last = spark.createDataFrame([("A", dt.date(2024, 1, 5))], "ticker string, last_date date")
    assert [r.date for r in newer_than_stored(latest, last).collect()] == [dt.date(2024, 1, 8)]


def test_profile_sentinels(spark):
    # Payloads are made up for the test.
    raw = spark.createDataFrame(
        [("A", dt.datetime(2024, 1, 1), "{}"), ("B", dt.datetime(2024, 1, 1), '{"sector":null}'),
         ("C", dt.datetime(2024, 1, 1), None), ("D", dt.datetime(2024, 1, 1), '["x"]'),
         ("E", dt.datetime(2024, 1, 1), '{"sector": "Tech'), ("F", dt.datetime(2024, 1, 1), 'null'),
         ("G", dt.datetime(2024, 1, 1), '{"sector":"Caf\\u00e9 ","industry":7}')],
        "ticker string, fetched_at timestamp, payload string")
    got = {r.ticker: (r.sector, r.industry, r.ok) for r in parse_profiles(raw).collect()}
    assert got["A"] == ("N/A", "N/A", True)
    assert got["B"] == (None, "N/A", True)
    for t in "CDEF":
        assert got[t] == ("Error", "Error", False)
    assert got["G"] == ("Café ", "7", True)


def test_enrichment_takes_first_useful_lookup(spark):
    secs = spark.createDataFrame(
        [("A", "NYSE", "Stock", None, None), ("B", "NYSE", "Stock", "", None), ("C", "NYSE", "Stock", "Done", "X"),
         ("D", "NYSE", "Stock", None, None)], SECS)
    parsed = spark.createDataFrame(
        [("A", dt.datetime(2024, 1, 1), None, "Soft", True), ("A", dt.datetime(2024, 1, 2), "Tech", "Semi", True),
         ("A", dt.datetime(2024, 1, 3), "Energy", "Oil", True), ("B", dt.datetime(2024, 1, 1), "", "x", True),
         ("B", dt.datetime(2024, 1, 2), None, "y", True), ("C", dt.datetime(2024, 1, 1), "New", "Y", True)],
        "ticker string, fetched_at timestamp, sector string, industry string, ok boolean")
    got = {r.ticker: (r.sector, r.industry) for r in apply_profiles(secs, parsed).collect()}
    assert got == {"A": ("Tech", "Semi"), "B": (None, "y"), "C": ("Done", "X"), "D": (None, None)}


def test_append_check_rejects_stored_and_repeated_keys(spark):
    stored = bars_of(spark, [("A", day(0), 1.0, 1.0, 1.0, 1.0, 1)])
    batch = bars_of(spark, [("A", day(0), 1.0, 1.0, 1.0, 1.0, 1), ("B", day(1), 1.0, 1.0, 1.0, 1.0, 1),
                            ("B", day(1), 2.0, 1.0, 1.0, 1.0, 1), ("C", day(1), 1.0, 1.0, 1.0, 1.0, 1)])
    got = {(r.ticker, r.reason, r.copies) for r in check_append_batch(batch, stored).collect()}
    assert got == {("A", "stored", 1), ("B", "repeated", 2)}


def test_audit_boundaries(spark):
    as_of = dt.date(2027, 1, 9)
    cov = spark.createDataFrame(
        [("A", as_of - dt.timedelta(days=60), 10), ("B", as_of - dt.timedelta(days=61), 219),
         ("C", as_of - dt.timedelta(days=61), 220)], "ticker string, first_date date, record_count bigint")
    assert [r.ticker for r in flag_incomplete(cov, AuditConfig(as_of=as_of)).collect()] == ["B"]


def test_ticker_list_and_delete(spark):
    # Lines of a hand-edited list file, made up for the test.
    lines = spark.createDataFrame([(1, " A \t"), (2, ""), (3, "ZZ"), (4, " \r"), (5, "a")],
                                  "line_no bigint, line string")
    listed = read_ticker_list(lines)
    assert [(r.line_no, r.ticker) for r in listed.orderBy("line_no").collect()] == [(1, "A"), (3, "ZZ"), (5, "a")]
    bars = bars_of(spark, [("A", day(0), 1.0, 1.0, 1.0, 1.0, 1), ("B", day(0), 1.0, 1.0, 1.0, 1.0, 1)])
    assert [r.ticker for r in delete_tickers(bars, listed).collect()] == ["B"]


def test_refresh_rerun_adds_nothing(spark, data_root):
    from equiscan.plans.refresh import refresh_bars, store_after_refresh
    from equiscan.sources import load_bars, load_securities, read_table
    folder = f"{data_root}/sf0.001"
    bars, secs = load_bars(spark, folder), load_securities(spark, folder, ["ticker"])
    vendor = read_table(spark, folder, "vendor_bars")
    first = refresh_bars(bars, secs, vendor, RefreshConfig())
    after = store_after_refresh(bars, first)
    assert refresh_bars(after, secs, vendor, RefreshConfig()).count() == 0
    assert last_bar_dates(after).count() >= last_bar_dates(bars).count()


def test_a_close_that_left_the_window_changes_no_mean(spark):
    # Prices are made up for the test.
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(460)]
    rows = [(t, d, 10.0, 10.0, 10.0, first if i == 3 else 10.0, 5) for t, first in
            (("A", 1e18), ("B", float("inf")), ("C", 10.0)) for i, d in enumerate(days)]
    bars = spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, "
                                       "close double, volume bigint")
    panel = indicator_panel(bars).where(F.col("date") > days[210]).collect()
    assert len(panel) == 3 * 249 and {r.ma200 for r in panel} == {10.0}


def test_profiles_are_read_strictly(spark):
    # Payloads are made up for the test.
    payloads = {'{"sector":"A"} more': "Error", "{'sector':'A'}": "Error", ' \n\t{"sector":"A"}\r\n': "A"}
    raw = spark.createDataFrame([(str(i), dt.datetime(2024, 1, 1), p) for i, p in enumerate(payloads)],
                                "ticker string, fetched_at timestamp, payload string")
    assert [r.sector for r in parse_profiles(raw).orderBy("ticker").collect()] == list(payloads.values())
