"""Jobs over two small folders of tables, with results worked out by hand. Tickers, prices, deliveries
and listings are made up for the tests."""

import datetime as dt

import pytest

from equiscan.jobs import inspect, refresh, runs, scan, store, universe
from equiscan.operators.quality import validate_securities
from equiscan.store import read

BARS = "ticker string, date string, open double, high double, low double, close double, volume bigint"
SECURITIES = "ticker string, exchange string, asset_class string, sector string, industry string"
VENDOR = ("request_id bigint, fetched_at timestamp, ticker string, bar_time timestamp_ntz, open double, high double, "
          "low double, close double, volume double")
LINES = "line_no bigint, line string"
FIRST = dt.date(2026, 1, 1)
BARS_EACH = 22


def save(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def found(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def day(i):
    return FIRST + dt.timedelta(days=i)


# ---------------------------------------------------------------------------------------------
# The screen. All tickers have 22 bars with a low of 10 and a high of 11, so their range is 10 percent
# and their one-month gain is that of the close over 10. FALL has 178 bars at ten times the price before.

@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    closes = {"UP": 11.0, "MID": 10.5, "LOW": 10.2, "GENE": 10.8, "GHOST": 10.9, "FALL": 10.9}
    bars = [(t, i, 10.0, 11.0, c, 1_000_000) for t, c in closes.items() for i in range(178, 200)]
    bars += [("FALL", i, 100.0, 110.0, 105.0, 1_000_000) for i in range(178)]
    bars += [("THIN", i, 10.0, 11.0, 10.9, 1) for i in range(178, 200)]
    bars += [("CALM", i, 10.0, 10.6, 10.3, 1_000_000) for i in range(178, 200)]
    bars += [("CENT", i, 1.0, 1.1, 1.05, 90_000_000) for i in range(178, 200)]
    listed = [(t, "NYSE", "Stock", "Health", "Biotechnology" if t == "GENE" else None)
              for t in ("UP", "MID", "LOW", "GENE", "FALL", "THIN", "CALM", "CENT", "IDLE")]
    return save(
        spark, tmp_path_factory.mktemp("market"), securities=(listed, SECURITIES),
        daily_bars=([(t, str(day(i)), low, high, low, close, n) for t, i, low, high, close, n in bars], BARS),
        ticker_list_lines=([(1, " UP "), (2, ""), (3, "GHOST"), (4, "UP"), (5, "up"), (6, "IDLE")], LINES))


def test_each_ticker_leaves_the_screen_at_its_stage(spark, market):
    assert found(scan.scan_dropouts(spark, market)) == sorted({
        "UP": "selected", "MID": "selected", "LOW": "below_threshold", "GENE": "industry", "GHOST": "no_security",
        "FALL": "trend", "THIN": "volume", "CALM": "adr", "CENT": "price"}.items())
    assert found(scan.scan_funnel(spark, market)) == [(9, 8, 5, 4, 3, 2)]


def test_leaders_reach_the_median_of_the_candidates(spark, market):
    leaders = found(scan.horizon_leaders(spark, market))
    assert [r[:2] for r in leaders] == [("MID", "1m"), ("UP", "1m")]
    assert [r[2:] for r in leaders] == [pytest.approx((5, 5)), pytest.approx((10, 5))]


def test_history_screens_each_date_with_what_was_known_then(spark, market):
    """FALL is alone until the others have 21 bars, and leaves when its 200-bar mean appears."""
    want = {(day(i), "FALL", 1) for i in range(20, 198)}
    want |= {(day(198), "UP", 1), (day(198), "FALL", 2), (day(199), "UP", 1), (day(199), "MID", 2)}
    picks = scan.scan_history(spark, market).select("scan_date", "ticker", "rank").collect()
    assert len(picks) == len(want) and {tuple(r) for r in picks} == want


def test_each_setting_has_thresholds_of_its_own(spark, market):
    want = set()
    for adr in (5, 7, 9):
        for trend in ("on", "off"):
            for exclusion in ("on", "off"):
                gains = {"UP": 10, "MID": 5, "LOW": 2}
                gains |= {"CALM": 3} if adr == 5 else {}
                gains |= {"FALL": 9} if trend == "off" else {}
                gains |= {"GENE": 8} if exclusion == "off" else {}
                order = sorted(gains, key=gains.get, reverse=True)
                middle = (gains[order[(len(order) - 1) // 2]] + gains[order[len(order) // 2]]) / 2
                want |= {(f"adr{adr}_ma{trend}_bio{exclusion}", t, i + 1)
                         for i, t in enumerate(order) if gains[t] >= middle}
    assert {tuple(r)[:3] for r in scan.scan_parameter_grid(spark, market).collect()} == want


def test_listed_tickers_are_inspected_and_looked_up(spark, market):
    assert [(r.ticker, r.bar_count, r.ma_check) for r in inspect.inspect_listed_tickers(spark, market).collect()] == [
        ("UP", BARS_EACH, "PASS")]
    rows = inspect.ticker_history(spark, market).orderBy("date").collect()
    assert [(r.ticker, r.date, r.sector, r.industry) for r in rows] == [
        ("UP", day(i), "Health", None) for i in range(178, 200)]


def test_inspector_prints_metrics_and_verdicts(spark, market):
    rows = {r.ticker: tuple(r)[1:] for r in inspect.inspect_report(spark, market).collect()}
    missing, above = "N/A (Not enough data)", "PASS (Above MA or MA is N/A)"
    assert len(rows) == 8
    assert rows["UP"] == ("22", "$11.00", missing, "$11,000,000", "10.00%", "10.00%", missing, missing,
                          "PASS", "PASS", "PASS", "PASS", "PASS", above)
    assert rows["THIN"][3] == "$11" and rows["THIN"][8:10] == ("PASS", "FAIL")
    assert rows["GENE"][12] == "FAIL" and rows["CENT"][8] == "FAIL" and rows["CALM"][10] == "FAIL"
    mean = (178 * 105 + 22 * 10.9) / 200
    assert rows["FALL"][2] == f"${mean:.2f}" and rows["FALL"][13] == "FAIL (Below MA)"


# ---------------------------------------------------------------------------------------------
# The store, its dimension and its vendor, on Saturday 2027-01-09: bars are due up to Friday.

def at(d, hour=0):
    return dt.datetime(2027, 1, d, hour)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    nan = float("nan")
    delivered = [
        (1, 6, "STAL", at(5), 4.0, 4.0), (1, 6, "STAL", at(6), 5.0, 5.0), (1, 6, "FRESH", dt.datetime(2020, 1, 2), 1.0, 1.0),
        (2, 8, "STAL", at(6), 5.0, 6.0), (2, 8, "STAL", at(6), 5.0, 6.0), (2, 8, "STAL", at(7), nan, 6.0),
        (2, 8, "STAL", at(10), 5.0, 6.0), (2, 8, "CURR", at(8), 7.0, 7.0), (2, 8, "FRESH", at(7), 2.0, None),
        (2, 8, "GONE", at(7), 3.0, 3.0), (2, 8, "GONE", at(8), None, 3.0), (3, 9, "CURR", at(8), 7.0, 7.0)]
    stored = [("STAL", "2027-01-04"), ("STAL", "2027-01-05"), ("CURR", "2027-01-08"), ("GONE", "2026-12-01")]
    listed = [("FRESH", "NYSE", "Stock", None, None), ("STAL", "NASDAQ", "Fund", "Energy", "Oil"),
              ("CURR", "AMEX", "Stock", "N/A", "N/A"), ("B $", "OTC", "Bond", "Error", "Error"),
              ("CASE", "NYSE", "Fund", "", None)]
    nasdaq = [(1, "STAL", "N"), (2, "A.B", "N"), (3, None, "N"), (4, "File Creation Time: 0109", None), (5, "STAL", "Y")]
    other = [(11, "FRESH", "N", "N"), (12, "X", "V", "N"), (13, "STAL", "N", "N"), (14, "CURR", "P", "Y"),
             (15, "", "A", "N"), (16, None, None, None), (17, "case", "A", "y")]
    return save(
        spark, tmp_path_factory.mktemp("landed"), securities=(listed, SECURITIES),
        daily_bars=([(t, d, 4.0, 4.0, 4.0, None if t == "GONE" else 4.0, 1) for t, d in stored], BARS),
        vendor_bars=([(r, at(f), t, b, o, 9.0, 1.0, c, 10.0) for r, f, t, b, o, c in delivered], VENDOR),
        nasdaq_directory=(nasdaq, "line_no bigint, symbol string, etf string"),
        other_directory=(other, "line_no bigint, act_symbol string, exchange string, etf string"))


def test_every_vendor_row_is_appended_or_has_a_reason(spark, landed):
    rows = [(r.request_id, r.ticker, r.date.day, r.reason) for r in refresh.refresh_dropped_rows(spark, landed).collect()]
    assert sorted(rows) == [
        (1, "FRESH", 2, "out_of_window"), (1, "STAL", 5, "out_of_window"), (1, "STAL", 6, "superseded"),
        (2, "CURR", 8, "current"), (2, "GONE", 7, "not_listed"), (2, "GONE", 8, "not_listed"),
        (2, "STAL", 7, "no_open"), (2, "STAL", 10, "out_of_window"), (3, "CURR", 8, "current")]
    assert [(r.ticker, r.date.day, r.close) for r in refresh.refresh_bars(spark, landed).orderBy("ticker").collect()] == [
        ("FRESH", 7, None), ("STAL", 6, 6.0)]


def test_dropped_rows_are_written_as_a_table(spark, landed, tmp_path):
    runs.write_dropped_rows(spark, landed, landed, f"{tmp_path}/dropped")
    assert found(read(spark, f"{tmp_path}/dropped")) == found(refresh.refresh_dropped_rows(spark, landed))


def test_refresh_is_summed_up_per_status(spark, landed):
    assert found(refresh.refresh_summary(spark, landed)) == [("current", 1, 0, 0), ("new", 3, 1, 1), ("stale", 1, 1, 1)]


def test_only_bars_with_other_values_are_restatements(spark, landed):
    assert found(refresh.vendor_restatements(spark, landed)) == [
        ("STAL", at(6).date(), 2, 2, at(6), at(8), 5.0, 6.0)]


def test_coverage_and_orphans(spark, landed):
    date = dt.date
    assert found(store.history_coverage(spark, landed)) == [
        ("CURR", date(2027, 1, 8), date(2027, 1, 8), 1), ("GONE", date(2026, 12, 1), date(2026, 12, 1), 1),
        ("STAL", date(2027, 1, 4), date(2027, 1, 5), 2)]
    assert found(store.orphan_report(spark, landed)) == [
        ("B $", "dimension_only", 0), ("CASE", "dimension_only", 0), ("FRESH", "dimension_only", 0),
        ("GONE", "bars_only", 1)]


def test_lines_that_become_no_security_have_a_reason(spark, landed):
    rows = {r.line_no: r.reason for r in universe.rejected_listings(spark, landed).collect()}
    assert rows == {2: "bad_symbol", 3: "no_symbol", 4: "bad_symbol", 5: "duplicate", 12: "venue", 13: "duplicate",
                    15: "no_symbol", 16: "venue"}


def test_a_fresh_build_is_compared_with_the_dimension(spark, landed):
    assert found(universe.universe_changes(spark, landed)) == sorted([
        ("STAL", "changed", "NASDAQ", "NASDAQ", "Fund", "Stock"), ("CURR", "changed", "AMEX", "AMEX", "Stock", "Fund"),
        ("B $", "removed", "OTC", None, "Bond", None), ("CASE", "removed", "NYSE", None, "Fund", None),
        ("case", "added", None, "AMEX", None, "Stock")], key=str)


def test_profile_states_and_broken_rules_are_counted(spark, landed):
    assert found(universe.enrichment_progress(spark, landed)) == [
        ("error", 1, 0), ("filled", 1, 1), ("missing", 2, 1), ("none", 1, 0)]
    assert found(universe.validate_securities(spark, landed)) == [
        ("B $", "asset_class", 1), ("B $", "exchange", 1), ("B $", "symbol", 1)]
    twice = spark.createDataFrame([("A", "NYSE", "Fund", None, None)] * 2 + [("", "nyse", "Fund", None, None)], SECURITIES)
    assert found(validate_securities(twice)) == [("", "exchange", 1), ("", "symbol", 1), ("A", "duplicate", 2)]
