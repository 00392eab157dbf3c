"""The daily run: its result, a stop after each step, and the directory files it can start from."""

import datetime as dt
import os
import tempfile

import pytest

from equiscan import store
from equiscan.jobs import nightly, runs, universe
from equiscan.operators.enrich import apply_profiles
from equiscan.schemas import SECURITIES
from equiscan.sources import load_bars, load_securities
from equiscan.sources.listings import NASDAQ_FIELDS, read_directory_file
from equiscan.sources.profiles import profile_fields


def state(spark, folder):
    """Bars, securities and watchlist of a store."""
    texts = {n: open(f"{folder}/results/{n}").read() for n in os.listdir(f"{folder}/results") if n.endswith(".txt")}
    return (sorted(map(str, load_bars(spark, folder).collect())),
            sorted(map(str, load_securities(spark, folder).collect())), texts)


def seeded(spark, landed):
    folder = tempfile.mkdtemp(prefix="equiscan-nightly-")
    runs.copy_landed_to_store(spark, landed, folder)
    return folder, lambda: nightly.run_nightly(spark, folder, landed, f"{folder}/results")


class Stopped(Exception):
    pass


def test_stops_and_restarts_end_with_the_same_tables(spark, data_root, monkeypatch):
    landed = os.path.join(data_root, "sf0.01")
    folder, run = seeded(spark, landed)
    selected = sorted(map(str, run().collect()))
    assert selected == sorted(map(str, nightly.nightly_run(spark, landed).collect())) and selected
    done = state(spark, folder)
    assert list(done[2]) == ["scan_results_2027-01-09.txt"]
    batches = store.committed_folders(spark, runs.bars_path(folder))
    assert sorted(map(str, run().collect())) == selected  # a second run appends nothing
    assert store.committed_folders(spark, runs.bars_path(folder)) == batches and state(spark, folder)[:2] == done[:2]

    folder, run = seeded(spark, landed)
    finish = store.Progress.finish
    # Stopped after each step, once behind its marker and twice before it.
    for step, marked in (("securities", True), ("bars", False), ("watchlist", False)):
        def stop(self, name, step=step, marked=marked):
            if name != step or marked:
                finish(self, name)
            if name == step:
                raise Stopped
        monkeypatch.setattr(store.Progress, "finish", stop)
        with pytest.raises(Stopped):
            run()
    monkeypatch.setattr(store.Progress, "finish", finish)
    run()
    assert state(spark, folder)[:2] == done[:2] and done[2].items() <= state(spark, folder)[2].items()


def test_finished_steps_are_skipped(spark):
    folder = tempfile.mkdtemp(prefix="equiscan-progress-")
    first = store.Progress(spark, folder, ["a", "b"])
    first.finish("a")
    again = store.Progress(spark, folder, ["a", "b"])
    assert not again.open("a") and again.open("b")
    again.finish("b")
    assert store.Progress(spark, folder, ["a", "b"]).open("a")


def test_directory_files_keep_awkward_values(spark):
    folder = tempfile.mkdtemp(prefix="equiscan-files-")
    with open(f"{folder}/nasdaq.txt", "w", newline="") as f:  # made up for the test
        f.write('ETF|Name|Symbol\nN|"7"" | Screens\nInc"| A \n|x|NA\nY||NULL\nN|5" wide|"Q""|\r\nQ"\nY|z|\n"N"|z|""\nN|z|B.W\nN|z|NA\n')
    with open(f"{folder}/other.txt", "w", newline="") as f:
        f.write("ACT Symbol|Exchange|ETF\r\nNA|N|N\r\nIBM|N|N\r\nSPY|P|Y\r\nODD|Z|N\r\n")
    read = read_directory_file(spark, f"{folder}/nasdaq.txt", NASDAQ_FIELDS).orderBy("line_no").collect()
    assert [(r["symbol"], r["etf"]) for r in read] == [
        (" A ", "N"), ("NA", None), ("NULL", "Y"), ('Q"|\r\nQ', "N"), (None, "Y"), ("", "N"), ("B.W", "N"), ("NA", "N")]

    spark.createDataFrame([("IBM", dt.datetime(2027, 1, 8), '{"sector": "Tech", "industry": 1.50}')],
                          "ticker string, fetched_at timestamp, payload string").write.parquet(f"{folder}/profile_payloads.parquet")
    runs.load_universe_files(spark, folder, f"{folder}/nasdaq.txt", f"{folder}/other.txt", folder)
    assert {tuple(r) for r in load_securities(spark, folder).collect()} == {
        (" A ", "NASDAQ", "Stock", None, None), ("NA", "NASDAQ", "Stock", None, None), ("NULL", "NASDAQ", "Fund", None, None),
        ('Q"|\r\nQ', "NASDAQ", "Stock", None, None), ("IBM", "NYSE", "Stock", "Tech", "1.50"),
        ("SPY", "AMEX", "Fund", None, None)}
    rejected = store.read(spark, f"{folder}/rejected_listings.parquet").collect()
    assert sorted((r["source"], r["symbol"] or "", r["reason"]) for r in rejected) == [
        ("nasdaq", "", "no_symbol"), ("nasdaq", "", "no_symbol"), ("nasdaq", "B.W", "bad_symbol"),
        ("nasdaq", "NA", "duplicate"), ("other", "NA", "duplicate"), ("other", "ODD", "venue")]
    # Files that list nothing leave the dimension as it is.
    with open(f"{folder}/none.txt", "w") as f:
        f.write("Symbol|ETF|ACT Symbol|Exchange\n")
    assert runs.load_universe_files(spark, folder, f"{folder}/none.txt", f"{folder}/none.txt", folder) is None
    assert load_securities(spark, folder).count() == 6


def test_profiles_in_detail():
    error = ("Error", "Error", False)
    assert profile_fields('{"sector":"A"} {"x":1}') == profile_fields('{"sector":"A"}}') == error
    assert profile_fields('{"sector":NaN}') == profile_fields("[1]") == profile_fields("null") == profile_fields(None) == error
    assert profile_fields("[" * 100_000) == profile_fields('{"sector": "cut') == error
    assert profile_fields(' {"sector":1.50,"industry":1e3}\n') == ("1.50", "1e3", True)
    assert profile_fields('{"sector":true,"Industry":"x"}') == ("true", "N/A", True)
    assert profile_fields('{"sector":"","industry":null}') == ("", None, True)
    assert profile_fields(r'{"sector":"é ","industry":"\ud800"}') == ("é ", "?", True)


def test_an_empty_build_keeps_the_stored_dimension(spark, data_root, monkeypatch):
    landed = os.path.join(data_root, "sf0.001")
    monkeypatch.setattr(universe, "build_universe", lambda *_: spark.createDataFrame([], SECURITIES))
    stored = load_securities(spark, landed)
    kept = nightly.updated_securities(spark, stored, landed)
    assert sorted(map(str, kept.collect())) == sorted(
        map(str, apply_profiles(stored, universe.parse_profiles(spark, landed)).collect()))
