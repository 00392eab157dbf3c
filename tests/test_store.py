"""The versioned table store: replacement, committed appends, restarts."""

import datetime as dt
import os
import tempfile

import pytest

from equiscan import sinks, store
from equiscan.jobs import runs
from equiscan.schemas import STORED_BARS
from equiscan.sources import load_bars, read_table


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="equiscan-test-")


def test_replace_keeps_old_version_readable(spark, scratch):
    path = os.path.join(scratch, "t.parquet")
    store.replace(spark.createDataFrame([(1,)], "x int"), path)
    first = store.read(spark, path)
    store.replace(first.selectExpr("x + 1 AS x"), path)
    assert [r.x for r in store.read(spark, path).collect()] == [2]
    assert os.path.isdir(os.path.join(path, "v000001", "base"))


def test_create_leaves_a_plain_table_and_finishes_a_stopped_creation(spark, scratch):
    plain = os.path.join(scratch, "plain.parquet")
    row = [("A", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 5)]
    spark.createDataFrame(row, STORED_BARS).write.parquet(plain)
    assert not store.create(spark, plain, STORED_BARS)
    assert store.read(spark, plain).count() == 1
    stopped = os.path.join(scratch, "stopped.parquet")
    os.makedirs(os.path.join(stopped, "v000001", "base"))
    assert store.create(spark, stopped, STORED_BARS)
    assert store.is_versioned(spark, stopped) and store.read(spark, stopped).count() == 0


def test_ensure_store_creates_both_tables(spark, scratch):
    assert runs.ensure_store(spark, scratch)
    assert store.is_versioned(spark, runs.bars_path(scratch))
    assert store.is_versioned(spark, runs.securities_path(scratch))
    assert not runs.ensure_store(spark, scratch)


def test_uncommitted_folders_are_ignored_and_batches_are_idempotent(spark, scratch):
    path = os.path.join(scratch, "t.parquet")
    store.create(spark, path, STORED_BARS)
    row = [("A", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 5)]
    # A stopped attempt: files without a commit marker.
    os.makedirs(os.path.join(path, "v000001", "batch-x.0"))
    spark.createDataFrame(row, STORED_BARS).write.parquet(os.path.join(path, "v000001", "batch-x.0", "data"))
    assert store.read(spark, path).count() == 0
    store.append(spark.createDataFrame(row, STORED_BARS), path, batch_id="b1")
    store.append(spark.createDataFrame(row, STORED_BARS), path, batch_id="b1")
    assert store.read(spark, path).count() == 1 and store.has_batch(spark, path, "b1")


def test_refresh_job_appends_once(spark, data_root, scratch):
    landed = os.path.join(data_root, "sf0.001")
    runs.copy_landed_to_store(spark, landed, scratch)
    before = load_bars(spark, scratch).count()
    added = runs.refresh(spark, scratch, landed)
    assert added > 0 and load_bars(spark, scratch).count() == before + added
    assert runs.refresh(spark, scratch, landed) == 0


def test_append_rejects_conflicts(spark, data_root, scratch):
    landed = os.path.join(data_root, "sf0.001")
    runs.copy_landed_to_store(spark, landed, scratch)
    bars = load_bars(spark, scratch)
    with pytest.raises(sinks.AppendRejected):
        sinks.append_bars(bars.limit(3), bars, runs.bars_path(scratch))
    assert load_bars(spark, scratch).count() == bars.count()


def test_audit_repair_and_watchlist_files(spark, data_root, scratch):
    landed = os.path.join(data_root, "sf0.01")
    runs.copy_landed_to_store(spark, landed, scratch)
    list_path = os.path.join(scratch, "repair_list")
    flagged = runs.audit(spark, scratch, list_path).count()
    listed = sinks.read_ticker_list_store(spark, list_path).count()
    assert flagged == listed
    runs.audit_and_repair(spark, scratch, list_path)
    assert runs.audit(spark, scratch, os.path.join(scratch, "second_list")).count() == 0
    results = os.path.join(scratch, "scan_results")
    out = runs.scan_and_export(spark, scratch, results, as_of=dt.date(2027, 1, 9))
    name = os.path.join(results, "scan_results_2027-01-09.txt")
    if out.count():
        text = open(name).read()
        assert not text.endswith("\n") and text.startswith("###")
    else:
        assert not os.path.exists(name)


def test_clear_and_build_universe(spark, data_root, scratch):
    landed = os.path.join(data_root, "sf0.01")
    runs.copy_landed_to_store(spark, landed, scratch)
    runs.clear_bars(spark, scratch)
    assert load_bars(spark, scratch).count() == 0
    assert read_table(spark, scratch, "securities").count() > 0
    runs.build_and_store_universe(spark, scratch, landed)
    assert read_table(spark, scratch, "securities").columns == ["ticker", "exchange", "asset_class", "sector", "industry"]


def test_versions_may_have_more_than_six_digits(spark, tmp_path):
    path = f"{tmp_path}/t.parquet"
    for version in (999_999, 1_000_000):
        spark.range(version, version + 1).write.parquet(f"{path}/v{version:06d}/base")
    assert store.current_version(spark, path) == 1_000_000
