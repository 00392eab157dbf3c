"""The streaming refresh and enrichment end where their batch forms say, also when the landed
files arrive over several micro-batches and when the stream is restarted."""

import datetime as dt
import os
import tempfile

from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from equiscan.jobs import runs, streams
from equiscan.streaming import refresh_stream
from equiscan.schemas import BAR_COLUMNS, VENDOR_BARS
from equiscan.sources import load_bars, load_securities, read_table
from equiscan.streaming.enrich_stream import enrich_batch, start_enrich_stream
from equiscan import sinks, store
from equiscan.operators.freshness import last_bar_dates
from equiscan.sources import table_path
from equiscan.streaming.refresh_stream import (
    MARKS_TABLE,
    high_water_marks,
    start_refresh_stream,
    stream_refresh_rows,
)


def land_in_parts(df, folder, order_col, parts):
    """Writes ``df`` as ``parts`` files in ``order_col`` order, one folder write per part."""
    edges = df.select(F.percentile_approx(order_col, [i / parts for i in range(1, parts)], 1000)).first()[0]
    bounds = [None, *edges, None]
    for i in range(parts):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col(order_col) > F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            cond = cond & (F.col(order_col) <= F.lit(bounds[i + 1]))
        df.where(cond).coalesce(1).write.mode("append").parquet(folder)


def test_refresh_stream_matches_batch_form(spark, data_root):
    landed = os.path.join(data_root, "sf0.01")
    scratch = tempfile.mkdtemp(prefix="equiscan-stream-")
    runs.copy_landed_to_store(spark, landed, scratch)
    vendor = read_table(spark, landed, "vendor_bars")
    landing = os.path.join(scratch, "landing")
    land_in_parts(vendor, landing, "fetched_at", 3)
    checkpoint = os.path.join(scratch, "checkpoint")
    start_refresh_stream(spark, scratch, landing, checkpoint, files_per_batch=1).awaitTermination()
    # A restart finds nothing new and appends nothing.
    start_refresh_stream(spark, scratch, landing, checkpoint).awaitTermination()
    bars = load_bars(spark, landed)
    expected = bars.unionByName(stream_refresh_rows(bars, load_securities(spark, landed, ["ticker"]), vendor)
                                .select(*BAR_COLUMNS))
    got = load_bars(spark, scratch)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_refresh_stream_keeps_marks_and_sees_other_writers(spark, data_root):
    landed = os.path.join(data_root, "sf0.01")
    scratch = tempfile.mkdtemp(prefix="equiscan-stream-")
    runs.copy_landed_to_store(spark, landed, scratch)
    vendor = read_table(spark, landed, "vendor_bars")
    cut = vendor.select(F.percentile_approx("fetched_at", 0.5, 1000)).first()[0]
    early, late = vendor.where(F.col("fetched_at") <= cut), vendor.where(F.col("fetched_at") > cut)
    landing = os.path.join(scratch, "landing")
    checkpoint = os.path.join(scratch, "checkpoint")
    secs = load_securities(spark, landed, ["ticker"])

    early.coalesce(1).write.mode("append").parquet(landing)
    start_refresh_stream(spark, scratch, landing, checkpoint).awaitTermination()
    marks, current = high_water_marks(spark, scratch)
    assert current
    stored = load_bars(spark, scratch)
    marks = marks.select("ticker", "last_date")
    want = last_bar_dates(stored)
    assert marks.exceptAll(want).isEmpty() and want.exceptAll(marks).isEmpty()

    # Another writer appends a bar one day after some ticker's last one; the marks no longer
    # match the store and are recomputed, so that ticker's later deliveries start after it.
    last = want.orderBy("ticker").first()
    extra = spark.createDataFrame(
        [(last["ticker"], last["last_date"] + dt.timedelta(days=1), 1.0, 1.0, 1.0, 1.0, 1)],
        "ticker string, date date, open double, high double, low double, close double, volume bigint")
    sinks.append_bars(extra, stored, table_path(scratch, "daily_bars"))
    assert not high_water_marks(spark, scratch)[1]

    before = load_bars(spark, scratch)
    late.coalesce(1).write.mode("append").parquet(landing)
    start_refresh_stream(spark, scratch, landing, checkpoint).awaitTermination()
    expected = before.unionByName(stream_refresh_rows(before, secs, late).select(*BAR_COLUMNS))
    got = load_bars(spark, scratch)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    assert high_water_marks(spark, scratch)[1]
    assert os.path.isdir(table_path(scratch, MARKS_TABLE))


def test_enrich_stream_matches_batch(spark, data_root):
    landed = os.path.join(data_root, "sf0.01")
    scratch = tempfile.mkdtemp(prefix="equiscan-stream-")
    runs.copy_landed_to_store(spark, landed, scratch)
    lookups = read_table(spark, landed, "profile_payloads")
    landing = os.path.join(scratch, "landing")
    land_in_parts(lookups, landing, "fetched_at", 3)
    start_enrich_stream(spark, scratch, landing, os.path.join(scratch, "ck"), files_per_batch=1).awaitTermination()
    expected = enrich_batch(load_securities(spark, landed), lookups)
    got = load_securities(spark, scratch)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def small_store(spark):
    """A store with one listed ticker and one bar, and a function that lands vendor rows as a file.
    All bars are made up for the test."""
    folder = tempfile.mkdtemp(prefix="equiscan-stream-")
    bars = spark.createDataFrame([("A", "2024-01-02", 1.0, 1.0, 1.0, 1.0, 1)],
                                 "ticker string, date string, open double, high double, low double, close double, "
                                 "volume bigint")
    store.replace(bars, table_path(folder, "daily_bars"))
    spark.createDataFrame([("A", "NYSE", "Stock", "", "")],
                          "ticker string, exchange string, asset_class string, sector string, industry string"
                          ).write.parquet(table_path(folder, "securities"))

    def land(landing, request, days):
        rows = [(request, dt.datetime(2024, 2, request), "A", dt.datetime(2024, 1, d), *[float(d)] * 5) for d in days]
        spark.createDataFrame(rows, VENDOR_BARS).coalesce(1).write.mode("append").parquet(landing)

    def days():
        return sorted(r.date.day for r in load_bars(spark, folder).collect())

    return folder, land, days


def test_a_second_stream_appends_its_first_batches_too(spark):
    folder, land, days = small_store(spark)
    for request, day in ((1, 3), (2, 4)):
        landing = f"{folder}/landing{request}"
        land(landing, request, [day])
        start_refresh_stream(spark, folder, landing, f"{folder}/checkpoint{request}").awaitTermination()
    assert days() == [2, 3, 4]


def test_a_delivery_in_two_micro_batches_is_stored_whole(spark):
    folder, land, days = small_store(spark)
    landing = f"{folder}/landing"
    for part in ([8, 9], [3, 4, 8], [5]):  # later parts hold older bars, and one bar again
        land(landing, 1, part)
        start_refresh_stream(spark, folder, landing, f"{folder}/checkpoint").awaitTermination()
    assert days() == [2, 3, 4, 5, 8, 9]
    land(landing, 2, [6, 10])  # another delivery starts after the newest stored bar
    start_refresh_stream(spark, folder, landing, f"{folder}/checkpoint").awaitTermination()
    assert days() == [2, 3, 4, 5, 8, 9, 10]


def test_other_deliveries_and_writers_between_two_parts(spark):
    folder, land, days = small_store(spark)
    landing, bars = f"{folder}/landing", table_path(folder, "daily_bars")
    land(landing, 1, [5])
    start_refresh_stream(spark, folder, landing, f"{folder}/checkpoint").awaitTermination()
    land(landing, 2, [4, 7])  # another delivery, late for day 4
    start_refresh_stream(spark, folder, landing, f"{folder}/checkpoint").awaitTermination()
    other = load_bars(spark, folder).where("date = '2024-01-02'").withColumn("date", F.lit(dt.date(2024, 1, 8)))
    sinks.append_bars(other, load_bars(spark, folder), bars)
    land(landing, 1, [3, 7, 8, 9])  # the rest of the first delivery; days 7 and 8 are stored by now
    start_refresh_stream(spark, folder, landing, f"{folder}/checkpoint").awaitTermination()
    assert days() == [2, 3, 5, 7, 8, 9]


def test_a_stop_between_the_append_and_the_marks(spark, monkeypatch):
    folder, land, days = small_store(spark)
    landing = f"{folder}/landing"
    land(landing, 1, [8])

    def stop(*_):
        raise RuntimeError("stopped")

    for function in ("keep_marks", None):
        with monkeypatch.context() as patched:
            if function:
                patched.setattr(refresh_stream, function, stop)
            query = start_refresh_stream(spark, folder, landing, f"{folder}/checkpoint")
            try:
                query.awaitTermination()
            except StreamingQueryException:
                assert function
        assert days() == [2, 8]
    land(landing, 1, [3, 4])
    start_refresh_stream(spark, folder, landing, f"{folder}/checkpoint").awaitTermination()
    assert days() == [2, 3, 4, 8]


def test_replay_does_not_depend_on_the_batches(spark, data_root):
    """Deliveries in fetch order, cut into files anywhere, also within a delivery."""
    landed = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="equiscan-stream-")
    for name in ("daily_bars", "securities"):
        read_table(spark, landed, name).write.parquet(table_path(folder, name))
    vendor = read_table(spark, landed, "vendor_bars").toPandas().sort_values(["fetched_at", "request_id"], kind="stable")
    size = len(vendor) // 4 + 1
    for at in range(0, len(vendor), size):
        (spark.createDataFrame(vendor[at:at + size], VENDOR_BARS).coalesce(1).write.mode("append")
         .parquet(table_path(folder, "vendor_bars")))
    cut, whole = (sorted(map(str, f.collect())) for f in (
        streams.stream_refresh_bars(spark, folder, files_per_batch=1), streams.stream_refresh_bars(spark, landed)))
    assert cut == whole and whole
    replay = streams.refresh_replay(spark, landed).toPandas()
    assert not replay.duplicated(["ticker", "date"]).any()
    assert len(replay) - (replay.outcome == "batch_only").sum() == load_bars(spark, landed).count() + len(whole)
