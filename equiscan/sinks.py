"""Writers: every write lands in a new committed folder (see :mod:`equiscan.store`), so a reader
never sees a partial result and a stopped job can run again."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pandas as pd
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan import store
from equiscan.plans.refresh import check_append_batch
from equiscan.schemas import BAR_COLUMNS, SECURITY_COLUMNS
from equiscan.session import pin


class AppendRejected(ValueError):
    """A batch of bars holds a key the store already has, or a key twice."""


def stored_form(bars: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Bars as the store keeps them: the date as ``YYYY-MM-DD`` text."""
    return bars.select("ticker", F.date_format("date", "yyyy-MM-dd").alias("date"), *BAR_COLUMNS[2:], *extra)


def append_bars(new: DataFrame, stored: DataFrame | None, path: str, batch_id: str | None = None,
                extra: Sequence[str] = ()) -> int:
    """Appends ``new`` to the bar store at ``path`` as one committed batch and returns the row
    count. ``stored`` is the store's current content (date parsed). Empty input writes nothing;
    a key already stored or repeated within the batch rejects the whole batch.

    ``stored=None`` is for callers that prove every row newer than its ticker's stored bars (the
    delivery stream, from its high-water marks): only repeats within the batch are checked.

    The batch is pinned first, so counting, checking and writing it compute it once."""
    batch = pin(new.select(*BAR_COLUMNS, *extra))
    n = batch.count()
    if n == 0:
        return 0
    if stored is None:
        stored = batch.where(F.lit(False))
    conflicts = check_append_batch(batch, stored)
    if not conflicts.isEmpty():
        sample = [tuple(r) for r in conflicts.limit(10).collect()]
        raise AppendRejected(f"batch rejected, conflicting keys such as {sample}")
    store.append(stored_form(batch, extra), path, batch_id)
    return n


def replace_bars(bars: DataFrame, path: str) -> int:
    """Writes ``bars`` as the new version of the bar store."""
    return store.replace(stored_form(bars.select(*BAR_COLUMNS)), path)


def replace_securities(securities: DataFrame, path: str) -> int | None:
    """Writes the security dimension (all five columns) as a new version; an empty frame leaves
    the stored one alone and returns None."""
    written = pin(securities.select(*SECURITY_COLUMNS))  # computed once for the test and the write
    if written.isEmpty():
        return None
    return store.replace(written, path)


def write_ticker_list(tickers: DataFrame, path: str) -> int | None:
    """Writes the tickers one per line as a new version of the list at ``path``; when there are
    none, writes nothing and keeps any older list. The tickers are pinned first, so the test for
    none and the write compute them once."""
    listed = pin(tickers.select("ticker"))
    if listed.isEmpty():
        return None
    return store.replace(listed, path, fmt="text")


def read_ticker_list_store(spark: SparkSession, path: str) -> DataFrame:
    """A list written by :func:`write_ticker_list`, as ``(line_no, line)``."""
    raw = store.read(spark, path, fmt="text")
    return raw.select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def write_table(df: DataFrame, path: str) -> int:
    """Writes a report or quarantine table as a new version."""
    return store.replace(df, path)


def write_text_file(spark: SparkSession, folder: str, name: str, text: str) -> str:
    """Writes ``text`` exactly (no trailing newline) as ``folder/name``. The bytes go to a
    temporary name first and are renamed into place, so the file appears complete or not at
    all."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}")
    staging = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/.{name}.{uuid.uuid4().hex}.tmp")
    fs = target.getFileSystem(conf)
    fs.mkdirs(target.getParent())
    out = fs.create(staging, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(target):
        # Keep the older file under a dated name instead of removing it.
        fs.rename(target, jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.{uuid.uuid4().hex[:8]}.old"))
    if not fs.rename(staging, target):
        raise OSError(f"could not move the watchlist into {target}")
    return target.toString()


def write_text_files(lines: DataFrame, folder: str, name: str = "file_name", text: str = "watchlist") -> int:
    """Writes each row's text as a file of its own, from the tasks, and returns the number of files. Files
    appear complete or not at all, and a repeated task writes the same ones again. ``folder`` is a
    path or URI that pyarrow can open on every executor (shared folder, HDFS, S3, GCS)."""
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = FileSystem.from_uri(folder) if "://" in folder else (LocalFileSystem(), folder)
        files.create_dir(root, recursive=True)
        for frame in frames:
            for file, content in zip(frame[name], frame[text], strict=True):
                staging = f"{root}/.{file}.{uuid.uuid4().hex}"
                with files.open_output_stream(staging) as out:
                    out.write(content.encode())
                files.move(staging, f"{root}/{file}")
            yield pd.DataFrame({"files": [len(frame)]})

    return lines.select(name, text).mapInPandas(write, "files long").agg(F.sum("files")).first()[0] or 0


def write_watchlist(watchlist: DataFrame, folder: str) -> str | None:
    """Writes the watchlist line as the file its row names; nothing when the frame is empty.
    The frame holds at most one row, a single line of text."""
    row = watchlist.first()
    if row is None:
        return None
    return write_text_file(watchlist.sparkSession, folder, row["file_name"], row["watchlist"])
