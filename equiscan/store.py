"""Versioned Parquet tables with atomic replacement and committed appends.

A table folder holds numbered versions, each a ``base`` folder plus zero or more appended
``batch-<id>`` folders::

    <table>/v000001/base/            rows written when the version was created
    <table>/v000001/batch-<id>/      rows appended to that version
    <table>/v000002/base/            a later replacement

A folder counts only once Spark's job commit has written its ``_SUCCESS`` marker, so a reader
never sees a half-written replacement or batch, the previous version stays readable until the new
one is complete, and a job stopped at any point can simply be run again. Old versions are left in
place for the operator to expire; nothing here deletes data.

Plain Parquet files and folders (without versions) are read as they are.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v(\d{6,})$")
_BATCH = re.compile(r"^batch-[0-9A-Za-z_-]+\.[0-9a-f]+$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def _committed(spark: SparkSession, folder: str) -> bool:
    return _exists(spark, f"{folder}/_SUCCESS")


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(m.group(1)) for n in _children(spark, path) if (m := _VERSION.match(n)))


def current_version(spark: SparkSession, path: str) -> int | None:
    """The newest version whose base is committed, or None for a plain or absent table."""
    for v in reversed(_versions(spark, path)):
        if _committed(spark, f"{path}/v{v:06d}/base"):
            return v
    return None


def is_versioned(spark: SparkSession, path: str) -> bool:
    return current_version(spark, path) is not None


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders whose rows make up the current version of a versioned table."""
    v = current_version(spark, path)
    if v is None:
        return []
    root = f"{path}/v{v:06d}"
    batches = sorted(n for n in _children(spark, root) if _BATCH.match(n))
    return [f"{root}/base"] + [f"{root}/{b}" for b in batches if _committed(spark, f"{root}/{b}")]


def read(spark: SparkSession, path: str, schema: StructType | None = None,
         fmt: str = "parquet") -> DataFrame:
    """The current rows of a table (versioned or plain)."""
    folders = committed_folders(spark, path) or [path]
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.format(fmt).load(folders)


def replace(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Writes ``df`` as a new version of the table and returns its number.

    ``df`` may read the table's current version: that version is left untouched, so the new one
    never overwrites the rows it is computed from.
    """
    spark = df.sparkSession
    taken = _versions(spark, path)
    v = (max(taken) if taken else 0) + 1
    df.write.mode("errorifexists").format(fmt).save(f"{path}/v{v:06d}/base")
    return v


def append(df: DataFrame, path: str, batch_id: str | None = None) -> str:
    """Appends ``df`` to the current version as one committed batch and returns its folder.

    The batch becomes visible all at once when its commit marker lands. With a ``batch_id`` the
    call is idempotent: a batch that is already committed is not written again. The table must
    exist (see :func:`create`).
    """
    spark = df.sparkSession
    v = current_version(spark, path)
    if v is None:
        raise FileNotFoundError(f"no versioned table at {path}")
    root = f"{path}/v{v:06d}"
    if batch_id is not None:
        for n in _children(spark, root):
            if n.startswith(f"batch-{batch_id}.") and _committed(spark, f"{root}/{n}"):
                return f"{root}/{n}"
    # Each attempt writes its own folder; one left by a stopped attempt has no commit marker
    # and is never read.
    folder = f"{root}/batch-{batch_id or uuid.uuid4().hex}.{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


def has_batch(spark: SparkSession, path: str, batch_id: str) -> bool:
    """Whether the current version already holds a committed batch with this id."""
    v = current_version(spark, path)
    if v is None:
        return False
    root = f"{path}/v{v:06d}"
    return any(n.startswith(f"batch-{batch_id}.") and _committed(spark, f"{root}/{n}")
               for n in _children(spark, root))


class Progress:
    """The finished steps of a job of several steps, as marker files in ``folder``.

    Each run of the job has a numbered folder. A run that was stopped goes on where it was; after a
    finished one, the next run starts anew. Steps must be safe to repeat, as a stop can fall between a
    step's work and its marker.
    """

    def __init__(self, spark: SparkSession, folder: str, steps: Sequence[str]) -> None:
        self.spark, self.steps = spark, tuple(steps)
        last = max((int(n) for n in _children(spark, folder) if n.isdigit()), default=0)
        finished = last == 0 or _exists(spark, f"{folder}/{last}/{self.steps[-1]}")
        self.folder = f"{folder}/{last + finished}"

    def open(self, step: str) -> bool:
        """Whether the step is still to be done."""
        return not _exists(self.spark, f"{self.folder}/{step}")

    def finish(self, step: str) -> None:
        fs, marker = _fs(self.spark, f"{self.folder}/{step}")
        fs.create(marker, True).close()


def create(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Creates an empty versioned table unless the path already holds a table, versioned or plain
    (an empty version would hide a plain table's rows). Returns True when it created it."""
    if is_versioned(spark, path):
        return False
    # A folder with only uncommitted versions is a stopped creation and is created again.
    if _exists(spark, path) and not _versions(spark, path):
        return False
    replace(spark.createDataFrame([], schema), path)
    return True
