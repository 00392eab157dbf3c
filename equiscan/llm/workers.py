"""Memory of Python workers, which Spark keeps for later tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Lets a session hand texts to its Python workers about 4 MB at a time, unless it has a limit of its own.
    Up to 64 MB are usual, of which an executor and its workers hold several copies for every task."""
    if spark.conf.get(BATCH, None) is None:
        spark.conf.set(BATCH, "4m")


def hand_back() -> None:
    """Returns what a finished task no longer uses to the system. Otherwise a worker keeps the pages of its
    largest batch, about 150 MB, through all later stages."""
    pa.default_memory_pool().release_unused()
    with suppress(OSError, AttributeError):  # only the GNU C library has it
        ctypes.CDLL(None).malloc_trim(0)


def each(work: Callable, batches: Iterator, forget: Callable[[], None] | None = None) -> Iterator:
    """``work`` on every batch of a task, and then :func:`hand_back`. Before that, ``forget`` drops what the task
    has kept from one batch to the next."""
    yield from map(work, batches)
    if forget:
        forget()
    hand_back()
