"""The stored tables: the bar store and the security dimension.

A tables folder holds one Parquet table per name (``<dir>/<name>.parquet``), either a plain
Parquet file or folder, or a versioned table written by :mod:`equiscan.store`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan import store
from equiscan.functions import nan_to_null, parse_date
from equiscan.schemas import BAR_COLUMNS, PRICE_COLUMNS, SECURITY_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads table ``name`` of a tables folder, resolving a versioned table to its current rows."""
    return store.read(spark, table_path(tables_dir, name))


def scan_bars(raw: DataFrame) -> DataFrame:
    """Stored bars with the date parsed from ``YYYY-MM-DD`` and NaN prices as NULL."""
    date = F.col("date")
    parsed = date if dict(raw.dtypes)["date"] == "date" else parse_date(date)
    return raw.select(
        "ticker",
        parsed.alias("date"),
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        F.col("volume").cast("bigint").alias("volume"),
    )


def scan_securities(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The security dimension, with ``sector`` and ``industry`` added as NULL when absent."""
    present = set(raw.columns)
    missing = {c: F.lit(None).cast("string") for c in ("sector", "industry") if c not in present}
    out = raw.withColumns(missing) if missing else raw
    return out.select(*(columns or SECURITY_COLUMNS))


def load_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_bars(read_table(spark, tables_dir, "daily_bars")).select(*BAR_COLUMNS)


def load_securities(spark: SparkSession, tables_dir: str,
                    columns: list[str] | None = None) -> DataFrame:
    return scan_securities(read_table(spark, tables_dir, "securities"), columns)
