"""The hand-edited ticker list: one ticker per line, with stray white space and blank lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.functions import strip_whitespace


def read_ticker_list(lines: DataFrame) -> DataFrame:
    """``(line_no, ticker)`` for every line that is not blank after stripping; inner spaces and
    case are kept and repeats stay."""
    return (lines.select("line_no", strip_whitespace("line").alias("ticker"))
            .where(F.col("ticker") != ""))


def listed_tickers(lines: DataFrame) -> DataFrame:
    """The distinct tickers of the list."""
    return read_ticker_list(lines).select("ticker").distinct()


def read_ticker_list_file(spark: SparkSession, path: str) -> DataFrame:
    """A ticker list kept as a text file, numbered in file order."""
    raw = spark.read.text(path)
    return raw.select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))
