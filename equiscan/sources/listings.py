"""Exchange symbol directories, one row per file line.

The NASDAQ-listed file names its symbol ``Symbol``; the other-listed file names it ``ACT Symbol``
and carries a venue code in ``Exchange``. Both mark funds in ``ETF``. Landed tables keep the
fields as text with a ``line_no`` in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header names of the pipe-delimited files and the column names used here.
NASDAQ_FIELDS = {"Symbol": "symbol", "ETF": "etf"}
OTHER_FIELDS = {"ACT Symbol": "act_symbol", "Exchange": "exchange", "ETF": "etf"}

# Stands for "" while Spark reads a file, as it would otherwise count as an empty field.
_QUOTED_NOTHING = "\0"


def read_directory_file(spark: SparkSession, path: str, fields: dict[str, str]) -> DataFrame:
    """A pipe-delimited directory file with a header, every field as text, selected by header name
    (not position) and numbered in file order. An empty field is NULL; symbols such as ``NA`` stay text.
    Values that hold a ``|``, a quote or a line break stand in quotes, with quotes inside doubled.

    Quoted line breaks keep Spark from splitting the file, so one task reads it: a directory has a few
    thousand lines, whatever the size of the bar store."""
    raw = (spark.read.option("sep", "|").option("header", True).option("inferSchema", False)
           .option("multiLine", True).option("quote", '"').option("escape", '"')
           .option("emptyValue", _QUOTED_NOTHING).csv(path))
    out = raw.select(F.monotonically_increasing_id().alias("line_no"),
                     *[F.replace(F.col(f"`{src}`"), F.lit(_QUOTED_NOTHING), F.lit("")).alias(dst) for src, dst in fields.items()])
    return out
