"""Schemas of the stored tables and of the landed inputs."""

from __future__ import annotations

from pyspark.sql import types as T

BAR_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume"]
PRICE_COLUMNS = ["open", "high", "low", "close"]

# The bar store as the screen reads it (date parsed).
BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

# The bar store as it is kept on disk: the date is ``YYYY-MM-DD`` text.
STORED_BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType(), False),
        T.StructField("date", T.StringType(), False),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

SECURITY_COLUMNS = ["ticker", "exchange", "asset_class", "sector", "industry"]

SECURITIES = T.StructType(
    [
        T.StructField("ticker", T.StringType(), False),
        T.StructField("exchange", T.StringType(), False),
        T.StructField("asset_class", T.StringType(), False),
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
    ]
)

# Vendor deliveries as they land: one row per request, ticker and bar; NaN marks a missing value.
VENDOR_BARS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("ticker", T.StringType(), False),
        T.StructField("bar_time", T.TimestampNTZType(), False),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

PROFILE_PAYLOADS = T.StructType(
    [
        T.StructField("ticker", T.StringType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("payload", T.StringType()),
    ]
)

TICKER_LIST_LINES = T.StructType(
    [T.StructField("line_no", T.LongType(), False), T.StructField("line", T.StringType(), False)]
)
