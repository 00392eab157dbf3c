"""Landed company-profile lookups: one JSON object per lookup, or NULL when it failed."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.config import SECTOR_ERROR, SECTOR_NONE

FIELDS = ("sector", "industry")


class _Number(str):
    """A number as it is written."""


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _as_text(value: object) -> str | None:
    if value is None or isinstance(value, str):
        # Half of a surrogate pair, which an escape can hold, is no character.
        return value and str(value).encode("utf-8", "replace").decode()
    return json.dumps(value, ensure_ascii=False)


def profile_fields(payload: str | None) -> tuple[str | None, str | None, bool]:
    """Sector, industry and whether the text is a JSON object from beginning to end. Strings come
    decoded, numbers and booleans as written."""
    try:
        found = json.loads(payload or "", parse_float=_Number, parse_int=_Number, parse_constant=_refuse)
    except (ValueError, RecursionError):
        found = None
    if not isinstance(found, dict):
        return SECTOR_ERROR, SECTOR_ERROR, False
    return (*(_as_text(found.get(f, SECTOR_NONE)) for f in FIELDS), True)


def parse_profiles(raw: DataFrame) -> DataFrame:
    """(ticker, fetched_at, sector, industry, ok) per distinct lookup; ``N/A`` stands for an absent key.
    A NULL payload or text that is not a JSON object (cut off, an array, a JSON null, with more text after
    it) gives ``Error`` in both and ``ok`` false.

    Spark's own JSON functions stop reading at the end of the first object and spell numbers anew, so a
    pandas function reads the payloads; there is a handful for each security."""
    def read(payloads: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profile_fields(p) for p in payloads], columns=[*FIELDS, "ok"])

    parsed = F.pandas_udf(read, "sector string, industry string, ok boolean")("payload")
    return (raw.dropDuplicates(["ticker", "fetched_at"]).select("ticker", "fetched_at", parsed.alias("_p"))
            .select("ticker", "fetched_at", "_p.*"))
