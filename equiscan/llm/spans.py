"""Spans of pattern matches in a text column, as arrays of structs, with built-in functions only.

Positions count code points, from 0, with an exclusive end.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_spans(text: Column, pattern: str, keep: Callable[[Column], Column] | None = None,
                describe: Callable[[Column, Column], dict[str, Column]] | None = None,
                described: str = "", where: Column | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern``, as an array of (start, end, ...).

    ``keep`` drops matches after the search has moved past them. ``describe`` gets the text since
    the previous match and the match itself, and returns further fields, whose names and types
    ``described`` states as a DDL fragment. ``where`` is a cheap condition that holds for every text
    with a match; other texts are not searched. A null text has no matches.

    The text between matches comes from splitting at the same pattern, so start positions are
    running sums of lengths.
    """
    ddl = f"array<struct<start:int,end:int{',' + described if described else ''}>>"
    text = F.coalesce(text, F.lit(""))
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.char_length(piece["gap"])
        end = start + F.coalesce(F.char_length(piece["match"]), F.lit(0))
        more = describe(piece["gap"], piece["match"]) if describe else {}
        span = F.struct(start.alias("start"), end.alias("end"), *[c.alias(n) for n, c in more.items()])
        wanted = piece["match"].isNotNull()
        if keep:
            wanted = wanted & keep(piece["match"])
        grown = F.concat(done["spans"], F.array(span).cast(ddl))
        return F.struct(end.alias("at"), F.when(wanted, grown).otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(ddl).alias("spans"))
    found = F.aggregate(pieces, start, step, lambda done: done["spans"])
    return found if where is None else F.when(where, found).otherwise(F.array().cast(ddl))


def has_any(text: Column, parts: Sequence[str]) -> Column:
    """Whether the text contains one of ``parts``; false for a null text."""
    found = F.lit(False)
    for part in parts:
        found = found | F.contains(text, F.lit(part))
    return F.coalesce(found, F.lit(False))


def has_digit(text: Column) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit("[0-9]")), F.lit(False))


def tagged(spans: Column, kind: str, order: int) -> Column:
    """Spans as (start, order, end, kind): sorting them puts equal starts in the order of kinds."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"),
        F.lit(kind).alias("kind")))


def merged(groups: Sequence[Column]) -> Column:
    """One array of all tagged spans, by start and then by kind."""
    return F.sort_array(F.concat(*groups))


def without_overlaps(spans: Column, taken: Column) -> Column:
    """Those of ``spans`` that share no character with a span of ``taken``."""
    return F.filter(spans, lambda s: ~F.exists(
        taken, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def masked(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans give one mask."""
    def step(done: Column, s: Column) -> Column:
        before = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        fresh = F.struct(F.concat(done["out"], before, F.lit(mask)).alias("out"), s["end"].alias("at"))
        longer = F.struct(done["out"].alias("out"), F.greatest(done["at"], s["end"]).alias("at"))
        return F.when(s["start"] >= done["at"], fresh).otherwise(longer)

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    rest = F.aggregate(spans, start, step, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
