"""Exact, linearly interpolated quantiles computed without gathering a group in one task.

For values sorted ``x_0 <= ... <= x_(m-1)`` and ``h = (m - 1) p`` the quantile is
``x_floor(h) + (h - floor(h)) (x_(floor(h)+1) - x_floor(h))``; missing values are ignored and a
group without values has a NULL quantile.

Spark's exact ``percentile`` merges every distinct value of a group in one task. Here each group
takes three distributed passes instead:

1. count the values and ask ``percentile_approx`` (a mergeable sketch of bounded size) for two
   values that bracket the wanted ranks;
2. count the values below and up to the bracket, which proves it holds both order statistics
   (an unproven side is widened to the end of the range, so the answer stays exact);
3. group the few values inside the bracket by value and number them with a running count.

Where a count shows that every group is small, one pass sorts each group's values instead.

Only the bracket, a small slice of each group, is ever ordered in one task. Without groups, a
bracket whose proven size is at most ``GATHER_LIMIT`` values is sorted as one array in a single
aggregate instead of being numbered with shuffles; larger brackets take the numbering.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiscan.functions import nan_to_null

ACCURACY = 10_000

# Largest proven bracket (values over all specs) that is sorted as one array.
GATHER_LIMIT = 250_000


@dataclass(frozen=True)
class QuantileSpec:
    """Quantile ``p`` of column ``column``, reported under ``name``."""

    name: str
    column: str
    p: float


def _values(one_row: DataFrame) -> dict:
    """Computes a one-row frame once and returns its values by column."""
    row = one_row.first()
    return row.asDict() if row is not None else {c: None for c in one_row.columns}


def _as_literals(one_row: DataFrame, values: dict | None = None) -> dict[str, Column]:
    """The values of a one-row frame as typed literal columns."""
    values = _values(one_row) if values is None else values
    types = dict(one_row.dtypes)
    return {c: F.lit(values[c]).cast(types[c]) for c in one_row.columns}


def _settle(one_row: DataFrame, values: dict | None = None) -> DataFrame:
    """A one-row frame replaced by its computed values, so later readers do not rerun it."""
    return one_row.sparkSession.range(1).select(
        *[v.alias(c) for c, v in _as_literals(one_row, values).items()])


def _attach(df: DataFrame, per_group: DataFrame, group_cols: list[str]) -> DataFrame:
    """Adds the per-group columns to every row of ``df``. Without groups, ``per_group`` is a
    single row whose values become literals."""
    if group_cols:
        return df.join(per_group, group_cols, "inner")
    return df.withColumns(_as_literals(per_group))


def exact_quantiles(df: DataFrame, specs: Sequence[QuantileSpec],
                    group_cols: Sequence[str] = (), accuracy: int = ACCURACY) -> DataFrame:
    """One row per group of ``df`` with, for each spec, columns ``<name>`` (the exact quantile)
    and ``<name>_n`` (the number of non-null values)."""
    g = list(group_cols)
    if g:
        sizes = df.groupBy(*g).count()
        if (sizes.agg(F.max("count")).first()[0] or 0) <= GATHER_LIMIT:
            return _sorted_groups(df, specs, g)
    width = 2.0 / accuracy
    values = {s.name: nan_to_null(F.col(s.column)) for s in specs}

    # Pass 1: counts and approximate brackets.
    pass1 = []
    for s in specs:
        lo_p, hi_p = max(s.p - width, 0.0), min(s.p + width, 1.0)
        pass1 += [
            F.count(values[s.name]).alias(f"_m_{s.name}"),
            F.percentile_approx(values[s.name], [lo_p, hi_p], accuracy).alias(f"_b_{s.name}"),
        ]
    stats = (df.groupBy(*g) if g else df.groupBy()).agg(*pass1)
    for s in specs:
        m = F.col(f"_m_{s.name}")
        h = (m - F.lit(1)).cast("double") * F.lit(s.p)
        stats = stats.withColumns({
            f"_h_{s.name}": h,
            f"_k_{s.name}": F.floor(h).cast("bigint"),
            f"_lo_{s.name}": F.col(f"_b_{s.name}")[0],
            f"_hi_{s.name}": F.col(f"_b_{s.name}")[1],
        }).drop(f"_b_{s.name}")
    if not g:
        stats = _settle(stats)

    # Pass 2: prove the brackets.
    probe = _attach(df.select(*g, *[values[s.name].alias(f"_v_{s.name}") for s in specs]), stats, g)
    pass2 = []
    for s in specs:
        v = F.col(f"_v_{s.name}")
        pass2 += [
            F.count_if(v < F.col(f"_lo_{s.name}")).alias(f"_below_{s.name}"),
            F.count_if(v <= F.col(f"_hi_{s.name}")).alias(f"_upto_{s.name}"),
        ]
    counts = (probe.groupBy(*g) if g else probe.groupBy()).agg(*pass2)
    bounds = stats.join(counts, g, "left") if g else _attach(stats, counts, [])
    for s in specs:
        n = s.name
        m, k = F.col(f"_m_{n}"), F.col(f"_k_{n}")
        below, upto = F.coalesce(F.col(f"_below_{n}"), F.lit(0)), F.coalesce(F.col(f"_upto_{n}"), F.lit(0))
        lo_ok = below <= k
        hi_ok = upto >= F.least(k + F.lit(2), m)
        bounds = bounds.withColumns({
            f"_lo_{n}": F.when(lo_ok, F.col(f"_lo_{n}")),
            f"_hi_{n}": F.when(hi_ok, F.col(f"_hi_{n}")),
            f"_off_{n}": F.when(lo_ok, below).otherwise(F.lit(0)),
            f"_size_{n}": F.when(hi_ok, upto).otherwise(m) - F.when(lo_ok, below).otherwise(F.lit(0)),
        })
    bounds = bounds.select(*g, *[F.col(f"_{x}_{s.name}") for s in specs
                                 for x in ("m", "h", "k", "lo", "hi", "off", "size")])
    known = None
    if not g:
        known = _values(bounds)
        bounds = _settle(bounds, known)

    # Pass 3: order the values inside the brackets.
    vals = df.select(*g, *[values[s.name].alias(f"_v_{s.name}") for s in specs])
    if not g:
        probe = _attach(vals, bounds, [])
        if sum(known[f"_size_{s.name}"] for s in specs) <= GATHER_LIMIT:
            return _sorted_brackets(probe, specs, known)
        wide = _numbered(probe, bounds, specs, [])
        # Without groups the answer is one row of literals, so readers of it start no job.
        base = stats.select(*[f"_m_{s.name}" for s in specs])
        return _settle(_attach(base, wide, []).select(*_out_columns(specs)))
    # Groups whose brackets fit sort them as arrays; the others number them. Both read the same
    # bounds, whose shuffles Spark computes once and reuses.
    fits = sum(F.col(f"_size_{s.name}") for s in specs) <= F.lit(GATHER_LIMIT)
    small, large = bounds.where(fits), bounds.where(~fits)
    wide = _gathered(vals.join(small, g, "inner"), small, specs, g).unionByName(
        _numbered(vals.join(large, g, "inner"), large, specs, g))
    return (stats.select(*g, *[f"_m_{s.name}" for s in specs]).join(wide, g, "left")
            .select(*g, *_out_columns(specs)))


def _sorted_groups(df: DataFrame, specs: Sequence[QuantileSpec], g: list[str]) -> DataFrame:
    """Quantiles of groups that all have at most ``GATHER_LIMIT`` rows: each group's values are sorted
    as one array in a single pass. Null group values make groups of their own."""
    arrays = df.groupBy(*g).agg(*[
        F.array_sort(F.collect_list(nan_to_null(F.col(s.column)))).alias(f"_a_{s.name}") for s in specs])
    out = []
    for s in specs:
        a, m = F.col(f"_a_{s.name}"), F.size(f"_a_{s.name}")
        h = (m - F.lit(1)).cast("double") * F.lit(s.p)
        k = F.floor(h).cast("int")
        x0 = F.get(a, k)
        step = F.get(a, F.least(k + F.lit(1), m - F.lit(1))) - x0
        out += [F.when(m > 0, x0 + (h - k.cast("double")) * step).alias(s.name), m.cast("bigint").alias(f"{s.name}_n")]
    return arrays.select(*g, *out)


def _out_columns(specs: Sequence[QuantileSpec]) -> list[Column]:
    return [c for s in specs for c in (F.col(s.name), F.col(f"_m_{s.name}").alias(f"{s.name}_n"))]


def _inside(name: str) -> Column:
    """The value lies in its proven bracket (an unproven side is open)."""
    v, lo, hi = F.col(f"_v_{name}"), F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
    return v.isNotNull() & (lo.isNull() | (v >= lo)) & (hi.isNull() | (v <= hi))


def _numbered(probe: DataFrame, bounds: DataFrame, specs: Sequence[QuantileSpec],
              g: list[str]) -> DataFrame:
    """Pass 3 for any bracket size: the bracket's values are counted per distinct value and
    numbered with a running count, and the order statistics are picked by their positions."""
    cells = [F.when(_inside(s.name), F.struct(F.lit(s.name).alias("_q"), F.col(f"_v_{s.name}").alias("_v")))
             for s in specs]
    bracket = (
        probe.select(*g, F.explode(F.array(*cells)).alias("_c"))
        .where(F.col("_c").isNotNull())
        .select(*g, "_c._q", "_c._v")
        .groupBy(*g, "_q", "_v")
        .count()
    )
    running = Window.partitionBy(*g, "_q").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    bracket = bracket.withColumn("_cum", F.sum("count").over(running))

    long_bounds = bounds.select(*g, F.explode(F.array(*[
        F.struct(F.lit(s.name).alias("_q"), F.col(f"_m_{s.name}").alias("_m"),
                 F.col(f"_h_{s.name}").alias("_h"), F.col(f"_k_{s.name}").alias("_k"),
                 F.col(f"_off_{s.name}").alias("_off"))
        for s in specs])).alias("_b")).select(*g, "_b.*")
    ranked = bracket.join(long_bounds, [*g, "_q"], "inner")
    end = F.col("_off") + F.col("_cum")
    start = end - F.col("count")
    k = F.col("_k")
    k1 = F.least(k + F.lit(1), F.col("_m") - F.lit(1))

    def at(r: Column) -> Column:
        return F.min(F.when((start <= r) & (r < end), F.col("_v")))

    picked = ranked.groupBy(*g, "_q").agg(
        at(k).alias("_x0"), at(k1).alias("_x1"), F.first("_h").alias("_h"), F.first("_k").alias("_k")
    )
    frac = F.col("_h") - F.col("_k").cast("double")
    picked = picked.withColumn("_t", F.col("_x0") + frac * (F.col("_x1") - F.col("_x0")))
    return picked.groupBy(*g).agg(*[F.max(F.when(F.col("_q") == s.name, F.col("_t"))).alias(s.name)
                                    for s in specs])


def _gathered(probe: DataFrame, bounds: DataFrame, specs: Sequence[QuantileSpec],
              g: list[str]) -> DataFrame:
    """Pass 3 for groups whose brackets together hold at most ``GATHER_LIMIT`` values: each
    bracket is collected and sorted as one array, and the order statistics are read by position."""
    arrays = probe.groupBy(*g).agg(*[
        F.array_sort(F.collect_list(F.when(_inside(s.name), F.col(f"_v_{s.name}")))).alias(f"_a_{s.name}")
        for s in specs])
    t = arrays.join(bounds, g, "inner")
    out = []
    for s in specs:
        n = s.name
        a, m, h, k, off = (F.col(f"_{x}_{n}") for x in ("a", "m", "h", "k", "off"))
        # Positions inside a bracket of at most GATHER_LIMIT values fit an INT.
        x0 = F.try_element_at(a, F.greatest(k - off + F.lit(1), F.lit(1)).cast("int"))
        x1 = F.try_element_at(
            a, F.greatest(F.least(k + F.lit(1), m - F.lit(1)) - off + F.lit(1), F.lit(1)).cast("int"))
        frac = h - k.cast("double")
        out.append(F.when(m > F.lit(0), x0 + frac * (x1 - x0)).cast("double").alias(n))
    return t.select(*g, *out)


def _sorted_brackets(probe: DataFrame, specs: Sequence[QuantileSpec], known: dict) -> DataFrame:
    """Pass 3 without groups: each bracket, proven to hold at most ``GATHER_LIMIT`` values, is
    collected and sorted as one array, and the order statistics are read by position."""
    arrays = [F.array_sort(F.collect_list(F.when(_inside(s.name), F.col(f"_v_{s.name}")))).alias(f"_a_{s.name}")
              for s in specs]
    out = []
    row = probe.agg(*arrays)
    for s in specs:
        n = s.name
        m, h, k, off = (known[f"_{x}_{n}"] for x in ("m", "h", "k", "off"))
        if not m:
            t = F.lit(None)
        else:
            a = F.col(f"_a_{n}")
            x0 = F.element_at(a, F.lit(k - off + 1))
            x1 = F.element_at(a, F.lit(min(k + 1, m - 1) - off + 1))
            t = x0 + F.lit(h - k) * (x1 - x0)
        out += [t.cast("double").alias(n), F.lit(m).cast("bigint").alias(f"{n}_n")]
    return _settle(row.select(*out))


def approx_quantiles(df: DataFrame, specs: Sequence[QuantileSpec], group_cols: Sequence[str] = (),
                     accuracy: int = 1_000) -> DataFrame:
    """Quantiles from ``percentile_approx``, whose rank error is at most ``m / accuracy``: the
    default keeps a result within 0.1 % of the group size of the exact rank."""
    g = list(group_cols)
    aggs = []
    for s in specs:
        v = nan_to_null(F.col(s.column))
        aggs += [F.percentile_approx(v, s.p, accuracy).cast("double").alias(s.name),
                 F.count(v).alias(f"{s.name}_n")]
    return (df.groupBy(*g) if g else df.groupBy()).agg(*aggs)
