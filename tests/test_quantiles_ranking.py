"""Exact quantiles and parallel numbering against brute force on small frames built here."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from equiscan.operators import quantiles
from equiscan.operators.quantiles import QuantileSpec, approx_quantiles, exact_quantiles
from equiscan.operators.ranking import number_rows


def interpolated(values, p):
    xs = sorted(v for v in values if v is not None and not math.isnan(v))
    if not xs:
        return None
    h = (len(xs) - 1) * p
    k = math.floor(h)
    hi = xs[min(k + 1, len(xs) - 1)]
    return xs[k] + (h - k) * (hi - xs[k])


@pytest.mark.parametrize("gather_limit", [quantiles.GATHER_LIMIT, 50, 0])
@pytest.mark.parametrize("accuracy", [10_000, 20])
def test_grouped_exact_quantiles_match_brute_force(spark, monkeypatch, accuracy, gather_limit):
    # A limit of 50 sends the large groups' brackets to the numbering and the small ones to
    # the sorted arrays within one query.
    monkeypatch.setattr(quantiles, "GATHER_LIMIT", gather_limit)
    rnd = random.Random(7)
    rows = []
    for g in range(6):
        n = [0, 1, 2, 5, 300, 2000][g]
        for _ in range(n):
            v = rnd.choice([None, float("nan"), 3.0, 3.0, rnd.uniform(-50, 50), float(round(rnd.uniform(0, 5)))])
            rows.append((g, v, rnd.uniform(0, 1)))
    df = spark.createDataFrame(rows, "g int, a double, b double")
    specs = [QuantileSpec("qa", "a", 0.6), QuantileSpec("qb", "b", 0.5)]
    got = {r.g: r for r in exact_quantiles(df, specs, ["g"], accuracy=accuracy).collect()}
    for g in {r[0] for r in rows}:
        a = [r[1] for r in rows if r[0] == g]
        b = [r[2] for r in rows if r[0] == g]
        want_a, want_b = interpolated(a, 0.6), interpolated(b, 0.5)
        assert (got[g].qa is None) == (want_a is None)
        if want_a is not None:
            assert math.isclose(got[g].qa, want_a, rel_tol=1e-12, abs_tol=1e-12)
        assert math.isclose(got[g].qb, want_b, rel_tol=1e-12, abs_tol=1e-12)
        assert got[g].qa_n == sum(1 for v in a if v is not None and not math.isnan(v))


def test_ungrouped_exact_quantile_with_a_hot_value(spark):
    # A third of the values are one number.
    vals = [7.0] * 3000 + [float(i) for i in range(6000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    for p in (0.0, 0.33, 0.5, 0.6, 1.0):
        got = exact_quantiles(df, [QuantileSpec("q", "x", p)], accuracy=50).first()
        assert math.isclose(got.q, float(np.quantile(vals, p)), rel_tol=1e-12)


@pytest.mark.parametrize("gather_limit", [quantiles.GATHER_LIMIT, 0])
@pytest.mark.parametrize("n", [0, 1, 2, 7, 1500])
def test_ungrouped_exact_quantiles_both_bracket_paths(spark, monkeypatch, gather_limit, n):
    # Sorted as one array under the limit, numbered with shuffles above it: same answers.
    monkeypatch.setattr(quantiles, "GATHER_LIMIT", gather_limit)
    rnd = random.Random(n)
    rows = [(rnd.choice([None, float("nan"), 2.5, rnd.uniform(-9, 9)]), rnd.uniform(0, 1)) for _ in range(n)]
    df = spark.createDataFrame(rows, "a double, b double")
    specs = [QuantileSpec("qa", "a", 0.6), QuantileSpec("qb", "b", 0.5), QuantileSpec("qc", "b", 1.0)]
    got = exact_quantiles(df, specs, accuracy=30).collect()
    assert len(got) == 1
    for name, col, p in [("qa", 0, 0.6), ("qb", 1, 0.5), ("qc", 1, 1.0)]:
        want = interpolated([r[col] for r in rows], p)
        if want is None:
            assert got[0][name] is None
        else:
            assert math.isclose(got[0][name], want, rel_tol=1e-12, abs_tol=1e-12)
    assert got[0].qa_n == sum(1 for r in rows if r[0] is not None and not math.isnan(r[0]))


def test_approx_quantiles_within_rank_bound(spark):
    rnd = random.Random(3)
    vals = [rnd.gauss(0, 1) for _ in range(20_000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    xs = sorted(vals)
    m = len(xs)
    for p in (0.5, 0.6):
        t = approx_quantiles(df, [QuantileSpec("q", "x", p)]).first().q
        below = sum(1 for v in xs if v < t)
        upto = sum(1 for v in xs if v <= t)
        assert below <= math.ceil((p + 0.01) * m) and upto >= math.floor((p - 0.01) * m)


def test_number_rows_global_and_grouped(spark):
    rnd = random.Random(11)
    rows = [(rnd.randint(0, 4), f"T{i:04d}", rnd.choice([None, rnd.uniform(0, 10), 1.0])) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, ticker string, gain double").repartition(7)
    order = [F.col("gain").desc_nulls_last(), F.col("ticker").asc()]

    def key(r):
        return (r[2] is None, -(r[2] or 0.0), r[1])

    got = {r.ticker: r.rank for r in number_rows(df, order).collect()}
    want = {r[1]: i + 1 for i, r in enumerate(sorted(rows, key=key))}
    assert got == want
    got_g = {r.ticker: r.rank for r in number_rows(df, order, ["g"]).collect()}
    for g in range(5):
        members = sorted((r for r in rows if r[0] == g), key=key)
        assert {r[1]: i + 1 for i, r in enumerate(members)} == {r[1]: got_g[r[1]] for r in members}
