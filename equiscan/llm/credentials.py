"""Finds credentials in texts by exact patterns and by tests of randomness.

Three patterns find what has a fixed form: assigned passwords and tokens, access key ids and long
hexadecimal strings. Any other long token that mixes letters and digits, or small and capital letters as
no word does, may be key material. Its encoding (hexadecimal, base32, letters or base64) is inferred from its characters, and three tests ask
whether it could be random bytes in that encoding: chi-squared uniformity over the alphabet, the
number of runs above and below the middle of the alphabet, and the correlation of neighbours.

Ordinary tokens fail these tests. A test on a short token says little, and many tests on a large
corpus reject some random tokens by chance. So rejections are controlled separately for each class
of lengths: a token counts as ordinary only if the share of random tokens wrongly rejected with it
stays below the given rate (Benjamini and Hochberg's step-up rule on a grid of p-values).
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscan.llm.spans import has_any, masked, match_spans, merged, tagged, without_overlaps

KINDS = ("assign", "access", "hex")

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]++)")
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"

def _candidate(signs: str) -> str:
    """20 or more of ``signs`` that mix letters with digits, or letters only in an order of cases that words and
    joined words do not have."""
    digits = rf"(?=[{signs}]*?[0-9])(?=[{signs}]*?[A-Za-z])"
    letters = rf"(?=[A-Za-z]*?[a-z][A-Z])(?=[A-Za-z]*?[A-Z][A-Z])(?=[A-Za-z]++(?![{signs}]))"
    return rf"(?:{digits}|{letters})[{signs}]{{20,}}+"


# A slash is a sign of base64, but in addresses and paths it parts names. Behind a dot or a slash a token has none.
_NAME = "A-Za-z0-9+_=-"
_TOKEN = "/" + _NAME
CANDIDATE = rf"(?<![.{_TOKEN}])(?!/){_candidate(_TOKEN)}|(?<=[./]){_candidate(_NAME)}"

#: Alphabets in the order in which a token is tried against them, with its case and its signs
#: brought to the form used here.
ALPHABETS = {"hex": "0123456789abcdef", "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
             "letters": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
             "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"}

GRID = 20  # p-values are told apart to a twentieth of a power of ten
_WORST = 30 * GRID


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, to about 1e-7 (Abramowitz and Stegun 26.2.17)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    upper = series * F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    return F.when(z >= 0, upper).otherwise(1 - upper)


def _moments(places: Column) -> Column:
    """Sums over neighbouring places of a token in its alphabet, in one pass."""
    zero = F.struct(*[F.lit(0.0).alias(n) for n in ("n", "sum", "squares", "products", "high", "runs", "last")])

    def step(a: Column, x: Column) -> Column:
        first = a["n"] == 0
        turned = (x > 0) != (a["last"] > 0)
        return F.struct(
            (a["n"] + 1).alias("n"), (a["sum"] + x).alias("sum"), (a["squares"] + x * x).alias("squares"),
            (a["products"] + F.when(first, 0.0).otherwise(x * a["last"])).alias("products"),
            (a["high"] + F.when(x > 0, 1.0).otherwise(0.0)).alias("high"),
            (a["runs"] + F.when(first | turned, 1.0).otherwise(0.0)).alias("runs"), x.alias("last"))

    return F.aggregate(places, zero, step)


def randomness(token: Column) -> Column:
    """The p-value under the hypothesis that ``token`` encodes random bytes: three times the
    smallest of the three tests' p-values, at most 1."""
    plain = F.translate(F.regexp_replace(token, "=+$", ""), "-_", "+/")
    alphabet = (F.when(F.regexp_like(plain, F.lit("^(?:[0-9a-f]+|[0-9A-F]+)$")), ALPHABETS["hex"])
                .when(F.regexp_like(plain, F.lit("^[A-Z2-7]+$")), ALPHABETS["base32"])
                .when(F.regexp_like(plain, F.lit("^[A-Za-z]+$")), ALPHABETS["letters"])
                .otherwise(ALPHABETS["base64"]))

    def tests(x: Column) -> Column:
        """x: the token and its alphabet."""
        k = F.length(x["alphabet"]).cast("double")
        places = F.transform(F.split(x["token"], ""), lambda c: (
            F.position(c, x["alphabet"]).cast("double") - (k + 1) / 2))
        squares = F.aggregate(F.transform(F.split(x["alphabet"], ""), lambda c: (
            F.length(x["token"]) - F.length(F.replace(x["token"], c, F.lit("")))).cast("double")),
            F.lit(0.0), lambda total, n: total + n * n)
        return F.struct(k.alias("k"), squares.alias("squares"), _moments(places).alias("m"))

    def p_value(t: Column) -> Column:
        m, k = t["m"], t["k"]
        n = m["n"]
        chi = F.greatest(t["squares"] * k / n - n, F.lit(0.0))
        spread = 2 / (9 * (k - 1))  # Wilson and Hilferty: the cube root is close to normal
        uniform = _tail((F.pow(chi / (k - 1), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread))
        low = n - m["high"]
        expected = 2 * m["high"] * low / n + 1
        variance = (expected - 1) * (expected - 2) / (n - 1)
        runs = F.when(variance > 0, 2 * _tail(F.abs(m["runs"] - expected) / F.sqrt(variance))).otherwise(0.0)
        mean = m["sum"] / n
        around = m["squares"] - n * mean * mean
        serial = F.when(around > 0, 2 * _tail(F.abs(
            (m["products"] - (n - 1) * mean * mean) / around) * F.sqrt(n))).otherwise(0.0)
        return F.least(F.lit(1.0), 3 * F.least(uniform, runs, serial))

    lowered = F.when(alphabet == ALPHABETS["hex"], F.lower(plain)).otherwise(plain)
    # Arrays of one element hold what several expressions read, so that it is worked out once.
    staged = F.array(F.struct(lowered.alias("token"), alphabet.alias("alphabet")))
    return F.transform(F.transform(staged, tests), p_value)[0]


def _describe(_gap: Column, match: Column) -> dict[str, Column]:
    exponent = -F.log10(F.greatest(randomness(match), F.lit(1e-300)))
    return {"lengths": F.floor(F.log2(F.length(match))).cast("int"),
            "rank": F.least(F.floor(exponent * GRID), F.lit(_WORST)).cast("int")}


def candidate_spans(text: Column) -> Column:
    """Long mixed tokens with their class of lengths and the grid place of their p-value."""
    return match_spans(text, CANDIDATE, None, _describe, "lengths:int,rank:int",
                       F.coalesce(F.regexp_like(text, F.lit(rf"[{_TOKEN}]{{20}}")), F.lit(False)))


def fixed_spans(text: Column) -> Column:
    """Assigned secrets, access key ids and long hexadecimal strings, as tagged spans."""
    value = lambda m: F.length(F.regexp_extract(m, ASSIGN, 1)) >= 6
    found = (match_spans(text, ASSIGN, value, where=has_any(text, ":=")),
             match_spans(text, ACCESS, where=has_any(text, ["AKIA"])),
             match_spans(text, HEX, where=F.coalesce(F.regexp_like(text, F.lit(HEX)), F.lit(False))))
    return merged([tagged(s, kind, i) for i, (kind, s) in enumerate(zip(KINDS, found, strict=True))])


def rejection_ranks(counts: dict[tuple[int, int], int], rate: float) -> dict[int, int]:
    """For each class of lengths the smallest rank (largest p-value) at which tokens count as
    ordinary. ``counts`` has the tokens by class and rank; a class without one has no entry."""
    classes: dict[int, dict[int, int]] = defaultdict(dict)
    for (lengths, rank), n in counts.items():
        classes[lengths][rank] = n
    cut = {}
    for lengths, ranks in classes.items():
        total, rejected = sum(ranks.values()), 0
        for rank in sorted(ranks, reverse=True):
            rejected += ranks[rank]
            if total * 10 ** (-rank / GRID) <= rate * rejected:
                cut[lengths] = rank
    return cut


def fit_rejections(docs: DataFrame, text: str = "text", rate: float = 0.01) -> dict[int, int]:
    """:func:`rejection_ranks` over the candidates of all documents."""
    found = docs.select(F.explode(candidate_spans(F.col(text))).alias("s"))
    rows = found.groupBy("s.lengths", "s.rank").count().collect()
    return rejection_ranks({(r["lengths"], r["rank"]): r["count"] for r in rows}, rate)


def find_secrets(docs: DataFrame, text: str = "text", rate: float = 0.01,
                 rejections: dict[int, int] | None = None) -> DataFrame:
    """Adds ``fixed_secrets`` and ``secret_spans``, arrays of (start, order, end, kind) in text order.

    ``secret_spans`` holds all fixed spans, and as kind ``random`` the candidates that pass for
    random and touch none of them. Null and empty texts have no spans. Repeated rows are judged
    alike. Columns of these names are replaced. ``rejections`` come from :func:`fit_rejections`,
    by default over ``docs``.
    """
    cut = fit_rejections(docs, text, rate) if rejections is None else rejections

    def random(s: Column) -> Column:
        kept = F.lit(True)
        for lengths, rank in cut.items():
            kept = kept & ~((s["lengths"] == lengths) & (s["rank"] >= rank))
        return kept

    more = tagged(F.filter(candidate_spans(F.col(text)), random), "random", len(KINDS))
    return (docs.withColumn("fixed_secrets", fixed_spans(F.col(text)))
            .withColumn("secret_spans", more)
            .withColumn("secret_spans", merged([
                F.col("fixed_secrets"), without_overlaps(F.col("secret_spans"), F.col("fixed_secrets"))])))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[SECRET]", rate: float = 0.01) -> DataFrame:
    """The same rows and columns, with every secret in ``text`` replaced by ``mask``."""
    found = find_secrets(docs, text, rate)
    return found.withColumn(text, masked(F.col(text), F.col("secret_spans"), mask)).select(*docs.columns)
