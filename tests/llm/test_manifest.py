"""Manifest proofs against a plain computation of the same trees."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from equiscan.llm.manifest import folded, prove_rows, row_digest

SCHEMA = "doc_id long, source string, text string, root string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digest(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0]


def expected(rows):
    sources = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, digest(*r[:3]))):
        sources[r[1]].append(digest(*r[:3]))
    subroots = {s: climb(sources[s]) for s in sorted(sources, key=lambda s: (s is not None, (s or "").encode()))}
    return subroots, climb(list(subroots.values()))


CASES = {
    "one row": [(1, "a", "x", None)],
    "odd rows": [(3, None, None, "kept"), (1, "", "", None), (2, "a", "é|:", None), (2, "a", "é|:", None),
                 (None, "a", "no id", None), (5, "ä", "long " * 30_000, None)],
    # Sources of one digest, just over a run, and over two blocks of 256.
    "large": [(i, "hot", f"text {i}", None) for i in range(4500)] + [(9000 + i, "b", "same", None) for i in range(17)]
             + [(9900 + i, f"s{i}", "x", None) for i in range(20)],
}


@pytest.mark.parametrize("name", CASES)
def test_roots_and_proofs(spark, name):
    rows = CASES[name]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    proved = prove_rows(docs.withColumn("leaf", row_digest("doc_id", "source", "text")))
    proved = proved.withColumn("top", folded(F.col("leaf"), F.col("proof"))).withColumn(
        "other", folded(F.sha2(F.lit("changed"), 256), F.col("proof"))).collect()
    subroots, root = expected(rows)
    assert len(proved) == len(rows)
    for r in proved:
        assert r["leaf"] == digest(r["doc_id"], r["source"], r["text"])
        assert r["subroot"] == subroots[r["source"]]
        assert r["root"] == r["top"] == root != r["other"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA).withColumn("leaf", row_digest("text"))
    assert prove_rows(docs).collect() == []
