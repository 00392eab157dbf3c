"""Near-duplicates, components and benchmark passages against brute-force versions."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from equiscan.llm import contamination, near_dup, workers
from equiscan.llm.components import smallest_reachable


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def made_up_text(rng, words):
    return " ".join("".join(rng.choice("abcdefg") for _ in range(5)) for _ in range(words))


def edited(rng, text, changes):
    words = text.split()
    for i in rng.sample(range(len(words)), changes):
        words[i] = "changed" + str(rng.random())[2:8]
    return " ".join(words)


def test_groups_equal_brute_force(documents):
    rng = random.Random(1)
    original = made_up_text(rng, 200)
    passage = made_up_text(rng, 100)
    texts = [None, "", " \n", "two words", "Two  words", "three short words", *[original] * 5]
    texts += [edited(rng, original, n) for n in (1, 2, 3, 4, 5, 6, 7, 8) for _ in range(4)]  # around the border
    texts += [passage + " " + made_up_text(rng, 60) for _ in range(20)]  # alike, but not enough
    texts += [made_up_text(rng, rng.choice((4, 5, 6, 50))) for _ in range(20)] + [made_up_text(rng, 20_000)] * 2
    found = near_dup.group_near_duplicates(documents(texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == brute_groups(texts)
    assert [r.n_shingles for r in found] == [len(shingles(t)) for t in texts]
    assert all(r.kept == (r.component_id == r.doc_id) for r in found)


def test_repeated_and_missing_keys(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (4, "A B c d e f"), (None, None)]
    found = near_dup.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or -1), (r.component_id or -1), r.kept) for r in found) == [
        (-1, -1, True), (-1, -1, True), (3, 3, True), (3, 3, True), (4, 3, False)]
    assert near_dup.group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_packed_bits_estimate_the_overlap(spark):
    a, b = (np.arange(x, x + 1000, dtype=np.uint64) for x in (0, 100))
    least = np.array([near_dup.minima(near_dup._mixed(x * near_dup._PRIME)) for x in (a, b)])
    bits = near_dup.packed_bits(least).tolist()
    pair = spark.createDataFrame([bits], "a array<long>, b array<long>")
    estimate = pair.select(near_dup.estimated_overlap(pair.a, pair.b)).first()[0]
    assert abs(estimate - 900 / 1100) < 0.12


def test_components_of_chains_stars_and_cycles(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200)]
    rows = [e if i % 2 else e[::-1] for i, e in enumerate(edges)] + [(5, 5), (300, 300)]
    found = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)} | {201: 200, 202: 200}


@pytest.mark.parametrize("a,b", [("", "abc"), ("abcde", "ace"), ("aabba", "abab"), ("xyz" * 40, "zyx" * 30)])
def test_common_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        row = [0, *(max(row[j] + 1 if x == y else 0, row[j + 1]) for j, y in enumerate(b))] if a else row
        for j in range(1, len(row)):
            row[j] = max(row[j], row[j - 1])
    assert contamination.common_length([ord(c) for c in a], [ord(c) for c in b]) == row[-1]


def test_benchmark_passages_are_found_also_reworded(spark, documents):
    rng = random.Random(2)
    items = [(i, made_up_text(rng, 30) + ". " + made_up_text(rng, 5) + ".") for i in range(12)]
    clean = [made_up_text(rng, 300) for _ in range(60)]
    words = items[3][1].split()
    reworded = " ".join(w if i % 5 or i > 29 else "other" for i, w in enumerate(words))
    texts = [None, "", *clean, clean[0] + " " + items[0][1].upper() + " " + clean[1], clean[2] + " " + reworded,
             items[5][1] + " " + clean[3] + " " + items[6][1], " ".join(words[:12]) + " " + clean[4]]
    texts += [clean[5] + f" {i} " + items[7][1] for i in range(40)]  # an item that a third of all documents copy
    docs = documents(texts)
    benchmark = spark.createDataFrame([*items, (None, "no id"), (50, None), (51, "")], "item_id long, text string")
    found = docs.select("doc_id", contamination.contamination(docs, benchmark, items_at_once=5).alias("f")).collect()
    got = {r.doc_id: sorted(x.item_id for x in r.f) for r in found if r.f}
    assert got == {62: [0], 63: [3], 64: [5, 6]} | {66 + i: [7] for i in range(40)}
    none = documents([])
    assert none.where(contamination.contamination(none, benchmark).isNotNull()).count() == 0


def test_long_benchmark_items_are_found(spark, documents):
    rng = random.Random(3)
    items = [(i, made_up_text(rng, n) + ". " + made_up_text(rng, 5) + ".") for i, n in enumerate((395, 1200, 30, 70))]
    clean = [made_up_text(rng, 300) for _ in range(40)]
    long = items[0][1]
    texts = [*clean, clean[0] + " " + long + " " + clean[1], long, clean[2] + " " + edited(rng, long, 40),
             clean[3] + " " + items[1][1], items[3][1] + " " + clean[4], " ".join(long.split()[:150]) + " " + clean[5]]
    docs = documents(texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = docs.select("doc_id", contamination.contamination(docs, benchmark, items_at_once=10).alias("f")).collect()
    assert {r.doc_id: [(x.item_id, x.share == 1) for x in r.f] for r in found if r.f} == {
        40: [(0, True)], 41: [(0, True)], 42: [(0, False)], 43: [(1, True)], 44: [(3, True)]}


def test_every_document_counts_for_the_places_of_words(spark):
    """Two corpora that differ only in which words 300 documents share, last in the order in which documents are drawn."""
    words = [f"word{i}" for i in range(300)]
    items = [(i, " ".join(words[i:i + 20])) for i in range(0, 300, 20)]
    order = [r[0] for r in spark.range(4500).orderBy(F.xxhash64(F.lit("sample"), "id")).collect()]
    places = []
    for apart in (1, 7):
        texts = ["nothing"] * 4200 + [f"{w} {words[(i + apart) % 300]}" for i, w in enumerate(words)]
        docs = spark.createDataFrame(list(zip(order, texts, strict=True)), "doc_id long, text string")
        places.append(contamination.build_index(docs, items).places)
    assert not np.allclose(np.abs(places[0] @ places[0].T), np.abs(places[1] @ places[1].T), atol=1e-2)


def test_passes_over_documents_return_their_memory(monkeypatch):
    class Documents:
        def select(self, *columns):
            return self

        def mapInPandas(self, work, schema):
            return list(work(iter([pd.DataFrame({"text": ["b x a", None]}), pd.DataFrame({"text": ["x " * 70 + "a b"]})])))

    returned = []
    monkeypatch.setattr(workers, "hand_back", lambda: returned.append(1))
    rows = contamination.telling_words(Documents(), {b"a": 0, b"b": 1}, np.array([1.0, 2.0]), "text")
    assert [(np.frombuffer(r.word[0], np.int32).tolist(), np.frombuffer(r.begin[0], np.int32).tolist())
            for r in rows] == [([1, 0, 0, 1], [0, 2])]
    assert returned == [1]


def test_words_are_forgotten_before_memory_is_returned(monkeypatch):
    known, left = near_dup._WordHashes(), []
    monkeypatch.setattr(near_dup, "_WordHashes", lambda: known)
    monkeypatch.setattr(workers, "hand_back", lambda: left.append(len(known)))
    assert [len(s) for sets in near_dup._sets(iter([pd.Series(["a b c", None])])) for s in sets] == [1, 0]
    assert left == [0]


def test_windows_without_most_of_an_item_are_not_compared(monkeypatch):
    places = np.eye(10, dtype=np.float32)
    index = contamination.Index(
        {b"%d" % i: i for i in range(10)}, places, np.append(places.any(1), False), [(7, list(range(10)))], [2],
        [(0, 0, 10)], places.sum(0, keepdims=True) / 10**0.5, np.float32([10**0.5]), np.array([1]))
    assert index.find("x 0 1 2 3 4 5 6 7 8 9 x") == [(7, 0, 12, 1.0)]
    monkeypatch.setattr(contamination, "common_length", None)
    assert index.find("0 1 2 3 4 x x") == []
