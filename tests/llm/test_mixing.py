"""Shares of sources in a mix, and that every part of it is drawn as often as it should be."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from equiscan.llm.mixing import deal, mix_sources, mixed_texts, shuffled, source_targets


def test_targets_are_shared_again_above_the_limit():
    found = source_targets({"a": 100, "b": 1000, "c": 1000}, {"a": 3, "b": 1, "c": 2}, 1.0, 2.0)
    assert found == pytest.approx({"a": 200, "b": 1900 / 3, "c": 3800 / 3})
    assert source_targets({"a": 10, "b": 0}, {"a": 1, "b": 5}, 1.5, 2.0) == {"a": 15.0, "b": 0.0}
    assert source_targets({}, {}, 1.5, 2.0) == {}


def test_deal_keeps_quotas_and_sizes():
    quotas = np.array([1000, 0, 37, 5])
    dealt = deal(quotas, 7)
    assert (dealt.sum(0) == quotas).all() and np.ptp(dealt.sum(1)) <= 1
    # Over many draws, a shard gets its share of each source.
    mean = np.mean([deal(quotas, 4, seed)[2] for seed in range(400)], axis=0)
    assert mean == pytest.approx(quotas / 4, rel=0.06, abs=0.15)


def test_shuffles_are_permutations():
    for n in (1, 2, 3, 16, 17, 1000):
        at, full = np.arange(n), np.full(n, n)
        first, second = (shuffled(at, full, np.full(n, seed)) for seed in (1, 2))
        assert sorted(first) == sorted(second) == list(range(n))
        assert n < 16 or (first != second).any()


def test_mix_of_odd_rows(spark):
    texts = {"a": 60, "b": 20, None: 40, "": 1}
    rows = [(i if i % 9 else None, s, " ".join(f"{s}{i}w{k}" for k in range(i * 7 % 50)), "x")
            for s, n in texts.items() for i in range(n)]
    rows += [(1000, "a", " ".join(f"long{k}" for k in range(30_000)), "x"), rows[5], (1001, "b", None, None)]
    docs = spark.createDataFrame([(*r, len((r[2] or "").split())) for r in rows],
                                 "doc_id long, source string, text string, target string, size long").repartition(3)
    mix = mix_sources(docs, {"a": 3, "b": 1, None: 2, "": 1}, shards=5, most=2.0)
    found = mix.collect()
    assert len(found) == len(rows) and sorted(mix.columns) == sorted([*docs.columns, "source_size", "parts"])
    taken, sizes, targets = Counter(), Counter(), {}
    for r in found:
        uses = np.zeros(r["size"], int)
        for p in r["parts"]:
            assert 0 <= p["start"] < p["end"] <= r["size"] and 0 <= p["shard"] < 5
            uses[p["start"]:p["end"]] += 1
        assert not len(uses) or uses.max() <= 2
        taken[r["source"]] += int(uses.sum())
        sizes[r["source"]] += r["size"]
        targets[r["source"]] = r["target"]
        assert r["source_size"] == sum(len((t or "").split()) for _, s, t, _ in rows if s == r["source"])
    for s, target in targets.items():
        assert abs(taken[s] - target) <= max(1, sizes[s] / 200)
    written = mixed_texts(mix).collect()
    assert sum(len(r["words"].split()) for r in written) == sum(taken.values())
    by_shard = defaultdict(int)
    for r in written:
        by_shard[r["shard"]] += len(r["words"].split())
    assert len(by_shard) == 5 and min(by_shard.values()) > 0.8 * max(by_shard.values())
    again = mix_sources(docs.repartition(7), {"a": 3, "b": 1, None: 2, "": 1}, shards=5).select("text", "parts")
    assert sorted(map(str, again.collect())) == sorted(map(str, mix.select("text", "parts").collect()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mix_sources(docs, {}).collect() == []
