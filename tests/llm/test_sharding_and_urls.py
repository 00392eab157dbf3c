from collections import Counter

import pytest
from pyspark.sql import functions as F

from equiscan.llm import sharding, url_rules


def placed(df, shards, **more):
    return {r.doc_id: r.shard for r in sharding.assign_shards(df, shards, **more).collect()}


@pytest.fixture(scope="module")
def keys(spark):
    return spark.range(20_000).withColumnRenamed("id", "doc_id").cache()


def test_one_more_shard_takes_rows_only_into_itself(keys):
    shards = sharding.planned_shards(16)
    for _ in range(2):
        grown = sharding.with_new_shard(shards)
        before, after = placed(keys, shards), placed(keys, grown)
        moved = {k for k in before if before[k] != after[k]}
        assert {after[k] for k in moved} == {grown[-1].id}
        assert abs(len(moved) - 20_000 / len(grown)) < 200
        shards = grown


def test_weights_set_the_shares_and_confine_movement(keys):
    shards = sharding.planned_shards(8)
    heavy = [*shards[:7], sharding.Shard(7, shards[7].region, shards[7].rack, 3.0)]
    before, after = placed(keys, shards), placed(keys, heavy)
    assert abs(Counter(after.values())[7] - 20_000 * 3 / 10) < 400
    changed = {s.id for s in shards if s.region == shards[7].region}
    assert all(after[k] in changed for k in before if before[k] != after[k])


def test_slots_are_gapless_with_repeated_and_null_keys(spark):
    rows = [(i % 700 if i % 10 else None, i % 3) for i in range(3000)]
    df = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, shard long"), sharding.planned_shards(4))
    slots = sharding.number_within(df, "shard", "doc_id", [], rows_per_block=50, groups=4).collect()
    for shard in range(4):
        own = sorted(r.slot for r in slots if r.shard == shard)
        assert own == list(range(len(own))) and own
    assert len({r.shard for r in slots if r.doc_id is None}) == 1
    assert sharding.number_within(df.limit(0), "shard", "doc_id", []).count() == 0


RULES = [url_rules.site_rule("org/", "allow"), url_rules.site_rule("example.org/en/1", "block"),
         url_rules.site_rule("com/de/", "block"), url_rules.word_rule("casino", "block"),
         url_rules.UrlRule("any", "block", r"/\d{6,}$", ())]
URLS = {
    "http://A.Example.ORG/en/15?x=1": ("a.example.org", "/en/15", "example.org/en/1", "block"),
    "http://a.example.org/en/2": ("a.example.org", "/en/2", "org/", "allow"),
    "http://xorg/en": ("xorg", "/en", None, "allow"),
    "http://org/EN/1": ("org", "/EN/1", "org/", "allow"),
    "http://org": ("org", "", None, "allow"),
    "http://casino.org/": ("casino.org", "/", "org/", "allow"),
    "http://my-casino.net/x#top": ("my-casino.net", "/x", "casino", "block"),
    "http://casinos.net/": ("casinos.net", "/", None, "allow"),
    "http://b.com/de/9://": ("b.com", "/de/9://", "com/de/", "block"),
    "http://b.net/1234567": ("b.net", "/1234567", "any", "block"),
    "no scheme": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_rules_judge_hosts_paths_and_words(spark):
    pages = spark.createDataFrame([(u, "kept") for u in URLS] * 3, "url string, word string")
    judged = url_rules.judge_urls(pages, url_rules.rule_table(spark, RULES)).collect()
    assert len(judged) == 3 * len(URLS)
    assert {r.word for r in judged} == {"kept"}
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged} == URLS


def test_rules_are_filed_under_their_rarest_word(spark):
    words = spark.createDataFrame([(w,) for w in ["example"] * 9 + ["en"] * 3 + ["org"] * 5], "word string")
    filed = url_rules._indexed(url_rules.rule_table(spark, RULES), words)
    assert {r["filed"]["rule"]: r.word for r in filed.collect()} == {
        "org/": "org", "example.org/en/1": "en", "com/de/": "com", "casino": "casino", "any": ""}


def test_no_pages_give_no_verdicts(spark):
    pages = spark.createDataFrame([], "url string")
    assert url_rules.judge_urls(pages, url_rules.rule_table(spark, RULES)).count() == 0
    assert "host" in url_rules.judge_urls(pages.withColumn("host", F.lit(1)), url_rules.rule_table(spark, RULES)).columns
