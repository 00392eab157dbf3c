"""The trained models and the tokenizer: held-out accuracy, exact round trips, odd rows."""

import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from equiscan.llm import anomaly, language, preference, tokens
from equiscan.llm.sampling import sample_keys
from equiscan.llm.text_stats import COLUMNS, text_stats

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "a", "<|endoftext|>x  <|endoftext|>", "é🙂漢字\x85\xa0　 \n\n 'll", "a" * 50_000, "1 2\t\t3"]


def test_ids_and_texts_equal_the_tokenizers_library(documents):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    rng = random.Random(4)
    signs = list("ab 'st\n\té🙂漢१½") + ["the ", "<|endoftext|>", "ing"]
    texts = ODD + ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(300)]
    coded = tokens.decode_ids(tokens.encode_texts(documents(texts), VOCABULARY), VOCABULARY).orderBy("doc_id").collect()
    for text, row in zip(texts, coded, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == (text or "") == library.decode(ids, skip_special_tokens=False)


def test_words_that_return_are_merged_once(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 8)
    merged = []
    known = tokens.Known(lambda word: merged.append(word) or [len(word)])
    for i in range(30):
        assert known["often"] == tokens.packed([5]) and known[f"{i}"] == tokens.packed([len(f"{i}")])
    assert merged.count(b"often") == 1 and len(known) + len(known.earlier) <= 8


def test_both_split_patterns_agree():
    rng = random.Random(5)
    every = [chr(i) for i in range(0x10000) if not 0xD800 <= i < 0xE000]
    for text in ["".join(f"a {c}x " for c in every), *("".join(rng.choices(every[:99] + list(" \n'stl"), k=60)) for _ in range(999))]:
        assert tokens.NARROW.findall(text) == tokens.PATTERN.findall(text)


def brute_stats(text):
    words = [w for w in "".join(" " if c in "\t\n\r\v\f" else c for c in text).split(" ") if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_text_statistics_equal_plain_counting():
    rng = random.Random(6)
    texts = ["", "a\n\na\n a\na", "x y z x y z x", "é é #$\x1c|"] + [
        "".join(rng.choice(["a ", "b ", "\n", "é", "# ", "\t"]) for _ in range(80)) for _ in range(200)]
    for text in texts:
        assert text_stats(text)[:5] == brute_stats(text)
    assert text_stats(None) == text_stats("") and len(text_stats("")) == len(COLUMNS)


def prose(rng, words=80):
    return " ".join("".join(rng.choice("aeinrst") for _ in range(rng.randrange(2, 9))) for _ in range(words))


def junk(rng, words=80):
    return " ".join(w + rng.choice(["$$$", "&&&", "###"]) for w in prose(rng, words).split())


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(8)
    rows = [(i, junk(rng) if i % 30 == 0 else prose(rng), int(i % 30 > 0)) for i in range(900)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int").cache()


def test_unusual_documents_are_dropped_and_usual_ones_kept(labelled, documents):
    model = anomaly.fit_anomalies(labelled, labelled.where("doc_id < 450"))
    judged = anomaly.judge_documents(labelled.where("doc_id >= 450"), model)
    good, bad = (judged.where(F.col("quality") == q).agg(F.avg(F.col("kept").cast("int"))).first()[0] for q in (1, 0))
    assert good > 0.93 and bad < 0.1
    odd = anomaly.judge_documents(documents(ODD), model).collect()
    assert len(odd) == len(ODD) and all(r.base_failed and not r.kept for r in odd)


def test_every_labelled_document_counts_for_what_is_unusual(spark):
    """A rare kind of good documents comes last in the order in which documents are drawn."""
    rng = random.Random(13)
    usual, rare = prose(rng), junk(rng)
    order = spark.range(20_000).orderBy(F.xxhash64(F.lit("sample"), "id")).toPandas()["id"].tolist()
    docs = spark.createDataFrame([(d, rare if i >= 17_000 else usual, 1) for i, d in enumerate(order)],
                                 "doc_id long, text string, quality int")
    judged = anomaly.judge_documents(docs, anomaly.fit_anomalies(docs, docs))
    assert judged.where("kept").count() >= 0.98 * 20_000


def test_without_labels_nothing_is_unusual(labelled):
    model = anomaly.fit_anomalies(labelled, labelled.limit(0))
    assert anomaly.judge_documents(labelled, model).where("not kept and not base_failed").count() == 0


def test_preferences_rank_held_out_documents(labelled, documents):
    model = preference.fit_quality(labelled, labelled.where("doc_id < 450"))
    rows = labelled.where("doc_id >= 450").select("quality", preference.quality_score(model, F.col("text")).alias("s"))
    assert np.mean([(r.s >= 0.5) == r.quality for r in rows.collect()]) > 0.95
    odd = documents(ODD).select(preference.quality_score(model, F.col("text")).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd) and odd[0].s == odd[1].s


def test_every_labelled_document_counts_for_quality(spark):
    """A second kind of bad documents comes last in the order in which documents are drawn."""
    rng = random.Random(14)
    good, bad, shouted = prose(rng), junk(rng), prose(rng).upper()
    order = spark.range(20_000).orderBy(F.xxhash64(F.lit("sample"), "id")).toPandas()["id"].tolist()
    docs = spark.createDataFrame([(d, shouted if i >= 17_000 else bad if i % 5 == 0 else good, int(i < 17_000 and i % 5 > 0))
                                  for i, d in enumerate(order)], "doc_id long, text string, quality int")
    found = preference.fit_quality(docs, docs).scores(pd.Series([good, bad, shouted]))
    assert found[0] >= 0.5 and max(found[1:]) < 0.5


def test_labels_of_one_kind_give_that_label():
    texts = pd.Series(["a b", "c"])
    x = preference.features(texts)
    assert (preference.fit_preferences(x, np.array([True, True])).scores(texts) > 0.5).all()
    assert (preference.fit_preferences(x, np.array([False, False])).scores(texts) < 0.5).all()


def test_models_work_without_any_row(labelled):
    texts, none = pd.Series(["a b", None]), labelled.limit(0)
    assert (preference.fit_quality(labelled, none).scores(texts) > 0.5).all()
    assert (preference.fit_quality(none, none).scores(texts) > 0.5).all()
    assert anomaly.judge_documents(none, anomaly.fit_anomalies(none, none)).count() == 0


def test_verdicts_do_not_depend_on_the_order_of_the_rows(labelled):
    found = []
    for docs in (labelled.repartition(7, "text"), labelled.orderBy("text").coalesce(1)):
        judged = anomaly.judge_documents(docs, anomaly.fit_anomalies(docs, docs))
        found.append({tuple(r) for r in judged.select("doc_id", "path_length", "kept").collect()})
    assert found[0] == found[1]


def test_samples_are_full_and_have_the_lowest_hashes(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "IF(id % 100 = 0, 'rare', 'common') AS lang")
    assert sample_keys(rows, 50).count() == 50
    counts = sample_keys(rows, 150, by=["lang"]).groupBy("lang").count().collect()
    assert {tuple(r) for r in counts} == {("rare", 150), ("common", 150)}
    order = rows.orderBy(F.xxhash64(F.lit("sample"), "doc_id")).limit(50)
    assert {r[0] for r in sample_keys(rows, 50).collect()} == {r[0] for r in order.collect()}


def test_pieces_spread_over_the_whole_text():
    text = "".join(chr(97 + i % 26) for i in range(language.SEGMENT * 10 + 5))
    assert b"".join(language.pieces(text, 99)) == text.encode() and language.pieces("", 4) == []
    assert language.pieces(text, 2) == [text.encode()[at * language.SEGMENT:][:language.SEGMENT] for at in (0, 5)]


def test_gradients_equal_small_differences():
    rng = np.random.default_rng(0)
    model = language.LanguageModel(["a", "b"], *(language.Layer.drawn(3, 2, rng) for _ in range(2)))
    rows, truth = rng.integers(97, 105, (4, language.SEGMENT)).astype(np.uint8), np.array([0, 1, 0, 1])

    def loss():
        return -np.log(model.label_bytes(rows)[:, np.arange(4), truth].astype(float)).mean()

    kept = ([], [])
    errors = model.label_bytes(rows, kept)
    errors[:, np.arange(4), truth] -= 1
    errors /= errors.shape[0] * 4
    found = model.forwards.gradients(kept[0], errors) + model.backwards.gradients(kept[1], errors[::-1])
    for weights, gradient in zip(model.forwards.arrays() + model.backwards.arrays(), found, strict=True):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before, weights[at] = weights[at], weights[at] + 1e-2
        up, weights[at] = loss(), before - 1e-2
        down, weights[at] = loss(), before
        assert abs((up - down) / 2e-2 - gradient[at]) < 0.05 * abs(gradient[at]) + 1e-5


def test_languages_of_held_out_texts(spark, documents):
    rng = random.Random(9)
    kinds = {"aa": ["the", "and", "with", "ing"], "bb": ["über", "sch", "keit", "und"], "cc": ["ción", "que", "los", "ñ"]}
    rows = [(i, " ".join(rng.choices(kinds[k], k=60)), k) for i in range(240) for k in [list(kinds)[i % 3]]]
    docs = spark.createDataFrame([*rows, (999, "no label", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id < 150"))
    found = docs.where("doc_id between 150 and 300").select("lang", language.language_of(model, F.col("text")).alias("f"))
    assert np.mean([r.lang == r.f.lang_pred for r in found.collect()]) > 0.97
    odd = documents([None, "", "12 .,", "und und über"]).select(language.language_of(model, F.col("text")).alias("f"))
    assert [r.f.lang_pred for r in odd.collect()] == ["und", "und", "und", "bb"]
    assert language.fit_languages(docs.where("lang is null")) is None


@pytest.fixture(scope="module")
def speech(spark):
    """A made-up corpus of two languages, and the network that knows them and junk."""
    rng = random.Random(10)
    words = {"aa": ["the", "and", "with", "thing", "from"], "bb": ["über", "schön", "keit", "und", "nicht"]}
    say = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    docs = spark.createDataFrame([(i, say(k, 80), k) for i in range(200) for k in [["aa", "bb"][i % 2]]],
                                 "doc_id long, text string, lang string")
    return say, language.fit_languages(docs, junk=True)


def test_scrambled_texts_have_no_language_and_short_ones_are_no_junk(speech, documents):
    say, model = speech
    rng = random.Random(11)
    encoded = ["".join(rng.choices("ABCDEFGHIJKLMNOPabcdefghijklmnopqrstuvwxyz0123456789+/", k=400)) for _ in range(20)]
    texts = [*encoded, *[say("aa", 60) for _ in range(20)], "the", "und", None, ""]
    found = documents(texts).select("doc_id", language.language_of(model, F.col("text")).alias("f")).orderBy("doc_id")
    langs = [r.f.lang_pred for r in found.collect()]
    assert langs[:40] == ["und"] * 20 + ["aa"] * 20 and langs[42:] == ["und", "und"]
    assert set(langs[40:42]) <= {"aa", "bb"}


def test_shares_of_languages_within_a_text(speech, documents):
    say, model = speech
    first, second = say("aa", 150), say("bb", 50)
    texts = [first + " " + second, first, second + " und", None, "", "12 34", first * 50 + second]
    rows = documents(texts).select("doc_id", language.language_shares(model, F.col("text")).alias("f")).orderBy("doc_id")
    found = [{s.lang: s.share for s in r.f} for r in rows.collect()]
    whole = len((first + " " + second).encode())
    assert list(found[0]) == ["aa", "bb"] and found[0]["aa"] == pytest.approx(len(first) / whole, abs=0.05)
    assert [list(f) for f in found[1:]] == [["aa"], ["bb"], [], [], [], ["aa"]]
    assert all(0.9 < f[k] <= 1 for f, k in [(found[1], "aa"), (found[2], "bb")])
    assert documents(["the"]).select(language.language_shares(None, F.col("text"))).first()[0] == []
