"""The pipeline's stages on a small corpus. Its texts and credentials are made up."""

import random
from collections.abc import Iterator

import pandas as pd
import pytest
from pyspark.sql import functions as F

from equiscan.llm.workers import BATCH

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_clean_documents_and_act_on_the_rest(spark, tmp_path):
    rng = random.Random(11)
    text = lambda: " ".join("".join(rng.choice("aeinrst") for _ in range(5)) for _ in range(60))
    clean, item, secret = [text() for _ in range(30)], text(), "token = abcdef123456"
    texts = [*clean, clean[0], None, "12 34", clean[1] + " " + item, text() + " " + secret]
    spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(rows) == [*range(30), 34]
    assert all(rows[i].text == clean[i] and rows[i].n_tokens > 0 for i in range(30))
    assert rows[34].text.endswith(" [SECRET]") and secret not in rows[34].text


def test_stages_take_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, "an item of text")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert out.count() == 0
        docs = spark.createDataFrame([], docs.schema)


def test_repeated_rows_and_copies_without_an_id_stay_once(spark, tmp_path):
    rng = random.Random(12)
    a, b, c = (" ".join("".join(rng.choice("aeinrst") for _ in range(5)) for _ in range(60)) for _ in range(3))
    rows = [(1, a), (1, a), (2, b), (None, b), (None, b + " more"), (None, c), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (None, c)], key=str)


def test_texts_without_letters_go_also_without_labels(spark, documents, tmp_path):
    docs = documents([None, "", "12 34", "a word", "слово", "1 字"])
    assert sorted(r.doc_id for r in corpus_pipeline.keep_languages(spark, docs, str(tmp_path)).collect()) == [3, 4, 5]


@pytest.mark.parametrize(("limit", "most"), [(None, 5), ("8m", 9)])
def test_stages_send_texts_in_small_batches_unless_the_session_has_a_limit(spark, documents, tmp_path, limit, most):
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from (pd.Series([len(texts)] * len(texts)) for texts in batches)

    spark.createDataFrame([(1, "an item of text")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    million = spark.range(0, 20, 1, 1).select(F.repeat(F.lit("abcdefgh"), 1 << 17).alias("text"))
    for name, stage in corpus_pipeline.STAGES:
        if name == "credentials":  # works without Python
            continue
        spark.conf.unset(BATCH)
        try:
            if limit:
                spark.conf.set(BATCH, limit)
            stage(spark, documents(["a word"]), str(tmp_path))
            sizes = {r.n for r in million.select(F.pandas_udf(count, "long")("text").alias("n")).collect()}
        finally:
            spark.conf.unset(BATCH)
        assert most - 2 <= max(sizes) <= most, name
