"""The operators of this package over the stored tables. Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.llm import (anomaly, contamination, credentials, language, mixing, near_dup, personal_data, preference,
                          sharding, tokens, url_rules)
from equiscan.llm.spans import count_kind, listed
from equiscan.session import pin
from equiscan.sources.tables import table_path

#: Sites with a standing decision: host and start of the path.
SITE_RULES = (
    url_rules.site_rule("org/", "allow"),
    url_rules.site_rule("example.org/es/", "block"),
    url_rules.site_rule("example.org/en/1", "block"),
    url_rules.site_rule("com/fr/", "allow"),
    url_rules.site_rule("com/de/", "block"),
)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard out of 16, its place there, and its shard if there were 17."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    shards = sharding.planned_shards(16)
    placed = sharding.assign_shards(rows, shards, "doc_id", sharding.with_new_shard(shards))
    numbered = sharding.number_within(placed, "shard", "doc_id", ["text_crc32", "size"], groups=16)
    return numbered.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                           "grown_shard")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    found = personal_data.find_personal_data(documents(spark, tables_dir).select("doc_id", "text"))
    counts = [count_kind(F.col("fixed_spans"), k).alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("fixed_spans")), 256).alias("base_sha256"),
                        listed(F.col("personal_spans")).alias("spans"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page's URL is allowed: by a site rule, else by rules on selling words."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    rules = url_rules.rule_table(spark, [*SITE_RULES, *url_rules.SPAM_RULES])
    site = F.col("rule_priority") == 1
    return url_rules.judge_urls(pages, rules).select(
        "page_id", "host", "path", F.when(site, F.col("rule")).alias("rule"), "verdict",
        F.when(~site, F.col("rule")).alias("word_rule"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds credentials."""
    found = credentials.find_secrets(documents(spark, tables_dir).select("doc_id", "text"))
    counts = [count_kind(F.col("fixed_secrets"), k).alias(f"n_{k}") for k in credentials.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("fixed_secrets")), 256).alias("base_sha256"),
                        listed(F.col("secret_spans")).alias("spans"))


def _in_fold(parts: int, part: int) -> Column:
    """Whether a document belongs to a fold, by the check sum of its id; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text statistics, and whether rules and isolation forest keep it."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    model = anomaly.fit_anomalies(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return anomaly.judge_documents(docs, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "path_length")


def token_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's number of tokens, and digests of its token ids and of the text they decode
    to. ``vocabulary`` is a ``tokenizers`` file, by default the one in ``$TOKENIZER_DIR``."""
    vocabulary = vocabulary or default_vocabulary()
    encoded = tokens.encode_texts(documents(spark, tables_dir).select("doc_id", "text"), vocabulary)
    decoded = tokens.decode_ids(encoded.select("doc_id", "token_ids"), vocabulary)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near-duplicates, and whether it stands for the group."""
    return near_dup.group_near_duplicates(documents(spark, tables_dir).select("doc_id", "text"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document and benchmark item found in it; clean documents have none."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    found = contamination.contamination(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    return docs.select("doc_id", F.explode(found).alias("found")).select("doc_id", "found.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, by a network that has not seen the held-out quarter."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(~_in_fold(4, 2)))
    found = language.language_of(model, F.col("text"))
    return docs.select("doc_id", _in_fold(4, 2).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.*")


def mixed_language_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold several languages: one row per document and language, with its share of the text."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    shares = language.language_shares(language.fit_languages(docs, junk=True), F.col("text"))
    return docs.select("doc_id", shares.alias("found")).where(F.size("found") > 1).select(
        "doc_id", F.explode("found").alias("found")).select("doc_id", "found.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned without the labels of the held-out third."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~_in_fold(3, 1))
    score = preference.quality_score(preference.fit_quality(docs, labels), F.col("text"))
    return docs.select("doc_id", _in_fold(3, 1).alias("held_out"), score.alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of every document. Sources weigh 3, 1 and 2 in turn."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    sized = pin(documents(spark, tables_dir).select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("bigint").alias("size")))
    names = sorted((r[0] for r in sized.select("source").distinct().collect()), key=lambda s: (s is None, s))
    mix = mixing.mix_sources(sized, {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)})
    taken = F.aggregate("parts", F.lit(0).cast("bigint"), lambda n, p: n + p["end"] - p["start"])
    return mix.select("doc_id", "size", "source_size", "target", taken.alias("taken"))
