"""Turns raw documents into token ids for training.

Documents without a language go, then all but one of each group of near-duplicates,
then documents that hold benchmark passages. What remains gets its credentials masked and is
encoded. Every stage is a function of ``(spark, docs, sf_dir)``; its result is written as Parquet and
read again before the next one. All but the last return the columns of ``documents``. Stages that work in Python
let the session send texts there in small batches, if it has set no limit for them.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.llm import contamination, credentials, language, near_dup, queries, tokens
from equiscan.llm.workers import small_batches
from equiscan.session import checkpoint_dir, pin
from equiscan.sources.tables import table_path


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that have a language. Null texts and texts without letters go, and texts that the network takes
    for scrambled letters, such as encoded data; documents of several languages stay. Without a labelled document
    there is no network, and letters alone decide."""
    small_batches(spark)
    model = language.fit_languages(docs, junk=True)
    if model is None:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    found = language.language_of(model, F.col("text"))
    return docs.withColumn("_found", found).where(F.col("_found.lang_pred") != language.UNKNOWN).drop("_found")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id. Of rows that repeat
    an id and its text one stays. Documents without an id take part with one made from their text,
    which is larger than 2**62, so that documents with an id go before them."""
    small_batches(spark)
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("bigint"), made))
    groups = pin(near_dup.group_near_duplicates(keyed, "_key").groupBy("_key").agg(
        F.min("kept").alias("kept"), (F.count("*") > 1).alias("repeated")))
    # Only the texts of repeated ids are moved to compare them.
    single = keyed.join(groups.where(~F.col("kept") | F.col("repeated")), "_key", "left_anti")
    repeated = keyed.join(groups.where(F.col("kept") & F.col("repeated")), "_key", "left_semi")
    return single.unionByName(repeated.dropDuplicates(["_key", "text"])).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    small_batches(spark)
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return docs.where(F.size(contamination.contamination(docs, benchmark)) == 0)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked and ``n_chars`` counted again."""
    masked = credentials.mask_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and as ``text`` what they decode to."""
    small_batches(spark)
    vocabulary = queries.default_vocabulary()
    encoded = tokens.encode_texts(docs, vocabulary).drop("text")
    return tokens.decode_ids(encoded, vocabulary, text="text").withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("credentials", mask_credentials),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents. Their results stay in a new folder beside the
    session's checkpoints."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4()}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
