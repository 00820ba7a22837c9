"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
)

from saleroom.llm.bpe import ID_BYTES, encode_documents
from saleroom.llm.embeddings import group_similar_embeddings
from saleroom.llm.exact_dedup import group_exact_duplicates
from saleroom.llm.language import fit_language_model, identify_languages
from saleroom.llm.mixing import schedule_mix, compute_tempered_weights
from saleroom.llm.quality import fit_text_classifier, score_quality
from saleroom.llm.sharding import assign_shards
from saleroom.llm.simhash import group_near_duplicates
from saleroom.llm.urls import ALLOW, BLOCK, Rule, filter_urls
from saleroom.operators.spread import repartition_small_input
from saleroom.scratch import Scratch

TOKENIZER_FILE = "word_bpe_49k.json"
FOLDS = 5
SHARDS = 40
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path to the production tokenizer vocabulary under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def with_token_digests(encoded_df: DataFrame) -> DataFrame:
    """Add `n_tokens` and SHA-256 digests of the token IDs and decoded text, then drop `decoded`."""
    digest_cols = {
        "n_tokens": (octet_length("token_ids") / ID_BYTES).cast("bigint"),
        "ids_sha256": sha2("token_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded_df.withColumns(digest_cols).drop("decoded")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality. Documents have no URL, so `source` is used as the host and `lang` as the section."""
    docs = read_table(spark, data_dir, "documents")
    classifier = fit_text_classifier(docs, read_table(spark, data_dir, "labels"))
    return score_quality(
        repartition_small_input(docs),
        classifier,
        col("source"),
        col("lang"),
        Scratch(spark),
    )


def simhash_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = repartition_small_input(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return group_near_duplicates(docs, Scratch(spark)).select(
        "doc_id", fingerprint_hex, "component_id", "kept"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is held out from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(True))
    model = fit_language_model(docs.filter(~is_held_out))
    predictions = identify_languages(repartition_small_input(docs), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a weighted interleaving of the sources, downweighting oversized ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return schedule_mix(docs, compute_tempered_weights(docs), Scratch(spark))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and identify the one to keep from each group."""
    return group_exact_duplicates(
        read_table(spark, data_dir, "documents"), Scratch(spark)
    ).drop("key")


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group within its label."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), Scratch(spark)
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = SHARDS
) -> DataFrame:
    """Assign shards and slots. The policy (`law`) balances bytes, so `grown_shard` (for one extra shard) is null."""
    assignment = assign_shards(
        read_table(spark, data_dir, "documents"), num_shards, Scratch(spark)
    )
    policy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignment.select(
        "doc_id", "size", "text_crc32", policy, "shard", "slot", grown_shard, "tokens"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict for each page's URL and the matching rule, if any."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES, Scratch(spark))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    docs = repartition_small_input(read_table(spark, data_dir, "documents"))
    encoded_df = encode_documents(
        docs, tokenizer_path or default_tokenizer(), with_decoded=True
    )
    return with_token_digests(encoded_df).drop("token_ids")
