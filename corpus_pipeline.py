"""Build a deduplicated, mixed and tokenised training corpus from raw documents.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
preserve the input schema, regardless of column names. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from saleroom.llm.bpe import encode_documents
from saleroom.llm.exact_dedup import drop_exact_duplicates
from saleroom.llm.language import fit_language_model, filter_known_languages
from saleroom.llm.mixing import mix_sources, compute_tempered_weights
from saleroom.llm.queries import default_tokenizer, read_table, with_token_digests
from saleroom.llm.rows import with_stored_position
from saleroom.llm.simhash import drop_near_duplicates
from saleroom.scratch import Scratch
from saleroom.session import build_session


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on rows with a `lang` label and keep the confidently classified documents.

    Texts that are null or contain no letters are dropped. A row's `lang` and id may be null, and duplicate rows
    are kept or dropped together. If no row is labelled, all texts containing a letter are kept.
    """
    return filter_known_languages(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on the full text, ignoring ASCII case, and keep the row with the largest id.

    Null text is treated as empty, null ids sort first, and identical rows collapse to one.
    """
    return drop_exact_duplicates(docs, Scratch(spark))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts transitively by SimHash Hamming distance <= 4 and keep the smallest id per cluster.

    Null and blank texts form one cluster, null ids sort last, and identical rows collapse to one.
    """
    return drop_near_duplicates(docs, Scratch(spark), shingle_words=4, max_distance=4)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources using tempered weights, downsampling the overrepresented ones.

    Null counts as its own source. Text is ignored, and duplicate rows and null ids get no special handling.
    """
    return mix_sources(docs, compute_tempered_weights(docs), Scratch(spark))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's id, source, mix `position` and `token_ids`, plus digests of the tokens and decoded text.

    Texts are not truncated. Null and empty texts yield no tokens; duplicate rows and null ids pass through.
    """
    positioned_docs = with_stored_position(docs, Scratch(spark))
    passthrough_cols = ("doc_id", "source", "position")
    return with_token_digests(
        encode_documents(
            positioned_docs,
            default_tokenizer(),
            with_decoded=True,
            carried=passthrough_cols,
        )
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("bpe_encoding", bpe_encoding),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result in the shared scratch directory."""
    scratch = Scratch(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised training corpus."
    )
    parser.add_argument("data", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet folder")
    args = parser.parse_args()
    run_pipeline(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
