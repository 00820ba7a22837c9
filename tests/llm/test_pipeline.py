from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from saleroom.llm.queries import default_tokenizer
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_nulls_first,
    edge_case_documents,
    generate_text,
    collect_sorted_tuples,
)

STAGES = dict(corpus_pipeline.STAGES)
ALL_ODD_IDS = [
    doc_id for (doc_id,) in sort_nulls_first(row[:1] for row in EDGE_CASE_ROWS)
]


def ids(df):
    return [doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")]


def test_each_stage_processes_previous_stage_output(spark, scratch):
    sources = ["hot"] * 64 + ["a", "b", "c"] * 12
    clean_rows = [
        (i, generate_text(i, 600, lang), lang, sources[i])
        for i, lang in enumerate(["aa", "bb"] * 50)
    ]
    unknown_language_rows = [
        (200, "12 34", None),
        (201, "これは知らない文字です", None),
    ]
    duplicate_rows = [
        (300, clean_rows[0][1].upper(), "aa", "hot"),
        (301, clean_rows[2][1] + " th", "aa", "hot"),
    ]
    docs_df = make_documents(spark, clean_rows + unknown_language_rows + duplicate_rows)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stage_outputs[name] = scratch.keep(stage(spark, docs_df, ""))

    assert ids(stage_outputs["language_id"]) == [*range(100), 300, 301]
    assert ids(stage_outputs["exact_dedup"]) == [*range(1, 100), 300, 301]
    assert ids(stage_outputs["simhash_near_dedup"]) == [*range(1, 100), 300]
    mixed_rows = STAGES["source_mixing"](
        spark, stage_outputs["simhash_near_dedup"], ""
    ).collect()
    # Four full periods at 10:3:3:3, plus two hot-source slots before the first slot that cannot be filled.
    assert Counter(row.source for row in mixed_rows) == {
        "hot": 42,
        "a": 12,
        "b": 12,
        "c": 12,
    }
    assert Counter(row.source for row in mixed_rows[:19]) == {
        "hot": 10,
        "a": 3,
        "b": 3,
        "c": 3,
    }
    reference_tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = [
        (position, row.doc_id, len(reference_tokenizer.encode(row.text)))
        for position, row in enumerate(mixed_rows)
    ]
    assert (
        collect_sorted_tuples(
            stage_outputs["bpe_encoding"], "position", "doc_id", "n_tokens"
        )
        == expected
    )


def test_pipeline_removes_duplicates_and_retains_most_documents(
    spark, corpus_dir, corpus
):
    retained_ids = ids(corpus_pipeline.run_pipeline(spark, corpus_dir))
    assert (
        len({corpus[doc_id]["text"].lower() for doc_id in retained_ids})
        == len(retained_ids)
        > 0.85 * len(corpus)
    )


@pytest.mark.parametrize(
    "name, expected",
    [
        ("language_id", [None, None, 5, 6, 6, 7, 8]),
        ("exact_dedup", [None, 2, 3, 4, 5, 7, 8]),
        ("simhash_near_dedup", [None, 1, 4, 5, 6, 8]),
        ("source_mixing", ALL_ODD_IDS),
        ("bpe_encoding", ALL_ODD_IDS),
    ],
)
def test_stage_handles_edge_case_rows_and_column_name_collisions(spark, name, expected):
    docs_df = edge_case_documents(spark)
    result_df = STAGES[name](spark, docs_df, "")
    rows = result_df.collect()
    assert sort_nulls_first(row[:1] for row in rows) == list(zip(expected))
    if name != "bpe_encoding":
        assert result_df.dtypes == docs_df.dtypes and set(rows) <= set(
            docs_df.collect()
        )


def test_language_id_without_labels_retains_texts_with_letters(spark):
    assert ids(
        STAGES["language_id"](
            spark, make_documents(spark, [(1, "word", None), (2, "12", None)]), ""
        )
    ) == [1]


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, scratch, name):
    assert scratch.keep(
        STAGES[name](spark, scratch.keep(make_documents(spark, [])), "")
    ).isEmpty()
