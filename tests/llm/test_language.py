import zlib

import numpy as np
import pytest

from saleroom.llm import language
from saleroom.llm.language import (
    fit_language_model,
    identify_languages,
    filter_known_languages,
    hash_ngrams,
)
from saleroom.llm.queries import document_languages
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents,
    edge_case_documents,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

TRAINING = [
    (i, generate_text(i, 40, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 8)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_clashing_columns(make_documents(spark, TRAINING + EDGE_CASE_ROWS))
    )


def grams(text):
    padded = f" {text.lower()} "
    return {
        padded[start : start + length]
        for length in range(1, 5)
        for start in range(len(padded) - length + 1)
    }


def kernel(texts, references):
    ngram_sets, references = list(map(grams, texts)), list(map(grams, references))
    return np.array(
        [
            [
                len(ngrams & reference) / (len(ngrams) * len(reference)) ** 0.5
                for reference in references
            ]
            for ngrams in ngram_sets
        ]
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    train_texts = [text for _, text, _ in TRAINING]
    targets = np.array(
        [[lang == label for label in SYLLABLES] for *_, lang in TRAINING], float
    )
    test_texts = [
        f"{generate_text(num_words, num_words, 'aa')} {generate_text(num_words, 3, 'bb')} {generate_text(num_words, 2, 'cc')}"
        for num_words in range(1, 9)
    ]
    outputs = kernel(test_texts, train_texts) @ np.linalg.solve(
        kernel(train_texts, train_texts) + 0.1 * np.eye(len(train_texts)), targets
    )
    odds = np.exp(language.SCORE_SCALE * (outputs - language.NO_LANGUAGE_OUTPUT))

    fitted_model = fit_language_model(make_documents(spark, TRAINING), ridge=0.1)
    predictions = collect_sorted_tuples(
        identify_languages(make_documents(spark, enumerate(test_texts)), fitted_model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [lang for _, lang, _ in predictions] == [
        list(SYLLABLES)[label_index] for label_index in outputs.argmax(axis=1)
    ]
    assert [score for *_, score in predictions] == pytest.approx(
        odds.max(axis=1) / (1 + odds.sum(axis=1)), abs=1e-3
    )


def test_ngram_hashes_are_distinct_and_independent_of_window_size(monkeypatch):
    text = generate_text(1, 200, "bb")
    single_window_hashes = hash_ngrams(text, 4)
    monkeypatch.setattr(language, "WINDOW_CHARS", 7)
    assert len(single_window_hashes) == len(grams(text)) and np.array_equal(
        hash_ngrams(text, 4), single_window_hashes
    )


def test_identifies_language_of_held_out_documents(spark, corpus_dir, corpus):
    rows = document_languages(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == corpus[row.doc_id]["lang"]
                for row in rows
                if row.held_out
            ]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, text, lang if zlib.crc32(b"%d" % doc_id) % 5 else "leak")
        for doc_id, text, lang in TRAINING
    ]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    predictions = collect_sorted_tuples(
        document_languages(spark, str(tmp_path)), "doc_id", "lang_pred"
    )
    assert any(lang == "leak" for *_, lang in rows) and predictions == [
        (doc_id, lang) for doc_id, _, lang in TRAINING
    ]


def test_learns_rare_language_with_bounded_sample_and_model_size(spark):
    docs_df = make_documents(
        spark,
        [
            *((i, generate_text(i, 20)) for i in range(600)),
            (600, generate_text(0, 40, "cc"), "cc"),
        ],
    )
    small_model = fit_language_model(
        docs_df, rows_per_language=20, landmarks=8, model_grams=900
    )
    assert small_model.weights.shape[0] <= 900
    assert (
        identify_languages(
            make_documents(spark, [(1, generate_text(5, 30, "cc"))]), small_model
        )
        .first()
        .lang_pred
        == "cc"
    )


def test_long_text_is_not_truncated(spark, model):
    text = "0 " * 700_000 + generate_text(1, 80, "cc")
    assert (
        identify_languages(make_documents(spark, [(1, text)]), model).first().lang_pred
        == "cc"
    )


def test_edge_case_rows(spark, model):
    predictions = collect_sorted_tuples(
        identify_languages(edge_case_documents(spark), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row for row in predictions if "und" in row] == [
        (doc_id, "und", 0) for doc_id in (None, 1, 2, 3, 4)
    ]
    assert [
        doc_id for doc_id, lang, score in predictions if lang == "aa" and score > 0.9
    ] == [None, None, 5, 6, 6, 7, 8]


def test_filters_out_text_in_unseen_script(spark, model):
    docs_df = make_documents(
        spark, [(1, "これは知らない文字です"), (2, generate_text(2, 5, "bb"), None)]
    )
    assert collect_sorted_tuples(
        filter_known_languages(docs_df, model), "doc_id", "lang"
    ) == [(2, None)]


def test_breaks_language_ties_alphabetically(spark):
    docs_df = make_documents(
        spark, [(1, generate_text(1), "zz"), (2, generate_text(1), "mm")]
    )
    predictions = collect_sorted_tuples(
        identify_languages(docs_df, fit_language_model(docs_df)), "lang_pred", "score"
    )
    assert predictions == [("mm", pytest.approx(0.49, abs=0.01))] * 2


def test_empty_training_set(spark):
    empty_model = fit_language_model(make_documents(spark, []))
    assert identify_languages(make_documents(spark, []), empty_model).isEmpty()
    assert collect_sorted_tuples(
        identify_languages(make_documents(spark, [(1, "word")]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
