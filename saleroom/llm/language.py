"""Language identification using a string kernel and kernel ridge regression.

The blended-spectrum presence kernel counts the distinct character n-grams that two texts share, over all
lengths up to `longest_gram`, normalized so that a text has similarity 1 with itself. A one-vs-rest ridge
regression is fitted for each language. The Nystrom approximation restricts the solution to the span of a few
landmark texts, so fitting needs only sums over the training rows, which are accumulated per partition.

A batch of texts is scored as presence @ landmarks @ coefficients. The last two factors are the same for
every batch, so their product is precomputed at fit time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    create_map,
    explode,
    lit,
    row_number,
    size,
    xxhash64,
)

from saleroom.llm.rows import deterministic_uniform
from saleroom.llm.workers import iter_batches, iter_utf8_bytes
from saleroom.scratch import Scratch

UNDETERMINED = "und"
LETTER = r"\p{L}"
# Softmax scale for the regression outputs, whose targets are 0 and 1. A margin of 1 gives odds of about 3,000 to 1.
SCORE_SCALE = 8.0
# Fixed output of the implicit "unknown language" class, so a text unlike any landmark scores below MIN_SCORE.
NO_LANGUAGE_OUTPUT = 0.125
MIN_SCORE = 0.5
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
WINDOW_CHARS = 1 << 20
BATCH_NGRAMS = 1 << 20
BATCH_TEXTS = 128
FIT_TASKS = 16


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier: the landmarks' sorted n-gram hashes and their per-language weights."""

    languages: tuple[str, ...]
    longest_gram: int
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of `lang_pred` and its `score` in [0, 1], based only on the full text.

        Returns (`und`, 0) if the text is null or has no letters, or if the model is empty. Ties go to the
        language that sorts first. Text in a script not seen in training scores below `MIN_SCORE`.
        """

        @arrow_udf("lang_pred string, score double")
        def predict_udf(texts: pa.Array) -> pa.Array:
            predictions, scores = [], []
            for ngram_sets in _iter_ngram_batches(texts, self.longest_gram):
                batch_predictions, batch_scores = self._choose(ngram_sets)
                predictions.extend(batch_predictions)
                scores.extend(batch_scores)
            columns = pa.array(predictions, pa.string()), pa.array(scores, pa.float64())
            return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        return predict_udf(text)

    def _choose(
        self, ngram_sets: Sequence[np.ndarray]
    ) -> tuple[list[str], list[float]]:
        if not self.languages:
            return [UNDETERMINED] * len(ngram_sets), [0.0] * len(ngram_sets)
        outputs = _project_ngram_features(ngram_sets, self.grams, self.weights)
        odds = np.exp(SCORE_SCALE * (outputs - NO_LANGUAGE_OUTPUT))
        scores = odds.max(axis=1) / (1 + odds.sum(axis=1))
        has_letters = np.array([len(ngrams) > 0 for ngrams in ngram_sets])
        predictions = np.array(self.languages)[outputs.argmax(axis=1)]
        return (
            np.where(has_letters, predictions, UNDETERMINED).tolist(),
            (scores * has_letters).tolist(),
        )


def fit_language_model(
    docs: DataFrame,
    rows_per_language: int = 4000,
    landmarks: int = 256,
    longest_gram: int = 4,
    model_grams: int = 1 << 16,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model to predict `lang` from `text`, dropping duplicates, unlabelled rows and texts with no letters.

    Trains on a sample of about `rows_per_language` full texts per language, or all of them if there are fewer.
    The `landmarks` are split evenly across languages and represented by the `model_grams` n-grams with the highest
    document frequency among them. These two parameters bound the size of everything collected or broadcast.
    """
    with Scratch(docs.sparkSession) as scratch:
        sample = scratch.keep(
            _sample_training_data(docs, rows_per_language, max_languages=landmarks)
        )
        return _fit(sample, landmarks, longest_gram, model_grams, ridge)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each input row, including duplicate rows and null ids.

    Null and empty texts are `und`, long texts are not truncated, and ties go to the language that sorts first.
    Other columns are ignored regardless of name, and empty input produces empty output.
    """
    return docs.select("doc_id", model.predict(col("text")).alias("language")).select(
        "doc_id", "language.*"
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that score above `min_score` for one of the model's languages, without modifying or shuffling them.

    An empty model cannot score texts, so it drops only those that are null or have no letters.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(LETTER))
    return docs.filter(model.predict(col("text"))["score"] > min_score)


def hash_ngrams(text: str, longest_gram: int) -> np.ndarray:
    """Return the sorted, distinct 32-bit n-gram hashes of the lowercased text, or none if it has no letters."""
    unique_hashes = np.empty(0, np.uint32)
    if not regex.search(LETTER, text):
        return unique_hashes
    padded = f" {text.lower()} "
    for start in range(0, len(padded), WINDOW_CHARS):
        chars = np.frombuffer(
            padded[start : start + WINDOW_CHARS + longest_gram - 1].encode("utf-32-le"),
            np.uint32,
        )
        # Treat line breaks and other control characters as spaces.
        window = np.maximum(chars, ord(" "))
        hashes_by_length = [window]
        for shift in range(1, longest_gram):
            hashes_by_length.append(
                hashes_by_length[-1][:-1] * NGRAM_HASH_MULTIPLIER + window[shift:]
            )
        hashes = np.sort(np.concatenate([unique_hashes, *hashes_by_length]))
        unique_hashes = hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
    return unique_hashes


def _iter_ngram_batches(
    texts: pa.Array, longest_gram: int
) -> Iterator[list[np.ndarray]]:
    ngram_sets = (
        hash_ngrams(text.decode(errors="replace"), longest_gram)
        for text in iter_utf8_bytes(texts)
    )
    return iter_batches(ngram_sets, BATCH_NGRAMS, BATCH_TEXTS)


def _project_ngram_features(
    ngram_sets: Sequence[np.ndarray], vocab: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Multiply each text's n-gram presence vector by `weights`, which has one row per vocabulary entry.

    Vectors are L2-normalized over all of the text's n-grams, including out-of-vocabulary ones.
    """
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    hashes = np.concatenate(ngram_sets)
    columns = np.minimum(np.searchsorted(vocab, hashes), len(vocab) - 1)
    in_vocab = vocab[columns] == hashes
    presence = np.zeros(
        (len(ngram_sets), len(vocab)), np.result_type(np.float32, weights)
    )
    presence[
        np.repeat(np.arange(len(ngram_sets)), sizes)[in_vocab], columns[in_vocab]
    ] = 1
    return presence @ weights / np.sqrt(np.maximum(sizes, 1))[:, None]


def _sample_training_data(
    docs: DataFrame, rows_per_language: int, max_languages: int
) -> DataFrame:
    labelled = docs.select("doc_id", "text", "lang").filter(col("lang").isNotNull())
    counts = labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    if len(counts) > max_languages:
        raise ValueError(
            f"{max_languages} landmarks are too few: each language needs at least one"
        )
    rates = create_map(
        *map(
            lit,
            chain.from_iterable(
                (lang, rows_per_language / count) for lang, count in counts
            ),
        )
    )
    sample = labelled.filter(
        deterministic_uniform("doc_id", "text")
        < rates.cast("map<string, double>")[col("lang")]
    )
    return sample.filter(col("text").rlike(LETTER)).select("lang", "text").distinct()


def _fit(
    sample: DataFrame, landmarks: int, longest_gram: int, model_grams: int, ridge: float
) -> LanguageModel:
    languages = tuple(
        sorted(language for (language,) in sample.select("lang").distinct().collect())
    )
    if not languages:
        return LanguageModel((), longest_gram, np.empty(0, np.uint32), np.empty((0, 0)))
    vocab, presence = _select_landmarks(
        sample, landmarks // len(languages), longest_gram, model_grams
    )
    norms = np.sqrt(presence.sum(axis=0))
    landmarks_bc = sample.sparkSession.sparkContext.broadcast((vocab, presence))

    def accumulate_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(norms), len(norms) + len(languages)))
        for batch in batches:
            products = [
                _project_ngram_features(ngram_sets, *landmarks_bc.value)
                for ngram_sets in _iter_ngram_batches(batch["text"], longest_gram)
            ]
            kernel = np.vstack(products) / norms
            targets = np.array(batch["lang"].to_pylist())[:, None] == np.array(
                languages
            )
            sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = (
        sample.coalesce(FIT_TASKS)
        .mapInArrow(accumulate_normal_equations, "sums binary")
        .collect()
    )
    landmarks_bc.destroy()
    sums = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(len(norms), -1)
    basis = presence / norms.astype(np.float32)
    coefficients = _nystrom_ridge(
        basis.T @ basis, *np.hsplit(sums, [len(norms)]), ridge
    )
    return LanguageModel(
        languages,
        longest_gram,
        vocab,
        (basis @ coefficients.astype(np.float32)).astype(float),
    )


def _select_landmarks(
    sample: DataFrame, per_language: int, longest_gram: int, model_grams: int
) -> tuple[np.ndarray, ...]:
    """Select landmark texts and return their sorted n-gram hashes and an (n-gram, landmark) presence matrix."""

    @arrow_udf("array<bigint>")
    def ngrams_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                ngrams.tolist()
                for ngrams in chain(*_iter_ngram_batches(texts, longest_gram))
            ],
            pa.list_(pa.int64()),
        )

    hashed = sample.withColumn("landmark", xxhash64("text"))
    ranked = hashed.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("landmark"))
    )
    exploded = ranked.filter(col("rank") <= per_language).select(
        "landmark", explode(ngrams_udf("text")).alias("gram")
    )
    postings = exploded.groupBy("gram").agg(collect_set("landmark").alias("holders"))
    table = (
        postings.orderBy(size("holders").desc(), "gram")
        .limit(model_grams)
        .toArrow()
        .sort_by("gram")
    )
    posting_lists = table["holders"].combine_chunks()
    landmark_ids, columns = np.unique(posting_lists.flatten(), return_inverse=True)
    presence = np.zeros((len(table), len(landmark_ids)), bool)
    presence[posting_lists.value_parent_indices(), columns] = True
    return table["gram"].to_numpy().astype(np.uint32), presence


def _nystrom_ridge(
    landmark_kernel: np.ndarray, gram_matrix: np.ndarray, rhs: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve (gram_matrix + ridge * landmark_kernel) x = rhs, dropping near-null directions from redundant landmarks."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel.astype(float))
    above_cutoff = eigenvalues > 1e-5 * eigenvalues.max()
    whitening = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    lhs = whitening.T @ gram_matrix @ whitening + ridge * np.eye(above_cutoff.sum())
    return whitening @ np.linalg.solve(lhs, whitening.T @ rhs)
