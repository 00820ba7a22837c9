"""Score document quality by combining a text classifier with an empirical Bayes prior for the document's site.

A logistic regression on surface text features gives each document a probability of being high quality. These
probabilities feed a three-level hierarchical model: hosts vary around the corpus mean, paths around their host and
documents around their path. Grouped sums give method-of-moments estimates of the three variances, and from them
each host's and path's posterior mean, as in Jewell's hierarchical credibility model (1975). Sites with few
documents shrink toward the parent level, and with no between-site variance, all stay at the global prior.

A document's prior is the leave-one-out posterior of its path. Bayes' rule combines that with
the classifier's likelihood ratio, so no evidence is double-counted.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    struct,
)

from saleroom.llm.rows import bounded_sample
from saleroom.llm.workers import chunk_text, iter_utf8_bytes
from saleroom.operators.joins import join_dimensions
from saleroom.scratch import Scratch

# ASCII character classes. Two additional classes cover the remaining ASCII and all non-ASCII bytes.
CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".",
    "!?",
    ",;:'\"()-",
)
CHAR_CLASS_COUNT = len(CHAR_CLASSES) + 2
BYTE_TO_CHAR_CLASS = bytes(
    next(
        (class_id for class_id, chars in enumerate(CHAR_CLASSES) if chr(byte) in chars),
        len(CHAR_CLASSES) + (byte > 0x7F),
    )
    for byte in range(0x100)
)
FEATURE_COUNT = CHAR_CLASS_COUNT**2 + 7
# Clip site priors away from 0 and 1 so that strong evidence from the text can still outweigh them.
MIN_PRIOR = 0.01
MIN_VARIANCE = 1e-6
NEWTON_STEPS = 25


@dataclass(frozen=True)
class TextClassifier:
    """A linear model over `text_features`, with the positive class rate of its training data."""

    weights: np.ndarray
    intercept: float
    base_rate: float

    def log_odds(self, text: Column) -> Column:
        """Return the log-odds that the full text is high quality, or null for null or blank text."""

        @arrow_udf("double")
        def text_log_odds(texts: pa.Array) -> pa.Array:
            return pa.array(map(self._log_odds, iter_utf8_bytes(texts)), pa.float64())

        return text_log_odds(text)

    def _log_odds(self, text: bytes) -> float | None:
        return (
            text_features(text) @ self.weights + self.intercept
            if text.strip()
            else None
        )


@dataclass(frozen=True)
class SitePrior:
    """The global mean and the between-host, between-path and within-path variance components."""

    mean: float
    between_hosts: float
    between_paths: float
    within_paths: float

    def precision(self, doc_count: Column) -> Column:
        """Return each document's precision weight in the host estimate, for a path with `doc_count` documents."""
        return 1 / (self.between_paths * doc_count + self.within_paths)

    def host_posterior(self, weight: Column, weighted_sum: Column) -> Column:
        """Return a host's posterior mean from its documents' total precision and precision-weighted score sum."""
        return (self.mean + self.between_hosts * weighted_sum) / (
            1 + self.between_hosts * weight
        )

    def path_posterior(
        self, host_mean: Column, doc_count: Column, score_sum: Column
    ) -> Column:
        """Return a path's posterior mean from its host's posterior mean and its own document count and score sum."""
        return host_mean + self.between_paths * self.precision(doc_count) * (
            score_sum - doc_count * host_mean
        )


def fit_text_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    l2_penalty: float = 3.0,
) -> TextClassifier:
    """Fit a classifier to the binary `quality` in `labels` on a sample of at most `max_training_rows` full texts.

    Null labels, labels with no matching document and blank texts are ignored. Conflicting labels for an id are
    averaged. With no training data, the classifier predicts a probability of 0.5 for every text.
    """

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(text_features, iter_utf8_bytes(texts)), pa.list_(pa.float32())
        )

    targets = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    with Scratch(docs.sparkSession) as scratch:
        labelled = scratch.keep_counted(
            targets.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sampled_labels = broadcast(
            bounded_sample(*labelled, max_training_rows, "doc_id")
        )
        examples = (
            docs.select("doc_id", "text")
            .join(sampled_labels, "doc_id")
            .filter(col("text").rlike(r"\S"))
        )
        featurized = scratch.keep_counted(
            examples.select(
                "doc_id", extract_features("text").alias("features"), "target"
            )
        )
        # Sample again, since duplicate ids can fan out the join beyond the row limit.
        table = bounded_sample(*featurized, max_training_rows, "features").toArrow()
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, FEATURE_COUNT)
    )
    return _fit_logistic_regression(
        features.astype(float), table["target"].to_numpy(), l2_penalty
    )


def score_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    scratch: Scratch,
    threshold: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, the `pool_evidence` columns and a `kept` flag (`score` >= `threshold`) for each input row.

    `path` should identify a section of the host, such as the output of `urls.extract_section`. A null host or path
    is treated as "". Null or blank texts score 0 and are excluded from site statistics. Duplicate rows and null ids
    are treated as regular documents. Texts of any length are read once, in full, and never shuffled.
    Extra columns are ignored regardless of name. Empty input returns no rows.
    """
    site = struct(
        coalesce(host, lit("")).alias("host"), coalesce(path, lit("")).alias("path")
    )
    evidence = docs.select(
        "doc_id", site.alias("site"), classifier.log_odds(col("text")).alias("log_odds")
    )
    pooled = pool_evidence(scratch.keep(evidence), classifier.base_rate, scratch)
    return pooled.withColumn("kept", col("score") >= threshold)


def pool_evidence(evidence: DataFrame, base_rate: float, scratch: Scratch) -> DataFrame:
    """Combine any classifier's `log_odds` per `doc_id` with the prior for its `site`, a struct of host and path.

    Returns `doc_id`, `host`, `path`, the classifier's own `text_score`, the leave-one-out `host_prior` and
    `path_prior`, and the posterior `score`.
    """
    text_score = _sigmoid(col("log_odds"))
    aggregates = (
        count(text_score).alias("size"),
        F.sum(text_score).alias("total"),
        F.sum(text_score * text_score).alias("squares"),
    )
    path_stats = scratch.keep(
        evidence.groupBy("site")
        .agg(*aggregates)
        .fillna(0)
        .withColumn("host", col("site.host"))
    )
    prior = estimate_prior(path_stats)
    site_stats = scratch.keep(
        join_dimensions(
            path_stats,
            {"host": _aggregate_by_host(path_stats, prior)},
            spread_by=["site"],
        )
    )

    doc_count = col("size")
    score_sum = col("total")
    other_count = doc_count - text_score.isNotNull().cast("int")
    other_sum = score_sum - coalesce(text_score, lit(0.0))
    host_prior = prior.host_posterior(
        col("weight")
        - doc_count * prior.precision(doc_count)
        + other_count * prior.precision(other_count),
        col("weighted_sum")
        - score_sum * prior.precision(doc_count)
        + other_sum * prior.precision(other_count),
    )
    with_priors = (
        join_dimensions(evidence, {"site": site_stats}, spread_by=["doc_id"])
        .withColumn("host_prior", host_prior)
        .withColumn(
            "path_prior",
            prior.path_posterior(col("host_prior"), other_count, other_sum),
        )
    )
    clipped_prior = greatest(least("path_prior", lit(1 - MIN_PRIOR)), lit(MIN_PRIOR))
    log_likelihood_ratio = col("log_odds") - math.log(base_rate / (1 - base_rate))
    score = _sigmoid(log(clipped_prior / (1 - clipped_prior)) + log_likelihood_ratio)
    columns = (
        "doc_id",
        "host",
        "site.path",
        text_score.alias("text_score"),
        "host_prior",
        "path_prior",
        score.alias("score"),
    )
    return with_priors.select(*columns).fillna(0.0, ["text_score", "score"])


def estimate_prior(path_stats: DataFrame) -> SitePrior:
    """Estimate the prior by the method of moments from each path's `host`, `size`, `total` and `squares`.

    Only aggregates are collected to the driver.
    """
    nonempty_paths = path_stats.filter("size > 0")
    doc_count = col("size")
    score_sum = col("total")
    by_host = nonempty_paths.groupBy("host").agg(
        F.sum(col("squares") - score_sum**2 / doc_count).alias("document_scatter"),
        F.sum(doc_count - 1).alias("document_freedom"),
        (
            F.sum(score_sum**2 / doc_count) - F.sum(score_sum) ** 2 / F.sum(doc_count)
        ).alias("path_scatter"),
        (count("*") - 1).alias("path_freedom"),
        (F.sum(doc_count) - F.sum(doc_count**2) / F.sum(doc_count)).alias(
            "path_exposure"
        ),
    )
    sums = by_host.agg(
        *(F.sum(name).alias(name) for name in by_host.columns[1:])
    ).first()
    if sums.document_freedom is None:
        return SitePrior(0.5, 0.0, 0.0, MIN_VARIANCE)
    # If no path has multiple documents, fall back to the maximum variance of a probability (0.25).
    within_paths = (
        max(sums.document_scatter / sums.document_freedom, MIN_VARIANCE)
        if sums.document_freedom
        else 0.25
    )
    between_paths = _excess_variance(
        sums.path_scatter, sums.path_freedom * within_paths, sums.path_exposure
    )

    host_stats = _aggregate_by_host(
        nonempty_paths, SitePrior(0.0, 0.0, between_paths, within_paths)
    )
    weight = col("weight")
    weighted_sum = col("weighted_sum")
    host_sum_squares = F.sum(weighted_sum**2 / weight) - F.sum(
        weighted_sum
    ) ** 2 / F.sum(weight)
    host_exposure = F.sum(weight) - F.sum(weight**2) / F.sum(weight)
    between_hosts = _excess_variance(
        *host_stats.agg(host_sum_squares, count("*") - 1, host_exposure).first()
    )
    damping = 1 + between_hosts * weight
    (mean,) = host_stats.agg(
        F.sum(weighted_sum / damping) / F.sum(weight / damping)
    ).first()
    return SitePrior(mean, between_hosts, between_paths, within_paths)


def text_features(text: bytes) -> np.ndarray:
    """Return square-rooted character class bigram frequencies, followed by length and repetition features."""
    bigram_counts = np.zeros(CHAR_CLASS_COUNT**2)
    word_counts = Counter()
    prev_chunk = b"\n"
    for chunk in chunk_text(text + b"\n"):
        class_ids = np.frombuffer(
            (prev_chunk[-1:] + chunk).translate(BYTE_TO_CHAR_CLASS), np.uint8
        )
        bigram_counts += np.bincount(
            class_ids[:-1] * CHAR_CLASS_COUNT + class_ids[1:],
            minlength=CHAR_CLASS_COUNT**2,
        )
        word_counts.update(chunk.lower().split())
        prev_chunk = chunk
    word_counts = word_counts or Counter([b""])
    lines = text.splitlines() or [b""]
    log_word_count = math.log(word_counts.total())
    unique_word_ratio = len(word_counts) / word_counts.total()
    summary_features = [
        log_word_count,
        unique_word_ratio,
        unique_word_ratio * log_word_count,
        math.log1p(len(text) / word_counts.total()),
        (max(word_counts.values()) - 1) / word_counts.total(),
        len(set(lines)) / len(lines),
        (sum(map(len, set(lines))) + 1) / (sum(map(len, lines)) + 1),
    ]
    return np.concatenate(
        [np.sqrt(bigram_counts / bigram_counts.sum()), summary_features],
        dtype=np.float32,
    )


def _aggregate_by_host(path_stats: DataFrame, prior: SitePrior) -> DataFrame:
    precision = prior.precision(col("size"))
    return path_stats.groupBy("host").agg(
        F.sum(col("size") * precision).alias("weight"),
        F.sum(col("total") * precision).alias("weighted_sum"),
    )


def _excess_variance(
    sum_squares: float, expected_sum_squares: float, exposure: float
) -> float:
    return (
        max((sum_squares - expected_sum_squares) / exposure, 0.0)
        if expected_sum_squares
        else 0.0
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> TextClassifier:
    if not len(targets):
        return TextClassifier(np.zeros(FEATURE_COUNT), 0.0, 0.5)
    # Floor the standard deviation so that features nearly constant in the sample cannot dominate predictions.
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    design = np.column_stack([np.ones(len(features)), (features - mean) / scale])
    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        predicted = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (
            design.T * (predicted * (1 - predicted))
        ) @ design + l2_penalty * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, design.T @ (predicted - targets) + l2_penalty * weights
        )
    coefs = weights[1:] / scale
    return TextClassifier(
        coefs,
        float(weights[0] - mean @ coefs),
        float(targets.sum() + 1) / (len(targets) + 2),
    )
