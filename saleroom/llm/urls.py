"""Allow or block pages by URL using explicit rules, falling back to a classifier on the URL's words.

Hostnames often concatenate words, as in `freecasinobonus`. Each distinct name is segmented by Viterbi search using
a unigram model fitted on the page text. Multinomial naive Bayes then scores the host and path words.
Both models are tables that are joined rather than broadcast, so neither vocabulary needs to be truncated.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    explode_outer,
    flatten,
    least,
    length,
    lit,
    log,
    log1p,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    try_divide,
    when,
)

from saleroom.llm.rows import ascii_lower
from saleroom.operators.joins import join_dimensions
from saleroom.scratch import Scratch

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# A name is a run of letters. Runs longer than the DNS label limit are split into multiple names.
NAME_PATTERN = r"\p{L}{1,63}"
MAX_WORD_LETTERS = 24
# Base log-probability and per-letter penalty for out-of-vocabulary words.
UNKNOWN_WORD = math.log(1e-7)
UNKNOWN_LETTER = math.log(0.1)
# Log-probability floor for seed words: high enough to detect them in a name, too low to split a known word.
SEED_WORD_LOG_PROB = math.log(1e-4)
SMOOTHING = 0.5
# Cap on a URL's total training weight, in words, so that no single long URL dominates the model.
URL_WEIGHT = 32
# Keywords that indicate a gambling, adult, pharmaceutical, advertising, spam or piracy host.
SEED_WORDS = (
    *(
        "bets",
        "betting",
        "bingo",
        "casino",
        "gambling",
        "jackpot",
        "poker",
        "roulette",
        "slots",
    ),
    *("adult", "escort", "hentai", "nude", "porn", "xxx"),
    *("cialis", "pills", "steroids", "viagra"),
    *("ads", "adserver", "clickbait", "popunder"),
    *("malware", "phishing", "scam", "spam"),
    *("keygen", "torrent", "warez"),
)


class Rule(NamedTuple):
    """An allow/block rule matching a host, including its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the host between the first `://` and `/`, `?` or `#`, lowercasing A-Z. Empty if there is no `://`."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), HOST_AND_PATH, 1))


def path_of(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), HOST_AND_PATH, 2)


def extract_section(url: Column) -> Column:
    """Extract the path's first directory, such as `/blog/`, or an empty string if there is none."""
    return regexp_extract(path_of(url), "^/[^/]*/", 0)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    scratch: Scratch,
    seed_words: Sequence[str] = SEED_WORDS,
    is_bad: Column | None = None,
) -> DataFrame:
    """Classify each (`page_id`, `url`, `html`) row as allowed or blocked.

    Returns `page_id`, `host`, `path`, the longest matching `rule`, the `verdict` (from that rule, or else the
    classifier), the classifier's `block_score` from 0 to 1, and `host_words`. The classifier is trained on all
    rows where `is_bad` is not null. If `is_bad` is omitted, a URL is labeled bad when any host word is a seed word.

    A null or malformed URL has an empty host and path and is scored by the prior alone. A score of 0.5 is allowed,
    and the first rule takes precedence among matches of equal length. Null HTML contributes no words. Long URLs
    and pages are not truncated. Duplicate rows and null IDs are preserved. Other columns are ignored regardless
    of name, and empty input returns no rows.
    """
    url = col("url")
    seeds = lit(list(seed_words)).cast("array<string>")
    label = (lit(None) if is_bad is None else is_bad).cast("boolean").alias("is_bad")
    parsed_df = pages.select(
        "page_id", extract_host(url).alias("host"), path_of(url).alias("path"), label
    )
    urls = scratch.keep(parsed_df.withColumn("row", monotonically_increasing_id()))
    tokenized_df = _with_words(urls, fit_unigram_model(pages, seeds, scratch), scratch)
    if is_bad is None:
        tokenized_df = tokenized_df.withColumn(
            "is_bad", arrays_overlap("host_words", seeds)
        )
    scored_df = _with_log_odds(scratch.keep(tokenized_df), scratch).withColumn(
        "fitting", _match_longest_rule(rules)
    )
    return scored_df.select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        coalesce(
            "fitting.verdict", when(col("log_odds") > 0, BLOCK).otherwise(ALLOW)
        ).alias("verdict"),
        (1 / (1 + exp(-col("log_odds")))).alias("block_score"),
        "host_words",
    )


def fit_unigram_model(pages: DataFrame, seeds: Column, scratch: Scratch) -> DataFrame:
    """Estimate a `log_probability` for each `word` in the page text from its document frequency, and append the seeds.

    Names from a page's own host are excluded from its counts; otherwise each would be learned as a single word.
    """
    text = lower(regexp_replace("html", r"<[^<>]*>|&\w+;", " "))
    tokens = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
    page_words = pages.select(
        explode_outer(
            array_except(tokens, _extract_names(extract_host(col("url"))))
        ).alias("word")
    )
    counts = scratch.keep(
        page_words.filter(length("word") <= MAX_WORD_LETTERS).groupBy("word").count()
    )
    total = counts.agg(F.sum("count")).first()[0] or 1
    unigrams = counts.select("word", log(col("count") / total).alias("log_probability"))
    return unigrams.union(
        pages.sparkSession.range(1).select(explode(seeds), lit(SEED_WORD_LOG_PROB))
    )


def segment_names(names: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Segment each distinct `name` into its most likely `words`, joining substrings to `unigrams` for candidates."""
    starts = names.select(
        "name", explode(sequence(lit(0), length("name") - 1)).alias("start")
    )
    max_end = least(length("name"), col("start") + MAX_WORD_LETTERS)
    spans = starts.withColumn("end", explode(sequence(col("start") + 1, max_end)))
    substrings = spans.withColumn(
        "word", substring("name", col("start") + 1, col("end") - col("start"))
    )
    known_words = join_dimensions(
        substrings, {"word": unigrams}, spread_by=["name"], how="inner"
    )
    lattices = known_words.groupBy("name").agg(
        collect_list(struct("start", "end", "log_probability")).alias("spans")
    )

    @arrow_udf("array<string>")
    def segment_batch(name_batch: pa.Array, known_spans: pa.Array) -> pa.Array:
        span_tuples = (
            [tuple(span.values()) for span in spans or ()]
            for spans in known_spans.to_pylist()
        )
        return pa.array(
            map(viterbi, name_batch.to_pylist(), span_tuples), pa.list_(pa.string())
        )

    return names.join(lattices, "name", "left").select(
        "name", segment_batch("name", "spans").alias("words")
    )


def viterbi(name: str, known: Sequence[tuple[int, int, float]]) -> list[str]:
    """Return the most likely segmentation of `name`, given the (start, end, log-probability) of each known word."""
    spans_by_end = defaultdict(list)
    for start, end, log_probability in known:
        spans_by_end[end].append((start, log_probability))
    # States are (log-probability, last word start): the best for each prefix, and the best ending in an unknown word.
    best, best_unknown = [(0.0, 0)], (-math.inf, 0)
    for end in range(1, len(name) + 1):
        score, start = max(best_unknown, (best[-1][0] + UNKNOWN_WORD, end - 1))
        best_unknown = score + UNKNOWN_LETTER, start
        best.append(
            max(
                [
                    best_unknown,
                    *(
                        (best[start][0] + word_score, start)
                        for start, word_score in spans_by_end[end]
                    ),
                ]
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _extract_names(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(NAME_PATTERN), 0)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{host}") & col("path").startswith(path),
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _with_words(urls: DataFrame, unigrams: DataFrame, scratch: Scratch) -> DataFrame:
    """Add `host_words` (in order) and `words` (all host and path words)."""
    host_names = _extract_names(col("host"))
    exploded_names = posexplode(concat(host_names, _extract_names(col("path")))).alias(
        "place", "name"
    )
    occurrences = urls.select(
        "row", size(host_names).alias("host_names"), exploded_names
    )
    segmented_df = scratch.keep(
        segment_names(scratch.keep(occurrences.select("name").distinct()), unigrams)
    )
    host_segment = when(col("place") < col("host_names"), struct("place", "words"))
    grouped_by_url = join_dimensions(
        occurrences, {"name": segmented_df}, spread_by=["row"], how="inner"
    ).groupBy("row")
    url_words = grouped_by_url.agg(
        flatten(sort_array(collect_list(host_segment))["words"]).alias("host_words"),
        flatten(collect_list("words")).alias("words"),
    )
    non_null_cols = {name: coalesce(name, array()) for name in ("host_words", "words")}
    return urls.join(url_words, "row", "left").withColumns(non_null_cols)


def _with_log_odds(urls: DataFrame, scratch: Scratch) -> DataFrame:
    """Add the naive Bayes `log_odds` that a URL is bad.

    Smoothing is proportional to each class's word count, because equal smoothing would bias every rare word
    toward the minority class. The class totals then cancel, and unseen words have zero weight.
    """

    def sum_by_class(value: Column) -> list[Column]:
        return [
            F.sum(when(label, value).otherwise(0))
            for label in (col("is_bad"), ~col("is_bad"))
        ]

    capped_length = least(size("words"), lit(URL_WEIGHT))
    totals = urls.agg(*sum_by_class(lit(1)), *sum_by_class(capped_length)).first()
    num_bad_urls, num_good_urls, num_bad_words, num_good_words = (
        (total or 0) + 1 for total in totals
    )
    bad_freq, good_freq = sum_by_class(col("share"))
    smoothing_rate = SMOOTHING / (num_bad_words + num_good_words)
    weight = log1p(bad_freq / (smoothing_rate * num_bad_words)) - log1p(
        good_freq / (smoothing_rate * num_good_words)
    )
    occurrence_weight = try_divide(capped_length, size("words")).alias("share")
    occurrences = urls.select(
        "row", "is_bad", occurrence_weight, explode("words").alias("word")
    )
    word_weights = scratch.keep(occurrences.groupBy("word").agg(weight.alias("weight")))
    weighted_df = join_dimensions(
        occurrences, {"word": word_weights}, spread_by=["row"], how="inner"
    )
    log_likelihood_ratios = weighted_df.groupBy("row").agg(
        F.sum("weight").alias("evidence")
    )
    log_odds = math.log(num_bad_urls / num_good_urls) + coalesce("evidence", lit(0.0))
    return urls.join(log_likelihood_ratios, "row", "left").withColumn(
        "log_odds", log_odds
    )
