"""Tests for URL filtering. All hostnames are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import array_join, col

from saleroom.llm.queries import URL_RULES, url_verdicts
from saleroom.llm.urls import (
    SMOOTHING,
    UNKNOWN_LETTER,
    UNKNOWN_WORD,
    filter_urls,
    viterbi,
)
from tests.llm.made_up import LONG_TEXT, collect_sorted_tuples, with_clashing_columns

SCHEMA = "page_id bigint, url string, html string"
VOCABULARY = (
    "<p>free bonus lucky spin garden news roads local best daily test home club</p>"
)


def test_viterbi_finds_maximum_likelihood_segmentation():
    rng = random.Random(0)
    for _ in range(200):
        name = "".join(rng.choices("ab", k=rng.randint(1, 9)))
        model = {
            "".join(rng.choices("ab", k=rng.randint(1, 4))): -rng.uniform(1, 22)
            for _ in range(6)
        }

        def log_likelihood(words):
            return sum(
                max(
                    model.get(word, -math.inf),
                    UNKNOWN_WORD + UNKNOWN_LETTER * len(word),
                )
                for word in words
            )

        boundary_sets = (
            boundaries
            for count in range(len(name))
            for boundaries in combinations(range(1, len(name)), count)
        )
        segmentations = (
            [name[start:end] for start, end in pairwise([0, *boundaries, len(name)])]
            for boundaries in boundary_sets
        )
        spans = combinations(range(len(name) + 1), 2)
        known_spans = [
            (start, end, model[name[start:end]])
            for start, end in spans
            if name[start:end] in model
        ]
        words = viterbi(name, known_spans)
        assert "".join(words) == name and log_likelihood(words) == pytest.approx(
            max(map(log_likelihood, segmentations))
        )


def test_hosts_are_segmented_and_classified_by_word_cooccurrence(
    spark, scratch, no_broadcasts
):
    frequent_hosts = [
        "freecasinobonus",
        "luckyspinpoker",
        "luckybonusslots",
        "gardennews",
        "localroads",
        "dailygardenclub",
    ]
    hosts = frequent_hosts * 20 + ["luckyspinbonus", "bestlocalnews", "qqzzy"]
    rows = [
        (i, f"https://{host}.test/home", VOCABULARY) for i, host in enumerate(hosts)
    ]
    pages_df = spark.createDataFrame(rows, SCHEMA)
    classified_df = (
        filter_urls(pages_df, [], scratch)
        .select(array_join("host_words", " "), "verdict")
        .distinct()
    )
    assert dict(classified_df.collect()) == {
        "free casino bonus test": "block",
        "lucky spin poker test": "block",
        "lucky bonus slots test": "block",
        "lucky spin bonus test": "block",
        "garden news test": "allow",
        "local roads test": "allow",
        "daily garden club test": "allow",
        "best local news test": "allow",
        "qqzzy test": "allow",
    }


def test_scores_match_multinomial_naive_bayes_with_explicit_labels(spark, scratch):
    labels = {
        "free.test/spin/spin": True,
        "club.test/free": True,
        "news.test/free": False,
        "garden.test/": False,
    }
    labels |= {
        "local.news.test/home": False,
        "spin.club/garden": None,
        "daily.best/": None,
    }
    words = {url: re.findall("[a-z]+", url) for url in labels}
    counts = [
        Counter(w for url in labels if labels[url] is label for w in words[url])
        for label in (True, False)
    ]
    class_totals = [count.total() + 1 for count in counts]
    vocab_size = len(counts[0] | counts[1])

    def joint_score(url, label, prior):
        pseudocount = SMOOTHING * class_totals[label] / sum(class_totals)
        return prior * math.prod(
            (counts[label][w] + pseudocount)
            / (class_totals[label] + pseudocount * vocab_size)
            for w in words[url]
        )

    rows = [
        (i, f"http://{url}", VOCABULARY, label)
        for i, (url, label) in enumerate(labels.items())
    ]
    classified_df = filter_urls(
        spark.createDataFrame(rows, f"{SCHEMA}, bad boolean"),
        [],
        scratch,
        is_bad=col("bad"),
    )
    expected = [
        joint_score(url, 0, 3) / (joint_score(url, 0, 3) + joint_score(url, 1, 4))
        for url in labels
    ]
    assert [
        score
        for _, score in collect_sorted_tuples(classified_df, "page_id", "block_score")
    ] == pytest.approx(expected)


def test_applies_rules_and_handles_edge_case_rows(spark, scratch):
    long_name = "garden" * 2000
    cases = {
        "https://A.Example.NET/en/x?y=/de/#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://casino.example.net/en/": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "https://example.net?to=http://org/fr/": ("example.net", "", None, "allow"),
        "https://magnet/": ("magnet", "/", None, "allow"),
        "https://Me@É.net:80/a\nb#c": ("me@É.net:80", "/a\nb", None, "allow"),
        "https://www.example.com/de/": (
            "www.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "https://poker.org/fr/1": ("poker.org", "/fr/1", "org/fr/", "allow"),
        "https://poker.org/it/1": ("poker.org", "/it/1", None, "block"),
        f"https://{long_name}/": (long_name, "/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    html_bodies = [None, "", "<" * 50_000, LONG_TEXT, *[VOCABULARY] * len(cases)]
    rows = [(i, url, html_bodies[i]) for i, url in enumerate(cases)]
    pages_df = with_clashing_columns(
        spark.createDataFrame([(None, None, None), *rows, rows[-1]], SCHEMA)
    )
    classified_rows = collect_sorted_tuples(
        filter_urls(pages_df, URL_RULES, scratch),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert [row[1:] for row in classified_rows] == [
        cases[None],
        *cases.values(),
        cases[None],
    ]


def test_query_blocks_only_spam_hosts_when_no_rule_matches(spark, corpus_dir):
    rows = url_verdicts(spark, corpus_dir).collect()
    assert len(rows) == spark.read.parquet(f"{corpus_dir}/pages.parquet").count()
    spam_pattern = re.compile("casino|bets|pills|adult|spam|ads")
    verdicts = {
        (bool(spam_pattern.search(row.host)), row.verdict)
        for row in rows
        if not row.rule
    }
    assert verdicts == {(True, "block"), (False, "allow")}


def test_handles_empty_input(spark, scratch):
    assert filter_urls(spark.createDataFrame([], SCHEMA), URL_RULES, scratch).isEmpty()
