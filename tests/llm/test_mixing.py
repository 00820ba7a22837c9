import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from saleroom.llm import pfair
from saleroom.llm.mixing import (
    OTHER_SOURCES,
    mix_sources,
    schedule_mix,
    compute_tempered_weights,
)
from saleroom.llm.queries import source_mix
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents,
    edge_case_documents,
    collect_sorted_tuples,
)
from tests.support.plans import get_formatted_plan
from tests.support.settings import settings


def from_sources(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return make_documents(
        spark, [(doc_id, "text", "aa", source) for doc_id, source in enumerate(sources)]
    )


def reference_schedule(shares, block_counts):
    """Build an earliest-deadline-first schedule until a source is exhausted, without relying on periodicity."""
    weights = {
        source: Fraction(share, sum(shares.values()))
        for source, share in shares.items()
    }
    counts, schedule = Counter(), []
    while True:
        windows = {
            s: (math.floor(counts[s] / w), math.ceil((counts[s] + 1) / w))
            for s, w in weights.items()
        }
        source = min(
            (s for s in weights if windows[s][0] <= len(schedule)),
            key=lambda s: windows[s][1],
        )
        if counts[source] == block_counts[source]:
            return schedule
        schedule.append((len(schedule), source, counts[source], *windows[source]))
        counts[source] += 1


def largest_lag(sources, weights):
    counts, lag = Counter(), 0
    for step, source in enumerate(sources, start=1):
        counts[source] += 1
        lag = max(
            lag,
            *(abs(weight * step - counts[name]) for name, weight in weights.items()),
        )
    return lag


@pytest.mark.parametrize(
    "shares, block_rows",
    [
        ({"a": 50, "b": 30, "c": 20}, 3),
        # Sorting by deadline alone would put this heavy source four blocks ahead.
        ({"heavy": 9, **dict.fromkeys("abcdefghi", 1)}, 1),
        ({"a": 611, "b": 37, "c": 290, "d": 1, "e": 74}, 1),
    ],
)
def test_schedule_is_earliest_deadline_first_with_lag_below_one_block(
    spark, scratch, shares, block_rows
):
    sizes = dict.fromkeys(shares, 200)
    scheduled_df = scratch.keep(
        schedule_mix(from_sources(spark, sizes), shares, scratch, block_rows)
    )
    selected_rows = collect_sorted_tuples(
        scheduled_df.where("selected"),
        "position",
        "slot",
        "source",
        "block",
        "release",
        "deadline",
    )
    expected = reference_schedule(shares, dict.fromkeys(shares, 200 // block_rows))
    assert selected_rows == [
        (i, *expected[i // block_rows]) for i in range(len(expected) * block_rows)
    ]
    assert all(release <= slot < deadline for slot, _, _, release, deadline in expected)
    weights = {
        source: Fraction(share, sum(shares.values()))
        for source, share in shares.items()
    }
    assert largest_lag([source for _, source, *_ in expected], weights) < 1
    assert collect_sorted_tuples(scheduled_df, "doc_id") == [
        (doc_id,) for doc_id in range(sum(sizes.values()))
    ]


def test_order_depends_on_seed_but_not_on_partitioning(spark, scratch):
    docs_df = from_sources(spark, {"a": 60, "b": 30})
    shares = {"a": 2, "b": 1}

    def collect_mixed_ids(df, seed):
        return [
            row.doc_id for row in mix_sources(df, shares, scratch, seed=seed).collect()
        ]

    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        repartitioned_ids = collect_mixed_ids(docs_df.repartition(5), 0)
    assert (
        repartitioned_ids
        == collect_mixed_ids(docs_df, 0)
        != collect_mixed_ids(docs_df, 1)
    )
    assert [doc_id < 60 for doc_id in repartitioned_ids] == [True, True, False] * 30


def test_unlisted_sources_are_pooled_or_excluded(spark, scratch):
    docs_df = from_sources(spark, {"a": 10, "b": 3, None: 2})
    pooled_df = mix_sources(docs_df, {"a": 1, OTHER_SOURCES: 1}, scratch)
    assert Counter(row.source for row in pooled_df.collect()) == {
        "a": 6,
        "b": 3,
        None: 2,
    }
    unpooled_df = (
        schedule_mix(docs_df, {"a": 1, "b": 0}, scratch)
        .select("source", "target_weight", "selected")
        .distinct()
    )
    assert collect_sorted_tuples(unpooled_df, "*") == [
        (None, None, False),
        ("a", 1.0, True),
        ("b", None, False),
    ]


def test_tempering_downweights_hot_source_and_tiny_source_does_not_truncate_mix(
    spark, scratch
):
    docs_df = from_sources(spark, {"hot": 1600, "a": 200, "b": 199, "tiny": 1})
    shares_df = compute_tempered_weights(docs_df)
    assert dict(shares_df.collect()) == {"a": 200, "b": 199, "hot": 894, "tiny": 1}
    source_counts = Counter(
        row.source for row in mix_sources(docs_df, shares_df, scratch).collect()
    )
    assert (source_counts["a"], source_counts["b"], source_counts["tiny"]) == (
        200,
        199,
        1,
    )


def test_tiny_and_null_sources_are_retained_in_large_table(spark, scratch):
    docs_df = from_sources(spark, {"a": 20_000, "b": 20_000, "tiny": 2, "": 1, None: 2})
    scheduled_df = scratch.keep(
        schedule_mix(docs_df, compute_tempered_weights(docs_df), scratch)
    )
    selected_counts = dict(
        scheduled_df.where("selected").groupBy("source").count().collect()
    )
    assert [selected_counts.get(source) for source in ("tiny", "", None)] == [2, 1, 2]
    quotas = {"a": 12_650, "b": 12_650, "tiny": 2, "": 1, None: 2}
    assert all(selected_counts[source] >= quota for source, quota in quotas.items())
    weights = dict(scheduled_df.select("source", "target_weight").distinct().collect())
    assert weights == {
        source: quota / sum(quotas.values()) for source, quota in quotas.items()
    }


def test_meets_quotas_and_deadlines_with_many_sources(spark, scratch, no_broadcasts):
    sizes = {f"site{i}": 2 + i % 3 for i in range(6000)}
    docs_df = from_sources(spark, sizes | {"hot": 6004})
    quotas = sizes | {"hot": 155}
    total = sum(quotas.values())
    mixed_rows = (
        schedule_mix(docs_df, compute_tempered_weights(docs_df), scratch)
        .where("selected")
        .orderBy("position")
        .collect()
    )
    assert Counter(row.source for row in mixed_rows[:total]) == quotas
    counts = Counter()
    for slot, row in enumerate(mixed_rows):
        weight = Fraction(quotas[row.source], total)
        assert (row.position, row.block, row.target_weight) == (
            slot,
            counts[row.source],
            float(weight),
        )
        assert (
            math.floor(row.block / weight) <= slot < math.ceil((row.block + 1) / weight)
        )
        counts[row.source] += 1


@pytest.mark.parametrize(
    "seed, wide_period", [(0, pfair.WIDE_PERIOD), (1, pfair.WIDE_PERIOD), (2, 0)]
)
def test_partitioned_schedule_matches_sequential_schedule(
    spark, monkeypatch, seed, wide_period
):
    monkeypatch.setattr(pfair, "STRIDE", 4)
    monkeypatch.setattr(pfair, "WIDE_PERIOD", wide_period)
    rng = random.Random(seed)
    member_shares = [rng.randint(1, 2**bits) for bits in range(9)]
    group_sizes = rng.choices([1, 1, 2, 7], k=9)
    shares = {
        (group, member): member_shares[group]
        for group in range(9)
        for member in range(group_sizes[group])
    }
    with settings(spark, {"spark.sql.shuffle.partitions": 61}):
        offsets = collect_sorted_tuples(
            pfair.PfairScheduler(member_shares, group_sizes).offsets(spark),
            "offset",
            "ticket",
        )
    expected = reference_schedule(shares, shares)
    assert offsets == [
        (slot, (block * group_sizes[group] + member) * 9 + group)
        for slot, (group, member), block, *_ in expected
    ]


def test_query_matches_target_weights_without_python_udfs(spark, corpus_dir, corpus):
    result_df = source_mix(spark, corpus_dir)
    rows = result_df.orderBy("position").collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus)
    weights = {row.source: row.target_weight for row in rows}
    assert largest_lag([row.source for row in rows if row.selected], weights) < 1
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_formatted_plan(result_df)
    )


def test_handles_edge_case_rows(spark, scratch):
    docs_df = edge_case_documents(spark)
    scheduled_df = schedule_mix(docs_df, compute_tempered_weights(docs_df), scratch)
    assert collect_sorted_tuples(scheduled_df, "position", "lane", "`a.b`") == [
        (i, "clash", "clash") for i in range(len(EDGE_CASE_ROWS))
    ]


def test_empty_input_or_missing_source_returns_empty_mix(spark, scratch):
    empty_df = make_documents(spark, [])
    assert schedule_mix(empty_df, compute_tempered_weights(empty_df), scratch).isEmpty()
    assert mix_sources(
        from_sources(spark, {"a": 5}), {"missing": 1, "a": 1}, scratch
    ).isEmpty()


@pytest.mark.parametrize("shares", [{"a": -1}, {"a": 10_000, "b": 1}])
def test_rejects_invalid_shares(spark, scratch, shares):
    with pytest.raises(ValueError):
        schedule_mix(make_documents(spark, []), shares, scratch)
