"""Compare the generic operators with brute-force results on skewed input where one key has a third of the rows."""

import random
import statistics
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from saleroom.operators import joins, ranking, two_keys
from saleroom.operators.components import connected_components
from saleroom.operators.grouping import partitioned_distinct
from saleroom.operators.hot_keys import find_hot_keys
from saleroom.operators.inserts import first_per_key, with_surrogate_keys
from saleroom.operators.ordered import exact_median, with_previous
from saleroom.operators.two_keys import deduplicate_on_two_keys
from tests.support.compare import assert_frame_matches, collect_rows
from tests.support.settings import settings


def make_df(spark, rows, **dtypes):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(dtypes, row)) for row in rows], pa.schema(dtypes)
        )
    )


@pytest.fixture(scope="module")
def skewed_rows():
    """Return (number, key, value) rows where 1 and null are hot keys and half of the non-null values are tied."""
    rng = random.Random(1)
    keys = rng.choices([1, None, *range(2, 502)], [500, 500, *[1] * 500], k=15_000)
    return [
        (number, key, rng.choice([None, 2.0, 2.0, rng.random() * 9, rng.random() * 9]))
        for number, key in enumerate(keys)
    ]


@pytest.fixture(scope="module")
def skewed(spark, skewed_rows):
    return make_df(spark, skewed_rows, number="int64", key="int64", value="double")


def test_find_hot_keys_flags_only_keys_above_per_task_threshold(skewed):
    by_key, by_number = find_hot_keys(skewed, [["key"], ["number"]])
    assert {
        row.key
        for row in skewed.filter(by_key.holds("key")).select("key").distinct().collect()
    } == {1, None}
    assert not by_number


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, no_broadcasts, how):
    names = spark.range(1, 400, 2).select(
        col("id").alias("key"), F.hex("id").alias("name")
    )
    assert_frame_matches(
        joins.join_dimensions(skewed, {"key": names}, ["number"], how),
        collect_rows(skewed.join(names, "key", how)),
    )


def test_salted_join_matches_int_and_bigint_keys(spark, no_broadcasts):
    facts = spark.range(20_000).withColumn("key", (col("id") % 2).cast("int"))
    assert (
        joins.join_dimensions(
            facts, {"key": spark.range(2).toDF("key")}, ["id"], "inner"
        ).count()
        == 20_000
    )


def test_salted_join_spreads_hot_keys_across_partitions(spark, skewed, no_broadcasts):
    names = spark.range(500).select(col("id").alias("key"), F.hex("id").alias("name"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = joins.join_dimensions(skewed, {"key": names}, ["number"])
        partition_sizes = [
            row[1] for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("wanted", [0, 3, joins.MAX_LITERAL_VALUES + 50])
def test_filter_by_keys_handles_any_key_count(
    spark, skewed, skewed_rows, no_broadcasts, wanted
):
    expected = sum(key is not None and key < wanted for _, key, _ in skewed_rows)
    assert (
        joins.filter_by_keys(skewed, "key", spark.range(wanted), ["number"]).count()
        == expected
    )


@pytest.mark.parametrize("tasks", [8, 20_000])
def test_with_previous_lags_across_hot_group_partitions(
    spark, skewed, skewed_rows, tasks
):
    expected, previous_by_key = [], {}
    for number, key, value in skewed_rows:
        expected.append(
            {
                "number": number,
                "key": key,
                "value": value,
                "previous": previous_by_key.get(key),
            }
        )
        previous_by_key[key] = {"number": number, "value": value}
    with settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        assert_frame_matches(
            with_previous(skewed, ["key"], ["number"], ["value"]),
            expected,
            key=["number"],
        )


@pytest.mark.parametrize("where", ["true", "value <> 2.0", "key > 1"])
def test_exact_median(skewed, where):
    groups = defaultdict(list)
    for row in skewed.filter(where).dropna(subset=["value"]).collect():
        groups[row.key].append(row.value)
    expected = [
        {"key": key, "value_count": len(group), "median": statistics.median(group)}
        for key, group in groups.items()
    ]
    assert_frame_matches(exact_median(skewed.filter(where), ["key"], "value"), expected)


@pytest.mark.parametrize(
    "first_found", [0, 3 * ranking.CANDIDATES_PER_RANK - 1, 10_007]
)
def test_top_k_matched_searches_beyond_initial_candidates(
    spark, no_broadcasts, first_found
):
    df = spark.range(20_000)
    top = ranking.top_k_matched(
        df, 3, ["id"], "id", spark.range(first_found, first_found + 50)
    )
    assert [(row.place, row.id) for row in top.collect()] == [
        (i + 1, first_found + i) for i in range(3)
    ]


@pytest.mark.parametrize("first_found", [0, 4, 900])
def test_top_k_matched_per_group_searches_beyond_initial_candidates(
    spark, scratch, no_broadcasts, first_found
):
    df = spark.range(1000).withColumn("group", col("id") % 3)
    dimension = spark.range(2000).filter(
        (col("id") >= first_found) | (col("id") % 3 == 0)
    )
    matched = ranking.top_k_matched_per_group(
        df, "group", 2, ["id"], "id", dimension, scratch
    )
    expected = [
        0,
        3,
        *(row_id for row_id in range(first_found, first_found + 6) if row_id % 3),
    ]
    assert sorted(row.id for row in matched.collect()) == sorted(expected)


def test_join_roles_matches_separate_join_per_role(spark, skewed, no_broadcasts):
    facts = skewed.select("number", "key", (col("number") % 700).alias("other"))
    names = spark.range(1, 400, 2).select("id", F.hex("id"))
    roles = {"key": "name", "other": "other_name"}
    joined = joins.join_roles(
        facts, roles, names, ["number"], joins.find_hot_keys_by_column(facts, roles)
    )
    for role in roles.items():
        facts = facts.join(names.toDF(*role), role[0], "left")
    assert_frame_matches(joined, collect_rows(facts.drop(*roles)))


@pytest.mark.parametrize("count", [15_000, 45_000])
def test_partitioned_distinct_bounds_partition_size_as_input_grows(spark, count):
    id_col = col("id")
    df = spark.range(count).select(
        when(id_col % 3 > 0, id_col).alias("key"), (id_col % 3).alias("kind")
    )
    distinct = partitioned_distinct(df, rows_per_task=1000)
    assert_frame_matches(distinct, collect_rows(df.distinct()))
    assert (
        max(
            size for _, size in distinct.groupBy(spark_partition_id()).count().collect()
        )
        < 1000
    )


def test_top_k_rejects_k_above_broadcast_limit(skewed):
    with pytest.raises(ValueError):
        ranking.top_k(skewed, ranking.MAX_TOP_K + 1, ["number"])


def test_first_per_key_keeps_whole_rows(skewed, skewed_rows):
    first_by_key = {
        key: (number, key, value) for number, key, value in reversed(skewed_rows)
    }
    assert set(map(tuple, first_per_key(skewed, ["key"], ["number"]).collect())) == set(
        first_by_key.values()
    )


@pytest.mark.parametrize("stored_ids", [0, 2**60])
def test_surrogate_keys_are_unique_dense_and_independent_of_partitioning(
    spark, stored_ids
):
    names = spark.range(5000).select(F.hex("id").alias("name"))
    existing = spark.range(stored_ids, stored_ids + 1) if stored_ids else spark.range(0)
    ids = dict(with_surrogate_keys(names, "name", existing).collect())
    assert len(set(ids.values())) == 5000
    assert stored_ids < min(ids.values()) and max(ids.values()) < stored_ids + 6000
    assert (
        dict(with_surrogate_keys(names.repartition(3), "name", existing).collect())
        == ids
    )


@pytest.mark.parametrize("edges_per_task", [10_000, 60])
def test_connected_components_handles_long_path_star_and_degenerate_edges(
    spark, scratch, edges_per_task
):
    path = random.Random(2).sample(range(1000, 1400), 400)
    edges = [
        *zip(path, path[1:]),
        *((9000, leaf) for leaf in range(5000, 5300)),
        (-1, 7),
        (7, -1),
        (8, 8),
        (9, None),
    ]
    edges_df = make_df(spark, edges, one="int64", other="int64").repartition(8)
    expected = (
        dict.fromkeys(path, 1000)
        | dict.fromkeys([9000, *range(5000, 5300)], 5000)
        | {-1: -1, 7: -1}
    )
    members = defaultdict(list)
    for node, component in connected_components(
        edges_df, scratch, edges_per_task
    ).collect():
        members[component].append(node)
    assert all(component in nodes for component, nodes in members.items())
    assert sorted(
        (node, min(nodes)) for nodes in members.values() for node in nodes
    ) == sorted(expected.items())


def reference_deduplicate(rows):
    seen_ids, seen_urls, accepted = set(), set(), []
    for row_id, url, position in sorted(rows, key=lambda row: row[2]):
        if row_id not in seen_ids and (url is None or url not in seen_urls):
            seen_ids.add(row_id)
            seen_urls.add(url)
            accepted.append((row_id, url, position))
    return sorted(accepted)


def two_key_cases():
    rng = random.Random(3)
    chain = [((step + 1) // 2, f"u{step // 2}") for step in range(300)]
    random_pairs = [
        (rng.randrange(1000, 1150), rng.choice([None, *[f"t{rng.randrange(150)}"] * 9]))
        for _ in range(400)
    ]
    stars = [(row_id, "hub") for row_id in range(2000, 2300)] + [
        (2001, f"h{i}") for i in range(50)
    ]
    return [
        pytest.param(
            [(1, "u"), (2, "u"), (2, "v"), (3, None), (4, None), (3, None)],
            1000,
            id="refused rows block nothing",
        ),
        pytest.param([], 1000, id="no rows"),
        pytest.param(chain + random_pairs + stars, 1000, id="one walk"),
        pytest.param(chain + random_pairs + stars, 150, id="chains longer than a walk"),
    ]


@pytest.mark.parametrize("pairs, walk_rows", two_key_cases())
def test_deduplicate_on_two_keys_matches_sequential_inserts(
    spark, scratch, pairs, walk_rows
):
    rows = [(row_id, url, position) for position, (row_id, url) in enumerate(pairs)]
    candidates = make_df(
        spark, rows + rows[:3], id="int64", url="string", position="int64"
    )
    accepted = deduplicate_on_two_keys(
        candidates, ("id", "url"), ["position"], scratch, walk_rows
    )
    assert sorted(
        map(tuple, accepted.select("id", "url", "position").collect())
    ) == reference_deduplicate(rows)


def test_independent_conflict_chains_are_distributed_across_partitions(
    spark, scratch, monkeypatch
):
    pairs = [
        (10 * chain + (step + 1) // 2, f"{chain}-{step // 2}")
        for step in range(5)
        for chain in range(60)
    ]
    rows = [(*pair, position) for position, pair in enumerate(pairs)]
    original_walk = two_keys._walk
    partition_ids = set()

    def spy_walk(*args):
        partition_ids.update(
            part_id
            for (part_id,) in original_walk(*args)
            .select(spark_partition_id())
            .collect()
        )
        return original_walk(*args)

    monkeypatch.setattr(two_keys, "_walk", spy_walk)
    candidates = make_df(spark, rows, id="int64", url="string", position="int64")
    accepted = deduplicate_on_two_keys(candidates, ("id", "url"), ["position"], scratch)
    assert (
        sorted(map(tuple, accepted.collect())) == reference_deduplicate(rows)
        and len(partition_ids) == 8
    )
