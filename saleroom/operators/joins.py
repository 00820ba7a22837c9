"""Skew-aware joins between fact and dimension tables of any size."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from saleroom.operators.hot_keys import HotKeys, find_hot_keys
from saleroom.session import get_broadcast_threshold

# Up to this many key values are inlined in an IN filter, which is pushed down to the Parquet scan.
MAX_LITERAL_VALUES = 100


def join_dimensions(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    spread_by: Sequence[str],
    how: str = "left",
    hot: Mapping[str, HotKeys] | None = None,
) -> DataFrame:
    """Join each dimension to the facts. `dimensions` is keyed by join column, which must exist on both sides.

    Spark broadcasts dimensions within its size threshold. For the others, fact rows with hot keys
    (including null) are salted by the `spread_by` columns, which should distinguish fact rows, and only
    the dimension rows for those keys are replicated. Hot keys are detected unless `hot` is provided.
    """
    if hot is None:
        hot = find_hot_keys_by_column(
            facts,
            (
                column
                for column, dimension in dimensions.items()
                if not fits_broadcast(dimension)
            ),
        )
    for column, dimension in dimensions.items():
        if hot.get(column):
            facts = _salted_join(facts, dimension, column, hot[column], spread_by, how)
        else:
            facts = facts.join(dimension, column, how)
    return facts


def join_sparse(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], spread_by: Sequence[str]
) -> DataFrame:
    """Left join dimensions on nullable foreign keys. Rows where all of these keys are null skip the shuffle."""
    if not dimensions:
        return facts
    has_foreign_key = reduce(or_, (col(column).isNotNull() for column in dimensions))
    joined = join_dimensions(facts.filter(has_foreign_key), dimensions, spread_by)
    return joined.unionByName(facts.filter(~has_foreign_key), allowMissingColumns=True)


def join_roles(
    facts: DataFrame,
    roles: Mapping[str, str],
    lookup: DataFrame,
    key_cols: Sequence[str],
    hot: Mapping[str, HotKeys],
) -> DataFrame:
    """Replace foreign keys to a role-playing (key, value) dimension with its values, named according to `roles`.

    A lookup too large to broadcast is joined once to the unpivoted non-null foreign keys. The values are then
    joined back on `key_cols`, which must be unique. This shuffles the facts once instead of once per role.
    """
    if fits_broadcast(lookup):
        dimensions = {
            column: lookup.toDF(column, name) for column, name in roles.items()
        }
        return join_dimensions(facts, dimensions, key_cols, hot={}).drop(*roles)
    foreign_keys = facts.select(
        *key_cols, posexplode(array(*roles)).alias("_role", "_reference")
    ).dropna()
    hot = {
        "_reference": HotKeys.together(hot[column] for column in roles if column in hot)
    }
    matched = join_dimensions(
        foreign_keys,
        {"_reference": lookup.toDF("_reference", "_value")},
        key_cols,
        "inner",
        hot,
    )
    role, value = col("_role"), col("_value")
    pivot_exprs = (
        F.max(when(role == index, value)).alias(name)
        for index, name in enumerate(roles.values())
    )
    return facts.drop(*roles).join(
        matched.groupBy(*key_cols).agg(*pivot_exprs), list(key_cols), "left"
    )


def find_hot_keys_by_column(
    facts: DataFrame, columns: Iterable[str], row_count: int | None = None
) -> dict[str, HotKeys]:
    """Find the hot keys of each column in one pass. Skip detection if the facts are small enough to broadcast."""
    key_cols = [] if fits_broadcast(facts) else list(columns)
    return (
        dict(
            zip(
                key_cols,
                find_hot_keys(facts, [[column] for column in key_cols], row_count),
            )
        )
        if key_cols
        else {}
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for the DataFrame is within the session's broadcast threshold.

    PySpark has no public accessor for the estimate, so this is the only place that queries the JVM planner.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    return (
        threshold >= 0
        and int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def filter_by_keys(
    df: DataFrame, column: str, keys_df: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Return the rows whose `column` value appears in the single-column `keys_df`.

    In the common case of a few values, such as the id for a slug, an IN filter avoids a shuffle.
    """
    values = [value for (value,) in keys_df.take(MAX_LITERAL_VALUES + 1)]
    if len(values) <= MAX_LITERAL_VALUES:
        return df.filter(col(column).isin(values))
    return join_dimensions(df, {column: keys_df.toDF(column)}, spread_by, "left_semi")


def null_safe_join(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or semi join on a grouping key using null-safe equality."""
    right_aliases = {name: f"_right_{name}" for name in key_cols}
    condition = reduce(
        and_,
        (col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    hot: HotKeys,
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    salted = facts.withColumn(
        "_salt", pmod(xxhash64(*spread_by), hot.piece_count(join_key)).cast("int")
    )
    # Hashes depend on the data type, so cast the dimension key to the fact key's type before the lookup.
    num_buckets = hot.piece_count(col(join_key).try_cast(dict(facts.dtypes)[join_key]))
    replicated = dimension.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [join_key, "_salt"], how).drop("_salt")
