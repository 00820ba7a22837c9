"""Small synthetic corpora for the tests. Text in each language is generated from random syllables."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

from saleroom.plain_sql import plain_sql

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "aa": "th er in wh ly sh ou ea nd st".split(),
    "bb": "sch ung ei ß ü ver pf tz ge ach".split(),
    "cc": "ко на ли ст во ра ть ще ий ды".split(),
}
# The operators' internal and output column names, used to test for name collisions.
CLASHING_NAMES = """
    key document repeat draw slice rank offset number count node root first copies keeper least component hash slot
    page link lane share turn block blocks release deadline selected Position target_weight kept score
    language lang_pred site host log_odds target features group size tokens rows shard match directory license row
    word words name identity cell cells home space token_ids decoded fingerprint component_id keep_id rule a.b
""".split()


def generate_text(seed, num_words=60, lang="aa"):
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        + "."
    )


LONG_TEXT = generate_text("long", 250_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "12 + 34"),
    (5, LONG_TEXT),
    (6, generate_text(6)),
    (6, generate_text(6)),
    (7, generate_text(6).upper()),
    (8, generate_text(8), None, None),
    (None, generate_text(8)),
    (None, generate_text(9)),
    (None, None, None, None),
]


def make_documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text) tuples, optionally followed by lang and source."""
    records = [
        dict(zip(DOCUMENTS.names, (*row, *("aa", "web")[len(row) - 2 :])))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS))


def with_clashing_columns(df):
    return df.select(
        "*",
        *(
            lit("clash").alias(name)
            for name in CLASHING_NAMES
            if name not in df.columns
        ),
    )


def edge_case_documents(spark):
    return with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))


def collect_sorted_tuples(df, *columns):
    """Collect the given columns as tuples, sorted with nulls first."""
    return sort_nulls_first(map(tuple, df.select(*columns).collect()))


def sort_nulls_first(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def brute_force_components(ids, has_edge):
    """Map each id to the smallest id in its connected component by checking all pairs."""
    components = {node: node for node in ids}
    for left in ids:
        for right in ids:
            if components[left] != components[right] and has_edge(left, right):
                low, high = sorted((components[left], components[right]))
                components = {
                    node: low if component_id == high else component_id
                    for node, component_id in components.items()
                }
    return components


def run_reference_sql(data_dir, table, query_name):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(plain_sql("llm", query_name)).to_arrow_table()
