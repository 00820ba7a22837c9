import re

from pyspark.sql.functions import col, spark_partition_id

from saleroom.llm.rows import document_key, join_documents, with_random_row_number
from tests.llm.made_up import make_documents, collect_sorted_tuples
from tests.support.plans import get_formatted_plan
from tests.support.settings import settings


def test_join_shuffles_texts_once_and_deduplicates_deterministically(
    spark, scratch, no_broadcasts
):
    rows = [(1, "text", "aa", source) for source in "abcdef"]
    keys_df = scratch.keep(
        make_documents(spark, rows).select(document_key()).distinct()
    )
    results = [
        join_documents(scratch.keep(make_documents(spark, input_rows)), keys_df)
        for input_rows in (rows, rows[::-1])
    ]
    assert (
        len(results[0].collect()) == 1 and results[0].collect() == results[1].collect()
    )
    assert (
        len(
            re.findall(
                r"Exchange\nInput .*document",
                get_formatted_plan(
                    join_documents(make_documents(spark, rows), keys_df)
                ),
            )
        )
        == 1
    )


def test_skewed_group_gets_contiguous_row_numbers_and_balanced_partitions(
    spark, no_broadcasts
):
    skewed_df = spark.range(3000).withColumn("group", (col("id") < 100).cast("int"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = with_random_row_number(skewed_df, "group", "id")
        partition_sizes = [
            size
            for _, size in result_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert collect_sorted_tuples(result_df, "group", "number") == [
        *((0, i) for i in range(2900)),
        *((1, i) for i in range(100)),
    ]
    assert max(partition_sizes) < 3000 / 3
