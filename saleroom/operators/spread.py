"""Increase parallelism for small inputs that are expensive to parse."""

from pyspark.sql import DataFrame


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition evenly if there are fewer partitions than cores. Larger inputs are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
