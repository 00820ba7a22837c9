"""Temporary Spark session config overrides for tests."""

from contextlib import contextmanager


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
