"""Read a data directory without Spark, using DuckDB queries or lists of rows."""

from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa

from saleroom.schemas import CSV_RECORDS, EVENT_PAGES, SALE_FEED, STORED_TABLES
from tests.support import one_by_one


class Dataset:
    def __init__(self, path):
        self.path = str(path)
        self._database = duckdb.connect()
        self._database.execute("SET TimeZone = 'UTC'")
        for table in (*STORED_TABLES, SALE_FEED, EVENT_PAGES, CSV_RECORDS):
            source = Path(path) / f"{table.name}.parquet"
            files = source / "*.parquet" if source.is_dir() else source
            self.view(table.name, f"SELECT * FROM read_parquet('{files}')")

    def view(self, name, sql):
        self._database.execute(f"CREATE OR REPLACE VIEW {name} AS {sql}")

    def sql(self, sql, **parameters):
        """Run a query and return an Arrow table, treating naive timestamps as UTC."""
        result = self._database.sql(sql, params=parameters or None).to_arrow_table()
        dtypes = (
            pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype
            for dtype in result.schema.types
        )
        return result.cast(pa.schema(zip(result.column_names, dtypes)))

    def rows(self, table):
        return self.sql(f"SELECT * FROM {table}").to_pylist()

    @cached_property
    def pages(self):
        return one_by_one.read_pages(self.rows("event_pages"))

    @cached_property
    def sample(self):
        return one_by_one.import_records(self.rows("csv_records"))

    def loaded(self, first=None, last=None):
        """Return the stored tables after loading the event pages sequentially with the reference loader."""
        loader = one_by_one.ReferenceLoader(
            *(self.rows(table.name) for table in STORED_TABLES)
        )
        return loader.load(self.pages, first, last)
