"""Reference implementations of the queries in DuckDB SQL.

Each statement is stored in the `sql` directory of the package that defines its query. The statements document
what the queries return with default parameters and UTC timestamps, and the tests compare both implementations.
"""

from importlib.resources import files


def plain_sql(package: str, name: str) -> str:
    """Read the named SQL statement from the given subpackage."""
    return files(f"saleroom.{package}").joinpath("sql", f"{name}.sql").read_text()
