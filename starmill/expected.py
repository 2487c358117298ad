"""Reference implementations of the queries, written in DuckDB SQL over the source tables.

Each statement lives in the `expected` directory of its query's package. They are written for clarity,
using global sorts and correlated subqueries. Tests compare the Spark jobs against their results.
"""

from importlib.resources import files


def _text(package: str, name: str) -> str:
    return (files(package) / "expected" / f"{name}.sql").read_text(encoding="utf-8")


def with_warehouse_ctes(statement: str) -> str:
    """Wrap the statement with CTEs that define the tables and slices of a freshly loaded warehouse."""
    return f"{_text('starmill.warehouse', 'star')}SELECT * FROM (\n{statement}\n)"


def load_expected_sql(package: str, name: str) -> str:
    """Load `expected/<name>.sql` from a package and prepend the warehouse CTEs."""
    return with_warehouse_ctes(_text(package, name))
