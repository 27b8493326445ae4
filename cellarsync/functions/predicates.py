"""Predicates that Spark can push down to a scan."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import expr


def is_in(column: str, values: Collection[int] | Collection[str]) -> Column:
    """Build an IN predicate as one SQL expression, avoiding `isin`'s JVM call per value."""
    literals = ", ".join(map(_to_sql_literal, sorted(values)))
    return expr(f"{column} IN ({literals})" if values else "false")


def _to_sql_literal(value: int | str) -> str:
    if not isinstance(value, str):
        return str(value)
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
