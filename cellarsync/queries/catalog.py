"""Registry of built-in queries, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cellarsync.queries import (
    approximate,
    embedding,
    index,
    ingest,
    search,
    streams,
    sync,
    table,
    timeline,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingest,
        table,
        timeline,
        embedding,
        index,
        search,
        approximate,
        sync,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
