"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledger_audit.queries import (
    audit,
    estimates,
    investigation,
    loading,
    maintenance,
    preparation,
    reconciliation,
    spikes,
    streams,
)

_MODULES = (
    audit,
    reconciliation,
    loading,
    preparation,
    maintenance,
    investigation,
    spikes,
    estimates,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(query_name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it is not defined."""
    return getattr(
        inspect.getmodule(QUERIES[query_name]), f"{query_name.upper()}_SQL", None
    )
