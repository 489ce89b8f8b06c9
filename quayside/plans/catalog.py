"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.datasets import queries as datasets
from quayside.plans.documents import queries as documents
from quayside.plans.facts import queries as facts
from quayside.plans.logs import queries as logs
from quayside.plans.messages import queries as messages
from quayside.plans.payments import queries as payments
from quayside.plans.quality import queries as quality
from quayside.plans.sales import queries as sales
from quayside.plans.sensors import queries as sensors

Query = Callable[[SparkSession, str], DataFrame]

QUERY_DOMAINS = (
    facts,
    documents,
    messages,
    quality,
    sales,
    payments,
    sensors,
    logs,
    datasets,
)


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all domains, keyed by name."""
    return {
        name: query
        for domain in QUERY_DOMAINS
        for name, query in get_module_queries(domain).items()
    }


def find_query(name: str) -> Query:
    """Return the query with the given name, or raise ``LookupError`` if there is none."""
    queries = get_all_queries()
    if name not in queries:
        raise LookupError(
            f"No query named {name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    return queries[name]


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, excluding imported ones."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: func
        for name, func in functions
        if func.__module__ == module.__name__ and name[0] != "_"
    }
