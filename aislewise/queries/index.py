"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aislewise.queries import (
    analytics,
    current,
    history,
    listings,
    loading,
    models,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        listings,
        loading,
        quality,
        analytics,
        current,
        history,
        streams,
        models,
    )
    for name, member in vars(module).items()
    if inspect.getmodule(member) is module and not name.startswith("_")
}
