"""Query lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sensorlake.queries import (
    estimates,
    ingestion,
    live,
    modelling,
    reporting,
    signals,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            upkeep,
            reporting,
            signals,
            modelling,
            estimates,
            live,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
