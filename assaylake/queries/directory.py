"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from assaylake.queries import (
    gold,
    ingestion,
    predictions,
    quality,
    sales,
    silver,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name and in pipeline order."""
    return {
        name: member
        for module in (ingestion, silver, gold, quality, sales, predictions, streams)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
