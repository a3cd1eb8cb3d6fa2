"""Building blocks for Spark SQL expressions over arrays."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and apply `body` to the result.

    Spark re-evaluates an expression at every reference inside a lambda, so indexing a computed array
    per element takes quadratic time. Binding it to a lambda variable makes each reference a lookup.
    """
    return transform(array(value), lambda x: body(x))[0]


def typed_literal(value: list, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal of the given Spark SQL type."""
    return from_json(lit(json.dumps(value)), data_type)
