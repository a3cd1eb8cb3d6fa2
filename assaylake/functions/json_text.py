"""Strict JSON parsing.

By default, `from_json` accepts trailing text and single quotes, returns partial results for truncated
objects and coerces numbers to strings. That is too permissive for validating records and messages,
so these functions require the entire input to parse and return a value only if its JSON type matches.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_keys,
    schema_of_variant,
    size,
    transform,
    try_variant_get,
    when,
)

from assaylake.schemas import Schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Last key of the envelope that wraps the input. It is random so that the input cannot forge the envelope's end.
_SENTINEL = secrets.token_hex(8)


def object_schema(fields: Schema) -> str:
    """Return the Spark struct type string for a JSON object with the given fields."""
    return (
        "struct<"
        + ",".join(f"`{name}`:{data_type}" for name, data_type in fields.items())
        + ">"
    )


def is_document_start(text: Column) -> Column:
    """Detect a JSON document, as opposed to JSON Lines: the first non-blank line opens an array or is only `{`."""
    return text.rlike(r"^\s*+(?:\[|\{[^\S\n]*+(?:\n|\z))")


def parse_value(text: Column, data_type: str) -> Column:
    """Parse the text as `data_type`. Return null unless it is exactly one JSON value of that type."""
    # Wrap the input in an envelope so that trailing content causes a syntax error, a second element or a third key.
    envelope = concat(
        lit('{"members":{"values":['), text, lit(f'],"{_SENTINEL}":[]}}}}')
    )
    parsed = from_json(
        envelope,
        f"members map<string, array<{data_type}>>, fault string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_value(result: Column) -> Column:
        is_valid_envelope = result["fault"].isNull() & (
            map_keys(result["members"]) == lit(["values", _SENTINEL])
        )
        values = result["members"]["values"]
        return when(is_valid_envelope & (size(values) == 1), get(values, 0))

    return get(transform(array(parsed), extract_single_value), 0)


def parse_object(text: Column, *fields: str) -> Column:
    """Parse the given fields of a JSON object into a struct of variants. Return null for any other input.

    The result is a generator that emits exactly one row. Catalyst inlines a regular expression into
    every filter on its fields, which would parse the text once per predicate.
    """
    return explode(
        array(parse_value(text, object_schema(dict.fromkeys(fields, "variant"))))
    )


def get_variant_field(value: Column, path: str) -> Column:
    """Return the variant at a path such as `$.content[0].text`, or null if it is missing."""
    return try_variant_get(value, path, "variant")


def get_array_elements(value: Column) -> Column:
    """Return the elements of a JSON array as variants, or null if the value is not an array."""
    return try_variant_get(value, "$", "array<variant>")


def cast_variant(value: Column, data_type: str) -> Column:
    """Cast a variant to `string`, `bigint` or `double`. Return null if its JSON type does not match."""
    variant_type = schema_of_variant(value)
    type_checks = {
        "string": variant_type == "STRING",
        "bigint": variant_type == "BIGINT",
        "double": ~variant_type.isin("STRING", "BOOLEAN"),
    }
    return when(type_checks[data_type], try_variant_get(value, "$", data_type))


def json_type(value: Column) -> Column:
    """Classify a variant as `integer`, `number`, `boolean`, `object`, `array` or `text`. Return null for JSON null."""
    variant_type = schema_of_variant(value)
    exceeds_int64 = variant_type.rlike(r"^DECIMAL\((19|[23]\d),0\)")
    return (
        when(variant_type == "STRING", "text")
        .when((variant_type == "BIGINT") | exceeds_int64, "integer")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type != "VOID", "number")
    )
