"""Extract file metadata from object keys and paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    url_decode,
    when,
)

from assaylake.functions.times import parse_date
from assaylake.schemas import ENTITY_FIELDS

FILE_TYPES = ("json", "csv")


def decode_key(encoded_key: Column) -> Column:
    """URL-decode a notification's object key. `+` becomes a space, and a `%` outside a valid escape is preserved."""
    return url_decode(regexp_replace(encoded_key, r"%(?![0-9A-Fa-f]{2})", "%25"))


def object_path(bucket: Column, key: Column) -> Column:
    """Build the `s3://` URI of an object."""
    return concat(lit("s3://"), bucket, lit("/"), key)


def extract_key(path: Column) -> Column:
    """Extract the object key from a URI by removing the scheme and bucket."""
    return regexp_replace(path, r"\A\w+://[^/]*/", "")


def extract_file_name(key: Column) -> Column:
    """Return the last path segment of the key."""
    return substring_index(key, "/", -1)


def extract_file_type(key: Column) -> Column:
    """Return `json` or `csv` based on the file extension (case-insensitive), or null if it is unsupported."""
    return coalesce(
        *(
            when(key.rlike(rf"(?i)\.{extension}\z"), extension)
            for extension in FILE_TYPES
        )
    )


def extract_entity(key: Column) -> Column:
    """Return the entity whose directory appears in the key, or null. Orders take precedence over products."""
    return coalesce(
        *(when(key.contains(f"/{entity}/"), entity) for entity in ENTITY_FIELDS)
    )


def extract_load_date(key: Column) -> Column:
    """Parse the first `load_date=YYYY-MM-DD` in the key. Return null if it is missing or invalid."""
    return parse_date(regexp_extract(key, r"load_date=(\d{4}-\d\d-\d\d)", 1))
