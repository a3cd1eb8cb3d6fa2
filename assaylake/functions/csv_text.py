"""Parse CSV lines into arrays of cells.

Spark's CSV reader and `from_csv` bind columns by position, so they cannot read files with different
column orders or counts in one pass. An array of cells can be matched to each file's own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    lit,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from assaylake.functions.text import is_full_match

# Matches a comma and the cell after it. In a quoted cell, commas before the closing quote are not delimiters.
_CELL_PATTERN = r',((?:"(?:[^"]++|"")*+"?)?[^,]*+)'
_NUMBER_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?",
}


def split_cells(line: Column) -> Column:
    """Split a CSV line into cells, removing enclosing quotes and unescaping doubled quotes."""
    quoted_cells = regexp_extract_all(concat(lit(","), line), lit(_CELL_PATTERN))
    return when(line.contains('"'), transform(quoted_cells, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    unquoted = regexp_replace(cell, r'\A"((?:[^"]++|"")*+)"?', "$1")
    return when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        cell
    )


def cells_to_map(header: Column, cells: Column) -> Column:
    """Map column names to cells as variants. Empty cells become null; duplicate names keep the first occurrence."""

    def build_entry(name: Column, index: Column) -> Column:
        return struct(
            name.alias("name"), cast_cell(get(cells, index), "string").alias("cell")
        )

    def should_keep_entry(entry: Column, index: Column) -> Column:
        return (index < size(cells)) & (
            array_position(header, entry["name"]) == index + 1
        )

    return map_from_entries(
        F.filter(transform(header, build_entry), should_keep_entry)
    ).cast("map<string,variant>")


def cast_cell(cell: Column, data_type: str) -> Column:
    """Cast a cell to `string`, `bigint` or `double`. Return null if it is empty or invalid for that type."""
    if data_type == "string":
        return when(cell != "", cell)
    return when(
        is_full_match(cell, _NUMBER_PATTERNS[data_type]), cell.try_cast(data_type)
    )


def infer_cell_type(cell: Column) -> Column:
    """Infer a cell's type as `integer`, `number`, `boolean` or `text`. Return null for an empty or missing cell."""
    return (
        when(is_full_match(cell, r"-?\d+"), "integer")
        .when(is_full_match(cell, r"-?\d+\.\d+"), "number")
        .when(is_full_match(cell, "(?i)true|false"), "boolean")
        .when(cell != "", "text")
    )
