"""Parse the text of raw JSON and CSV files into records.

Files are first split into *pieces*, the smallest independently parsable units: a line or a whole
JSON document. A DataFrame of pieces has the columns `layout`, `header` (CSV column names) and
`piece`, plus any file metadata columns. All layouts are handled in a single query plan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    map_filter,
    nullif,
    pmod,
    posexplode,
    replace,
    sequence,
    size,
    split,
    to_json,
    transform,
    when,
)

from assaylake.functions.csv_text import cells_to_map, split_cells, cast_cell
from assaylake.functions.json_text import (
    object_schema,
    is_document_start,
    parse_value,
    cast_variant,
)
from assaylake.functions.text import has_content
from assaylake.schemas import Schema

IGNORED = "IGNORED"
EMPTY = "EMPTY"
CSV = "CSV"
JSON_DOCUMENT = "JSON_DOCUMENT"
JSON_LINES = "JSON_LINES"

_PIECE_COLUMNS = ("layout", "header", "piece")
_PIECES_PER_CHUNK = 2_000
_LANES = 8


def _detect_layout(text: Column, is_continuation: Column) -> Column:
    """Detect a file's layout from its `file_type` and text. Continuation blocks are always line-delimited."""
    file_type = col("file_type")
    return (
        when(file_type.isNull(), IGNORED)
        .when(~has_content(text), EMPTY)
        .when(file_type == "csv", CSV)
        .when(is_document_start(text) & ~is_continuation, JSON_DOCUMENT)
        .otherwise(JSON_LINES)
    )


def split_into_chunks(files: DataFrame, gather_by: str = "object_key") -> DataFrame:
    """Replace each file's `content` with `layout`, `header` and `pieces`, in one or more rows of bounded length.

    Parsing costs far more than shuffling text, so chunks are rebalanced first and large files are
    parsed in parallel. Small files with the same `gather_by` value are co-located in a few partitions,
    so a partitioned write can reuse this shuffle.
    """
    layout = col("layout")
    content = col("content")
    lines = col("_lines")
    non_blank_lines = F.filter(
        split(replace(content, lit("\r\n"), lit("\n")), "\n"), has_content
    )
    pieces = (
        when(layout.isin(CSV, JSON_LINES), non_blank_lines)
        .when(layout == JSON_DOCUMENT, array(content))
        .otherwise(array())
    )
    is_continuation = col("continues") if "continues" in files.columns else lit(False)
    first_piece_index = when(layout == CSV, 2).otherwise(1)
    chunk_starts = sequence(
        first_piece_index,
        greatest(first_piece_index, size(lines)),
        lit(_PIECES_PER_CHUNK),
    )
    chunks = transform(
        chunk_starts, lambda start: F.slice(lines, start, _PIECES_PER_CHUNK)
    )
    return (
        files.withColumn("layout", _detect_layout(content, is_continuation))
        .withColumn("_lines", pieces)
        .withColumn("header", when(layout == CSV, split_cells(get(lines, 0))))
        .select("*", posexplode(chunks).alias("_chunk", "pieces"))
        .withColumn("_lane", pmod(F.hash("object_key"), lit(_LANES)) + col("_chunk"))
        .drop("content", "_lines", "_chunk")
        .hint("rebalance", gather_by, "_lane")
        .drop("_lane")
    )


def split_files_into_pieces(
    files: DataFrame, gather_by: str = "object_key"
) -> DataFrame:
    """Return one row per piece, from whole files or file blocks with `object_key`, `file_type` and `content`."""
    return (
        split_into_chunks(files, gather_by)
        .withColumn("piece", explode("pieces"))
        .drop("pieces")
    )


def parse_json_objects(layout: Column, piece: Column, data_type: str) -> Column:
    """Parse the objects in a JSON piece into an array of `data_type`, or null if the piece is malformed."""
    is_array = (layout == JSON_DOCUMENT) & piece.rlike(r"^\s*+\[")
    json_array = when(is_array, piece).otherwise(concat(lit("["), piece, lit("]")))

    def is_well_formed(objects: Column) -> Column:
        return forall(objects, isnotnull) & ((size(objects) == 1) | is_array)

    return get(
        F.filter(array(parse_value(json_array, f"array<{data_type}>")), is_well_formed),
        0,
    )


def parse_records(
    pieces: DataFrame, schema: Schema, keep_extra_fields: bool = False
) -> DataFrame:
    """Parse pieces into one row per record, matching fields by exact name and preserving file metadata.

    No record is dropped: a value of the wrong type becomes null without affecting other fields, and a
    malformed JSON piece becomes one all-null record, which validation will quarantine. With
    `keep_extra_fields`, a second parse stores undeclared fields in `extra_fields` as a JSON object.
    """
    metadata_cols = [name for name in pieces.columns if name not in _PIECE_COLUMNS]
    layout, piece = col("layout"), col("piece")
    is_csv = layout == CSV

    def parse_objects(data_type: str) -> Column:
        return coalesce(
            when(~is_csv, parse_json_objects(layout, piece, data_type)),
            array(lit(None).cast(data_type)),
        )

    def extract_field(name: str, data_type: str) -> Column:
        cell = get("_cells", (array_position("header", name) - 1).cast("int"))
        value = col("_object")[name]
        return when(is_csv, cast_cell(cell, data_type)).otherwise(
            value if data_type == "string" else cast_variant(value, data_type)
        )

    # Read numbers as variants so their format can be validated without failing the whole record.
    typed_objects = parse_objects(
        object_schema(
            {
                name: data_type if data_type == "string" else "variant"
                for name, data_type in schema.items()
            }
        )
    )
    columns = [
        *(
            extract_field(name, data_type).alias(name)
            for name, data_type in schema.items()
        ),
        *metadata_cols,
    ]
    tokenized = pieces.withColumn("_cells", when(is_csv, split_cells(piece)))
    if not keep_extra_fields:
        return tokenized.withColumn("_object", explode(typed_objects)).select(*columns)

    struct_and_map = inline(
        arrays_zip(typed_objects, parse_objects("map<string,variant>"))
    ).alias("_object", "_members")
    field_map = when(is_csv, cells_to_map(col("header"), col("_cells"))).otherwise(
        col("_members")
    )
    extra_json = to_json(map_filter(field_map, lambda name, _: ~name.isin(*schema)))
    return tokenized.select("*", struct_and_map).select(
        *columns, nullif(extra_json, lit("{}")).alias("extra_fields")
    )
