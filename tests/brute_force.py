"""Reference implementation for validating the Spark jobs: parses raw files one at a time with `json` and `csv`."""

import csv
import json
import re
from collections.abc import Iterable, Mapping
from datetime import date

from assaylake.schemas import ENTITY_FIELDS


def get_file_type(key: str) -> str | None:
    return next(
        (
            extension
            for extension in ("json", "csv")
            if key.lower().endswith(f".{extension}")
        ),
        None,
    )


def get_entity(key: str) -> str | None:
    """Return the file's entity, or None if the file is not loadable."""
    return get_file_type(key) and next(
        (entity for entity in ENTITY_FIELDS if f"/{entity}/" in key), None
    )


def parse_load_date(key: str) -> date | None:
    match = re.search(r"load_date=(\d{4}-\d\d-\d\d)", key)
    try:
        return match and date.fromisoformat(match[1])
    except ValueError:
        return None


def split_nonblank_lines(content: str) -> list[str]:
    return [line for line in re.split(r"\r?\n", content) if line.strip()]


def detect_layout(key: str, content: str) -> str:
    if not get_file_type(key):
        return "IGNORED"
    if not content.strip():
        return "EMPTY"
    if get_file_type(key) == "csv":
        return "CSV"
    first_line = split_nonblank_lines(content)[0].strip()
    return (
        "JSON_DOCUMENT"
        if first_line.startswith("[") or first_line == "{"
        else "JSON_LINES"
    )


def _try_parse_json(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return None


def parse_raw_records(key: str, content: str) -> list[dict | None]:
    """Parse records without casting their values. A malformed line or document yields a None entry."""
    layout = detect_layout(key, content)
    if layout == "CSV":
        header, *rows = (
            next(csv.reader([line])) for line in split_nonblank_lines(content)
        )
        return [{name: cell or None for name, cell in zip(header, row)} for row in rows]
    if layout == "JSON_LINES":
        return [
            value if isinstance(value, dict) else None
            for value in map(_try_parse_json, split_nonblank_lines(content))
        ]
    if layout == "JSON_DOCUMENT":
        document = _try_parse_json(content)
        values = document if isinstance(document, list) else [document]
        return values if all(isinstance(value, dict) for value in values) else [None]
    return []


def infer_type(value: object, file_type: str) -> str:
    if file_type == "json":
        type_names = {
            int: "integer",
            float: "number",
            bool: "boolean",
            dict: "object",
            list: "array",
            str: "text",
        }
        return type_names[type(value)]
    patterns = {
        "integer": r"-?\d+",
        "number": r"-?\d+\.\d+",
        "boolean": "(?i)true|false",
    }
    return next(
        (
            type_name
            for type_name, pattern in patterns.items()
            if re.fullmatch(pattern, value)
        ),
        "text",
    )


def infer_fields(key: str, content: str) -> dict[str, tuple[str, int]]:
    """Return the common type and non-null value count of each field in a file."""
    types_by_field = (
        {name: [] for name in next(csv.reader(split_nonblank_lines(content)))}
        if detect_layout(key, content) == "CSV"
        else {}
    )
    for record in filter(None, parse_raw_records(key, content)):
        for name, value in record.items():
            types_by_field.setdefault(name, []).extend(
                [] if value is None else [infer_type(value, get_file_type(key))]
            )

    def resolve_common_type(types: set[str]) -> str:
        widened_type = "number" if types == {"integer", "number"} else "text"
        return widened_type if len(types) > 1 else next(iter(types), "none")

    return {
        name: (resolve_common_type(set(types)), len(types))
        for name, types in types_by_field.items()
    }


def _cast_value(value: object, target_type: str, file_type: str) -> object:
    if value is None or target_type == "string":
        return value
    inferred_type = infer_type(value, file_type)
    if target_type == "bigint":
        return (
            int(value)
            if inferred_type == "integer" and abs(int(value)) < 2**63
            else None
        )
    return float(value) if inferred_type in ("integer", "number") else None


def parse_typed_records(key: str, content: str) -> list[dict]:
    """Parse a loadable file and cast its records to the entity's schema."""
    fields = ENTITY_FIELDS[get_entity(key)]
    return [
        {
            name: _cast_value((record or {}).get(name), data_type, get_file_type(key))
            for name, data_type in fields.items()
        }
        for record in parse_raw_records(key, content)
    ]


def build_bronze_rows(files: Iterable[Mapping], entity: str, **lineage) -> list[dict]:
    """Build the entity's Bronze rows, adding the source file name, given lineage columns and load date."""
    return [
        record
        | {"source_file_name": file["object_key"].rsplit("/", 1)[-1]}
        | lineage
        | {"load_date": lineage.get("load_date", parse_load_date(file["object_key"]))}
        for file in files
        if get_entity(file["object_key"]) == entity
        for record in parse_typed_records(file["object_key"], file["content"])
    ]
