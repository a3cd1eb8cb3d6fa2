"""String predicates and normalization. In field values, only U+0020 counts as a space, so a tab is not blank."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower, regexp_replace, trim, when


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces. Never returns null."""
    return coalesce(trim(text), lit("")) == ""


def has_content(text: Column) -> Column:
    """Check whether a line or file has a non-whitespace character. Tabs and line breaks count as whitespace."""
    return text.rlike(r"\S")


def null_if_blank(col_name: str) -> Column:
    """Replace blank values with null, leaving other values untrimmed."""
    return when(trim(col_name) != "", col(col_name))


def trim_and_lower(text: Column | str) -> Column:
    """Trim leading and trailing spaces and convert to lowercase."""
    return lower(trim(text))


def normalize_text(text: Column | str) -> Column:
    """Apply `trim_and_lower` and collapse consecutive spaces into one."""
    return regexp_replace(trim_and_lower(text), " {2,}", " ")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern. Unlike `$`, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")
