"""Helpers for building document keys and joining corpus-wide results back to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    spark_partition_id,
    xxhash64,
)

from assaylake.operators.joins import skew_aware_join

DOCUMENT_KEY = ("_document", "_text_hash")

# Word separators, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

_NULL_ID_SENTINEL = 2**63 - 1


def key_columns() -> list[Column]:
    """Return the non-null `DOCUMENT_KEY` columns, which sort by id (nulls last) and then by text hash.

    Rows with the same id and text share a key and are treated as duplicates of one document.
    """
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL))
    return [doc_id.alias(DOCUMENT_KEY[0]), xxhash64("text").alias(DOCUMENT_KEY[1])]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a stored table across all cores if it has so few row groups that at least 75% of cores would idle.

    Processing full texts costs far more than this shuffle. The check does not read any columns.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        4 * len(df.inputFiles()) > num_cores
        or 4 * df.select(spark_partition_id()).distinct().count() > num_cores
    ):
        return df
    return df.repartition(num_cores)


def join_results(
    docs_df: DataFrame, results_df: DataFrame, output_col: str, how: str = "left"
) -> DataFrame:
    """Join results (one row per `DOCUMENT_KEY`) to the documents, adding the `result` column as `output_col`.

    A shuffle hash join avoids sorting the texts. Each partition's results are far smaller than its texts.
    """
    keyed_df = docs_df.select(F.struct("*").alias("row"), *key_columns())
    joined_df = skew_aware_join(
        keyed_df,
        results_df.select(*DOCUMENT_KEY, "result").hint("shuffle_hash"),
        DOCUMENT_KEY,
        how,
    )
    return joined_df.select("row.*", col("result").alias(output_col))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it once per row.

    Catalyst inlines projected expressions into every filter that uses them, but does not inline generators.
    """
    temp_col = unique_column_name(df, "_fields")
    exploded_df = df.select("*", explode(array(struct)).alias(temp_col))
    fields = exploded_df.schema[temp_col].dataType.names
    return exploded_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)
