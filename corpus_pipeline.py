"""Pipeline that turns raw documents into packed training tokens.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but
the last preserve the input schema and keep `n_chars` in sync with the text. See the operator
docstrings for how nulls, ties and duplicate rows are handled; empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from assaylake.llm import line_dedup, quality, queries, secret_scan, simhash
from assaylake.session import build_session
from assaylake.workspace import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or match none of the corpus's language profiles."""
    evaluated_df = quality.evaluate_quality(
        docs.select("text", "lang", struct("*").alias("row")),
        quality.fit_language_profiles(docs),
    )
    return evaluated_df.filter("kept").select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within one word edit of an earlier line. A duplicate document is left with empty text."""
    row_without_text = struct("*").withField("text", lit("")).alias("row")
    deduped_df = line_dedup.dedup_lines(docs.select("doc_id", "text", row_without_text))
    return _recompute_n_chars(
        deduped_df.select(
            col("row").withField("text", col("text")).alias("row")
        ).select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash near-duplicate cluster. Empty documents form a single cluster."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, treating each document as a repository and its source as the owner."""
    return _recompute_n_chars(
        secret_scan.redact_secrets(docs, col("doc_id"), col("source"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its `token_ids` and position in a 1,024-token sequence."""
    return queries.place_document_pieces(queries.document_pieces(docs))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing intermediate results as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline on the master configured by `spark-submit`."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training tokens."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
