"""Test that a corpus uses all cores regardless of file layout and is repartitioned only when needed."""

from pyspark.sql.functions import spark_partition_id

from assaylake.llm.documents import repartition_if_needed
from assaylake.workspace import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpus import corpus, make_edge_case_documents


def test_single_row_group_is_repartitioned_across_all_cores(spark, odd_corpus_dir):
    docs = repartition_if_needed(
        spark.read.parquet(f"{odd_corpus_dir}/documents.parquet")
    )
    assert (
        docs.select(spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )
    assert_same_rows(docs, make_edge_case_documents())


def test_multi_file_table_is_not_repartitioned(spark):
    materialized_df = materialize(
        corpus(spark, make_edge_case_documents()).repartition(4)
    )
    assert repartition_if_needed(materialized_df) is materialized_df
