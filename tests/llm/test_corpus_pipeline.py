"""Test that each stage takes effect and feeds the next. The credential and low-quality text are synthetic."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from assaylake.llm import bpe
from assaylake.workspace import materialize
from tests.comparison import collect_sorted_values
from tests.llm.corpus import corpus, document, prose, with_clashing_columns


def test_each_stage_applies_expected_changes(spark, vocabulary):
    footer = "\nAll rights are kept by the owner"
    original = prose(50, words=3000)
    texts = {seed: prose(seed, words=300) for seed in range(10)} | {
        10: prose(10, 300).upper(),
        11: prose(11, 300) + footer,
        12: prose(12, 300) + footer.replace("owner", "author"),
        13: original,
        14: prose(50, words=3000).replace("\n", " "),
        15: prose(15, 300) + " password=madeUp7Qx92LmZ",
    }
    docs = with_clashing_columns(
        corpus(spark, [document(*item) for item in texts.items()])
    )
    expected_changes = {
        "quality_rules": {10: None},
        "line_dedup": {12: prose(12, 300)},
        "simhash_near_dedup": {14: None},
        "secret_scan": {15: prose(15, 300) + " password=<SECRET>"},
    }
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        texts = {
            doc_id: text
            for doc_id, text in (texts | expected_changes[name]).items()
            if text
        }
        assert docs.dtypes == input_dtypes
        assert collect_sorted_values(docs, "doc_id", "text", "n_chars") == [
            (*item, len(item[1])) for item in texts.items()
        ]

    decoded = bpe.decode(col("token_ids"), vocabulary)
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs, "").withColumn(
        "bytes", decoded
    )
    corpus_bytes = b"".join(
        piece
        for *_, piece in collect_sorted_values(pieces_df, "doc_id", "start", "bytes")
    )
    assert corpus_bytes.decode() == "".join(f"{text}!" for text in texts.values())


@pytest.mark.parametrize(
    ("folder", "expected"),
    [("odd_corpus_dir", [None, -7, 14, 100, 101]), ("empty_corpus_dir", [])],
)
def test_pipeline_handles_edge_case_and_empty_corpora(spark, request, folder, expected):
    pieces_df = corpus_pipeline.run(spark, request.getfixturevalue(folder))
    assert (
        collect_sorted_values(pieces_df.select("doc_id").distinct(), "doc_id")
        == expected
    )
