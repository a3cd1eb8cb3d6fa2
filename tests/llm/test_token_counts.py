"""Test that incrementally updated token counts match a full re-encoding of the edited text."""

import random

import numpy as np
from pyspark.sql.functions import col, lit

from assaylake.llm.token_counts import TokenTree, apply_edits, count_tokens
from assaylake.workspace import materialize
from tests.comparison import assert_same_rows, collect_rows, collect_sorted_values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    corpus,
    documents_from_texts,
    make_edge_case_documents,
    prose,
    tiktoken_encoding,
    with_clashing_columns,
)

EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"


def reference_token_count(text: str | None) -> int:
    return len(tiktoken_encoding().encode_ordinary(text or ""))


def apply_edits_to_text(
    spark, vocabulary, text: str | None, edits: list | None
) -> dict:
    docs_df = spark.createDataFrame([(text, edits)], f"text string, edits {EDITS_TYPE}")
    return collect_rows(
        apply_edits(count_tokens(docs_df, vocabulary), col("edits"), vocabulary)
    )[0]


def test_counts_tokens_in_edge_case_documents_and_preserves_other_columns(
    spark, vocabulary
):
    docs_df = with_clashing_columns(corpus(spark, make_edge_case_documents()))
    expected = [
        row | {"n_tokens": reference_token_count(row["text"])}
        for row in collect_rows(docs_df)
    ]
    assert_same_rows(count_tokens(docs_df, vocabulary).drop("token_tree"), expected)
    assert apply_edits(
        count_tokens(corpus(spark, []), vocabulary),
        lit(None).cast(EDITS_TYPE),
        vocabulary,
    ).isEmpty()


def test_materialized_token_trees_stay_correct_across_revisions(spark, vocabulary):
    rng = random.Random(0)
    insertions = [
        "",
        " ",
        "\n",
        "'s",
        "x",
        "7",
        " ",
        " é ",
        "  \n",
        "🙂",
        prose(0, words=60),
    ]
    rows, final_texts = [], []
    for doc_id, original in enumerate(
        [*EDGE_CASE_TEXTS[:-1] * 15, *map(prose, range(60))]
    ):
        text, revisions = original or "", []
        for _ in range(3):
            offsets = sorted(
                rng.randint(0, len(text)) for _ in range(2 * rng.randint(0, 5))
            )
            ends = (
                min(end, start + rng.choice([0, 1, 3, 500]))
                for start, end in zip(offsets[::2], offsets[1::2])
            )
            revisions.append(
                [
                    (start, end, rng.choice(insertions))
                    for start, end in zip(offsets[::2], ends)
                ]
            )
            for start, end, replacement in reversed(revisions[-1]):
                text = text[:start] + replacement + text[end:]
        rows.append((doc_id, original, revisions))
        final_texts.append(text)

    docs_df = count_tokens(
        spark.createDataFrame(
            rows, f"doc_id int, text string, revisions array<{EDITS_TYPE}>"
        ),
        vocabulary,
    )
    for revision in range(3):
        docs_df = apply_edits(
            materialize(docs_df), col("revisions")[revision], vocabulary
        )
    expected = [
        (doc_id, text, reference_token_count(text))
        for doc_id, text in enumerate(final_texts)
    ]
    assert collect_sorted_values(docs_df, "doc_id", "text", "n_tokens") == expected


def test_editing_long_text_reencodes_only_nearby_characters(spark, vocabulary):
    text = prose(1, words=50_000)
    row = apply_edits_to_text(
        spark,
        vocabulary,
        text,
        [(100_000, 100_003, "changed"), (200_000, 200_000, " ")],
    )
    assert row["n_tokens"] == reference_token_count(row["text"])
    assert 0 < row["reencoded_chars"] < 400
    tree = TokenTree.from_bytes(row["token_tree"])
    assert np.array_equal(
        tree.nodes[1:], TokenTree.over(tree.nodes[tree.width :]).nodes[1:]
    )


def test_handles_null_overlapping_and_out_of_range_edits(spark, vocabulary):
    edits = [
        (99, 120, "!"),
        None,
        (None, 3, "ignored"),
        (-5, 2, None),
        (4, 8, "X"),
        (6, 9, "Y"),
        (2, None, "+"),
    ]
    row = apply_edits_to_text(spark, vocabulary, "0123456789", edits)
    assert (row["text"], row["n_tokens"]) == (
        "+23XY9!",
        reference_token_count("+23XY9!"),
    )
    assert apply_edits_to_text(spark, vocabulary, "same", None)["reencoded_chars"] == 0


def test_stale_token_tree_triggers_full_recount(spark, vocabulary):
    stale_df = count_tokens(
        corpus(spark, documents_from_texts(["short"])), vocabulary
    ).withColumn("text", lit("a longer text"))
    recounted_df = apply_edits(stale_df, lit(None).cast(EDITS_TYPE), vocabulary)
    assert collect_sorted_values(recounted_df, "n_tokens", "reencoded_chars") == [
        (3, 13)
    ]
