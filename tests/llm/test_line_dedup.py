"""Test join-based line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re
from collections.abc import Sequence

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from assaylake.llm import line_dedup, queries
from assaylake.llm.line_dedup import EditThreshold, dedup_lines
from assaylake.session import clone_session
from tests.comparison import assert_same_rows, collect_rows, collect_sorted_values
from tests.llm.corpus import (
    corpus,
    document,
    documents_from_texts,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
)


def levenshtein(left: Sequence[str], right: Sequence[str]) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_symbol in enumerate(left, 1):
        row = [i]
        for j, right_symbol in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_symbol != right_symbol),
                )
            )
        prev_row = row
    return prev_row[-1]


def reference_line_dedup(texts: list[str], threshold: EditThreshold) -> list[tuple]:
    seen_lines, results = [], []
    for doc_id, text in enumerate(texts):
        retained_lines = []
        n_exact_removed = 0
        n_near_removed = 0
        for line in text.split("\n"):
            words = re.findall(r"[^\x20\x09-\x0D]+", line)
            normalized = words if threshold.unit == "word" else " ".join(words)
            candidates = (
                other
                for other in seen_lines
                if min(len(normalized), len(other)) >= threshold.min_length
            )
            if normalized and normalized in seen_lines:
                n_exact_removed += 1
            elif any(
                levenshtein(normalized, other) <= threshold.max_edits
                for other in candidates
            ):
                n_near_removed += 1
            else:
                retained_lines.append(line)
            seen_lines.append(normalized)
        results.append(
            (doc_id, "\n".join(retained_lines), n_exact_removed, n_near_removed)
        )
    return results


@pytest.mark.parametrize(
    "bound",
    [
        EditThreshold(),
        EditThreshold(2, "word", 3),
        EditThreshold(1, "character"),
        EditThreshold(3, "character", 4),
        EditThreshold(0),
    ],
)
def test_dedup_matches_brute_force_reference(spark, bound):
    rng = random.Random(0)
    separator = " " if bound.unit == "word" else ""
    lines = [rng.choices("abcdeé", k=length) for length in range(19)]
    for _ in range(230):
        line = list(rng.choice(lines))
        for _ in range(rng.randint(0, bound.max_edits + 2)):
            pos = rng.randint(0, len(line))
            line[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abcdeé", k=rng.randint(0, 1)
            )
        lines.append(line)
    line_texts = [
        separator.join(line) + rng.choice(["", "", " ", "\r"])
        for line in rng.sample(lines, len(lines))
    ]
    texts = [
        "\n".join(line_texts[start : start + 6])
        for start in range(0, len(line_texts), 6)
    ]

    no_coalesce_session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    deduped_df = dedup_lines(
        corpus(no_coalesce_session, documents_from_texts(texts)), bound
    )
    assert collect_sorted_values(
        deduped_df, "doc_id", "text", "n_exact_removed", "n_near_removed"
    ) == reference_line_dedup(texts, bound)


def test_removes_only_duplicate_lines_from_edge_case_documents(spark):
    docs = with_clashing_columns(corpus(spark, make_edge_case_documents()))
    expected = collect_rows(docs)
    expected[12]["text"] = "a b c a b c a b c\n#*$%&|<>"
    deduped_df = dedup_lines(docs.withColumn("n_lines", lit("replaced")))
    assert_same_rows(
        deduped_df.drop("n_lines", "n_exact_removed", "n_near_removed"), expected
    )


def test_long_lines_are_compared_in_full_and_null_ids_sort_last(spark):
    words = prose(1, words=40_000).split()
    line, one_edit, two_edits = (
        " ".join(variant) for variant in (words, words[:-1], ["x", *words[1:-1], "y"])
    )
    rows = [
        document(None, line),
        document(1, one_edit + "\n\n" + one_edit.replace(" ", " \t")),
        document(2, two_edits),
    ]
    assert collect_sorted_values(
        dedup_lines(corpus(spark, rows)), "doc_id", "text", "n_lines"
    ) == [
        (None, "", 1),
        (1, one_edit + "\n", 2),
        (2, two_edits, 1),
    ]


def test_templated_lines_do_not_cause_join_key_skew(spark):
    lines = [f"You are visitor number {number} today" for number in range(3000)]
    batch = pa.record_batch({"order": range(3000), "line": lines})
    (variant_batch,) = line_dedup._generate_variant_batches(
        iter([batch]), EditThreshold()
    )
    assert max(variant_batch["key"].value_counts().field("counts").to_pylist()) == 1
    assert (
        collect_sorted_values(
            dedup_lines(corpus(spark, documents_from_texts(lines))).filter(
                "text != ''"
            ),
            "text",
        )
        == lines[:1]
    )


def test_no_duplicate_lines_remain_in_corpus(spark, corpus_dir):
    rows = collect_rows(queries.deduplicated_lines(spark, corpus_dir).distinct())
    lines = [
        tuple(line.split())
        for row in rows
        for line in (row["text"] or "").encode().split(b"\n")
        if line.split()
    ]
    assert len(lines) == len(set(lines))
    assert len(lines) == sum(
        row["n_lines"] - row["n_exact_removed"] - row["n_near_removed"] for row in rows
    )
