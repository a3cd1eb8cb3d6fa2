"""Test code lengths against a byte-by-byte PPM reference, and language predictions on held-out documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import lit

from assaylake.llm import language_id, queries
from tests.comparison import assert_same_rows, collect_rows, collect_sorted_values
from tests.frames import stored_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    corpus,
    document,
    documents_from_texts,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
)

NGRAM_ORDER = 3
TRAINING_DOCS = [
    document(seed, prose(seed, lang=lang), lang)
    for seed in range(4)
    for lang in ("aa", "bb")
]


@pytest.fixture(scope="module")
def model(spark):
    return language_id.fit(
        corpus(
            spark, [*TRAINING_DOCS, document(9, "unlabelled", None), document(9, None)]
        ),
        NGRAM_ORDER,
    )


def code_length(text: bytes, training_texts: list[bytes]) -> float:
    counts_by_context = defaultdict(Counter)
    for training_text in training_texts:
        for pos, byte in enumerate(training_text):
            for length in range(min(pos, NGRAM_ORDER) + 1):
                counts_by_context[training_text[pos - length : pos]][byte] += 1
    bits = 0.0
    for pos, byte in enumerate(text):
        excluded = set()
        for length in range(min(pos, NGRAM_ORDER), -1, -1):
            candidates = {
                symbol: count
                for symbol, count in counts_by_context[text[pos - length : pos]].items()
                if symbol not in excluded
            }
            if candidates:
                bits -= math.log2(
                    candidates.get(byte, len(candidates))
                    / (sum(candidates.values()) + len(candidates))
                )
            if byte in candidates:
                break
            excluded |= candidates.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference(model):
    texts = [*EDGE_CASE_TEXTS, prose(50), prose(51, lang="bb")]
    training_by_lang = {
        lang: [row["text"].encode() for row in TRAINING_DOCS if row["lang"] == lang]
        for lang in model.trees
    }
    expected = [
        [
            code_length((text or "").encode(), training_texts)
            for training_texts in training_by_lang.values()
        ]
        for text in texts
    ]
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected, rtol=1e-9)


@pytest.mark.parametrize("context", [b"", b"ka", b" lomi", b"\xff\xfe"])
def test_next_byte_probabilities_sum_to_one(model, context):
    lengths = model.code_lengths(
        pa.array([context, *(context + bytes([byte]) for byte in range(256))])
    )
    np.testing.assert_allclose(np.exp2(lengths[0] - lengths[1:]).sum(axis=0), 1)


def test_prediction_uses_full_text_and_preserves_other_columns(spark, model):
    docs = with_clashing_columns(
        corpus(spark, documents_from_texts([prose(7, 3000) + prose(8, 9000, "bb")]))
    )
    predictions_df = language_id.identify_language(
        docs.withColumn("score", lit("replaced")), model
    )
    assert collect_sorted_values(predictions_df, "lang_pred", "score") == [("bb", 1.0)]
    assert_same_rows(predictions_df.drop("lang_pred", "score", "bits_per_byte"), docs)


def test_language_ties_are_broken_alphabetically(spark):
    tied_model = language_id.fit(
        corpus(spark, [document(1, "same", "zz"), document(2, "same", "yy")])
    )
    predictions_df = language_id.identify_language(
        corpus(spark, documents_from_texts(["sum"])), tied_model
    )
    assert collect_sorted_values(predictions_df, "lang_pred", "score") == [("yy", 0.5)]


def test_training_sample_respects_size_limit_and_is_deduplicated(spark):
    rows = [document(seed, prose(seed % 150, 20)) for seed in range(450)] + [
        document(0, prose(0, 20, "bb"), "bb")
    ]
    sample = collect_sorted_values(
        language_id.sample_training_data(corpus(spark, rows), 12_000), "lang", "text"
    )
    assert len(sample) == len(set(sample)) and sample[-1][0] == "bb"
    assert 5000 < sum(len(text) for _, text in sample[:-1]) <= 6000


def test_texts_without_letters_are_undetermined(
    spark, odd_corpus_dir, empty_corpus_dir
):
    rows = collect_rows(queries.document_languages(spark, odd_corpus_dir))
    letterless_doc_ids = [
        row["doc_id"]
        for row in make_edge_case_documents()
        if not regex.search(r"\p{L}", row["text"] or "")
    ]
    assert len(rows) == len(make_edge_case_documents()) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert Counter(
        row["doc_id"] for row in rows if row["lang_pred"] == "und"
    ) == Counter(letterless_doc_ids)
    assert queries.document_languages(spark, empty_corpus_dir).isEmpty()


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in stored_rows(sample_dir, "documents")
    }
    held_out = collect_rows(
        queries.document_languages(spark, sample_dir).filter("held_out")
    )
    assert len(held_out) > 150
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in held_out
    ) >= 0.98 * len(held_out)
