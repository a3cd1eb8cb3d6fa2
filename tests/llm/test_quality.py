"""Test quality metrics and distances against plain Python, and filtering against deliberately corrupted text."""

import math
import re
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import lit

from assaylake.llm import quality, queries
from tests.comparison import assert_same_rows, collect_rows, collect_sorted_values
from tests.frames import stored_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    corpus,
    document,
    documents_from_texts,
    prose,
    with_clashing_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def references(spark):
    trusted_docs = [
        document(seed, prose(seed, 400, lang), lang)
        for seed in range(10)
        for lang in ("aa", "bb")
    ]
    return quality.fit_language_profiles(
        corpus(spark, [*trusted_docs, document(0, "too little", "cc")]), common_words=4
    )


def compute_base_metrics(text: str) -> dict:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    }


def distance(counts: list[int], reference: list[float]) -> float:
    def entropy(probabilities: list[float]) -> float:
        return -sum(p * math.log2(p) for p in probabilities if p)

    observed = [count / sum(counts) for count in counts]
    mixture = [(p + q) / 2 for p, q in zip(observed, reference)]
    return math.sqrt(entropy(mixture) - (entropy(observed) + entropy(reference)) / 2)


def test_base_metrics_match_python_reference(spark, corpus_dir):
    docs = stored_rows(corpus_dir, "documents")
    expected = [
        {"doc_id": row["doc_id"]} | compute_base_metrics(row["text"] or "")
        for row in docs
    ]
    rows = collect_rows(queries.document_quality(spark, corpus_dir))
    assert not any(row["base_failed"] and row["kept"] for row in rows)
    assert_same_rows(
        [
            {name: row[name] for name in ("doc_id", *compute_base_metrics(""))}
            for row in rows
        ],
        expected,
    )


def test_distances_use_nearest_language_profile(spark, references):
    def find_nearest_profile(text: str) -> tuple:
        class_pattern = regex.compile(
            "|".join(
                f"([{char_class}])" for char_class in quality.CHARACTER_CLASSES.values()
            )
            + "|(.)",
            regex.S,
        )
        class_counts = Counter(
            match.lastindex for match in class_pattern.finditer(text)
        )
        word_counts = Counter(WORD_PATTERN.findall(text))

        def compute_distances(profile: quality.LanguageProfile) -> tuple:
            common_counts = [word_counts[word] for word in profile.words]
            return (
                profile.lang,
                distance(
                    [class_counts[group + 1] for group in range(class_pattern.groups)],
                    profile.classes,
                ),
                distance(
                    [*common_counts, word_counts.total() - sum(common_counts)],
                    profile.word_shares,
                ),
            )

        return (
            min(
                map(compute_distances, references),
                key=lambda candidate: candidate[1] + candidate[2],
            )
            if word_counts
            else (None, None, None)
        )

    texts = [*EDGE_CASE_TEXTS, prose(77), prose(78, lang="bb")]
    quality_df = quality.evaluate_quality(
        corpus(spark, documents_from_texts(texts)), references
    )
    for doc_id, *actual in collect_sorted_values(
        quality_df, "doc_id", "nearest_lang", "class_distance", "word_distance"
    ):
        assert tuple(actual) == pytest.approx(find_nearest_profile(texts[doc_id] or ""))


def test_rejects_low_quality_text_and_keeps_prose_regardless_of_language_label(
    spark, references
):
    text = prose(99, words=300)
    cyrillic_text = " ".join(
        f"слово{chr(0x430 + i % 32)}{chr(0x430 + i // 32)}" for i in range(300)
    )
    keywords = " ".join(word for word in text.split() if len(word) > 4)
    short_keywords = " ".join(keywords.split()[:50] + ["ka", "lo", "mi"])
    accepted_cases = [
        (text, "aa"),
        (text, "bb"),
        (text, None),
        (cyrillic_text, "cc"),
        (short_keywords, "aa"),
    ]
    table_text = text.replace(" ", " ||| ")
    rejected_cases = [
        (text.upper(), "aa"),
        (table_text, "aa"),
        (keywords, "aa"),
        (cyrillic_text, "aa"),
        (cyrillic_text, None),
    ]
    docs_df = with_clashing_columns(
        corpus(
            spark,
            [
                document(doc_id, *case)
                for doc_id, case in enumerate(accepted_cases + rejected_cases)
            ],
        )
    )
    quality_df = quality.evaluate_quality(
        docs_df.withColumn("kept", lit("replaced")), references
    )
    assert collect_sorted_values(quality_df.filter("kept"), "doc_id", "_fields") == [
        (doc_id, "_fields") for doc_id in range(len(accepted_cases))
    ]
    assert [profile.words for profile in references] == [
        ["ka", "lo", "mi", "ta"],
        ["ach", "ein", "ost", "ür"],
    ]


def test_language_profiles_are_robust_to_large_and_duplicated_spam(spark):
    spam_texts = ["spam " * 200_000, *["BUY!!! NOW!!! " * 60] * 50]
    docs_df = corpus(
        spark,
        documents_from_texts(
            [*(prose(seed, words=300) for seed in range(30)), *spam_texts]
        ),
    )
    quality_df = quality.evaluate_quality(
        docs_df, quality.fit_language_profiles(docs_df)
    )
    assert collect_sorted_values(quality_df.filter("kept"), "doc_id") == list(range(30))


def test_applies_only_base_rules_without_language_profiles(spark):
    quality_df = quality.evaluate_quality(
        corpus(spark, documents_from_texts([prose(1).upper(), "short"])), []
    )
    assert collect_sorted_values(quality_df, "doc_id", "kept", "nearest_lang") == [
        (0, True, None),
        (1, False, None),
    ]


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in stored_rows(sample_dir, "labels")
    }
    quality_df = queries.document_quality(spark, sample_dir)
    predictions = collect_sorted_values(
        quality_df.filter("NOT base_failed"), "doc_id", "kept"
    )
    confusion_matrix = Counter(
        (labels.get(doc_id), is_kept) for doc_id, is_kept in predictions
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    assert not re.search(
        "Python|Arrow|Exchange",
        quality_df._jdf.queryExecution().executedPlan().toString(),
    )
