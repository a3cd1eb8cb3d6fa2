"""Credential detection that uses ownership counts to distinguish live secrets from examples.

A key from documentation appears in many repositories across many owners, whereas a leaked key is
confined to its owner. `scan_secrets` hashes every candidate, counts its distinct repositories and
owners across the corpus and assigns a verdict:

    example   widely copied
    weak      not widely copied, but low entropy or an obvious placeholder
    live      high entropy with a single owner
    shared    high entropy with multiple owners, but too few copies to qualify as an example

Base pattern matches are always reported. A generic opaque string is reported only if its ownership
suggests a real credential. Only hashes of the values are shuffled or stored.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from assaylake.llm.batches import map_texts
from assaylake.llm.documents import (
    DOCUMENT_KEY,
    join_results,
    key_columns,
    unique_column_name,
)
from assaylake.operators.joins import skew_aware_join
from assaylake.workspace import materialize


class Detector(NamedTuple):
    """A regex whose last group captures the candidate. Those under `min_length` are dropped but still consume text."""

    kind: str
    pattern: str
    min_length: int = 0


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    Detector("access", r"(AKIA[A-Z0-9]{14,})"),
    Detector("hex", r"([0-9a-f]{16,})"),
)
OPAQUE_DETECTOR = Detector("opaque", r"([A-Za-z0-9+/_-]{24,})")


class Thresholds(NamedTuple):
    """Minimum owner and repository counts for an example, and minimum entropy (bits per character) for a secret."""

    example_owners: int = 3
    example_repositories: int = 5
    entropy: float = 3.0


_ANY_CANDIDATE_PATTERN = "|".join(
    detector.pattern for detector in (*BASE_DETECTORS, OPAQUE_DETECTOR)
)
_PLACEHOLDER_PATTERN = re.compile(
    "example|sample|dummy|change_?me|placeholder|your[_-]|xxxx", re.IGNORECASE
)
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "match_start": pa.int64(),
            "value_hash": pa.binary(),
            "entropy": pa.float64(),
            "is_placeholder": pa.bool_(),
        }
    )
)
_FINDING_FIELDS = (
    "start",
    "end",
    "kind",
    "verdict",
    "repositories",
    "owners",
    "match_start",
)


def _iter_matches(detector: Detector, text: str) -> Iterator[tuple[str, int, int, int]]:
    matches = re.finditer(detector.pattern, text, re.ASCII)
    return (
        (detector.kind, *match.span(1), match.start())
        for match in matches
        if len(match[1]) >= detector.min_length
    )


def _iter_candidates(text: str) -> Iterator[tuple]:
    spans = [
        span for detector in BASE_DETECTORS for span in _iter_matches(detector, text)
    ]
    base_ranges = {(start, end) for _, start, end, _ in spans}
    for kind, start, end, match_start in _iter_matches(OPAQUE_DETECTOR, text):
        if (start, end) not in base_ranges and all(
            re.search(pattern, text[start:end])
            for pattern in ("[0-9]", "[A-Z]", "[a-z]")
        ):
            spans.append((kind, start, end, match_start))
    for kind, start, end, match_start in spans:
        value = text[start:end]
        entropy = sum(
            count * math.log2(len(value) / count) for count in Counter(value).values()
        ) / len(value)
        value_hash = hashlib.sha256(value.encode()).digest()
        yield kind, start, end, match_start, value_hash, entropy, bool(
            _PLACEHOLDER_PATTERN.search(value)
        )


def _may_contain_candidates(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, _ANY_CANDIDATE_PATTERN).fill_null(False)


def _find_candidates(texts: pa.Array) -> pa.Array:
    texts_with_flags = zip(texts, _may_contain_candidates(texts).to_pylist())
    candidates = [
        list(_iter_candidates(text.as_py())) if may_match else []
        for text, may_match in texts_with_flags
    ]
    return pa.array(candidates, _CANDIDATES_TYPE)


def _findings(
    docs: DataFrame, repository: Column, owner: Column, thresholds: Thresholds
) -> DataFrame:
    """Return a sorted `result` array of findings for each document that has any."""
    candidate_array = map_texts(
        _find_candidates, from_arrow_type(_CANDIDATES_TYPE).simpleString(), col("text")
    )
    candidates = materialize(
        docs.select(
            *key_columns(),
            repository.alias("repository"),
            owner.alias("owner"),
            inline(candidate_array),
        )
    )
    # Each step uses map-side partial aggregation, so a very common value does not cause skew.
    ownership = (
        candidates.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
        .groupBy("value_hash")
        .agg(F.sum("count").alias("repositories"), F.count("*").alias("owners"))
    )
    owners = col("owners")
    repositories = col("repositories")
    verdict = (
        when(
            (owners >= thresholds.example_owners)
            & (repositories >= thresholds.example_repositories),
            "example",
        )
        .when(col("is_placeholder") | (col("entropy") < thresholds.entropy), "weak")
        .when(owners == 1, "live")
        .otherwise("shared")
    )
    return (
        skew_aware_join(candidates, ownership, ["value_hash"], "inner")
        .withColumn("verdict", verdict)
        .where(
            (col("kind") != OPAQUE_DETECTOR.kind)
            | col("verdict").isin("live", "shared")
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set(struct(*_FINDING_FIELDS))).alias("result"))
    )


def scan_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Add `secrets`, a sorted array of (`start`, `end`, `kind`, `verdict`, `repositories`, `owners`, `match_start`).

    `start` and `end` delimit the value. The full match begins at `match_start` (the keyword, for an assignment).
    Offsets are in code points, end exclusive. Findings of the same kind are leftmost and non-overlapping;
    different kinds may overlap. Null or empty text has no findings. Repositories are scoped by owner, so
    the same name under two owners counts twice. A null owner or repository counts as one distinct value.
    Duplicate rows get the same findings and do not affect the counts.
    """
    findings_column = unique_column_name(docs, "_findings")
    joined = join_results(
        docs, _findings(docs, repository, owner, thresholds), findings_column
    )
    return joined.withColumn("secrets", coalesce(findings_column, array())).drop(
        findings_column
    )


def redact_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    thresholds: Thresholds = Thresholds(),
    mask: str = "<SECRET>",
    example_mask: str | None = "<EXAMPLE>",
) -> DataFrame:
    """Mask the findings of `scan_secrets` in `text`, merging overlapping findings into a single span.

    Spans containing only examples use `example_mask`, or are left unchanged if it is None. All rows
    are preserved and null text stays null. Documents without a candidate bypass the shuffle.
    """

    def mask_findings(texts: pa.Array, findings: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), findings.to_pylist())
        return pa.array(
            [
                _mask_findings(text, doc_findings or [], mask, example_mask)
                for text, doc_findings in pairs
            ],
            pa.string(),
        )

    findings_column = unique_column_name(docs, "_findings")
    may_match = map_texts(_may_contain_candidates, "boolean", col("text"))
    joined = join_results(
        docs.where(may_match),
        _findings(docs, repository, owner, thresholds),
        findings_column,
    )
    masked = joined.withColumn(
        "text", map_texts(mask_findings, "string", col("text"), col(findings_column))
    ).drop(findings_column)
    return docs.where(~may_match).union(masked)


def _mask_findings(
    text: str, findings: list[dict], mask: str, example_mask: str | None
) -> str:
    merged_spans: list[tuple[int, int, bool]] = []
    for finding in findings:
        start = finding["start"]
        end = finding["end"]
        is_example = finding["verdict"] == "example"
        if merged_spans and start < merged_spans[-1][1]:
            start, prev_end, prev_is_example = merged_spans.pop()
            end = max(end, prev_end)
            is_example = is_example and prev_is_example
        merged_spans.append((start, end, is_example))
    parts, offset = [], 0
    for start, end, is_example in merged_spans:
        if (replacement := example_mask if is_example else mask) is not None:
            parts += [text[offset:start], replacement]
            offset = end
    return "".join([*parts, text[offset:]])
