"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

Two lines within k edits share a variant, obtained by deleting the edited symbols from each
(Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). Each line emits its variants as
hashed join keys, the edit distance of each match is verified, and only the earliest line is kept.
Three lossless optimizations keep the cost linear:

- Exact duplicates are reduced to their first occurrence up front.
- k edits leave at least one of a line's k + 1 segments intact. A line that shares no such segment
  (anchor) with another line has no near duplicate and emits no variants.
- An edited symbol is either deleted, if the other line lacks it, or replaced with a wildcard, if the
  other line substitutes it. A shared key therefore bounds the edit distance, so each line is paired
  only with its earliest qualifying match rather than with every line that shares the key.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from assaylake.llm.batches import map_texts
from assaylake.llm.documents import (
    WHITESPACE_CHARS,
    DOCUMENT_KEY,
    join_results,
    key_columns,
    unique_column_name,
    expand_struct,
)
from assaylake.llm.expressions import let
from assaylake.operators.joins import skew_aware_join
from assaylake.session import add_package_to_worker_path
from assaylake.workspace import materialize_and_release

_LINE_KEY = (*DOCUMENT_KEY, "line_number")

# A polynomial hash with an odd base modulo 2 ** 64 lets each variant be hashed in constant time.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = np.uint64(pow(_HASH_BASE, -1, 2**64))
_WILDCARD_HASH = np.uint64(xxh3_64_intdigest(b""))
_KEYS_PER_BATCH = 2**18


@dataclass(frozen=True)
class EditThreshold:
    """Near-duplicate threshold: at most `max_edits` word or character insertions, deletions or substitutions.

    Lines with fewer than `min_length` symbols must match exactly. A line of n symbols has about
    (2n) ** max_edits / max_edits! variants, so thresholds above 1 are best suited to short lines.
    """

    max_edits: int = 1
    unit: Literal["word", "character"] = "word"
    min_length: int = 5

    def __post_init__(self) -> None:
        if (
            self.unit not in ("word", "character")
            or not 0 <= self.max_edits < self.min_length
        ):
            raise ValueError(
                f"{self} needs the unit word or character, and 0 <= max_edits < min_length"
            )

    def symbols(self, line: str) -> Sequence[str]:
        return line.split(" ") if self.unit == "word" else line

    def length(self, line: Column) -> Column:
        if self.unit == "word":
            return octet_length(line) - octet_length(replace(line, lit(" "))) + 1
        return F.length(line)

    def edge(self, line: Column, count: Column) -> Column:
        """Return the first `count` symbols of a line, or the last `-count` if `count` is negative."""
        if self.unit == "word":
            return call_function("substring_index", line, lit(" "), count)
        return when(count < 0, F.right(line, -count)).otherwise(F.left(line, count))


def dedup_lines(
    docs_df: DataFrame, threshold: EditThreshold = EditThreshold()
) -> DataFrame:
    """Remove from `text` every exact or near duplicate of an earlier line, even if that line is also removed.

    Lines are split on line feeds and compared with whitespace trimmed and collapsed; retained lines
    are unchanged. Lines are ordered by `doc_id` (nulls last), text hash and line number. Adds
    `n_lines`, `n_exact_removed` and `n_near_removed`, which count only non-blank lines. Blank lines
    and null texts are preserved, and a document whose lines are all removed is kept with an empty
    text. Rows with the same id and text are treated as one document and get the same result.
    """
    unique_lines_df = materialize_and_release(_first_occurrences(docs_df, threshold))
    line_flags_df = unique_lines_df.select(*_LINE_KEY, lit(False).alias("is_near"))
    if threshold.max_edits:
        near_duplicates = _find_near_duplicates(
            _find_candidate_lines(docs_df, unique_lines_df), threshold
        )
        line_flags_df = line_flags_df.union(
            materialize_and_release(near_duplicates).withColumn("is_near", lit(True))
        )
    line_numbers = struct(
        collect_list(when(~col("is_near"), col("line_number"))).alias("first"),
        collect_list(when(col("is_near"), col("line_number"))).alias("near"),
    )
    temp_col = unique_column_name(docs_df, "_lines")
    joined_df = join_results(
        docs_df,
        line_flags_df.groupBy(*DOCUMENT_KEY).agg(line_numbers.alias("result")),
        temp_col,
    )
    first_occurrences, near_duplicates = (
        coalesce(col(temp_col)[field], array()) for field in ("first", "near")
    )
    return expand_struct(
        joined_df,
        let(
            split("text", "\n"),
            lambda lines: _rebuild_text(lines, first_occurrences, near_duplicates),
        ),
    ).drop(temp_col)


def _rebuild_text(
    lines: Column, first_occurrences: Column, near_duplicates: Column
) -> Column:
    def build_result(blank_indices: Column) -> Column:
        retained_indices = sort_array(
            concat(blank_indices, array_except(first_occurrences, near_duplicates))
        )
        num_non_blank = coalesce(
            array_size(lines) - array_size(blank_indices), lit(0)
        ).cast("bigint")
        return struct(
            array_join(transform(retained_indices, lambda i: lines[i]), "\n").alias(
                "text"
            ),
            num_non_blank.alias("n_lines"),
            (num_non_blank - size(first_occurrences)).alias("n_exact_removed"),
            size(near_duplicates).cast("bigint").alias("n_near_removed"),
        )

    return let(
        array_compact(
            transform(
                lines, lambda line, i: when(~line.rlike(f"[^{WHITESPACE_CHARS}]"), i)
            )
        ),
        build_result,
    )


def _normalize_whitespace(line: Column) -> Column:
    needs_normalization = line.contains("  ") | line.rlike(r"[\x09-\x0D]")
    return trim(
        when(
            needs_normalization, regexp_replace(line, f"[{WHITESPACE_CHARS}]+", " ")
        ).otherwise(line)
    )


def _first_occurrences(docs_df: DataFrame, threshold: EditThreshold) -> DataFrame:
    """Deduplicate lines on a combined 96-bit hash and return the line key and `anchors` of each first occurrence."""
    lines_df = docs_df.select(*key_columns(), "text").select(
        *DOCUMENT_KEY,
        posexplode(transform(split("text", "\n"), _normalize_whitespace)).alias(
            "line_number", "line"
        ),
    )
    line = col("line")
    anchors = let(
        threshold.length(line), lambda length: _anchor_hashes(line, length, threshold)
    )
    hashed_df = lines_df.where(line != "").select(
        xxhash64(line).alias("hash"),
        F.hash(line).alias("check"),
        *_LINE_KEY,
        anchors.alias("anchors"),
    )
    first_occurrence = F.min(struct(*_LINE_KEY, "anchors"))
    return (
        hashed_df.groupBy("hash", "check")
        .agg(first_occurrence.alias("first"))
        .select("first.*")
    )


def _anchor_hashes(line: Column, length: Column, threshold: EditThreshold) -> Column:
    """Hash segments of a line into blocking keys, at least one of which is shared with any near duplicate.

    There are k segments at the start of the line and one at the end. After k edits, the first intact
    segment has shifted by at most k positions. The segment width is a power of two derived from the
    length of the shorter line, so most lines need only one width.
    """
    max_edits = threshold.max_edits

    def get_segment_width(shorter_length: Column) -> Column:
        return F.pow(
            2, F.length(F.bin(floor(shorter_length / (max_edits + 1)))) - 1
        ).cast("int")

    def hash_segments(width: Column) -> Column:
        indexed_segments = [
            (0, threshold.edge(line, width)),
            (max_edits, threshold.edge(line, -width)),
        ] + [
            (
                index,
                threshold.edge(
                    threshold.edge(line, greatest(width * (index + 1) + shift, width)),
                    -width,
                ),
            )
            for index in range(1, max_edits)
            for shift in range(-max_edits, max_edits + 1)
        ]
        return array(
            *(xxhash64(lit(index), segment) for index, segment in indexed_segments)
        )

    lengths = sequence(greatest(length - max_edits, lit(threshold.min_length)), length)
    hashes = flatten(
        transform(array_distinct(transform(lengths, get_segment_width)), hash_segments)
    )
    return when(length >= threshold.min_length, array_distinct(hashes))


def _find_candidate_lines(docs_df: DataFrame, unique_lines_df: DataFrame) -> DataFrame:
    """Return each distinct `line` that shares an anchor, with its line key and an `order` id that increases with that key."""
    anchors_df = unique_lines_df.select(*_LINE_KEY, explode("anchors").alias("anchor"))
    shared_anchors_df = (
        anchors_df.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    candidates_df = skew_aware_join(
        anchors_df, shared_anchors_df, ["anchor"], "left_semi"
    )
    candidates_by_doc_df = materialize_and_release(
        candidates_df.groupBy(*DOCUMENT_KEY).agg(
            collect_set("line_number").alias("numbers")
        )
    )

    def extract_candidates(lines: Column) -> Column:
        return transform(
            "numbers",
            lambda i: struct(
                i.alias("line_number"), _normalize_whitespace(lines[i]).alias("line")
            ),
        )

    texts_df = docs_df.select(*key_columns(), "text").join(
        candidates_by_doc_df.hint("shuffle_hash"), list(DOCUMENT_KEY)
    )
    lines_df = materialize_and_release(
        texts_df.select(
            *DOCUMENT_KEY, inline(let(split("text", "\n"), extract_candidates))
        )
    )
    sorted_df = lines_df.distinct().orderBy(*_LINE_KEY)
    return materialize_and_release(
        sorted_df.withColumn("order", monotonically_increasing_id())
    )


def _find_near_duplicates(
    candidates_df: DataFrame, threshold: EditThreshold
) -> DataFrame:
    """Return the line keys of near duplicates of earlier candidates. Hash collisions can cause only false negatives."""

    def emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _generate_variant_batches(batches, threshold)

    def verify_matches(lines: pa.Array, matched_lines: pa.Array) -> pa.Array:
        pairs = zip(
            map(threshold.symbols, lines.to_pylist()),
            map(threshold.symbols, matched_lines.to_pylist()),
        )
        return pa.array(
            [
                is_within_edit_distance(line, other, threshold.max_edits)
                for line, other in pairs
            ],
            pa.bool_(),
        )

    add_package_to_worker_path(candidates_df.sparkSession)
    lines_df = candidates_df.select("order", "line")
    variants_df = lines_df.mapInArrow(
        emit_variants,
        "key bigint, order bigint, closed tinyint, spare tinyint, match bigint",
    )
    # Both lines share the wildcards, so the other line's deletions (`closed`) may use all of this line's remaining edits (`spare`).
    earliest_matches = (
        F.min(when(col("closed") <= remaining_edits, col("order"))).over(
            Window.partitionBy("key")
        )
        for remaining_edits in range(threshold.max_edits + 1)
    )
    matches_df = (
        variants_df.select(
            "order",
            least("match", array(*earliest_matches)[col("spare").cast("int")]).alias(
                "match"
            ),
        )
        .where(col("match") < col("order"))
        .groupBy("order")
        .agg(F.min("match").alias("match"))
    )
    lookup_df = candidates_df.select(
        col("order").alias("match"), col("line").alias("other")
    )
    pairs_df = skew_aware_join(
        candidates_df.join(matches_df, "order"), lookup_df, ["match"], "inner"
    )
    return pairs_df.where(
        map_texts(verify_matches, "boolean", col("line"), col("other"))
    ).select(*_LINE_KEY)


def _generate_variant_batches(
    batches: Iterator[pa.RecordBatch], threshold: EditThreshold
) -> Iterator[pa.RecordBatch]:
    key_arrays, metadata, num_buffered = [], [], 0
    for batch in batches:
        for order, line in zip(batch["order"].to_pylist(), batch["line"].to_pylist()):
            symbol_hashes = np.fromiter(
                map(xxh3_64_intdigest, map(str.encode, threshold.symbols(line))),
                np.uint64,
            )
            for key_array, deletions, remaining_edits in deletion_neighbourhood(
                symbol_hashes, threshold.max_edits
            ):
                key_arrays.append(key_array)
                metadata.append((order, deletions, remaining_edits))
                if (num_buffered := num_buffered + len(key_array)) >= _KEYS_PER_BATCH:
                    yield _match_within_batch(key_arrays, metadata)
                    key_arrays, metadata, num_buffered = [], [], 0
    if num_buffered:
        yield _match_within_batch(key_arrays, metadata)


def _match_within_batch(
    key_arrays: list[np.ndarray], metadata: list[tuple[int, int, int]]
) -> pa.RecordBatch:
    """Self-join a batch's variants before the shuffle, so that each hot key is emitted only a few times.

    A line matched within the batch emits its `match` under a key of its own. It emits only the variants
    for which it is the earliest line, since no other line would select it as a match for the rest.
    """
    keys = np.concatenate(key_arrays).view(np.int64)
    order, deletions, remaining_edits = np.repeat(
        np.array(metadata).T, [len(key_array) for key_array in key_arrays], axis=1
    )
    (key_indices, unique_keys), (line_indices, line_ids) = pd.factorize(
        keys
    ), pd.factorize(order)
    min_order = np.full(
        (max(deletions.max(), remaining_edits.max()) + 1, len(unique_keys)),
        np.iinfo(np.int64).max,
    )
    np.minimum.at(min_order, (deletions, key_indices), order)
    min_order = np.minimum.accumulate(min_order)
    matches = line_ids.copy()
    np.minimum.at(matches, line_indices, min_order[remaining_edits, key_indices])

    is_matched = matches < line_ids
    should_emit = ~is_matched[line_indices] | (
        order == min_order[deletions, key_indices]
    )
    pad_width = (0, is_matched.sum())
    columns = {
        "key": np.concatenate([keys[should_emit], line_ids[is_matched]]),
        "order": np.concatenate([order[should_emit], line_ids[is_matched]]),
        "closed": np.pad(deletions[should_emit], pad_width).astype(np.int8),
        "spare": np.pad(remaining_edits[should_emit], pad_width).astype(np.int8),
        "match": pa.concat_arrays(
            [pa.nulls(should_emit.sum(), pa.int64()), pa.array(matches[is_matched])]
        ),
    }
    return pa.record_batch(columns)


def deletion_neighbourhood(
    symbol_hashes: np.ndarray, max_edits: int
) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield (variant keys, deletion count, remaining edits) for all variants of a line's hashed symbols."""
    powers = np.full(len(symbol_hashes), _HASH_BASE, np.uint64).cumprod()

    def expand_variants(
        line: np.ndarray, start: int, deletions: int, remaining_edits: int
    ) -> Iterator[tuple[np.ndarray, int, int]]:
        terms = line * powers[: len(line)]
        prefix_sums = terms.cumsum()
        prefix_hashes = (prefix_sums - terms)[start:]
        suffix_hashes = (prefix_sums[-1:] - prefix_sums)[start:]
        yield prefix_hashes + suffix_hashes * _HASH_BASE_INVERSE, deletions + 1, remaining_edits
        yield prefix_hashes + _WILDCARD_HASH * powers[
            start : len(line)
        ] + suffix_hashes, deletions, remaining_edits
        for position in range(start, len(line)) if remaining_edits else ():
            with_wildcard = line.copy()
            with_wildcard[position] = _WILDCARD_HASH
            yield from expand_variants(
                np.delete(line, position), position, deletions + 1, remaining_edits - 1
            )
            yield from expand_variants(
                with_wildcard, position + 1, deletions, remaining_edits - 1
            )

    yield (symbol_hashes * powers).sum(keepdims=True), 0, max_edits
    yield from expand_variants(symbol_hashes, 0, 0, max_edits - 1)


def is_within_edit_distance(
    source: Sequence[str], target: Sequence[str], max_edits: int
) -> bool:
    """Check whether the Levenshtein distance is at most `max_edits`, in time linear in the input length."""
    if max_edits == 0 or abs(len(source) - len(target)) > max_edits:
        return source == target
    first_mismatch = next(
        (
            index
            for index, (left, right) in enumerate(zip(source, target))
            if left != right
        ),
        None,
    )
    if first_mismatch is None:
        return True
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(
            source[first_mismatch + left :],
            target[first_mismatch + right :],
            max_edits - 1,
        )
        for left, right in edit_offsets
    )
