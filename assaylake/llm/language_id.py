"""Language identification using prediction by partial matching (PPM).

Each language has a tree of the contexts, up to `order` bytes long, found in its training texts. A byte
is encoded in the longest context in which it was observed, after an escape from each longer one.
Escapes follow method C with exclusion (Moffat, "Implementing the PPM Data Compression Scheme", 1990).
Counts are frozen after training, so a text's code length is exact and independent of all other texts.
The predicted language is the one with the shortest code length.

An *n-gram* is a byte and its preceding context, packed into one integer with a leading 1 bit that marks
its length. Dropping the last byte gives its context; dropping the first gives the next lower-order n-gram.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    isnotnull,
    lit,
    log2,
    octet_length,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from assaylake.llm.batches import to_byte_buffer, map_texts
from assaylake.llm.documents import expand_struct
from assaylake.session import add_package_to_worker_path

UNDETERMINED = "und"
SAMPLE_BYTES = 8 * 2**20
MAX_LANGUAGES = 1024

_MAX_ORDER = 6
_SAMPLING_STEPS_PER_DOUBLING = 16


def _order_marker(order: int) -> int:
    return 1 << 8 * (order + 1)


def _truncate_ngrams(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Truncate n-grams to `order`. The inputs must be of at least that order."""
    return ngrams & (_order_marker(order) - 1) | _order_marker(order)


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest n-gram ending at each byte within its text, and the offsets delimiting each text."""
    data, offsets = to_byte_buffer(texts)
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    last_eight_bytes = np.ndarray(len(data), ">i8", padded, offset=1, strides=1)
    ngrams = _truncate_ngrams(last_eight_bytes, order)
    for context_length in range(order):
        positions = offsets[:-1][np.diff(offsets) > context_length] + context_length
        ngrams[positions] = _truncate_ngrams(ngrams[positions], context_length)
    return ngrams, offsets


class ContextTree:
    """The contexts of one language and their next-byte frequencies."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._order = order
        self._grams = pd.Index(ngrams)
        self._counts = counts
        context_indices, contexts = pd.factorize(ngrams >> 8)
        self._contexts = pd.Index(contexts)
        self._total = np.bincount(context_indices, counts)
        self._distinct = np.bincount(context_indices)
        # Counts of each context's bytes in its parent context, where they are excluded after an escape.
        parent_counts = np.zeros(len(ngrams))
        for depth in range(1, order + 1):
            depth_mask = ngrams // _order_marker(depth) == 1
            parent_counts[depth_mask] = counts[
                self._grams.get_indexer(_truncate_ngrams(ngrams[depth_mask], depth - 1))
            ]
        self._total_in_parent = np.bincount(context_indices, parent_counts)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte given its context."""
        bits, excluded_total, excluded_bytes = np.zeros((3, len(ngrams)))
        is_pending = np.ones(len(ngrams), bool)
        for order in range(self._order, -1, -1):
            rows = np.flatnonzero(is_pending & (ngrams >= _order_marker(order)))
            nodes = self._contexts.get_indexer(
                _truncate_ngrams(ngrams[rows], order) >> 8
            )
            rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
            ngram_indices = self._grams.get_indexer(
                _truncate_ngrams(ngrams[rows], order)
            )
            total = self._total[nodes] - excluded_total[rows]
            num_distinct = self._distinct[nodes]
            escape_count = np.where(
                num_distinct < 256, num_distinct - excluded_bytes[rows], 0
            )
            symbol_count = np.where(
                ngram_indices >= 0, self._counts[ngram_indices], escape_count
            )
            # Escaping from a context whose bytes are all excluded costs zero bits.
            bits[rows] += np.log2(
                np.divide(
                    total + escape_count,
                    symbol_count,
                    out=np.ones(len(rows)),
                    where=total > 0,
                )
            )
            excluded_total[rows], excluded_bytes[rows] = (
                self._total_in_parent[nodes],
                num_distinct,
            )
            is_pending[rows[ngram_indices >= 0]] = False
        bits[is_pending] += np.log2(256 - excluded_bytes[is_pending])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One frozen context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return total code lengths in bits, with one row per text and one column per language."""
        ngrams, offsets = _grams(texts, self.order)
        ngram_indices, unique_ngrams = pd.factorize(ngrams)
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        lengths = np.zeros((len(texts), len(self.trees)))
        for column, tree in enumerate(self.trees.values()):
            lengths[non_empty_rows, column] = np.add.reduceat(
                tree.bits(unique_ngrams).take(ngram_indices), offsets[non_empty_rows]
            )
        return lengths


def sample_training_data(labelled_df: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample distinct (`lang`, `text`) rows totalling at most `sample_bytes`, with an equal quota per language.

    Whole texts are selected in hash order. Hashes are grouped into narrow log-scale buckets, so the cutoff
    comes from a small histogram regardless of input size. Any single text larger than the quota is skipped.
    """
    sample_hash = shiftrightunsigned(xxhash64("text"), 1).cast("double")
    bucket = floor(log2(sample_hash + 1) * _SAMPLING_STEPS_PER_DOUBLING)
    eligible_df = labelled_df.select("lang", "text").where(
        isnotnull("lang") & (col("text") != "")
    )
    num_languages = labelled_df.select("lang").dropna().distinct().count()
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {num_languages} values, more than the {MAX_LANGUAGES} that a model can hold"
        )
    quota_bytes = sample_bytes // max(num_languages, 1)
    eligible_df = eligible_df.where(octet_length("text") <= quota_bytes).withColumn(
        "step", bucket
    )

    sizes_df = eligible_df.select(
        "lang", "step", sample_hash.alias("draw"), octet_length("text").alias("size")
    ).distinct()
    histogram_df = sizes_df.groupBy("lang", "step").agg(F.sum("size").alias("size"))
    within_quota = (
        F.sum("size").over(Window.partitionBy("lang").orderBy("step")) <= quota_bytes
    )
    cutoffs_df = (
        histogram_df.withColumn("taken", within_quota)
        .where("taken")
        .groupBy("lang")
        .agg(F.max("step").alias("last"))
    )
    return (
        eligible_df.join(broadcast(cutoffs_df), "lang")
        .where("step <= last")
        .select("lang", "text")
        .distinct()
    )


def fit(
    labelled_df: DataFrame, order: int = 4, sample_bytes: int = SAMPLE_BYTES
) -> LanguageModel:
    """Train a model on the rows selected by `sample_training_data`. Rows missing `text` or `lang` are ignored.

    The sample size bounds the model size: there are at most `order + 1` n-grams per sampled byte.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {_MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                longest_ngrams, _ = _grams(
                    batch["text"].filter(pc.equal(batch["lang"], language)), order
                )
                for depth in range(order + 1):
                    ngrams, counts = np.unique(
                        _truncate_ngrams(
                            longest_ngrams[longest_ngrams >= _order_marker(depth)],
                            depth,
                        ),
                        return_counts=True,
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    add_package_to_worker_path(labelled_df.sparkSession)
    partial_counts_df = sample_training_data(labelled_df, sample_bytes).mapInArrow(
        count_ngrams, "lang string, gram bigint, count bigint"
    )
    counts_pdf = (
        partial_counts_df.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .to_pandas()
    )
    trees = {
        language: ContextTree(
            group["gram"].to_numpy(), group["count"].to_numpy(), order
        )
        for language, group in counts_pdf.groupby("lang")
    }
    return LanguageModel(order, trees)


def identify_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language (`lang_pred`), its `score` and its code length in `bits_per_byte`.

    The score is the language's posterior probability under a uniform prior. Ties go to the language
    whose name sorts first. If the text is null or has no letters, or the model has no languages, the
    result is `und` with a score of 0 and null bits. Each row is scored independently on its full text.
    """
    defaults = {
        "lang_pred": lit(UNDETERMINED),
        "score": lit(0.0),
        "bits_per_byte": lit(None).cast("double"),
    }
    if not model.trees:
        return docs_df.withColumns(defaults)
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        lengths = broadcast_model.value.code_lengths(texts)
        min_lengths = lengths.min(axis=1)
        columns = {
            "lang_pred": pa.array(list(broadcast_model.value.trees)).take(
                lengths.argmin(axis=1)
            ),
            "score": 1 / np.exp2(min_lengths[:, None] - lengths).sum(axis=1),
            "bits_per_byte": min_lengths
            / pc.binary_length(texts).fill_null(1).to_numpy(),
        }
        return pa.StructArray.from_arrays(
            list(columns.values()), list(columns), mask=texts.is_null()
        )

    text_with_letters = when(col("text").rlike(r"\p{L}"), col("text"))
    prediction = map_texts(
        predict_batch,
        "struct<lang_pred: string, score: double, bits_per_byte: double>",
        text_with_letters,
    )
    return expand_struct(
        docs_df,
        coalesce(
            prediction, struct(*(value.alias(name) for name, value in defaults.items()))
        ),
    )
