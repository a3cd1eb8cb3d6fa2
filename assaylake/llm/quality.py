"""Quality filtering based on the divergence of a document's histograms from per-language profiles.

Prose in a given language has a stable distribution of character classes and common words. All-caps
text, tables, symbol noise and keyword lists do not. Each document's two histograms are compared with
every language profile by Jensen-Shannon distance, which ranges from 0 (identical) to 1 (disjoint).
The document is evaluated against the nearest language, so an incorrect label is not penalized.

All logic uses Spark SQL expressions. Fitting shuffles only counts; evaluation needs no shuffle.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log2,
    map_from_arrays,
    octet_length,
    percentile,
    regexp_replace,
    replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from assaylake.llm.documents import (
    WHITESPACE_CHARS,
    unique_column_name,
    text_or_empty,
    expand_struct,
)
from assaylake.llm.expressions import typed_literal, let
from assaylake.workspace import materialize

# Each character is assigned to the first matching class, or to an implicit "other" class.
CHARACTER_CLASSES = {
    "lower": r"\p{Ll}",
    "blank": WHITESPACE_CHARS,
    "upper": r"\p{Lu}",
    "symbol": r"#*$%&|<>",
    "exclamation": r"!?",
    "punctuation": r"\p{P}",
    "digit": r"\p{N}",
    "caseless": r"\p{L}\p{M}",
}
MAX_LANGUAGES = 1024

# A document's full weight in a profile, and the word count at which its word frequencies get that weight.
_FULL_WEIGHT, _FULL_WEIGHT_WORDS = 2**24, 100
_PROFILES_SCHEMA = "array<struct<lang: string, classes: array<double>, words: array<string>, word_shares: array<double>>>"


class LanguageProfile(NamedTuple):
    """A language's character class and common word distributions. The last bin of each is "other"."""

    lang: str
    classes: list[float]
    words: list[str]
    word_shares: list[float]


class QualityThresholds(NamedTuple):
    """Thresholds a document must meet to pass the quality filter.

    Sampling noise in a histogram scales as 1 / sqrt(sample size), so the distance limits are relaxed
    accordingly for documents shorter than `reliable_chars` and `reliable_words`.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_class_distance: float = 0.2
    reliable_chars: int = 1000
    max_word_distance: float = 0.3
    reliable_words: int = 100


def fit_language_profiles(
    docs: DataFrame, common_words: int = 16, min_words: int = 1000
) -> list[LanguageProfile]:
    """Fit a profile for each `lang` with at least `min_words` words in total, estimated from whitespace.

    The input may be trusted prose or the unfiltered corpus. Class frequencies are medians across
    documents (rounded to three decimals) and word frequencies are means, which limits the influence
    of a minority of junk or one very large document. Word frequency ties are broken by sort order.
    Rows with no language or no words are excluded, and a heavily duplicated text counts as one document.
    """
    labelled_docs = _with_weights(docs.select("lang", "text")).filter(
        isnotnull("lang") & col("text").rlike(f"[^{WHITESPACE_CHARS}]")
    )
    class_indices = range(len(CHARACTER_CLASSES) + 1)
    whitespace_index = list(CHARACTER_CLASSES).index("blank")

    def build_class_stats(class_counts: Column) -> Column:
        return struct(
            _normalize_counts(class_counts).alias("shares"),
            (class_counts[whitespace_index] + 1).alias("words"),
        )

    doc_stats = expand_struct(
        labelled_docs, let(_count_character_classes(col("text")), build_class_stats)
    )
    medians = array(
        *(
            percentile(F.round(col("shares")[index], 3), 0.5, col("weight"))
            for index in class_indices
        )
    )
    class_stats = doc_stats.groupBy("lang").agg(
        medians.alias("classes"), F.sum("words").alias("words")
    )

    # A plain `explode` would make Catalyst split each text a second time to filter out empty arrays.
    word_counts = (
        labelled_docs.select("lang", "weight", _words(col("text")).alias("words"))
        .select(
            "lang",
            "words",
            expr(f"weight div greatest(size(words), {_FULL_WEIGHT_WORDS})").alias(
                "weight"
            ),
        )
        .select("lang", "weight", explode_outer("words").alias("word"))
        .groupBy("lang", "word")
        .agg(F.sum("weight").alias("count"))
    )
    totals = (
        word_counts.groupBy("lang")
        .agg(F.sum("count").alias("total"))
        .filter(col("total") > 0)
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    top_words = word_counts.withColumn("place", rank).filter(
        col("place") <= common_words
    )
    word_stats = top_words.groupBy("lang").agg(
        sort_array(collect_list(struct("word", "count"))).alias("common")
    )

    language_stats = totals.join(word_stats, "lang").join(
        class_stats.filter(col("words") >= min_words), "lang"
    )
    languages = language_stats.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values that would each need a reference"
        )
    profiles = []
    for row in languages:
        words, counts = zip(*row.common)
        class_shares = [share / (sum(row.classes) or 1) for share in row.classes]
        word_shares = [
            count / row.total for count in (*counts, row.total - sum(counts))
        ]
        profiles.append(
            LanguageProfile(row.lang, class_shares, list(words), word_shares)
        )
    return profiles


def _with_weights(docs: DataFrame) -> DataFrame:
    """Add an integer `weight`, divided among the duplicates of any text that exceeds 0.1% of all rows.

    There are at most 1,000 such texts, so their hashes can be broadcast.
    """
    hashed_docs = docs.withColumn("hash", xxhash64("text"))
    frequent_hashes = materialize(
        hashed_docs.groupBy("hash")
        .count()
        .filter(col("count") > max(docs.count() / 1000, 1))
    )
    weight = greatest(expr(f"{_FULL_WEIGHT} div coalesce(count, 1)"), lit(1))
    return hashed_docs.join(broadcast(frequent_hashes), "hash", "left").select(
        *docs.columns, weight.alias("weight")
    )


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and a `kept` flag to each document.

    `n_words`, `word_chars` and `n_symbols` count words, their code points and symbol characters.
    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts
    words within a repeated trigram. `base_failed` marks documents with too few words or too many
    repeated words. A document is also rejected if its `class_distance` or `word_distance` to its
    `nearest_lang` is too large; ties go to the language that sorts first.

    Null text is treated as empty and fails the base rules. Distances are null if there are no words
    or no profiles, and are ignored when a document's `lang` is set but has no profile. Each row is
    evaluated independently.
    """
    text = text_or_empty()
    temp_column = unique_column_name(docs, "_measures")

    def build_metrics(words: Column, class_counts: Column) -> Column:
        counts_by_class = dict(
            zip(
                CHARACTER_CLASSES,
                (class_counts[index] for index in range(len(CHARACTER_CLASSES))),
            )
        )
        counts = {
            "n_words": size(words),
            "word_chars": length(text) - counts_by_class["blank"],
            "n_symbols": counts_by_class["symbol"],
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        nearest = when(
            size(words) > 0, _nearest_language(words, class_counts, profiles)
        )
        return struct(
            *(count.cast("bigint").alias(field) for field, count in counts.items()),
            nearest.alias(temp_column),
        )

    docs_with_metrics = expand_struct(
        docs,
        let(
            _words(text),
            lambda words: let(
                _count_character_classes(text),
                lambda class_counts: build_metrics(words, class_counts),
            ),
        ),
    ).withColumns(
        {
            field: col(temp_column)[field]
            for field in ("nearest_lang", "class_distance", "word_distance")
        }
    )

    def exceeds_limit(
        distance_column: str, limit: float, size_column: str, reliable_size: int
    ) -> Column:
        return (
            col(distance_column)
            * sqrt(least(col(size_column) / reliable_size, lit(1.0)))
            > limit
        )

    word_count = col("n_words")
    base_failed = (word_count < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeated_percent * word_count
    )
    is_class_outlier = exceeds_limit(
        "class_distance",
        thresholds.max_class_distance,
        "word_chars",
        thresholds.reliable_chars,
    )
    is_word_outlier = exceeds_limit(
        "word_distance",
        thresholds.max_word_distance,
        "n_words",
        thresholds.reliable_words,
    )
    should_check_distance = isnull("lang") | col("lang").isin(
        [profile.lang for profile in profiles]
    )
    is_outlier = coalesce(
        should_check_distance & (is_class_outlier | is_word_outlier), lit(False)
    )
    return docs_with_metrics.drop(temp_column).withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~is_outlier}
    )


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence between two probability arrays."""

    def kl_term(prob: Column, other_prob: Column) -> Column:
        return when(prob > 0, prob * log2(2 * prob / (prob + other_prob))).otherwise(
            0.0
        )

    terms = zip_with(
        p, q, lambda left, right: (kl_term(left, right) + kl_term(right, left)) / 2
    )
    return sqrt(greatest(_total(terms), lit(0.0)))


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _normalize_counts(counts: Column) -> Column:
    return let(
        _total(counts), lambda total: transform(counts, lambda count: count / total)
    )


def _words(text: Column) -> Column:
    # Splitting on a single literal character avoids a regex match per word.
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _count_character_classes(text: Column) -> Column:
    """Return the character count for each class, followed by the count of unmatched characters.

    Classes are stripped one at a time, so only the first scans the whole text. Spaces are removed up
    front without a regex, which merges words into long runs and reduces the number of matches.
    """

    def strip_and_count(
        remaining: Column, classes: list[str], space_count: Column
    ) -> Column:
        if not classes:
            return array(length(remaining))

        def build_counts(stripped: Column) -> Column:
            removed_count = length(remaining) - length(stripped)
            class_count = (
                removed_count + space_count if classes[0] == "blank" else removed_count
            )
            return concat(
                array(class_count), strip_and_count(stripped, classes[1:], space_count)
            )

        return let(
            regexp_replace(remaining, f"[{CHARACTER_CLASSES[classes[0]]}]+", ""),
            build_counts,
        )

    without_spaces = replace(text, lit(" "))
    class_names = list(CHARACTER_CLASSES)
    return let(
        without_spaces,
        lambda remaining: strip_and_count(
            remaining, class_names, octet_length(text) - octet_length(remaining)
        ),
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return items with a non-unique key; some may appear twice. Sorting the items must order them by key."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        indices = sequence(lit(1), size(sorted_items) - 1)
        duplicate_indices = F.filter(
            indices, lambda i: key(sorted_items[i - 1]) == key(sorted_items[i])
        )
        pairs = flatten(
            transform(
                duplicate_indices, lambda i: array(sorted_items[i - 1], sorted_items[i])
            )
        )
        return when(size(sorted_items) > 1, pairs).otherwise(array())

    return let(sort_array(items), find_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram is packed into an integer (hash in the high bits, position in the low bits), so a cheap
    sort eliminates most of them. The rest are compared by text, so hash collisions do not affect the result.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_trigram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(start)), 32).bitwiseOR(start)

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("window"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        return _total(
            transform(
                starts, lambda start, i: least(start - get(starts, i - 1), lit(3))
            )
        )

    packed_trigrams = transform(sequence(lit(0), size(words) - 3), pack_trigram)
    candidates = array_distinct(
        _items_with_duplicate_keys(
            packed_trigrams, lambda packed: shiftright(packed, 32)
        )
    )
    repeated = _items_with_duplicate_keys(
        transform(candidates, unpack_trigram), lambda item: item["window"]
    )
    return when(
        size(words) > 3, let(sort_array(repeated["start"]), count_covered_words)
    ).otherwise(0)


def _count_common_words(words: Column, vocabulary: Sequence[str]) -> Column:
    """Map each vocabulary word present in `words` to its count by run-length encoding a sorted array."""

    def run_length_encode(sorted_words: Column) -> Column:
        def build_count_map(run_ends: Column) -> Column:
            lengths = transform(
                run_ends, lambda end, i: end - coalesce(get(run_ends, i - 1), lit(-1))
            )
            return map_from_arrays(
                transform(run_ends, lambda end: sorted_words[end]), lengths
            )

        run_end_markers = transform(
            sorted_words,
            lambda word, i: when(~word.eqNullSafe(get(sorted_words, i + 1)), i),
        )
        return let(array_compact(run_end_markers), build_count_map)

    return let(
        sort_array(F.filter(words, lambda word: word.isin(list(vocabulary)))),
        run_length_encode,
    )


def _nearest_language(
    words: Column, class_counts: Column, profiles: Sequence[LanguageProfile]
) -> Column:
    """Return the `nearest_lang` that minimizes `class_distance` + `word_distance`, along with both distances."""

    def compute_distances(counts: Column, profile: Column) -> Column:
        common_counts = transform(
            profile["words"],
            lambda word: coalesce(try_element_at(counts, word), lit(0)),
        )
        histogram = let(
            common_counts,
            lambda bins: concat(
                bins.cast("array<double>"), array(size(words) - _total(bins))
            ),
        )
        distances = struct(
            profile["lang"].alias("nearest_lang"),
            jensen_shannon_distance(
                _normalize_counts(class_counts), profile["classes"]
            ).alias("class_distance"),
            jensen_shannon_distance(
                let(histogram, _normalize_counts), profile["word_shares"]
            ).alias("word_distance"),
        )
        return let(
            distances,
            lambda result: struct(
                result["class_distance"] + result["word_distance"], result.alias("own")
            ),
        )

    vocabulary = sorted({word for profile in profiles for word in profile.words})
    profiles_literal = typed_literal(
        [profile._asdict() for profile in profiles], _PROFILES_SCHEMA
    )
    return let(
        _count_common_words(words, vocabulary),
        lambda counts: array_min(
            transform(
                profiles_literal, lambda profile: compute_distances(counts, profile)
            )
        )["own"],
    )
