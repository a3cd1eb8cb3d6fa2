"""Bloom filter for pruning, without a shuffle, rows that cannot match a set of keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from assaylake.workspace import materialize

_KEYS_PER_WORD = 4
_MAX_WORDS = 2**20


class BloomFilter:
    """A Bloom filter over a column's values, stored as a table of 64-bit words.

    The bit array is capped at 8 MB. Values beyond its capacity only raise the false positive rate.
    """

    def __init__(self, rows: DataFrame, key: Column | str) -> None:
        hashes = materialize(rows.select(xxhash64(key).alias("hash")))
        key_hash = col("hash")
        self._size = min(hashes.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
        words = hashes.groupBy(self._word(key_hash).alias("_word")).agg(
            bit_or(_bits(key_hash)).alias("_bits")
        )
        self._words = broadcast(materialize(words))

    def passing(self, rows: DataFrame, key: Column | str) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return rows.join(self._words, self._passes(key), "left_semi")

    def split(self, rows: DataFrame, key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split the rows into possible matches and definite non-matches."""
        return self.passing(rows, key), rows.join(
            self._words, self._passes(key), "left_anti"
        )

    def _passes(self, key: Column | str) -> Column:
        key_hash = xxhash64(key)
        mask = _bits(key_hash)
        return (self._word(key_hash) == col("_word")) & (
            col("_bits").bitwiseAND(mask) == mask
        )

    def _word(self, key_hash: Column) -> Column:
        return pmod(shiftright(key_hash, 18), lit(self._size))


def _bits(key_hash: Column) -> Column:
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    first, second, third = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)
