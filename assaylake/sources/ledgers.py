"""Tables with one row per key, whose update cost scales with the batch size rather than the table's history."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from assaylake.sources.compaction import compact_after_append
from assaylake.sources.tables import Table


def filter_new_keys(ledger: Table, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in the ledger. `df` must have one row per key."""
    return (
        df.join(ledger.matching(df, keys), list(keys), "left_anti")
        if ledger.exists()
        else df
    )


def insert_if_absent(
    ledger: Table, df: DataFrame, keys: Sequence[str], batch: str | None = None
) -> None:
    """Append only the rows returned by `filter_new_keys`, preserving the first entry for each key."""
    ledger.append(filter_new_keys(ledger, df, keys), batch)
    compact_after_append(ledger)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table maintained by upserts.

    `merge` reduces rows with the table's schema to one per key, and its result must not depend on
    how the input is batched or ordered. An upsert writes only the incoming keys, and reads
    merge them with the existing rows.
    """

    table: Table
    merge: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.merge(self.table.read())

    def lookup(self, batch: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `batch`. The table must be bucketed by its key."""
        return self.merge(self.table.matching(batch, self.table.bucket_by))

    def upsert(self, df: DataFrame, batch: str | None = None) -> None:
        """Insert new keys and update existing ones. Upserting a named batch is idempotent."""
        self.table.append(self.merge(df), batch)
        compact_after_append(self.table, merge=self.merge)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with the merged rows of `df`."""
        self.table.replace(self.merge(df))
