"""Roll back bad ingest runs across all layers."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit, when

from assaylake.functions.text import is_blank
from assaylake.operators.joins import skew_aware_join
from assaylake.operators.layout import repartition_for_write
from assaylake.operators.marts import is_sale
from assaylake.operators.orders import curate_orders, quarantine_orders, validate_orders
from assaylake.operators.ranking import keep_first
from assaylake.operators.rules import ARRIVAL_ORDER
from assaylake.operators.sieve import BloomFilter
from assaylake.plans.chain import carry_new_batches
from assaylake.plans.gold import collect_load_dates
from assaylake.plans.lake import Lake
from assaylake.plans.maintenance import mark_stale_dates, refresh_stale_dates
from assaylake.plans.run import Run, run_concurrently
from assaylake.plans.silver import record_load_dates
from assaylake.sources.tables import Table
from assaylake.workspace import materialize

_RUN_KEY = ["pipeline_run_id"]
_DELIVERY_COLUMNS = (
    "customer_id",
    "product_id",
    "order_timestamp",
    "order_amount",
    "unit_price",
    "order_status",
    "load_date",
)


def withdraw_runs(lake: Lake, ingest_runs: DataFrame, run: Run) -> None:
    """Roll back the orders loaded by each `pipeline_run_id` in `ingest_runs`, as if they were never ingested.

    The remaining records of each affected order id are revalidated, so one previously rejected as a
    duplicate may now be accepted. Only partitions containing an affected id are rewritten, and in Gold
    only the dates where a sale was removed or added. Products are not rolled back. Bronze is updated
    last, because a restart derives all the other changes from it.

    Bloom filters keep most orders out of the joins: full rows are shuffled for ids that have another record.
    """
    carry_new_batches(lake, run)
    ingest_runs = materialize(ingest_runs.select(*_RUN_KEY).distinct())
    bronze = lake.bronze_orders.read()
    withdrawn = materialize(
        skew_aware_join(bronze, ingest_runs, _RUN_KEY, "left_semi").select(
            "order_id", "load_date"
        )
    )
    if not (bronze_dates := collect_load_dates(withdrawn)):
        return
    bloom = BloomFilter(withdrawn, _scope())
    candidates = skew_aware_join(
        bloom.passing(bronze, _scope()), ingest_runs, _RUN_KEY, "left_anti"
    )
    remaining = materialize(
        _filter_by_ids(candidates, withdrawn, "left_semi").select(*bronze.columns)
    )
    validated, remaining_bloom, affected_dates = run_concurrently(
        lake.spark,
        lambda: materialize(validate_orders(remaining)),
        lambda: BloomFilter(remaining, _scope()),
        lambda: bronze_dates | collect_load_dates(remaining),
    )

    accepted = curate_orders(validated, lake.product_master.lookup(validated), run.id)
    curated = bloom.passing(lake.curated_orders.read(affected_dates), _scope())
    # A curated order is retained only if its own source record remains; an identical one from another run doesn't count.
    first_records = keep_first(
        remaining_bloom.passing(bronze, _scope()), ["order_id"], ARRIVAL_ORDER
    )
    retained_first_records = skew_aware_join(
        first_records, ingest_runs, _RUN_KEY, "left_anti"
    )
    to_compare = remaining_bloom.passing(curated, _scope())
    matching = to_compare.select("order_id", *_DELIVERY_COLUMNS).intersect(
        accepted.select("order_id", *_DELIVERY_COLUMNS)
    )
    unchanged_ids = materialize(
        matching.join(retained_first_records, "order_id", "left_semi").select(
            "order_id"
        )
    )
    existing = _filter_by_ids(_select_order_dates(curated), withdrawn, "left_semi")
    deletes, inserts = run_concurrently(
        lake.spark,
        *(
            partial(materialize, df.join(unchanged_ids, "order_id", "left_anti"))
            for df in (existing, accepted)
        ),
    )
    changed = deletes.unionByName(_select_order_dates(inserts))

    def prune_seen_orders() -> None:
        removed_ids = withdrawn.select("order_id").subtract(
            validated.select("order_id")
        )
        lake.seen_orders.replace(
            lake.seen_orders.read().join(removed_ids, "order_id", "left_anti")
        )

    run_concurrently(
        lake.spark,
        lambda: mark_stale_dates(lake, changed),
        lambda: record_load_dates(lake, inserts),
    )
    run_concurrently(
        lake.spark,
        lambda: _replace_rows(
            lake.curated_orders, bloom, deletes, inserts, collect_load_dates(changed)
        ),
        lambda: _replace_rows(
            lake.rejected_orders,
            bloom,
            withdrawn,
            quarantine_orders(validated, run.id),
            affected_dates,
        ),
        *([prune_seen_orders] if lake.seen_orders.exists() else []),
    )
    refresh_stale_dates(lake, run)
    full_bronze = lake.bronze_orders.with_optional_columns()
    maybe_affected, unaffected = BloomFilter(ingest_runs, *_RUN_KEY).split(
        full_bronze.read(bronze_dates), *_RUN_KEY
    )
    _rewrite_partitions(
        full_bronze,
        unaffected,
        skew_aware_join(maybe_affected, ingest_runs, _RUN_KEY, "left_anti"),
        bronze_dates,
    )


def _scope() -> Column:
    """Build the join key from the order id. Rows without an id share one key per load date."""
    fallback_key = concat_ws(" ", lit("on"), "load_date")
    return when(is_blank("order_id"), fallback_key).otherwise(
        concat(lit("id "), "order_id")
    )


def _select_order_dates(curated: DataFrame) -> DataFrame:
    """Select the order id, load date and order date. The order date is null unless the order counts as a sale."""
    return curated.select(
        "order_id", "load_date", when(is_sale(), col("order_date")).alias("order_date")
    )


def _filter_by_ids(df: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Semi-join or anti-join `df` with `other` on the `_scope` key."""
    join_key = _scope().alias("_scope")
    return skew_aware_join(
        df.select("*", join_key), other.select(join_key).distinct(), ["_scope"], how
    ).drop("_scope")


def _replace_rows(
    table: Table, bloom: BloomFilter, deletes: DataFrame, inserts: DataFrame, dates: set
) -> None:
    maybe_affected, unaffected = bloom.split(table.read(dates), _scope())
    # Nearly all Bloom filter matches get deleted, so find the few to retain using only their keys first.
    retained_bloom = BloomFilter(
        _filter_by_ids(
            maybe_affected.select("order_id", "load_date"), deletes, "left_anti"
        ),
        _scope(),
    )
    retained = _filter_by_ids(
        retained_bloom.passing(maybe_affected, _scope()),
        retained_bloom.passing(deletes, _scope()),
        "left_anti",
    )
    _rewrite_partitions(table, unaffected, retained.unionByName(inserts), dates)


def _rewrite_partitions(
    table: Table, existing: DataFrame, added: DataFrame, dates: set
) -> None:
    table.replace_partitions(
        repartition_for_write(existing, table.partition_by, added=added),
        dates,
        rebalance=False,
    )
