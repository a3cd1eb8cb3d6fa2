"""Bronze to Silver: curated orders, the order and product quarantines, audits and alerts.

Orders are ranked and validated once for both the curated and rejected tables. The audit runs last and
counts the rows actually written. Three narrow lookup tables save later batches a full history scan:
the seen order ids, the product master, and the mapping from order dates to load dates.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from assaylake import schemas
from assaylake.operators.audit import ALERT_THRESHOLD
from assaylake.operators.orders import (
    accepted_dates,
    curate_orders,
    plan_enrichment_grid,
    quarantine_orders,
    validate_orders,
)
from assaylake.operators.products import product_deliveries, quarantine_products
from assaylake.operators.rules import Rule
from assaylake.plans.lake import Lake
from assaylake.plans.quality import audit_run, record_audit
from assaylake.plans.run import Run, run_concurrently
from assaylake.sources.compaction import compact_after_append
from assaylake.workspace import cached, materialize


def rebuild_silver(
    lake: Lake,
    run: Run,
    extra_rules: Sequence[Rule] = (),
    threshold: int = ALERT_THRESHOLD,
) -> None:
    """Rebuild the Silver tables from all of Bronze and audit the run."""
    with covering_new_batches(lake):
        replace_silver_tables(lake, run, extra_rules)
        audit_all_orders(lake, run, threshold)


@contextmanager
def covering_new_batches(lake: Lake) -> Iterator[None]:
    """Acknowledge the Bronze batches that were pending on entry, once the rebuild in the block succeeds."""
    pending_batches = [
        (table, batch)
        for table in lake.bronze_tables.values()
        for batch in table.new_batches()
    ]
    yield
    for table, batch in pending_batches:
        table.acknowledge(batch)


def replace_silver_tables(
    lake: Lake, run: Run, extra_rules: Sequence[Rule] = ()
) -> None:
    """Overwrite the curated orders, both quarantines and the three lookup tables from all of Bronze."""
    orders = lake.bronze_orders.read()
    products = lake.bronze_products.read()

    def replace_curated(validated: DataFrame) -> None:
        lake.product_master.replace(product_deliveries(products))
        master = lake.product_master.table.read()
        grid = plan_enrichment_grid(orders, master)
        run_concurrently(
            lake.spark,
            lambda: lake.curated_orders.replace(
                curate_orders(validated, master, run.id, grid), rebalance=not grid
            ),
            lambda: lake.order_load_dates.replace(accepted_dates(validated)),
        )

    with cached(validate_orders(orders, extra_rules=extra_rules)) as validated:
        run_concurrently(
            lake.spark,
            lambda: replace_curated(validated),
            lambda: lake.rejected_orders.replace(quarantine_orders(validated, run.id)),
            lambda: lake.seen_orders.replace(_get_first_seen_ids(validated, None)),
            lambda: lake.rejected_products.replace(
                quarantine_products(products, run.id)
            ),
        )


def audit_all_orders(lake: Lake, run: Run, threshold: int = ALERT_THRESHOLD) -> None:
    """Record the audit of a full Silver rebuild."""
    written = _union_curated_and_rejected(
        lake.curated_orders.read(), lake.rejected_orders.read()
    )
    record_audit(lake, audit_run(written, run), run, threshold)


def extend_silver(
    lake: Lake,
    run: Run,
    new_orders: DataFrame,
    extra_rules: Sequence[Rule] = (),
    threshold: int = ALERT_THRESHOLD,
) -> None:
    """Append new Bronze orders to Silver as a batch named after the run, and audit it."""
    load_new_products(lake, run)
    add_batch(lake, run, run.id, new_orders, extra_rules)
    audit_batch(lake, run, run.id, threshold)


def add_batch(
    lake: Lake,
    run: Run,
    batch: str,
    new_orders: DataFrame,
    extra_rules: Sequence[Rule] = (),
) -> None:
    """Append a batch's curated and rejected orders, leaving existing rows untouched.

    An order id seen before, even on a rejected row, is a duplicate. Ids are recorded first, tagged with
    their batch, so a replay gives the same validation results regardless of what was loaded since.
    """
    if lake.curated_orders.has_taken(batch) and lake.rejected_orders.has_taken(batch):
        return
    # Materialize the lookups so the planner knows their size and can join them without shuffling the orders.
    seen_ids, master = run_concurrently(
        lake.spark,
        lambda: materialize(_get_previously_seen_ids(lake, new_orders, batch)),
        lambda: materialize(lake.product_master.lookup(new_orders)),
    )
    with cached(validate_orders(new_orders, seen_ids, extra_rules)) as validated:
        grid = plan_enrichment_grid(new_orders, master)
        curated = curate_orders(validated, master, run.id, grid)
        run_concurrently(
            lake.spark,
            lambda: lake.seen_orders.append(
                _get_first_seen_ids(validated, batch), batch
            ),
            lambda: record_load_dates(lake, accepted_dates(validated)),
        )
        run_concurrently(
            lake.spark,
            lambda: lake.curated_orders.append(curated, batch, rebalance=not grid),
            lambda: lake.rejected_orders.append(
                quarantine_orders(validated, run.id), batch
            ),
            lambda: compact_after_append(lake.seen_orders),
        )


def audit_batch(
    lake: Lake, run: Run, batch: str, threshold: int = ALERT_THRESHOLD
) -> None:
    """Record a run's audit after one of its batches, including the batches from the run's other sources."""
    if batch == run.id and lake.audit_runs.has_taken(run.id):
        return
    batches = (
        [batch] if batch == run.id else lake.curated_orders.batches(run.batch("*"))
    )
    table_batches = [
        (table, name)
        for table in (lake.curated_orders, lake.rejected_orders)
        for name in batches
    ]
    if not any(table.has_absorbed(name) for table, name in table_batches):
        written = _union_curated_and_rejected(
            *(table.read_batch(name) for table, name in table_batches)
        )
        record_audit(lake, audit_run(written, run), run, threshold)


def load_new_products(lake: Lake, run: Run) -> None:
    """Update the product master and the product quarantine with the new Bronze batches."""
    bronze = lake.bronze_products
    if not lake.product_master.table.exists():
        lake.product_master.replace(product_deliveries(bronze.read()))
    batches = bronze.new_batches()
    if any(map(bronze.has_absorbed, batches)):
        lake.product_master.replace(product_deliveries(bronze.read()))
        lake.rejected_products.replace(quarantine_products(bronze.read(), run.id))
    else:
        for batch in filter(bronze.files_of, batches):
            _add_products(lake, run, batch)
    for batch in batches:
        bronze.acknowledge(batch)


def _add_products(lake: Lake, run: Run, batch: str) -> None:
    products = lake.bronze_products.read_batch(batch)
    run_concurrently(
        lake.spark,
        lambda: lake.product_master.upsert(product_deliveries(products)),
        lambda: lake.rejected_products.append(
            quarantine_products(products, run.id), batch
        ),
    )


def record_load_dates(lake: Lake, curated: DataFrame) -> None:
    """Upsert the (order date, load date) pairs of new curated orders. Call this before writing the orders."""
    date_pairs = curated.select(*schemas.ORDER_LOAD_DATES)
    if not lake.order_load_dates.table.exists():
        date_pairs = date_pairs.union(
            lake.curated_orders.read().select(*date_pairs.columns)
        )
    lake.order_load_dates.upsert(date_pairs)


def _get_first_seen_ids(validated: DataFrame, batch: str | None) -> DataFrame:
    return validated.filter("order_id IS NOT NULL AND NOT is_repeat").select(
        "order_id", lit(batch).alias("batch")
    )


def _get_previously_seen_ids(lake: Lake, orders: DataFrame, batch: str) -> DataFrame:
    """Return the ids in `orders` seen in another batch, bootstrapping `seen_orders` from existing tables if needed."""
    if not lake.seen_orders.exists():
        bronze = lake.bronze_orders
        pending_files = {
            file for name in bronze.new_batches() for file in bronze.files_of(name)
        }
        existing_dfs = [
            bronze.read_files(bronze.files().keys() - pending_files),
            bronze.read_adopted(),
        ]
        existing_dfs += [lake.curated_orders.read(), lake.rejected_orders.read()]
        ids = reduce(DataFrame.union, (df.select("order_id") for df in existing_dfs))
        lake.seen_orders.replace(ids.dropna().distinct().withColumn("batch", lit(None)))
    return (
        lake.seen_orders.matching(orders, ["order_id"])
        .filter(~col("batch").eqNullSafe(batch))
        .select("order_id")
    )


def _union_curated_and_rejected(*dfs: DataFrame) -> DataFrame:
    """Union curated and rejected rows by column name; curated rows get a null `rejection_reason`."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
