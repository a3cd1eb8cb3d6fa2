"""Silver to Gold: two daily marts, the sales fact, and the product and date dimensions."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from assaylake import schemas
from assaylake.operators import marts, scd
from assaylake.operators.layout import aggregate_by_day, repartition_for_write, is_large
from assaylake.operators.ranking import find_sparse_duplicate_keys
from assaylake.plans.lake import Lake
from assaylake.plans.run import Run, run_concurrently
from assaylake.sources.tables import Table, is_in_dates

_TRACKED_COLUMNS = list(schemas.PRODUCT_ATTRIBUTES)


def publish_gold(
    lake: Lake, run: Run, drop_other_dates: bool = False, unique_ids: bool = False
) -> None:
    """Build Gold from all of Silver. Dates missing from Silver are preserved unless `drop_other_dates` is set.

    Set `unique_ids` when Silver is known to have no duplicate order IDs, which makes counting orders cheaper.
    """
    sales = _read_silver_sales(lake)
    write_fn = Table.replace if drop_other_dates else Table.replace_partitions
    _publish(
        lake,
        run,
        sales,
        write_fn,
        partial(merge_ordered_products, lake, sales, run.date),
        unique_ids,
    )


def refresh_gold(lake: Lake, run: Run, new_orders: DataFrame) -> None:
    """Incrementally refresh Gold from newly appended curated orders, reading only the affected dates and products."""
    new_sales = marts.filter_sales(new_orders)

    def merge_products() -> None:
        if not lake.last_product_orders.table.exists():
            merge_ordered_products(lake, _read_silver_sales(lake), run.date)
            return
        lake.last_product_orders.upsert(new_sales)
        update_product_dimension(
            lake, lake.last_product_orders.lookup(new_sales), run.date
        )

    if dates := order_dates(new_sales):
        _publish(
            lake,
            run,
            read_sales_for_dates(lake, dates),
            Table.replace_partitions,
            merge_products,
        )


def republish_dates(lake: Lake, run: Run, dates: Sequence[date]) -> None:
    """Rebuild Gold for dates whose curated orders changed, dropping partitions with no remaining orders."""
    write_fn = partial(Table.replace_partitions, dates=dates)
    merge_products = partial(
        merge_ordered_products, lake, _read_silver_sales(lake), run.date
    )
    _publish(lake, run, read_sales_for_dates(lake, dates), write_fn, merge_products)


def refresh_product_sales(lake: Lake, run: Run, new_orders: DataFrame) -> None:
    """Incrementally refresh only the daily product sales mart. See `refresh_gold`."""
    affected_sales = read_sales_for_dates(
        lake, order_dates(marts.filter_sales(new_orders))
    )
    lake.daily_product_sales.replace_partitions(
        marts.daily_product_sales(affected_sales, run.id)
    )


def order_dates(sales: DataFrame) -> list[date]:
    """Collect the sorted, distinct order dates: at most one per day, usable as literals for partition pruning."""
    return sorted(
        row.order_date for row in sales.select("order_date").distinct().collect()
    )


def collect_load_dates(df: DataFrame) -> set[date | None]:
    """Collect the distinct load dates, including null. The result is small: at most one value per day."""
    return {row.load_date for row in df.select("load_date").distinct().collect()}


def filter_by_order_dates(sales: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Filter sales to the given order dates."""
    return sales.filter(is_in_dates("order_date", dates))


def read_sales_for_dates(lake: Lake, dates: Sequence[date]) -> DataFrame:
    """Read Silver sales for the given order dates, pruning partitions with the load date index if it exists."""
    index = lake.order_load_dates
    partitions = (
        collect_load_dates(filter_by_order_dates(index.table.read(), dates))
        if index.table.exists()
        else None
    )
    return filter_by_order_dates(
        marts.filter_sales(lake.curated_orders.read(partitions)), dates
    )


def _read_silver_sales(lake: Lake) -> DataFrame:
    return marts.filter_sales(lake.curated_orders.read())


def _publish(
    lake: Lake,
    run: Run,
    sales: DataFrame,
    write_fn: Callable[..., None],
    merge_products: Callable[[], None],
    unique_ids: bool = False,
) -> None:
    """Write the Gold tables concurrently.

    Each write scans only the Silver columns it needs, which is cheaper than caching all of them.
    """
    row_count = sales.count()
    if not unique_ids and is_large(row_count):
        # Shuffling just the order IDs once is cheaper than including them in both mart aggregations.
        unique_ids = (
            find_sparse_duplicate_keys(sales, "order_id", row_count).count() == 0
        )

    def publish_product_sales() -> None:
        aggregate_fn = partial(
            marts.daily_product_sales, run_id=run.id, unique_ids=unique_ids
        )
        product_sales = aggregate_by_day(
            sales, row_count, "order_date", "product_id", aggregate_fn
        )
        write_fn(lake.daily_product_sales, product_sales, rebalance=False)

    def publish_facts() -> None:
        facts = repartition_for_write(
            sales.select(*schemas.FACT_SALES, "load_date"),
            "order_date",
            stored_by=["load_date"],
        )
        write_fn(lake.fact_sales, marts.fact_sales(facts), rebalance=False)

    def publish_categories_and_dates() -> None:
        write_fn(lake.category_sales, marts.category_sales(sales, run.id, unique_ids))
        # The smallest mart has the same dates as the fact table, so list them from its partition directories.
        dates = sorted(lake.category_sales.dates())
        if not lake.dim_date.exists() or order_dates(lake.dim_date.read()) != dates:
            lake.dim_date.replace(marts.build_dim_date(lake.spark, dates))

    run_concurrently(
        lake.spark,
        publish_product_sales,
        publish_facts,
        publish_categories_and_dates,
        merge_products,
    )


def merge_ordered_products(lake: Lake, sales: DataFrame, as_of: date) -> None:
    """Update the product dimension from each product's latest order.

    These orders are stored so the next refresh can compare its batch against them without scanning all of Silver.
    """
    lake.last_product_orders.replace(sales)
    update_product_dimension(lake, lake.last_product_orders.table.read(), as_of)


def update_product_dimension(lake: Lake, incoming: DataFrame, as_of: date) -> None:
    """Merge one row per product into the SCD history, creating it if needed, and overwrite the current snapshot.

    Skip both writes if the snapshot, which is written last, already matches the incoming rows.
    """
    incoming = incoming.select(*schemas.PRODUCT_FIELDS)
    snapshot = lake.current_products
    if (
        snapshot.exists()
        and scd.get_changed_rows(
            snapshot.read(), incoming, "product_id", _TRACKED_COLUMNS
        ).isEmpty()
    ):
        return
    if lake.dim_product.exists():
        history = scd.merge_versions(
            lake.dim_product.read(), incoming, "product_id", _TRACKED_COLUMNS, as_of
        )
    else:
        history = scd.expire_versions(incoming, as_of)
    lake.dim_product.replace(history)
    _snapshot_current_products(lake)


def rebuild_product_dimension(lake: Lake, daily_states: DataFrame) -> None:
    """Rebuild the SCD history and the current snapshot from daily product states."""
    lake.dim_product.replace(
        scd.build_history_from_states(daily_states, "product_id", _TRACKED_COLUMNS)
    )
    _snapshot_current_products(lake)


def _snapshot_current_products(lake: Lake) -> None:
    lake.current_products.replace(scd.current_versions(lake.dim_product.read()))
