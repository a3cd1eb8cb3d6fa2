"""Streaming updates to the Silver and Gold tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from assaylake import schemas
from assaylake.functions.times import month_start
from assaylake.operators.marts import category_sales, filter_sales
from assaylake.operators.products import product_deliveries, quarantine_products
from assaylake.plans.gold import filter_by_order_dates, order_dates
from assaylake.plans.lake import Lake
from assaylake.plans.run import Run, run_concurrently
from assaylake.plans.silver import extend_silver
from assaylake.sources.compaction import compact_after_append
from assaylake.streaming.batches import start_micro_batch_stream


def stream_to_silver(
    lake: Lake, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Curate a stream of Bronze orders, processing each batch as an incremental Silver run with its own audit.

    A streaming `dropDuplicates` is not suitable because duplicates must be written to the quarantine table.
    """

    def curate_batch(batch_df: DataFrame, run: Run) -> None:
        extend_silver(lake, run, batch_df)
        for table in (lake.curated_orders, lake.rejected_orders, lake.audit_runs):
            compact_after_append(table, run.id)

    return start_micro_batch_stream(lake, "silver", orders, curate_batch, every)


def stream_latest_products(
    lake: Lake, products: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid record per product from a stream of Bronze products, and quarantine invalid records."""

    def upsert_batch(batch_df: DataFrame, run: Run) -> None:
        run_concurrently(
            lake.spark,
            lambda: lake.latest_products.upsert(product_deliveries(batch_df), run.id),
            lambda: lake.rejected_products.append(
                quarantine_products(batch_df, run.id), run.id
            ),
        )
        compact_after_append(lake.rejected_products, run.id)

    return start_micro_batch_stream(lake, "products", products, upsert_batch, every)


def stream_category_mart(
    lake: Lake, curated: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update the category sales mart from a stream of curated orders, including arbitrarily late ones.

    An exact distinct order count needs all order ids for a date. They are stored in a narrow table,
    partitioned by month and sorted by date, from which each batch recomputes only the affected dates.
    """

    def refresh_mart(batch_df: DataFrame, run: Run) -> None:
        lake.streamed_sales.append(batch_df, run.id)
        dates = order_dates(batch_df)
        months = {day.replace(day=1) for day in dates}
        affected_sales = filter_by_order_dates(lake.streamed_sales.read(months), dates)
        lake.category_sales.replace_partitions(category_sales(affected_sales, run.id))
        compact_after_append(lake.streamed_sales, run.id)

    sales = filter_sales(curated).withColumn("order_month", month_start("order_date"))
    return start_micro_batch_stream(
        lake,
        "category_sales",
        sales.select(*schemas.STREAMED_SALES),
        refresh_mart,
        every,
    )
