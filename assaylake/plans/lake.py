"""Storage locations and physical layout of the lake's tables."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from assaylake import filesystem, schemas
from assaylake.operators.analysis import best_outcomes
from assaylake.operators.executions import tally_deliveries
from assaylake.operators.marts import last_product_orders
from assaylake.operators.order_states import latest_deliveries
from assaylake.operators.products import first_products, latest_products
from assaylake.operators.ranking import keep_last
from assaylake.sources import catalog
from assaylake.sources.documents import RunDocumentStore
from assaylake.sources.ledgers import KeyedTable
from assaylake.sources.tables import Table


class Lake:
    """The tables that the jobs read and write. Creating an instance performs no I/O.

    The layers default to `bronze/`, `silver/` and `gold/` under the root unless given their own paths,
    and `locations` overrides individual table paths by name. Ledgers and streaming checkpoints are stored
    in `control/`. `existing` maps table names, such as `bronze_orders` or `dim_product`, to plain Parquet
    data that seeds the table.

    If `database` is set, every write to a `published` table also updates its catalog entry.
    The database name is persisted, so later jobs can omit it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        bronze: str | None = None,
        silver: str | None = None,
        gold: str | None = None,
        locations: Mapping[str, str] | None = None,
        existing: Mapping[str, str] | None = None,
        database: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.control = control = f"{self.root}/control"
        self.bronze = bronze = bronze or f"{self.root}/bronze"
        self.silver = silver = silver or f"{self.root}/silver"
        self.gold = gold = gold or f"{self.root}/gold"
        self.published: dict[str, Table] = {}
        self._catalog = catalog.Database(spark, f"{control}/catalog", database)
        path_overrides = dict(locations or {})
        seed_paths = dict(existing or {})

        def make_table(
            layer: str, name: str, schema: schemas.Schema, **layout
        ) -> Table:
            path = path_overrides.pop(name, f"{layer}/{name}").rstrip("/")
            return Table(
                spark, path, schema, starts_from=seed_paths.pop(name, None), **layout
            )

        def make_published_table(
            layer: str, name: str, schema: schemas.Schema, **layout
        ) -> Table:
            self.published[name] = make_table(
                layer, name, schema, on_change=partial(self._register, name), **layout
            )
            return self.published[name]

        def make_ledger(
            name: str, schema: schemas.Schema, *keys: str, **layout
        ) -> Table:
            return make_table(control, name, schema, bucket_by=keys, **layout)

        def make_keyed_table(
            layer: str,
            name: str,
            schema: schemas.Schema,
            merge: Callable[[DataFrame], DataFrame],
            *bucket_by: str,
        ) -> KeyedTable:
            return KeyedTable(
                make_table(layer, name, schema, bucket_by=bucket_by), merge
            )

        execution_key = "execution_name"
        self.request_messages = make_table(
            control, "request_messages", schemas.INGEST_REQUEST, file_format="json"
        )
        self.ingest_requests = make_ledger(
            "ingest_requests", schemas.NAMED_REQUESTS, execution_key
        )
        self.ignored_arrivals = make_ledger(
            "ignored_arrivals", schemas.ARRIVAL_OUTCOMES, "event_id", "record_index"
        )
        self.dead_letters = make_ledger(
            "dead_letters", schemas.DEAD_LETTERS, *schemas.MESSAGE_POSITION
        )
        self.admitted_executions = make_ledger(
            "admitted_executions", schemas.EXECUTIONS, execution_key, feeds_job=True
        )
        self.finished_executions = make_table(
            control, "finished_executions", schemas.FINISHED_EXECUTIONS
        )
        self.execution_deliveries = make_keyed_table(
            control,
            "execution_deliveries",
            schemas.EXECUTION_DELIVERIES,
            tally_deliveries,
        )
        self.watched_files = make_ledger(
            "watched_files", schemas.LISTED_FILES, "location"
        )
        self.seen_orders = make_ledger("seen_orders", schemas.SEEN_ORDERS, "order_id")
        self.order_load_dates = make_keyed_table(
            control, "order_load_dates", schemas.ORDER_LOAD_DATES, DataFrame.distinct
        )
        self.stale_dates = make_table(control, "stale_dates", schemas.STALE_DATES)
        self.last_product_orders = make_keyed_table(
            control,
            "last_product_orders",
            schemas.LAST_PRODUCT_ORDERS,
            last_product_orders,
            "product_id",
        )
        self.streamed_sales = make_table(
            control,
            "streamed_sales",
            schemas.STREAMED_SALES,
            partition_by="order_month",
            sort_by=["order_date"],
        )
        self.response_times = make_table(
            control, "response_times", schemas.RESPONSE_TIMES
        )
        self.compactions = make_table(control, "compactions", schemas.COMPACTIONS)

        make_load_date_table = partial(make_published_table, partition_by="load_date")
        optional_columns = schemas.EXTRA_FIELDS | schemas.EXECUTION_LINEAGE
        make_bronze_table = partial(
            make_load_date_table,
            bronze,
            optional_columns=optional_columns,
            feeds_job=True,
        )
        self.bronze_orders = make_bronze_table("bronze_orders", schemas.BRONZE_ORDERS)
        self.bronze_products = make_bronze_table(
            "bronze_products", schemas.BRONZE_PRODUCTS
        )
        self.bronze_tables = {
            "orders": self.bronze_orders,
            "products": self.bronze_products,
        }

        # Sorting by order date lets incremental refreshes skip row groups for unaffected dates.
        # Clustering by product improves compression, both in the files and in the Gold shuffle.
        sort_columns = ["order_date", "product_id"]
        self.curated_orders = make_load_date_table(
            silver, "curated_orders", schemas.CURATED_ORDERS, sort_by=sort_columns
        )
        self.rejected_orders = make_load_date_table(
            silver, "rejected_orders", schemas.REJECTED_ORDERS
        )
        self.rejected_products = make_load_date_table(
            silver, "rejected_products", schemas.REJECTED_PRODUCTS
        )
        self.recovered_orders = make_table(
            silver,
            "recovered_orders",
            schemas.RECOVERED_ORDERS,
            partition_by="load_date",
        )
        self.product_master = make_keyed_table(
            silver,
            "product_master",
            schemas.LATEST_PRODUCTS,
            first_products,
            "product_id",
        )
        self.latest_orders = make_keyed_table(
            silver, "latest_orders", schemas.LATEST_ORDER_DELIVERIES, latest_deliveries
        )
        self.latest_products = make_keyed_table(
            silver, "latest_products", schemas.LATEST_PRODUCTS, latest_products
        )

        make_order_date_table = partial(
            make_published_table, gold, partition_by="order_date"
        )
        self.daily_product_sales = make_order_date_table(
            "daily_product_sales", schemas.DAILY_PRODUCT_SALES
        )
        self.category_sales = make_order_date_table(
            "category_sales", schemas.CATEGORY_SALES
        )
        self.fact_sales = make_order_date_table("fact_sales", schemas.FACT_SALES)
        self.dim_date = make_published_table(gold, "dim_date", schemas.DIM_DATE)
        self.dim_product = make_published_table(
            gold, "dim_product", schemas.DIM_PRODUCT
        )
        self.current_products = make_published_table(
            gold, "dim_product_current", schemas.DIM_PRODUCT, bucket_by=["product_id"]
        )
        self.reach_sketches = make_table(gold, "reach_sketches", schemas.REACH_SKETCHES)
        self.control_totals = make_table(gold, "control_totals", schemas.CONTROL_TOTALS)
        self.model_scores = make_table(gold, "model_scores", schemas.MODEL_SCORES)

        self.audit_runs = make_table(
            gold, "audit_runs", schemas.AUDIT_RUNS, partition_by="load_date"
        )
        self.audit_documents = RunDocumentStore(
            spark, f"{gold}/{schemas.AUDIT_FOLDER}", schemas.AUDIT_DOCUMENT
        )
        self.unusable_audits = make_table(
            gold, "unusable_audits", schemas.INVALID_AUDITS
        )
        self.alerts = make_table(gold, "alerts", schemas.ALERTS)
        self.quality_reports = RunDocumentStore(
            spark, f"{gold}/{schemas.REPORT_FOLDER}", schemas.QUALITY_REPORT
        )
        # A window's row count only increases, so the record with the highest count is the latest.
        keep_latest_metrics = partial(
            keep_last, keys=["window_start"], order_by=["raw_rows"]
        )
        self.quality_windows = make_keyed_table(
            gold, "quality_windows", schemas.QUALITY_WINDOWS, keep_latest_metrics
        )
        self.request_outcomes = make_keyed_table(
            gold, "request_outcomes", schemas.REQUEST_OUTCOMES, best_outcomes
        )

        if path_overrides or seed_paths:
            raise ValueError(
                f"the lake has no table named {', '.join(path_overrides | seed_paths)}"
            )

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.control}/checkpoints/{stream_name}"

    def register_all(self) -> None:
        """Register all published tables in the catalog, for a lake populated before its database was configured."""
        for name in self.published:
            self._register(name)

    def _register(self, name: str) -> None:
        table = self.published[name]
        if not (database := self._catalog.open()):
            return
        if table.has_adopted_rows():
            # External readers see only the table's own directory, so copy the data in. That triggers registration.
            full_table = table.with_optional_columns()
            full_table.copy_in(full_table.read())
        else:
            filesystem.make_folder(self.spark, table.path)
            catalog.register(
                self.spark,
                f"{database}.{name}",
                table.path,
                table.schema,
                table.partition_by,
            )
