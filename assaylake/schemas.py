"""Schemas for every dataset, as ordered mappings from column name to Spark SQL type.

Explicit schemas avoid an inference pass on each read, prevent type drift between deliveries and
let an empty table be read like any other.
"""

Schema = dict[str, str]


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark's readers and `CREATE TABLE`."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def select_fields(schema: Schema, *names: str) -> Schema:
    """Return the named columns of a schema, in the order given."""
    return {name: schema[name] for name in names}


def string_fields(*names: str) -> Schema:
    """Build a schema of string columns."""
    return dict.fromkeys(names, "string")


RUN_ID = string_fields("pipeline_run_id")

# Landing zone and control messages.
LANDING_FILES = {
    "object_key": "string",
    "bucket": "string",
    "modified_at": "timestamp",
    "content": "string",
}
ARRIVAL_EVENTS = {"event_id": "bigint", "event_time": "timestamp", "payload": "string"}
ARRIVAL_OUTCOMES = {"event_id": "bigint", "record_index": "int"} | string_fields(
    "bucket", "object_key", "outcome"
)
INGEST_REQUEST = string_fields(
    "source_file_path", "entity_type", "file_type", "pipeline_run_id"
)
NAMED_REQUESTS = string_fields(
    "source_file_path", "pipeline_run_id", "entity_type", "file_type", "execution_name"
)
QUEUE_BATCHES = {
    "batch_id": "bigint",
    "received_at": "timestamp",
    "records": "array<struct<message_id:string,body:string>>",
}
MESSAGE_POSITION = {"batch_id": "bigint", "record_index": "int"}
DEAD_LETTERS = (
    MESSAGE_POSITION
    | {"received_at": "timestamp"}
    | string_fields("message_id", "body", "reason")
)
EXECUTION = string_fields("execution_name", "source_file_path", "pipeline_run_id")
EXECUTIONS = (
    EXECUTION | string_fields("entity_type", "file_type") | {"received_at": "timestamp"}
)
EXECUTION_DELIVERIES = (
    EXECUTION
    | {
        "deliveries": "bigint",
        "first_received_at": "timestamp",
        "last_received_at": "timestamp",
    }
    | MESSAGE_POSITION
)
FINISHED_EXECUTIONS = (
    EXECUTION
    | string_fields("entity_type", "file_type", "status")
    | {
        "load_date": "date",
        "rows_loaded": "bigint",
        "rows_without_id": "bigint",
        "fault": "string",
    }
)
LISTED_FILES = string_fields("object_key", "location")
UNREADABLE_FILES = LISTED_FILES | string_fields("fault") | RUN_ID

# Bronze.
ORDER_KEYS = string_fields("order_id", "customer_id", "product_id")
ORDER_FIELDS = ORDER_KEYS | {
    "order_date": "string",
    "quantity": "bigint",
    "unit_price": "double",
    "order_status": "string",
}
PRODUCT_ATTRIBUTES = string_fields("product_name", "category", "brand")
PRODUCT_FIELDS = string_fields("product_id") | PRODUCT_ATTRIBUTES
ENTITY_FIELDS = {"orders": ORDER_FIELDS, "products": PRODUCT_FIELDS}
LINEAGE = {
    "source_file_name": "string",
    "ingestion_timestamp": "timestamp",
    "pipeline_run_id": "string",
    "load_date": "date",
}
BRONZE_ORDERS = ORDER_FIELDS | LINEAGE
BRONZE_PRODUCTS = PRODUCT_FIELDS | LINEAGE
# Columns that only some loads add to Bronze.
EXTRA_FIELDS = string_fields("extra_fields")
EXECUTION_LINEAGE = string_fields("execution_name")
COMPACTIONS = (
    {"table_path": "string", "load_date": "date"}
    | dict.fromkeys(
        ("files_before", "rows_before", "files_after", "rows_after"), "bigint"
    )
    | {"compacted_at": "timestamp"}
)

# Silver.
CURATED_ORDERS = (
    ORDER_KEYS
    | PRODUCT_ATTRIBUTES
    | {
        "order_timestamp": "timestamp",
        "order_date": "date",
        "quantity": "int",
        "unit_price": "double",
        "order_amount": "double",
        "order_status": "string",
        "load_date": "date",
    }
    | RUN_ID
)
QUARANTINE = (
    string_fields("raw_record", "rejection_reason", "source_file_name")
    | {"load_date": "date"}
    | RUN_ID
)
REJECTED_ORDERS = string_fields("order_id") | QUARANTINE
REJECTED_PRODUCTS = string_fields("product_id") | QUARANTINE
SEEN_ORDERS = string_fields("order_id", "batch")
ORDER_LOAD_DATES = select_fields(CURATED_ORDERS, "order_date", "load_date")
PARSED_ORDER = ORDER_KEYS | {
    "order_timestamp": "timestamp",
    "quantity": "bigint",
    "unit_price": "double",
}
ORDER_STATES = PARSED_ORDER | {
    "order_status": "string",
    "first_ingested": "timestamp",
    "last_ingested": "timestamp",
}
LATEST_ORDER_DELIVERIES = ORDER_FIELDS | select_fields(
    ORDER_STATES, "first_ingested", "last_ingested"
)
RECOVERED_ORDERS = (
    PARSED_ORDER
    | {"order_amount": "double", "order_status": "string"}
    | select_fields(LINEAGE, "source_file_name", "load_date")
)
LATEST_PRODUCTS = PRODUCT_FIELDS | select_fields(
    LINEAGE, "load_date", "source_file_name", "ingestion_timestamp"
)
STALE_DATES = {"order_date": "date"}

# Gold.
SALES_MEASURES = {
    "total_orders": "bigint",
    "total_quantity": "bigint",
    "total_sales": "double",
}
DAILY_PRODUCT_SALES = (
    select_fields(
        CURATED_ORDERS, "order_date", "product_id", "product_name", "category"
    )
    | SALES_MEASURES
    | RUN_ID
)
CATEGORY_SALES = (
    select_fields(CURATED_ORDERS, "order_date", "category") | SALES_MEASURES | RUN_ID
)
FACT_SALES = ORDER_KEYS | select_fields(
    CURATED_ORDERS, "order_date", "quantity", "unit_price", "order_amount"
)
DIM_PRODUCT = PRODUCT_FIELDS | {
    "effective_date": "date",
    "end_date": "date",
    "is_current": "boolean",
}
LAST_PRODUCT_ORDERS = PRODUCT_FIELDS | select_fields(
    CURATED_ORDERS, "load_date", "order_timestamp", "order_id"
)
DIM_DATE = {"order_date": "date", "year": "int", "month": "int", "quarter": "int"}
STREAMED_SALES = select_fields(
    CURATED_ORDERS, "order_date", "category", "order_id", "quantity", "order_amount"
) | {"order_month": "date"}
REACH_SKETCHES = {
    "order_date": "date",
    "category": "string",
    "row_count": "bigint",
    "sketch": "binary",
}
CONTROL_TOTALS = {
    "dataset": "string",
    "row_count": "bigint",
    "total_quantity": "bigint",
    "total_sales": "double",
}
MODEL_SCORES = (
    string_fields("model", "metric")
    | {"score": "double", "baseline_score": "double"}
    | RUN_ID
)

# Data quality. Each run's audit and report are stored as `<run id>.json` in these Gold folders.
AUDIT_FOLDER = "audit_json"
REPORT_FOLDER = "ai_pipeline_analysis"
AUDIT_COUNTS = dict.fromkeys(
    (
        "raw_orders_count",
        "valid_orders_count",
        "rejected_orders_count",
        "duplicate_orders_count",
    ),
    "bigint",
)
AUDIT_METRICS = AUDIT_COUNTS | {"dq_score": "double", "top_rejection_reason": "string"}
AUDIT_RUNS = (
    RUN_ID | AUDIT_COUNTS | {"audit_timestamp": "timestamp", "load_date": "date"}
)
AUDIT_DOCUMENT = RUN_ID | AUDIT_METRICS | {"load_date": "date"}
ALERTS = (
    RUN_ID
    | select_fields(
        AUDIT_METRICS,
        "raw_orders_count",
        "valid_orders_count",
        "rejected_orders_count",
        "dq_score",
    )
    | {"threshold": "int", "subject": "string", "message": "string"}
)
QUALITY_WINDOWS = {
    "window_start": "timestamp",
    "raw_rows": "bigint",
    "sound_rows": "bigint",
    "dq_score": "double",
    "alert": "boolean",
}
STORED_OBJECTS = select_fields(LANDING_FILES, "object_key", "modified_at", "content")
INVALID_AUDITS = select_fields(
    STORED_OBJECTS, "object_key", "modified_at"
) | string_fields("rejection_reason")

# Narrative reports.
REPORT_REQUESTS = (
    {"request_id": "bigint", "requested_at": "timestamp"}
    | RUN_ID
    | string_fields("audit_json_key")
)
RESPONSE_TIMES = {"response_id": "bigint", "responded_at": "timestamp"} | RUN_ID
ANALYSIS_RESPONSES = RESPONSE_TIMES | string_fields("body")
ANALYSIS = string_fields(
    "summary", "root_cause", "business_impact", "recommendation", "priority"
)
REPORT_METRICS = select_fields(
    AUDIT_METRICS, "dq_score", *AUDIT_COUNTS, "top_rejection_reason"
)
QUALITY_REPORT = RUN_ID | REPORT_METRICS | ANALYSIS
REQUEST_OUTCOMES = {
    "request_id": "bigint",
    "pipeline_run_id": "string",
    "requested_at": "timestamp",
    "status": "string",
    "response_id": "bigint",
    "latency_seconds": "double",
}
