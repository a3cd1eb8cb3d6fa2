"""Validate and deduplicate Bronze products to build the product master."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct

from assaylake import schemas
from assaylake.functions.text import normalize_text
from assaylake.functions.times import utc_date
from assaylake.operators.components import connected_components
from assaylake.operators.joins import skew_aware_join
from assaylake.operators.ranking import keep_first, keep_last
from assaylake.operators.rules import (
    ARRIVAL_ORDER,
    Rule,
    filter_accepted,
    apply_rules,
    blank_to_null,
    build_quarantine_records,
    drop_incomplete,
)


def validate_products(products: DataFrame) -> DataFrame:
    """Label every Bronze product with `NULL_<FIELD>` for its first blank field."""
    rules = [
        Rule(f"NULL_{name.upper()}", isnull(name)) for name in schemas.PRODUCT_FIELDS
    ]
    return apply_rules(blank_to_null(products, schemas.PRODUCT_FIELDS), rules)


def valid_products(products: DataFrame) -> DataFrame:
    """Return the Bronze products with all four fields populated."""
    return filter_accepted(validate_products(products))


def quarantine_products(products: DataFrame, run_id: str) -> DataFrame:
    """Build quarantine records for incomplete Bronze products, with the full row and rejection reason as JSON."""
    payload_cols = [*schemas.BRONZE_PRODUCTS, "rejection_reason"]
    return build_quarantine_records(
        validate_products(products), "product_id", payload_cols, run_id
    )


def product_deliveries(products: DataFrame) -> DataFrame:
    """Return valid products with only the lineage columns needed for ranking."""
    return valid_products(products).select(*schemas.LATEST_PRODUCTS)


def product_master(products: DataFrame) -> DataFrame:
    """Return the first valid delivery of each product, used to enrich orders."""
    return first_products(product_deliveries(products))


def first_products(deliveries: DataFrame) -> DataFrame:
    """Return the first delivery of each product."""
    return keep_first(deliveries, ["product_id"], ARRIVAL_ORDER)


def latest_products(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each product, so that corrections override earlier values."""
    return keep_last(deliveries, ["product_id"], ARRIVAL_ORDER)


def master_with_variants(products: DataFrame) -> DataFrame:
    """Return the product master with counts of valid rows and distinct variants per product."""
    variants = (
        valid_products(products)
        .groupBy(*schemas.PRODUCT_FIELDS)
        .agg(F.min(struct(*ARRIVAL_ORDER)).alias("arrival"), count("*").alias("rows"))
    )
    per_product = variants.groupBy("product_id").agg(
        F.min(struct("arrival", *schemas.PRODUCT_ATTRIBUTES)).alias("first"),
        F.sum("rows").alias("valid_rows"),
        count("*").alias("variants"),
    )
    return per_product.select("*", "first.*").select(
        *schemas.PRODUCT_FIELDS,
        "arrival.source_file_name",
        "arrival.load_date",
        "valid_rows",
        "variants",
    )


def daily_product_states(products: DataFrame) -> DataFrame:
    """Return each product's end-of-day state for every `effective_date` on which it was delivered."""
    effective_date = coalesce("load_date", utc_date("ingestion_timestamp")).alias(
        "effective_date"
    )
    order_by = ["ingestion_timestamp", "source_file_name"]
    versions = valid_products(products).select(
        *schemas.PRODUCT_FIELDS, effective_date, *order_by
    )
    return keep_last(versions, ["product_id", "effective_date"], order_by).drop(
        *order_by
    )


def find_duplicate_groups(products: DataFrame) -> DataFrame:
    """Group the ids of duplicate products, matching transitively on normalized name and brand."""
    required_cols = ["product_id", "product_name", "brand"]
    normalized = drop_incomplete(
        blank_to_null(products, required_cols), required_cols
    ).select(
        col("product_id").alias("node"),
        normalize_text("product_name").alias("name"),
        normalize_text("brand").alias("brand"),
    )
    # Linking each id to the minimum id for its name and brand gives the same components as linking all pairs.
    min_ids = normalized.groupBy("name", "brand").agg(F.min("node").alias("neighbour"))
    roots = connected_components(
        skew_aware_join(normalized, min_ids, ["name", "brand"])
    )
    members = (
        normalized.select("node")
        .distinct()
        .join(roots, "node", "left")
        .select(
            col("node").alias("product_id"), coalesce("root", "node").alias("group_id")
        )
    )
    group_sizes = roots.groupBy(col("root").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    members_with_size = skew_aware_join(members, group_sizes, ["group_id"]).fillna(
        1, ["group_size"]
    )
    return members_with_size.select("product_id", "group_id", "group_size")
