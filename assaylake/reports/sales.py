"""Sales reports. Each takes `sales`, the curated orders that pass `operators.marts.filter_sales`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    grouping_id,
    isnotnull,
    isnull,
    lag,
    lit,
    posexplode,
    raise_error,
    rank,
    row_number,
    try_divide,
    unix_date,
    when,
)

from assaylake import schemas
from assaylake.functions.measures import (
    is_finite_positive,
    round_money,
    sales_measures,
    total_sales,
)
from assaylake.functions.times import month_start, week_start
from assaylake.operators import scd
from assaylake.operators.joins import UNKNOWN, enrich_with_defaults, skew_aware_join
from assaylake.operators.marts import fact_sales, with_date_parts
from assaylake.operators.orders import ORDER_STATUSES
from assaylake.operators.running import with_running_aggregates

# A product gets the first class whose limit exceeds the cumulative sales percentage of higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}

_TRACKED = list(schemas.PRODUCT_ATTRIBUTES)


def daily_totals(sales: DataFrame) -> DataFrame:
    """Aggregate orders, units and sales per day."""
    return sales.groupBy("order_date").agg(*sales_measures())


def star_summary(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Roll up sales by year, quarter, current category and brand; `level` is the number of grouping columns.

    A direct rollup would duplicate each fact row for every level and distinct count. Instead, each order
    or customer is counted at its first occurrence in each group, and only pre-aggregated rows are rolled up.
    """
    current = scd.get_latest_current_versions(dim_product, "product_id", _TRACKED)
    facts = enrich_with_defaults(
        with_date_parts(fact_sales(sales)),
        current,
        ["product_id"],
        ["category", "brand"],
    )
    hierarchy = ["year", "quarter", "category", "brand"]
    is_order = col("role") == 0
    sums = [
        F.sum(when(is_order, col(name))).alias(name)
        for name in ("quantity", "order_amount")
    ]
    pre_aggregated = (
        facts.select(
            "*", posexplode(array("order_id", "customer_id")).alias("role", "id")
        )
        .groupBy("role", "id", *hierarchy)
        .agg(*sums)
        .withColumn("first_from", _first_occurrence_level(["role", "id"], hierarchy))
        .groupBy("role", "first_from", *hierarchy)
        .agg(*sums, count("id").alias("ids"))
    )
    level = len(hierarchy) - bit_count(grouping_id())

    def count_distinct_ids(has_role: Column) -> Column:
        conditions = (
            has_role & (col("first_from") <= depth)
            for depth in range(len(hierarchy) + 1)
        )
        return array(
            *(F.sum(when(is_first, col("ids")).otherwise(0)) for is_first in conditions)
        )[level]

    return (
        pre_aggregated.rollup(*hierarchy)
        .agg(
            level.alias("level"),
            count_distinct_ids(is_order).alias("total_orders"),
            F.sum("quantity").alias("total_quantity"),
            total_sales(),
            count_distinct_ids(~is_order).alias("customers"),
        )
        .select("level", *hierarchy, *schemas.SALES_MEASURES, "customers")
    )


def _first_occurrence_level(keys: list[str], hierarchy: list[str]) -> Column:
    """Return the coarsest rollup level at which a row is its key's first occurrence in the group.

    Even a hot key has only one row per combination of hierarchy values.
    """
    key_window = Window.partitionBy(*keys).orderBy(*hierarchy)
    changes = (
        when(~lag(name).over(key_window).eqNullSafe(col(name)), level)
        for level, name in enumerate(hierarchy, 1)
    )
    return coalesce(when(row_number().over(key_window) == 1, 0), *changes)


def monthly_sales_point_in_time(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Aggregate monthly sales by each product's category and brand as of the order date."""
    facts = fact_sales(sales)
    versions = scd.get_versions_as_of(
        dim_product, facts, "product_id", "order_date", _TRACKED
    )
    return (
        skew_aware_join(facts, versions, ["product_id", "order_date"])
        .fillna(UNKNOWN, ["category", "brand"])
        .groupBy(month_start("order_date").alias("order_month"), "category", "brand")
        .agg(
            *sales_measures(),
            count_if(isnull("effective_date")).alias("rows_without_version"),
        )
    )


def product_trends(sales: DataFrame) -> DataFrame:
    """Compute each product's daily sales, with rolling totals for the trailing 7 days and the 7 days before.

    The window runs over daily totals, so even the best-selling product has at most one row per calendar day.
    """
    product_window = Window.partitionBy("product_id").orderBy(unix_date("order_date"))
    daily = sales.groupBy("product_id", "order_date").agg(
        F.sum("order_amount").alias("amount")
    )
    weekly = daily.select(
        "product_id",
        "order_date",
        round_money(col("amount")).alias("day_sales"),
        round_money(F.sum("amount").over(product_window.rangeBetween(-6, 0))).alias(
            "week_sales"
        ),
        round_money(
            coalesce(
                F.sum("amount").over(product_window.rangeBetween(-13, -7)), lit(0.0)
            )
        ).alias("previous_week_sales"),
    )
    return weekly.withColumn(
        "week_ratio", try_divide("week_sales", "previous_week_sales")
    )


def top_products(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by sales for each month and category.

    Spark also applies the `row_number` filter before the shuffle, so each task shuffles only its
    local top N rows per window partition.
    """
    month = month_start("order_date").alias("order_month")
    totals = sales.groupBy(month, "category", "product_id").agg(*sales_measures())
    rank_window = Window.partitionBy("order_month", "category").orderBy(
        desc("total_sales"), "product_id"
    )
    ranked = totals.withColumn("sales_rank", row_number().over(rank_window)).filter(
        col("sales_rank") <= top_n
    )
    return ranked.select(
        "order_month", "category", "sales_rank", "product_id", *schemas.SALES_MEASURES
    )


def weekly_category_performance(sales: DataFrame) -> DataFrame:
    """Compute each category's weekly sales, its share and rank within the week, and its week-over-week ratio."""
    weekly = sales.groupBy(
        week_start("order_date").alias("week_start"), "category"
    ).agg(*sales_measures())
    week_window = Window.partitionBy("week_start")
    previous_week_window = (
        Window.partitionBy("category")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly.withColumns(
        {
            "sales_share": try_divide(
                "total_sales", F.sum("total_sales").over(week_window)
            ),
            "sales_rank": rank().over(week_window.orderBy(desc("total_sales"))),
            "previous_week_ratio": try_divide(
                "total_sales", F.max("total_sales").over(previous_week_window)
            ),
        }
    )


def status_mix(sales: DataFrame) -> DataFrame:
    """Pivot daily category sales by order status and compute the cancellation rate."""
    status = col("order_status")

    def sum_sales_if(condition: Column) -> Column:
        return round_money(F.sum(when(condition, col("order_amount")).otherwise(0.0)))

    return sales.groupBy("order_date", "category").agg(
        *(
            sum_sales_if(status == name).alias(f"{name}_sales")
            for name in ORDER_STATUSES
        ),
        sum_sales_if(status.isNull() | ~status.isin(*ORDER_STATUSES)).alias(
            "other_sales"
        ),
        (count_if(status == "cancelled") / count("*")).alias("cancelled_share"),
    )


def abc_classes(sales: DataFrame) -> DataFrame:
    """Rank all products by sales and assign each its cumulative share and ABC class.

    Classification uses exact decimal cents. Total sales of 1e33 or more are too large for that and raise an error.
    """
    totals = (
        sales.filter(is_finite_positive(col("order_amount")))
        .groupBy("product_id")
        .agg(total_sales())
    )
    exact_sales = col("total_sales").try_cast("decimal(36,2)")
    ranked = with_running_aggregates(
        totals,
        {"sales_rank": lit(1), "cumulative": exact_sales},
        order_by=[desc("total_sales"), "product_id"],
    )
    grand_total = when(
        isnotnull(exact_sales) & (col("cumulative_overall") < 1e33),
        col("cumulative_overall"),
    )
    grand_total = grand_total.otherwise(
        raise_error("total sales are too large to be classed in exact cents")
    )
    preceding_sales = col("cumulative") - exact_sales
    classes = (
        when(preceding_sales * 100 < grand_total * limit, name)
        for name, limit in ABC_LIMITS.items()
    )
    return ranked.select(
        "product_id",
        "total_sales",
        "sales_rank",
        try_divide(col("cumulative").cast("double"), grand_total.cast("double")).alias(
            "cumulative_share"
        ),
        coalesce(*classes, lit("C")).alias("abc_class"),
    )


def arrival_lags(sales: DataFrame) -> DataFrame:
    """Aggregate orders by the lag in days from order date to load date, with the cumulative share at each lag."""
    lags = (
        sales.filter(isnotnull("load_date"))
        .groupBy(datediff("load_date", "order_date").alias("lag_days"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("order_date").alias("order_dates"),
            total_sales(),
        )
    )
    # An unpartitioned window is safe here: there is only one row per lag value.
    lag_window = Window.orderBy("lag_days")
    total_window = lag_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return lags.withColumn(
        "cumulative_share",
        F.sum("row_count").over(lag_window) / F.sum("row_count").over(total_window),
    )


def median_prices(priced_orders: DataFrame, min_orders: int) -> DataFrame:
    """Compute the exact median price of each product with at least `min_orders` orders.

    Spark's `median` holds all of a product's prices in one task's memory. Instead, this counts orders
    per price and uses a running count to find the one or two middle prices.
    """
    price_counts = priced_orders.groupBy("product_id", "unit_price").count()
    cumulative = with_running_aggregates(
        price_counts,
        {"up_to": col("count")},
        order_by=["unit_price"],
        by=["product_id"],
    )
    running_count = col("up_to")
    total_count = col("up_to_overall")
    is_middle_price = (2 * (running_count - col("count")) <= total_count) & (
        total_count <= 2 * running_count
    )
    middle_prices = cumulative.filter((total_count >= min_orders) & is_middle_price)
    return middle_prices.groupBy("product_id").agg(
        avg("unit_price").alias("median_price")
    )


def find_price_outliers(
    sales: DataFrame, factor: float = 10, min_orders: int = 5
) -> DataFrame:
    """Return orders priced more than `factor` times above (`HIGH`) or below (`LOW`) their product's median."""
    price = col("unit_price")
    median = col("median_price")
    priced_orders = sales.filter(is_finite_positive(price)).select(
        "order_id", "product_id", "order_date", "unit_price"
    )
    direction = when(price > median * factor, "HIGH").when(
        price * factor < median, "LOW"
    )
    return (
        skew_aware_join(
            priced_orders,
            median_prices(priced_orders, min_orders),
            ["product_id"],
            "inner",
        )
        .select(*priced_orders.columns, median, direction.alias("direction"))
        .filter(isnotnull("direction"))
    )
