"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log1p

from assaylake.functions.measures import is_finite_positive, total_orders, total_sales
from assaylake.reports.customers import days_before_last_sale
from assaylake.workspace import materialize


def segment_customers(
    sales: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's recency, order count, total sales and k-means segment.

    Orders and sales are log-transformed and all three features are standardised, so that neither
    high spenders nor feature scales dominate the distances.
    """
    valid_sales = sales.filter(is_finite_positive(col("order_amount")))
    customers = materialize(
        valid_sales.groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"), total_orders(), total_sales()
        )
        .withColumn(
            "recency_days", days_before_last_sale(valid_sales, "last_order_date")
        )
        .select("customer_id", "recency_days", "total_orders", "total_sales")
    )
    rfm_array = array("recency_days", log1p("total_orders"), log1p("total_sales"))
    features = customers.withColumn("point", array_to_vector(rfm_array))
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True).fit(
        features
    )
    if not any(scaler.std):
        # K-means needs at least two distinct points.
        return customers.withColumn("segment", lit(0))
    scaled = scaler.transform(features)
    model = KMeans(
        k=num_segments, seed=seed, maxIter=40, tol=1e-2, predictionCol="segment"
    ).fit(scaled)
    return model.transform(scaled).select(*customers.columns, "segment")
