"""Business queries over the sales report.

Grouped sums use exact decimal arithmetic (``sum`` of ``decimal(12,2)`` is
``decimal(22,2)``).  Top-k per group is a ``row_number`` window with a
``rank <= k`` filter, which Catalyst turns into a partial ``WindowGroupLimit``
before the shuffle, so a large group never travels whole.  Global shares use
a scalar subquery for the denominator rather than a join or a global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _month():
    return F.trunc("order_date", "month").alias("month")


def sales_by_region_month(report: DataFrame) -> DataFrame:
    return report.groupBy("region", _month()).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("quantity").alias("quantity"),
        F.sum("sales_amount").alias("sales_amount"),
    )


def sales_by_category_month(report: DataFrame) -> DataFrame:
    return report.groupBy("category", _month()).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").alias("quantity"),
        F.sum("sales_amount").alias("sales_amount"),
    )


def top_products_per_category(report: DataFrame, k: int = 5) -> DataFrame:
    per_product = report.groupBy("category", "product_id", "product_name").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sales_amount").alias("sales_amount")
    )
    w = Window.partitionBy("category").orderBy(F.col("sales_amount").desc(), F.col("product_id").asc())
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("category", "rank", "product_id", "product_name", "orders", "sales_amount")
    )


def customer_order_totals(report: DataFrame) -> DataFrame:
    return report.groupBy("customer_id", "customer_name", "region").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").alias("quantity"),
        F.sum("sales_amount").alias("sales_amount"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def top_customers_share(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most report rows and their share."""
    per_customer = report.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    total = per_customer.agg(F.sum("orders")).scalar()
    top = per_customer.orderBy(F.col("orders").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("orders").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(w).alias("rank"),
        "customer_id",
        "orders",
        (F.col("orders") / total).cast("double").alias("share"),
    )


def approx_distinct_customers(report: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per region and month;
    the sketches merge map-side, so no customer list is ever shuffled."""
    return report.groupBy("region", _month()).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def approx_amount_quantiles(report: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the order amount per
    category (Greenwald-Khanna summaries merged across partitions)."""
    q = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy)
    return report.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q")
    ).select(
        "category",
        "orders",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )
