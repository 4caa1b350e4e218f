"""Sketch-based approximations of aggregates that would need a full shuffle to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmirror.operators import profile
from shopmirror.operators.quantiles import decimal_quantiles
from shopmirror.plans import sales
from shopmirror.shop import LIVE_TABLES, SALES_TABLES, SHIPPED, Shop
from shopmirror.sources.tables import Source, open_tables


def approx_column_profile(
    spark: SparkSession, source: Source, *, tables: Sequence[str] = LIVE_TABLES
) -> DataFrame:
    """Estimate the distinct count of every column to identify candidate merge keys."""
    source = open_tables(spark, source)
    return profile.describe_tables(spark, source, tables, profile.distinct_estimates)


def approx_buyers_per_line(
    spark: SparkSession, source: Source, *, status: str = SHIPPED
) -> DataFrame:
    """Estimate the number of distinct buyers per product line and year."""
    shop = Shop(spark, source, SALES_TABLES)
    orders = sales.filter_orders(shop.orders, status).dropna(
        subset=["order_date", "customer_number"]
    )
    return (
        sales.join_sales_lines(orders, shop.order_lines, shop.listed_products)
        .groupBy("product_line", F.year("order_date").alias("order_year"))
        .agg(
            F.count("*").alias("line_count"),
            profile.estimate_distinct(F.col("customer_number")).alias("buyer_estimate"),
        )
    )


def approx_order_value_quantiles(
    spark: SparkSession, source: Source, *, status: str = SHIPPED
) -> DataFrame:
    """Estimate the p50, p90 and p99 of shipped order values in each country."""
    shop = Shop(spark, source)
    totals = sales.compute_totals_by(shop.order_lines, "order_number")
    orders_with_totals = sales.filter_orders(shop.orders, status).join(
        totals, "order_number"
    )
    quantiles = decimal_quantiles(
        sales.with_country(orders_with_totals, shop.customers),
        ["country"],
        "revenue",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )
    return quantiles.withColumnRenamed("value_count", "order_count")


def approx_frequent_products(
    spark: SparkSession, source: Source, *, share: float = 0.001
) -> DataFrame:
    """Find the products on at least ``share`` of the order lines, with estimated line counts."""
    frequent = profile.frequent_values(
        Shop(spark, source).order_lines, "product_code", share
    )
    return frequent.toDF("product_code", "line_estimate", "total_lines")
