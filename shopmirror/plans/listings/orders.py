"""Listings of orders and order lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmirror.functions.money import line_amount
from shopmirror.plans import sales
from shopmirror.shop import CANCELLED, REPORT_YEAR, SALES_TABLES, SHIPPED, Shop
from shopmirror.sources.tables import Source


def preview_orders(
    spark: SparkSession, source: Source, *, limit: int = 20
) -> DataFrame:
    """Return the first ``limit`` orders, sorted by order number for a deterministic preview."""
    return Shop(spark, source).orders.orderBy("order_number").limit(limit)


def read_order_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Read the previous orders extract, using the schema stored in its files."""
    return Shop(spark, source).old_orders


def cancelled_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return all cancelled orders."""
    return sales.filter_orders(Shop(spark, source).orders, CANCELLED)


def shipped_orders(
    spark: SparkSession, source: Source, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Return shipped orders that were placed in ``year``."""
    return sales.filter_orders(Shop(spark, source).orders, SHIPPED, year)


def find_late_shipments(
    spark: SparkSession, source: Source, *, since: date | str = date(REPORT_YEAR, 1, 1)
) -> DataFrame:
    """Return orders shipped on or after ``since`` and past their required date, with days late."""
    shipped_date = F.col("shipped_date")
    required_date = F.col("required_date")
    late_orders = Shop(spark, source).orders.filter(
        (shipped_date >= F.lit(since).cast("date")) & (shipped_date > required_date)
    )
    return late_orders.select(
        "order_number",
        required_date,
        shipped_date,
        F.datediff(shipped_date, required_date).alias("days_late"),
    )


def count_orders_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders by raw status value, exposing spelling variants that report filters miss."""
    return Shop(spark, source).orders.groupBy("status").count()


def get_cancelled_orders_with_customer(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Return the orders counted in the cancellation report, with their customer and country."""
    shop = Shop(spark, source)
    orders = sales.filter_orders(shop.orders, CANCELLED)
    customers = shop.customers
    return orders.join(
        customers, orders.customer_number == customers.customer_number
    ).select(
        "order_number",
        "order_date",
        customers.customer_number,
        "customer_name",
        "country",
    )


def compute_line_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Add the exact ``amount`` to each order line."""
    return Shop(spark, source).order_lines.withColumn("amount", line_amount())


def revenue_lines(
    spark: SparkSession, source: Source, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the order lines that feed the revenue report, with their product line and amount."""
    shop = Shop(spark, source, SALES_TABLES)
    orders = sales.filter_orders(shop.orders, SHIPPED, year)
    lines = sales.prune_order_lines(orders, shop.order_lines)
    sales_lines = sales.join_sales_lines(orders, lines, shop.listed_products)
    return sales_lines.select(
        "order_number", "order_date", "product_code", "product_line", "amount"
    )
