"""Shared transformations for the sales reports.

The data may be skewed by order, product or customer. Where possible, rows are pre-aggregated by
the join key: partial aggregation reduces hot keys before the shuffle, and the join reuses that
partitioning. No join hints are used because all of these tables grow.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmirror.functions.money import line_amount, money_sum
from shopmirror.functions.periods import in_year
from shopmirror.operators.pruning import prune_by_key_range


def filter_orders(orders: DataFrame, status: str, year: int | None = None) -> DataFrame:
    """Filter orders by exact status and, optionally, by order year."""
    filtered = orders.filter(F.col("status") == status)
    return (
        filtered
        if year is None
        else filtered.filter(in_year(F.col("order_date"), year))
    )


def filter_priced_lines(order_lines: DataFrame) -> DataFrame:
    """Return order lines with a non-null quantity and price."""
    return order_lines.filter(
        F.col("quantity_ordered").isNotNull() & F.col("price_each").isNotNull()
    )


def prune_order_lines(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Prune the order line scan to the order number range of the given orders."""
    return prune_by_key_range(order_lines, orders, "order_number")


def with_country(df: DataFrame, customers: DataFrame, how: str = "inner") -> DataFrame:
    """Add the customer's country to each row. A left join keeps rows with no matching customer."""
    return df.join(
        customers.select("customer_number", "country"), "customer_number", how
    )


def join_sales_lines(
    orders: DataFrame, order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Join order lines to orders and products, adding order columns, product line and amount."""
    return (
        order_lines.join(orders, "order_number")
        .join(products.select("product_code", "product_line"), "product_code")
        .withColumn("amount", line_amount())
    )


def compute_totals_by(order_lines: DataFrame, key: str) -> DataFrame:
    """Aggregate order lines by ``key`` into ``line_count``, ``units`` and ``revenue``."""
    return order_lines.groupBy(key).agg(
        F.count("*").alias("line_count"),
        F.sum("quantity_ordered").alias("units"),
        money_sum(line_amount()).alias("revenue"),
    )


def compute_product_totals(
    orders: DataFrame, order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the products sold in ``orders`` with ``line_count``, ``units`` and ``revenue``."""
    matched_lines = order_lines.join(orders.select("order_number"), "order_number")
    return compute_totals_by(matched_lines, "product_code").join(
        products, "product_code"
    )


def compute_product_line_totals(
    orders: DataFrame, order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute ``line_count``, ``units`` and ``revenue`` per product line for the given orders."""
    return (
        compute_product_totals(orders, order_lines, products)
        .groupBy("product_line")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
            money_sum("revenue").alias("revenue"),
        )
    )


def compute_customer_revenue(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Compute ``revenue`` per customer number for the given orders, across all products."""
    order_totals = orders.join(
        compute_totals_by(order_lines, "order_number"), "order_number"
    )
    return order_totals.groupBy("customer_number").agg(
        money_sum("revenue").alias("revenue")
    )


def sum_by_country(
    df: DataFrame, customers: DataFrame, measures: list[str]
) -> DataFrame:
    """Sum ``measures`` by country for known customers. Null countries form their own group."""
    agg_exprs = [F.sum(measure).alias(measure) for measure in measures]
    customer_totals = df.groupBy("customer_number").agg(*agg_exprs)
    return with_country(customer_totals, customers).groupBy("country").agg(*agg_exprs)


def count_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the order ``count`` per country, excluding orders with no matching customer."""
    return sum_by_country(orders.withColumn("count", F.lit(1)), customers, ["count"])
