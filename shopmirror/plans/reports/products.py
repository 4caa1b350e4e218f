"""Reports on top-selling products and products frequently bought together."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmirror.operators.pairs import top_pairs
from shopmirror.plans import sales
from shopmirror.shop import REPORT_YEAR, SALES_TABLES, SHIPPED, Shop
from shopmirror.sources.tables import Source


def top_products_per_line(
    spark: SparkSession,
    source: Source,
    *,
    limit: int = 5,
    status: str = SHIPPED,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Return the top ``limit`` products by revenue in ``year`` for each product line.

    Spark applies the limit per task before the shuffle, so large product lines shuffle few rows.
    """
    shop = Shop(spark, source, SALES_TABLES)
    orders = sales.filter_orders(shop.orders, status, year)
    lines = sales.filter_priced_lines(sales.prune_order_lines(orders, shop.order_lines))
    rank_window = Window.partitionBy("product_line").orderBy(
        F.desc("revenue"), "product_code"
    )
    return (
        sales.compute_product_totals(orders, lines, shop.listed_products)
        .select("product_line", "product_code", "product_name", "units", "revenue")
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= limit)
    )


def find_top_product_pairs(
    spark: SparkSession, source: Source, *, limit: int = 100, status: str = SHIPPED
) -> DataFrame:
    """Return the product pairs that co-occur most often in shipped orders, with exact counts."""
    shop = Shop(spark, source)
    items = shop.order_lines.select("order_number", "product_code").toDF(
        "basket", "item"
    )
    baskets = sales.filter_orders(shop.orders, status).select(
        F.col("order_number").alias("basket")
    )
    pairs = top_pairs(items, baskets, limit)
    return pairs.toDF("product_a", "product_b", "order_count", "position")
