"""Listings of the product catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmirror.functions.custom import apply_to_column, search_key
from shopmirror.functions.money import money_sum
from shopmirror.shop import Shop
from shopmirror.sources.tables import Source
from shopmirror.storage.results import write_result
from shopmirror.storage.workspace import resolve_output_folder


def preview_products(
    spark: SparkSession, source: Source, *, limit: int = 5
) -> DataFrame:
    """Return the first ``limit`` products, sorted by product code for a deterministic preview."""
    return Shop(spark, source).products.orderBy("product_code").limit(limit)


def compute_product_margins(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's unit margin as list price minus buy price."""
    prices = Shop(spark, source).products.select(
        "product_code", "buy_price", "list_price"
    )
    return prices.withColumn("margin", F.col("list_price") - F.col("buy_price"))


def build_product_search_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize case and strip accents from each full product description for search indexing."""
    products = Shop(spark, source).products
    normalized = apply_to_column(
        products, search_key, "product_description", "search_text"
    )
    return normalized.select("product_code", "search_text")


def find_products_with_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return products that appear on at least one order line."""
    shop = Shop(spark, source)
    ordered_codes = shop.order_lines.select("product_code").distinct()
    ordered_products = shop.products.join(ordered_codes, "product_code", "left_semi")
    return ordered_products.select("product_code", "product_name", "product_line")


def write_stock_value_by_line(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    result_format: str | None = None,
) -> DataFrame:
    """Write the total stock value at buy price for each product line."""
    stock_value = money_sum(F.col("quantity_in_stock") * F.col("buy_price")).alias(
        "stock_value"
    )
    report = Shop(spark, source).products.groupBy("product_line").agg(stock_value)
    return write_result(
        report, f"{resolve_output_folder(spark, output)}/stock_value", result_format
    )
