"""Reports at order and order line grain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmirror.functions.money import line_amount
from shopmirror.operators.ranking import desc_with_tiebreakers, with_position
from shopmirror.operators.skew import (
    expand_runs,
    compress_duplicates,
    find_hot_values,
    salted_join,
)
from shopmirror.plans import sales
from shopmirror.shop import Shop
from shopmirror.sources.tables import Source
from shopmirror.storage.snapshots import Partitioning, Snapshot
from shopmirror.storage.workspace import resolve_output_folder

FACT_TABLE = "order_line_facts"


def rank_orders_by_value(spark: SparkSession, source: Source) -> DataFrame:
    """Rank orders by total value in descending order.

    The rank is in the ``position`` column; row order is not guaranteed.
    """
    shop = Shop(spark, source)
    totals = sales.compute_totals_by(shop.order_lines, "order_number")
    orders_with_totals = (
        shop.orders.join(totals, "order_number", "left")
        .select("order_number", "line_count", F.col("revenue").alias("order_value"))
        .fillna({"line_count": 0})
    )
    return with_position(
        orders_with_totals, desc_with_tiebreakers("order_value", "order_number")
    )


def order_line_facts(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write a denormalized fact table of order lines with order, product line, country and amount.

    Partitioned by year: ``Snapshot(spark, path).read(partitions=[2005])`` reads one partition.
    The join and the write run in the same stage, so hot order and product keys are salted to avoid
    skew. Duplicate lines would share a salt, so they are compressed into runs that are salted
    separately. Enough duplicates to cause skew make both keys hot, so only lines with both a hot
    order and a hot product are compressed.
    """
    shop = Shop(spark, source)
    orders = sales.with_country(shop.orders, shop.customers, "left")
    lines = shop.order_lines
    # Join orders last to avoid shuffling their four columns once per order line.
    lookups = {"product_code": shop.listed_products, "order_number": orders}
    hot_values = find_hot_values(lines, list(lookups))
    is_hot_product, is_hot_order = (F.col(key).isin(hot_values[key]) for key in lookups)
    compressed_lines = joined = compress_duplicates(
        lines, is_hot_product & is_hot_order
    )
    for key, lookup in lookups.items():
        joined = salted_join(
            joined, lookup, key, hot_values[key], spread_by=compressed_lines.columns
        )
    facts = expand_runs(joined).select(
        "order_number",
        "order_line_number",
        "order_date",
        F.year("order_date").alias("order_year"),
        "status",
        "customer_number",
        "country",
        "product_code",
        "product_line",
        "quantity_ordered",
        "price_each",
        line_amount().alias("amount"),
    )
    snapshot = Snapshot(spark, f"{resolve_output_folder(spark, output)}/{FACT_TABLE}")
    return snapshot.replace(facts, Partitioning("year", "order_year", gather=False))
