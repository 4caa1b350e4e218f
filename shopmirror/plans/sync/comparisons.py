"""Read-only comparisons between snapshots and their live tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmirror.operators import diff
from shopmirror.operators.schema import align_columns, union_extracts
from shopmirror.operators.skew import null_safe_join, repeat_rows, tiled_join
from shopmirror.shop import (
    PRIMARY_KEYS,
    OLD_ORDER_LINES,
    OLD_ORDERS,
    ORDER_LINES,
    ORDERS,
    Shop,
)
from shopmirror.sources.tables import Source
from shopmirror.storage.workspace import materialize


def find_changed_product_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return live product lines that are new or modified since the snapshot."""
    shop = Shop(spark, source)
    return diff.find_new_rows(shop.product_lines, shop.old_product_lines)


def changed_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return live order lines that are new or modified since the snapshot. No key is required."""
    shop = Shop(spark, source, [ORDER_LINES, OLD_ORDER_LINES])
    return diff.find_new_rows(shop.order_lines, shop.old_order_lines)


def find_superseded_snapshot_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return snapshot orders that a merge would update or delete."""
    shop = Shop(spark, source)
    return diff.find_new_rows(shop.old_orders, shop.orders)


def classify_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Label every order as inserted, updated, deleted or unchanged since the snapshot."""
    shop = Shop(spark, source, [ORDERS, OLD_ORDERS])
    return diff.classify(shop.orders, shop.old_orders, PRIMARY_KEYS[ORDERS])


def find_changed_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return an audit trail of changed order fields with their old and new values."""
    shop = Shop(spark, source)
    return diff.find_changed_fields(shop.orders, shop.old_orders, PRIMARY_KEYS[ORDERS])


def count_status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders by status transition between the snapshot and the live table."""
    shop = Shop(spark, source)
    old_orders = shop.old_orders.alias("old")
    new_orders = shop.orders.alias("new")
    presence = (
        F.when(F.col("new.order_number").isNull(), "snapshot_only")
        .when(F.col("old.order_number").isNull(), "live_only")
        .otherwise("both")
    )
    return (
        old_orders.join(
            new_orders, F.col("old.order_number") == F.col("new.order_number"), "full"
        )
        .groupBy(
            presence.alias("presence"),
            F.col("old.status").alias("old_status"),
            F.col("new.status").alias("new_status"),
        )
        .agg(F.count("*").alias("order_count"))
    )


def get_orders_before_status_change(spark: SparkSession, source: Source) -> DataFrame:
    """Return the snapshot row for each order whose status has since changed."""
    shop = Shop(spark, source)
    joined = shop.old_orders.alias("old").join(shop.orders.alias("new"), "order_number")
    return joined.filter(~F.col("old.status").eqNullSafe(F.col("new.status"))).select(
        "old.*"
    )


def find_deleted_snapshot_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return snapshot orders deleted from the source, which a live-minus-snapshot diff misses."""
    shop = Shop(spark, source)
    return shop.old_orders.join(shop.orders, PRIMARY_KEYS[ORDERS], "left_anti")


def find_unmatched_snapshot_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return snapshot orders with no live match when all columns are compared with SQL '='.

    The comparison is not null-safe, so the result includes every order containing a null as well
    as changed and deleted orders. This shows what an equivalent check in another tool would flag.
    """
    shop = Shop(spark, source)
    snapshot_df = shop.old_orders
    return snapshot_df.join(
        align_columns(shop.orders, snapshot_df), snapshot_df.columns, "left_anti"
    )


def reconcile_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Return order lines whose occurrence counts differ between the snapshot and the source."""
    shop = Shop(spark, source)
    return (
        diff.compare_row_counts(shop.order_lines, shop.old_order_lines)
        .filter(F.col("source_count") != F.col("target_count"))
        .withColumnsRenamed(
            {"source_count": "live_count", "target_count": "snapshot_count"}
        )
    )


def retained_snapshot_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return snapshot order lines whose (order, product) key still exists in the source."""
    shop = Shop(spark, source)
    keys = PRIMARY_KEYS[ORDER_LINES]
    live_keys = shop.order_lines.select(keys).dropna().distinct()
    snapshot_df = align_columns(shop.old_order_lines, shop.order_lines)
    return null_safe_join(snapshot_df, live_keys, keys, "left_semi")


def find_unmatched_snapshot_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return snapshot order lines with no live match, treating nulls as unequal.

    ``null_only`` flags rows that fail to match only because they contain a null.
    """
    shop = Shop(spark, source)
    columns = shop.order_lines.columns
    has_null = F.array_contains(F.array([F.isnull(column) for column in columns]), True)
    unmatched = (
        diff.compare_row_counts(shop.order_lines, shop.old_order_lines)
        .select(
            *columns, (F.col("source_count") > 0).alias("null_only"), "target_count"
        )
        .filter((F.col("target_count") > 0) & (has_null | ~F.col("null_only")))
    )
    return repeat_rows(unmatched, "target_count")


def join_line_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Join snapshot and live lines on (order, product), keeping quantity or price mismatches.

    Lines are deduplicated and counted before the join, then expanded afterwards, so heavily
    duplicated lines add no join cost unless they have changed. Skewed keys with many distinct
    lines are split across multiple tasks.
    """
    shop = Shop(spark, source)
    keys = PRIMARY_KEYS[ORDER_LINES]
    group_columns = [*keys, "quantity_ordered", "price_each"]

    def count_versions(lines: DataFrame, prefix: str) -> DataFrame:
        counts = materialize(lines.dropna(subset=keys).groupBy(group_columns).count())
        return counts.toDF(
            *keys, f"{prefix}_quantity", f"{prefix}_price", f"{prefix}_copies"
        )

    same_quantity = F.col("old_quantity").eqNullSafe(F.col("new_quantity"))
    same_price = F.col("old_price").eqNullSafe(F.col("new_price"))
    pair_count = (F.col("old_copies") * F.col("new_copies")).alias("pairs")
    mismatches = (
        tiled_join(
            count_versions(shop.old_order_lines, "old"),
            count_versions(shop.order_lines, "new"),
            keys,
        )
        .filter(~(same_quantity & same_price))
        .select(
            *keys, "old_quantity", "new_quantity", "old_price", "new_price", pair_count
        )
    )
    return repeat_rows(mismatches, "pairs")


def union_line_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Union the live and snapshot order lines, tagging each row with its ``origin``."""
    shop = Shop(spark, source)
    return union_extracts({"live": shop.order_lines, "snapshot": shop.old_order_lines})
