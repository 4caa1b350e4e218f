"""Jobs that merge live tables into their stored snapshots.

If ``output`` has no snapshot yet, the job seeds one from the source's earlier extract of the
table. Subsequent runs with the same ``output`` merge into the existing snapshot.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmirror.errors import DuplicateKeyError
from shopmirror.operators.copying import copy_incremental
from shopmirror.operators.diff import find_duplicate_keys
from shopmirror.operators.merge import merge_into, merge_tables, merge_with_quarantine
from shopmirror.operators.schema import union_extracts
from shopmirror.session import run_concurrently
from shopmirror.shop import (
    EXTRACTS,
    PRIMARY_KEYS,
    ORDER_LINES,
    ORDERS,
    PRODUCT_LINES,
    Shop,
)
from shopmirror.sources.tables import Source, open_tables
from shopmirror.storage.snapshots import Partitioning, Snapshot, SnapshotStore
from shopmirror.storage.workspace import resolve_output_folder

log = logging.getLogger(__name__)

ORDERS_BY_MONTH = f"{ORDERS}_by_month"
BY_MONTH = Partitioning("order_month", "trunc(order_date, 'month')")


def merge_table(
    spark: SparkSession,
    source: Source,
    table: str,
    keys: list[str],
    path: str,
    **options: object,
) -> DataFrame:
    """Merge a source table into the snapshot at ``path``, matching on ``keys``.

    Returns the reloaded snapshot rows and the deleted rows, each with its ``change_type``.
    ``options`` are passed to ``merge_into``.
    """
    result = merge_into(
        Snapshot(spark, path), open_tables(spark, source)[table], keys, **options
    )
    log.info("Merged %s into %s: %s", table, path, result.counts)
    return result.labelled_rows().unionByName(result.deleted_rows())


def merge_product_lines(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Merge the live product lines into their snapshot and return its rows with change types."""
    shop, store = _open(spark, source, output)
    snapshot = store.seed(PRODUCT_LINES, lambda: shop.old_product_lines)
    return merge_into(
        snapshot, shop.product_lines, PRIMARY_KEYS[PRODUCT_LINES]
    ).labelled_rows()


def merge_mirror(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Sync the order snapshot with the live table by applying inserts, updates and deletes."""
    shop, store = _open(spark, source, output)
    snapshot = store.seed(ORDERS, lambda: shop.old_orders)
    return merge_into(snapshot, shop.orders, PRIMARY_KEYS[ORDERS]).labelled_rows()


def upsert_orders(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Upsert live orders into the snapshot, retaining orders deleted from the source."""
    shop, store = _open(spark, source, output)
    snapshot = store.seed(ORDERS, lambda: shop.old_orders)
    return merge_into(
        snapshot, shop.orders, PRIMARY_KEYS[ORDERS], delete_missing=False
    ).labelled_rows()


def append_new_orders(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Append new orders to the snapshot, using its maximum order number as the high-water mark.

    Only new orders are read from the source, so this is cheap to run between merges. Updates and
    deletes are not captured.
    """
    shop, store = _open(spark, source, output)
    snapshot = store.seed(ORDERS, lambda: shop.old_orders)
    return copy_incremental(snapshot, shop.orders, "order_number")


def merge_with_key_check(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Merge the order lines only if their keys are unique, and return any duplicate keys."""
    shop, store = _open(spark, source, output)
    snapshot = store.seed(ORDER_LINES, lambda: shop.old_order_lines)
    live_df = shop.order_lines
    snapshot_df = snapshot.read()
    keys = PRIMARY_KEYS[ORDER_LINES]
    try:
        merge_into(snapshot, live_df, keys)
    except DuplicateKeyError as error:
        log.error("%s; %s is untouched", error, snapshot.path)
        return error.faults
    return find_duplicate_keys(live_df, snapshot_df, keys).limit(0)


def merge_on_composite_key(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Merge the order lines on (order, product), quarantining keys with conflicting lines."""
    shop, store = _open(spark, source, output)
    snapshot = store.seed(ORDER_LINES, lambda: shop.old_order_lines)
    quarantine = store.quarantine(ORDER_LINES)
    result = merge_with_quarantine(
        snapshot, shop.order_lines, PRIMARY_KEYS[ORDER_LINES], quarantine
    )
    return result.labelled_rows().select(*shop.order_lines.columns, "change_type")


def merge_changed_months(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Merge into an order snapshot partitioned by month, rewriting only changed partitions."""
    shop, store = _open(spark, source, output)
    snapshot = store.seed(ORDERS_BY_MONTH, lambda: shop.old_orders, BY_MONTH)
    previous_version = snapshot.version()
    result = merge_into(snapshot, shop.orders, PRIMARY_KEYS[ORDERS])
    month = F.col("order_month").cast("string")
    changed_partitions = F.lit(result.touched_partitions).cast("array<string>")
    return (
        union_extracts(
            {"before": snapshot.read(previous_version), "after": result.rows}
        )
        .groupBy(BY_MONTH.value.alias("order_month"))
        .agg(
            F.count_if(F.col("origin") == "before").alias("rows_before"),
            F.count_if(F.col("origin") == "after").alias("rows_after"),
        )
        .withColumn(
            "rewritten",
            F.exists(changed_partitions, lambda value: value.eqNullSafe(month)),
        )
    )


def sync_all_snapshots(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Merge product lines, orders and order lines on their keys and return a per-table report."""
    shop, store = _open(spark, source, output)

    def seed_snapshot(table: str) -> None:
        store.seed(table, lambda: shop[EXTRACTS[table]])

    run_concurrently(spark, seed_snapshot, EXTRACTS)
    return merge_tables(shop, {table: PRIMARY_KEYS[table] for table in EXTRACTS}, store)


def _open(
    spark: SparkSession, source: Source, output: str | None
) -> tuple[Shop, SnapshotStore]:
    return Shop(spark, source), SnapshotStore(
        spark, resolve_output_folder(spark, output)
    )
