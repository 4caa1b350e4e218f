"""Order history, built from the live table and the changelog of subsequent changes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmirror.functions.periods import utc_timestamp_literal
from shopmirror.operators.changelog import (
    apply_changes,
    daily_net_changes,
    build_version_history,
)
from shopmirror.shop import PRIMARY_KEYS, ORDERS, Shop
from shopmirror.sources.tables import Source
from shopmirror.storage.snapshots import Snapshot
from shopmirror.storage.workspace import resolve_output_folder


def orders_as_of(
    spark: SparkSession,
    source: Source,
    *,
    moment: datetime | str = datetime(2006, 4, 16),
    output: str | None = None,
) -> DataFrame:
    """Write a separate point-in-time snapshot of the orders as of ``moment`` (UTC, exclusive)."""
    shop = Shop(spark, source)
    changes = shop.order_changes.filter(
        F.col("changed_at") < utc_timestamp_literal(moment)
    )
    orders = apply_changes(shop.orders, changes, PRIMARY_KEYS[ORDERS])
    return Snapshot(
        spark, f"{resolve_output_folder(spark, output)}/orders_as_of"
    ).replace(orders)


def order_history(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write every order version with its validity period (SCD Type 2). Reruns are idempotent."""
    shop = Shop(spark, source)
    history = build_version_history(
        shop.orders, shop.order_changes, PRIMARY_KEYS[ORDERS]
    )
    return Snapshot(
        spark, f"{resolve_output_folder(spark, output)}/order_history"
    ).replace(history)


def daily_merge_log(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Backfill missed daily merges in a single write and report the net changes for each day."""
    shop = Shop(spark, source)
    orders = shop.orders
    changes = shop.order_changes
    keys = PRIMARY_KEYS[ORDERS]
    snapshot = Snapshot(
        spark, f"{resolve_output_folder(spark, output)}/orders_caught_up"
    )
    snapshot.replace(apply_changes(orders, changes, keys))
    return daily_net_changes(orders, changes, keys).withColumnRenamed(
        "day", "merge_date"
    )
