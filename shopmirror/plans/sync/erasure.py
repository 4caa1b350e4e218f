"""Cascading customer deletes across all stored snapshots."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmirror.operators.skew import null_safe_join
from shopmirror.session import run_concurrently
from shopmirror.shop import (
    CUSTOMERS,
    PRIMARY_KEYS,
    OLD_CUSTOMERS,
    OLD_ORDER_LINES,
    OLD_ORDERS,
    ORDER_LINES,
    ORDERS,
    PAYMENTS,
    Shop,
)
from shopmirror.sources.tables import Source
from shopmirror.storage.snapshots import Snapshot, SnapshotStore
from shopmirror.storage.workspace import Workspace, resolve_output_folder

log = logging.getLogger(__name__)

# Maps each snapshot to its seed table. Child rows are deleted before their parents, so a rerun
# after an interruption can still find all remaining rows.
_SEED_TABLES = {
    ORDER_LINES: OLD_ORDER_LINES,
    ORDERS: OLD_ORDERS,
    PAYMENTS: PAYMENTS,
    CUSTOMERS: OLD_CUSTOMERS,
}


def erase_deleted_customers(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Erase customers deleted from the source, along with their orders, lines and payments.

    Previous snapshot versions are deleted if this process wrote them. Versions from earlier runs
    are only logged and must also be deleted to complete the erasure.
    """
    shop = Shop(spark, source)
    store = SnapshotStore(spark, resolve_output_folder(spark, output))
    snapshots = run_concurrently(
        spark,
        lambda table: store.seed(table, lambda: shop[_SEED_TABLES[table]]),
        _SEED_TABLES,
    )
    with Workspace(spark) as workspace:
        deleted_customers = (
            snapshots[CUSTOMERS]
            .read()
            .join(shop.customers, PRIMARY_KEYS[CUSTOMERS], "left_anti")
        )
        customer_keys = workspace.table(
            deleted_customers.select(PRIMARY_KEYS[CUSTOMERS])
        )
        orders_to_delete = (
            snapshots[ORDERS]
            .read()
            .join(customer_keys, PRIMARY_KEYS[CUSTOMERS], "left_semi")
        )
        order_keys = workspace.table(orders_to_delete.select(PRIMARY_KEYS[ORDERS]))
        reports = [
            _erase(
                snapshots[table],
                order_keys if table == ORDER_LINES else customer_keys,
                seed_table,
            )
            for table, seed_table in _SEED_TABLES.items()
        ]
    return reduce(DataFrame.unionByName, reports)


def _erase(snapshot: Snapshot, keys_to_delete: DataFrame, table_name: str) -> DataFrame:
    df = snapshot.read()
    count_before = F.lit(df.count()).cast("long")
    if not keys_to_delete.isEmpty():
        remaining = null_safe_join(
            df, keys_to_delete, keys_to_delete.columns, "left_anti"
        )
        df = snapshot.revise(snapshot.settle(), remaining)
    for path in snapshot.trim(keep_versions=1):
        log.warning(
            "%s is from an earlier run and may hold erased rows; delete it", path
        )
    return df.agg(
        F.lit(table_name).alias("table_name"),
        count_before.alias("rows_before"),
        (count_before - F.count("*")).alias("rows_removed"),
        F.count("*").alias("rows_after"),
    )
