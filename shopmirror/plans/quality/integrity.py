"""Referential integrity and snapshot drift checks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmirror.operators.checksums import detect_drift
from shopmirror.operators.validation import count_orphans
from shopmirror.shop import FOREIGN_KEYS, PRIMARY_KEYS, LIVE_TABLES, Shop
from shopmirror.sources.tables import Source


def count_orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned values in every foreign key column."""
    shop = Shop(spark, source, LIVE_TABLES)
    checks = [
        count_orphans(
            shop[child], column, shop[parent], PRIMARY_KEYS[parent][0]
        ).select(
            F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), "*"
        )
        for child, column, parent in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, checks)


def detect_snapshot_drift_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Compare checksums per order date to detect drift between the snapshot and the live table.

    No order rows are shuffled, so this is a cheap check of whether a merge is needed or succeeded.
    """
    shop = Shop(spark, source)
    drift = detect_drift(shop.orders, shop.old_orders, F.to_date("order_date"))
    return drift.toDF("order_date", "live_count", "snapshot_count", "drifted")
