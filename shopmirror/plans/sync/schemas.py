"""Schema drift detection and schema evolution for snapshots."""

import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmirror.errors import SchemaMismatchError
from shopmirror.operators.merge import MergeResult, merge_into
from shopmirror.operators.profile import compare_columns
from shopmirror.operators.schema import require_same_columns
from shopmirror.session import run_concurrently
from shopmirror.shop import (
    CUSTOMERS,
    EMPLOYEES,
    EXTRACTS,
    PRIMARY_KEYS,
    OUTDATED_EXTRACTS,
    Shop,
)
from shopmirror.sources.tables import Source
from shopmirror.storage.snapshots import SnapshotStore
from shopmirror.storage.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def check_merge_schemas(spark: SparkSession, source: Source) -> DataFrame:
    """Compare extract and live table schemas, and report which merges would be rejected."""
    shop = Shop(spark, source)
    extracts = EXTRACTS | OUTDATED_EXTRACTS

    def check_schema(table: str) -> DataFrame:
        live_df = shop[table]
        snapshot_df = shop[extracts[table]]
        is_rejected = False
        try:
            require_same_columns(live_df, snapshot_df)
        except SchemaMismatchError as error:
            log.error("%s cannot be merged: %s", table, error)
            is_rejected = True
        comparison = compare_columns(live_df, snapshot_df).select(
            F.lit(table).alias("table_name"), "*"
        )
        return comparison.withColumn("refused", F.lit(is_rejected))

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, check_schema, extracts).values()
    )


def merge_with_schema_evolution(
    spark: SparkSession,
    source: Source,
    *,
    allow_added_columns: bool = True,
    delete_missing: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Merge customers and employees, adding new columns to their snapshots; return the customers.

    Dropped columns and type changes still fail a merge. If the employee schema is incompatible,
    that snapshot is left unchanged and the customer merge still runs.
    """
    shop = Shop(spark, source)
    store = SnapshotStore(spark, resolve_output_folder(spark, output))
    options = {
        "allow_added_columns": allow_added_columns,
        "delete_missing": delete_missing,
    }

    def merge_snapshot(table: str) -> MergeResult:
        snapshot = store.seed(table, lambda: shop[OUTDATED_EXTRACTS[table]])
        return merge_into(snapshot, shop[table], PRIMARY_KEYS[table], **options)

    try:
        merge_snapshot(EMPLOYEES)
    except SchemaMismatchError as error:
        log.error("The snapshot of %s is untouched: %s", EMPLOYEES, error)
    return replace(merge_snapshot(CUSTOMERS), rows=store[CUSTOMERS]).labelled_rows()
