"""Jobs that create, resume and rewrite table snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmirror.operators.copying import (
    ChangeLog,
    IfExists,
    copy_point_in_time,
    copy_tables,
)
from shopmirror.operators.profile import describe_tables, null_counts
from shopmirror.operators.validation import LOADED, validate_row_keys
from shopmirror.shop import (
    PRIMARY_KEYS,
    LIVE_TABLES,
    ORDER_CHANGES,
    ORDER_LINES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    Shop,
)
from shopmirror.sources.tables import Source, Tables, open_tables
from shopmirror.storage.snapshots import SnapshotStore
from shopmirror.storage.workspace import resolve_output_folder

ORDER_LOG = ChangeLog(
    ORDER_CHANGES, ORDERS, PRIMARY_KEYS[ORDERS], followers=[ORDER_LINES]
)


def snapshot_tables(
    spark: SparkSession,
    source: Source,
    *,
    tables: Sequence[str] = LIVE_TABLES,
    output: str | None = None,
    if_exists: IfExists = "refuse",
) -> DataFrame:
    """Copy each table to a Parquet snapshot and return the snapshots' row and null counts."""
    store = SnapshotStore(spark, resolve_output_folder(spark, output))
    copy_tables(open_tables(spark, source), tables, store, if_exists=if_exists)
    return describe_tables(spark, store, tables, null_counts)


def resume_snapshots(
    spark: SparkSession,
    source: Source,
    *,
    tables: Sequence[str] = LIVE_TABLES,
    output: str | None = None,
) -> DataFrame:
    """Resume an interrupted snapshot run, skipping tables that were already fully copied."""
    store = SnapshotStore(spark, resolve_output_folder(spark, output))
    outcomes = copy_tables(open_tables(spark, source), tables, store, if_exists="keep")
    outcome_map = F.map_from_arrays(
        F.lit(list(outcomes)), F.lit(list(outcomes.values()))
    )
    outcome = outcome_map[F.col("table_name")].alias("outcome")
    return _sizes(spark, store, tables).select("table_name", outcome, "row_count")


def snapshot_one_moment(
    spark: SparkSession,
    source: Source,
    *,
    tables: Sequence[str] = LIVE_TABLES,
    log: ChangeLog = ORDER_LOG,
    since: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Snapshot a live database, with orders and order lines consistent as of one log position.

    Returns each snapshot's ``log_position`` and row count. The position is null for tables that
    the change log does not cover.
    """
    store = SnapshotStore(spark, resolve_output_folder(spark, output))
    log_position = copy_point_in_time(
        open_tables(spark, source), tables, store, log, since=since
    )
    is_covered = F.col("table_name").isin(log.table, *log.followers)
    position_col = F.when(is_covered, F.lit(log_position).cast("long")).alias(
        "log_position"
    )
    return _sizes(spark, store.last_set(), tables).select(
        "table_name", position_col, "row_count"
    )


def create_product_snapshot(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Create the products snapshot and return its rows. Fails if the snapshot already exists."""
    store = SnapshotStore(spark, resolve_output_folder(spark, output))
    return store.snapshot(PRODUCTS).create(Shop(spark, source).products)


def deduplicate_line_snapshot(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Rewrite the order lines snapshot in place, removing exact duplicate rows."""
    store = SnapshotStore(spark, resolve_output_folder(spark, output))
    snapshot = store.seed(ORDER_LINES, lambda: Shop(spark, source).old_order_lines)
    return snapshot.replace(snapshot.read().distinct())


def create_validated_payment_snapshot(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Snapshot payments, quarantining rows that violate the primary key.

    Returns each distinct row with its occurrence count (``copies``) and validation ``verdict``.
    """
    store = SnapshotStore(spark, resolve_output_folder(spark, output))
    payments = validate_row_keys(Shop(spark, source).payments, PRIMARY_KEYS[PAYMENTS])
    is_loaded = F.col("verdict") == LOADED
    store.quarantine(PAYMENTS).replace(payments.filter(~is_loaded))
    store.snapshot(PAYMENTS).replace(
        payments.filter(is_loaded).drop("copies", "verdict")
    )
    return payments


def _sizes(spark: SparkSession, snapshots: Tables, tables: Sequence[str]) -> DataFrame:
    row_count = F.count("*").alias("row_count")
    return describe_tables(spark, snapshots, tables, lambda df: df.agg(row_count))
