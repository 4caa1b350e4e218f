"""The shop's streaming jobs.

``source`` is a folder of Parquet tables, one of which keeps receiving new files. Each job processes
the files added since its last run with the same ``output``, and returns the stored table. Late data
is never dropped, and the result doesn't depend on arrival order.
"""

from datetime import timedelta
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmirror.errors import SourceError
from shopmirror.functions.money import MONEY
from shopmirror.functions.periods import hour_start
from shopmirror.operators.changelog import DELETE_OP, INSERT_OP, UPDATE_OP
from shopmirror.operators.pruning import prune_by_key_range
from shopmirror.operators.totals import add_to_totals
from shopmirror.plans import sales
from shopmirror.plans.staff.rosters import with_masked_email
from shopmirror.shop import (
    CANCELLED,
    EMPLOYEES,
    ORDER_CHANGES,
    ORDER_LINES,
    PAYMENTS,
    REPORT_YEAR,
    ROSTER_OFFICE,
    SHIPPED,
    Shop,
)
from shopmirror.sources.arrivals import FILES_PER_BATCH, read_file_stream
from shopmirror.sources.tables import ParquetFolder
from shopmirror.storage.snapshots import Snapshot, SnapshotStore
from shopmirror.storage.workspace import resolve_output_folder
from shopmirror.streaming.deliveries import deduplicate_stream, state_on_disk
from shopmirror.streaming.replica import Replica
from shopmirror.streaming.sinks import (
    append_to,
    run_available_now,
    foreach_batch,
    accumulate_totals,
)

SCHEMAS = {
    EMPLOYEES: """
        employee_number bigint, last_name string, first_name string, extension string,
        email string, office_code string, reports_to bigint, job_title string""",
    ORDER_CHANGES: """
        change_id bigint, changed_at timestamp_ntz, published_at timestamp_ntz, op string,
        order_number bigint, order_date date, required_date date, shipped_date date,
        status string, comments string, customer_number bigint""",
    ORDER_LINES: """
        order_number bigint, product_code string, quantity_ordered int,
        price_each decimal(10,2), order_line_number int""",
    PAYMENTS: """
        customer_number bigint, check_number string, payment_date date, amount decimal(10,2)""",
}


def stream_append_snapshot(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append new payment files to the payments snapshot instead of doing a full reload."""
    path = f"{resolve_output_folder(spark, output)}/streamed_payments"
    payments_df = _read_table_stream(spark, source, PAYMENTS, files_per_batch)
    run_available_now(append_to(payments_df, path))
    return spark.read.schema(payments_df.schema).parquet(path)


def stream_masked_roster(
    spark: SparkSession,
    source: str,
    *,
    office_code: str = ROSTER_OFFICE,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append new employees to an office's roster, masking emails before they are stored."""
    path = f"{resolve_output_folder(spark, output)}/streamed_roster"
    roster_df = (
        with_masked_email(_read_table_stream(spark, source, EMPLOYEES, files_per_batch))
        .filter(F.col("office_code") == office_code)
        .select("employee_number", "first_name", "last_name", "masked_email")
    )
    run_available_now(append_to(roster_df, path))
    return spark.read.schema(roster_df.schema).parquet(path)


def stream_merge_orders(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Merge a CDC stream of inserts, updates and deletes into the orders snapshot."""
    snapshot = Snapshot(
        spark, f"{resolve_output_folder(spark, output)}/streamed_orders"
    )
    replica = Replica(snapshot, "order_number").seed(Shop(spark, source).orders)
    changes_df = _read_table_stream(spark, source, ORDER_CHANGES, files_per_batch)
    run_available_now(
        foreach_batch(changes_df, snapshot, lambda df, _: replica.apply(df))
    )
    return replica.fold()


def stream_cancelled_by_country(
    spark: SparkSession,
    source: str,
    *,
    status: str = CANCELLED,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update cancellation counts by country as orders are cancelled, reinstated or reassigned.

    Only the order and customer numbers of cancelled orders are tracked, and each micro-batch applies
    its net change to the report. The CDC stream doesn't capture customers who moved or were deleted
    since the last run, so each run first recomputes the report against the current customers.
    """
    shop = Shop(spark, source)
    store = SnapshotStore(spark, resolve_output_folder(spark, output))
    tracked_cols = ["order_number", "customer_number"]
    cancelled_replica = Replica(
        store.snapshot("streamed_cancelled_orders"), "order_number"
    )
    cancelled_replica.seed(
        sales.filter_orders(shop.orders, status).select(tracked_cols)
    )
    report = store.snapshot("streamed_cancellations")
    report.replace(sales.count_by_country(cancelled_replica.rows(), shop.customers))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def update_report(before_df: DataFrame, after_df: DataFrame) -> None:
            retractions_df = before_df.withColumn("count", F.lit(-1))
            deltas_df = after_df.withColumn("count", F.lit(1)).unionByName(
                retractions_df
            )
            net_deltas_df = sales.sum_by_country(deltas_df, shop.customers, ["count"])
            add_to_totals(report, net_deltas_df, ["country"], "count", batch_id)

        cancelled_replica.apply(batch_df, before_write=update_report)

    # The replica holds only cancelled orders, so treat a change to any other status as a delete.
    op = F.when(F.col("status") == status, F.col("op")).otherwise(DELETE_OP).alias("op")
    changes_df = _read_table_stream(spark, source, ORDER_CHANGES, files_per_batch)
    run_available_now(
        foreach_batch(
            changes_df.select("change_id", op, *tracked_cols), report, process_batch
        )
    )
    cancelled_replica.fold()
    return report.read()


def stream_revenue_by_product_line(
    spark: SparkSession,
    source: str,
    *,
    status: str = SHIPPED,
    year: int = REPORT_YEAR,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update a year's revenue by product line as order lines arrive."""
    shop = Shop(spark, source)
    orders_df = sales.filter_orders(shop.orders, status, year)
    products_df = shop.listed_products

    def aggregate_batch(lines_df: DataFrame) -> DataFrame:
        pruned_orders_df = prune_by_key_range(orders_df, lines_df, "order_number")
        return sales.compute_product_line_totals(
            pruned_orders_df, lines_df, products_df
        ).drop("units")

    report = SnapshotStore(spark, resolve_output_folder(spark, output)).seed_empty(
        "streamed_revenue", f"product_line string, line_count bigint, revenue {MONEY}"
    )
    order_lines_df = _read_table_stream(
        spark, source, ORDER_LINES, files_per_batch
    ).drop("order_line_number")
    run_available_now(
        accumulate_totals(
            order_lines_df, report, aggregate_batch, ["product_line"], "line_count"
        )
    )
    return report.read()


def stream_hourly_changes(
    spark: SparkSession,
    source: str,
    *,
    late_after_minutes: float = 10.0,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count inserts, updates, deletes and late changes per hour of commit time."""
    op = F.col("op")
    delay = F.col("published_at") - F.col("changed_at")
    changes_df = _read_table_stream(
        spark, source, ORDER_CHANGES, files_per_batch
    ).select(
        "change_id",
        op,
        hour_start(F.col("changed_at")).alias("hour_start"),
        (delay > F.lit(timedelta(minutes=late_after_minutes))).alias("is_late"),
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("hour_start").agg(
            F.count("*").alias("change_count"),
            F.count_if(op == INSERT_OP).alias("inserts"),
            F.count_if(op == UPDATE_OP).alias("updates"),
            F.count_if(op == DELETE_OP).alias("deletes"),
            F.count_if("is_late").alias("late_count"),
        )

    hourly_totals = SnapshotStore(
        spark, resolve_output_folder(spark, output)
    ).seed_empty(
        "streamed_hourly_changes",
        """hour_start timestamp_ntz, change_count bigint, inserts bigint, updates bigint,
           deletes bigint, late_count bigint""",
    )
    deduplicated_df = deduplicate_stream(changes_df, "change_id")
    writer = accumulate_totals(
        deduplicated_df, hourly_totals, aggregate_batch, ["hour_start"], "change_count"
    )
    with state_on_disk(spark):
        run_available_now(writer)
    return hourly_totals.read()


def _read_table_stream(
    spark: SparkSession, source: str, table: str, files_per_batch: int
) -> DataFrame:
    if not isinstance(source, str | PathLike):
        raise SourceError("A streaming job needs a folder as its source")
    path = ParquetFolder(spark, source).path(table)
    return read_file_stream(spark, path, SCHEMAS[table], files_per_batch)
