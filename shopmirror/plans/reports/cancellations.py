"""Reports on order cancellations by country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmirror.operators.diff import compare_row_counts
from shopmirror.operators.ranking import desc_with_tiebreakers, with_position
from shopmirror.operators.totals import add_to_totals, get_last_applied_step
from shopmirror.plans import sales
from shopmirror.shop import CANCELLED, CUSTOMERS, ORDERS, Shop
from shopmirror.sources.tables import Source
from shopmirror.storage.results import write_result, write_sorted_result
from shopmirror.storage.snapshots import SnapshotStore
from shopmirror.storage.workspace import materialize, resolve_output_folder

CANCELLATION_REPORT = "cancelled_count_by_country"
REFRESHED_REPORT = "refreshed_cancellations"


def cancelled_orders_by_country(
    spark: SparkSession,
    source: Source,
    *,
    status: str = CANCELLED,
    output: str | None = None,
    result_format: str | None = None,
) -> DataFrame:
    """Count cancelled orders per customer country and write the report.

    Returns the written rows sorted by count in descending order, so the first row is the country
    with the most cancellations.
    """
    report = _counts(spark, source, status)
    path = f"{resolve_output_folder(spark, output)}/{CANCELLATION_REPORT}"
    return write_sorted_result(
        report, desc_with_tiebreakers("count", "country"), path, result_format
    )


def get_top_country_by_cancellations(
    spark: SparkSession, source: Source, *, status: str = CANCELLED
) -> DataFrame:
    """Return the country with the most cancelled orders, without writing a report."""
    return (
        _counts(spark, source, status)
        .orderBy(desc_with_tiebreakers("count", "country"))
        .limit(1)
    )


def cancelled_items_by_country(
    spark: SparkSession,
    source: Source,
    *,
    status: str = CANCELLED,
    output: str | None = None,
    result_format: str | None = None,
) -> DataFrame:
    """Rank countries by total units in cancelled orders and write the report."""
    shop = Shop(spark, source)
    per_order = (
        sales.filter_orders(shop.orders, status)
        .join(sales.compute_totals_by(shop.order_lines, "order_number"), "order_number")
        .withColumns({"order_count": F.lit(1), "item_count": F.col("units")})
    )
    measures = ["order_count", "line_count", "item_count"]
    per_country = sales.sum_by_country(per_order, shop.customers, measures)
    ranked = with_position(per_country, desc_with_tiebreakers("item_count", "country"))
    report = ranked.withColumn("position", F.col("position").cast("int"))
    path = f"{resolve_output_folder(spark, output)}/cancelled_items_by_country"
    return write_result(report, path, result_format).orderBy("position")


def compute_cancellation_rate_by_year(
    spark: SparkSession, source: Source, *, status: str = CANCELLED
) -> DataFrame:
    """Compute the cancellation rate per country and year, to normalize for order volume."""
    shop = Shop(spark, source)
    per_customer = shop.orders.groupBy(
        "customer_number", F.year("order_date").alias("order_year")
    ).agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("status") == status).alias("cancelled"),
    )
    return (
        sales.with_country(per_customer, shop.customers)
        .groupBy("country", "order_year")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("cancelled").alias("cancelled_count"),
        )
        .withColumn(
            "cancellation_rate", F.col("cancelled_count") / F.col("order_count")
        )
    )


def refresh_cancellation_report(
    spark: SparkSession,
    source: Source,
    *,
    status: str = CANCELLED,
    output: str | None = None,
) -> DataFrame:
    """Incrementally refresh the stored cancellation report from orders changed since the last run.

    Returns the old, added, removed and new counts per country. The first run seeds the report from
    the previous orders extract. The report tracks the last applied version of the cancelled orders
    snapshot, so reruns and restarts are idempotent. Each order is stored with the country it was
    counted under, and is subtracted from that country even if its customer has since moved or been
    deleted.
    """
    shop = Shop(spark, source)
    store = SnapshotStore(spark, resolve_output_folder(spark, output))
    # Retain all versions so the last applied one survives any number of interrupted runs.
    state_store = SnapshotStore(spark, store.root, keep_versions=None)

    def select_cancellations(orders: DataFrame) -> DataFrame:
        with_country = sales.with_country(
            sales.filter_orders(orders, status), shop.customers
        )
        return with_country.select("order_number", "country")

    state = state_store.seed(
        "counted_cancellations", lambda: select_cancellations(shop.old_orders)
    )
    report = store.seed(
        REFRESHED_REPORT, lambda: state.read().groupBy("country").count()
    )
    old_report_version = report.version()
    last_applied_version = state.version(get_last_applied_step(report) or 1)
    current_orders = state.replace(select_cancellations(shop.orders))
    changes = materialize(
        _count_changes_by_country(current_orders, state.read(last_applied_version))
    )
    deltas = changes.select(
        "country", (F.col("added") - F.col("removed")).alias("count")
    )
    add_to_totals(report, deltas, ["country"], "count", step=state.version().number)
    state.trim(keep_versions=1)

    old_counts = report.read(old_report_version).toDF("country", "old_count")
    measures = ["old_count", "added", "removed", "new_count"]
    return (
        old_counts.unionByName(changes, allowMissingColumns=True)
        .unionByName(
            report.read().toDF("country", "new_count"), allowMissingColumns=True
        )
        .groupBy("country")
        .agg(*[F.sum(measure).alias(measure) for measure in measures])
        .fillna(0)
    )


def _counts(spark: SparkSession, source: Source, status: str) -> DataFrame:
    shop = Shop(spark, source, [ORDERS, CUSTOMERS])
    return sales.count_by_country(
        sales.filter_orders(shop.orders, status), shop.customers
    )


def _count_changes_by_country(
    current_orders: DataFrame, previous_orders: DataFrame
) -> DataFrame:
    """Count the orders ``added`` and ``removed`` per country between two snapshot versions."""
    delta = F.col("source_count") - F.col("target_count")
    changed = (
        compare_row_counts(current_orders, previous_orders)
        .filter(delta != 0)
        .groupBy("country")
    )
    return changed.agg(
        F.count_if(delta > 0).alias("added"), F.count_if(delta < 0).alias("removed")
    )
