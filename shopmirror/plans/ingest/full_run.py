"""Full pipeline: snapshot the eight tables, merge the product lines and write the three reports."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmirror.functions.money import MONEY
from shopmirror.operators.merge import merge_into
from shopmirror.plans.reports.cancellations import (
    CANCELLATION_REPORT,
    cancelled_orders_by_country,
)
from shopmirror.plans.reports.revenue import REVENUE_REPORT, revenue_by_product_line
from shopmirror.plans.staff.rosters import OFFICE_ROSTER, masked_office_roster
from shopmirror.session import run_concurrently
from shopmirror.shop import (
    CANCELLED,
    PRIMARY_KEYS,
    LIVE_TABLES,
    OLD_PRODUCT_LINES,
    PRODUCT_LINES,
    REPORT_YEAR,
    ROSTER_OFFICE,
    SHIPPED,
)
from shopmirror.sources.tables import Source, open_tables
from shopmirror.storage.results import require_format
from shopmirror.storage.snapshots import SnapshotStore
from shopmirror.storage.workspace import resolve_output_folder


@dataclass(frozen=True)
class RunSettings:
    """Report filters and output format (Delta by default) for a pipeline run."""

    result_format: str | None = None
    cancelled_status: str = CANCELLED
    shipped_status: str = SHIPPED
    year: int = REPORT_YEAR
    office_code: str = ROSTER_OFFICE


def run_shop(
    spark: SparkSession,
    source: Source,
    output: str,
    settings: RunSettings = RunSettings(),
    product_lines_seed: str | None = None,
) -> DataFrame:
    """Refresh all snapshots and reports under ``output`` and return a summary of each dataset.

    Each source table is read once and the reports are built from the snapshots. Every table is
    committed atomically, so an interrupted run can safely be restarted.
    ``product_lines_seed`` names the table that seeds the product lines snapshot if none exists.
    """
    require_format(spark, settings.result_format)
    tables = open_tables(spark, source)
    store = SnapshotStore(spark, output)

    def refresh_snapshot(table: str) -> DataFrame:
        if table == PRODUCT_LINES and (
            product_lines_seed or store.snapshot(table).exists()
        ):
            snapshot = store.seed(table, lambda: tables[product_lines_seed])
            return merge_into(snapshot, tables[table], PRIMARY_KEYS[table]).rows
        return store.snapshot(table).replace(tables[table])

    snapshots = run_concurrently(spark, refresh_snapshot, LIVE_TABLES)

    reports = {
        CANCELLATION_REPORT: partial(
            cancelled_orders_by_country, status=settings.cancelled_status
        ),
        REVENUE_REPORT: partial(
            revenue_by_product_line, status=settings.shipped_status, year=settings.year
        ),
        OFFICE_ROSTER: partial(masked_office_roster, office_code=settings.office_code),
    }

    def build_report(name: str) -> DataFrame:
        return reports[name](
            spark, snapshots, output=output, result_format=settings.result_format
        )

    datasets = snapshots | run_concurrently(spark, build_report, reports)
    return reduce(
        DataFrame.unionByName,
        [_summarise_dataset(name, df) for name, df in datasets.items()],
    )


def shop_full_run(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Run the full pipeline, seeding the product lines from the source's earlier extract."""
    return run_shop(
        spark, source, resolve_output_folder(spark, output), settings, OLD_PRODUCT_LINES
    )


def _summarise_dataset(dataset: str, df: DataFrame) -> DataFrame:
    top_label = top_value = F.lit(None)
    if dataset in (CANCELLATION_REPORT, REVENUE_REPORT):
        dimension, measure = df[0], df[1]
        sort_key = F.struct(measure.isNull(), -measure, dimension.isNull(), dimension)
        top_label = F.min_by(dimension, sort_key)
        top_value = F.max(measure)
    return df.agg(
        F.lit(dataset).alias("dataset"),
        F.count("*").alias("row_count"),
        top_label.cast("string").alias("top_label"),
        top_value.cast(MONEY).alias("top_value"),
    )
