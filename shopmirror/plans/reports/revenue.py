"""Revenue reports for shipped orders by product line, with supporting breakdowns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmirror.functions.money import MONEY, line_amount, money_sum, coalesce_zero
from shopmirror.functions.periods import in_year, month_index
from shopmirror.operators.ranking import desc_with_tiebreakers
from shopmirror.plans import sales
from shopmirror.shop import (
    CUSTOMERS,
    EXTRACTS,
    REPORT_YEAR,
    SALES_TABLES,
    SHIPPED,
    Shop,
)
from shopmirror.sources.tables import Source
from shopmirror.storage.results import write_result, write_sorted_result
from shopmirror.storage.workspace import resolve_output_folder

REVENUE_REPORT = "revenue_product_line"


def revenue_by_product_line(
    spark: SparkSession,
    source: Source,
    *,
    status: str = SHIPPED,
    year: int = REPORT_YEAR,
    output: str | None = None,
    result_format: str | None = None,
) -> DataFrame:
    """Aggregate a year's shipped revenue by product line and write the report.

    Returns the written rows sorted by revenue in descending order, so the first row is the
    top-earning product line.
    """
    shop = Shop(spark, source, SALES_TABLES)
    report = _compute_line_totals(shop, status, year).select("product_line", "revenue")
    path = f"{resolve_output_folder(spark, output)}/{REVENUE_REPORT}"
    return write_sorted_result(
        report, desc_with_tiebreakers("revenue", "product_line"), path, result_format
    )


def top_earning_product_line(
    spark: SparkSession,
    source: Source,
    *,
    status: str = SHIPPED,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Return the product line with the highest revenue, without writing the report."""
    shop = Shop(spark, source, SALES_TABLES)
    report = _compute_line_totals(shop, status, year).select("product_line", "revenue")
    return report.orderBy(desc_with_tiebreakers("revenue", "product_line")).limit(1)


def write_best_selling_line_by_units(
    spark: SparkSession,
    source: Source,
    *,
    status: str = SHIPPED,
    year: int = REPORT_YEAR,
    output: str | None = None,
    result_format: str | None = None,
) -> DataFrame:
    """Write the units and revenue of the product line that sold the most units in a year."""
    totals = _compute_line_totals(Shop(spark, source, SALES_TABLES), status, year).drop(
        "line_count"
    )
    best_seller = totals.orderBy(desc_with_tiebreakers("units", "product_line")).limit(
        1
    )
    return write_result(
        best_seller,
        f"{resolve_output_folder(spark, output)}/best_selling_line",
        result_format,
    )


def compute_monthly_revenue_by_line(
    spark: SparkSession, source: Source, *, status: str = SHIPPED
) -> DataFrame:
    """Compute monthly, year-to-date and same-month prior-year revenue per product line."""
    shop = Shop(spark, source, SALES_TABLES)
    orders = sales.filter_orders(shop.orders, status).dropna(subset="order_date")
    monthly_revenue = (
        sales.join_sales_lines(
            orders, sales.filter_priced_lines(shop.order_lines), shop.listed_products
        )
        .groupBy("product_line", F.trunc("order_date", "month").alias("order_month"))
        .agg(money_sum("amount").alias("revenue"))
    )
    month = F.col("order_month")
    ytd_window = Window.partitionBy("product_line", F.year(month)).orderBy(month)
    prior_year_window = (
        Window.partitionBy("product_line")
        .orderBy(month_index(month))
        .rangeBetween(-12, -12)
    )
    return monthly_revenue.withColumn(
        "prior_year_revenue", F.max("revenue").over(prior_year_window)
    ).select(
        "product_line",
        "order_month",
        "revenue",
        F.sum("revenue").over(ytd_window).cast(MONEY).alias("year_to_date"),
        "prior_year_revenue",
    )


def compute_revenue_by_country_and_line(
    spark: SparkSession,
    source: Source,
    *,
    status: str = SHIPPED,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Aggregate a year's revenue by country and product line, with subtotals and a grand total.

    ``grain`` distinguishes subtotals from the null country group, which includes unknown customers.
    """
    shop = Shop(spark, source, [*SALES_TABLES, CUSTOMERS])
    orders = sales.filter_orders(shop.orders, status, year)
    lines = sales.prune_order_lines(orders, shop.order_lines)
    orders_with_country = sales.with_country(orders, shop.customers, "left")
    # Pre-aggregate because cube replicates its input for every grouping set.
    base_totals = (
        sales.join_sales_lines(orders_with_country, lines, shop.listed_products)
        .groupBy("country", "product_line")
        .agg(F.count("*").alias("line_count"), money_sum("amount").alias("revenue"))
    )
    grain = F.lit(["country_line", "country", "line", "total"])[
        F.grouping_id().cast("int")
    ]
    return (
        base_totals.cube("country", "product_line")
        .agg(
            grain.alias("grain"),
            F.sum("line_count").alias("line_count"),
            money_sum("revenue").alias("revenue"),
        )
        .select("grain", "country", "product_line", "line_count", "revenue")
    )


def revenue_exclusions(
    spark: SparkSession,
    source: Source,
    *,
    status: str = SHIPPED,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Summarize all order lines by revenue exclusion reason, or ``counted`` if included."""
    shop = Shop(spark, source, SALES_TABLES)
    orders = shop.orders.select(
        "order_number",
        F.col("status").eqNullSafe(status).alias("is_shipped"),
        in_year(F.col("order_date"), year).eqNullSafe(True).alias("is_in_year"),
    )
    product_lines = shop.product_lines.select(
        "product_line", F.lit(True).alias("is_listed")
    )
    products = (
        shop.products.join(product_lines, "product_line", "left")
        .select("product_code", "is_listed")
        .fillna(False)
    )
    reason = (
        F.when(F.col("is_shipped").isNull(), "no_order")
        .when(~F.col("is_shipped"), "not_shipped")
        .when(~F.col("is_in_year"), "other_year")
        .when(F.col("is_listed").isNull(), "no_product")
        .when(~F.col("is_listed"), "no_product_line")
        .when(
            F.col("quantity_ordered").isNull() | F.col("price_each").isNull(),
            "no_amount",
        )
        .otherwise("counted")
    )
    return (
        shop.order_lines.join(orders, "order_number", "left")
        .join(products, "product_code", "left")
        .groupBy(reason.alias("reason"))
        .agg(F.count("*").alias("line_count"), money_sum(line_amount()).alias("amount"))
    )


def compare_snapshot_and_live_revenue(
    spark: SparkSession,
    source: Source,
    *,
    status: str = SHIPPED,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Compare snapshot and live revenue by product line to measure snapshot staleness."""
    shop = Shop(spark, source, [*SALES_TABLES, *EXTRACTS.values()])
    snapshot_orders = sales.filter_orders(shop.old_orders, status, year)
    snapshot_revenue = sales.compute_product_line_totals(
        snapshot_orders,
        sales.prune_order_lines(snapshot_orders, shop.old_order_lines),
        shop.products.join(shop.old_product_lines, "product_line", "left_semi"),
    ).select("product_line", F.col("revenue").alias("old_revenue"))
    live_revenue = _compute_line_totals(shop, status, year).select(
        "product_line", F.col("revenue").alias("new_revenue")
    )
    difference = (coalesce_zero("new_revenue") - coalesce_zero("old_revenue")).cast(
        MONEY
    )
    return snapshot_revenue.join(live_revenue, "product_line", "full").withColumn(
        "difference", difference
    )


def _compute_line_totals(shop: Shop, status: str, year: int) -> DataFrame:
    orders = sales.filter_orders(shop.orders, status, year)
    lines = sales.prune_order_lines(orders, shop.order_lines)
    return sales.compute_product_line_totals(orders, lines, shop.listed_products)
