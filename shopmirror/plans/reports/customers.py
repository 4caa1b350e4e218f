"""Reports on customer revenue, balances, receivables, cohorts and sales offices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmirror.functions.money import MONEY, money_sum, coalesce_zero
from shopmirror.functions.periods import in_year, month_index
from shopmirror.operators.ranking import desc_with_tiebreakers, top_rows
from shopmirror.operators.skew import null_safe_join, running_total
from shopmirror.plans import sales
from shopmirror.shop import CANCELLED, REPORT_YEAR, SHIPPED, Shop
from shopmirror.sources.tables import Source
from shopmirror.storage.workspace import materialize


def top_customers(
    spark: SparkSession,
    source: Source,
    *,
    limit: int = 100,
    status: str = SHIPPED,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Return the top ``limit`` customers by shipped revenue in ``year``."""
    shop = Shop(spark, source)
    orders = sales.filter_orders(shop.orders, status, year)
    customer_revenue = (
        sales.compute_customer_revenue(
            orders,
            sales.filter_priced_lines(
                sales.prune_order_lines(orders, shop.order_lines)
            ),
        )
        .join(shop.customers, "customer_number")
        .select("customer_number", "customer_name", "country", "revenue")
    )
    return top_rows(
        customer_revenue, desc_with_tiebreakers("revenue", "customer_number"), limit
    )


def compute_customer_balances(
    spark: SparkSession, source: Source, *, status: str = SHIPPED
) -> DataFrame:
    """Compute each customer's balance as shipped order revenue minus payments.

    Identical payment rows represent the same payment recorded twice, so they are deduplicated.
    """
    shop = Shop(spark, source)
    billed = sales.compute_customer_revenue(
        sales.filter_orders(shop.orders, status), shop.order_lines
    )
    payments = shop.payments.distinct()
    paid = payments.groupBy("customer_number").agg(money_sum("amount").alias("paid"))
    return (
        shop.customers.join(billed, "customer_number", "left")
        .join(paid, "customer_number", "left")
        .select(
            "customer_number",
            coalesce_zero("revenue").alias("billed"),
            coalesce_zero("paid").alias("paid"),
        )
        .withColumn("balance", (F.col("billed") - F.col("paid")).cast(MONEY))
    )


def compute_receivables_aging(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date | str = date(2006, 3, 31),
    status: str = SHIPPED,
) -> DataFrame:
    """Apply customer credit to shipped orders (FIFO) and return unpaid orders with their age.

    A customer's credit consists of their deduplicated payments and any orders with a negative
    amount. Orders with a null date are treated as the oldest.
    """
    shop = Shop(spark, source)
    amount = F.col("amount")
    orders = materialize(
        sales.filter_orders(shop.orders, status)
        .join(sales.compute_totals_by(shop.order_lines, "order_number"), "order_number")
        .select(
            "order_number",
            "customer_number",
            "order_date",
            F.col("revenue").alias("amount"),
        )
    )
    payments = shop.payments.distinct().select("customer_number", amount)
    credits = payments.union(
        orders.filter(amount < 0).select("customer_number", -amount)
    )
    credit_totals = credits.groupBy("customer_number").agg(
        money_sum(amount).alias("credit")
    )
    customers = shop.customers.select("customer_number").join(
        credit_totals, "customer_number", "left"
    )
    cumulative_billed = running_total(
        orders.filter(amount > 0),
        "customer_number",
        "order_date",
        "order_number",
        "amount",
    )
    running_balance = F.col("running_total") - F.greatest("credit", F.lit(0))
    return (
        null_safe_join(cumulative_billed, customers, ["customer_number"], "inner")
        .filter(running_balance > 0)
        .select(
            *orders.columns,
            F.least(amount, running_balance).cast(MONEY).alias("open_amount"),
            F.date_diff(F.lit(as_of).cast("date"), "order_date").alias("age_days"),
        )
    )


def build_customer_cohorts(
    spark: SparkSession, source: Source, *, status: str = SHIPPED
) -> DataFrame:
    """Group customers into cohorts by first shipped order month and aggregate monthly activity."""
    shop = Shop(spark, source)
    # Both windows have at most one row per month in each partition, so partitions stay small.
    activity = (
        sales.filter_orders(shop.orders, status)
        .dropna(subset="order_date")
        .join(
            sales.compute_totals_by(shop.order_lines, "order_number"),
            "order_number",
            "left",
        )
        .groupBy("customer_number", F.trunc("order_date", "month").alias("month"))
        .agg(F.count("*").alias("orders"), money_sum("revenue").alias("revenue"))
        .join(shop.customers, "customer_number", "left_semi")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_number"))
        )
    )
    months_since = month_index(F.col("month")) - month_index(F.col("cohort_month"))
    cohorts = activity.groupBy("cohort_month", months_since.alias("months_since")).agg(
        F.count("*").alias("active_customers"),
        F.sum("orders").alias("order_count"),
        coalesce_zero(F.sum("revenue")).alias("revenue"),
    )
    cohort_size = (
        F.max("active_customers")
        .over(Window.partitionBy("cohort_month"))
        .alias("cohort_size")
    )
    return cohorts.select(*cohorts.columns[:2], cohort_size, *cohorts.columns[2:])


def compute_revenue_by_office(
    spark: SparkSession, source: Source, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Aggregate a year's shipments, cancellations and revenue by the sales rep's office."""
    shop = Shop(spark, source)
    status = F.col("status")
    orders = shop.orders.filter(
        status.isin(SHIPPED, CANCELLED) & in_year(F.col("order_date"), year)
    )
    totals = sales.compute_totals_by(
        sales.prune_order_lines(orders, shop.order_lines), "order_number"
    )
    per_customer = (
        orders.join(totals, "order_number", "left")
        .groupBy("customer_number")
        .agg(
            F.count_if(status == SHIPPED).alias("shipped"),
            F.count_if(status == CANCELLED).alias("cancelled"),
            money_sum(F.when(status == SHIPPED, F.col("revenue"))).alias("revenue"),
        )
    )
    per_office = (
        per_customer.join(shop.customers, "customer_number")
        .join(
            shop.employees,
            F.col("sales_rep_employee_number") == F.col("employee_number"),
        )
        .groupBy("office_code")
        .agg(
            F.sum("shipped").alias("shipped_orders"),
            F.sum("cancelled").alias("cancelled_orders"),
            money_sum("revenue").alias("revenue"),
        )
    )
    offices = shop.offices.select("office_code", "country")
    return offices.join(per_office, "office_code", "left").fillna(0)
