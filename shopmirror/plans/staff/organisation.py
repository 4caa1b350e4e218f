"""Jobs that traverse the employee reporting hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmirror.functions.money import MONEY, money_sum, coalesce_zero
from shopmirror.operators.hierarchy import roll_up, trace_chains
from shopmirror.plans import sales
from shopmirror.shop import REPORT_YEAR, SHIPPED, Shop
from shopmirror.sources.tables import Source


def resolve_reporting_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each employee's reporting chain to its root, detecting broken chains and cycles."""
    return trace_chains(_get_manager_edges(Shop(spark, source).employees)).select(
        F.col("node").alias("employee_number"),
        "outcome",
        F.col("top").alias("top_employee_number"),
        F.col("depth").cast("int"),
    )


def team_revenue(
    spark: SparkSession,
    source: Source,
    *,
    status: str = SHIPPED,
    year: int = REPORT_YEAR
) -> DataFrame:
    """Roll up a year's shipped revenue from each sales rep through the reporting hierarchy."""
    shop = Shop(spark, source)
    orders = sales.filter_orders(shop.orders, status, year)
    revenue_by_rep = (
        sales.compute_customer_revenue(
            orders, sales.prune_order_lines(orders, shop.order_lines)
        )
        .join(shop.customers, "customer_number")
        .groupBy(F.col("sales_rep_employee_number").alias("node"))
        .agg(money_sum("revenue").alias("value"))
    )
    edges = _get_manager_edges(shop.employees).join(revenue_by_rep, "node", "left")
    return roll_up(edges.withColumn("value", coalesce_zero("value"))).select(
        F.col("node").alias("employee_number"),
        F.col("value").alias("own_revenue"),
        F.col("size").alias("team_size"),
        F.col("total").cast(MONEY).alias("team_revenue"),
    )


def _get_manager_edges(employees: DataFrame) -> DataFrame:
    return employees.select("employee_number", "reports_to").toDF("node", "parent")
