"""Listings of customers and their payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmirror.functions.custom import TextFunction, apply_to_column, search_key
from shopmirror.functions.money import MONEY, money_sum
from shopmirror.functions.text import replace_literal, mask_middle
from shopmirror.operators.ranking import desc_with_tiebreakers
from shopmirror.plans import sales
from shopmirror.shop import SHIPPED, Shop
from shopmirror.sources.tables import Source


def apply_text_function(
    spark: SparkSession,
    source: Source,
    *,
    function: TextFunction = search_key,
    input_column: str = "customer_name",
    output_column: str = "search_key",
) -> DataFrame:
    """Apply a Python text function to a customer column; by default, build name search keys."""
    customers = Shop(spark, source).customers.select("customer_number", input_column)
    return apply_to_column(customers, function, input_column, output_column)


def mask_customer_names(spark: SparkSession, source: Source) -> DataFrame:
    """Mask all but the first and last character of each customer name."""
    masked_name = mask_middle(F.col("customer_name")).alias("masked_name")
    return Shop(spark, source).customers.select(
        "customer_number", masked_name, "country"
    )


def normalize_customer_phones(spark: SparkSession, source: Source) -> DataFrame:
    """Remove spaces from customer phone numbers."""
    normalized_phone = replace_literal(F.col("phone"), " ", "").alias("phone")
    return Shop(spark, source).customers.select("customer_number", normalized_phone)


def sort_customers_by_credit_limit(spark: SparkSession, source: Source) -> DataFrame:
    """Sort customers by credit limit in descending order, with nulls last."""
    customers = Shop(spark, source).customers
    credit_limits = customers.select("customer_number", "customer_name", "credit_limit")
    return credit_limits.orderBy(
        desc_with_tiebreakers("credit_limit", "customer_number")
    )


def find_customers_without_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers who have never placed an order."""
    shop = Shop(spark, source)
    buyers = shop.orders.select("customer_number").distinct()
    return shop.customers.join(buyers, "customer_number", "left_anti")


def enrich_payments_with_country(spark: SparkSession, source: Source) -> DataFrame:
    """Add the customer's country to each payment, dropping payments with no matching customer."""
    shop = Shop(spark, source)
    return sales.with_country(shop.payments, shop.customers)


def sum_payments_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Sum payments by month, net of refunds. Undated payments are grouped under a null month."""
    month = F.trunc("payment_date", "month").alias("payment_month")
    return (
        Shop(spark, source)
        .payments.groupBy(month)
        .agg(money_sum("amount").alias("amount"))
    )


def build_customer_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Build the customer ledger, with shipped orders as debits and distinct payments as credits."""
    shop = Shop(spark, source)
    debits = (
        sales.filter_orders(shop.orders, SHIPPED)
        .join(sales.compute_totals_by(shop.order_lines, "order_number"), "order_number")
        .select(
            "customer_number",
            F.lit("order").alias("kind"),
            F.col("order_number").cast("string").alias("document"),
            F.col("order_date").alias("entry_date"),
            F.col("revenue").alias("amount"),
        )
    )
    credits = shop.payments.distinct().select(
        "customer_number",
        F.lit("cheque").alias("kind"),
        F.col("check_number").alias("document"),
        F.col("payment_date").alias("entry_date"),
        (-F.col("amount")).cast(MONEY).alias("amount"),
    )
    return debits.unionByName(credits)
