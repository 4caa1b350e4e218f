"""Exact money arithmetic. Amounts use decimal types end to end."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(31,2)"


def line_amount() -> Column:
    """Return quantity times unit price for an order line, or null if either is null."""
    return F.col("quantity_ordered") * F.col("price_each")


def money_sum(amount: Column | str) -> Column:
    """Sum amounts, keeping a fixed decimal type across rollups. Return null if all are null."""
    return F.sum(amount).cast(MONEY)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace null amounts with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY)
