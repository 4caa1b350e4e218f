"""Monthly revenue forecast per product line.

Revenue is noisy because one bulk order can multiply a product line's monthly total. Trend and
seasonality are therefore fitted on shop-wide order counts, then scaled by each product line's
typical revenue per shop-wide order. The full history is used, with older and lower-volume months
down-weighted.
"""

from datetime import date
from math import inf

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmirror.functions.periods import month_index
from shopmirror.plans import sales
from shopmirror.shop import SALES_TABLES, SHIPPED, Shop
from shopmirror.sources.tables import Source
from shopmirror.storage.workspace import materialize

HALF_LIFE_MONTHS = 12.0

_FIT_ITERATIONS = 25
# Regularization strengths that shrink a short history towards zero trend and no seasonality.
_TREND_PRIOR = 3.0
_SEASONALITY_PRIOR = 0.01


def forecast_line_revenue(
    spark: SparkSession,
    source: Source,
    *,
    first_month: date | str = date(2005, 10, 1),
    months: int = 3,
    status: str = SHIPPED,
    half_life: float = HALF_LIFE_MONTHS,
) -> DataFrame:
    """Forecast each product line's shipped revenue from the orders dated before ``first_month``.

    Monthly weights decay exponentially with age, halving every ``half_life`` months.
    """
    shop = Shop(spark, source, SALES_TABLES)
    forecast_start = F.trunc(F.lit(first_month).cast("date"), "month")
    order_date = F.col("order_date")
    age = month_index(forecast_start) - month_index(order_date)
    orders = (
        sales.filter_orders(shop.orders, status)
        .filter(order_date < forecast_start)
        .withColumn("age", age)
    )

    # Only one count per month is collected to the driver.
    volumes = materialize(orders.groupBy("age").agg(F.count("*").alias("volume")))
    volume_by_age = dict(volumes.collect())
    history = [
        volume_by_age.get(months_ago, 0)
        for months_ago in range(max(volume_by_age, default=0), 0, -1)
    ]
    revenue_per_order = _estimate_revenue_per_order(shop, orders, volumes, half_life)
    volume_forecast = F.posexplode(
        F.lit(forecast_series(history, months, half_life))
    ).alias("step", "volume")
    return (
        shop.product_lines.join(revenue_per_order, "product_line", "left")
        .select("product_line", "usual_yield", volume_forecast)
        .select(
            "product_line",
            F.add_months(forecast_start, F.col("step")).alias("forecast_month"),
            F.greatest(F.col("usual_yield") * F.col("volume"), F.lit(0.0)).alias(
                "forecast"
            ),
        )
    )


def _estimate_revenue_per_order(
    shop: Shop, orders: DataFrame, volumes: DataFrame, half_life: float
) -> DataFrame:
    """Estimate each product line's revenue per shop-wide order as a weighted mean over months.

    Months are weighted by order volume and recency. Months with sales are winsorized at the product
    line's first and third quartiles to limit the effect of bulk orders; the others count as 0.
    """
    weighted_volumes = volumes.withColumn(
        "weight", F.col("volume") * 0.5 ** (F.col("age") / half_life)
    )
    monthly_revenue = (
        sales.join_sales_lines(
            orders, sales.filter_priced_lines(shop.order_lines), shop.listed_products
        )
        .groupBy("product_line", "age")
        .agg(F.sum("amount").cast("double").alias("revenue"))
        .join(weighted_volumes, "age")
    )
    revenue_per_order = F.col("revenue") / F.col("volume")
    # Window partitions hold only one row per month. Ordering makes the sum below deterministic.
    product_line_window = (
        Window.partitionBy("product_line").orderBy("age").rowsBetween(-inf, inf)
    )
    quartiles = F.percentile(revenue_per_order, [0.25, 0.75]).over(product_line_window)
    winsorized = F.least(F.greatest(revenue_per_order, quartiles[0]), quartiles[1])
    return (
        monthly_revenue.select(
            "product_line", (winsorized * F.col("weight")).alias("share")
        )
        .groupBy("product_line")
        .agg(F.sum("share").alias("total"))
        .withColumn(
            "usual_yield",
            F.try_divide("total", weighted_volumes.agg(F.sum("weight")).scalar()),
        )
    )


def forecast_series(
    history: list[float], months: int, half_life: float = HALF_LIFE_MONTHS
) -> list[float]:
    """Forecast a monthly series using a linear trend with multiplicative seasonality.

    Leading months with very low volume get near-zero weight. The shorter the history, the more
    the forecast shrinks towards its mean.
    """
    series = np.array(history, dtype=float)
    if not series.any():
        return [0.0] * months
    steps = np.arange(-len(series), 0)
    typical_value = np.average(series, weights=series)
    ramp_up_weights = (
        np.minimum(4 * np.maximum.accumulate(series) / typical_value, 1) ** 2
    )
    weights = ramp_up_weights * 0.5 ** (-steps / half_life)

    calendar_month = steps % 12
    seasonality = np.ones(12)
    for _ in range(_FIT_ITERATIONS):
        design_matrix = seasonality[calendar_month] * np.stack(
            [np.ones(len(steps)), steps]
        )
        normal_matrix = (weights * design_matrix) @ design_matrix.T + np.diag(
            [0, _TREND_PRIOR]
        )
        level, slope = np.linalg.lstsq(
            normal_matrix, (weights * design_matrix) @ series
        )[0]
        observed, expected = (
            np.bincount(calendar_month, weights * values, 12)
            + _SEASONALITY_PRIOR * typical_value
            for values in (series, np.maximum(level + slope * steps, 0))
        )
        seasonality = observed / expected
    future_steps = np.arange(months)
    return (
        np.maximum(level + slope * future_steps, 0) * seasonality[future_steps % 12]
    ).tolist()
