"""Order cancellation risk, predicted by logistic regression on historical orders.

All features are available at order time: lead time, order value, the customer's credit limit, and
the historical cancellation rates of the customer and their country.
"""

from datetime import date
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmirror.operators.skew import null_safe_join
from shopmirror.plans import sales
from shopmirror.shop import CANCELLED, Shop
from shopmirror.sources.tables import Source
from shopmirror.storage.workspace import materialize

_NUMERIC_FEATURES = ["lead_days", "log_value", "log_credit_limit"]
# Knots for each numeric feature's piecewise-linear response, which is flat beyond the outer knots.
_KNOT_QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]
# Pseudo-count that smooths country rates towards the global rate, and customer rates towards
# their country's rate.
_PRIOR_ORDERS = 30
# Features are scaled so that quantizing them to integers loses little precision.
_BINS_PER_LOG_ODDS = 8
_BINS_PER_RAMP = 2


def predict_cancellation_risk(
    spark: SparkSession, source: Source, *, cutoff: date | str = date(2005, 7, 1)
) -> DataFrame:
    """Train on orders dated before ``cutoff`` and predict ``risk`` for those on or after it."""
    orders = materialize(_build_order_features(Shop(spark, source), cutoff))
    is_training = F.col("label").isNotNull()
    knots = [
        F.percentile_approx(name, _KNOT_QUANTILES, 1000).alias(name)
        for name in _NUMERIC_FEATURES
    ]
    training_stats = (
        orders.filter(is_training).agg(F.avg("label").alias("rate"), *knots).first()
    )
    if training_stats.rate in (None, 0.0, 1.0):
        constant_risk = F.lit(training_stats.rate or 0.0).alias("risk")
        return orders.filter(~is_training).select("order_number", constant_risk)

    encoded = _with_cancellation_rate(
        orders, orders, "country", "country_rate", F.lit(training_stats.rate)
    )
    encoded = _with_cancellation_rate(
        encoded, orders, "customer_number", "customer_rate", F.col("country_rate")
    )
    country_log_odds = _log_odds("country_rate")
    customer_log_odds = _log_odds("customer_rate")
    features = [
        country_log_odds * _BINS_PER_LOG_ODDS,
        (customer_log_odds - country_log_odds) * _BINS_PER_LOG_ODDS,
    ]
    for name in _NUMERIC_FEATURES:
        features += [
            ramp * _BINS_PER_RAMP
            for ramp in _build_ramp_features(F.col(name), training_stats[name] or [])
        ]
    feature_names = [f"feature_{index}" for index in range(len(features))]
    examples = encoded.withColumns(dict(zip(feature_names, features)))

    model = _fit(examples.filter(is_training), feature_names)
    predictions = model.transform(
        _with_feature_vector(examples.filter(~is_training), feature_names)
    )
    return predictions.select(
        "order_number", vector_to_array("probability")[1].alias("risk")
    )


def _fit(examples: DataFrame, feature_names: list[str]) -> LogisticRegressionModel:
    """Fit on quantized features weighted by order count, so iterations don't rescan the orders."""
    # Dither, since a fixed rounding threshold could split a group's orders by label and leak it.
    dither = F.pmod(F.xxhash64("order_number"), 1000) / 1000
    quantized_features = [
        F.floor(F.col(name) + dither).alias(name) for name in feature_names
    ]
    bin_counts = materialize(examples.groupBy("label", *quantized_features).count())
    regression = LogisticRegression(weightCol="count", regParam=0.003, tol=1e-4)
    return regression.fit(_with_feature_vector(bin_counts, feature_names))


def _with_feature_vector(df: DataFrame, feature_names: list[str]) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(F.array(feature_names).cast("array<double>"))
    )


def _build_order_features(shop: Shop, cutoff: date | str) -> DataFrame:
    """Build features for dated orders, labelling only those before ``cutoff`` to avoid leakage."""
    dated_orders = shop.orders.dropna(subset="order_date")
    orders_with_totals = dated_orders.join(
        sales.compute_totals_by(shop.order_lines, "order_number"),
        "order_number",
        "left",
    )
    is_cancelled = F.col("status").eqNullSafe(CANCELLED).cast("double")
    return orders_with_totals.join(shop.customers, "customer_number", "left").select(
        "order_number",
        "customer_number",
        "country",
        F.when(F.col("order_date") < F.lit(cutoff).cast("date"), is_cancelled).alias(
            "label"
        ),
        F.datediff("required_date", "order_date").cast("double").alias("lead_days"),
        _signed_log("revenue").alias("log_value"),
        _signed_log("credit_limit").alias("log_credit_limit"),
    )


def _with_cancellation_rate(
    df: DataFrame, orders: DataFrame, key: str, output_column: str, prior: Column
) -> DataFrame:
    """Target-encode ``key`` as the smoothed leave-one-out cancellation rate of training orders."""
    label_counts = orders.groupBy(key).agg(
        F.count("label").alias("seen"),
        F.count_if(F.col("label") == 1).alias("cancelled"),
    )
    other_order_count = F.col("seen") - F.col("label").isNotNull().cast("int")
    other_cancelled_count = F.col("cancelled") - F.coalesce("label", F.lit(0))
    rate = (other_cancelled_count + prior * _PRIOR_ORDERS) / (
        other_order_count + _PRIOR_ORDERS
    )
    joined = null_safe_join(df, label_counts, [key], "inner")
    return joined.withColumn(output_column, rate).drop("seen", "cancelled")


def _signed_log(column: str) -> Column:
    return F.signum(column) * F.log1p(F.abs(column))


def _log_odds(rate_column: str) -> Column:
    return F.log(F.col(rate_column) / (1 - F.col(rate_column)))


def _build_ramp_features(feature: Column, knots: list[float]) -> list[Column]:
    """Build a linear ramp from 0 to 1 for each pair of adjacent knots, plus a null indicator."""
    unclipped_ramps = [
        (feature - low) / (high - low) for low, high in pairwise(sorted(set(knots)))
    ]
    ramps = [
        F.least(F.greatest(ramp, F.lit(0.0)), F.lit(1.0)) for ramp in unclipped_ramps
    ]
    return [*ramps, feature.isNull().cast("double")]
