"""Evaluate the models on held-out data against simple baselines."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopmirror.plans.models.forecast import forecast_series, forecast_line_revenue
from shopmirror.plans.models.risk import predict_cancellation_risk
from shopmirror.plans.models.segments import segment_customers
from shopmirror.shop import (
    CUSTOMERS,
    LIVE_TABLES,
    ORDER_LINES,
    ORDERS,
    PRODUCT_LINES,
    PRODUCTS,
)
from shopmirror.sources.tables import ParquetFolder
from tests.support import open_duckdb

SALES_JOIN_SQL = """
    shop_orderdetails JOIN shop_orders USING (order_number)
    JOIN shop_products USING (product_code) JOIN shop_product_lines USING (product_line)"""


def query_to_pandas(shop, sql):
    return open_duckdb(shop).sql(sql).to_arrow_table().to_pandas()


def with_modified_orders(spark, shop, transform):
    tables = {name: ParquetFolder(spark, shop)[name] for name in LIVE_TABLES}
    return tables | {ORDERS: transform(tables[ORDERS])}


def area_under_curve(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_risk_model_beats_country_baseline_on_holdout(spark, sample_shop):
    orders = query_to_pandas(
        sample_shop,
        """SELECT order_number, coalesce(country, '<none>') AS country,
                  status IS NOT DISTINCT FROM 'Cancelled' AS cancelled,
                  order_date < '2005-07-01' AS is_earlier
           FROM shop_orders LEFT JOIN shop_customers USING (customer_number)
           WHERE order_date IS NOT NULL""",
    )
    train = orders[orders.is_earlier]
    holdout = orders[~orders.is_earlier]
    scored = holdout.merge(
        predict_cancellation_risk(spark, sample_shop).toPandas(), how="outer"
    )
    assert len(scored) == len(holdout) and scored.risk.between(0, 1).all()
    baseline_scores = scored.country.map(
        train.groupby("country").cancelled.mean()
    ).fillna(0)
    baseline_auc = area_under_curve(baseline_scores, scored.cancelled)
    assert area_under_curve(scored.risk, scored.cancelled) > baseline_auc + 0.03
    assert scored.risk.mean() == pytest.approx(train.cancelled.mean(), abs=0.02)


def test_risk_model_has_no_target_leakage(spark, odd_shop):
    def mask_holdout_outcomes(orders_df):
        is_train = F.col("order_date") < date(2005, 7, 1)
        outcome_columns = ["status", "shipped_date", "comments"]
        return orders_df.withColumns(
            {name: F.when(is_train, F.col(name)) for name in outcome_columns}
        )

    risk_scores = dict(predict_cancellation_risk(spark, odd_shop).collect())
    assert risk_scores and all(0 <= risk <= 1 for risk in risk_scores.values())
    masked_scores_df = predict_cancellation_risk(
        spark, with_modified_orders(spark, odd_shop, mask_holdout_outcomes)
    )
    assert dict(masked_scores_df.collect()) == pytest.approx(risk_scores)


def test_risk_model_handles_empty_training_set(spark, odd_shop, empty_shop):
    assert predict_cancellation_risk(spark, empty_shop).isEmpty()
    untrained_scores_df = predict_cancellation_risk(
        spark, odd_shop, cutoff="0001-01-01"
    )
    assert {row.risk for row in untrained_scores_df.collect()} == {0.0}


def test_forecast_beats_seasonal_naive_baseline(spark, sample_shop):
    monthly_revenue = query_to_pandas(
        sample_shop,
        f"""SELECT product_line, date_trunc('month', order_date)::DATE AS order_month,
                   sum(quantity_ordered * price_each)::DOUBLE AS revenue
            FROM {SALES_JOIN_SQL} WHERE status = 'Shipped' GROUP BY 1, 2""",
    )
    revenue = (
        monthly_revenue.dropna()
        .set_index(["product_line", "order_month"])
        .revenue.to_dict()
    )
    model_error = naive_error = 0
    for line, month, forecast in forecast_line_revenue(spark, sample_shop).collect():
        actual = revenue.get((line, month), 0)
        model_error += abs(forecast - actual)
        naive_error += abs(revenue.get((line, month.replace(year=2004)), 0) - actual)
    assert 0 < model_error < 0.85 * naive_error


def test_forecast_covers_all_product_lines_and_ignores_orders_after_cutoff(
    spark, odd_shop, empty_shop
):
    forecast = {
        row[:2]: row[2] for row in forecast_line_revenue(spark, odd_shop).collect()
    }
    product_lines = query_to_pandas(odd_shop, "FROM shop_product_lines").product_line
    months = [date(2005, month, 1) for month in (10, 11, 12)]
    assert set(forecast) == {
        (line, month) for line in product_lines for month in months
    }
    assert all(0 <= value < float("inf") for value in forecast.values())
    train_tables = with_modified_orders(
        spark, odd_shop, lambda df: df.where("order_date < '2005-10-01'")
    )
    assert {
        row[:2]: row[2] for row in forecast_line_revenue(spark, train_tables).collect()
    } == forecast
    assert forecast_line_revenue(spark, empty_shop).isEmpty()


def test_forecast_is_robust_to_outlier_order(spark, sample_shop):
    tables = with_modified_orders(spark, sample_shop, lambda df: df)
    order_number = (
        tables[ORDERS]
        .where("status = 'Shipped' AND order_date = '2004-11-15'")
        .first()[0]
    )
    lines_df = tables[ORDER_LINES]
    lines_with_outlier_df = lines_df.union(
        lines_df.withColumn("order_number", F.lit(order_number))
    )
    baseline_total, total_with_outlier = (
        forecast_line_revenue(spark, source).agg(F.sum("forecast")).first()[0]
        for source in (tables, tables | {ORDER_LINES: lines_with_outlier_df})
    )
    assert total_with_outlier == pytest.approx(baseline_total, rel=0.05)


def test_forecast_uses_oldest_year_of_revenue(spark, sample_shop):
    tables = with_modified_orders(spark, sample_shop, lambda df: df)
    oldest_orders_df = tables[ORDERS].where("year(order_date) = 2003")
    total_all_years, total_without_oldest, total_only_oldest = (
        forecast_line_revenue(spark, tables | {ORDER_LINES: lines_df})
        .toPandas()
        .forecast.sum()
        for lines_df in (
            tables[ORDER_LINES],
            tables[ORDER_LINES].join(oldest_orders_df, "order_number", "left_anti"),
            tables[ORDER_LINES].join(oldest_orders_df, "order_number", "left_semi"),
        )
    )
    assert 0 < total_only_oldest < total_without_oldest < 0.97 * total_all_years


def test_forecast_is_zero_without_order_history(spark, odd_shop):
    tables_without_orders = with_modified_orders(
        spark, odd_shop, lambda df: df.limit(0)
    )
    assert {
        row.forecast
        for row in forecast_line_revenue(spark, tables_without_orders).collect()
    } == {0.0}


def test_forecast_recovers_trend_and_seasonality_despite_early_outlier():
    seasonal_factors = np.array([1, 1, 1, 1, 1, 1, 1, 1, 1, 1.2, 1.8, 1.5] * 3)
    series = ((100 + 5 * np.arange(36)) * seasonal_factors).tolist()
    assert forecast_series([1, 0, 0, *series[:33]], 3) == pytest.approx(
        series[33:], rel=0.01
    )
    assert forecast_series([0, 0, 4, 6], 2) == pytest.approx([5.0, 5.0], rel=0.05)


def get_features_and_segments(spark, shop):
    order_lines = query_to_pandas(
        shop,
        f"""SELECT customer_number, product_line FROM {SALES_JOIN_SQL}
            JOIN shop_customers USING (customer_number) WHERE status = 'Shipped'""",
    )
    counts = (
        order_lines.groupby(["customer_number", "product_line"])
        .size()
        .unstack(fill_value=0)
    )
    assignments = (
        segment_customers(spark, shop)
        .toPandas()
        .set_index("customer_number")
        .sort_index()
    )
    assert assignments.line_count.to_dict() == counts.sum(axis=1).to_dict()
    assert assignments.segment.between(0, 7).all()
    return counts.div(counts.sum(axis=1), axis=0), assignments.segment


def test_segments_are_compact_and_consistent_for_identical_features(spark, sample_shop):
    features, segments = get_features_and_segments(spark, sample_shop)
    centroids = features.groupby(segments).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = (
        (features.to_numpy() - centroids.loc[segments].to_numpy()) ** 2
    ).sum(axis=1)
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.7 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert segments.groupby(features.apply(tuple, axis=1)).nunique().max() == 1


def test_segmentation_handles_few_or_no_customers(spark, odd_shop, empty_shop):
    get_features_and_segments(spark, odd_shop)
    assert segment_customers(spark, empty_shop).isEmpty()


def test_segmentation_handles_high_cardinality_product_lines(spark):
    """Each customer buys from a distinct product line once and one of the first eight three times."""
    ids_df = spark.range(1_500)
    product_code_expr = "explode(array(id, id % 8, id % 8, id % 8)) AS product_code"
    source = {
        CUSTOMERS: ids_df.toDF("customer_number"),
        PRODUCT_LINES: ids_df.selectExpr("string(id) AS product_line"),
        PRODUCTS: ids_df.selectExpr("id AS product_code", "string(id) AS product_line"),
        ORDERS: ids_df.selectExpr(
            "id order_number", "id customer_number", "'Shipped' status"
        ),
        ORDER_LINES: ids_df.selectExpr(
            "id order_number", product_code_expr, "1 quantity_ordered", "1 price_each"
        ),
    }
    assignments = segment_customers(spark, source).collect()
    assert (
        len(assignments) == 1_500
        and len({(row[0] % 8, row.segment) for row in assignments}) == 8
    )
