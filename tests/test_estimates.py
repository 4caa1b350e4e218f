"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopmirror.operators.profile import frequent_values
from shopmirror.plans.quality import estimates
from shopmirror.shop import LIVE_TABLES
from tests.support import open_duckdb


@pytest.fixture(params=["sample_shop", "odd_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def query_duckdb(shop, sql):
    return open_duckdb(shop).sql(sql).fetchall()


def assert_close(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)
    assert (estimate == 0) == (exact == 0)


def assert_frequent(reported, counts):
    total = sum(counts.values())
    heavy_hitters = {value for value, count in counts.items() if count >= total / 1000}
    assert heavy_hitters <= {value for value, _, _ in reported}
    for value, estimate, reported_total in reported:
        assert reported_total == total
        assert counts[value] >= total / 2000 >= abs(estimate - counts[value])


def test_column_profile(spark, shop):
    profile = {
        row[:2]: row[2:]
        for row in estimates.approx_column_profile(spark, shop).collect()
    }
    connection = open_duckdb(shop)
    for table in LIVE_TABLES:
        for name, values in (
            connection.sql(f"FROM {table}").to_arrow_table().to_pydict().items()
        ):
            non_null_values = [value for value in values if value is not None]
            non_null_count, estimate = profile.pop((table, name))
            assert estimate <= non_null_count == len(non_null_values)
            assert_close(estimate, len(set(non_null_values)))
    assert not profile


def test_buyers_per_line(spark, shop):
    actual = {
        row[:3]: row[3]
        for row in estimates.approx_buyers_per_line(spark, shop).collect()
    }
    sql = """
        SELECT product_line, year(order_date), count(*), count(DISTINCT customer_number)
        FROM shop_orderdetails JOIN shop_orders USING (order_number)
        JOIN shop_products USING (product_code) JOIN shop_product_lines USING (product_line)
        WHERE status = 'Shipped' AND order_date IS NOT NULL AND customer_number IS NOT NULL
        GROUP BY 1, 2"""
    for *group, buyer_count in query_duckdb(shop, sql):
        assert_close(actual.pop(tuple(group)), buyer_count)
    assert not actual


def test_order_value_quantiles_are_observed_values_within_rank_tolerance(spark, shop):
    rows = estimates.approx_order_value_quantiles(spark, shop).collect()
    actual = {row.country: row for row in rows}
    sql = """
        SELECT country, list(value ORDER BY value) FROM (
            SELECT country, sum(quantity_ordered * price_each::DECIMAL(21, 2)) AS value
            FROM shop_orderdetails JOIN shop_orders USING (order_number)
            JOIN shop_customers USING (customer_number)
            WHERE status = 'Shipped' GROUP BY country, order_number
        ) WHERE value IS NOT NULL GROUP BY country"""
    for country, values in query_duckdb(shop, sql):
        row, order_count = actual.pop(country), len(values)
        assert row.order_count == order_count and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - quantile * order_count) <= order_count / 200 + 1
                for rank in ranks
            )
    assert not actual


def test_frequent_products(spark, shop):
    sql = "SELECT product_code FROM shop_orderdetails WHERE product_code IS NOT NULL"
    counts = Counter(code for (code,) in query_duckdb(shop, sql))
    assert_frequent(estimates.approx_frequent_products(spark, shop).collect(), counts)


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    permuted_id = F.col("id") * 7919 % 400_000
    value = F.when(permuted_id < 90_000, F.floor(F.sqrt(permuted_id))).otherwise(
        permuted_id
    )
    df = spark.range(400_000).select(value.cast("string").alias("code"))
    counts = Counter(df.toArrow()["code"].to_pylist())
    assert_frequent(frequent_values(df, "code", 0.001).collect(), counts)
