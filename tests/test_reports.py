"""Test row order, parameters, persisted tables and query plans, which the SQL comparison omits."""

import re
from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest

from shopmirror.plans.listings.customers import sort_customers_by_credit_limit
from shopmirror.plans.listings.orders import preview_orders, revenue_lines
from shopmirror.plans.quality.estimates import approx_order_value_quantiles
from shopmirror.plans.reports import cancellations, customers, orders, products, revenue
from shopmirror.plans.staff import rosters
from shopmirror.plans.sync import comparisons, history
from shopmirror.shop import (
    CUSTOMERS,
    OLD_ORDERS,
    ORDER_LINES,
    ORDERS,
    PRODUCT_LINES,
    PRODUCTS,
)
from shopmirror.storage.snapshots import SnapshotStore
from tests.support import assert_rows, to_multiset, with_failing_task, get_final_plan


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, tmp_path)


def cancelled(spark, customer_by_order):
    rows = [
        (order, "Cancelled", customer) for order, customer in customer_by_order.items()
    ]
    return spark.createDataFrame(
        rows, "order_number long, status string, customer_number long"
    )


def make_customer_countries(spark, *countries):
    return spark.createDataFrame(
        list(enumerate(countries)), "customer_number long, country string"
    )


def test_cancellation_report_is_sorted_with_top_country_first(spark):
    source = {
        CUSTOMERS: make_customer_countries(spark, None, "Peru", "Chile", "Brazil"),
        ORDERS: cancelled(spark, dict(enumerate([0, 0, 1, 1, 2, 2, 3, None, 99]))),
    }
    report = cancellations.cancelled_orders_by_country(spark, source).collect()
    assert report == [("Chile", 2), ("Peru", 2), (None, 2), ("Brazil", 1)]
    assert (
        cancellations.get_top_country_by_cancellations(spark, source).collect()
        == report[:1]
    )


def test_revenue_is_sorted_and_includes_timestamps_on_last_day_of_year(spark):
    timestamps = [
        "2003-12-31 23:59",
        "2004-01-01 00:00",
        "2004-12-31 10:00",
        "2005-01-01 00:00",
    ]
    order_rows = [
        (n, "Sent", datetime.fromisoformat(f"{ts}+00:00"))
        for n, ts in enumerate(timestamps)
    ]
    line_rows = [
        (order_number, "B", 10**order_number, Decimal(1)) for order_number in range(4)
    ]
    line_rows += [(1, "A", 1, None), (1, "C", -1, Decimal(1))]
    products_df = spark.createDataFrame(
        zip("ABC", "ABC"), "product_code string, product_line string"
    )
    source = {
        ORDERS: spark.createDataFrame(
            order_rows, ["order_number", "status", "order_date"]
        ),
        ORDER_LINES: spark.createDataFrame(
            line_rows,
            ["order_number", "product_code", "quantity_ordered", "price_each"],
        ),
        PRODUCTS: products_df,
        PRODUCT_LINES: products_df.select("product_line"),
    }
    report_df = revenue.revenue_by_product_line(spark, source, status="Sent", year=2004)
    assert report_df.collect() == [("B", 110), ("C", -1), ("A", None)]


def test_refresh_is_idempotent_and_drops_countries_without_cancellations(spark, store):
    source = {
        CUSTOMERS: make_customer_countries(spark, "Peru", "Peru", "Chile", None),
        OLD_ORDERS: cancelled(spark, {1: 0, 2: 2}),
        ORDERS: cancelled(spark, {1: 1, 2: 3, 3: 0}),
    }
    refresh = partial(
        cancellations.refresh_cancellation_report, spark, output=store.root
    )
    assert_rows(
        refresh(source),
        [("Peru", 1, 1, 0, 2), ("Chile", 1, 0, 1, 0), (None, 0, 1, 0, 1)],
    )
    assert_rows(store[cancellations.REFRESHED_REPORT], [("Peru", 2), (None, 1)])
    assert_rows(refresh(source), [("Peru", 2, 0, 0, 2), (None, 1, 0, 0, 1)])
    assert_rows(store[cancellations.REFRESHED_REPORT], [("Peru", 2), (None, 1)])

    updated_source = source | {ORDERS: cancelled(spark, {1: 1})}
    with pytest.raises(Exception, match="disk full"):
        refresh(updated_source | {CUSTOMERS: with_failing_task(source[CUSTOMERS])})
    assert_rows(refresh(updated_source), [("Peru", 2, 0, 1, 1), (None, 1, 0, 1, 0)])


@pytest.mark.parametrize(
    "still_cancelled", [{1: 0, 2: 1}, {}], ids=["as before", "reinstated"]
)
def test_refresh_matches_full_recompute_after_customer_country_changes(
    spark, store, still_cancelled
):
    initial_orders_df = cancelled(spark, {1: 0, 2: 1})
    source = dict.fromkeys([ORDERS, OLD_ORDERS], initial_orders_df)
    refresh = partial(
        cancellations.refresh_cancellation_report, spark, output=store.root
    )
    refresh(source | {CUSTOMERS: make_customer_countries(spark, "Peru", "Peru")})
    updated_source = {
        ORDERS: cancelled(spark, still_cancelled),
        CUSTOMERS: make_customer_countries(spark, "Chile"),
    }
    assert ("Peru", 2, 0, 2, 0) in to_multiset(refresh(updated_source))
    recomputed_df = cancellations.cancelled_orders_by_country(spark, updated_source)
    assert to_multiset(store[cancellations.REFRESHED_REPORT]) == to_multiset(
        recomputed_df
    )


def test_stored_roster_masks_emails_and_preserves_column_name(
    spark, sample_shop, store
):
    rosters.masked_office_roster(spark, sample_shop, output=store.root)
    roster_df = store[rosters.OFFICE_ROSTER]
    assert roster_df.columns == ["first_name", "last_name", "e-mail"]
    masked_emails = [email for _, _, email in roster_df.collect() if email is not None]
    assert masked_emails and all(
        re.match(r"(?s)(\*{1,2}|.\*+.)@", email) for email in masked_emails
    )


def test_fact_table_read_prunes_partitions_by_year(spark, odd_shop, store):
    facts_df = orders.order_line_facts(spark, odd_shop, output=store.root)
    partition_df = store.snapshot(orders.FACT_TABLE).read(partitions=[2005])
    assert to_multiset(partition_df) == to_multiset(
        facts_df.filter("order_year = 2005")
    )
    assert {path.split("/")[-2] for path in partition_df.inputFiles()} == {"year=2005"}


def test_order_history_rebuild_is_idempotent(spark, odd_shop, store):
    first_run_rows = to_multiset(
        history.order_history(spark, odd_shop, output=store.root)
    )
    history.order_history(spark, odd_shop, output=store.root)
    assert to_multiset(store["order_history"]) == first_run_rows


def test_orders_as_of_respects_time_zone_offset(spark, odd_shop):
    tokyo_time_df = history.orders_as_of(
        spark, odd_shop, moment="2006-04-16 09:00+09:00"
    )
    assert to_multiset(tokyo_time_df) == to_multiset(
        history.orders_as_of(spark, odd_shop)
    )


def test_customers_are_sorted_by_credit_limit_desc_nulls_last(spark, odd_shop):
    rows = sort_customers_by_credit_limit(spark, odd_shop).collect()
    sort_keys = [
        (limit is None, -(limit or 0), customer_number)
        for customer_number, _, limit in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_revenue_lines_pushes_down_filters_and_prunes_text_columns(
    spark, sample_shop, capsys
):
    revenue_lines(spark, sample_shop).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(status,Shipped)" in plan and "LessThan(order_date,2006-01-01)" in plan
    )
    assert "GreaterThanOrEqual(order_number," in plan
    assert "comments" not in plan and "description" not in plan


def test_masking_avoids_python_udfs(spark, sample_shop):
    assert "Python" not in get_final_plan(rosters.build_phone_list(spark, sample_shop))


@pytest.mark.parametrize(
    "job", [preview_orders, customers.top_customers, revenue.top_earning_product_line]
)
def test_top_n_avoids_global_sort(spark, sample_shop, job):
    plan = get_final_plan(job(spark, sample_shop))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_top_products_per_line_applies_group_limit_before_shuffle(spark, sample_shop):
    plan = get_final_plan(products.top_products_per_line(spark, sample_shop))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [(comparisons.changed_rows, 1), (comparisons.classify_changes, 2)],
)
def test_comparison_scans_and_shuffles_each_row_once(spark, sample_shop, job, shuffles):
    plan = get_final_plan(job(spark, sample_shop))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, shuffles)
    assert "SortAggregate" not in plan


def test_quantile_result_does_not_rescan_source_tables(spark, sample_shop):
    assert "shop_" not in get_final_plan(
        approx_order_value_quantiles(spark, sample_shop)
    )
