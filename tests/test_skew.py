"""Tests that a hot key holding a third of all rows is distributed across tasks."""

import re

import pytest
from pyspark.sql import functions as F

from shopmirror.operators import hierarchy, pairs
from shopmirror.operators.pairs import top_pairs
from shopmirror.operators.skew import (
    expand_runs,
    compress_duplicates,
    find_hot_values,
    repeat_rows,
    running_total,
    salted_join,
    tiled_join,
    with_slice,
)
from shopmirror.operators.validation import validate_row_keys
from shopmirror.plans import sales
from shopmirror.plans.listings.orders import (
    get_cancelled_orders_with_customer,
    revenue_lines,
)
from shopmirror.plans.reports.orders import order_line_facts
from shopmirror.plans.reports.products import (
    find_top_product_pairs,
    top_products_per_line,
)
from shopmirror.plans.reports.revenue import revenue_exclusions
from shopmirror.plans.sync.comparisons import (
    join_line_versions,
    retained_snapshot_lines,
)
from shopmirror.shop import (
    CUSTOMERS,
    PRIMARY_KEYS,
    LIVE_TABLES,
    OLD_ORDER_LINES,
    ORDER_LINES,
    ORDERS,
)
from shopmirror.sources.tables import ParquetFolder
from shopmirror.storage.snapshots import Snapshot
from shopmirror.storage.workspace import Workspace, materialize
from tests.support import (
    assert_rows,
    to_multiset,
    get_final_plan,
    settings,
    count_rows_per_task,
)

# Simulate a cluster: disable broadcast joins and lower the thresholds for skewed partitions.
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 3,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture(scope="module")
def hot_shop(spark, sample_shop):
    """Sample tables with a third of the order lines assigned to one shipped order and product."""
    folder = ParquetFolder(spark, sample_shop)
    tables = {name: folder[name] for name in LIVE_TABLES}
    hot_order = (
        tables[ORDERS]
        .filter("status = 'Shipped' AND year(order_date) = 2005")
        .first()[0]
    )
    lines = tables[ORDER_LINES].withColumn("order_line_number", F.hash("*"))
    is_hot = F.col("order_line_number") % 3 == 0
    hot_keys = {
        "order_number": hot_order,
        "product_code": lines.dropna().first().product_code,
    }
    skewed_cols = {
        name: F.when(is_hot, v).otherwise(F.col(name)) for name, v in hot_keys.items()
    }
    lines = materialize(lines.withColumns(skewed_cols).repartition(8))
    return tables | {ORDER_LINES: lines, OLD_ORDER_LINES: lines}


def line_verdicts(spark, source):
    return validate_row_keys(source[ORDER_LINES], PRIMARY_KEYS[ORDER_LINES])


@pytest.mark.parametrize(
    ("job", "split_joins"),
    [
        (revenue_lines, 2),
        (revenue_exclusions, 2),
        (top_products_per_line, 1),
        (retained_snapshot_lines, 1),
        (line_verdicts, 1),
    ],
)
def test_aqe_splits_joins_on_hot_key(spark, hot_shop, job, split_joins):
    with settings(spark, SKEW_JOIN_SETTINGS):
        assert get_final_plan(job(spark, hot_shop)).count("skew=true") == split_joins


def test_salted_join_distributes_hot_key_without_aqe(spark, hot_shop):
    lines = hot_shop[ORDER_LINES]
    orders = hot_shop[ORDERS]
    key = "order_number"
    with settings(spark, SKEW_JOIN_SETTINGS | {"spark.sql.adaptive.enabled": False}):
        joined = salted_join(
            lines, orders, key, find_hot_values(lines, [key])[key], lines.columns
        )
        assert to_multiset(joined) == to_multiset(lines.join(orders, key))
        rows_per_task = count_rows_per_task(joined)
    assert max(rows_per_task) < sum(rows_per_task) / 10


def test_duplicate_order_lines_are_distributed_across_write_tasks(spark, hot_shop):
    lines = hot_shop[ORDER_LINES]
    line = lines.filter("order_line_number % 3 = 0").first().asDict()
    is_hot = F.col("order_number") == line["order_number"]
    skewed = lines.withColumns(
        {c: F.when(is_hot, v).otherwise(lines[c]) for c, v in line.items()}
    )
    with settings(spark, SKEW_JOIN_SETTINGS | {"spark.sql.adaptive.enabled": False}):
        facts = order_line_facts(spark, hot_shop | {ORDER_LINES: skewed})
    counts = [
        row_count
        for _, row_count in facts.groupBy(F.input_file_name()).count().collect()
    ]
    assert (
        facts.filter(is_hot).count() > sum(counts) / 4
        and max(counts) < sum(counts) / 10
    )


def test_order_line_facts_shuffles_once_per_join_and_joins_orders_last(
    spark, sample_shop, monkeypatch
):
    monkeypatch.setattr(Snapshot, "replace", lambda _, rows, partitioning: rows)
    with settings(spark, SKEW_JOIN_SETTINGS):
        plan = get_final_plan(order_line_facts(spark, sample_shop))
    plan_above_scan = plan.partition("FileScan")[0]
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plan_above_scan)
    assert shuffle_keys == ["order_number", "product_code"]
    assert "Aggregate" not in plan and plan.count("FileScan") == 5


def test_find_hot_values_returns_only_frequent_non_null_values(spark):
    df = spark.range(100_000).selectExpr(
        "id", "array('hot', NULL, string(id))[id % 3] AS name"
    )
    assert find_hot_values(df, ["id", "name"]) == {"id": [], "name": ["hot"]}
    assert find_hot_values(df.limit(0), ["id", "name"]) == {"id": [], "name": []}


@pytest.mark.parametrize(("hot", "run_count"), [([], 255), (["a"], 8)])
def test_compress_and_expand_preserve_duplicates_and_nulls(spark, hot, run_count):
    rows = [("a", None)] * 250 + [
        ("a", 1),
        ("b", 1),
        ("b", 1),
        (None, None),
        (None, None),
    ]
    runs = compress_duplicates(
        spark.createDataFrame(rows, "k string, v int"), F.col("k").isin(hot)
    )
    assert runs.count() == run_count
    assert_rows(expand_runs(runs), rows)


def test_tiled_join_distributes_many_to_many_hot_key(spark):
    left = spark.range(2_010).selectExpr("greatest(id, 1999) AS k", "id AS old")
    right = left.toDF("k", "new")
    with settings(spark, {"spark.sql.shuffle.partitions": 32}):
        rows_per_task = count_rows_per_task(tiled_join(left, right, ["k"]))
    assert (
        sum(rows_per_task) == 2_000**2 + 10
        and max(rows_per_task) < sum(rows_per_task) / 10
    )


def test_running_total_distributes_single_key_and_day_across_tasks(spark):
    df = spark.range(20_000).selectExpr("7 AS k", "date(NULL) AS day", "id", "1 AS one")
    with settings(spark, SKEW_JOIN_SETTINGS | {"spark.sql.adaptive.enabled": False}):
        totals = running_total(df, "k", "day", "id", "one").filter(
            "running_total = id + 1"
        )
        rows_per_task = count_rows_per_task(totals)
    assert sum(rows_per_task) == 20_000 and max(rows_per_task) < 2_000


def test_aqe_splits_joins_on_hot_customer(spark):
    customer_expr = "if(id % 3 = 0, 1, id) AS customer_number"
    orders = spark.range(60_000).selectExpr(
        "xxhash64(id) order_number",
        "date(NULL) order_date",
        "'Cancelled' status",
        customer_expr,
    )
    customers = spark.range(60_000).selectExpr(
        "id customer_number", "'' customer_name", "'' country"
    )
    source = {ORDERS: materialize(orders), CUSTOMERS: materialize(customers)}
    with settings(spark, SKEW_JOIN_SETTINGS):
        assert "skew=true" in get_final_plan(sales.with_country(*source.values()))
        assert "skew=true" in get_final_plan(
            get_cancelled_orders_with_customer(spark, source)
        )


@pytest.mark.parametrize("walk", [hierarchy.trace_chains, hierarchy.roll_up])
def test_aqe_splits_joins_on_hot_manager(spark, monkeypatch, walk):
    parent_expr = (
        "CASE WHEN id = 0 THEN NULL WHEN id % 3 = 0 THEN 1 ELSE id div 50 END AS parent"
    )
    edges = materialize(
        spark.range(60_000).selectExpr("id AS node", parent_expr, "1 AS value")
    )
    original_table, plans = Workspace.table, []

    def table_spy(workspace, rows):
        plans.append(get_final_plan(rows))
        return original_table(workspace, rows)

    monkeypatch.setattr(Workspace, "table", table_spy)
    with settings(spark, SKEW_JOIN_SETTINGS):
        walk(edges)
    assert all("skew=true" in plan for plan in plans[:2] if "Join" in plan)


def test_top_pairs_distributes_identical_large_baskets_across_tasks(spark, monkeypatch):
    items = spark.range(12 * 300).selectExpr("id div 300 AS basket", "id % 300 AS item")
    original_pairs = pairs._pairs_of_large_baskets
    rows_per_task = []

    def pairs_spy(*args):
        rows_per_task.extend(count_rows_per_task(original_pairs(*args)))
        return original_pairs(*args)

    monkeypatch.setattr(pairs, "_pairs_of_large_baskets", pairs_spy)
    with settings(spark, {"spark.sql.shuffle.partitions": 32}):
        result = top_pairs(
            items, items.select("basket").distinct(), 2, leaders=1, small_basket=30
        )
        assert_rows(result, [(0, 1, 12, 1), (0, 2, 12, 2)])
    assert max(rows_per_task) < sum(rows_per_task) / 10


def test_with_slice_produces_balanced_ranges_for_skewed_values(spark):
    df = spark.range(8000).select(F.pow("id", F.lit(4)).cast("long").alias("serial"))
    slices = with_slice(df, "serial", "slice").groupBy("slice")
    ranges = sorted(
        slices.agg(F.count("*"), F.min("serial"), F.max("serial")).collect()
    )
    assert max(row_count for _, row_count, _, _ in ranges) <= 1500
    bounds = [bound for _, _, *min_max in ranges for bound in min_max]
    assert bounds == sorted(bounds)


def test_repeat_rows_distributes_large_repeat_count_across_tasks(spark):
    counts = [("hot", 400_001), ("single", 1), (None, 2)]
    repeated = repeat_rows(
        spark.createDataFrame(counts, "name string, times long"), "times"
    )
    assert_rows(repeated.groupBy("name").count(), counts)
    assert max(count_rows_per_task(repeated)) < 120_000


def test_join_line_versions_skips_unchanged_duplicates(spark):
    cols = (
        "1L AS order_number",
        "'a' AS product_code",
        "1 AS quantity_ordered",
        "1.0 AS price_each",
    )
    lines = spark.range(1_000_000).selectExpr(*cols)
    assert join_line_versions(
        spark, {ORDER_LINES: lines, OLD_ORDER_LINES: lines}
    ).isEmpty()


def test_top_product_pairs_avoids_self_join_of_order_with_all_products(spark):
    """Self-joining an order with 100,000 products would generate five billion pairs."""
    large_order = spark.range(100_000).selectExpr(
        "-1L AS order_number", "id AS product_code"
    )
    small_orders = spark.range(3000).selectExpr(
        "id", "explode(array(0, 1 + id % 1500))"
    )
    orders = spark.range(-1, 3000).selectExpr(
        "id AS order_number", "'Shipped' AS status"
    )
    source = {ORDERS: orders, ORDER_LINES: large_order.union(small_orders)}
    assert_rows(
        find_top_product_pairs(spark, source, limit=2), [(0, 1, 3, 1), (0, 2, 3, 2)]
    )


def test_top_pairs_avoids_self_join_of_largest_basket_when_no_item_can_be_pruned(spark):
    """One basket holds all 64,000 cells of a cube; each axis-aligned line has its own basket."""
    baskets = (
        "-1, id div 40 * 3, (id div 1600 * 40 + id % 40) * 3 + 1, id % 1600 * 3 + 2"
    )
    items = spark.range(64_000).selectExpr(
        f"explode(array({baskets})) AS basket", "id AS item"
    )
    result = top_pairs(
        items, items.select("basket").distinct(), 2, leaders=10, small_basket=30
    )
    assert_rows(result, [(0, 1, 2, 1), (0, 2, 2, 2)])
