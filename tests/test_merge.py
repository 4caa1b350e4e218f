from datetime import date
from functools import partial
from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shopmirror.errors import (
    MergeValidationError,
    DuplicateKeyError,
    SchemaMismatchError,
)
from shopmirror.operators import diff, merge
from shopmirror.operators.merge import merge_into, merge_tables, merge_with_quarantine
from shopmirror.plans.sync.erasure import erase_deleted_customers
from shopmirror.plans.sync.merges import merge_with_key_check, merge_mirror
from shopmirror.shop import OLD_ORDER_LINES, ORDER_LINES, ORDERS
from shopmirror.storage.snapshots import Partitioning, Snapshot, SnapshotStore
from tests.support import (
    assert_rows,
    to_multiset,
    with_failing_task,
    get_file_mtimes,
    get_final_plan,
    settings,
    count_rows_per_task,
)

# The key is deliberately not the first column.
TARGET = [("a", 2), ("a", 3), (None, 4), ("a", 5), ("a", 6), ("a", None), (None, 0)]
SOURCE = [("a", 1), ("b", 2), (None, 3), (None, 4), ("a", 5), ("b", None), ("", 0)]
EXPECTED_CHANGE_TYPES = {1: "insert", 4: "unchanged", 5: "unchanged"} | dict.fromkeys(
    [0, 2, 3, None], "update"
)


@pytest.fixture
def table(spark):
    return partial(spark.createDataFrame, schema="v string, k int")


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, tmp_path)


@pytest.fixture
def snapshot(store, table):
    return store.seed("table", table(TARGET))


def test_merge_mirrors_source_in_target_column_order(snapshot, table):
    result = merge_into(snapshot, table(SOURCE).select("k", "v"), ["k"])
    assert_rows(snapshot.read(schema_from_files=True), SOURCE)
    assert_rows(
        result.labelled_rows(),
        [(value, key, EXPECTED_CHANGE_TYPES[key]) for value, key in SOURCE],
    )
    assert result.counts == {"insert": 1, "update": 4, "delete": 1}


def test_upsert_keeps_rows_missing_from_source(snapshot, table):
    result = merge_into(snapshot, table(SOURCE), ["k"], delete_missing=False)
    assert_rows(snapshot.read(), [*SOURCE, ("a", 6)])
    assert ("a", 6, "kept") in to_multiset(result.labelled_rows())


def test_empty_source_clears_target_only_with_delete_missing(snapshot, table):
    assert_rows(
        merge_into(snapshot, table([]), ["k"], delete_missing=False).rows, TARGET
    )
    assert_rows(merge_into(snapshot, table([]), ["k"]).rows, [])
    assert_rows(merge_into(snapshot, table(SOURCE), ["k"]).rows, SOURCE)


def test_merge_raises_when_max_deletes_exceeded(snapshot, table):
    with pytest.raises(MergeValidationError, match="7 deletes, 1 allowed"):
        merge_into(snapshot, table([]), ["k"], max_deletes=1)
    assert_rows(snapshot.read(), TARGET)
    assert_rows(merge_into(snapshot, table(SOURCE), ["k"], max_deletes=1).rows, SOURCE)


def test_insert_only_merge_does_not_rewrite_files(snapshot, table):
    files_before = set(snapshot.read().inputFiles())
    source_rows = [*TARGET, ("new", 8)]
    merge_into(snapshot, table(source_rows), ["k"])
    assert_rows(snapshot.read(schema_from_files=True), source_rows)
    assert files_before < set(snapshot.read().inputFiles())


def test_repeated_merge_writes_nothing(snapshot, table):
    merge_into(snapshot, table(SOURCE), ["k"])
    mtimes_before = get_file_mtimes(snapshot.path)
    assert merge_into(snapshot, table(SOURCE), ["k"]).counts == {}
    assert get_file_mtimes(snapshot.path) == mtimes_before


@pytest.mark.parametrize(
    "twins", [[("a", 7), ("b", 7)], [("a", 7)] * 2, [("a", None)] * 2]
)
def test_rejects_duplicate_source_keys_before_writing(snapshot, table, twins):
    mtimes_before = get_file_mtimes(snapshot.path)
    with pytest.raises(DuplicateKeyError, match=r"\(k\)") as exc_info:
        merge_into(snapshot, table(twins), ["k"])
    assert_rows(exc_info.value.faults, [("source", twins[0][1], 2, len(set(twins)))])
    assert get_file_mtimes(snapshot.path) == mtimes_before


def test_rejects_duplicate_target_keys(store, table):
    with pytest.raises(DuplicateKeyError):
        merge_into(store.seed("twins", table([("a", 7)] * 2)), table([("a", 7)]), ["k"])


def test_classify_rejects_duplicate_keys_before_returning_rows(table):
    with pytest.raises(DuplicateKeyError, match="repeated key"):
        diff.classify(table([*SOURCE, ("a", 7), ("a", 7)]), table(TARGET), ["k"]).take(
            1
        )


@pytest.mark.parametrize("layout", [None, Partitioning("third", "k div 3")])
def test_schema_evolution_updates_all_files_without_row_changes(
    spark, store, table, layout
):
    snapshot = store.seed("table", table(TARGET), layout)
    source_df = table(TARGET).selectExpr("date(NULL) AS since", "k", "v")
    assert merge_into(snapshot, source_df, ["k"], allow_added_columns=True).counts == {}
    assert_rows(store["table"], [(*row, None) for row in TARGET])
    with pytest.raises(SchemaMismatchError, match="since is missing"):
        merge_into(snapshot, table(TARGET), ["k"], allow_added_columns=True)


def test_upsert_keeps_unmatched_target_rows_in_rewritten_partition(store, table):
    snapshot = store.seed(
        "table", table([*TARGET, ("a", 99)]), Partitioning("ten", "k div 10")
    )
    merge_into(snapshot, table(SOURCE), ["k"], delete_missing=False)
    assert_rows(snapshot.read(), [*SOURCE, ("a", 6), ("a", 99)])


def test_failed_erasure_completes_on_retry_and_purges_old_versions(
    spark, odd_shop, store, monkeypatch
):
    original_revise = Snapshot.revise
    write_counter = count(1)

    def fail_on_third_write(snapshot, base, rows):
        return original_revise(
            snapshot,
            base,
            with_failing_task(rows) if next(write_counter) == 3 else rows,
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(Snapshot, "revise", fail_on_third_write)
        erase_deleted_customers(spark, odd_shop, output=store.root)
    retry_report = erase_deleted_customers(spark, odd_shop, output=store.root).collect()
    baseline_report = erase_deleted_customers(spark, odd_shop).collect()
    assert all(row.rows_removed for row in baseline_report)
    assert [row.rows_after for row in retry_report] == [
        row.rows_after for row in baseline_report
    ]
    rows_on_disk = sum(
        pq.read_metadata(path).num_rows for path in Path(store.root).rglob("*.parquet")
    )
    assert rows_on_disk == sum(row.rows_after for row in retry_report)


@pytest.mark.parametrize(
    "columns", [["k"], ["v", "k", "1 AS extra"], ["v", "bigint(k) AS k"]]
)
def test_rejects_schema_mismatch(store, snapshot, table, columns):
    source_df = table(SOURCE).selectExpr(columns)
    mtimes_before = get_file_mtimes(store.root)
    with pytest.raises(SchemaMismatchError):
        merge_into(snapshot, source_df, ["k"])
    with pytest.raises(SchemaMismatchError):
        merge_with_quarantine(snapshot, source_df, ["k"], store.quarantine("table"))
    with pytest.raises(SchemaMismatchError):
        diff.find_new_rows(source_df, snapshot.read())
    assert get_file_mtimes(store.root) == mtimes_before


def test_rejects_invalid_merge_keys_and_map_columns(snapshot, table):
    with pytest.raises(SchemaMismatchError, match="lacks"):
        merge_into(snapshot, table(SOURCE), ["id"])
    with pytest.raises(ValueError, match="list"):
        merge_into(snapshot, table(SOURCE), "k")
    nested_map_df = table(SOURCE).selectExpr("k", "array(map(1, v)) AS nested")
    with pytest.raises(SchemaMismatchError, match="nested"):
        diff.find_new_rows(nested_map_df, nested_map_df)


def test_merges_key_only_table_with_special_column_names(spark, store):
    make_df = partial(spark.createDataFrame, schema="`a.b` int, `count` string")
    snapshot = store.seed("keys", make_df([(1, "x"), (1, None)]))
    result = merge_into(snapshot, make_df([(1, None), (None, "x")]), ["a.b", "count"])
    assert_rows(result.labelled_rows(), [(1, None, "unchanged"), (None, "x", "insert")])


def test_value_moved_between_columns_is_classified_as_update(spark):
    make_df = partial(spark.createDataFrame, schema="k int, a string, b string")
    source_df = make_df([(1, None, "x")])
    target_df = make_df([(1, "x", None)])
    assert_rows(diff.classify(source_df, target_df, ["k"]), [(1, "update")])
    changed_fields_df = diff.find_changed_fields(source_df, target_df, ["k"])
    assert_rows(changed_fields_df, [(1, "a", "x", None), (1, "b", None, "x")])


def test_merge_reads_source_once(spark, snapshot, table):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    source_df = table(SOURCE).mapInArrow(count_rows_read, "v string, k int")
    merge_into(snapshot, source_df, ["k"]).labelled_rows().collect()
    assert rows_read.value == len(SOURCE)


def test_merge_writes_without_extra_shuffle(snapshot, table, monkeypatch):
    plans = []
    monkeypatch.setattr(
        snapshot, "revise", lambda _, rows, **__: plans.append(get_final_plan(rows))
    )
    merge_into(snapshot, table(SOURCE), ["k"], delete_missing=False)
    assert "Exchange" not in plans[0]


def test_merge_succeeds_on_retry_after_write_failure(snapshot, table, monkeypatch):
    original_revise = snapshot.revise
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(
            snapshot,
            "revise",
            lambda base, rows, **_: original_revise(base, with_failing_task(rows)),
        )
        merge_into(snapshot, table(SOURCE), ["k"])
    assert_rows(snapshot.read(), TARGET)
    merge_into(snapshot, table(SOURCE), ["k"])
    assert_rows(snapshot.read(), SOURCE)


def test_merge_rewrites_only_affected_partitions(spark, store):
    def make_df(month_by_key):
        rows = [
            (key, month and date(2005, month, 9)) for key, month in month_by_key.items()
        ]
        return spark.createDataFrame(rows, "k int, day date")

    monthly_partitioning = Partitioning("month", "trunc(day, 'month')")
    snapshot = store.seed(
        "months", make_df({1: 1, 2: 2, 3: 3, 4: None, 5: 3}), monthly_partitioning
    )
    january_files = snapshot.read(partitions=["2005-01-01"]).inputFiles()
    source_df = make_df({1: 1, 2: 3, 3: 3, 5: 3})
    result = merge_into(snapshot, source_df, ["k"])
    assert set(result.touched_partitions) == {"2005-02-01", "2005-03-01", None}
    assert to_multiset(snapshot.read()) == to_multiset(source_df)
    assert snapshot.read(partitions=["2005-01-01"]).inputFiles() == january_files
    assert_rows(snapshot.read(partitions=["2005-02-01", None]), [])


def test_quarantines_conflicting_keys_and_retains_their_target_rows(store, table):
    snapshot = store.seed(
        "lines", table([("a", 1), ("a", 1), ("a", 2), ("b", 2), ("a", 3)])
    )
    conflicts = [("x", 1), ("y", 1), ("x", None), (None, None)]
    source_df = table([*conflicts, ("x", 1), ("a", 2), ("n", 4), ("n", 4)])
    result = merge_with_quarantine(
        snapshot, source_df.select("k", "v"), ["k"], store.quarantine("t")
    )
    assert_rows(
        result.labelled_rows(),
        [("a", 1, "held"), ("a", 2, "update"), ("n", 4, "insert")],
    )
    assert_rows(store.quarantine("t").read(), conflicts)
    assert store["lines"].columns == ["v", "k"]


def test_writes_quarantine_and_snapshot_without_extra_shuffle(
    spark, store, snapshot, table, monkeypatch
):
    plans, quarantine = [], store.quarantine("table")
    monkeypatch.setattr(
        snapshot, "revise", lambda _, rows: plans.append(get_final_plan(rows))
    )
    monkeypatch.setattr(
        quarantine, "replace", lambda rows: plans.append(get_final_plan(rows))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result = merge_with_quarantine(
            snapshot, table([*SOURCE, ("c", 2)]), ["k"], quarantine
        )
    assert [("Exchange" in plan, "Sort" in plan) for plan in plans] == [
        (False, False)
    ] * 2
    assert result.counts == {"insert": 1, "update": 3, "delete": 1, "held": 1}


def test_changes_lists_each_key_once_using_single_scan(store, table):
    target_rows = [
        ("a", 1),
        ("b", 1),
        (None, 1),
        ("a", None),
        (None, None),
        ("a", 2),
        ("b", 2),
        (None, 3),
    ]
    source_rows = [
        (None, None),
        ("x", None),
        ("c", 2),
        (None, 3),
        (None, 4),
        ("x", 5),
        ("y", 5),
    ]
    snapshot = store.seed("lines", table(target_rows * 2))
    result = merge_with_quarantine(
        snapshot, table(source_rows * 2), ["k"], store.quarantine("lines")
    )
    expected = [
        (1, "delete"),
        (None, "held"),
        (2, "update"),
        (4, "insert"),
        (5, "held"),
    ]
    assert_rows(result.changes, expected)
    assert result.counts == {"insert": 1, "update": 1, "delete": 1, "held": 2}
    plan = get_final_plan(result.changes)
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_change_counts_are_computed_lazily_and_cached(
    store, snapshot, table, monkeypatch
):
    monkeypatch.setattr(
        merge, "_count_types", count_spy := Mock(wraps=merge._count_types)
    )
    result = merge_with_quarantine(
        snapshot, table(SOURCE), ["k"], store.quarantine("table")
    )
    assert count_spy.call_count == 0
    assert [result.counts, result.counts] == [
        {"insert": 1, "update": 4, "delete": 1}
    ] * 2
    assert count_spy.call_count == 1
    assert merge_into(snapshot, table(SOURCE), ["k"]).counts == {}
    assert count_spy.call_count == 2


@pytest.mark.parametrize(
    ("old", "new", "counts"),
    [
        ([], [], {}),
        (TARGET, TARGET, {}),
        (TARGET, [], {"delete": 7}),
        ([], SOURCE, {"insert": 7}),
    ],
)
def test_quarantine_is_empty_for_empty_or_identical_tables(
    store, table, old, new, counts
):
    quarantine = store.quarantine("lines")
    result = merge_with_quarantine(
        store.seed("lines", table(old)), table(new), ["k"], quarantine
    )
    assert result.counts == counts
    assert_rows(result.labelled_rows().drop("change_type"), new)
    assert_rows(store["lines"], new)
    assert_rows(quarantine.read(schema_from_files=True), [])


def test_skewed_keys_merge_correctly_and_are_distributed_across_tasks(
    spark, store, table, monkeypatch
):
    def make_skewed_df(value_expr, key_expr):
        return spark.range(0, 70_000, 1, 1).selectExpr(
            f"string({value_expr}) AS v", f"int({key_expr}) AS k"
        )

    def materialize_spy(rows, materialize=merge.materialize):
        task_row_counts.extend(count_rows_per_task(rows))
        return materialize(rows)

    task_row_counts = []
    quarantine = store.quarantine("lines")
    monkeypatch.setattr(merge, "materialize", materialize_spy)
    target_df = (
        table([("a", None), ("7", 1), ("a", 5)])
        .union(make_skewed_df("id", 2))
        .union(make_skewed_df("id % 2", 3))
    )
    source_df = (
        table([("1", 3), ("b", 5)])
        .union(make_skewed_df("id", "NULL"))
        .union(make_skewed_df(7, 1))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        result = merge_with_quarantine(
            store.seed("lines", target_df), source_df, ["k"], quarantine
        )
    assert_rows(
        result.labelled_rows(),
        [
            ("a", None, "held"),
            ("7", 1, "unchanged"),
            ("1", 3, "update"),
            ("b", 5, "update"),
        ],
    )
    assert result.counts == {"held": 1, "update": 2, "delete": 1}
    assert to_multiset(quarantine.read()) == to_multiset(make_skewed_df("id", "NULL"))
    assert max(task_row_counts) < 25_000


def test_merges_key_only_table_without_conflicts(store, table):
    snapshot = store.seed("keys", table([("a", 1), ("b", 1)]))
    source_rows = [("a", 1), ("c", None)]
    result = merge_with_quarantine(
        snapshot, table(source_rows * 2), ["k", "v"], store.quarantine("k")
    )
    assert_rows(result.labelled_rows(), [("a", 1, "unchanged"), ("c", None, "insert")])


def test_merge_tables_continues_after_rejected_table(store, table):
    source = {
        "twins": table([("a", 7)] * 2),
        "narrow": table([]).drop("v"),
        "good": table(SOURCE),
    }
    for name in source:
        store.seed(name, table(TARGET))
    assert_rows(
        merge_tables(source, dict.fromkeys(source, ["k"]), store),
        [
            ("twins", "rejected", None, None, None, None, 7),
            ("narrow", "rejected", None, None, None, None, 7),
            ("good", "merged", 1, 4, 1, 2, 7),
        ],
    )
    assert_rows(store["twins"], TARGET)
    assert_rows(store["good"], SOURCE)


@pytest.mark.parametrize(
    ("live", "stored"), [([(1, "b")], [(1, "b")]), ([(1, "b")] * 2, [(1, "a")])]
)
def test_key_check_allows_merge_only_with_unique_keys(spark, store, live, stored):
    make_lines_df = partial(
        spark.createDataFrame, schema="order_number long, product_code string"
    )
    source = {
        ORDER_LINES: make_lines_df(live),
        OLD_ORDER_LINES: make_lines_df([(1, "a")]),
    }
    assert (
        merge_with_key_check(spark, source, output=store.root).count() == len(live) - 1
    )
    assert_rows(store[ORDER_LINES], stored)


def test_merge_into_existing_snapshot_requires_only_live_table(spark, store):
    store.seed(ORDERS, spark.range(2).toDF("order_number"))
    source = {ORDERS: spark.range(1, 3).toDF("order_number")}
    assert_rows(
        merge_mirror(spark, source, output=store.root),
        [(1, "unchanged"), (2, "insert")],
    )


KEYED_ROWS = st.dictionaries(
    st.none() | st.integers(0, 9), st.sampled_from([None, "", "a", "A", "a "])
)


@given(source=KEYED_ROWS, target=KEYED_ROWS, delete_missing=st.booleans())
def test_merge_matches_dict_update_semantics(
    spark, tmp_path_factory, source, target, delete_missing
):
    snapshot = Snapshot(spark, tmp_path_factory.mktemp("merge"))
    snapshot.create(spark.createDataFrame(list(target.items()), "k int, v string"))
    source_df = spark.createDataFrame(list(source.items()), "k int, v string")
    merge_into(snapshot, source_df, ["k"], delete_missing=delete_missing)
    assert_rows(
        snapshot.read(), list((source if delete_missing else target | source).items())
    )
