"""Tests for table copies and end-to-end pipeline runs through the library and the CLI."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopmirror.cli import main
from shopmirror.errors import SnapshotExistsError
from shopmirror.operators.checksums import detect_drift
from shopmirror.operators.copying import copy_tables
from shopmirror.plans.ingest.full_run import RunSettings, run_shop
from shopmirror.plans.ingest.snapshots import (
    resume_snapshots,
    create_validated_payment_snapshot,
)
from shopmirror.session import run_concurrently
from shopmirror.shop import LIVE_TABLES, ORDERS, PAYMENTS
from shopmirror.sources.tables import ParquetFolder
from shopmirror.storage.snapshots import Snapshot, SnapshotStore
from tests.support import (
    assert_rows,
    to_multiset,
    with_failing_task,
    get_file_mtimes,
    open_duckdb,
)


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, tmp_path)


def test_existing_snapshot_aborts_all_copies_unless_replacing(spark, store):
    store.seed("second", spark.range(1))
    source = {"first": spark.range(2), "second": spark.range(3)}
    mtimes_before = get_file_mtimes(store.root)
    with pytest.raises(SnapshotExistsError, match="second"):
        copy_tables(source, list(source), store)
    assert get_file_mtimes(store.root) == mtimes_before
    copy_tables(source, list(source), store, if_exists="replace")
    assert [store[table].count() for table in source] == [2, 3]


def test_resume_after_failure_skips_completed_tables(spark, store):
    source = {
        name: spark.range(size) for size, name in enumerate(["empty", "a", "b", "c"])
    }
    with pytest.raises(Exception, match="disk full"):
        copy_tables(
            source | {"b": with_failing_task(source["b"])},
            list(source),
            store,
            concurrency=1,
        )
    mtimes_before = get_file_mtimes(f"{store.root}/a")
    report = resume_snapshots(spark, source, tables=list(source), output=store.root)
    expected = [
        ("empty", "kept", 0),
        ("a", "kept", 1),
        ("b", "copied", 2),
        ("c", "copied", 3),
    ]
    assert_rows(report, expected)
    assert get_file_mtimes(f"{store.root}/a") == mtimes_before


def test_checksum_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def has_drift(*datasets):
        tables = [
            spark.createDataFrame(rows, "a string, b string") for rows in datasets
        ]
        return detect_drift(*tables, F.lit("all")).first().drifted

    left, right = ("x", None), (None, "x")
    assert not has_drift([left, right], [right, left])
    assert has_drift([left, left], [right, right])
    assert has_drift([left, left, right], [left, right, right])


def test_payment_key_violations_are_quarantined_and_rerun_overwrites_outputs(
    spark, store
):
    schema = "customer_number long, check_number string, amount decimal(10,2)"
    one, two = Decimal(1), Decimal(2)
    dirty_rows = [
        (1, "", one),
        (1, "", one),
        (2, "a", one),
        (2, "a", two),
        (None, "a", one),
    ]
    create_validated_payment_snapshot(
        spark, {PAYMENTS: spark.createDataFrame(dirty_rows, schema)}, output=store.root
    )
    assert_rows(store[PAYMENTS], [(1, "", one)])
    quarantined_df = (
        store.quarantine(PAYMENTS).read().select("customer_number", "verdict")
    )
    assert_rows(quarantined_df, [(2, "conflict"), (2, "conflict"), (None, "no_key")])

    clean_df = spark.createDataFrame([(3, "b", None)], schema)
    create_validated_payment_snapshot(spark, {PAYMENTS: clean_df}, output=store.root)
    assert_rows(store[PAYMENTS], [(3, "b", None)])
    assert_rows(store.quarantine(PAYMENTS).read(), [])


def test_full_run_recovers_from_failure_and_is_idempotent(spark, odd_shop, store):
    source = {table: ParquetFolder(spark, odd_shop)[table] for table in LIVE_TABLES}
    settings = RunSettings(result_format="parquet")
    with pytest.raises(Exception, match="disk full"):
        run_shop(
            spark,
            source | {ORDERS: with_failing_task(source[ORDERS])},
            store.root,
            settings,
        )
    restart_report = to_multiset(run_shop(spark, source, store.root, settings))
    assert len(restart_report) == 11
    assert to_multiset(run_shop(spark, source, store.root, settings)) == restart_report
    for table in LIVE_TABLES:
        assert to_multiset(store[table]) == to_multiset(source[table])


def test_unsupported_result_format_fails_before_copying(spark, odd_shop, store):
    with pytest.raises(ValueError, match="result format"):
        run_shop(spark, odd_shop, store.root, RunSettings(result_format="csv"))
    assert not get_file_mtimes(store.root)


def test_concurrent_actions_inherit_scheduler_pool(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        pools = run_concurrently(
            spark, lambda _: sc.getLocalProperty("spark.scheduler.pool"), "ab"
        )
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)
    assert pools == {"a": "nightly", "b": "nightly"}


def test_cli_runs_full_pipeline_then_job_on_snapshots(
    spark, sample_shop, store, capsys
):
    options = ["--format", "parquet", "--office", "14", "--cancelled-status", "Held"]
    assert main(["run", "--folder", sample_shop, "--output", store.root, *options]) == 0
    assert "revenue_product_line" in capsys.readouterr().out
    [(employee_count, held_order_count)] = (
        open_duckdb(sample_shop)
        .sql(
            """SELECT (SELECT count(*) FROM shop_employees WHERE office_code = '14'), count(*)
               FROM shop_orders JOIN shop_customers USING (customer_number) WHERE status = 'Held'"""
        )
        .fetchall()
    )
    assert store["japan_employees"].count() == employee_count
    assert (
        sum(count for _, count in store["cancelled_count_by_country"].collect())
        == held_order_count
    )

    output_path = f"{store.root}/best"
    job_args = [
        "job",
        "top_customers",
        "--snapshots",
        store.root,
        "--set",
        "limit=3",
        "--save",
        output_path,
    ]
    assert main(job_args) == 0
    assert Snapshot(spark, output_path).read().count() == 3


def test_cli_merges_arbitrary_table_on_composite_key(
    spark, store, tmp_path_factory, capsys
):
    folder = tmp_path_factory.mktemp("live")
    source_rows = [("b", 1, "x", True), ("a", 2, "x", False)]
    spark.createDataFrame(
        source_rows, "v string, k int, j string, new boolean"
    ).write.parquet(f"{folder}/things.parquet")
    target_df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 1, "y")], "v string, k int, j string"
    )
    snapshot = store.seed("things", target_df)
    merge_args = [
        "merge",
        "things",
        "--folder",
        str(folder),
        "--snapshot",
        snapshot.path,
    ]
    assert main([*merge_args, "--key", "k", "--key", "j"]) == 1
    assert "new is boolean" in capsys.readouterr().err
    assert main([*merge_args, "--key", "k", "--key", "j", "--allow-added-columns"]) == 0
    assert_rows(store["things"], source_rows)
    capsys.readouterr()
    assert main(["obsolete", store.root, "--keep", "1"]) == 0
    assert capsys.readouterr().out.startswith(f"{snapshot.path}/_aside/v1-")


def test_cli_lists_jobs_and_reports_usage_errors(capsys):
    assert main(["list"]) == 0
    assert "merge_mirror" in capsys.readouterr().out
    assert main(["job", "nothing", "--folder", "."]) == 1
    assert main(["job", "top_customers", "--folder", ".", "--set", "size=3"]) == 1
    stderr = capsys.readouterr().err
    assert "no job 'nothing'" in stderr and "not 'size'" in stderr
