from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from shopmirror.errors import (
    ConcurrentWriteError,
    ConfigurationError,
    SnapshotExistsError,
    SnapshotNotFoundError,
)
from shopmirror.plans.ingest.full_run import shop_full_run
from shopmirror.plans.reports.cancellations import cancelled_orders_by_country
from shopmirror.plans.reports.revenue import revenue_by_product_line
from shopmirror.plans.staff.rosters import masked_office_roster
from shopmirror.storage import files, snapshots
from shopmirror.storage.journal import CommitLog
from shopmirror.storage.results import (
    DELTA,
    FORMAT_VARIABLE,
    PARQUET,
    read_result,
    require_format,
    write_result,
)
from shopmirror.storage.snapshots import Partitioning, Snapshot, SnapshotStore
from shopmirror.storage.workspace import (
    Workspace,
    materialize,
    materialized,
    get_shared_folder,
)
from tests.support import assert_rows, with_failing_task, get_file_mtimes

BY_MONTH = Partitioning("month", "trunc(day, 'month')")
PARTITIONINGS = [None, Partitioning("ten", "id div 10")]


@pytest.fixture
def snapshot(spark, tmp_path):
    return Snapshot(spark, tmp_path / "table")


@pytest.fixture
def has_delta(spark, monkeypatch):
    monkeypatch.delenv(FORMAT_VARIABLE)
    try:
        require_format(spark, DELTA)
    except ConfigurationError:
        return False
    return True


@pytest.fixture
def own_session(spark):
    """Activate a separate SparkSession so that registrations do not leak into other tests."""
    session = spark.newSession()
    activate = spark._jvm.SparkSession.setActiveSession
    activate(session._jsparkSession)
    yield session
    activate(spark._jsparkSession)


def assert_all_readers_find(snapshot, expected_ids):
    expected = [(row_id,) for row_id in expected_ids]
    assert_rows(snapshot.read(), expected)
    assert_rows(snapshot.spark.read.parquet(snapshot.path).select("id"), expected)
    assert_rows(pq.read_table(snapshot.path, columns=["id"]), expected)


def get_version_folder(snapshot, version):
    return f"{snapshot.path}/_aside/{min(snapshot.version(version).parts.values())}"


def test_snapshot_preserves_rows_and_schema(spark, snapshot):
    schema = "`a.b c` int, `e-mail` string, image binary, tags map<string,array<int>>"
    rows = [
        (1, "", b"\x00", {"k": [1]}),
        (1, "", b"\x00", {"k": [1]}),
        (2, None, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    snapshot.create(df)
    for loaded_df in (snapshot.read(), snapshot.read(schema_from_files=True)):
        assert loaded_df.schema == df.schema
        assert loaded_df.orderBy("`a.b c`").collect() == df.collect()


def test_create_rejects_existing_snapshot_without_modifying_files(spark, snapshot):
    snapshot.create(spark.range(3))
    mtimes_before = get_file_mtimes(snapshot.path)
    with pytest.raises(SnapshotExistsError):
        snapshot.create(spark.range(5))
    assert get_file_mtimes(snapshot.path) == mtimes_before


@pytest.mark.parametrize(
    "name", ["data.parquet", "year=2005/data.parquet", "_delta_log/0.json"]
)
def test_write_rejects_path_with_unmanaged_files(spark, snapshot, name):
    unmanaged_file = Path(snapshot.path, name)
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.touch()
    for write in (
        snapshot.create,
        snapshot.replace,
        Snapshot(spark, unmanaged_file).replace,
    ):
        with pytest.raises(SnapshotExistsError):
            write(spark.range(5))
    assert list(get_file_mtimes(snapshot.path)) == [unmanaged_file]


def test_unmanaged_file_in_existing_snapshot_blocks_next_write(spark, snapshot):
    snapshot.create(spark.range(1))
    Path(snapshot.path, "other.parquet").touch()
    with pytest.raises(SnapshotExistsError, match="other.parquet"):
        snapshot.replace(spark.range(5))


@pytest.mark.parametrize("layout", PARTITIONINGS)
def test_parquet_readers_see_only_current_version(spark, snapshot, layout):
    snapshot.create(spark.range(25), layout)
    with pytest.raises(Exception, match="disk full"):
        snapshot.replace(with_failing_task(spark.range(100)), layout)
    assert_all_readers_find(snapshot, range(25))
    snapshot.append(snapshot.settle(), spark.range(25, 35))
    assert_all_readers_find(snapshot, range(35))
    snapshot.replace(spark.range(0), layout)
    assert_all_readers_find(snapshot, [])
    snapshot.append(snapshot.settle(), spark.range(12, 14))
    assert_all_readers_find(snapshot, [12, 13])


@pytest.mark.parametrize("layout", PARTITIONINGS)
@pytest.mark.parametrize("fatal_move", [1, 2, 4])
def test_recovers_from_crash_between_file_moves(
    spark, snapshot, monkeypatch, layout, fatal_move
):
    snapshot.create(spark.range(0, 20, numPartitions=2), layout)
    original_move, move_counter = files.move, count(1)

    def failing_move(*args):
        if next(move_counter) == fatal_move:
            raise OSError("power cut, made up for the test")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(files, "move", failing_move)
        snapshot.replace(spark.range(5, 15, numPartitions=2), layout)
    assert_rows(snapshot.read(), [(row_id,) for row_id in range(5, 15)])
    snapshot.settle()
    assert_all_readers_find(snapshot, range(5, 15))
    assert snapshot.read(snapshot.version(1)).count() == 20


def test_replace_can_read_from_same_snapshot(spark, snapshot):
    snapshot.create(spark.range(2))
    snapshot.replace(snapshot.read().select((F.col("id") + 10).alias("id")))
    assert_all_readers_find(snapshot, [10, 11])
    assert_rows(snapshot.read(snapshot.version(1)), [(0,), (1,)])


def test_restore_reuses_files_of_earlier_version(spark, snapshot):
    snapshot.create(spark.range(1))
    snapshot.replace(spark.range(0))
    snapshot.restore(1)
    assert_all_readers_find(snapshot, [0])
    assert snapshot.obsolete_paths(keep_versions=1) == [get_version_folder(snapshot, 2)]


def test_cleanup_removes_only_versions_written_by_current_process(
    spark, snapshot, monkeypatch
):
    snapshot.create(spark.range(1))
    monkeypatch.setattr(snapshots, "_written", {})
    for row_count in range(2, 8):
        snapshot.replace(spark.range(row_count))
    remaining_paths = sorted(map(str, Path(snapshot.path, "_aside").iterdir()))
    assert remaining_paths == [
        get_version_folder(snapshot, version) for version in (1, 5, 6, 7)
    ]
    assert snapshot.obsolete_paths() == remaining_paths[:1]
    with pytest.raises(SnapshotNotFoundError, match="not kept"):
        snapshot.restore(2)
    assert_all_readers_find(snapshot, range(7))


def test_failed_initial_write_does_not_create_snapshot(spark, snapshot):
    with pytest.raises(Exception, match="disk full"):
        snapshot.create(with_failing_task(spark.range(100)))
    assert not snapshot.exists()
    with pytest.raises(SnapshotNotFoundError):
        snapshot.read()
    assert_rows(snapshot.create(spark.range(1)), [(0,)])


def test_failed_or_uncommitted_write_preserves_existing_rows(spark, snapshot):
    snapshot.create(spark.range(1))
    with pytest.raises(Exception, match="disk full"):
        snapshot.replace(with_failing_task(spark.range(100)))
    snapshot.stage(spark.range(100))
    assert_rows(snapshot.read(), [(0,)])
    snapshot.replace(spark.range(5, 6))
    assert_rows(snapshot.read(), [(5,)])


def test_rejects_write_from_stale_base_version(spark, snapshot):
    snapshot.create(spark.range(1))
    base_version = snapshot.version()
    snapshot.revise(base_version, spark.range(1, 2))
    with pytest.raises(ConcurrentWriteError):
        snapshot.revise(base_version, spark.range(2, 3))
    assert_rows(snapshot.read(), [(1,)])


def test_reads_and_overwrites_only_selected_partitions(spark, snapshot):
    january = (1, date(2005, 1, 9))
    february = (2, date(2005, 2, 9))
    df = spark.createDataFrame([january, february, (3, None)], "id int, day date")
    snapshot.create(df, BY_MONTH)
    assert_rows(
        snapshot.read(partitions=[date(2005, 1, 1), None]), [january, (3, None)]
    )
    february_files = snapshot.read(partitions=["2005-02-01"]).inputFiles()

    null_date_df = spark.createDataFrame([(4, None)], df.schema)
    snapshot.revise(snapshot.version(), null_date_df, partitions=["2005-01-01", None])
    assert_rows(snapshot.read(), [february, (4, None)])
    assert snapshot.read(partitions=["2005-02-01"]).inputFiles() == february_files


def test_rejects_invalid_partitioning(spark, snapshot):
    with pytest.raises(ValueError, match="already"):
        snapshot.create(spark.range(1), Partitioning("ID", "id"))
    with pytest.raises(ValueError, match="date or an integer"):
        snapshot.create(spark.range(1), Partitioning("name", "string(id)"))


def test_obsolete_paths_exclude_retained_and_staged_versions(spark, snapshot):
    for row_count in (1, 2, 3):
        snapshot.replace(spark.range(row_count))
    snapshot.stage(spark.range(4))
    paths = [get_version_folder(snapshot, version) for version in (1, 2)]
    assert snapshot.obsolete_paths(keep_versions=2) == paths[:1]
    assert snapshot.obsolete_paths(keep_versions=1) == paths


def test_obsolete_paths_exclude_latest_snapshot_set(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path)
    with pytest.raises(SnapshotNotFoundError):
        store.last_set()
    snapshot = store.snapshot("table")
    store.publish_set({"table": snapshot.stage(spark.range(1))})
    for row_count in (2, 3):
        snapshot.replace(spark.range(row_count))
    assert store.obsolete_paths(keep_versions=1) == [get_version_folder(snapshot, 2)]


def test_commit_log_finds_latest_entry(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    for version in range(1, 19):
        assert commit_log.last_number() == version - 1
        commit_log.write(version, {"text": "é"})
    assert commit_log.read(18) == {"text": "é"}


def test_parquet_result_is_fully_overwritten(spark, tmp_path):
    write_result(spark.range(3), tmp_path, PARQUET)
    write_result(spark.range(1).select(F.lit("x").alias("other")), tmp_path, PARQUET)
    assert_rows(read_result(spark, tmp_path, PARQUET), [("x",)])
    assert_rows(pq.read_table(tmp_path), [("x",)])


def test_delta_result_is_fully_overwritten(spark, tmp_path, has_delta):
    if not has_delta:
        pytest.skip("needs the Delta connector")
    write_result(spark.range(3), tmp_path)
    assert_rows(write_result(spark.range(1), tmp_path), [(0,)])


def test_delta_write_calls_connector_in_overwrite_mode(
    own_session, tmp_path, has_delta
):
    if has_delta:
        pytest.skip("the real connector is tested instead")

    class FakeDeltaReader(DataSourceReader):
        def read(self, partition):
            yield (int((tmp_path / "row_count").read_text()),)

    class FakeDeltaWriter(DataSourceWriter):
        def write(self, iterator):
            (tmp_path / "row_count").write_text(str(len(list(iterator))))
            return WriterCommitMessage()

    class FakeDeltaSource(DataSource):
        """Fake "delta" data source whose reader returns the number of rows written."""

        name = classmethod(lambda _: "delta")

        def schema(self):
            return "row_count long"

        def reader(self, schema):
            return FakeDeltaReader()

        def writer(self, schema, overwrite):
            assert overwrite and self.options["path"] == str(tmp_path)
            return FakeDeltaWriter()

    own_session.dataSource.register(FakeDeltaSource)
    assert_rows(write_result(own_session.range(3, numPartitions=1), tmp_path), [(3,)])


def test_format_defaults_to_delta_without_fallback(
    spark, odd_shop, tmp_path, has_delta
):
    if has_delta:
        pytest.skip("needs a session without the Delta connector")
    with pytest.raises(ConfigurationError, match="Delta connector"):
        write_result(spark.range(1), tmp_path)
    jobs = (
        cancelled_orders_by_country,
        revenue_by_product_line,
        masked_office_roster,
        shop_full_run,
    )
    for job in jobs:
        with pytest.raises(ConfigurationError, match="Delta connector"):
            job(spark, odd_shop, output=tmp_path)
    assert not get_file_mtimes(tmp_path)


def test_rejects_unsupported_format(spark, tmp_path):
    with pytest.raises(ValueError, match="csv"):
        write_result(spark.range(1), tmp_path, "csv")


def test_materialize_computes_once_and_writes_to_checkpoint_dir(spark):
    df = materialize(
        spark.range(3).select(F.expr("reflect('java.lang.System', 'nanoTime')"))
    )
    assert sorted(df.collect()) == sorted(df.select("*").collect())
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_materialized_table_is_deleted_on_context_exit(spark):
    with materialized(spark.range(3)) as df:
        folder = Path(urlparse(df.inputFiles()[0]).path).parent
        assert folder.exists()
    assert not folder.exists()


def test_workspace_deletes_all_except_retained_tables(spark):
    with Workspace(spark) as workspace:
        tables = [workspace.table(spark.range(3)) for _ in range(3)]
        folders = [
            Path(urlparse(table.inputFiles()[0]).path).parent for table in tables
        ]
        assert workspace.advance(tables[0], tables[0].filter("id > 0")).count() == 2
        workspace.keep(tables[1])
        assert [folder.exists() for folder in folders] == [False, True, True]
    assert [folder.exists() for folder in folders] == [False, True, False]


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
