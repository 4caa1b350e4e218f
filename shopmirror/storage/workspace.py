"""Intermediate tables materialized on the cluster's shared storage.

A materialized table survives executor loss, truncates the lineage of iterative jobs and gives
the planner accurate size statistics.
"""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shopmirror.errors import ConfigurationError
from shopmirror.storage.files import TemporaryFolder

LOCAL_FOLDER_VARIABLE = "SHOPMIRROR_WORK_DIR"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The library's folder under ``spark.checkpoint.dir``.

    Only local mode may leave that unset. It then works under ``$SHOPMIRROR_WORK_DIR``, or else in
    the session's warehouse.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = os.environ.get(LOCAL_FOLDER_VARIABLE) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    return f"{folder.rstrip('/')}/shopmirror"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new unique path under the shared folder."""
    return (
        str(output).rstrip("/")
        if output
        else f"{get_shared_folder(spark)}/output/{uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a temporary table that is deleted when the application exits."""
    folder = _scratch_folder(rows.sparkSession)
    try:
        return _write_and_reopen(rows, folder.path)
    finally:
        folder.remove_on_exit()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` to a temporary table that is deleted when the ``with`` block exits."""
    folder = _scratch_folder(rows.sparkSession)
    try:
        yield _write_and_reopen(rows, folder.path)
    finally:
        folder.remove()


def pinned(rows: DataFrame) -> DataFrame:
    """Return ``rows`` as a DataFrame that yields the same data on every read.

    A deterministic plan over files needs no copy, as the file listing is fixed at load time.
    Anything else, such as a database read, is materialized to an intermediate table.
    """
    plan = rows._jdf.queryExecution().analyzed()
    leaves = plan.collectLeaves()
    is_file_based = all(
        leaf.nodeName() == "LogicalRelation"
        and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        for leaf in map(leaves.apply, range(leaves.size()))
    )
    return rows if is_file_based and plan.deterministic() else materialize(rows)


class Workspace:
    """Context manager that tracks a multi-step job's intermediate tables and deletes them on exit.

    A step's shuffle files are cleaned up as soon as its table is written, so the job needs disk
    space for its largest step rather than for all steps combined.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to a workspace table and read it back."""
        folder = _scratch_folder(self._spark)
        try:
            with _enable_shuffle_cleanup(self._spark):
                materialized_df = _write_and_reopen(rows, folder.path)
        except BaseException:
            folder.remove()
            raise
        self._folders[materialized_df] = folder
        return materialized_df

    def advance(self, previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
        """Materialize ``next_df``, then release ``previous_df``."""
        next_df = self.table(next_df)
        self.release(previous_df)
        return next_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the given workspace tables. Later steps must not read them."""
        for df in dfs:
            self._folders.pop(df).remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Retain a workspace table until the application exits."""
        self._folders.pop(df).remove_on_exit()
        return df


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. With concurrent jobs, only the one that enabled it resets it."""
    with _shuffle_cleanup_lock:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP).lower() == "false"
        spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        if was_disabled:
            with _shuffle_cleanup_lock:
                spark.conf.set(_SHUFFLE_CLEANUP, False)


def _scratch_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, f"{get_shared_folder(spark)}/scratch")


def _write_and_reopen(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
