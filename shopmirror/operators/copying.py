"""Copy source tables into snapshots."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmirror.functions.names import quoted_col, columns
from shopmirror.operators.changelog import DELETE_OP, apply_changes, get_latest_states
from shopmirror.operators.pruning import prune_by_key_range
from shopmirror.operators.schema import align_columns
from shopmirror.operators.skew import null_safe_join
from shopmirror.session import run_concurrently
from shopmirror.sources.tables import Tables
from shopmirror.storage.snapshots import Snapshot, SnapshotStore, Version
from shopmirror.storage.workspace import Workspace

IfExists = Literal["refuse", "replace", "keep"]
COPIED = "copied"
KEPT = "kept"


@dataclass(frozen=True)
class ChangeLog:
    """Configuration for the CDC table ``name``, which logs changes to ``table`` as they commit.

    ``followers`` are child tables whose rows reference ``table`` by ``keys`` and are inserted and
    deleted together with their parent row.
    """

    name: str
    table: str
    keys: list[str]
    followers: Sequence[str] = ()


def copy_tables(
    source: Tables,
    tables: Sequence[str],
    store: SnapshotStore,
    *,
    if_exists: IfExists = "refuse",
    concurrency: int = 8,
) -> dict[str, str]:
    """Copy each table into its snapshot and return its status, 'copied' or 'kept'.

    By default, the run fails before writing anything if any snapshot already exists. 'keep' resumes
    an interrupted run: complete snapshots are skipped, and partially written ones are copied again.
    """
    if if_exists not in ("refuse", "replace", "keep"):
        raise ValueError(
            f"if_exists must be 'refuse', 'replace' or 'keep', not {if_exists!r}"
        )
    if if_exists == "refuse":
        for table in tables:
            store.snapshot(table).require_absent()

    def copy_table(table: str) -> str:
        snapshot = store.snapshot(table)
        if if_exists == "keep" and snapshot.exists():
            snapshot.settle()
            return KEPT
        snapshot.replace(source[table])
        return COPIED

    return run_concurrently(store.spark, copy_table, tables, concurrency)


def copy_incremental(
    snapshot: Snapshot, source: DataFrame, watermark_col: str
) -> DataFrame:
    """Append source rows above the snapshot's high-water mark and return the updated snapshot.

    ``watermark_col`` must be monotonically increasing.
    """
    base_version = snapshot.settle()
    existing_rows = snapshot.read(base_version)
    watermark = existing_rows.agg(F.max(quoted_col(watermark_col))).first()[0]
    is_newer = (
        quoted_col(watermark_col).isNotNull()
        if watermark is None
        else quoted_col(watermark_col) > watermark
    )
    return snapshot.append(
        base_version, align_columns(source, existing_rows).filter(is_newer)
    )


def copy_point_in_time(
    source: Tables,
    tables: Sequence[str],
    store: SnapshotStore,
    log: ChangeLog,
    *,
    since: int | None = None,
    concurrency: int = 8,
) -> int | None:
    """Copy tables under concurrent writes as of one log position, and return that position.

    The logged table and its child tables are copied first, then the latest log position becomes the
    cutoff. The logged table is rolled forward to the cutoff, starting after ``since`` if it is
    known to include all changes up to that position. Child tables are re-read for changed keys
    only: rows are dropped for keys that don't exist at the cutoff, and the initial copy is kept for
    keys deleted after it. No child row is orphaned, but one that changes during the second read may
    be newer than the cutoff.

    Tables without a log can't be read as of a position. They are copied last, so they include
    everything inserted before the cutoff. No table is copied in full twice, and nothing is
    published until all writes finish. Use ``store.last_set()`` to read the tables back together.
    """
    child_tables = [table for table in log.followers if table in tables]

    def run_per_table(action, table_names):
        return run_concurrently(store.spark, action, table_names, concurrency)

    def read_changes_after(position: int | None) -> DataFrame:
        changes = source[log.name]
        return (
            changes
            if position is None
            else changes.filter(F.col("change_id") > position)
        )

    def stage_child_table(table: str) -> Version:
        upserted_keys = latest_states.filter(F.col("state").isNotNull()).select(
            columns(log.keys)
        )
        pruned_rows = prune_by_key_range(source[table], upserted_keys, log.keys[0])
        reread_rows = workspace.table(
            null_safe_join(pruned_rows, upserted_keys, log.keys, "left_semi")
        )
        later_changes = workspace.table(read_changes_after(cutoff))
        later_deletes = later_changes.filter(F.col("op") == DELETE_OP).select(
            columns(log.keys)
        )
        deleted_after_cutoff = workspace.table(
            null_safe_join(
                upserted_keys, later_deletes.distinct(), log.keys, "left_semi"
            )
        )
        stale_keys = null_safe_join(
            latest_states, deleted_after_cutoff, log.keys, "left_anti"
        )
        retained_rows = null_safe_join(
            initial_copies[table], stale_keys, log.keys, "left_anti"
        )
        refreshed_rows = null_safe_join(
            reread_rows, deleted_after_cutoff, log.keys, "left_anti"
        )
        return store.snapshot(table).stage(retained_rows.unionByName(refreshed_rows))

    def stage_table(table: str) -> Version:
        if table == log.table:
            return store.snapshot(table).stage(
                apply_changes(initial_copies[table], pending_changes, log.keys)
            )
        return store.snapshot(table).stage(source[table])

    with Workspace(store.spark) as workspace:
        initial_copies = run_per_table(
            lambda table: workspace.table(source[table]), [log.table, *child_tables]
        )
        cutoff = source[log.name].agg(F.max("change_id")).first()[0]
        pending_changes = workspace.table(
            read_changes_after(since).filter(F.col("change_id") <= F.lit(cutoff))
        )
        latest_states = workspace.table(
            get_latest_states(pending_changes, initial_copies[log.table], log.keys)
        )
        staged = run_per_table(stage_child_table, child_tables)
        store.publish_set(
            staged
            | run_per_table(
                stage_table, [table for table in tables if table not in staged]
            )
        )
    return cutoff
