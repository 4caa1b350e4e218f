"""Test point-in-time snapshots of a source receiving concurrent writes."""

from threading import Lock

from pyspark.sql import functions as F

from shopmirror.operators.changelog import apply_changes
from shopmirror.plans.ingest.snapshots import snapshot_one_moment
from shopmirror.shop import (
    PRIMARY_KEYS,
    LIVE_TABLES,
    ORDER_CHANGES,
    ORDER_LINES,
    ORDERS,
    Shop,
)
from shopmirror.storage.snapshots import SnapshotStore
from tests.support import to_multiset


class MutatingSource:
    """Fake source that advances its change log on every read and omits orphaned order lines."""

    def __init__(self, spark, folder):
        self._tables = Shop(spark, folder, [*LIVE_TABLES, ORDER_CHANGES])
        self._reading = Lock()
        self.position = -20

    def __getitem__(self, table):
        with self._reading:
            self.position += 10
            return self.at(self.position, table)

    def at(self, position, table):
        change_log_df = self._tables[ORDER_CHANGES].filter(
            F.col("change_id") <= position
        )
        if table == ORDERS:
            return apply_changes(
                self._tables[table], change_log_df, PRIMARY_KEYS[ORDERS]
            )
        if table == ORDER_LINES:
            return self._tables[table].join(
                self.at(position, ORDERS), PRIMARY_KEYS[ORDERS], "left_semi"
            )
        return change_log_df if table == ORDER_CHANGES else self._tables[table]


def test_snapshot_preserves_referential_integrity_under_concurrent_writes(
    spark, odd_shop, tmp_path
):
    source = MutatingSource(spark, odd_shop)
    report_df = snapshot_one_moment(spark, source, output=tmp_path)
    log_position = report_df.agg(F.max("log_position")).first()[0]
    snapshots = SnapshotStore(spark, tmp_path).last_set()
    assert snapshots.keys() == set(LIVE_TABLES) and log_position < source.position
    assert (
        to_multiset(snapshots[ORDERS])
        == to_multiset(source.at(log_position, ORDERS))
        != to_multiset(source.at(-10, ORDERS))
    )
    assert (
        snapshots[ORDER_LINES]
        .join(snapshots[ORDERS], PRIMARY_KEYS[ORDERS], "left_anti")
        .isEmpty()
    )

    later_deletes_df = source[ORDER_CHANGES].filter(
        f"change_id > {log_position} AND op = 'D'"
    )
    actual_df = snapshots[ORDER_LINES]
    expected_df = source.at(log_position, ORDER_LINES)
    assert (
        to_multiset(
            expected_df.join(later_deletes_df, PRIMARY_KEYS[ORDERS], "left_anti")
        )
        <= to_multiset(actual_df)
        <= to_multiset(expected_df)
    )
