"""Tests for streaming jobs with incremental input, out-of-order data and interrupted batches."""

import os
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shopmirror.catalog import get_equivalent_sql
from shopmirror.shop import CUSTOMERS, EMPLOYEES, ORDER_CHANGES, ORDER_LINES, PAYMENTS
from shopmirror.storage.snapshots import Snapshot
from shopmirror.streaming import jobs
from shopmirror.streaming.replica import Replica
from tests.odd_shop import generate_edge_case_tables, write_tables
from tests.support import assert_matches_sql, assert_rows, to_multiset

STREAMED_TABLE = {
    jobs.stream_append_snapshot: PAYMENTS,
    jobs.stream_masked_roster: EMPLOYEES,
    jobs.stream_merge_orders: ORDER_CHANGES,
    jobs.stream_cancelled_by_country: ORDER_CHANGES,
    jobs.stream_hourly_changes: ORDER_CHANGES,
    jobs.stream_revenue_by_product_line: ORDER_LINES,
}
NUM_CHUNKS = 3


class ChunkedSource:
    """Edge-case dataset that delivers a job's streaming input table in chunks."""

    def __init__(self, spark, job, root: Path):
        tables = generate_edge_case_tables(seed=2)
        self._rows = tables.pop(STREAMED_TABLE[job])
        self._spark, self._job = spark, job
        self.source = write_tables(tables, root / "source")
        self.output = root / "output"
        self._inbox = root / "source" / f"{STREAMED_TABLE[job]}.parquet"
        self._inbox.mkdir()

    def deliver(self, chunk_id: int) -> Path:
        path = self._inbox / f"{chunk_id}.parquet"
        pq.write_table(
            self._rows.take(list(range(chunk_id, len(self._rows), NUM_CHUNKS))), path
        )
        return path

    def run(self):
        return self._job(
            self._spark, self.source, output=self.output, files_per_batch=1
        )

    def run_and_check(self):
        assert_matches_sql(self.run(), get_equivalent_sql(self._job), self.source)


def test_cancellation_report_reflects_customer_updates_and_deletes(spark, tmp_path):
    source = ChunkedSource(spark, jobs.stream_cancelled_by_country, tmp_path)
    path = f"{source.source}/{CUSTOMERS}.parquet"
    for chunk_ids in ([0], [], [1, 2]):
        customers = pq.read_table(path)
        index = customers.schema.get_field_index("country")
        pq.write_table(
            customers[1:].set_column(index, "country", customers["country"][:-1]), path
        )
        for chunk_id in chunk_ids:
            source.deliver(chunk_id)
        source.run_and_check()


def test_readers_ignore_files_from_uncommitted_batch(spark, tmp_path):
    source = ChunkedSource(spark, jobs.stream_append_snapshot, tmp_path)
    chunk_path = source.deliver(0)
    committed_rows = to_multiset(source.run())
    sink_path = source.output / "streamed_payments"
    (sink_path / "part-unfinished.parquet").write_bytes(chunk_path.read_bytes())
    assert to_multiset(spark.read.parquet(str(sink_path))) == committed_rows


def test_replica_writes_only_batch_rows_and_ignores_stale_changes(spark, tmp_path):
    def make_changes(*changes):
        rows = [
            (change_id, None, op, key, value) for change_id, op, key, value in changes
        ]
        schema = "change_id long, changed_at timestamp_ntz, op string, k long, v string"
        return spark.createDataFrame(rows, schema)

    def count_rows_on_disk():
        return sum(
            pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
        )

    initial_df = spark.range(100_000).selectExpr("id AS k", "'old' AS v")
    replica = Replica(Snapshot(spark, tmp_path), "k").seed(initial_df)
    replica.apply(
        make_changes((5, "D", 0, None), (6, "U", 1, None), (7, "U", 99_999, "last"))
    )
    assert count_rows_on_disk() == 100_003
    replica.fold()
    replica.apply(
        make_changes((1, "I", 0, "stale"), (2, "U", 1, "stale"), (3, "U", -1, "new"))
    )
    expected = [(-1, "new", 3), (1, None, 6), (2, "old", None)]
    assert_rows(replica.rows().filter("k < 3"), expected)
    replica.fold()
    assert_rows(spark.read.parquet(str(tmp_path)).filter("k < 3"), expected)
