"""Corpus-wide lookups for documents hash-partitioned into shards of a few megabytes.

Each shard requests each of its distinct keys once, and the responses are cogrouped with its
documents. Even a hot key costs only one entry per shard, and no positions are shuffled. The shard
count scales with the corpus, so per-task memory stays bounded.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shopmirror.llm.core.batches import binary_array, column_to_array, text_bytes
from shopmirror.llm.core.ragged import Ragged, changes
from shopmirror.operators.skew import get_shuffle_partitions

SHARD_BYTES = 1 << 22

_ROW_OVERHEAD_BYTES = 64
_SHARDS_PER_BUCKET = 2
_TASK_FACTOR = 4


def row_bytes() -> Column:
    """Estimate row size as the byte length of ``text`` plus a fixed overhead."""
    return F.octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES


def corpus_bytes(df: DataFrame) -> int:
    """Estimate the total size of all rows in bytes."""
    return df.agg(F.sum(row_bytes())).first()[0] or 0


def shard_count(total_size: float, shard_size: int) -> int:
    """Return the number of shards needed to hold ``total_size``, with a minimum of one."""
    return max(1, ceil(total_size / shard_size))


def hash_shard_id(num_shards: int) -> Column:
    """Hash ``row_key`` to a shard ID, spreading duplicate texts and large sources across shards."""
    return F.pmod(F.xxhash64("row_key"), F.lit(num_shards))


def repartition_and_group(df: DataFrame, key: str, num_groups: int) -> GroupedData:
    """Repartition and group by a ``key`` with ``num_groups`` distinct values.

    Each group is expensive, and hash partitioning assigns several to some tasks. Using more than
    the usual number of shuffle partitions keeps those tasks from becoming stragglers.
    """
    return df.repartition(
        min(num_groups, _TASK_FACTOR * get_shuffle_partitions(df)), key
    ).groupBy(key)


def group_by_shard(df: DataFrame, num_shards: int) -> GroupedData:
    """Group rows into shards by ``hash_shard_id``."""
    return repartition_and_group(
        df.withColumn("shard", hash_shard_id(num_shards)), "shard", num_shards
    )


def with_corpus_counts(
    df: DataFrame,
    fingerprint_fn: Callable[[pa.Array], Ragged],
    finalize_fn: Callable[[pa.Table, Ragged, np.ndarray], dict],
    schema: str,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Compute corpus-wide counts of each document's fingerprints and apply ``finalize_fn``.

    ``df`` must have ``row_key`` and ``text`` columns. ``finalize_fn`` receives a shard's rows,
    their fingerprints and a count per fingerprint, and returns the columns of ``schema``.

    Fingerprints are shuffled as four bytes within buckets of about a million, so a few in ten
    thousand collide and share a count. Counts are never underestimated, and equal fingerprints get
    equal counts. Callers that need exact results must verify apparent duplicates.
    """
    num_shards = shard_count(corpus_bytes(df), shard_bytes)
    num_buckets = shard_count(num_shards, _SHARDS_PER_BUCKET)

    def to_lookup_keys(fingerprints: Ragged) -> np.ndarray:
        bucket_ids = (fingerprints.values >> 32) * num_buckets >> 32
        return bucket_ids << 32 | fingerprints.values & 0xFFFFFFFF

    def build_requests(shard: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            to_lookup_keys(fingerprint_fn(column_to_array(shard, "text"))),
            return_counts=True,
        )
        bucket_ids = (keys >> 32).astype(np.int64)
        starts = np.flatnonzero(changes(bucket_ids))
        hashes = Ragged(keys.astype(np.uint32), np.append(starts, len(keys)))
        shard_ids = np.full(len(starts), shard["shard"][0].as_py())
        return _pack_fingerprints(shard_ids, bucket_ids[starts], hashes, counts)

    def finalize_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
        fingerprints = fingerprint_fn(column_to_array(shard, "text"))
        return pa.table(
            finalize_fn(
                shard,
                fingerprints,
                _lookup_counts(to_lookup_keys(fingerprints), responses),
            )
        )

    message_schema = "shard long, bucket long, marks binary, counts binary"
    requests = group_by_shard(df, num_shards).applyInArrow(
        build_requests, message_schema
    )
    responses_by_shard = repartition_and_group(
        repartition_and_group(requests, "bucket", num_buckets).applyInArrow(
            _aggregate_bucket_counts, message_schema
        ),
        "shard",
        num_shards,
    )
    return (
        group_by_shard(df, num_shards)
        .cogroup(responses_by_shard)
        .applyInArrow(finalize_shard, schema)
    )


def _pack_fingerprints(
    shard_ids: np.ndarray, bucket_ids: np.ndarray, hashes: Ragged, counts: np.ndarray
) -> pa.Table:
    """Serialize hashes and counts into one row per non-empty (shard, bucket) pair."""
    counts = np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)
    packed = [binary_array(hashes), binary_array(Ragged(counts, hashes.offsets))]
    table = pa.table(
        [shard_ids, bucket_ids, *packed], ["shard", "bucket", "marks", "counts"]
    )
    return table.filter(hashes.lengths() > 0)


def _unpack_column(parcels: pa.Table, name: str) -> Ragged:
    raw = text_bytes(column_to_array(parcels, name))
    return Ragged(raw.values.view(np.uint32), raw.offsets // 4)


def _aggregate_bucket_counts(parcels: pa.Table) -> pa.Table:
    """Sum one bucket's counts by hash and return only the totals above one to each shard."""
    hashes = _unpack_column(parcels, "marks")
    _, inverse = np.unique(hashes.values, return_inverse=True)
    totals = np.bincount(inverse, _unpack_column(parcels, "counts").values)[inverse]
    shard_ids = parcels["shard"].to_numpy()
    bucket_ids = parcels["bucket"].to_numpy()
    return _pack_fingerprints(
        shard_ids, bucket_ids, hashes.filter(totals > 1), totals[totals > 1]
    )


def _lookup_counts(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    if responses.num_rows == 0:
        return np.ones(len(keys), np.uint32)
    responses = responses.sort_by("bucket")
    hashes = _unpack_column(responses, "marks")
    bucket_ids = np.repeat(
        responses["bucket"].to_numpy().astype(np.uint64), hashes.lengths()
    )
    repeated_keys = bucket_ids << 32 | hashes.values
    indices = np.minimum(np.searchsorted(repeated_keys, keys), len(repeated_keys) - 1)
    return np.where(
        repeated_keys[indices] == keys,
        _unpack_column(responses, "counts").values[indices],
        1,
    )
