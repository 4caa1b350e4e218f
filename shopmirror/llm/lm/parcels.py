"""Aggregate and look up word counts, packing words by hash bucket for the shuffle.

A corpus has so many rare words that one row per word would cost more than the counting itself.
Instead, words that share a hash bucket are packed into one row. The hash is used only for
partitioning; words are compared in full. The bucket count scales with the corpus, which keeps
per-task memory bounded.

Words contain no whitespace, so they are serialized as space-delimited strings. In an array, Spark
would add an eight-byte offset entry per word and pad each word to a multiple of eight bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shopmirror.llm.core.batches import column_to_array, text_bytes
from shopmirror.llm.core.ragged import Ragged, changes, lengths_to_offsets
from shopmirror.llm.core.shards import repartition_and_group
from shopmirror.llm.core.words import Words

WORD_COUNTS_SCHEMA = "bucket long, word string, count array<long>"
LOOKUP_REQUEST_SCHEMA = "bucket long, word string, shard long"


def serialize_words(words: pa.ListArray) -> pa.Array:
    """Join each word list with spaces. Empty lists become null, as "" denotes the empty word."""
    return pc.if_else(
        pc.greater(words.value_lengths(), 0), pc.binary_join(words, " "), None
    )


def deserialize_words(strings: pa.Array) -> pa.ListArray:
    """Split the output of ``serialize_words`` back into word lists."""
    return pc.split_pattern(strings, " ").fill_null([])


def pack_words(words: pa.Table, num_buckets: int) -> pa.Table:
    """Return one row per ``bucket``, sorted, with ``word`` serialized and other columns as lists.

    Buckets are hash ranges, so words packed together stay in nearby buckets for any bucket count.
    """
    bucket_ids = _marks(column_to_array(words, "word")) * num_buckets >> 32
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    starts = np.flatnonzero(changes(bucket_ids[order]))
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    list_columns = {
        name: pa.ListArray.from_arrays(
            offsets, column_to_array(words, name).take(order)
        )
        for name in words.column_names
    }
    return pa.table(
        {
            "bucket": bucket_ids[order[starts]],
            **list_columns,
            "word": serialize_words(list_columns["word"]),
        }
    )


def unpack_words(packed: pa.Table) -> pa.Table:
    """Explode packed rows into one row per ``word`` with its ``count``."""
    words = deserialize_words(column_to_array(packed, "word"))
    counts = column_to_array(packed, "count")
    return pa.table({"word": words.flatten(), "count": counts.flatten()})


def get_word_counts(words: pa.Array, word_counts: pa.Table) -> np.ndarray:
    """Look up each word's ``count`` in ``word_counts``, defaulting to 0 for missing words."""
    indices = pc.index_in(words, column_to_array(word_counts, "word"))
    return column_to_array(word_counts, "count").take(indices).fill_null(0).to_numpy()


def sum_counts_by_word(counts: pa.Table) -> pa.Table:
    """Group by ``word`` and sum ``count``."""
    words = column_to_array(counts, "word").dictionary_encode()
    sums = np.zeros(len(words.dictionary), np.int64)
    np.add.at(sums, words.indices.to_numpy(), counts["count"].to_numpy())
    return pa.table({"word": words.dictionary, "count": sums})


def aggregate_word_counts(packed_df: DataFrame, num_buckets: int) -> DataFrame:
    """Return the total ``count`` per ``word`` from packed ``WORD_COUNTS_SCHEMA`` rows."""

    def aggregate_bucket(packed: pa.Table) -> pa.Table:
        return sum_counts_by_word(unpack_words(packed))

    return repartition_and_group(packed_df, "bucket", num_buckets).applyInArrow(
        aggregate_bucket, "word string, count long"
    )


def lookup_word_counts(
    requests_df: DataFrame, counts_df: DataFrame, num_buckets: int
) -> DataFrame:
    """Add a ``count`` array to each ``LOOKUP_REQUEST_SCHEMA`` row, with 0 for missing words.

    ``counts_df`` is the output of ``aggregate_word_counts``.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pack_words(pa.table(batch), num_buckets).to_batches()

    def lookup_bucket(requests: pa.Table, packed_counts: pa.Table) -> pa.Table:
        words = deserialize_words(column_to_array(requests, "word"))
        counts = get_word_counts(words.flatten(), unpack_words(packed_counts))
        count_lists = Ragged(
            counts, lengths_to_offsets(words.value_lengths().to_numpy())
        ).to_arrow()
        return requests.append_column("count", count_lists)

    grouped_counts = repartition_and_group(
        counts_df.mapInArrow(pack_batches, WORD_COUNTS_SCHEMA), "bucket", num_buckets
    )
    schema = f"{LOOKUP_REQUEST_SCHEMA}, count array<long>"
    return (
        repartition_and_group(requests_df, "bucket", num_buckets)
        .cogroup(grouped_counts)
        .applyInArrow(lookup_bucket, schema)
    )


def _marks(words: pa.Array) -> np.ndarray:
    encoded = text_bytes(words)
    word_spans = Words(
        encoded, encoded.offsets[:-1], encoded.offsets[1:], np.arange(len(words) + 1)
    )
    return (word_spans.hashes() >> 32).astype(np.int64)
