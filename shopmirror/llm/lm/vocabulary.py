"""Corpus-wide word counts and a fixed-size symbol alphabet that covers every word.

Each of the most frequent words has its own symbol. All other words, seen or unseen, are hashed to
a symbol by suffix, which preserves language and punctuation cues. Words that share a symbol split
its probability in proportion to their smoothed counts, so the vocabulary size is unbounded.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmirror.llm.core.batches import (
    column_to_array,
    apply_in_slices,
    slices,
    text_bytes,
)
from shopmirror.llm.core.fitting import most_frequent
from shopmirror.llm.core.ragged import Ragged, lengths_to_offsets
from shopmirror.llm.core.words import mix64, split_words
from shopmirror.llm.lm import parcels
from shopmirror.llm.lm.gru import EOS_ID
from shopmirror.storage.workspace import materialize

SMOOTHING = 0.5

# Words are never empty, so the empty string is safe to use as the end-of-sequence (EOS) token.
_EOS_TOKEN = ""

# Bytes of per-slice counts that a task buffers before pre-aggregating and emitting them to Spark.
_MAX_BUFFER_BYTES = 1 << 24


def tokenize(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the distinct lowercased tokens and each text's token indices, ending with EOS."""
    words = split_words(pc.ascii_lower(texts))
    codes, hashes = pd.factorize(words.hashes(), size_hint=len(words.starts) // 4)
    word_positions = np.empty(len(hashes), np.int64)
    word_positions[codes] = np.arange(len(codes))
    unique_tokens = pa.concat_arrays(
        [words.strings(word_positions), pa.array([_EOS_TOKEN])]
    )
    indices = np.insert(codes, words.offsets[1:], len(unique_tokens) - 1)
    return unique_tokens, Ragged(indices, lengths_to_offsets(words.counts() + 1))


@dataclass(frozen=True)
class Alphabet:
    """Maps tokens to ``size`` symbols: the ``listed`` tokens (EOS first), then suffix buckets."""

    listed: pa.Array
    size: int

    @property
    def spark_type(self) -> str:
        """The Spark SQL type name for the values returned by ``symbols``."""
        return {1: "tinyint", 2: "smallint", 4: "int"}[
            np.min_scalar_type(-self.size).itemsize
        ]

    def symbols(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's symbol ID, using the smallest signed integer type that fits."""
        encoded = text_bytes(tokens)
        data = np.append(encoded.values, np.uint8(0))
        suffix = np.zeros(len(tokens), np.uint64)
        for from_end in (1, 2):
            byte = data.take(encoded.offsets[1:] - from_end, mode="clip")
            suffix = suffix << 8 | byte * (encoded.lengths() >= from_end)
        oov_ids = len(self.listed) + (
            mix64(suffix) % (self.size - len(self.listed))
        ).astype(np.int64)
        ids = pc.index_in(tokens, self.listed).fill_null(-1).to_numpy()
        return np.where(ids >= EOS_ID, ids, oov_ids).astype(
            np.min_scalar_type(-self.size)
        )


@dataclass(frozen=True)
class Vocabulary:
    """The ``counts`` of all training tokens, plus summaries small enough to send to every task.

    ``frequent`` is a bounded subset of the counts. ``masses`` holds the smoothed count per symbol,
    with mass reserved for one unknown word in each suffix bucket. ``buckets`` is the number of
    groups used to aggregate the counts.
    """

    counts: DataFrame
    total: int
    distinct: int
    frequent: pa.Table
    alphabet: Alphabet
    masses: np.ndarray
    buckets: int

    @classmethod
    def count(
        cls,
        texts: DataFrame,
        buckets: int,
        num_symbols: int,
        max_frequent: int,
        max_word_bytes: int = 64,
    ) -> "Vocabulary":
        """Count all tokens in the ``text`` column. The last two arguments limit ``frequent``."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _partial_counts(batches):
                yield from parcels.pack_words(
                    parcels.sum_counts_by_word(chunk), buckets
                ).to_batches()

        partial_df = texts.select("text").mapInArrow(
            count_partition, parcels.WORD_COUNTS_SCHEMA
        )
        counts_df = materialize(parcels.aggregate_word_counts(partial_df, buckets))
        short_df = counts_df.where(F.octet_length("word") <= max_word_bytes).select(
            "word", "count"
        )
        frequent = most_frequent(short_df, max_frequent)
        frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
        top_words = column_to_array(frequent, "word")[
            : num_symbols * 3 // 4 - 1
        ].to_pylist()
        alphabet = Alphabet(
            pa.array(dict.fromkeys([_EOS_TOKEN, *top_words]), pa.string()), num_symbols
        )

        def encode_words(words: pa.Array) -> pa.Array:
            return pa.array(alphabet.symbols(words), pa.int64())

        symbol = apply_in_slices(encode_words, "long", F.col("word"))
        by_symbol = counts_df.withColumn("symbol", symbol).groupBy("symbol")
        occurrences, num_words = np.zeros((2, num_symbols), np.int64)
        for symbol_id, total, distinct in by_symbol.agg(
            F.sum("count"), F.count("*")
        ).collect():
            occurrences[symbol_id], num_words[symbol_id] = total, distinct
        oov_slots = (np.arange(num_symbols) >= len(alphabet.listed)) | (num_words == 0)
        masses = occurrences + SMOOTHING * (num_words + oov_slots)
        total = int(occurrences.sum())
        distinct = int(num_words.sum())
        return cls(counts_df, total, distinct, frequent, alphabet, masses, buckets)


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield per-slice word counts, concatenated into tables of bounded size."""
    buffer, buffer_bytes = [], 0
    for batch in batches:
        for row_slice in slices(batch["text"]):
            unique_tokens, token_indices = tokenize(batch["text"][row_slice])
            counts = np.bincount(token_indices.values, minlength=len(unique_tokens))
            buffer.append(pa.table({"word": unique_tokens, "count": counts}))
            buffer_bytes += buffer[-1].nbytes
            if buffer_bytes >= _MAX_BUFFER_BYTES:
                yield pa.concat_tables(buffer)
                buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer)
