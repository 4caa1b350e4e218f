"""A character-level variable-order Markov model with Witten-Bell smoothing.

Texts are encoded as UTF-8 bytes between boundary symbols. An n-gram is packed into one integer,
nine bits per symbol, with the last symbol in the lowest bits. Zeroing that symbol gives the key of
the n-gram's context.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmirror.llm.core.batches import map_slices, text_bytes
from shopmirror.llm.core.fitting import most_frequent
from shopmirror.llm.core.ragged import Ragged, lengths_to_offsets
from shopmirror.storage.workspace import materialized

_BITS_PER_SYMBOL = 9
_BOUNDARY_SYMBOL = 257
_MAX_NGRAM_LENGTH = 7

# Pseudocounts that each distinct successor adds to the backoff mass (Carpenter, 2005). A high
# value keeps long contexts from overfitting to the random digits in IDs.
ESCAPE_COUNTS = 20


class MarkovModel:
    """Predicts a symbol by interpolating the longest known context with all shorter ones."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        ngrams = ngrams[counts > 0]
        counts = counts[counts > 0]
        sort_indices = np.argsort(ngrams)
        self.order = order
        self._grams = ngrams[sort_indices]
        self._counts = counts[sort_indices]
        is_context = self._grams == _contexts(self._grams)
        self._contexts, context_counts = (
            self._grams[is_context],
            self._counts[is_context],
        )
        offsets = np.append(np.flatnonzero(is_context), len(ngrams))
        successors = Ragged(self._counts, offsets).filter(~is_context)
        self._masses = context_counts + ESCAPE_COUNTS * successors.lengths()
        # Counts of pruned successors also go to the backoff mass.
        self._escapes = self._masses - successors.sums()

    def mean_log_likelihood(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean log-likelihood per symbol in nats, including the end symbol."""
        symbols = _encode_symbols(texts)
        probs = np.full(len(symbols.values), 1 / _BOUNDARY_SYMBOL)
        for ngrams in _grams(symbols, self.order):
            distinct, inverse = np.unique(ngrams, return_inverse=True)
            counts = _lookup_sorted(self._grams, self._counts, distinct)
            mass = _lookup_sorted(
                self._contexts, self._masses, _contexts(distinct)
            ).clip(1)
            escape = _lookup_sorted(
                self._contexts, self._escapes, _contexts(distinct)
            ).clip(1)
            probs = (counts / mass)[inverse] + (escape / mass)[inverse] * probs
        return Ragged(np.log(probs), symbols.offsets).sums() / symbols.lengths()


def fit_class_models(
    examples: DataFrame, order: int, max_grams: int, min_count: int = 1
) -> tuple[MarkovModel, MarkovModel]:
    """Fit one model on the ``text`` of ``accepted`` rows and another on that of rejected rows.

    Both use ``order`` symbols of context and keep the same ``max_grams`` n-grams: the most frequent
    of those seen at least ``min_count`` times. Context length therefore adapts to the available
    data, and pruning favours neither model.
    """
    if not 0 <= order < _MAX_NGRAM_LENGTH:
        raise ValueError(f"The order must be from 0 to {_MAX_NGRAM_LENGTH - 1}")
    rows = examples.select("text", "accepted")
    schema = "gram long, count long, accepted long"
    by_ngram = map_slices(rows, partial(_count_ngrams, order=order), schema).groupBy(
        "gram"
    )
    totals_df = by_ngram.agg(
        F.sum("count").alias("count"), F.sum("accepted").alias("accepted")
    )
    with materialized(totals_df.filter(F.col("count") >= min_count)) as frequent_df:
        ngrams, counts, accepted = (
            col.to_numpy() for col in most_frequent(frequent_df, max_grams)
        )
    return MarkovModel(ngrams, accepted, order), MarkovModel(
        ngrams, counts - accepted, order
    )


def _encode_symbols(texts: pa.Array) -> Ragged:
    encoded = text_bytes(texts)
    values = np.insert(
        encoded.values.astype(np.int64) + 1, encoded.offsets[1:], _BOUNDARY_SYMBOL
    )
    return Ragged(values, lengths_to_offsets(encoded.lengths() + 1))


def _grams(symbols: Ragged, order: int) -> Iterator[np.ndarray]:
    """Yield the n-grams ending at each symbol, for every context length from 0 to ``order``."""
    ngrams = symbols.values
    lagged = symbols.values
    is_first = symbols.firsts()
    yield ngrams
    for lag in range(1, order + 1):
        lagged = np.where(is_first, _BOUNDARY_SYMBOL, np.roll(lagged, 1))
        ngrams = ngrams | lagged << _BITS_PER_SYMBOL * lag
        yield ngrams


def _count_ngrams(rows: pa.RecordBatch, order: int) -> dict:
    symbols = _encode_symbols(rows["text"])
    is_accepted = np.repeat(
        rows["accepted"].to_numpy(zero_copy_only=False), symbols.lengths()
    )
    partials = []
    for ngrams in _grams(symbols, order):
        distinct, inverse, counts = np.unique(
            ngrams, return_inverse=True, return_counts=True
        )
        num_accepted = np.bincount(inverse[is_accepted], minlength=len(distinct))
        partials += [
            (distinct, counts, num_accepted),
            (_contexts(distinct), counts, num_accepted),
        ]
    return dict(zip(("gram", "count", "accepted"), map(np.concatenate, zip(*partials))))


def _contexts(ngrams: np.ndarray) -> np.ndarray:
    return ngrams >> _BITS_PER_SYMBOL << _BITS_PER_SYMBOL


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Return the value for each query key, or 0 if missing. ``keys`` must be sorted ascending."""
    if len(keys) == 0:
        return np.zeros(len(query_keys), np.int64)
    indices = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], 0)
