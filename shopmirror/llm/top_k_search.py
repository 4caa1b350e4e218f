"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

Documents and queries are rows of ``id``, ``terms`` and integer ``weights``. Documents are hash
partitioned into shards and queries into blocks, both of bounded size. Each task indexes one shard
and runs one block of queries against it, and the per-shard results are merged.

Within a shard, every query term has an upper bound on its score contribution. Terms whose combined
bounds can't exceed the current k-th best score are non-essential. Only the posting lists of
essential terms are traversed; the rest are probed only for documents that can still make the top k.
"""

from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmirror.llm.core.batches import column_to_array
from shopmirror.llm.core.ragged import Ragged
from shopmirror.llm.core.shards import shard_count

SHARD_POSTINGS = 1 << 19

_INITIAL_WINDOW_SIZE = 256
_WINDOW_GROWTH = 8


def quantize_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Convert rows of ``id`` and dense ``vector`` to searchable rows with weights floor(scale * x).

    Vectors are dropped if they are null, contain a null or non-finite component, or are so large
    that an inner product could overflow 64 bits. Shorter vectors are treated as zero-padded.
    """
    scaled = F.transform("vector", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return vectors.filter(squared_norm < 2.0**61).select(
        "id",
        F.transform("vector", lambda _, position: position).alias("terms"),
        F.transform(scaled, lambda x: F.floor(x)).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    documents: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = False,
    shard_postings: int = SHARD_POSTINGS,
) -> DataFrame:
    """Return each query's top ``k`` documents as ``query_id``, ``rank``, ``id`` and ``score``.

    Ranks start at 1 and ties are broken by ascending id. Every document is a candidate, even with
    a score of 0 or less, and duplicate document rows are ranked separately. Rows with a null id,
    terms or weights are ignored; terms must be unique within a row. Identical queries are
    deduplicated, and distinct queries with the same id share one ranking. The result is empty if
    either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, documents = _drop_incomplete_rows(
        queries
    ).distinct(), _drop_incomplete_rows(documents)
    n_blocks, n_shards = (
        shard_count(_count_postings(df), shard_postings) for df in (queries, documents)
    )
    query_blocks = queries.withColumns(
        {
            "block": _hash_partition_id(n_blocks),
            "shard": _explode_partition_ids(n_shards),
        }
    )
    doc_shards = documents.withColumns(
        {
            "block": _explode_partition_ids(n_blocks),
            "shard": _hash_partition_id(n_shards),
        }
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, exclude_own_id)

    cogrouped = query_blocks.groupBy("block", "shard").cogroup(
        doc_shards.groupBy("block", "shard")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        cogrouped.applyInArrow(search, "query_id long, id long, score long")
        .select(
            "query_id", F.row_number().over(rank_window).alias("rank"), "id", "score"
        )
        .filter(F.col("rank") <= k)
    )


class ShardIndex:
    """Inverted index of one shard, sorted by term and document, with per-term min/max weights."""

    def __init__(self, terms: Ragged, weights: np.ndarray):
        self._size = len(terms)
        self._terms, term_indices = np.unique(terms.values, return_inverse=True)
        order = np.argsort(term_indices, kind="stable")
        self._documents = terms.owners()[order]
        self._weights = weights[order]
        self._cells = term_indices[order] * self._size + self._documents
        starts = np.searchsorted(self._cells, np.arange(len(self._terms)) * self._size)
        self._lowest = np.minimum.reduceat(self._weights, starts)
        self._highest = np.maximum.reduceat(self._weights, starts)
        self.postings_read = 0

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, allowed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` ``allowed`` documents, best first.

        Documents are scanned in growing windows, and the essential terms are recomputed for each
        window. A later document must strictly exceed the threshold because it would lose a tie.
        """
        _, term_indices, query_positions = np.intersect1d(
            self._terms, terms, True, return_indices=True
        )
        weights = weights[query_positions]
        upper_bounds = np.maximum(
            weights * self._lowest[term_indices], weights * self._highest[term_indices]
        ).clip(0)
        order = np.argsort(upper_bounds)
        term_indices = term_indices[order]
        weights = weights[order]
        prefix_bounds = [0, *accumulate(upper_bounds[order].tolist())]
        top_docs, scores = np.empty((2, 0), np.int64)
        window = range(min(_INITIAL_WINDOW_SIZE, self._size))
        while window:
            threshold = int(scores[-1]) if len(scores) == k else np.iinfo(np.int64).min
            candidates, candidate_scores = self._beating(
                threshold, window, term_indices, weights, prefix_bounds
            )
            top_docs = np.concatenate([top_docs, candidates[allowed[candidates]]])
            scores = np.concatenate([scores, candidate_scores[allowed[candidates]]])
            top_positions = np.argsort(-scores, kind="stable")[:k]
            top_docs = top_docs[top_positions]
            scores = scores[top_positions]
            window = range(window.stop, min(window.stop * _WINDOW_GROWTH, self._size))
        return top_docs, scores

    def _beating(
        self,
        threshold: int,
        window: range,
        term_indices: np.ndarray,
        weights: np.ndarray,
        prefix_bounds: list,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of documents in ``window`` that score above ``threshold``.

        ``prefix_bounds[i]`` is an upper bound on the total contribution of the first i terms.
        """
        starts = np.searchsorted(self._cells, term_indices * self._size + window.start)
        ends = np.searchsorted(self._cells, term_indices * self._size + window.stop)
        terms = list(zip(map(slice, starts.tolist(), ends.tolist()), weights.tolist()))
        n_non_essential = max(bisect_right(prefix_bounds, threshold) - 1, 0)

        scores = np.zeros(len(window), np.int64)
        for postings, weight in terms[n_non_essential:]:
            contributions = weight * self._weights[postings]
            if len(contributions) == len(window):
                scores += contributions
            else:
                scores[self._documents[postings] - window.start] += contributions
            self.postings_read += len(contributions)

        candidates = np.flatnonzero(scores > threshold - prefix_bounds[n_non_essential])
        scores = scores[candidates]
        for term in reversed(range(n_non_essential)):
            if not len(candidates):
                break
            postings, weight = terms[term]
            scores += weight * self._probe(postings, window, candidates)
            competitive = np.flatnonzero(scores > threshold - prefix_bounds[term])
            candidates = candidates[competitive]
            scores = scores[competitive]
        return candidates + window.start, scores

    def _probe(
        self, postings: slice, window: range, candidates: np.ndarray
    ) -> np.ndarray | int:
        """Look up a term's weight in each candidate document, or 0 where the term is absent.

        The binary search is skipped if every document in the window contains the term.
        """
        doc_indices = self._documents[postings]
        weights = self._weights[postings]
        if not len(doc_indices):
            return 0
        self.postings_read += len(candidates)
        if len(doc_indices) == len(window):
            return weights[candidates]
        positions = np.minimum(
            doc_indices.searchsorted(candidates + window.start), len(doc_indices) - 1
        )
        return weights[positions] * (
            doc_indices[positions] == candidates + window.start
        )


def _search_shard(
    queries: pa.Table, documents: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    def get_terms_and_weights(table: pa.Table) -> list[Ragged]:
        return [
            Ragged.from_arrow(column_to_array(table, name))
            for name in ("terms", "weights")
        ]

    results = [np.empty((3, 0), np.int64)]
    if queries.num_rows and documents.num_rows:
        documents = documents.sort_by("id")
        ids, (terms, weights) = documents["id"].to_numpy(), get_terms_and_weights(
            documents
        )
        index = ShardIndex(terms, weights.values)
        for query_id, *query in zip(
            queries["id"].to_pylist(), *get_terms_and_weights(queries)
        ):
            top_docs, scores = index.search(
                *query, k, (ids != query_id) | (not exclude_own_id)
            )
            results.append(
                np.stack([np.full(len(top_docs), query_id), ids[top_docs], scores])
            )
    return pa.table(list(np.concatenate(results, axis=1)), ["query_id", "id", "score"])


def _drop_incomplete_rows(df: DataFrame) -> DataFrame:
    array_cols = [F.col(name).cast("array<long>") for name in ("terms", "weights")]
    return df.select(F.col("id").cast("long"), *array_cols).dropna()


def _count_postings(df: DataFrame) -> int:
    return df.agg(F.sum(F.size("terms") + 1)).first()[0] or 0


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))
