"""Detect benchmark contamination in documents.

For each distinct benchmark item length, a window of that length slides over every document one
word at a time. Multi-index search finds all candidate items whose SimHash is within a Hamming
radius of the window's. A candidate is reported as a leak if the weighted Jaccard similarity between
the window's and the item's shingles meets the threshold.

A verbatim copy has the same fingerprint as the item and is always detected. An edited copy is
detected only if its fingerprint stays within the radius, which is less likely near the threshold.

The corpus is scanned but never shuffled. The benchmark is sent to the tasks in chunks of bounded
size, with one corpus scan per chunk.
"""

import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmirror.llm.core.batches import (
    column_to_array,
    apply_in_slices,
    map_slices,
    pack_rows,
    row_key,
    sanitize_text,
)
from shopmirror.llm.core.ragged import Ragged
from shopmirror.llm.core.shards import shard_count
from shopmirror.llm.core.words import WHITE_SPACE, split_words
from shopmirror.llm.leaks.simhash import HammingIndex, SlidingSimHash, simhash
from shopmirror.operators.skew import null_safe_join
from shopmirror.storage.workspace import Workspace

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_WINDOW_BATCH_SIZE = 8192
_WINDOWS_PER_SEARCH = 16 * _WINDOW_BATCH_SIZE
_LEAKS_SCHEMA = "row_key string, doc_id long, item_id long, first_word long, distance long, similarity double"

# Approximate memory overhead of one item in the Hamming index, measured in shingles.
_ITEM_COST = 50


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection settings. Text is lowercased and split on whitespace and ASCII punctuation.

    A shingle that occurs in n items has weight 1 / (1 + ln n), which downweights template text.
    ``portion_shingles`` limits the chunk size sent to the tasks and does not affect the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 11
    portion_shingles: int = 1_000_000


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return ``doc_id`` and ``item_id`` for every benchmark ``text`` found in each document row.

    ``first_word``, Hamming ``distance`` and ``similarity`` describe the best-matching window.

    A document shorter than an item is compared in full. Null texts and texts shorter than one
    shingle never match. Duplicate items are counted once, and null IDs are preserved.
    """
    return _match_benchmark_items(documents, benchmark, config).drop("row_key")


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and max ``similarity`` (0 if clean)."""
    max_similarity_df = (
        _match_benchmark_items(documents, benchmark, config)
        .groupBy("row_key")
        .agg(F.max("similarity"))
    )
    keyed_df = documents.select(row_key(), "doc_id")
    return null_safe_join(
        keyed_df, max_similarity_df.toDF("row_key", "best"), ["row_key"], "left"
    ).select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("best", F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return clean rows unchanged, including duplicates. An empty benchmark drops nothing."""
    leaks_df = _match_benchmark_items(documents, benchmark, config)
    return pack_rows(documents).join(leaks_df, "row_key", "left_anti").select("row.*")


def _match_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    keyed_df = documents.select(
        row_key(), F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    with Workspace(documents.sparkSession) as workspace:
        items_df = workspace.table(
            _shingle_benchmark_items(benchmark, config.shingle_words, workspace)
        )
        index_size = (
            items_df.agg(F.sum(F.size("shingles") + _ITEM_COST)).first()[0] or 0
        )
        num_chunks = shard_count(index_size, config.portion_shingles)
        match_dfs = []
        for chunk_id in range(num_chunks):
            in_chunk = (
                F.pmod(F.xxhash64("item_id", "shingles"), F.lit(num_chunks)) == chunk_id
            )
            index = _BenchmarkIndex(items_df.filter(in_chunk).toArrow(), config)
            match_dfs.append(
                workspace.keep(
                    workspace.table(map_slices(keyed_df, index.leaks, _LEAKS_SCHEMA))
                )
            )
    return reduce(DataFrame.union, match_dfs)


def _shingles(texts: pa.Array, width: int) -> Ragged:
    return split_words(pc.utf8_lower(texts), _SEPARATORS).shingles(width)


def _shingle_benchmark_items(
    benchmark: DataFrame, width: int, workspace: Workspace
) -> DataFrame:
    """Return each item's ordered ``shingles`` and how many items contain each one (``holders``)."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingles = _shingles(texts, width)
        return Ragged(shingles.values.view(np.int64), shingles.offsets).to_arrow()

    shingles_col = apply_in_slices(
        compute_shingles, "array<long>", sanitize_text()
    ).alias("shingles")
    items_df = benchmark.select(F.col("item_id").cast("long"), shingles_col).distinct()
    items_df = workspace.table(
        items_df.withColumn("item", F.monotonically_increasing_id())
    )
    exploded_df = items_df.select(
        "item", "item_id", F.posexplode("shingles").alias("place", "shingle")
    )
    item_counts_df = exploded_df.groupBy("shingle").agg(
        F.count_distinct("item").alias("holders")
    )
    ordered_shingles = F.sort_array(
        F.collect_list(F.struct("place", "shingle", "holders"))
    )
    return (
        null_safe_join(exploded_df, item_counts_df, ["shingle"], "inner")
        .groupBy("item", "item_id")
        .agg(ordered_shingles.alias("uses"))
        .select("item_id", F.col("uses.shingle").alias("shingles"), "uses.holders")
    )


class _BenchmarkIndex:
    """Search index for one benchmark chunk, with one Hamming index per item length."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig):
        self._search = config
        self._ids = column_to_array(items, "item_id")
        signed_shingles, item_counts = (
            Ragged.from_arrow(column_to_array(items, name))
            for name in ("shingles", "holders")
        )
        self._items = Ragged(
            signed_shingles.values.view(np.uint64), signed_shingles.offsets
        )
        shingle_counts = zip(self._items.values.tolist(), item_counts.values.tolist())
        self._weights = {
            shingle: 1 / (1 + log(count))
            for shingle, count in shingle_counts
            if count > 1
        }
        fingerprints = np.array([simhash(item) for item in self._items], np.uint64)
        self._by_width = {}
        for width in np.unique(self._items.lengths()).tolist():
            item_indices = np.flatnonzero(self._items.lengths() == width)
            index = HammingIndex(fingerprints[item_indices], config.radius)
            self._by_width[width] = item_indices.tolist(), index
        self._widest = max(self._by_width, default=0)

    def leaks(self, batch: pa.RecordBatch) -> dict:
        """Return the best window for each (row, item) pair that meets the similarity threshold."""
        texts = _shingles(batch["text"], self._search.shingle_words)
        candidates = defaultdict(list)
        matches = []
        similarities = []
        for row, item, distance, start in (
            *self._near_windows(texts),
            *self._near_short(texts),
        ):
            candidates[row, item].append((distance, start))
        for (row, item), windows in candidates.items():
            similarity, start, distance = self._verify(
                texts[row], self._items[item], windows
            )
            if similarity >= self._search.similarity:
                matches.append((row, item, start, distance))
                similarities.append(similarity)
        row, item, start, distance = np.array(matches, np.int64).reshape(-1, 4).T
        return {
            "row_key": batch["row_key"].take(row),
            "doc_id": batch["doc_id"].take(row),
            "item_id": self._ids.take(item),
            "first_word": start,
            "distance": distance,
            "similarity": np.array(similarities, float),
        }

    def _near_windows(self, texts: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Yield (row, item, distance, start) for item-length windows within the Hamming radius."""
        for batch_start in range(
            0, len(texts.values) if self._widest else 0, _WINDOWS_PER_SEARCH
        ):
            batch_end = min(batch_start + _WINDOWS_PER_SEARCH, len(texts.values))
            for width, candidate_batches in self._probe(
                texts.values, range(batch_start, batch_end)
            ).items():
                item_indices, index = self._by_width[width]
                starts, fingerprints = map(np.concatenate, zip(*candidate_batches))
                for distance, query_idx, entry_idx in index.search(fingerprints):
                    row = (
                        int(texts.offsets.searchsorted(starts[query_idx], "right")) - 1
                    )
                    if starts[query_idx] + width <= texts.offsets[row + 1]:
                        yield row, item_indices[entry_idx], distance, int(
                            starts[query_idx] - texts.offsets[row]
                        )

    def _probe(self, shingles: np.ndarray, starts: range) -> dict[int, list]:
        """Return the offsets and fingerprints of windows with an indexed block, keyed by width."""
        candidates = defaultdict(list)
        for batch_start in starts[::_WINDOW_BATCH_SIZE]:
            batch_shingles = shingles[
                batch_start : batch_start + _WINDOW_BATCH_SIZE + self._widest - 1
            ]
            hasher = SlidingSimHash(batch_shingles, self._widest)
            for width, (_, index) in self._by_width.items():
                fingerprints = hasher.of_width(width)[:_WINDOW_BATCH_SIZE]
                hit_indices = index.probe(fingerprints)
                candidates[width].append(
                    (batch_start + hit_indices, fingerprints[hit_indices])
                )
        return candidates

    def _near_short(self, texts: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Yield candidates like ``_near_windows``, but for whole texts shorter than an item."""
        lengths = texts.lengths()
        short_rows = np.flatnonzero((lengths > 0) & (lengths < self._widest)).tolist()
        fingerprints = np.array([simhash(texts[row]) for row in short_rows], np.uint64)
        for width, (item_indices, index) in self._by_width.items():
            for distance, query_idx, entry_idx in index.search(fingerprints):
                if lengths[short_rows[query_idx]] < width:
                    yield short_rows[query_idx], item_indices[entry_idx], distance, 0

    def _verify(
        self, text: np.ndarray, item: np.ndarray, windows: list
    ) -> tuple[float, int, int]:
        """Return (similarity, start, distance) of the most similar window by weighted Jaccard."""
        item_shingles = Counter(item.tolist())
        best_match = (-1.0, 0, 0)
        for distance, start in sorted(windows):
            window_shingles = Counter(text[start : start + len(item)].tolist())
            similarity = self._weight(window_shingles & item_shingles) / self._weight(
                window_shingles | item_shingles
            )
            if similarity > best_match[0]:
                best_match = similarity, start, distance
            if window_shingles == item_shingles:
                break
        return best_match

    def _weight(self, shingles: Counter) -> float:
        return sum(
            count * self._weights.get(shingle, 1) for shingle, count in shingles.items()
        )
