"""Exact substring deduplication using a compacted de Bruijn graph of the corpus.

Every window of k words is an edge from its first k - 1 words to its last k - 1, and a document is a
walk through that graph.

1. Filter out edges whose hash occurs only once. This reduces each document to runs of candidate
   edges, each with its source position. Identical runs are deduplicated into one walk.
2. Find the junctions: nodes where walks merge, branch or end. Join the walks to the junctions to
   split them into nonbranching paths, each of which represents all its edges.
3. Look up each path's words by position. A path is a duplicate only if the exact words occur again,
   so an edge hash collision never removes text.
4. Join the duplicate paths back to the documents and remove the words they cover.
"""

from functools import partial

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
    string_array,
    struct_array,
    sanitize_text,
)
from shopmirror.llm.core.ragged import Ragged, lengths_to_offsets, concat_ranges
from shopmirror.llm.core.shards import SHARD_BYTES, with_corpus_counts
from shopmirror.llm.core.words import mix64, split_words
from shopmirror.operators.skew import null_safe_join
from shopmirror.storage.workspace import Workspace

WINDOW_WORDS = 35

_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"


def remove_duplicate_spans(
    documents: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including repeats within a document, and words must match exactly.
    Each output row has ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the
    removed ``spans`` as zero-based word indices with an exclusive ``end``. Whitespace after a
    removed word is also removed.

    Null text is returned as an empty string, and text shorter than the window is unchanged.
    Identical rows count as duplicates of each other, and null ids are preserved. ``shard_bytes``
    only affects task size.
    """
    return _with_dedup_result(documents, window, shard_bytes).select(
        "row.doc_id", "cut.*"
    )


def deduplicate_substrings(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_duplicate_spans``, preserving all other columns.

    Documents with every word removed are dropped. Those with no words removed are unchanged, even
    if their text is null.
    """
    n_removed = F.col("cut.n_removed")
    text = F.when(n_removed > 0, F.col("cut.text")).otherwise(F.col("row.text"))
    return (
        _with_dedup_result(documents, window, SHARD_BYTES)
        .filter((n_removed == 0) | (n_removed < F.col("cut.n_words")))
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _with_dedup_result(
    documents: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    if window < 2:
        raise ValueError("A window needs at least two words")
    spans = _find_duplicate_spans(documents, window, shard_bytes)
    dedup_result = apply_in_slices(
        _remove_word_spans,
        _DEDUP_RESULT_SCHEMA,
        sanitize_text("row.text"),
        F.col("starts"),
        F.col("ends"),
    )
    return (
        pack_rows(documents)
        .join(spans, "row_key", "left")
        .select("row", dedup_result.alias("cut"))
    )


def _find_duplicate_spans(
    documents: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return the word offsets (``starts``, ``ends``) of duplicate spans for each ``row_key``.

    Rows without duplicate spans are omitted.
    """
    rows = documents.select(row_key(), sanitize_text().alias("text"))
    extract_edges = partial(_edges, window=window)
    find_runs = partial(_find_candidate_runs, window=window)
    with Workspace(documents.sparkSession) as workspace:
        schema = "row_key string, origin long, text string"
        runs = with_corpus_counts(rows, extract_edges, find_runs, schema, shard_bytes)
        digest = F.unhex(F.sha2("text", 256))
        walk_id = F.monotonically_increasing_id()
        runs = workspace.table(runs.withColumns({"digest": digest, "walk": walk_id}))
        distinct_runs = runs.groupBy("digest").agg(
            F.min("walk").alias("walk"), F.count("*").alias("uses")
        )
        walks = workspace.table(distinct_runs.join(runs.select("walk", "text"), "walk"))
        paths = workspace.table(_compact_walks(walks, window))

        duplicate_counts = (
            paths.groupBy("words").agg(F.sum("uses").alias("total")).filter("total > 1")
        )
        duplicate_paths = null_safe_join(
            paths, duplicate_counts, ["words"], "left_semi"
        )
        paths_by_walk = duplicate_paths.groupBy("digest").agg(
            F.collect_list(F.struct("first", "last"))
        )
        matched_runs = null_safe_join(
            runs, paths_by_walk.toDF("digest", "paths"), ["digest"], "inner"
        )
        # Merge adjacent paths by dropping the boundary node they share.
        start_nodes = F.array_except("paths.first", "paths.last")
        end_nodes = F.array_except("paths.last", "paths.first")
        starts = F.transform(start_nodes, lambda node: F.col("origin") + node)
        ends = F.transform(end_nodes, lambda node: F.col("origin") + node + window - 1)
        spans = matched_runs.groupBy("row_key").agg(
            F.flatten(F.collect_set(starts)).alias("starts"),
            F.flatten(F.collect_set(ends)).alias("ends"),
        )
        return workspace.keep(workspace.table(spans))


def _edges(texts: pa.Array, window: int) -> Ragged:
    return split_words(texts).shingles(window)


def _find_candidate_runs(
    rows: pa.Table, edges: Ragged, counts: np.ndarray, window: int
) -> dict:
    """Return the starting word offset and text of each maximal run of duplicate edge hashes."""
    is_candidate = counts > 1
    continues_run = is_candidate & np.roll(is_candidate, 1) & ~edges.firsts()
    run_starts = np.flatnonzero(is_candidate & ~continues_run)
    lengths = (
        np.flatnonzero(is_candidate & ~np.roll(continues_run, -1)) - run_starts + window
    )
    row_indices = np.searchsorted(edges.offsets, run_starts, "right") - 1
    word_offsets = run_starts - edges.offsets[row_indices]
    words = split_words(column_to_array(rows, "text"))
    run_words = words.strings(
        concat_ranges(words.offsets[row_indices] + word_offsets, lengths)
    )
    texts = pc.binary_join(
        pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), run_words), " "
    )
    return {
        "row_key": column_to_array(rows, "row_key").take(row_indices),
        "origin": word_offsets,
        "text": texts,
    }


def _compact_walks(walks: DataFrame, window: int) -> DataFrame:
    """Split walks at junctions into nonbranching paths from node ``first`` to node ``last``.

    ``words`` holds a digest of the path's text. Every occurrence of an edge maps to the same path.
    """
    schema = "walk long, position int, node long, context long"
    visits = map_slices(
        walks.select("walk", "text"),
        partial(_extract_node_visits, window=window),
        schema,
    )
    is_junction = (F.min("context") != F.max("context")).alias("branches")
    junctions = visits.groupBy("node").agg(is_junction).filter("branches")
    split_points = (
        null_safe_join(visits, junctions, ["node"], "left_semi")
        .groupBy("walk")
        .agg(F.collect_list("position").alias("cuts"))
    )
    endpoints = F.array(F.lit(0), F.size("source") - window + 1)
    nodes = F.array_sort(F.array_union(F.coalesce("cuts", endpoints), endpoints))

    def build_path(first, last):
        words = F.array_join(
            F.slice("source", first + 1, last - first + window - 1), " "
        )
        digest = F.unhex(F.sha2(words, 256))
        return F.struct(first.alias("first"), last.alias("last"), digest.alias("words"))

    n_paths = F.size("nodes") - 1
    paths = F.zip_with(
        F.slice("nodes", 1, n_paths), F.slice("nodes", 2, n_paths), build_path
    )
    return (
        walks.join(split_points, "walk", "left")
        .withColumn("source", F.split("text", " "))
        .withColumn("nodes", nodes)
        .select("digest", "uses", F.inline_outer(paths))
    )


def _extract_node_visits(walks: pa.RecordBatch, window: int) -> dict:
    """Return one row per node in each walk, with a hash of its predecessor and successor."""
    nodes = split_words(walks["text"]).shingles(window - 1)
    walk_indices = nodes.owners()
    is_walk_start = nodes.firsts()
    prev_nodes = np.where(is_walk_start, 0, np.roll(nodes.values, 1))
    next_nodes = np.where(np.roll(is_walk_start, -1), 0, np.roll(nodes.values, -1))
    return {
        "walk": walks["walk"].take(walk_indices),
        "position": (np.arange(len(walk_indices)) - nodes.offsets[walk_indices]).astype(
            np.int32
        ),
        "node": nodes.values.view(np.int64),
        "context": (mix64(prev_nodes) + next_nodes).view(np.int64),
    }


def _remove_word_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    words = split_words(texts)
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
    for bounds, delta in (
        (Ragged.from_arrow(starts), 1),
        (Ragged.from_arrow(ends), -1),
    ):
        np.add.at(
            coverage_deltas, words.offsets[bounds.owners()] + bounds.values, delta
        )
    is_removed = Ragged(coverage_deltas.cumsum()[:-1] > 0, words.offsets)

    continues_span = (
        is_removed.values & np.roll(is_removed.values, 1) & ~is_removed.firsts()
    )
    span_starts = np.flatnonzero(is_removed.values & ~continues_span)
    span_ends = np.flatnonzero(is_removed.values & ~np.roll(continues_span, -1)) + 1
    row_indices = np.searchsorted(words.offsets, span_starts, "right") - 1
    text_ends = words.texts.offsets[row_indices + 1]
    is_at_text_end = span_ends == words.offsets[row_indices + 1]
    byte_ends = np.where(
        is_at_text_end, text_ends, words.starts.take(span_ends, mode="clip")
    )
    keep_mask = np.ones(len(words.texts.values), bool)
    keep_mask[
        concat_ranges(words.starts[span_starts], byte_ends - words.starts[span_starts])
    ] = False

    spans = struct_array(
        start=span_starts - words.offsets[row_indices],
        end=span_ends - words.offsets[row_indices],
    )
    span_offsets = pa.array(np.searchsorted(span_starts, words.offsets), pa.int32())
    return struct_array(
        text=string_array(words.texts.filter(keep_mask)),
        n_words=words.counts(),
        n_removed=is_removed.sums(),
        spans=pa.ListArray.from_arrays(span_offsets, spans),
    )
