"""An exact self-join of documents on the Jaccard similarity of their shingle sets.

1. Count every shingle across the corpus. Prune sets with too few shared shingles to match
   anything, and deduplicate identical sets.
2. Partition the remaining sets into blocks of bounded size, each with its own inverted index.
3. Apply prefix filtering: two similar sets must share one of their rarest shingles, so each set is
   routed as a query only to blocks containing one of those. Within a block, DivideSkip finds the
   sets with enough overlap.
4. Search in two passes. The first stops at each set's first match, which clusters large groups of
   near-duplicates in linear time. The second is exhaustive but skips already connected pairs. No
   edge that could merge two groups is missed, and no group is expanded into all of its pairs.

Shingles are compared by 64-bit fingerprints.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shopmirror.llm.core.batches import (
    column_to_array,
    pack_rows,
    row_key,
    sanitize_text,
)
from shopmirror.llm.core.components import connected_components
from shopmirror.llm.core.ragged import Ragged, changes
from shopmirror.llm.core.shards import SHARD_BYTES, shard_count, with_corpus_counts
from shopmirror.llm.core.words import split_words
from shopmirror.llm.jaccard.divide_skip import InvertedIndex
from shopmirror.operators.skew import null_safe_join, get_shuffle_partitions
from shopmirror.storage.workspace import Workspace

_SETS_SCHEMA = (
    "row_key string, doc_id long, size long, digest binary, anchor long, "
    "rare array<long>, common array<long>"
)


@dataclass(frozen=True)
class JaccardJoin:
    """Configuration for the Jaccard similarity join.

    Documents match when 100 x intersection >= ``percent`` x union of their shingle sets.

    A document's set contains its distinct shingles of ``shingle_words`` words, after ASCII
    lowercasing. A shorter document forms a single shingle. A document with no words has an empty
    set and never matches.

    ``block_shingles`` and ``shard_bytes`` control task size and don't affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    block_shingles: int = 400_000
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be above 0 and at most 100 percent")


def cluster_near_duplicates(
    documents: DataFrame,
    config: JaccardJoin = JaccardJoin(),
    *,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the minimum ID in the row's connected component. Duplicate rows are
    preserved. Rows with a null ID match as usual, and ``component_id`` is null only if every ID in
    the component is null. Empty input produces no rows.

    ``count_links`` adds ``n_links``, the number of other rows each row matches. This requires a
    third search, which emits no pairs but must visit every pair of distinct near-duplicates.
    """
    output_cols = ["doc_id", "n_shingles", "component_id"] + ["n_links"] * count_links
    return _assign_components(documents, config, count_links).select(output_cols)


def drop_near_duplicates(
    documents: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the full row with the minimum ``doc_id`` from each cluster of near-duplicates.

    Null IDs sort last, and ties are broken by a hash of the text. Documents with no words are
    deduplicated only when both ID and text are equal.
    """
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    groups = _assign_components(documents, config).groupBy("component")
    retained_keys = groups.agg(F.min(sort_key)["row_key"].alias("row_key"))
    retained_rows = pack_rows(documents).join(retained_keys, "row_key", "left_semi")
    return retained_rows.dropDuplicates(["row_key"]).select("row.*")


def _assign_components(
    documents: DataFrame, config: JaccardJoin, count_links: bool = False
) -> DataFrame:
    rows = documents.select(
        row_key(), F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    fingerprint_fn = partial(_shingle_sets, width=config.shingle_words)
    prefix_filter_fn = partial(_build_prefix_filter, percent=config.percent)
    with Workspace(documents.sparkSession) as workspace:
        doc_sets = with_corpus_counts(
            rows, fingerprint_fn, prefix_filter_fn, _SETS_SCHEMA, config.shard_bytes
        )
        # Materialize the generated node IDs so they stay stable if partitions are lost later.
        doc_sets = workspace.table(
            doc_sets.withColumn("node", F.monotonically_increasing_id())
        )
        candidates = doc_sets.filter(F.col("digest").isNotNull())
        dedup_aggs = [F.min("node").alias("node"), F.count("*").alias("rows")]
        distinct_sets = workspace.table(candidates.groupBy("digest").agg(*dedup_aggs))
        sets = candidates.join(distinct_sets.drop("digest"), "node")
        total_shingles = sets.agg(F.sum("size")).first()[0] or 0
        config = _tune_block_size(config, total_shingles, get_shuffle_partitions(sets))
        sets = workspace.table(
            _assign_blocks(
                sets, shard_count(total_shingles, config.block_shingles), config
            )
        )
        if count_links:
            n_links = F.col("rows") - 1 + F.coalesce("partners", F.lit(0))
            distinct_sets = distinct_sets.join(
                _count_neighbours(sets, config, workspace), "node", "left"
            )
            distinct_sets = distinct_sets.withColumn("n_links", n_links).drop(
                "partners"
            )
        components_by_digest = (
            distinct_sets.join(
                _find_components(sets, config, workspace), "node", "left"
            )
            .withColumn("component", F.coalesce("component", "node"))
            .drop("node", "rows")
        )

        doc_cols = ["row_key", "doc_id", F.col("size").alias("n_shingles")]
        clustered = null_safe_join(
            candidates.select(*doc_cols, "digest"),
            components_by_digest,
            ["digest"],
            "inner",
        )
        clustered = workspace.table(clustered.drop("digest"))
        component_ids = clustered.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        singletons = doc_sets.filter(F.col("digest").isNull()).select(
            *doc_cols,
            F.col("node").alias("component"),
            F.col("doc_id").alias("component_id"),
        )
        singletons = (
            singletons.withColumn("n_links", F.lit(0)) if count_links else singletons
        )
        labelled = null_safe_join(
            clustered, component_ids, ["component"], "inner"
        ).unionByName(singletons)
        return workspace.keep(workspace.table(labelled))


def _shingle_sets(texts: pa.Array, width: int) -> Ragged:
    shingles = split_words(pc.ascii_lower(texts)).shingles(width, short_as_one=True)
    for doc_shingles in shingles:
        doc_shingles.sort()
    return shingles.filter(changes(shingles.values) | shingles.firsts())


def _build_prefix_filter(
    rows: pa.Table, sets: Ragged, counts: np.ndarray, percent: int
) -> dict:
    """Split each set's shared shingles by frequency into a ``rare`` prefix and ``common`` suffix.

    A match needs more shingles than ``common`` contains, so it must include one from ``rare``.
    Both are null for sets with too few shared shingles to match.
    """
    sizes = sets.lengths()
    min_overlaps = -(-percent * sizes // 100)
    shared = sets.filter(counts > 1)
    frequencies = Ragged(counts, sets.offsets).filter(counts > 1)
    digests, anchors, prefixes, suffixes = ([None] * len(sets) for _ in range(4))
    for row in np.flatnonzero((sizes > 0) & (shared.lengths() >= min_overlaps)):
        ordered = shared[row][np.argsort(frequencies[row], kind="stable")].view(
            np.int64
        )
        digests[row], anchors[row] = xxhash.xxh3_128_digest(sets[row]), ordered.min()
        prefixes[row], suffixes[row] = np.split(
            ordered, [len(ordered) - min_overlaps[row] + 1]
        )
    return {
        "row_key": rows["row_key"],
        "doc_id": rows["doc_id"],
        "size": sizes,
        "digest": pa.array(digests, pa.binary()),
        "anchor": pa.array(anchors, pa.int64()),
        "rare": pa.array(prefixes, pa.list_(pa.int64())),
        "common": pa.array(suffixes, pa.list_(pa.int64())),
    }


def _tune_block_size(
    config: JaccardJoin, total_shingles: int, num_tasks: int
) -> JaccardJoin:
    """Reduce the block size by up to 8x when full-size blocks would leave tasks idle."""
    block_size = max(shard_count(total_shingles, num_tasks), config.block_shingles // 8)
    return replace(config, block_shingles=min(block_size, config.block_shingles))


def _assign_blocks(sets: DataFrame, num_blocks: int, config: JaccardJoin) -> DataFrame:
    """Partition sets by their minimum shared shingle hash, which tends to colocate similar sets.

    Hot keys are salted across several blocks. ``lead`` is the key's unsalted block.
    """
    salt_counts = sets.groupBy("anchor").agg(
        F.ceil(F.sum("size") / config.block_shingles).alias("parts")
    )
    lead_block = F.pmod(F.xxhash64("anchor"), F.lit(num_blocks))
    block = (lead_block + F.pmod(F.xxhash64("digest"), F.col("parts"))) % num_blocks
    joined = null_safe_join(sets, salt_counts, ["anchor"], "inner")
    return joined.select(
        "node",
        "size",
        "rows",
        block.alias("block"),
        lead_block.alias("lead"),
        "rare",
        "common",
    )


def _find_components(
    sets: DataFrame, config: JaccardJoin, workspace: Workspace
) -> DataFrame:
    """Find connected components in two passes. Each set searches only sets of lower ``rank``."""
    ranked_by_node = sets.withColumn("rank", F.col("node"))
    routes = workspace.table(_route_to_first_postings(ranked_by_node))
    groups = connected_components(
        _find_edges(ranked_by_node, routes, config, first_only=True), workspace
    )
    ranked_by_group = workspace.table(_rank_by_group(sets, groups))
    workspace.release(sets, routes)
    routes = workspace.table(_route_to_other_groups(ranked_by_group, config.percent))
    return connected_components(
        groups.union(_find_edges(ranked_by_group, routes, config, first_only=False)),
        workspace,
    )


def _count_neighbours(
    sets: DataFrame, config: JaccardJoin, workspace: Workspace
) -> DataFrame:
    """Count the rows with a matching but non-identical set per ``node``, omitting zero counts."""

    def count_matches(task: pa.Table) -> pa.Table:
        nodes = task["node"].to_pylist()
        row_counts = task["rows"].to_pylist()
        neighbour_counts = Counter()
        for query, match in _iter_matches(task, config.percent, first_only=False):
            neighbour_counts[nodes[query]] += row_counts[match]
            neighbour_counts[nodes[match]] += row_counts[query]
        return _pair_table(list(neighbour_counts.items()), ["node", "partners"])

    ranked_by_node = sets.withColumn("rank", F.col("node"))
    routes = workspace.table(_route_to_other_groups(ranked_by_node, config.percent))
    counts = _build_search_tasks(ranked_by_node, routes, config).applyInArrow(
        count_matches, "node long, partners long"
    )
    return workspace.table(
        counts.groupBy("node").agg(F.sum("partners").alias("partners"))
    )


def _rank_by_group(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign one rank per group. The largest ranks lowest so its sets can skip the search."""
    log_size = F.floor(F.log2(F.count("*") + 1))
    ranks = groups.groupBy("component").agg(
        (F.col("component") - F.shiftleft(log_size, 57)).alias("rank")
    )
    members = null_safe_join(groups, ranks, ["component"], "inner").select(
        "node", "rank"
    )
    ranked = sets.join(members.union(ranks), "node", "left")
    return ranked.withColumn("rank", F.coalesce("rank", "node"))


def _prefix_postings(sets: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return sets.select(
        "node", *extra_cols, F.posexplode("rare").alias("position", "shingle")
    )


def _route_to_first_postings(sets: DataFrame) -> DataFrame:
    """Route each set to the block of the first posting for each of its prefix shingles.

    That posting may be an outlier in a large group, so also route the set to its own lead block.
    """
    postings = _prefix_postings(sets, "lead")
    first_postings = postings.groupBy("shingle").agg(F.min("node").alias("first"))
    queries = null_safe_join(postings, first_postings, ["shingle"], "inner").filter(
        "first != node"
    )
    queries = queries.select("node", "lead", "first").distinct()
    node_blocks = sets.select(F.col("node").alias("first"), "block")
    target_blocks = F.explode(F.array("block", "lead")).alias("block")
    return (
        null_safe_join(queries, node_blocks, ["first"], "inner")
        .select("node", target_blocks)
        .distinct()
    )


def _route_to_other_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Route each set to every block that may contain a match from a lower-ranked group."""
    postings = _prefix_postings(
        sets, "rank", "size", "block", F.size("rare").alias("rare_count")
    )
    min_ranks = postings.groupBy("shingle").agg(F.min("rank").alias("lowest"))
    queries = null_safe_join(postings.drop("block"), min_ranks, ["shingle"], "inner")
    block_stats = postings.groupBy("shingle", "block").agg(
        F.min("rank").alias("held_rank"), F.min("size").alias("held_size")
    )
    # Positional filter: if this is the first shared shingle, only it and later ones can overlap.
    suffix_length = F.expr(f"({percent} * size + 99) div 100 - 1")
    max_overlap = F.col("rare_count") - F.col("position") + suffix_length
    # Shuffle between the two joins so adaptive execution can split a hot shingle in both.
    return (
        null_safe_join(
            queries.filter("rank > lowest").hint("rebalance"),
            block_stats,
            ["shingle"],
            "inner",
        )
        .filter("held_rank < rank")
        .filter(
            (100 + percent) * max_overlap
            >= percent * (F.col("size") + F.col("held_size"))
        )
        .select("node", "block")
        .distinct()
    )


def _find_edges(
    sets: DataFrame, routes: DataFrame, config: JaccardJoin, first_only: bool
) -> DataFrame:
    def build_edges(task: pa.Table) -> pa.Table:
        nodes = task["node"].to_pylist()
        matches = _iter_matches(task, config.percent, first_only)
        return _pair_table(
            [(nodes[query], nodes[match]) for query, match in matches], ["a", "b"]
        )

    return _build_search_tasks(sets, routes, config).applyInArrow(
        build_edges, "a long, b long"
    )


def _build_search_tasks(
    sets: DataFrame, routes: DataFrame, config: JaccardJoin
) -> GroupedData:
    """Group each block with its queries, replicating it if the queries exceed the block size."""
    sized_routes = routes.join(sets.select("node", "size"), "node")
    replica_counts = sized_routes.groupBy("block").agg(
        F.ceil(F.sum("size") / config.block_shingles).alias("copies")
    )
    replica_id = F.pmod(F.xxhash64("node"), F.col("copies")).alias("copy")
    queries = null_safe_join(routes, replica_counts, ["block"], "inner").select(
        "node", "block", replica_id
    )
    queries = queries.join(sets.drop("block"), "node")
    indexed = null_safe_join(sets, replica_counts, ["block"], "inner")
    indexed = indexed.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    shingles = F.concat("rare", "common").alias("shingles")
    task_cols = ["block", "copy", "node", "rank", "size", "rows", shingles]
    tasks = queries.select(*task_cols, F.lit(True).alias("asks"))
    return tasks.union(indexed.select(*task_cols, F.lit(False))).groupBy(
        "block", "copy"
    )


def _iter_matches(
    task: pa.Table, percent: int, first_only: bool
) -> Iterator[tuple[int, int]]:
    """Yield (query, match) row indices, with at most one match per query and lower-ranked group.

    If ``first_only`` is set, each query stops at its first match.
    """
    is_query, ranks, sizes = (
        task[name].to_numpy() for name in ("asks", "rank", "size")
    )
    sets = Ragged.from_arrow(column_to_array(task, "shingles"))
    indexed_rows = np.flatnonzero(~is_query)
    indexed_rows = indexed_rows[np.argsort(ranks[indexed_rows])]
    index = InvertedIndex(sets.take(indexed_rows), sizes[indexed_rows], percent)
    sorted_ranks = ranks[indexed_rows]
    next_group = np.searchsorted(sorted_ranks, sorted_ranks, "right")
    resume_ids = (
        np.full(len(indexed_rows), len(indexed_rows)) if first_only else next_group
    )
    for query in np.flatnonzero(is_query).tolist():
        stop_id = int(sorted_ranks.searchsorted(ranks[query]))
        for match in index.search(sets[query], int(sizes[query]), stop_id, resume_ids):
            yield query, indexed_rows[match]


def _pair_table(pairs: list[tuple[int, int]], names: list[str]) -> pa.Table:
    return pa.table(list(np.array(pairs, np.int64).reshape(-1, 2).T), names)
