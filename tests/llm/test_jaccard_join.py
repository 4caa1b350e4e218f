import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shopmirror.llm.core.components import connected_components
from shopmirror.llm.core.ragged import Ragged
from shopmirror.llm.jaccard.divide_skip import InvertedIndex
from shopmirror.llm.jaccard.join import (
    JaccardJoin,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from shopmirror.storage.workspace import Workspace
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_corpus,
    random_words,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_rows, settings


def shingle_set(text, width):
    words = words_of(ascii_lower(text))
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_groups(texts, width=5, percent=80):
    shingle_sets = [shingle_set(text, width) for text in texts]
    labels, degrees = list(range(len(texts))), Counter()
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= percent * len(a | b):
            degrees.update((i, j))
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [(i, len(shingle_sets[i]), labels[i], degrees[i]) for i in range(len(texts))]


def random_near_duplicates(seed):
    """Generate clusters of texts by editing earlier ones, many near the similarity threshold."""
    rng = random.Random(seed)
    passage = random_words(rng, 40)
    texts = [random_words(rng, rng.randrange(1, 90)) for _ in range(25)]
    texts += [passage + random_words(rng, rng.randrange(12)) for _ in range(25)]
    for _ in range(250):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(3)] = random_words(
                rng, rng.randrange(3)
            )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(("seed", "width", "percent"), [(1, 5, 80), (2, 2, 55)])
def test_clusters_match_brute_force_across_many_blocks(spark, seed, width, percent):
    texts = random_near_duplicates(seed) + EDGE_CASE_TEXTS * 2
    join = JaccardJoin(width, percent, block_shingles=400, shard_bytes=9_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        clusters = cluster_near_duplicates(
            make_corpus(spark, texts), join, count_links=True
        )
    assert_rows(clusters, brute_force_groups(texts, width, percent))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(3)
    first, second, long_doc = (random_words(rng, count) for count in (104, 104, 60_000))
    same_prefix_doc = long_doc[:40_000] + random_words(rng, 20_000)
    texts = [
        first,
        first[:84],
        second,
        second[:83],
        long_doc,
        long_doc[5:],
        same_prefix_doc,
    ]
    clusters = cluster_near_duplicates(
        make_corpus(spark, [" ".join(words) for words in texts])
    )
    assert [row.component_id for row in clusters.sort("doc_id").collect()] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_large_cluster_avoids_quadratic_edge_count(spark, monkeypatch):
    rng, edge_counts = random.Random(6), []
    base = random_words(rng, 150)
    positions = rng.choices(range(150), k=5_000)
    texts = [
        " ".join([*base[:pos], f"own{n}", *base[pos:]])
        for n, pos in enumerate(positions)
    ]

    def spy_connected_components(edges, workspace):
        edge_counts.append(edges.count())
        return connected_components(edges, workspace)

    monkeypatch.setattr(
        "shopmirror.llm.jaccard.join.connected_components", spy_connected_components
    )
    clusters = cluster_near_duplicates(
        make_corpus(spark, texts), JaccardJoin(block_shingles=20_000)
    )
    assert_rows(clusters.groupBy("component_id").count(), [(0, 5_000)])
    assert max(edge_counts) < 5 * 5_000


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    text = " ".join(random_words(random.Random(4), 80))
    texts = [
        text,
        text + " more",
        text + " more",
        text.upper(),
        "other",
        None,
        "",
        "alone",
    ]
    documents = with_clashing_columns(
        make_corpus(spark, texts, [7, 3, 3, None, 3, 8, 9, None])
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    expected = [(3, text + " more"), (3, "other"), (8, None), (9, ""), (None, "alone")]
    assert_rows(deduplicated, [(*row, *CLASHING_NAMES) for row in expected])


def test_empty_corpus_returns_no_rows(spark):
    clusters = cluster_near_duplicates(make_corpus(spark, []))
    assert (clusters.columns, clusters.count()) == (
        ["doc_id", "n_shingles", "component_id"],
        0,
    )


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_divide_skip_matches_brute_force(percent):
    rng = np.random.default_rng(percent)
    bases = [rng.choice(400, rng.integers(1, 300), replace=False) for _ in range(6)]
    sets = [base[rng.random(len(base)) < rng.uniform(0.8, 1.1)] for base in bases * 20]
    sets = [members for members in sets if len(members)]
    sizes = np.array([len(members) for members in sets])
    index = InvertedIndex(Ragged.of(sets, np.int64), sizes, percent)
    for query_id, query in enumerate(sets):
        expected = [
            candidate_id
            for candidate_id, members in enumerate(sets[:query_id])
            if 100 * len({*query} & {*members}) >= percent * len({*query} | {*members})
        ]
        assert (
            list(index.search(query, len(query), query_id, np.arange(len(sets)) + 1))
            == expected
        )


def test_empty_index_returns_no_matches():
    empty = np.empty(0, np.int64)
    index = InvertedIndex(Ragged.of([], np.int64), empty, 80)
    assert list(index.search(np.arange(5), 5, 0, empty)) == []


def test_connected_components_resolves_long_shuffled_chains(spark):
    nodes = random.Random(5).sample(range(60), 60)
    chains = [nodes[:45], nodes[45:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [(99, 99)]
    with Workspace(spark) as workspace:
        components = connected_components(
            spark.createDataFrame(edges, "a long, b long"), workspace
        )
        assert_rows(
            components, [(node, min(c)) for c in chains for node in c if node != min(c)]
        )
