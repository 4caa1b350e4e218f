import math

import numpy as np
import pytest

from shopmirror.llm.core.ragged import Ragged
from shopmirror.llm.top_k_search import ShardIndex, quantize_vectors, top_k
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_rows

SPARSE_SCHEMA = "id long, terms array<int>, weights array<long>"


def brute_force_top_k(queries, documents, k, exclude_own_id):
    expected = []
    for query_id, *query in queries:
        query_weights = dict(zip(*query))
        ranked = sorted(
            (
                -sum(
                    query_weights.get(term, 0) * weight
                    for term, weight in zip(terms, weights)
                ),
                doc_id,
            )
            for doc_id, terms, weights in documents
            if not (exclude_own_id and doc_id == query_id)
        )
        expected += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1)
        ]
    return expected


def random_sparse_rows(rng, count, min_weight):
    rows = []
    for row_id in rng.permutation(count).tolist():
        terms = rng.choice(30, rng.integers(0, 8), replace=False)
        rows.append(
            (
                row_id - 5,
                terms.tolist(),
                rng.integers(min_weight, 4, len(terms)).tolist(),
            )
        )
    return rows


@pytest.mark.parametrize(("lowest", "exclude_own_id"), [(-3, True), (1, False)])
def test_sharded_top_k_matches_brute_force(spark, lowest, exclude_own_id):
    documents = random_sparse_rows(np.random.default_rng(1), 1_500, lowest)
    queries = documents[:500] + [(9_000, [99], [1]), (9_001, [0, 1], [-5, -5])]
    documents += documents[:20]
    queries_df, documents_df = (
        spark.createDataFrame(rows, SPARSE_SCHEMA) for rows in (queries * 2, documents)
    )
    result_df = top_k(
        queries_df, documents_df, 5, exclude_own_id=exclude_own_id, shard_postings=2_000
    )
    assert_rows(result_df, brute_force_top_k(queries, documents, 5, exclude_own_id))


def test_non_essential_postings_are_mostly_skipped():
    rng = np.random.default_rng(2)
    terms = [np.array([0, 1, 2] + [3] * (doc_id % 20 == 0)) for doc_id in range(20_000)]
    terms = Ragged.of(terms, np.int64)
    weights = np.where(terms.values == 3, 100, 1) * rng.integers(
        1, 10, len(terms.values)
    )
    index = ShardIndex(terms, weights)
    _, scores = index.search(
        np.arange(4), np.ones(4, np.int64), 3, np.ones(20_000, bool)
    )
    assert scores.tolist() == sorted(Ragged(weights, terms.offsets).sums())[:-4:-1]
    assert index.postings_read < len(weights) / 10


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [None, [None, 1.0], [math.nan], [-math.inf, 0.0], [3e38]]
    valid_vectors = [[0.5, -0.001], [1.0], [], [-1.0, 0.25, 9.0]]
    rows = [*enumerate(valid_vectors + invalid_vectors), (None, [1.0])]
    input_df = spark.createDataFrame(rows, "id int, vector array<float>")
    vectors_df = quantize_vectors(with_clashing_columns(input_df))
    result_df = top_k(
        vectors_df.filter("id in (0, 4)"), vectors_df, 5, exclude_own_id=True
    )
    assert_rows(
        result_df, [(0, 1, 1, 128 * 256), (0, 2, 2, 0), (0, 3, 3, -128 * 256 - 64)]
    )


def test_empty_inputs_and_documents_without_terms(spark):
    df = spark.createDataFrame([(1, [], []), (2, None, None)], SPARSE_SCHEMA)
    assert top_k(df.limit(0), df, 3).count() == top_k(df, df.limit(0), 3).count() == 0
    assert_rows(top_k(df, df, 3), [(1, 1, 1, 0)])
