import random
from collections import Counter

import numpy as np
import pytest

from shopmirror.llm import substring_dedup
from shopmirror.llm.core.ragged import Ragged
from shopmirror.llm.core.words import split_words
from shopmirror.llm.substring_dedup import (
    remove_duplicate_spans,
    deduplicate_substrings,
)
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    make_corpus,
    random_words,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_rows, settings


def brute_force_removed_positions(texts, window):
    """Return, for each text, the word positions covered by n-grams that repeat in the corpus."""
    ngrams_by_text = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in map(words_of, texts)
    ]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    return [
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(window)
        }
        for ngrams in ngrams_by_text
    ]


def assert_dedup_matches_brute_force(spark, texts, window):
    rows = (
        remove_duplicate_spans(make_corpus(spark, texts), window, shard_bytes=20_000)
        .sort("doc_id")
        .collect()
    )
    for row, text, removed in zip(
        rows, texts, brute_force_removed_positions(texts, window), strict=True
    ):
        words = words_of(text)
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert words_of(row.text) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert [i for start, end in row.spans for i in range(start, end)] == sorted(
            removed
        )


def random_overlapping_texts(seed):
    """Generate texts from overlapping slices of a few shared passages, mixed with random words."""
    rng = random.Random(seed)
    passages = [random_words(rng, 400) for _ in range(12)]
    texts = []
    for _ in range(80):
        words = []
        for _ in range(rng.randrange(4)):
            start = rng.randrange(400)
            words += rng.choice(passages)[start : start + rng.randrange(30, 80)]
            words += random_words(rng, rng.randrange(3))
        texts.append("".join(word + rng.choice([" ", "\n", " \t "]) for word in words))
    return texts + texts[:5]


def test_handles_overlapping_passages_and_edge_case_texts(spark):
    long_doc = random_words(random.Random(0), 50_000)
    repetitive_texts = [
        "a " * 35,
        "b " * 36,
        "c d " * 18,
        "e f " * 18 + "e",
        " ".join(long_doc + long_doc[:35]),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_dedup_matches_brute_force(
            spark, random_overlapping_texts(1) + EDGE_CASE_TEXTS + repetitive_texts, 35
        )


@pytest.mark.parametrize(("window", "variety"), [(2, 60), (11, 2)])
def test_handles_ngram_graphs_with_branches_and_cycles(spark, window, variety):
    rng = random.Random(window)
    texts = [" ".join(random_words(rng, rng.randrange(40), variety)) for _ in range(60)]
    assert_dedup_matches_brute_force(spark, texts, window)


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    def hash_edges_with_collisions(texts, window):
        edges = split_words(texts).shingles(window)
        return Ragged(edges.values % np.uint64(3_000), edges.offsets)

    monkeypatch.setattr(substring_dedup, "_edges", hash_edges_with_collisions)
    assert_dedup_matches_brute_force(spark, random_overlapping_texts(2), 35)


def test_preserves_columns_and_whitespace(spark):
    texts = [
        "Keep\tthis.\np q r\n\nAnd this. ",
        "p q r",
        "x y z",
        "x y z",
        None,
        " as  is ",
    ]
    documents = with_clashing_columns(make_corpus(spark, texts, [None, 1, 2, 2, 3, 3]))
    deduplicated = deduplicate_substrings(documents, window=3)
    assert deduplicated.dtypes == documents.dtypes
    expected = [(None, "Keep\tthis.\nAnd this. "), (3, None), (3, " as  is ")]
    assert_rows(deduplicated, [(*row, *CLASHING_NAMES) for row in expected])


def test_empty_corpus_returns_no_rows(spark):
    assert remove_duplicate_spans(make_corpus(spark, [])).count() == 0
