import random
from itertools import product

import numpy as np
import pytest

from shopmirror.llm.core.ragged import Ragged
from shopmirror.llm.quality.classifier import QualityModel
from shopmirror.llm.quality.crf import forward_backward
from shopmirror.sources.tables import open_tables
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    make_corpus,
    with_clashing_columns,
)
from tests.support import assert_rows

# Synthetic examples of high- and low-quality text.
PROSE = [
    "The river rises in the hills, and it runs for a day to the sea.",
    "Few boats use it now. Most of the mills on its banks have closed.",
    "In spring the water is high, so the lower fields are left to the birds.",
]
JUNK = "BUY!! NOW!! BEST!! PRICE!! " * 6


@pytest.fixture(scope="module")
def model(spark, sample_shop):
    tables = open_tables(spark, sample_shop)
    return QualityModel.fit(tables["documents"], tables["labels"])


@pytest.mark.parametrize("cohesion", [-0.7, 0.0, 2.5])
def test_forward_backward_matches_brute_force(cohesion):
    chains = [np.random.default_rng(n).normal(0, 2, n) for n in (3, 0, 1, 7, 0)]
    marginals, agreements, log_partition = [], 0, 0
    for emissions in filter(len, chains):
        labellings = np.array(list(product((0, 1), repeat=len(emissions))))
        agreement_counts = (np.diff(labellings) == 0).sum(1)
        weights = np.exp(labellings @ emissions + cohesion * agreement_counts)
        marginals += list(weights @ labellings / weights.sum())
        agreements += weights @ agreement_counts / weights.sum()
        log_partition += np.log(weights.sum())
    actual = forward_backward(Ragged.of(chains, float), cohesion)
    assert [*actual.good, actual.agreements, actual.log_partition] == pytest.approx(
        [*marginals, agreements, log_partition]
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [*PROSE, "", JUNK.strip(), JUNK.strip()]
    score, line_scores = (
        make_corpus(spark, ["\n".join(lines)]).select(model.assess()).first()[0]
    )
    assert [line.number for line in line_scores] == [0, 1, 2, 4, 5]
    assert line_scores[0].good > 0.5 > line_scores[-1].good
    weights = [len(lines[line.number]) for line in line_scores]
    assert score == pytest.approx(
        np.average([line.good for line in line_scores], weights=weights)
    )


def test_keep_good_preserves_high_quality_rows(spark, model):
    prose = "\n".join(PROSE)
    documents = make_corpus(
        spark, [prose, prose, JUNK, None, " "], [None, None, 1, 2, 3]
    )
    filtered = model.keep_good(with_clashing_columns(documents))
    assert_rows(filtered, [(None, prose, *CLASHING_NAMES)] * 2)


def test_edge_case_scores_are_independent_of_partitioning(spark, model):
    texts = [*EDGE_CASE_TEXTS, "\n".join([PROSE[0]] + [JUNK] * 20_000)]
    scores = [
        dict(df.select("doc_id", model.assess()["score"]).collect())
        for df in (
            make_corpus(spark, texts).coalesce(1),
            make_corpus(spark, texts).repartition(10),
        )
    ]
    assert scores[0] == pytest.approx(scores[1])
    assert all(0 <= score <= 1 for score in scores[0].values())
    assert [scores[0][n] for n in range(3)] == [0, 0, 0] and scores[0][
        len(texts) - 1
    ] < 0.01


def test_learns_from_lexical_features_alone(spark):
    rng = random.Random(1)
    words_by_label = [
        ["cash", "wins", "bets", "the", "of"],
        ["atom", "cell", "gene", "the", "of"],
    ]
    documents = make_corpus(
        spark, [" ".join(rng.choices(words_by_label[n % 2], k=20)) for n in range(200)]
    )
    labels = [(n, n % 2) for n in range(100)] + [
        (None, 1),
        (150, None),
        (151, 7),
        (1, 1),
    ]
    model = QualityModel.fit(
        documents, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    assert_rows(
        model.keep_good(documents).select("doc_id"), [(n,) for n in range(1, 200, 2)]
    )


def test_fit_without_labels_gives_non_empty_text_a_neutral_score(spark):
    documents = make_corpus(spark, [JUNK, ""])
    model = QualityModel.fit(
        documents, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert_rows(documents.select(model.assess()["score"]), [(0.5,), (0.0,)])
    assert model.keep_good(make_corpus(spark, [])).count() == 0
