import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from shopmirror.llm.core.ragged import Ragged
from shopmirror.llm.lm import parcels, scoring
from shopmirror.llm.lm.gru import EOS_ID, Gru, GruShape
from shopmirror.llm.lm.scoring import LanguageModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_corpus,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_rows, get_final_plan

TINY_SHAPE = GruShape(classes=3, class_size=4, embedding=3, hidden=5)


@pytest.fixture
def network():
    return Gru(
        TINY_SHAPE,
        np.random.default_rng(0).normal(0, 0.7, len(Gru(TINY_SHAPE).weights)),
    )


def make_predictable_texts(rng, count):
    """Generate texts in which each word determines the next."""
    starts = [rng.randrange(40) for _ in range(count)]
    return [
        " ".join(f"n{(start + step) % 40}" for step in range(30)) for start in starts
    ]


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    window = (
        *rng.integers(0, TINY_SHAPE.symbols, (2, 6, 4)),
        rng.normal(0, 0.5, (TINY_SHAPE.hidden, 4)),
    )
    window[0][3, 1] = EOS_ID
    differences = [
        Gru(TINY_SHAPE, network.weights + delta).backpropagate(*window)[0]
        - Gru(TINY_SHAPE, network.weights - delta).backpropagate(*window)[0]
        for delta in np.eye(len(network.weights)) * 1e-6
    ]
    _, gradient, _ = network.backpropagate(*window)
    assert gradient == pytest.approx(np.array(differences) / 2e-6, abs=1e-7)


def test_next_token_probabilities_sum_to_one(network):
    sequences = [
        np.array([5, 7, token] + [EOS_ID] * (token != EOS_ID))
        for token in range(TINY_SHAPE.symbols)
    ]
    sequences = Ragged.of(sequences, np.int64)
    assert np.exp(
        network.log_likelihoods(sequences)[sequences.offsets[:-1] + 2]
    ).sum() == pytest.approx(1)


def test_hidden_state_resets_only_at_sequence_boundaries(network):
    rng = np.random.default_rng(2)
    sequences = [
        np.append(rng.integers(1, TINY_SHAPE.symbols, size), EOS_ID)
        for size in (3, 9_000, 0, 500)
    ]
    sequences = Ragged.of(sequences, np.int64)
    single_window = np.roll(sequences.values, 1)[:, None], sequences.values[:, None]
    loss = network.backpropagate(*single_window, np.ones((TINY_SHAPE.hidden, 1)))[0]
    assert network.log_likelihoods(sequences).mean() == pytest.approx(-loss, rel=1e-12)


def reference_log_likelihoods(network, sequence):
    state = np.zeros(network.shape.hidden)
    shape = network.shape
    for prev_token, token in zip([EOS_ID, *sequence], sequence):
        cell_input = np.concatenate([state, network.embedding[prev_token], [1]])
        update, reset, hidden_proj, input_proj = (network.cell @ cell_input).reshape(
            4, -1
        )
        candidate = np.tanh(input_proj + (1 + np.tanh(reset)) / 2 * hidden_proj)
        state = candidate + (1 + np.tanh(update)) / 2 * (state - candidate)
        class_id, offset = divmod(token, shape.class_size)
        class_scores = 2 ** (network.to_class @ np.append(state, 1))
        token_scores = 2 ** (np.append(state, 1) @ network.to_place[class_id])
        yield math.log(
            class_scores[class_id]
            / class_scores.sum()
            * token_scores[offset]
            / token_scores.sum()
        )


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("steepness", [1, 1_000])
def test_log_likelihoods_match_reference_without_tanh_or_exp2(
    network, steepness, monkeypatch
):
    network.cell *= steepness
    sequence = np.array([3, 11, 4, 4, 9, 1, EOS_ID])
    expected = list(reference_log_likelihoods(network, sequence))
    monkeypatch.delattr(np, "tanh")
    monkeypatch.delattr(np, "exp2")
    assert network.log_likelihoods(Ragged.of([sequence], np.int64)) == pytest.approx(
        expected
    )
    network.train(sequence, 0.01)
    assert np.isfinite(network.weights).all()


def test_pack_words_emits_one_row_per_bucket_and_preserves_counts(spark):
    counts = {"": 3, "é" * 99: 2**40} | {f"w{n}": n + 1 for n in range(500)}
    packed = parcels.pack_words(
        pa.table({"word": list(counts), "count": list(counts.values())}), 3
    )
    assert packed.num_rows == 3
    duplicated = spark.createDataFrame(pa.concat_tables([packed, packed]))
    words = ["", "é" * 99, "w7", "unseen"]
    requests = spark.createDataFrame(parcels.pack_words(pa.table({"word": words}), 7))
    actual = parcels.lookup_word_counts(
        requests.selectExpr("*", "0L AS shard"),
        parcels.aggregate_word_counts(duplicated, 3),
        7,
    )
    assert_rows(
        parcels.unpack_words(actual.toArrow()),
        [(w, 2 * counts.get(w, 0)) for w in words],
    )


def test_chunked_weight_averaging_matches_unchunked(spark, monkeypatch):
    documents = make_corpus(spark, make_predictable_texts(random.Random(4), 30))
    unchunked = LanguageModel.fit(documents, TINY_SHAPE, phases=1, shard_bytes=2_000)
    monkeypatch.setattr(scoring, "SHARD_BYTES", 1_000)
    chunked = LanguageModel.fit(documents, TINY_SHAPE, phases=1, shard_bytes=2_000)
    assert chunked.network.weights == pytest.approx(unchunked.network.weights)


def test_sharded_training_gives_exact_counts_and_learns_word_order(spark):
    rng = random.Random(3)
    train_texts = make_predictable_texts(rng, 600) + EDGE_CASE_TEXTS * 2
    ordered_text = make_predictable_texts(rng, 1)[0]
    texts = [
        ordered_text,
        ordered_text,
        " ".join(reversed(ordered_text.split())),
        "never seen N1",
        *EDGE_CASE_TEXTS,
    ]
    documents = with_clashing_columns(make_corpus(spark, train_texts))
    model = LanguageModel.fit(
        documents, GruShape(8, 8), phases=3, max_frequent=45, shard_bytes=30_000
    )
    scored = model.score(
        make_corpus(spark, texts, [None, *range(1, len(texts))]), shard_bytes=2_000
    )
    rows = scored.sort("doc_id").collect()

    counts = Counter(
        token for text in train_texts for token in [*words_of(ascii_lower(text)), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for row, text in zip(rows, texts, strict=True):
        token_counts = [counts[token] for token in [*words_of(ascii_lower(text)), None]]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts)
        )
        assert -math.inf < row.score < 0
    assert rows[0].score == pytest.approx(rows[1].score, rel=1e-5)
    assert rows[0].score > rows[0].base_score / 4 and rows[2].score < rows[2].base_score


def test_word_serialization_distinguishes_empty_lists_from_empty_strings():
    word_lists = [[], [""], ["a", ""], ["", "é\xa0\x00", "a"], []]
    assert (
        parcels.deserialize_words(
            parcels.serialize_words(pa.array(word_lists))
        ).to_pylist()
        == word_lists
    )


def test_text_and_word_arrays_are_not_shuffled_and_scoring_tokenizes_once(
    spark, monkeypatch
):
    documents = make_corpus(spark, make_predictable_texts(random.Random(5), 30))
    shuffled_columns = set()

    def spy_repartition(df, *args, repartition=type(documents).repartition):
        shuffled_columns.update(df.dtypes)
        return repartition(df, *args)

    monkeypatch.setattr(type(documents), "repartition", spy_repartition)
    model = LanguageModel.fit(documents, phases=1, max_frequent=10)
    plan = get_final_plan(model.score(documents, shard_bytes=2_000))
    names, types = zip(*shuffled_columns)
    assert "text" not in names and "array<string>" not in types
    assert ("symbols", "array<smallint>") in shuffled_columns
    assert "ReusedExchange" in plan


def test_edge_case_scores_are_independent_of_frequent_word_cutoff(spark):
    texts = [*EDGE_CASE_TEXTS, "one again", "one again", "again unseen"]
    ids = [*range(len(EDGE_CASE_TEXTS)), None, None, 0]
    train_documents = make_corpus(spark, texts[:-1], ids[:-1])
    documents = make_corpus(spark, texts, ids)
    model = LanguageModel.fit(train_documents, TINY_SHAPE, phases=1, shard_bytes=500)

    def score_with_cutoff(max_frequent):
        vocabulary = replace(
            model.vocabulary, frequent=model.vocabulary.frequent[:max_frequent]
        )
        scored = replace(model, vocabulary=vocabulary).score(
            documents, shard_bytes=2_000
        )
        return scored.sort("doc_id", "n_tokens").collect()

    expected = score_with_cutoff(None)
    assert [row[:3] for row in expected[:4]] == [
        (None, 3, 3),
        (None, 3, 3),
        (0, 1, 1),
        (0, 3, 2),
    ]
    for max_frequent in (0, 2):
        for row, expected_row in zip(
            score_with_cutoff(max_frequent), expected, strict=True
        ):
            assert row[:3] == expected_row[:3] and row[3:] == pytest.approx(
                expected_row[3:], rel=1e-12
            )


def test_fit_on_empty_corpus_returns_untrained_model(spark):
    model = LanguageModel.fit(make_corpus(spark, []), phases=1)
    assert model.score(make_corpus(spark, [])).count() == 0
    row = model.score(make_corpus(spark, ["two words"])).first()
    assert row[:4] == (0, 3, 0, 0.0) and -math.inf < row.score < 0
