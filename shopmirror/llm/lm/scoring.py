"""Train the recurrent language model on a full corpus and score entire documents with it.

Training is one epoch of local SGD. Documents are split into phases, each twice the size of the
previous one. Every shard in a phase trains its own replica of the network, and Spark averages the
replicas, weighted by token count, to initialize the next phase. Sharding depends only on the rows,
so training is deterministic across task retries and reruns.

Texts are tokenized map-side. Only their symbols are shuffled, plus, during scoring, the rare words
whose counts are not sent to every task.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmirror.llm.core.batches import (
    binary_array,
    column_to_array,
    map_slices,
    row_key,
    text_bytes,
    sanitize_text,
)
from shopmirror.llm.core.ragged import Ragged, lengths_to_offsets
from shopmirror.llm.core.shards import (
    SHARD_BYTES,
    group_by_shard,
    corpus_bytes,
    repartition_and_group,
    row_bytes,
    shard_count,
    hash_shard_id,
)
from shopmirror.llm.lm import parcels
from shopmirror.llm.lm.gru import Gru, GruShape
from shopmirror.llm.lm.vocabulary import SMOOTHING, Alphabet, Vocabulary, tokenize

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_PARTIAL_SCORES_SCHEMA = "shard long, doc_id long, n_known long, base_score double, score double, rare string"
_WEIGHT_CHUNK_SCHEMA = "first long, weights binary"
_LONG_TEXT_BYTES = 16_000
_SHARDS_PER_BUCKET = 4


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the vocabulary of its training corpus."""

    vocabulary: Vocabulary
    network: Gru

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        shape: GruShape = GruShape(),
        *,
        phases: int = 5,
        learning_rate: float = 0.015,
        max_frequent: int = 250_000,
        shard_bytes: int = SHARD_BYTES,
    ) -> "LanguageModel":
        """Train on every token of every row, including duplicate rows.

        Counts for up to ``max_frequent`` words are sent to the tasks; the rest are joined.
        Empty input produces an untrained model that can still score any text.
        """
        texts_df = _prepare_texts(documents)
        total_bytes = corpus_bytes(texts_df)
        num_splits = 2**phases - 1
        num_buckets = shard_count(total_bytes, _SHARDS_PER_BUCKET * shard_bytes)
        vocabulary = Vocabulary.count(
            texts_df, num_buckets, shape.symbols, max_frequent
        )
        network = Gru.untrained(shape, vocabulary.masses)
        split_id = F.pmod(F.hash("row_key"), F.lit(num_splits)) + 1
        for phase_splits in (2**phase for phase in range(phases)):
            num_shards = shard_count(
                total_bytes * phase_splits / num_splits, shard_bytes
            )
            phase_df = texts_df.filter(
                split_id.between(phase_splits, 2 * phase_splits - 1)
            )
            network = _train_and_average(
                network, phase_df, num_shards, vocabulary.alphabet, learning_rate
            )
        return cls(vocabulary, network)

    def score(
        self, documents: DataFrame, shard_bytes: int = 2 * SHARD_BYTES
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        Tokens are the ASCII-lowercased words plus one EOS token; null and empty texts have only
        EOS. ``n_known`` counts tokens seen in training. ``score`` is the model's log10 probability
        of the full text, and ``base_score`` is its unigram log10 probability with add-0.5
        smoothing. Duplicate rows get the same scores, and null IDs are preserved.
        """
        texts_df = _prepare_texts(documents)
        vocabulary = self.vocabulary
        shard_id, num_shards = _shard_by_length(texts_df, shard_bytes)
        num_buckets = max(
            vocabulary.buckets, shard_count(num_shards, _SHARDS_PER_BUCKET)
        )
        scorer = _ShardScorer(vocabulary, self.network)
        sharded_df = texts_df.select(shard_id.alias("shard"), "doc_id", "text")
        schema = (
            f"{_PARTIAL_SCORES_SCHEMA}, symbols array<{vocabulary.alphabet.spark_type}>"
        )
        shards = repartition_and_group(
            map_slices(sharded_df, scorer.encode, schema), "shard", num_shards
        )

        def build_lookup_requests(shard: pa.Table) -> pa.Table:
            requests = parcels.pack_words(_rare_words(shard), num_buckets)
            return requests.append_column(
                "shard", pa.repeat(shard["shard"][0], requests.num_rows)
            )

        def score_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
            packed_counts = build_lookup_requests(shard).append_column(
                "count", responses.sort_by("bucket")["count"]
            )
            return scorer.score(shard, parcels.unpack_words(packed_counts))

        # Each shard can rebuild its lookup requests, so only the counts are shuffled back.
        requests_df = shards.applyInArrow(
            build_lookup_requests, parcels.LOOKUP_REQUEST_SCHEMA
        )
        responses_df = parcels.lookup_word_counts(
            requests_df, vocabulary.counts, num_buckets
        ).drop("word")
        return shards.cogroup(
            repartition_and_group(responses_df, "shard", num_shards)
        ).applyInArrow(score_shard, _SCORES_SCHEMA)


def _prepare_texts(documents: DataFrame) -> DataFrame:
    return documents.select(
        row_key(), F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )


def _rare_words(shard: pa.Table) -> pa.Table:
    """Return the distinct words in ``rare``, sorted because row order is nondeterministic."""
    return pa.table(
        {
            "word": parcels.deserialize_words(column_to_array(shard, "rare"))
            .flatten()
            .unique()
            .sort()
        }
    )


def _shard_by_length(rows: DataFrame, shard_bytes: int) -> tuple[Column, int]:
    """Return a shard ID column and the total number of shards.

    A shard needs as many time steps as its longest text, so long texts are sharded separately.
    """
    is_long = row_bytes() > _LONG_TEXT_BYTES
    group_bytes = dict(rows.groupBy(is_long).agg(F.sum(row_bytes())).collect())
    num_long_shards, num_short_shards = (
        shard_count(group_bytes.get(key, 0), shard_bytes) for key in (True, False)
    )
    return (
        F.when(is_long, hash_shard_id(num_long_shards)).otherwise(
            num_long_shards + hash_shard_id(num_short_shards)
        ),
        num_long_shards + num_short_shards,
    )


def _train_and_average(
    network: Gru,
    rows: DataFrame,
    num_shards: int,
    alphabet: Alphabet,
    learning_rate: float,
) -> Gru:
    """Train one replica per shard and return their average, weighted by token count.

    Weights are shuffled in chunks small enough that all replicas of a chunk fit in ``SHARD_BYTES``.
    """
    shape = network.shape
    initial_weights = network.weights
    chunk_starts = np.arange(
        0,
        len(initial_weights),
        max(1, SHARD_BYTES // (initial_weights.itemsize * num_shards)),
    )

    def encode_batch(batch: pa.RecordBatch) -> dict:
        distinct_words, texts = tokenize(batch["text"])
        symbols = _gather_token_values(alphabet.symbols(distinct_words), texts)
        return {"row_key": batch["row_key"], "symbols": symbols.to_arrow()}

    def train_shard(shard: pa.Table) -> pa.Table:
        permutation = pc.sort_indices(pc.utf8_reverse(shard["row_key"]))
        symbols = (
            column_to_array(shard, "symbols").take(permutation).flatten().to_numpy()
        )
        replica = Gru(shape, initial_weights)
        replica.train(symbols, learning_rate)
        chunks = binary_array(
            Ragged(replica.weights, np.append(chunk_starts, len(initial_weights)))
        )
        token_counts = np.full(len(chunk_starts), len(symbols))
        return pa.table(
            {"first": chunk_starts, "weights": chunks, "tokens": token_counts}
        )

    def average_chunk(chunk: pa.Table) -> pa.Table:
        weights = _decode_weights(chunk).reshape(chunk.num_rows, -1)
        mean = np.average(weights, axis=0, weights=chunk["tokens"].to_numpy()).astype(
            np.float32
        )
        return pa.table({"first": chunk["first"][:1], "weights": [mean.tobytes()]})

    encoded_df = map_slices(
        rows, encode_batch, f"row_key string, symbols array<{alphabet.spark_type}>"
    )
    replicas_df = group_by_shard(encoded_df, num_shards).applyInArrow(
        train_shard, f"{_WEIGHT_CHUNK_SCHEMA}, tokens long"
    )
    averaged = (
        repartition_and_group(replicas_df, "first", len(chunk_starts))
        .applyInArrow(average_chunk, _WEIGHT_CHUNK_SCHEMA)
        .toArrow()
    )
    if averaged.num_rows == 0:
        return network
    return Gru(shape, _decode_weights(averaged.sort_by("first")))


def _gather_token_values(word_values: np.ndarray, texts: Ragged) -> Ragged:
    return Ragged(word_values.take(texts.values), texts.offsets)


def _decode_weights(pieces: pa.Table) -> np.ndarray:
    return text_bytes(column_to_array(pieces, "weights")).values.view(np.float32)


class _ShardScorer:
    """Scores shards using the subset of the model that is serialized to the tasks."""

    def __init__(self, vocabulary: Vocabulary, network: Gru):
        self._frequent = vocabulary.frequent
        self._alphabet = vocabulary.alphabet
        self._masses = vocabulary.masses
        self._shape = network.shape
        self._weights = network.weights
        self._base_mass = vocabulary.total + SMOOTHING * (vocabulary.distinct + 1)

    def encode(self, batch: pa.RecordBatch) -> dict:
        """Return each text's partial scores from frequent tokens, its rare tokens and symbols."""
        distinct_words, texts = tokenize(batch["text"])
        counts = parcels.get_word_counts(distinct_words, self._frequent)
        symbols = self._alphabet.symbols(distinct_words)
        is_frequent = (counts > 0).take(texts.values)
        rare_tokens = texts.filter(~is_frequent)
        rare_words = pa.ListArray.from_arrays(
            rare_tokens.offsets, distinct_words.take(rare_tokens.values)
        )
        return {
            "shard": batch["shard"],
            "doc_id": batch["doc_id"],
            **self._from_counts(texts.filter(is_frequent), counts, symbols),
            "rare": parcels.serialize_words(rare_words),
            "symbols": _gather_token_values(symbols, texts).to_arrow(),
        }

    def score(self, shard: pa.Table, rare_counts: pa.Table) -> pa.Table:
        """Add the rare-token and network terms to the partial scores from ``encode``."""
        rare_words = parcels.deserialize_words(column_to_array(shard, "rare"))
        encoded_words = rare_words.flatten().dictionary_encode()
        rare_scores = self._from_counts(
            Ragged(
                encoded_words.indices.to_numpy(),
                lengths_to_offsets(rare_words.value_lengths().to_numpy()),
            ),
            parcels.get_word_counts(encoded_words.dictionary, rare_counts),
            self._alphabet.symbols(encoded_words.dictionary),
        )
        scores = {
            name: shard[name].to_numpy() + term for name, term in rare_scores.items()
        }
        texts = Ragged.from_arrow(column_to_array(shard, "symbols"))
        symbol_log_probs = Gru(self._shape, self._weights).log_likelihoods(texts)
        scores["score"] += Ragged(symbol_log_probs, texts.offsets).sums() / np.log(10)
        return pa.table(
            {"doc_id": shard["doc_id"], "n_tokens": texts.lengths(), **scores}
        )

    def _from_counts(
        self, texts: Ragged, counts: np.ndarray, symbols: np.ndarray
    ) -> dict:
        """Sum the count-based terms per text. The ``score`` term is log10 P(token | symbol)."""
        terms = {
            "n_known": counts > 0,
            "base_score": np.log10((counts + SMOOTHING) / self._base_mass),
            "score": np.log10((counts + SMOOTHING) / self._masses[symbols]),
        }
        return {
            name: _gather_token_values(term, texts).sums()
            for name, term in terms.items()
        }
