"""Score documents by the fraction of their text that is in good-quality lines.

A conditional random field labels the lines. It is trained on labelled documents, with every line
inheriting its document's label. Scoring takes one pass over the corpus, with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmirror.llm.core.batches import (
    column_to_array,
    apply_in_slices,
    row_key,
    struct_array,
    sanitize_text,
)
from shopmirror.llm.core.ragged import Ragged
from shopmirror.llm.quality.crf import LineCrf
from shopmirror.llm.quality.lines import extract_line_features
from shopmirror.operators.skew import null_safe_join

_ASSESSMENT_SCHEMA = "score double, lines array<struct<number: long, good: double>>"


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier that uses only the document text."""

    crf: LineCrf

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 10_000,
        max_bytes: int = 6_000_000,
    ) -> "QualityModel":
        """Fit on ``labels``, which has a ``doc_id`` and a ``quality`` of 1 (good) or 0 (bad).

        Training uses a hash-based sample of at most ``max_documents`` distinct, untruncated texts
        totalling at most ``max_bytes``. Other label values and null IDs are skipped, and
        conflicting labels for a text are resolved by majority vote. With no labels, every text
        that contains words scores 0.5.
        """
        sample = _sample_training_data(documents, labels, max_documents, max_bytes)
        lines = extract_line_features(column_to_array(sample, "text"))
        return cls(
            LineCrf.fit(
                lines, np.repeat(sample["good"].to_numpy(), np.diff(lines.offsets))
            )
        )

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct of the ``score`` (0 to 1) and ``lines`` with ``good`` probabilities.

        The score is the mean of these probabilities, weighted by line length. Blank lines are
        omitted but still count towards ``number``. A text that is null or has no words scores 0.
        """
        return apply_in_slices(self._assess, _ASSESSMENT_SCHEMA, sanitize_text(text))

    def keep_good(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, preserving all columns and duplicates."""
        return documents.filter(self.assess()["score"] >= threshold)

    def _assess(self, texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        good_probs = self.crf.marginals(lines)
        total_length = Ragged(lines.lengths, lines.offsets).sums()
        score = Ragged(
            good_probs * lines.lengths, lines.offsets
        ).sums() / total_length.clip(1)
        line_scores = Ragged(
            struct_array(number=lines.numbers, good=good_probs), lines.offsets
        )
        return struct_array(score=score.clip(0, 1), lines=line_scores.to_arrow())


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Sample labelled texts by hash and size, so that only the selected texts are shuffled."""
    text = sanitize_text()
    votes_df = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality"))
    )
    metadata_df = documents.filter(F.col("doc_id").isNotNull()).select(
        "doc_id",
        row_key(),
        F.xxhash64(text).alias("hash"),
        F.octet_length(text).alias("size"),
    )
    candidates = (
        null_safe_join(
            metadata_df, votes_df.toDF("doc_id", "vote"), ["doc_id"], "inner"
        )
        .groupBy("hash", "size")
        .agg(F.min("row_key"), F.avg("vote") >= 0.5)
        .orderBy("hash", "size")
        .take(max_documents)
    )
    labels_by_key, remaining_bytes = {}, max_bytes
    for _, size, key, is_good in candidates:
        if size <= remaining_bytes:
            labels_by_key[key], remaining_bytes = is_good, remaining_bytes - size
    keys = pa.table(
        {"row_key": list(labels_by_key), "good": list(labels_by_key.values())}
    )
    keys_df = documents.sparkSession.createDataFrame(
        keys, "row_key string, good boolean"
    )
    text_df = documents.select(row_key(), text.alias("text")).join(
        F.broadcast(keys_df), "row_key"
    )
    return text_df.distinct().toArrow().sort_by("row_key")
