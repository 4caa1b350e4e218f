"""Classify URLs by their likelihood ratio under models of accepted and rejected URLs.

One character model is fitted per class. A URL's score is the difference between their per-character
log-likelihoods, calibrated to a probability by isotonic regression on held-out URLs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmirror.llm.core.batches import apply_in_slices, struct_array, sanitize_text
from shopmirror.llm.pages.markov import MarkovModel, fit_class_models
from shopmirror.llm.pages.url_rules import (
    ALLOW,
    BLOCK,
    Rule,
    matching_rule,
    url_host,
    url_path,
)

_CALIBRATION_FOLDS = 5

# Two pseudo-observations as (score, accepted count, total count). When calibration data is
# missing, they make the sign of the score determine the class.
_CALIBRATION_PRIOR = [(-0.5, 0, 1), (0.5, 1, 1)]


@dataclass(frozen=True)
class UrlModel:
    """Per-class character models and the calibration curve for their log-likelihood ratio."""

    accepted: MarkovModel
    rejected: MarkovModel
    curve: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        order: int = 5,
        max_grams: int = 500_000,
        min_count: int = 4,
    ) -> "UrlModel":
        """Fit on the ``url`` and boolean ``accepted`` columns, skipping rows with a null label.

        A fifth of the distinct URLs are held out for calibration. ``max_grams`` limits the size of
        each model, and therefore the data sent to executors. A class with no examples falls back
        to a uniform distribution over characters.
        """
        labelled_df = examples.select(
            sanitize_text("url").alias("text"), "accepted"
        ).dropna()
        is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
        models = fit_class_models(
            labelled_df.filter(~is_holdout), order, max_grams, min_count
        )
        score = cls(*models, _fit_isotonic(_CALIBRATION_PRIOR)).assess("text")[
            "log_ratio"
        ]
        # Scores are within a few hundred of 0, which bounds the number of bins collected.
        bins = (
            labelled_df.filter(is_holdout)
            .withColumn("bin", F.round(score, 3))
            .groupBy("bin")
        )
        histogram = bins.agg(F.count_if("accepted"), F.count("*")).collect()
        return cls(*models, _fit_isotonic(histogram + _CALIBRATION_PRIOR))

    def assess(self, url: Column | str) -> Column:
        """Return a struct of the URL's ``log_ratio`` and calibrated ``acceptance`` probability.

        ``log_ratio`` is the per-character log-likelihood under the accepted model minus that under
        the rejected model.
        """

        def score_urls(urls: pa.Array) -> pa.Array:
            log_ratio = self.accepted.mean_log_likelihood(urls)
            log_ratio -= self.rejected.mean_log_likelihood(urls)
            return struct_array(
                log_ratio=log_ratio, acceptance=np.interp(log_ratio, *self.curve)
            )

        return apply_in_slices(
            score_urls, "log_ratio double, acceptance double", sanitize_text(url)
        )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], threshold: float = 0.5
) -> DataFrame:
    """Classify each ``url`` by its longest matching rule, falling back to a model.

    The model is trained on the URLs that match a rule, and allows a URL if its acceptance is at
    least ``threshold``. Each output row has ``page_id``, ``host``, ``path``, ``rule`` (null if
    unmatched), ``verdict``, and the model's ``log_ratio`` and ``acceptance`` for the host and path.

    A null or malformed URL gets an empty host and path and is classified by the model. If no rule
    matches any URL, every acceptance is 0.5. Duplicate rows get the same result, and empty input
    produces empty output.
    """
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    parsed_df = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    with_rule_df = parsed_df.withColumns(
        {"rule": matching_rule(host, path, rules), "url": F.concat(host, path)}
    )
    model = UrlModel.fit(
        with_rule_df.withColumn("accepted", F.col("rule.verdict") == ALLOW)
    )
    model_verdict = F.when(F.col("assessed.acceptance") >= threshold, ALLOW).otherwise(
        BLOCK
    )
    return with_rule_df.withColumn("assessed", model.assess("url")).select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", model_verdict).alias("verdict"),
        "assessed.*",
    )


def _fit_isotonic(histogram: list[tuple[float, int, int]]) -> np.ndarray:
    """Fit a monotonic curve from score to acceptance rate by pooling adjacent violators (PAVA)."""
    pools = []
    for score, accepted, count in sorted(histogram):
        min_score = score
        while pools and pools[-1][2] * count >= accepted * pools[-1][3]:
            min_score, _, pooled_accepted, pooled_count = pools.pop()
            accepted, count = accepted + pooled_accepted, count + pooled_count
        pools.append((min_score, score, accepted, count))
    return np.array(
        [(x, accepted / count) for *bounds, accepted, count in pools for x in bounds]
    ).T
