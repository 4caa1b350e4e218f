"""A linear-chain conditional random field with two labels, good and bad.

A label sequence's score is the sum of the emission scores (``evidence``) of its good lines, plus a
transition weight (``cohesion``) for each pair of adjacent lines with the same label. With two
labels, each forward or backward message is one log-odds value. Inference is vectorized over chains.
"""

from dataclasses import dataclass

import numpy as np

from shopmirror.llm.core.fitting import minimize, sigmoid
from shopmirror.llm.core.ragged import Ragged
from shopmirror.llm.quality.lines import WORD_BUCKETS, LineFeatures

# L2 penalties (Gaussian prior precisions) for the shape, word and cohesion weights.
_SHAPE_PENALTY = 0.05
_WORD_PENALTY = 10.0
_COHESION_PENALTY = 1.0


@dataclass(frozen=True)
class Posterior:
    """Per-line P(good), the expected number of adjacent pairs with equal labels, and log Z."""

    good: np.ndarray
    agreements: float
    log_partition: float


def forward_backward(evidence: Ragged, cohesion: float) -> Posterior:
    """Compute the posterior by marginalizing over all label sequences of each chain."""
    reverse = Ragged(
        evidence.values[::-1], len(evidence.values) - evidence.offsets[::-1]
    )
    forward = _forward_pass(evidence, cohesion)
    backward = _forward_pass(reverse, cohesion)[::-1]
    non_first = np.flatnonzero(~evidence.firsts())
    left = forward[non_first - 1]
    right = backward[non_first]
    agreement_logits = (
        cohesion + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    )
    final_logits = forward[np.roll(evidence.firsts(), -1)]
    return Posterior(
        good=sigmoid(forward + backward - evidence.values),
        agreements=sigmoid(agreement_logits).sum(),
        log_partition=np.logaddexp(left, cohesion).sum()
        + np.logaddexp(final_logits, 0).sum(),
    )


def _forward_pass(evidence: Ragged, cohesion: float) -> np.ndarray:
    """Return each line's log-odds given only that line and the preceding ones."""
    logits = np.empty(len(evidence.values))
    message = np.zeros(len(evidence))
    for indices in evidence.steps():
        logits[indices] = current = evidence.values[indices] + message[: len(indices)]
        message = np.logaddexp(current + cohesion, 0) - np.logaddexp(current, cohesion)
    return logits


@dataclass(frozen=True)
class LineCrf:
    """``weights`` holds the cohesion, then one weight per word bucket, then one per feature."""

    weights: np.ndarray

    @classmethod
    def fit(cls, lines: LineFeatures, good: np.ndarray) -> "LineCrf":
        """Maximise the conditional likelihood of the per-line labels under a Gaussian prior."""
        sizes = (1, WORD_BUCKETS, lines.features.shape[1])
        penalties = np.repeat([_COHESION_PENALTY, _WORD_PENALTY, _SHAPE_PENALTY], sizes)
        non_first = np.flatnonzero(~Ragged(good, lines.offsets).firsts())
        agreements = np.count_nonzero(good[non_first] == good[non_first - 1])
        counts = lines.words.lengths()

        def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            evidence = cls(weights).evidence(lines)
            posterior = forward_backward(evidence, weights[0])
            observed = evidence.values @ good + weights[0] * agreements
            residuals = posterior.good - good
            word_grads = np.repeat(residuals / np.sqrt(counts), counts)
            gradient = np.concatenate(
                [
                    [posterior.agreements - agreements],
                    np.bincount(lines.words.values, word_grads, WORD_BUCKETS),
                    residuals @ lines.features,
                ]
            )
            l2_grad = penalties * weights
            return (
                posterior.log_partition - observed + l2_grad @ weights / 2,
                gradient + l2_grad,
            )

        return cls(minimize(loss, np.zeros(sum(sizes)), tolerance=1e-4))

    def evidence(self, lines: LineFeatures) -> Ragged:
        """Return each line's 'good' emission score from its own and adjacent lines' features."""
        word_weights, feature_weights = np.split(self.weights[1:], [WORD_BUCKETS])
        word_scores = Ragged(
            word_weights[lines.words.values], lines.words.offsets
        ).sums()
        scores = lines.features @ feature_weights + word_scores / np.sqrt(
            lines.words.lengths()
        )
        return Ragged(scores, lines.offsets)

    def marginals(self, lines: LineFeatures) -> np.ndarray:
        """Return each line's marginal probability of being good, given its whole document."""
        return forward_backward(self.evidence(lines), self.weights[0]).good
