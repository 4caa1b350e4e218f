"""Per-line features for the quality model: shape, hashed words and adjacent-line context."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shopmirror.llm.core.ragged import Ragged, changes
from shopmirror.llm.core.words import Words, byte_mask, mix64, split_words

WORD_BUCKETS = 1 << 14

# Ratio features get half weight at this word count, so one outlier can't dominate a short line.
_SHRINKAGE_PRIOR_WORDS = 20

_UPPER = string.ascii_uppercase.encode()
_NON_ASCII = bytes(range(128, 256))
_LETTERS = string.ascii_letters.encode() + _NON_ASCII
_PROSE_PUNCTUATION = b".,;:'\"()-"
_SYMBOLS = bytes(set(string.punctuation.encode()) - set(_PROSE_PUNCTUATION + b"!?"))
_BYTE_CLASSES = (
    _UPPER,
    string.digits.encode(),
    _PROSE_PUNCTUATION,
    b"!?",
    _SYMBOLS,
    _NON_ASCII,
)


@dataclass(frozen=True)
class LineFeatures:
    """Features of the non-blank lines in a batch of texts. ``offsets`` groups the lines by text.

    ``numbers`` are zero-based line numbers that count blank lines, and ``lengths`` are in bytes.
    """

    offsets: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray
    words: Ragged


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on newlines and compute features for each non-blank line."""
    words = split_words(texts)
    hashes = Ragged(words.hashes(), words.offsets)
    newlines = np.flatnonzero(words.texts.values == ord("\n"))
    newlines_before = np.searchsorted(newlines, words.starts)
    line_starts = np.flatnonzero(changes(newlines_before) | hashes.firsts())
    line_bounds = np.append(line_starts, len(words.starts))
    offsets = np.searchsorted(line_starts, words.offsets)
    base_numbers = np.repeat(
        np.searchsorted(newlines, words.texts.offsets[:-1]), np.diff(offsets)
    )
    return LineFeatures(
        offsets,
        numbers=newlines_before[line_starts] - base_numbers,
        lengths=words.ends[line_bounds[1:] - 1] - words.starts[line_starts],
        features=_add_context_features(
            _compute_shape_features(words, hashes, line_bounds), offsets
        ),
        words=Ragged((hashes.values % WORD_BUCKETS).astype(np.intp), line_bounds),
    )


def _compute_shape_features(
    words: Words, hashes: Ragged, line_bounds: np.ndarray
) -> np.ndarray:
    """Return one row of shape features per line, each scaled to roughly [0, 1]."""
    data = words.texts.values
    word_counts = np.diff(line_bounds)
    sizes = words.ends - words.starts
    first_byte = data[words.starts]
    last_byte = data[words.ends - 1]
    total_word_bytes = Ragged(sizes, line_bounds).sums()
    raw = data.tobytes()
    byte_bounds = np.append(words.starts[line_bounds[:-1]], len(data))
    masks = (
        np.frombuffer(raw.translate(byte_mask(chars).tobytes()), bool)
        for chars in _BYTE_CLASSES
    )
    word_flags = [
        sizes <= 3,
        sizes >= 20,
        ~byte_mask(_LETTERS)[first_byte],
        ~byte_mask(_LETTERS + _PROSE_PUNCTUATION)[last_byte],
        ~(changes(hashes.values) | hashes.firsts()),
        _in_repeated_bigram(hashes),
    ]
    ratios = [Ragged(mask, byte_bounds).sums() / total_word_bytes for mask in masks]
    ratios += [Ragged(flag, line_bounds).sums() / word_counts for flag in word_flags]
    shrinkage_weight = word_counts / (word_counts + _SHRINKAGE_PRIOR_WORDS)
    return np.column_stack(
        [
            shrinkage_weight,
            byte_mask(_UPPER + _NON_ASCII)[first_byte[line_bounds[:-1]]],
            byte_mask(b'.?"')[last_byte[line_bounds[1:] - 1]],
            shrinkage_weight * np.log(total_word_bytes / word_counts) / 3,
            *(shrinkage_weight * np.sqrt(ratio) for ratio in ratios),
        ]
    )


def _in_repeated_bigram(hashes: Ragged) -> np.ndarray:
    """Return whether each word ends a bigram that occurs more than once in its text."""
    prev_hashes = np.where(hashes.firsts(), 0, np.roll(hashes.values, 1))
    bigram_hashes = (
        mix64(prev_hashes + hashes.owners().astype(np.uint64)) + hashes.values
    )
    _, inverse, counts = np.unique(
        bigram_hashes, return_inverse=True, return_counts=True
    )
    return counts[inverse] > 1


def _add_context_features(
    shape_features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Add a bias term, then the previous and next lines' features (zeros at text boundaries)."""
    features = np.column_stack([np.ones(len(shape_features)), shape_features])
    is_first = Ragged(features, offsets).firsts()[:, None]
    prev_features = np.where(is_first, 0, np.roll(features, 1, axis=0))
    next_features = np.roll(np.where(is_first, 0, features), -1, axis=0)
    return np.hstack([features, prev_features, next_features])
