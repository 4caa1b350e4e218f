"""Vectorized word tokenization and 64-bit fingerprinting for batches of text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from shopmirror.llm.core.batches import text_bytes
from shopmirror.llm.core.ragged import Ragged, lengths_to_offsets, concat_ranges

WHITE_SPACE = b"\t\n\v\f\r "

# SplitMix64 constants: the mixer's multipliers, and its odd increment as the rolling hash base.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_HASH_BASE = 0x9E3779B97F4A7C15

_LONG_WORD_BYTES = 64


def byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table for membership in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively so that every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts.

    Word ``i`` spans bytes ``starts[i]`` to ``ends[i]`` of ``texts``. ``offsets`` groups the words
    by text.
    """

    texts: Ragged
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as strings."""
        bounds = np.zeros(2 * len(self.starts) + 1, np.int32)
        bounds[1::2], bounds[2::2] = self.starts, self.ends
        buffers = pa.py_buffer(bounds), pa.py_buffer(self.texts.values)
        gaps_and_words = pa.StringArray.from_buffers(len(bounds) - 1, *buffers)
        return gaps_and_words.take(2 * indices + 1)

    def hashes(self) -> np.ndarray:
        """Hash each word in full, reading eight bytes at a time."""
        data = np.concatenate([self.texts.values, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
        low_byte_masks = np.array(
            [(1 << 8 * count) - 1 for count in range(9)], np.uint64
        )
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * _HASH_BASE
        hashes = mix64(
            hashes ^ (windows[self.starts] & low_byte_masks.take(lengths, mode="clip"))
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunks = windows[self.starts[pending] + offset] & low_byte_masks.take(
                remaining, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def shingles(self, width: int, *, short_as_one: bool = False) -> Ragged:
        """Return the fingerprints of each text's ``width``-word shingles, in order.

        Shorter texts have no shingles unless ``short_as_one`` is set, in which case any words they
        contain form a single shingle.
        """
        if width < 1:
            raise ValueError("A shingle needs at least one word")
        word_counts = self.counts()
        shingle_counts = np.maximum(
            word_counts - width + 1, (word_counts > 0) & short_as_one
        )
        shingle_starts = concat_ranges(self.offsets[:-1], shingle_counts)
        shingle_ends = shingle_starts + np.repeat(
            np.minimum(word_counts, width), shingle_counts
        )
        powers = np.full(len(self.starts), _HASH_BASE, np.uint64).cumprod()
        inverses = np.full(
            len(self.starts), pow(_HASH_BASE, -1, 1 << 64), np.uint64
        ).cumprod()
        prefix_sums = np.zeros(len(self.starts) + 1, np.uint64)
        np.cumsum(self.hashes() * powers, out=prefix_sums[1:])
        hashes = mix64(
            (prefix_sums[shingle_ends] - prefix_sums[shingle_starts])
            * inverses[shingle_starts]
        )
        return Ragged(hashes, lengths_to_offsets(shingle_counts))


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Tokenize texts into non-empty words delimited by the ASCII ``separators``."""
    encoded = text_bytes(texts)
    in_word = np.zeros(len(encoded.values) + 2, bool)
    mask_bytes = encoded.values.tobytes().translate((~byte_mask(separators)).tobytes())
    in_word[1:-1] = np.frombuffer(mask_bytes, bool)
    word_before = in_word[:-1]
    word_after = in_word[1:]
    is_boundary = word_before != word_after
    is_boundary[encoded.offsets] = True
    starts = np.flatnonzero(is_boundary & word_after)
    ends = np.flatnonzero(is_boundary & word_before)
    return Words(encoded, starts, ends, np.searchsorted(starts, encoded.offsets))
