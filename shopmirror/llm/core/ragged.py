"""Ragged arrays: variable-length lists stored in a flat NumPy array using Arrow's list layout."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first is always true."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: Sequence[np.ndarray], dtype: type) -> "Ragged":
        """Build a ragged array from a sequence of arrays."""
        values = np.concatenate([np.empty(0, dtype), *lists], dtype=dtype)
        return cls(values, lengths_to_offsets([len(array) for array in lists]))

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        """Convert from a numeric Arrow list array, treating null lists as empty."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_offsets(lengths))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array for Spark."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def lengths(self) -> np.ndarray:
        """Return the length of each list."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def firsts(self) -> np.ndarray:
        """Return a mask selecting the first value of each list."""
        is_first = np.zeros(len(self.values) + 1, bool)
        is_first[self.offsets] = True
        return is_first[:-1]

    def sums(self) -> np.ndarray:
        """Return the 64-bit sum of each list, or 0 for an empty list."""
        totals = np.zeros(
            len(self), np.float64 if self.values.dtype.kind == "f" else np.int64
        )
        non_empty = self.lengths() > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def filter(self, mask: np.ndarray) -> "Ragged":
        """Filter the values within each list by a flat boolean ``mask``."""
        return Ragged(
            self.values[mask], lengths_to_offsets(Ragged(mask, self.offsets).sums())
        )

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the lists at ``indices``."""
        lengths = self.lengths()[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def steps(self) -> Iterator[np.ndarray]:
        """Iterate over all lists in lockstep, yielding the flat value indices at each position.

        Lists are ordered longest first, so each step's lists are a prefix of the previous step's.
        """
        lengths = self.lengths()
        order = np.argsort(-lengths, kind="stable")
        starts = self.offsets[order]
        active_counts = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        return (
            starts[:count] + step for step, count in enumerate(active_counts.tolist())
        )
