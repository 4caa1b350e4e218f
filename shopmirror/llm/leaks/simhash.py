"""Sliding-window SimHash and multi-index Hamming search (Norouzi et al., 2012)."""

import numpy as np

from shopmirror.llm.core.ragged import Ragged

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


class SlidingSimHash:
    """Computes each window's fingerprint by bitwise majority vote over its shingle hashes."""

    def __init__(self, hashes: np.ndarray, max_width: int):
        # Counters are packed into 64-bit words. Prefix sums overflow into adjacent counters, but
        # the difference of two sums is correct as long as each window count fits in its counter.
        self._counter = np.min_scalar_type(max_width)
        bits = np.unpackbits(np.append(np.uint64(0), hashes).view(np.uint8)).astype(
            self._counter
        )
        self._totals = bits.reshape(-1, 64).view(np.uint64).cumsum(axis=0)

    def of_width(self, width: int) -> np.ndarray:
        """Return the fingerprint of every window of ``width`` hashes, in order."""
        counts = (self._totals[width:] - self._totals[:-width]).view(self._counter)
        return np.packbits(counts.ravel() > width // 2).view(np.uint64)


def simhash(hashes: np.ndarray) -> np.uint64:
    """Return the SimHash fingerprint of a non-empty array of shingle hashes."""
    return SlidingSimHash(hashes, len(hashes)).of_width(len(hashes))[0]


class HammingIndex:
    """Finds all indexed fingerprints within Hamming distance ``radius`` of a query.

    Fingerprints are split into four blocks. Any two within the radius differ by at most
    ``radius // 4`` bits in some block, so each block is indexed under all values in that range.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.int32)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        neighbors = fingerprints.view(np.uint16).reshape(-1, _BLOCKS, 1) ^ flip_masks
        # Bit b of entry v is set if value v is indexed for block b. The table fits in CPU cache.
        self._present = np.zeros(_BLOCK_VALUES, np.uint8)
        for block in range(_BLOCKS):
            self._present[neighbors[:, block]] |= 1 << block
        self._own_bits = (1 << np.arange(_BLOCKS, dtype=np.uint8)).view(np.uint32)[0]
        keys = (neighbors * _BLOCKS + values[:_BLOCKS, None]).ravel()
        order = np.argsort(keys)
        self._keys, starts = np.unique(keys[order], return_index=True)
        entry_indices = order // neighbors[0].size
        offsets = np.append(starts, len(keys))
        self._entries = Ragged(entry_indices.astype(np.int32), offsets.astype(np.int32))

    def probe(self, queries: np.ndarray) -> np.ndarray:
        """Return the indices of queries with at least one indexed block. Only these can match."""
        return np.flatnonzero(self._marks(queries) != 0)

    def search(self, queries: np.ndarray) -> set[tuple[int, int, int]]:
        """Return all matches as (distance, query index, fingerprint index) tuples."""
        hits = np.flatnonzero(self._marks(queries).view(np.uint8) != 0).astype(np.int32)
        keys = queries.view(np.uint16)[hits].astype(np.int32) * _BLOCKS + hits % _BLOCKS
        postings = self._entries.take(self._keys.searchsorted(keys))
        query_indices = np.repeat(hits // _BLOCKS, postings.lengths())
        entry_indices = postings.values
        distances = np.bitwise_count(
            queries[query_indices] ^ self._fingerprints[entry_indices]
        )
        is_match = distances <= self._radius
        return set(
            zip(
                distances[is_match].tolist(),
                query_indices[is_match].tolist(),
                entry_indices[is_match].tolist(),
            )
        )

    def _marks(self, queries: np.ndarray) -> np.ndarray:
        """Return a mask per query with one byte per block, nonzero if its value is indexed."""
        blocks = queries.view(np.uint16).astype(np.intp)
        return self._present.take(blocks).view(np.uint32) & self._own_bits
