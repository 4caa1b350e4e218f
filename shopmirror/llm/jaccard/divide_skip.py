"""T-occurrence search in one block of an inverted index: DivideSkip (Li, Lu and Lu, 2008).

A set shares T shingles with the query if it appears in T of the query's posting lists. The L
longest lists are held out. The rest are merged with a heap, skipping sets that cannot appear in
T - L of them, and each remaining candidate is looked up in the long lists by binary search.
"""

from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

from shopmirror.llm.core.ragged import Ragged

# The paper's ratio of probe cost to merge-step cost, used to derive L.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Map each shingle in a block to a sorted posting list of the set IDs that contain it.

    ``sizes`` holds the original set sizes, since ``sets`` may omit shingles unique to one set.
    """

    def __init__(self, sets: Ragged, sizes: np.ndarray, percent: int):
        self._sizes, self._percent = sizes, percent
        self._shingles, list_ids = np.unique(sets.values, return_inverse=True)
        # Store all posting lists in one sorted array so a single call can probe many of them.
        self._cells = np.sort(list_ids * len(sets) + sets.owners())
        set_ids = self._cells % len(sets)
        self._starts = np.searchsorted(
            self._cells, np.arange(len(self._shingles)) * len(sets)
        )
        self._smallest = np.minimum.reduceat(sizes[set_ids], self._starts)
        self._members = set_ids.tolist()

    def search(
        self, query: np.ndarray, query_size: int, stop_id: int, resume_ids: np.ndarray
    ) -> Iterator[int]:
        """Yield the set IDs below ``stop_id`` that meet the similarity threshold for ``query``.

        After matching set ``i``, the search resumes at set ``resume_ids[i]``.
        """
        query = np.sort(query)
        list_ids = np.searchsorted(self._shingles, query)
        list_ids = list_ids[list_ids < len(self._shingles)]
        list_ids = list_ids[self._shingles[list_ids] == query[: len(list_ids)]]
        ends = np.searchsorted(self._cells, list_ids * len(self._sizes) + stop_id)
        lengths = ends - self._starts[list_ids]
        by_length = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        list_ids = list_ids[by_length]
        ends = ends[by_length]
        min_overlap = self._least_overlap(list_ids, query_size)
        if min_overlap > len(list_ids):
            return
        num_long = min(
            min_overlap - 1, int(min_overlap / (_PROBE_COST * log2(lengths.max()) + 1))
        )
        num_short = len(list_ids) - num_long
        long_list_bases = list_ids[num_short:] * len(self._sizes)
        cursors = zip(
            self._starts[list_ids[:num_short]].tolist(), ends[:num_short].tolist()
        )
        heap = [(self._members[position], position, end) for position, end in cursors]
        heapify(heap)
        start_id = 0
        while result := self._merge_skip(heap, min_overlap - num_long, start_id):
            candidate, overlap = result
            required_overlap = self._required(query_size, int(self._sizes[candidate]))
            if overlap < required_overlap <= overlap + num_long:
                overlap += self._probe(long_list_bases + candidate)
            if overlap >= required_overlap:
                yield candidate
            start_id = (
                int(resume_ids[candidate])
                if overlap >= required_overlap
                else candidate + 1
            )

    def _required(self, size: int, other_size: int) -> int:
        """Return the overlap two sets of these sizes need to meet the similarity threshold."""
        return -(-self._percent * (size + other_size) // (100 + self._percent))

    def _least_overlap(self, list_ids: np.ndarray, query_size: int) -> int:
        """Return T, a lower bound on the overlap of any match.

        Every match appears in one of the prefix lists, so the smallest set in them gives the bound.
        """
        min_overlap = -(-self._percent * query_size // 100)
        if min_overlap > len(list_ids):
            return min_overlap
        min_size = int(
            self._smallest[list_ids[: len(list_ids) - min_overlap + 1]].min()
        )
        return max(min_overlap, self._required(query_size, min_size))

    def _merge_skip(
        self, heap: list, min_count: int, start_id: int
    ) -> tuple[int, int] | None:
        """Find the next set at or after ``start_id`` that appears in at least ``min_count`` lists.

        Return its ID and occurrence count, or None if there is no such set.
        """
        while len(heap) >= min_count:
            min_id, popped = heap[0][0], []
            while heap and heap[0][0] <= max(min_id, start_id - 1):
                popped.append(heappop(heap))
            if min_id < start_id:
                self._advance(heap, popped, start_id)
            elif len(popped) >= min_count:
                self._advance(heap, popped, min_id + 1)
                return min_id, len(popped)
            else:
                popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
                self._advance(heap, popped, heap[0][0])
        return None

    def _advance(self, heap: list, cursors: list, target_id: int) -> None:
        for _, position, end in cursors:
            position = bisect_left(self._members, target_id, position, end)
            if position < end:
                heappush(heap, (self._members[position], position, end))

    def _probe(self, posting_keys: np.ndarray) -> int:
        found = self._cells.take(
            np.searchsorted(self._cells, posting_keys), mode="clip"
        )
        return np.count_nonzero(found == posting_keys)
