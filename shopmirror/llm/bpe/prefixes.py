"""Exact single-pass BPE encoding using dynamic programming over byte prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning BPE would leave that pair unchanged. Each prefix therefore has a unique last token: the
suffix token that is compatible with the last token of the preceding prefix. An Aho-Corasick
automaton enumerates the tokens that are suffixes of each prefix, and backtracking from the end by
token length recovers the full encoding. Runtime is linear in the input length.
"""

from collections import deque
from collections.abc import Callable, Sequence
from math import inf

import numpy as np

from shopmirror.llm.core.ragged import Ragged

_NUM_BYTE_TOKENS = 256

# The cache has 2**20 entries, each packing two arguments and their result into 21-bit fields.
_MEMO_BITS, _FIELD = 20, 21
_GOLDEN_RATIO = 0x9E3779B97F4A7C15

# Below this many active pieces, a plain Python loop is faster than NumPy.
_VECTORIZE_THRESHOLD = 100


class _PairCache:
    """Fixed-size, direct-mapped cache for a function of two small integers."""

    def __init__(self, function: Callable[[int, int], int]):
        self._function, self._table = function, None

    def __call__(self, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        if self._table is None:
            self._table = np.full(1 << _MEMO_BITS, -1, np.int64)
        keys = firsts.astype(np.int64) << _FIELD | seconds
        slots = (keys.view(np.uint64) * _GOLDEN_RATIO >> 64 - _MEMO_BITS).view(np.int64)
        entries = self._table[slots]
        misses = np.flatnonzero(entries >> _FIELD != keys)
        if len(misses):
            missing_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results = [
                self._function(*divmod(key, 1 << _FIELD))
                for key in missing_keys.tolist()
            ]
            entries[misses] = (missing_keys << _FIELD | np.array(results))[inverse]
            self._table[slots[misses]] = entries[misses]
        return entries & (1 << _FIELD) - 1


class PrefixEncoder:
    """BPE encoder that numbers tokens by rank: the 256 bytes, then the ``merges`` in order."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        self.spellings = [bytes([byte]) for byte in range(_NUM_BYTE_TOKENS)] + [
            a + b for a, b in merges
        ]
        ranks = {token_bytes: token for token, token_bytes in enumerate(self.spellings)}
        self._parts = [None] * _NUM_BYTE_TOKENS + [
            (ranks[a], ranks[b]) for a, b in merges
        ]
        self._merged = {pair: token for token, pair in enumerate(self._parts) if pair}
        is_ordered = all(max(pair) < token for pair, token in self._merged.items())
        if len(ranks) < len(self.spellings) or not is_ordered:
            raise ValueError(
                "Every merge must make a new token out of two earlier ones"
            )
        self._lengths = np.array(
            [len(token_bytes) for token_bytes in self.spellings], np.int32
        )
        self._build_automaton(self._reachable_tokens())
        if max(len(self._longest), len(self._lengths)) >= 1 << _FIELD:
            raise ValueError("The tokens have over two million different prefixes")
        self._move_all, self._all_compatible = _PairCache(self._move), _PairCache(
            self._compatible
        )

    def encode(self, pieces: Ragged) -> Ragged:
        """Encode each byte sequence. Equivalent to repeatedly merging the lowest-ranked pair."""
        last_tokens = self._last_tokens(pieces)
        is_token_end = np.zeros(len(last_tokens), bool)
        starts = pieces.offsets[:-1]
        positions = pieces.offsets[1:] - 1
        while (is_active := positions >= starts).any():
            starts = starts[is_active]
            positions = positions[is_active]
            is_token_end[positions] = True
            positions = positions - self._lengths[last_tokens[positions]]
        return Ragged(last_tokens, pieces.offsets).filter(is_token_end)

    def _last_tokens(self, pieces: Ragged) -> np.ndarray:
        """Compute the last token of the prefix ending at each byte, vectorized across pieces."""
        last_tokens = np.empty(len(pieces.values), np.int32)
        states = np.zeros(len(pieces), int)
        for prefix_length, positions in enumerate(pieces.steps(), 1):
            if len(positions) < _VECTORIZE_THRESHOLD:
                for index in np.flatnonzero(pieces.lengths() >= prefix_length):
                    Ragged(last_tokens, pieces.offsets)[index][:] = self._walk(
                        pieces[index]
                    )
                break
            states = self._move_all(states[: len(positions)], pieces.values[positions])
            tokens = self._longest[states]
            while len(positions):
                last_tokens[positions] = tokens
                has_previous = self._lengths[tokens] < prefix_length
                positions = positions[has_previous]
                tokens = tokens[has_previous]
                previous_tokens = last_tokens[positions - self._lengths[tokens]]
                incompatible = self._all_compatible(previous_tokens, tokens) == 0
                positions = positions[incompatible]
                tokens = self._shorter[tokens[incompatible]]
        return last_tokens

    def _walk(self, piece: np.ndarray) -> list[int]:
        """Compute the last token of each prefix of a single piece, without vectorization."""
        last_tokens, state = [], 0
        for prefix_length, byte in enumerate(piece.tolist(), 1):
            state = self._move(state, byte)
            token = self._longest.item(state)
            while (token_length := self._lengths.item(token)) < prefix_length:
                if self._compatible(last_tokens[-token_length], token):
                    break
                token = self._shorter.item(token)
            last_tokens.append(token)
        return last_tokens

    def _move(self, state: int, byte: int) -> int:
        while state << 8 | byte not in self._moves:
            state = self._fallback[state]
        return self._moves[state << 8 | byte]

    def _compatible(self, left: int, right: int, rank_limit: float = inf) -> bool:
        """Check that no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        Merges are undone in descending rank order. On ties, BPE applies the leftmost merge first.
        """
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < _NUM_BYTE_TOKENS:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def _reachable_tokens(self) -> set[int]:
        """Return the tokens that encode to themselves. No others can appear in an encoding."""
        reachable = set(range(_NUM_BYTE_TOKENS))
        for (left, right), token in self._merged.items():
            if (
                left in reachable
                and right in reachable
                and self._compatible(left, right, token)
            ):
                reachable.add(token)
        return reachable

    def _build_automaton(self, tokens: set[int]) -> None:
        """Build the Aho-Corasick automaton.

        Each state represents the longest suffix of the input that is a prefix of some token.
        """
        self._moves, children, token_by_state = {}, [[]], {}
        for token in sorted(tokens):
            state = 0
            for byte in self.spellings[token]:
                if state << 8 | byte not in self._moves:
                    self._moves[state << 8 | byte] = len(children)
                    children[state].append((byte, len(children)))
                    children.append([])
                state = self._moves[state << 8 | byte]
            token_by_state[state] = token

        self._fallback, self._longest = [0] * len(children), np.zeros(
            len(children), np.int32
        )
        self._shorter = np.zeros(len(self.spellings), np.int32)
        queue = deque(state for _, state in children[0])
        while queue:
            state = queue.popleft()
            suffix_token = self._longest[self._fallback[state]]
            self._longest[state] = token_by_state.get(state, suffix_token)
            if state in token_by_state:
                self._shorter[token_by_state[state]] = suffix_token
            for byte, child in children[state]:
                self._fallback[child] = self._move(self._fallback[state], byte)
                queue.append(child)
