"""Pre-tokenization for byte-level BPE. Merges never cross pre-token boundaries.

A pre-token is an English contraction, a run of whitespace, or a run of letters, of digits or of
other characters with an optional leading space. Splitting is vectorized over a slice of texts.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from shopmirror.llm.core.batches import text_bytes
from shopmirror.llm.core.ragged import Ragged, changes

# Suffixes that form a pre-token together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# One sample per class: letter, digit, other. A character that joins none of them is whitespace.
_CHAR_CLASS_SAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CHAR_CLASS_SAMPLES)


@dataclass(frozen=True)
class PreTokens:
    """Pre-token bytes (``pieces``), grouped into texts by ``offsets``.

    ``characters`` holds each piece's character count. A piece is ``anchored`` if it starts a
    whitespace run: the text can be split there without changing its pre-tokenization.
    """

    pieces: Ragged
    offsets: np.ndarray
    characters: np.ndarray
    anchored: np.ndarray


def split_pre_tokens(texts: pa.Array, special_tokens: Sequence[str] = ()) -> PreTokens:
    """Split texts into pre-tokens. Each special token is one piece and acts as a text boundary."""
    encoded = text_bytes(texts)
    joined_text = encoded.values.tobytes().decode()
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
    byte_offsets = np.flatnonzero(np.append(encoded.values & 0xC0 != 0x80, True))
    text_starts = np.searchsorted(byte_offsets, encoded.offsets)
    special_spans = list(_find_special_tokens(special_tokens, joined_text, text_starts))
    is_segment_start = np.zeros(len(code_points) + 1, bool)
    is_segment_start[text_starts] = True
    is_segment_start[[position for span in special_spans for position in span]] = True

    char_classes = _classify_chars(code_points)
    is_boundary = is_segment_start | np.append(changes(char_classes), True)
    is_space = char_classes == _WHITESPACE_CLASS
    space_run_ends = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_segment_start[1:-1]
    )
    is_boundary[space_run_ends] = True
    is_boundary[space_run_ends[code_points[space_run_ends] == ord(" ")] + 1] = False
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_segment_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    for start, end in special_spans:
        is_boundary[start + 1 : end] = False

    bounds = np.flatnonzero(is_boundary)
    return PreTokens(
        pieces=Ragged(encoded.values, byte_offsets[bounds]),
        offsets=np.searchsorted(bounds, text_starts),
        characters=np.diff(bounds),
        anchored=(is_space & changes(is_space))[bounds[:-1]],
    )


def _classify_chars(code_points: np.ndarray) -> np.ndarray:
    """Return each character's index in ``_CHAR_CLASS_SAMPLES``, or ``_WHITESPACE_CLASS``.

    Unicode versions differ on which characters are letters, so each distinct character is
    classified once using the tokenizers library.
    """
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    counts = np.bincount(code_points)
    char_classes = np.full(len(counts), _WHITESPACE_CLASS, np.uint8)
    for code_point in np.flatnonzero(counts).tolist():
        for char_class, sample in enumerate(_CHAR_CLASS_SAMPLES):
            if len(pre_tokenizer.pre_tokenize_str(sample + chr(code_point))) == 1:
                char_classes[code_point] = char_class
                break
    return char_classes[code_points]


def _find_special_tokens(
    tokens: Sequence[str], joined_text: str, text_starts: np.ndarray
) -> Iterator[tuple]:
    if any(token in joined_text for token in tokens):
        pattern = re.compile(
            "|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
        )
        for start, end in pairwise(text_starts.tolist()):
            yield from (
                match.span() for match in pattern.finditer(joined_text, start, end)
            )
