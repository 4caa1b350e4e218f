"""Encoding and decoding columns of text with a byte-level BPE vocabulary.

Both are one pass without a shuffle. Within a slice of texts, equal pre-tokens are encoded once.
"""

import json
import os
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shopmirror.errors import ConfigurationError
from shopmirror.llm.bpe.pre_tokens import PreTokens, split_pre_tokens
from shopmirror.llm.bpe.prefixes import PrefixEncoder
from shopmirror.llm.core.batches import (
    binary_array,
    apply_in_slices,
    struct_array,
    text_bytes,
    sanitize_text,
)
from shopmirror.llm.core.ragged import Ragged

DEFAULT_VOCABULARY = "byte_bpe_50k.json"


class BpeTokenizer:
    """``ids`` maps the bytes of every token to its id, and ``specials`` whole strings to theirs."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        specials: Mapping[str, int],
    ):
        self.specials = list(specials)
        self._special_ids = {text.encode(): number for text, number in specials.items()}
        self._encoder = PrefixEncoder(merges)
        self._ids = np.array(
            [ids[spelling] for spelling in self._encoder.spellings], np.int32
        )
        spelt = {
            number: spelling
            for spelling, number in {**ids, **self._special_ids}.items()
        }
        spellings = [spelt.get(number, b"") for number in range(max(spelt) + 1)]
        self._spellings = text_bytes(pa.array(spellings, pa.binary()))

    @classmethod
    def from_file(cls, path: str | os.PathLike | None = None) -> "BpeTokenizer":
        """Read a file of the tokenizers library, by default one in ``$TOKENIZER_DIR``.

        Only the process that builds the job reads it. Its truncation and padding are not applied,
        and any setting that would give other ids than plain byte-level BPE is refused.
        """
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ConfigurationError("Name a vocabulary file or set TOKENIZER_DIR")
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        settings = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_byte_level_bpe(settings):
            raise ConfigurationError(f"{path} is not a plain byte-level BPE vocabulary")
        model = settings["model"]
        to_byte = _byte_alphabet()

        def spell(token: str) -> bytes:
            return token.translate(to_byte).encode("latin-1")

        specials = {added["content"]: added["id"] for added in settings["added_tokens"]}
        ids = {
            spell(token): n
            for token, n in model["vocab"].items()
            if token not in specials
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            ids, [(spell(left), spell(right)) for left, right in pairs], specials
        )

    def encode(self, text: Column | str = "text") -> Column:
        """The ids of the whole text; none for a null or empty one.

        No special token is added, but one that is spelt out in the text gets its id.
        """
        return apply_in_slices(self._encode, "array<int>", sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """The text of an array of ids, special tokens included.

        Null gives an empty text, null and unknown ids are skipped, and bytes that don't form UTF-8
        become replacement characters.
        """
        return apply_in_slices(
            self._decode, "string", F.col(ids) if isinstance(ids, str) else ids
        )

    def encode_and_decode(self, text: Column | str = "text") -> Column:
        """A struct of the text's ``ids`` and what they are ``decoded`` to, in one Python pass."""

        def both_ways(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            return struct_array(ids=ids, decoded=self._decode(ids))

        return apply_in_slices(
            both_ways, "ids array<int>, decoded string", sanitize_text(text)
        )

    def count_by_piece(self, texts: pa.Array) -> tuple[PreTokens, np.ndarray]:
        """Within a task: the texts' pre-tokens, and the number of tokens in each."""
        split = split_pre_tokens(texts, self.specials)
        encodings, which = self._encode_distinct(split.pieces)
        return split, encodings.lengths()[which]

    def _encode(self, texts: pa.Array) -> pa.Array:
        split = split_pre_tokens(texts, self.specials)
        encodings, which = self._encode_distinct(split.pieces)
        by_piece = encodings.take(which)
        return Ragged(by_piece.values, by_piece.offsets[split.offsets]).to_arrow()

    def _encode_distinct(self, pieces: Ragged) -> tuple[Ragged, np.ndarray]:
        """The ids of the distinct pieces, and which of these each piece is."""
        indexed = binary_array(pieces).dictionary_encode()
        tokens = self._encoder.encode(text_bytes(indexed.dictionary))
        ids = self._ids[tokens.values]
        keep = np.ones(len(tokens.values), bool)
        for spelling, number in self._special_ids.items():
            if (piece := pc.index(indexed.dictionary, spelling).as_py()) >= 0:
                start, end = tokens.offsets[piece : piece + 2]
                ids[start], keep[start + 1 : end] = number, False
        return Ragged(ids, tokens.offsets).filter(keep), indexed.indices.to_numpy()

    def _decode(self, lists: pa.Array) -> pa.Array:
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        ids = Ragged(
            lists.flatten().fill_null(-1).to_numpy(), np.append(0, lengths.cumsum())
        )
        ids = ids.filter((ids.values >= 0) & (ids.values < len(self._spellings)))
        by_token = self._spellings.take(ids.values)
        texts = Ragged(by_token.values, by_token.offsets[ids.offsets])
        return pa.array(
            [text.tobytes().decode(errors="replace") for text in texts], pa.string()
        )


def _byte_alphabet() -> dict[int, int]:
    """Vocabulary files write a visible byte as itself, and the others as U+0100 and onwards."""
    invisible = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {256 + place: byte for place, byte in enumerate(invisible)}


def _is_plain_byte_level_bpe(settings: dict) -> bool:
    model = settings["model"]
    splitter = settings["pre_tokenizer"] or {}
    variants = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    conditions = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), splitter.get("type")) == ("BPE", "ByteLevel")
        and splitter.get("use_regex", True)
        and not (settings["normalizer"] or splitter["add_prefix_space"])
        and not any(model.get(name) for name in variants)
        and not any(
            added[name] for added in settings["added_tokens"] for name in conditions
        )
    )
