"""Exact token counts, updated incrementally after edits without re-encoding whole documents.

Each document has a segment tree of character and token counts that can be stored alongside it.
Leaves are split only where whitespace follows non-whitespace. Such a boundary depends only on the
two adjacent characters, so an edit invalidates only the leaves it overlaps or borders. Those leaves
are re-encoded and their ancestors' sums are updated.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmirror.errors import ConfigurationError
from shopmirror.llm.bpe.count_tree import CountTree
from shopmirror.llm.bpe.tokenizer import BpeTokenizer
from shopmirror.llm.core.batches import apply_in_slices, struct_array, sanitize_text
from shopmirror.llm.core.ragged import Ragged, changes
from shopmirror.operators.skew import null_safe_join

LEAF_PRE_TOKENS = 32


def count_tokens(documents: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Count tokens per row, returning ``doc_id``, ``text``, ``n_tokens`` and ``tree``.

    ``tree`` is used by ``apply_edits``. Duplicate rows are preserved. Null text becomes an empty
    string with no tokens.
    """
    if any(char.isspace() for token in tokenizer.specials for char in token):
        raise ConfigurationError(
            "A special token with white space in it could span two leaves"
        )
    df = documents.select("doc_id", sanitize_text().alias("text"))
    counts_col = apply_in_slices(
        partial(_build_count_trees, tokenizer),
        "n_tokens long, tree array<int>",
        F.col("text"),
    )
    return df.withColumn("counted", counts_col).select("doc_id", "text", "counted.*")


def apply_edits(
    token_counts: DataFrame, edits: DataFrame, tokenizer: BpeTokenizer
) -> DataFrame:
    """Apply edits to the output of ``count_tokens`` or of a previous ``apply_edits`` call.

    Adds the columns ``n_tokens_before`` and ``reencoded_chars``.

    An edit replaces ``length`` characters of document ``doc_id`` with ``replacement``, beginning at
    ``start``, a zero-based offset into the unedited text. Edits, including duplicates, are applied
    in (``start``, ``length``, ``replacement``) order. Each is clamped to the text not consumed by
    earlier edits. A null length is treated as 0 and a null replacement as empty. Edits with a null
    start or a null or unknown id are ignored. Documents without edits keep their counts and are
    not re-encoded.
    """
    edit = F.struct(
        F.col("start").cast("long").alias("start"),
        F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"),
        sanitize_text("replacement").alias("replacement"),
    )
    valid_edits = edits.dropna(subset=["doc_id", "start"])
    edits_by_doc = valid_edits.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(edit)).alias("edits")
    )
    df = token_counts.select(
        "doc_id", "text", "tree", F.col("n_tokens").alias("n_tokens_before")
    )
    df = null_safe_join(df, edits_by_doc, ["doc_id"], "left")
    schema = "text string, n_tokens long, tree array<int>, reencoded_chars long"
    edited_col = apply_in_slices(
        partial(_apply_edit_batch, tokenizer),
        schema,
        *map(F.col, ("text", "tree", "edits")),
    )
    return df.withColumn("edited", edited_col).select(
        "doc_id", "edited.*", "n_tokens_before"
    )


@dataclass
class _EditRegion:
    """A range of ``leaves`` and its ``start`` and ``end`` offsets in the edited text."""

    leaves: range
    start: int
    end: int


def _build_leaves(tokenizer: BpeTokenizer, texts: pa.Array) -> Ragged:
    """Count each text's characters and tokens in leaves of about ``LEAF_PRE_TOKENS`` pre-tokens."""
    pre_tokens, token_counts = tokenizer.count_by_piece(texts)
    is_text_start = Ragged(token_counts, pre_tokens.offsets).firsts()
    anchors = np.flatnonzero(pre_tokens.anchored | is_text_start)
    local_indices = anchors - np.maximum.accumulate(
        np.where(is_text_start[anchors], anchors, 0)
    )
    starts = anchors[changes(local_indices // LEAF_PRE_TOKENS) | is_text_start[anchors]]
    bounds = np.append(starts, len(token_counts))
    sums = [
        Ragged(counts, bounds).sums()
        for counts in (pre_tokens.characters, token_counts)
    ]
    return Ragged(
        np.column_stack(sums).astype(np.int32),
        np.searchsorted(starts, pre_tokens.offsets),
    )


def _tree_columns(trees: list[CountTree]) -> dict:
    return {
        "n_tokens": np.array([tree.tokens for tree in trees], np.int64),
        "tree": Ragged.of([tree.sums.ravel() for tree in trees], np.int32).to_arrow(),
    }


def _build_count_trees(tokenizer: BpeTokenizer, texts: pa.Array) -> pa.Array:
    return struct_array(
        **_tree_columns(list(map(CountTree.over, _build_leaves(tokenizer, texts))))
    )


def _apply_edit_batch(
    tokenizer: BpeTokenizer, texts: pa.Array, sums: pa.Array, edits: pa.Array
) -> pa.Array:
    trees = [CountTree(tree_sums) for tree_sums in Ragged.from_arrow(sums)]
    edited = list(map(_splice, texts.to_pylist(), trees, edits.to_pylist()))
    region_texts = [
        text[region.start : region.end]
        for text, regions in edited
        for region in regions
    ]
    new_leaves = iter(_build_leaves(tokenizer, pa.array(region_texts, pa.string())))
    trees = [
        tree.replace([(region.leaves, next(new_leaves)) for region in regions])
        for tree, (_, regions) in zip(trees, edited)
    ]
    reencoded = [
        sum(region.end - region.start for region in regions) for _, regions in edited
    ]
    return struct_array(
        text=pa.array([text for text, _ in edited], pa.string()),
        **_tree_columns(trees),
        reencoded_chars=np.array(reencoded, np.int64),
    )


def _splice(
    text: str, tree: CountTree, edits: list[dict] | None
) -> tuple[str, list[_EditRegion]]:
    """Return the edited text and the regions covering each edit plus one character per side."""
    parts, regions, cursor, shift = [], [], 0, 0
    for edit in edits or ():
        start = min(max(edit["start"], cursor), len(text))
        end = min(max(edit["start"] + edit["length"], start), len(text))
        (first_leaf, region_start, _), (last_leaf, _, region_end) = tree.locate(
            start - 1
        ), tree.locate(end)
        if not regions or regions[-1].leaves.stop <= first_leaf:
            regions.append(
                _EditRegion(range(first_leaf, first_leaf), region_start + shift, 0)
            )
        parts += [text[cursor:start], edit["replacement"]]
        cursor = end
        shift = shift + len(edit["replacement"]) - (end - start)
        regions[-1].leaves = range(regions[-1].leaves.start, last_leaf + 1)
        regions[-1].end = region_end + shift
    return "".join([*parts, text[cursor:]]), regions
