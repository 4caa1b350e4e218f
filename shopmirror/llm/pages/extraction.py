"""Extract the main text of web pages using tag-path ratios (Wu et al., 2013).

An article's paragraphs share one tag path from the root, and they are long and punctuated.

1. Aggregate: measure non-link text and punctuation per tag path, normalized by the number of blocks
   and parent elements. Comments and teasers score low because they have many parents.
2. Smooth: propagate each ratio to nearby paths, unchanged through lists, headings and tables, and
   with decay across layout elements. A short heading thus inherits the ratios of its paragraphs.
3. Fuse: score each path as the product of its two smoothed ratios.
4. Threshold: keep the paths that reach a given fraction of the page's highest score.

Markup acts as a prior. Paths through boilerplate such as menus, footers and forms are excluded, and
paths outside the region marked as the article are down-weighted.
"""

import re
from dataclasses import dataclass, field
from math import sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmirror.llm.core.batches import apply_in_slices, sanitize_text
from shopmirror.llm.pages.blocks import Block, Element, parse_blocks

THRESHOLD = 0.2

# Sentence and clause punctuation in Latin, Arabic, Indic and East Asian scripts.
_PUNCTUATION = re.compile("[.,;:!?…،؛؟।。、，；：！？]")

# Fraction of a ratio that propagates across a layout element, outside and inside an article.
_LAYOUT_DECAY = 0.35
_ARTICLE_DECAY = 0.85
_OUTSIDE_MAIN_WEIGHT = 0.3
_MAX_LINK_DENSITY = 0.6


@dataclass(eq=False)
class _Path:
    """A tag path and its text blocks. ``ratios`` holds the text and punctuation ratios."""

    parent: "_Path | None"
    tag: str
    excluded: bool = False
    in_main: bool = False
    in_article: bool = False
    passes: float = 1.0
    blocks: list[Block] = field(default_factory=list)
    ratios: tuple[float, float] = (0.0, 0.0)

    def borrow(self, other: "_Path", decay: float) -> None:
        self.ratios = tuple(
            max(a, decay * b) for a, b in zip(self.ratios, other.ratios)
        )

    @property
    def score(self) -> float:
        return self.ratios[0] * self.ratios[1]


def main_text(html: Column | str, threshold: float = THRESHOLD) -> Column:
    """Return a page's content blocks in document order, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. A path counts as
    content if it scores at least ``threshold`` times the highest score. Null, empty and
    boilerplate-only pages return an empty string. Text without markup is treated as one block, and
    unclosed tags are closed implicitly.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page(page, threshold) for page in pages.to_pylist()], pa.string()
        )

    return apply_in_slices(extract, "string", sanitize_text(html))


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` and ``n_chars`` per row, keeping duplicates."""
    text_df = pages.select("page_id", "url", main_text("html", threshold).alias("text"))
    return text_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_page(html: str, threshold: float = THRESHOLD) -> str:
    """Extract the main text of a single page. See ``main_text`` for details."""
    elements, blocks = parse_blocks(html)
    path_map = _tag_paths(elements)
    paths = list(dict.fromkeys(path_map.values()))
    for block in blocks:
        path_map[block.element].blocks.append(block)
    candidates = _compute_path_ratios(paths)
    _smooth_path_ratios(paths)
    min_score = threshold * max((path.score for path in candidates), default=0)
    content = {path for path in candidates if path.score >= min_score}
    selected = [
        index
        for index, block in enumerate(blocks)
        if path_map[block.element] in content
    ]
    if selected and not any(path.tag == "h1" for path in content):
        # The title is often in a separate wrapper just before the article.
        titles = {
            path
            for path in candidates
            if path.tag == "h1" and path.score >= min_score / 50
        }
        selected[:0] = [
            i for i in range(selected[0]) if path_map[blocks[i].element] in titles
        ][-1:]
    return "\n\n".join(blocks[index].text for index in selected)


def _tag_paths(elements: list[Element]) -> dict[Element, _Path]:
    """Map each element to its tag path. Parent pointers keep the cost independent of depth."""
    root = elements[0]
    path_map = {root: _Path(None, root.tag)}
    paths_by_key = {}
    for element in elements[1:]:
        parent_path = path_map[element.parent]
        excluded = parent_path.excluded or element.is_furniture(
            root, parent_path.in_main
        )
        key = (parent_path, element.label, excluded)
        if key not in paths_by_key:
            decay = _ARTICLE_DECAY if parent_path.in_article else _LAYOUT_DECAY
            paths_by_key[key] = _Path(
                parent_path,
                element.tag,
                excluded,
                in_main=parent_path.in_main or element.seems_main,
                in_article=parent_path.in_article or element.tag == "article",
                passes=decay if element.is_layout else 1.0,
            )
        path_map[element] = paths_by_key[key]
    return path_map


def _compute_path_ratios(paths: list[_Path]) -> list[_Path]:
    """Set the ratios of candidate content paths in place and return those paths."""
    text_paths = [path for path in paths if path.blocks and not path.excluded]
    has_main = any(path.in_main for path in text_paths)
    candidates = []
    for path in text_paths:
        length = sum(len(block.text) for block in path.blocks)
        link_length = sum(block.linked for block in path.blocks)
        if (
            link_length <= _MAX_LINK_DENSITY * length
            or path.tag == "h1"
            and path.in_article
        ):
            num_punct = sum(
                len(_PUNCTUATION.findall(block.text)) for block in path.blocks
            )
            num_parents = len({block.element.parent for block in path.blocks})
            prior = _OUTSIDE_MAIN_WEIGHT if has_main and not path.in_main else 1
            weight = prior / sqrt(len(path.blocks) * num_parents)
            path.ratios = (
                weight * (length - link_length),
                weight * (num_punct + sqrt(length) / 4),
            )
            candidates.append(path)
    return candidates


def _smooth_path_ratios(paths: list[_Path]) -> None:
    """Propagate the maximum decayed ratios through the tree, bottom-up and then top-down."""
    for path in reversed(paths[1:]):
        path.parent.borrow(path, path.passes)
    for path in paths[1:]:
        path.borrow(path.parent, path.passes)
