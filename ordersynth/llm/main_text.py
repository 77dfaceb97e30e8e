"""Main text extraction from web pages using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

The paragraphs of an article share a root-to-leaf tag path with high text and punctuation density
per container, while the paths of menus and notices have low density. For each page:

1. Aggregate non-link text length and punctuation counts per path.
2. Smooth both over the path tree, so that headings and lists benefit from adjacent prose.
3. Combine them into one score, and keep the paths that reach a given fraction of the top score.

Semantic markup is only used to weight the paths: full weight inside an article, less elsewhere,
and zero inside boilerplate such as navigation, adverts and comments.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, char_length

from ordersynth.llm.markup import Element, TextBlock, parse_page
from ordersynth.operators.sizing import repartition_if_small

# Tags, and tokens in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright "
    "dialog discussion disqus foot footer gdpr legal login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "share sharing side sidebar signup social sponsor sponsored subscribe teaser toolbar topbar "
    "widget".split()
)
# These also indicate boilerplate, except inside an article, where the header contains the headline.
_HEADER_NAMES = frozenset({"head", "header"})

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPHS = _HEADINGS | {"p", "pre", "blockquote", "li", "dt", "dd", "figcaption"}
_LISTS = frozenset("blockquote dl figure ol section ul".split())
_PUNCTUATION = re.compile("[.,;:!?。、，；：！？،؟।]")

# Weights for text inside <article>, elsewhere inside <main>, and outside both.
_IN_ARTICLE, _IN_MAIN, _OUTSIDE = 1.0, 0.1, 0.01

# Fraction of a container's ratio that propagates to its parent.
_DECAY = 0.15


def extract_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Add ``text``, the main text of each page's full ``html``, and its length ``n_chars``.

    Character references are decoded, whitespace is collapsed within each block, and blocks are
    joined by blank lines in document order. Null, empty and boilerplate-only pages yield an empty
    string. The threshold is inclusive. No rows are shuffled or dropped.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py() or "", threshold) for html in html_batch),
            pa.string(),
        )

    extracted = repartition_if_small(pages).withColumn(
        "text", arrow_udf(extract_batch, "string")("html")
    )
    return extracted.withColumn("n_chars", char_length("text").cast("long"))


def extract_page_text(html: str, threshold: float = 0.4) -> str:
    """Join the text blocks whose path scores at least ``threshold`` times the page's top score."""
    elements, blocks = parse_page(html)
    paths = _build_tag_paths(elements, blocks)
    for block in blocks:
        paths[block.element].add(block)
    unique_paths = list(dict.fromkeys(paths.values()))
    text_ratios = _smooth_ratios(
        {path: path.ratio(path.length) for path in unique_paths}
    )
    punct_ratios = _smooth_ratios(
        {path: path.ratio(path.marks + 1) for path in unique_paths}
    )
    scores = {
        path: math.sqrt(text_ratios[path] * punct_ratios[path])
        for path in unique_paths
        if path.is_prose
    }
    min_score = threshold * max(scores.values(), default=0)
    return "\n\n".join(
        b.text for b in blocks if scores.get(paths[b.element], -1) >= min_score
    )


@dataclass(eq=False, slots=True)
class _TagPath:
    """A root-to-leaf path of tags and their names, with text statistics for its terminal nodes."""

    parent: _TagPath | None
    tag: str
    weight: float
    holds_headline: bool = False
    length: int = 0
    linked: int = 0
    marks: int = 0
    nodes: set[Element] = field(default_factory=set)

    def add(self, block: TextBlock) -> None:
        link_chars = 0 if self.tag == "h1" else block.linked
        self.length += len(block.text) - link_chars
        self.linked += link_chars
        self.marks += len(_PUNCTUATION.findall(block.text))
        self.nodes.add(block.element)

    @property
    def is_prose(self) -> bool:
        return self.weight > 0 and self.length > self.linked / 2

    def ratio(self, total: int) -> float:
        """Weight ``total`` and normalize for container count, so many short entries score low."""
        num_containers = len({node.parent for node in self.nodes})
        return self.weight * total / math.sqrt(num_containers) if self.is_prose else 0.0

    @property
    def passes_on(self) -> float:
        """The fraction of this subtree's ratio that propagates to the parent path."""
        is_paragraph = self.tag in _PARAGRAPHS or len(self.nodes) > 1
        in_article = self.parent.weight == _IN_ARTICLE or self.parent.holds_headline
        is_nested = self.parent.parent is not None
        return (
            1.0
            if is_paragraph or (is_nested and (in_article or self.tag in _LISTS))
            else _DECAY
        )


def _smooth_ratios(ratios: dict[_TagPath, float]) -> dict[_TagPath, float]:
    """Accumulate ratios bottom-up, then propagate maxima top-down. Parents must be listed first."""
    smoothed = dict(ratios)
    for path in reversed(ratios):
        if path.parent:
            smoothed[path.parent] += path.passes_on * smoothed[path]
    for path in ratios:
        if path.parent:
            smoothed[path] = max(smoothed[path], smoothed[path.parent])
    return smoothed


def _build_tag_paths(
    elements: list[Element], blocks: list[TextBlock]
) -> dict[Element, _TagPath]:
    wrappers = _find_content_wrappers(elements, blocks)
    paths = {elements[0]: _TagPath(None, "body", _OUTSIDE)}
    paths_by_key: dict[tuple, _TagPath] = {}
    for element in elements[1:]:
        parent = paths[element.parent]
        key = (parent, element.tag, element.names, element in wrappers)
        if key not in paths_by_key:
            weight = _weight(element, parent.weight, element in wrappers)
            paths_by_key[key] = _TagPath(parent, element.tag, weight)
        parent.holds_headline |= element.tag == "h1"
        paths[element] = paths_by_key[key]
    return paths


def _weight(element: Element, parent_weight: float, is_wrapper: bool) -> float:
    is_boilerplate = (
        element.tag in BOILERPLATE_TAGS
        or not BOILERPLATE_NAMES.isdisjoint(element.names)
    )
    if parent_weight < _IN_ARTICLE:
        is_boilerplate |= not _HEADER_NAMES.isdisjoint((element.tag, *element.names))
    if not parent_weight or (is_boilerplate and not is_wrapper):
        return 0.0
    return max(
        parent_weight,
        {"article": _IN_ARTICLE, "main": _IN_MAIN}.get(element.tag, _OUTSIDE),
    )


def _find_content_wrappers(
    elements: list[Element], blocks: list[TextBlock]
) -> set[Element]:
    """Find ancestors of ``h1`` or ``main`` with most of the text. Boilerplate rules skip these."""
    lengths: Counter[Element | None] = Counter()
    for block in blocks:
        lengths[block.element] += (len(block.text) - block.linked) * (
            block.element.tag != "h1"
        )
    content_ancestors = set()
    for element in reversed(elements):
        lengths[element.parent] += lengths[element]
        if element in content_ancestors or element.tag in ("h1", "main"):
            content_ancestors.add(element.parent)
    return {
        element for element in content_ancestors if 2 * lengths[element] > lengths[None]
    }
