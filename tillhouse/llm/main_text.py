"""Extract the main text of web pages using a minimum cut between content and boilerplate.

Each text block on a page is a graph node. A logistic classifier estimates its log odds of being content, which set
its capacity from the source or to the sink. Edges connect it to the next block and to its DOM siblings, with higher
capacity for blocks that are closer in the tree. As a result, a short line inside an article is kept, while an
isolated sentence inside a menu is dropped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import clean_text, hash_uniform
from tillhouse.llm.html_blocks import (
    LANDMARK_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    parse,
)
from tillhouse.llm.linear_models import fit_logistic
from tillhouse.llm.min_cut import source_side


class Features(NamedTuple):
    """Discretised classifier features for a block. Also used to hold the corresponding weights."""

    constant: float
    length: float
    link_quarters: float
    ends_sentence: float
    is_paragraph: float
    has_copyright_sign: float
    in_densest_container: float


# Initial weights for training, and the fallback where pages with semantic markup provide no evidence.
PRIOR_WEIGHTS = Features(-2.5, 0.7, -1.3, 0.6, 0.8, -2.0, 3.0)
# Cap on the total sample weight against the prior, because blocks from the same site are highly correlated.
_MARKUP_LOG_ODDS = 200

# Log-odds offsets from page markup. The boilerplate penalty outweighs any combination of features and edges.
_FURNITURE = -20
_BESIDE_ARTICLE = -5
_UNMARKED = 0
_ARTICLE = 4
_MAX_FEATURE_LOG_ODDS = 6.0
# Capacities are log odds scaled by 100 and stored as integers, so the flow computation is exact.
_UNIT, _ADJACENT, _SIBLINGS = 100, 100, 60


def train(pages: DataFrame, sample_pages: int = 2000) -> Features:
    """Fit the block classifier on about ``sample_pages`` rows of ``pages``, sampled by a hash of ``html``.

    No manual labels are needed: article and boilerplate markup provides weak labels that generalise to unmarked
    pages. Spark aggregates block counts by feature combination, of which there are fewer than 600.
    """

    def label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"features": pa.list_(pa.int32()), "is_content": pa.bool_()})
        for html in (html.as_py() for batch in batches for html in batch["html"]):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "features": [int(value) for value in features],
                        "is_content": markup_bias == _ARTICLE,
                    }
                    for features, markup_bias in _extract_block_features(*parse(html))
                    if markup_bias in (_ARTICLE, _FURNITURE)
                ],
                schema,
            )

    sample = pages.select(clean_text("html").alias("html")).where(
        hash_uniform(F.col("html")) * pages.count() < sample_pages
    )
    labelled = sample.mapInArrow(
        label_blocks, "features array<int>, is_content boolean"
    )
    feature_counts = sorted(
        labelled.groupBy("features")
        .agg(F.count_if("is_content"), F.count("*"))
        .collect()
    )
    if not feature_counts:
        return PRIOR_WEIGHTS
    features, content_counts, counts = (
        np.array(column, float) for column in zip(*feature_counts, strict=True)
    )
    sample_weights = counts * min(_MARKUP_LOG_ODDS / counts.sum(), 1.0)
    return Features(
        *fit_logistic(
            features, content_counts / counts, sample_weights, np.array(PRIOR_WEIGHTS)
        ).tolist()
    )


def with_main_text(pages: DataFrame, weights: Features) -> DataFrame:
    """Add a ``text`` column containing the content blocks of the full ``html`` in page order, one per line.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and boilerplate-only
    pages produce an empty string, and blocks with tied costs are excluded. Pages are processed independently, without
    deduplication or a shuffle. An existing ``text`` column is overwritten; all other columns are preserved.
    """

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(html.as_py(), weights) for html in htmls),
            pa.string(),
            size=len(htmls),
        )

    return pages.withColumn("text", extract(clean_text("html")))


def extract_main_text(html: str, weights: Features) -> str:
    elements, blocks = parse(html)
    terminal_capacities = [
        round(
            _UNIT
            * (
                markup_bias
                + min(
                    max(math.sumprod(features, weights), -_MAX_FEATURE_LOG_ODDS),
                    _MAX_FEATURE_LOG_ODDS,
                )
            )
        )
        for features, markup_bias in _extract_block_features(elements, blocks)
    ]
    content_mask = source_side(terminal_capacities, _smoothness_edges(elements, blocks))
    return "\n".join(
        block.text
        for block, is_content in zip(blocks, content_mask, strict=True)
        if is_content
    )


def _smoothness_edges(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> Iterator[tuple[int, int, int]]:
    last_child: dict[int, int] = {}
    for idx, block in enumerate(blocks):
        if idx:
            distance = _tree_distance(elements, blocks[idx - 1].element, block.element)
            yield idx - 1, idx, 2 * _ADJACENT // max(distance, 2)
        parent = elements[block.element].parent
        if parent in last_child:
            yield last_child[parent], idx, _SIBLINGS
        last_child[parent] = idx


def _tree_distance(elements: Sequence[Element], u: int, v: int) -> int:
    distance = 0
    while u != v:
        u, v, distance = elements[max(u, v)].parent, min(u, v), distance + 1
    return distance


def _extract_block_features(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> Iterator[tuple[Features, int]]:
    """Yield each block's features and the log-odds offset from its surrounding markup."""
    is_boilerplate = _flag_boilerplate(elements, blocks)
    article_ids = [0] * len(elements)
    for idx, element in enumerate(elements):
        article_ids[idx] = (
            idx if element.tag in ("article", "main") else article_ids[element.parent]
        )
    container = _densest_container(
        elements,
        [block for block in blocks if not is_boilerplate[block.element]],
        article_ids,
    )
    container = article_ids[container] or container
    in_container = [False] * len(elements)
    for idx, element in enumerate(elements):
        in_container[idx] = idx == container or in_container[element.parent]
    # The headline often appears just before the container, with at most a date and a byline in between.
    first_idx = next(
        (idx for idx, block in enumerate(blocks) if in_container[block.element]), 0
    )
    if not any(
        in_container[block.element] and elements[block.element].tag == "h1"
        for block in blocks
    ):
        for block in blocks[max(first_idx - 3, 0) : first_idx]:
            in_container[block.element] = elements[block.element].tag == "h1"

    for block in blocks:
        element_idx = block.element
        markup_bias = _UNMARKED
        if is_boilerplate[element_idx]:
            markup_bias = _FURNITURE
        elif article_ids[container] and in_container[element_idx]:
            markup_bias = _ARTICLE
        elif (
            article_ids[container]
            and elements[article_ids[element_idx]].tag != "article"
        ):
            markup_bias = _BESIDE_ARTICLE
        yield Features(
            constant=1,
            length=min(len(block.text) // 6 + 1, 64).bit_length() - 3,
            link_quarters=round(4 * block.link_share),
            ends_sentence=block.text.rstrip("\"')»”’").endswith(
                (".", "!", "?", ":", "…", "。")
            ),
            is_paragraph=elements[element_idx].tag in PARAGRAPH_TAGS,
            has_copyright_sign="©" in block.text,
            in_densest_container=in_container[element_idx],
        ), markup_bias


def _flag_boilerplate(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> list[bool]:
    """Flag elements that are marked as boilerplate, along with their descendants.

    The marker is ignored on page-level wrappers, such as a form around the whole page. A wrapper is an element that
    contains ``main``, an ``h1`` and most of the text, or an ``article`` and all of the text. A headline inside an
    article's own header is not flagged either.
    """
    text_lengths = [0] * len(elements)
    for block in blocks:
        text_lengths[block.element] += len(block.text)
    subtree_tags = [{element.tag} & {"main", "h1", "article"} for element in elements]
    for idx in range(len(elements) - 1, 0, -1):
        text_lengths[elements[idx].parent] += text_lengths[idx]
        subtree_tags[elements[idx].parent] |= subtree_tags[idx]

    is_boilerplate = [False] * len(elements)
    in_article = [False] * len(elements)
    for idx, element in enumerate(elements):
        text_ratio = text_lengths[idx] / max(text_lengths[0], 1)
        tags = subtree_tags[idx]
        is_wrapper = element.tag not in LANDMARK_TAGS and (
            "h1" in tags and text_ratio > 0.5 or "article" in tags and text_ratio == 1
        )
        is_marked = element.is_furniture and not is_wrapper and "main" not in tags
        is_headline = element.tag == "h1" and in_article[element.parent]
        is_boilerplate[idx] = (
            is_marked or is_boilerplate[element.parent]
        ) and not is_headline
        leaves_article = element.tag in LANDMARK_TAGS and element.tag != "header"
        enters_article = element.tag in ("article", "main") and not is_boilerplate[idx]
        in_article[idx] = (
            enters_article or in_article[element.parent] and not leaves_article
        )
    return is_boilerplate


def _densest_container(
    elements: Sequence[Element], blocks: Sequence[Block], article_ids: Sequence[int]
) -> int:
    """Return the index of the element with the most non-link text, discounted by depth. Article text is weighted 8x."""
    scores = Counter({0: 0.0})
    block_counts = Counter(block.element for block in blocks)
    for block in blocks:
        block_score = (
            len(block.text)
            * (1 - block.link_share)
            * (8 if article_ids[block.element] else 1)
        )
        is_container = (
            block_counts[block.element] > 1
            or article_ids[block.element] == block.element
        )
        container = block.element if is_container else elements[block.element].parent
        for decay in (1.0, 0.6, 0.4):
            scores[container] += decay * block_score
            if container == article_ids[container]:
                break
            container = elements[container].parent
    return scores.most_common(1)[0][0]
