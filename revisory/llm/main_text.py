"""Extract the main text of a web page using tag-path ratios (based on Wu et al., 2013).

An article's paragraphs share a root-to-leaf tag path, which has much more text and punctuation per
node than the paths of menus or teasers. Each path's ratios are smoothed with those of adjacent
blocks, combined into one score, and compared with a threshold. Paths are only compared within a
page, so there is no shuffle and no skew from large hosts.
"""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisory.llm.corpus import text_or_empty
from revisory.llm.html_blocks import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PROMOTION_NAMES,
    Block,
    Element,
    split_identifier,
    parse_blocks,
)

# Tags and class, id or role tokens that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    ("aside", "dialog", "footer", "form", "header", "menu", "nav")
)
_COMMENT_NAMES = frozenset(
    """comment commentlist comments discussion disqus feedback replies reply respond
    responses""".split()
)
_BOILERPLATE_NAMES = (_COMMENT_NAMES | PROMOTION_NAMES).union(
    """alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies
    copyright dialog disclaimer foot footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup recommended related side sidebar sidenav signup social
    subnav subscribe teaser topbar topnav widget""".split()
)
# Headings that, when matched in full, mark the container they open as boilerplate.
_BOILERPLATE_HEADING = re.compile(
    r"[\W\d]*+(?:(?:reader |user )?comments?|replies|leave a (?:comment|reply)|advertisements?"
    r"|related (?:articles|links|posts|stories)|share this(?: \w+)?)[\W\d]*+",
    re.IGNORECASE,
)
# Headings specific enough to identify a comment section even without a dedicated container.
_COMMENT_HEADING = re.compile(
    r"(?:(?:\d++|reader|user) (?:comments?|replies)|comments \(\d++\)|leave a (?:comment|reply)):?",
    re.IGNORECASE,
)
_TITLE_TAGS = HEADING_TAGS | {"th"}
_CONTENT_NAMES = frozenset(("article", "entry", "post", "story"))
_CONTENT_TAGS = frozenset(("article", "main"))
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？،؟।]")

_SIBLING_WEIGHT, _STRANGER_WEIGHT = 0.25, 0.02
_OUTSIDE_ARTICLE_WEIGHT = 0.05
# Minimum fraction of the page's top score for text under a headline to count as the article body.
_ARTICLE_SCORE_THRESHOLD = 0.25
_MAX_LINK_DENSITY = 0.7
_MAX_BYLINE_CHARS = 300
# Fraction of the threshold required of bare text in its own container within the article.
_INSET_THRESHOLD = 0.4


def extract_main_text(
    pages: DataFrame, *, threshold: float = 0.5, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column containing each page's article text, one block per line.

    Content paths are those that score at least ``threshold`` times the page's top score. Character
    references are decoded, and whitespace within a block is collapsed. Null pages, empty pages and
    pages without an article produce an empty string. Pages are parsed in full regardless of length,
    depth or malformed markup, and duplicate rows get the same result. An existing ``text`` column
    is overwritten and all others are preserved. Empty input returns no rows.
    """

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (main_text_from_html(html.as_py(), threshold) for html in htmls),
            pa.string(),
        )

    # Marked nondeterministic so that a downstream filter on the text does not parse each page twice.
    return pages.withColumn(
        "text", extract.asNondeterministic()(text_or_empty(html_column))
    )


def main_text_from_html(html: str, threshold: float = 0.5) -> str:
    """Return the text of the blocks on content paths, plus the headings and lists among them."""
    blocks, elements = parse_blocks(html)
    text_lengths = np.array(
        [len(block.text) - block.link_chars for block in blocks], float
    )
    eligible = _non_boilerplate_mask(
        blocks, elements, text_lengths
    ) & ~_comment_section_mask(blocks)
    text_lengths *= eligible
    if not text_lengths.any():
        return ""
    scores = score_tag_paths(blocks, text_lengths)
    if article := _find_article_element(blocks, elements, scores):
        scores[: article.first] *= _OUTSIDE_ARTICLE_WEIGHT
        scores[article.end :] *= _OUTSIDE_ARTICLE_WEIGHT
    scores /= scores.max()
    selected = (scores >= threshold) & (text_lengths > 0)
    first, last = np.flatnonzero(selected)[[0, -1]]
    start, end, has_article_tag = _find_content_range(
        blocks[first].element, last, article
    )
    selected_cumsum = np.r_[0, np.cumsum(selected)]
    content_paths = {blocks[index].element.path for index in np.flatnonzero(selected)}

    def is_supporting_block(index: int, block: Block) -> bool:
        if not eligible[index]:
            return False
        if _is_link_block(block):
            is_content_paragraph = (
                block.element.tag == "p" and block.element.path in content_paths
            )
            in_article = has_article_tag or first < index < last
            return (
                is_content_paragraph
                and in_article
                and bool(_PUNCTUATION.match(block.text[-1]))
            )
        if selected_cumsum[block.box.end] > selected_cumsum[block.box.first]:
            return True
        is_structured = block.element is not block.box
        return (has_article_tag or index < last) and (
            is_structured or scores[index] >= _INSET_THRESHOLD * threshold
        )

    return "\n".join(
        block.text
        for index, block in enumerate(blocks[start:end], start)
        if selected[index] or is_supporting_block(index, block)
    )


def score_tag_paths(blocks: list[Block], text_lengths: np.ndarray) -> np.ndarray:
    """Return the combined tag-path score of each block. ``text_lengths`` excludes link text.

    Length and punctuation are averaged per block and per parent element. The latter distinguishes
    an article, whose paragraphs share a parent, from comments, which each have their own.
    """
    paths = np.unique([block.element.path for block in blocks], return_inverse=True)[1]
    punctuation_counts = np.array(
        [1 + len(_PUNCTUATION.findall(block.text)) for block in blocks]
    ) * (text_lengths > 0)
    totals = np.array(
        [np.bincount(paths, text_lengths), np.bincount(paths, punctuation_counts)]
    )
    block_counts = np.bincount(paths)
    parents = [block.element.parent for block in blocks]
    parent_counts = np.bincount([path for path, _ in set(zip(paths.tolist(), parents))])
    ratios = np.concatenate([totals / block_counts, totals / parent_counts])[:, paths]

    is_sibling = [
        left == right for left, right in pairwise(zip(parents, (b.box for b in blocks)))
    ]
    weights = np.where(is_sibling, _SIBLING_WEIGHT, _STRANGER_WEIGHT)
    smoothing_deltas = weights * np.diff(ratios)
    ratios[:, :-1] += smoothing_deltas
    ratios[:, 1:] -= smoothing_deltas

    block_scores = ratios.prod(axis=0) ** (1 / len(ratios))
    return (np.bincount(paths, block_scores) / block_counts)[paths] * (text_lengths > 0)


def _find_content_range(
    element: Element, last_index: int, article: Element | None
) -> tuple[int, int, bool]:
    """Return the block range enclosing the content, and whether it is an ``<article>`` element.

    ``element`` contains the first content block, and ``last_index`` is the index of the last one.
    """
    if element.tag not in CONTAINER_TAGS and element.tag != "td":
        element = element.parent or element
    while element.end <= last_index:
        element = element.parent
    if not article or element.first < article.first or element.end > article.end:
        return element.first, element.end, False
    return (
        article.first,
        article.end if article.parent else element.end,
        article.tag == "article",
    )


def _is_link_block(block: Block) -> bool:
    return (
        block.link_chars > _MAX_LINK_DENSITY * len(block.text)
        and block.element.tag not in HEADING_TAGS
    )


def _non_boilerplate_mask(
    blocks: list[Block], elements: list[Element], text_lengths: np.ndarray
) -> np.ndarray:
    """Return a mask of the blocks that are outside every boilerplate element.

    Boilerplate markers are ignored on a wrapper that contains most of the page's non-link text and
    the start of an article. Headings in the article's own header are kept.
    """
    boilerplate = _find_unmarked_boilerplate(blocks, elements)
    headers = set()
    content_elements = set()
    length_cumsum = np.r_[0, np.cumsum(text_lengths)]
    article_starts = np.zeros(len(blocks) + 1, int)
    article_starts[[e.first for e in elements if e.tag in ("h1", *_CONTENT_TAGS)]] = 1
    starts_cumsum = np.r_[0, np.cumsum(article_starts)]
    for element in elements:
        first, end = element.first, element.end
        has_content_marker = (
            element.tag in _CONTENT_TAGS or element.names & _CONTENT_NAMES
        )
        if has_content_marker or element.parent in content_elements:
            content_elements.add(element)
        markers = _get_boilerplate_names(element, blocks) | (
            {element.tag} & _BOILERPLATE_TAGS
        )
        wraps_article = (
            bool(markers)
            and (element.tag in CONTAINER_TAGS or element.tag == "form")
            and not markers & _COMMENT_NAMES
            and starts_cumsum[end] > starts_cumsum[first]
            and end - first > 1
            and 2 * (length_cumsum[end] - length_cumsum[first]) > length_cumsum[-1]
        )
        is_article_header = markers == {"header"} and element in content_elements
        if element.parent in boilerplate or (
            markers and not wraps_article and not is_article_header
        ):
            boilerplate.add(element)
        elif element.parent in headers or (is_article_header and not wraps_article):
            headers.add(element)
    return np.array(
        [
            element not in boilerplate
            and (element not in headers or element.tag in _TITLE_TAGS)
            for element in (block.element for block in blocks)
        ],
        bool,
    )


def _get_boilerplate_names(element: Element, blocks: list[Block]) -> frozenset[str]:
    """Return the element's boilerplate tokens, excluding those that only describe its heading.

    Anchor IDs such as ``side-effects`` repeat the words of their heading, and a heading directly
    above a paragraph may be styled as a ``header``.
    """
    names = element.names & _BOILERPLATE_NAMES
    if (
        not names
        or element.tag not in (*HEADING_TAGS, "section")
        or element.first == element.end
    ):
        return names
    heading, *following = blocks[element.first : element.first + 2]
    if heading.element.tag not in HEADING_TAGS or _BOILERPLATE_HEADING.fullmatch(
        heading.text
    ):
        return names
    heading_tokens = split_identifier(heading.text)
    if heading_tokens <= element.names and not heading_tokens <= _BOILERPLATE_NAMES:
        names -= heading_tokens
    if any(
        block.element.tag == "p" and block.element.parent is element.parent
        for block in following
    ):
        names -= {"header"}
    return names


def _comment_section_mask(blocks: list[Block]) -> np.ndarray:
    """Return a mask of the blocks in sections with a heading such as "3 comments".

    A section ends with its parent or at the next heading of equal or higher rank. A heading that is
    a link, or has at most a byline between it and the headline, only refers to the comments and
    does not start a section.
    """
    mask = np.zeros(len(blocks), bool)
    section_tag = ""
    section_end = 0
    body_chars = 0
    for index, block in enumerate(blocks):
        tag = block.element.tag
        if tag == "h1":
            body_chars = 0
        elif tag == "p":
            body_chars += len(block.text)
        if tag in HEADING_TAGS and (index >= section_end or tag <= section_tag):
            is_reference = block.link_chars or body_chars <= _MAX_BYLINE_CHARS
            starts_comments = not is_reference and _COMMENT_HEADING.fullmatch(
                block.text
            )
            section_tag = tag
            section_end = block.element.parent.end if starts_comments else 0
        mask[index] = index < section_end
    return mask


def _find_unmarked_boilerplate(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Find containers that start with a heading such as "3 comments", and nested comment articles.

    A nested article counts as a comment if it follows the outer article's headline and at least
    one paragraph.
    """
    boilerplate = {
        block.box
        for index, block in enumerate(blocks)
        if block.element.tag in HEADING_TAGS - {"h1"}
        and block.box.tag in CONTAINER_TAGS - _CONTENT_TAGS
        and block.box.first == index
        and _BOILERPLATE_HEADING.fullmatch(block.text)
    }
    tags = [block.element.tag for block in blocks]
    tag_cumsum = np.cumsum(
        [(0, 0), *((tag == "h1", tag == "p") for tag in tags)], axis=0
    )
    outer_article = None
    for article in (element for element in elements if element.tag == "article"):
        if not outer_article or article.first >= outer_article.end:
            outer_article = article
        elif (tag_cumsum[article.first] > tag_cumsum[outer_article.first]).all():
            boilerplate.add(article)
    return boilerplate


def _find_article_element(
    blocks: list[Block], elements: list[Element], scores: np.ndarray
) -> Element | None:
    """Return the element that the markup identifies as the article, if any.

    Prefer the ``<article>`` enclosing the headline, then the nearest ancestor with body text after
    the headline. If there is no headline, use the highest-scoring ``<article>`` or ``<main>``.
    """
    headings = (
        (b.element.tag, i)
        for i, b in enumerate(blocks)
        if b.element.tag in HEADING_TAGS
    )
    headline_tag, headline_index = min(
        (heading for heading in headings if scores[heading[1]]), default=("", 0)
    )
    score_cumsum = np.r_[0, np.cumsum(scores)]
    candidates = [
        e
        for e in elements
        if e.tag in _CONTENT_TAGS and score_cumsum[e.end] > score_cumsum[e.first]
    ]
    if headline_tag != "h1" and (candidates or headline_tag != "h2"):
        return max(
            candidates,
            key=lambda e: score_cumsum[e.end] - score_cumsum[e.first],
            default=None,
        )

    ancestors = []
    element = blocks[headline_index].element
    while element := element.parent:
        ancestors.append(element)
    high_score_cumsum = np.r_[
        0, np.cumsum(scores >= _ARTICLE_SCORE_THRESHOLD * scores.max())
    ]

    def has_body(ancestor: Element) -> bool:
        # A headline with a single paragraph is only an introduction if high-scoring text follows.
        body_follows = (
            scores[ancestor.end : ancestor.end + 1].sum()
            >= _ARTICLE_SCORE_THRESHOLD * scores.max()
        )
        is_intro = body_follows and ancestor.end - headline_index <= 2
        return (
            high_score_cumsum[ancestor.end] > high_score_cumsum[headline_index + 1]
            and not is_intro
        )

    articles = (ancestor for ancestor in ancestors if ancestor.tag == "article")
    return next(articles, None) or next(filter(has_body, ancestors), None)
