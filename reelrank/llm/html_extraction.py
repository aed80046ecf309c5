"""Extract the main text of web pages by scoring their HTML trees.

Elements that the markup identifies as boilerplate (menus, ads, comments, etc.) are excluded. Each remaining paragraph
is scored by length and comma count, and its score propagates to its ancestors with decreasing weight. Each element's
score is then discounted by its link density. The article consists of the highest-scoring container and any siblings
that continue its content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.html_tree import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    HtmlTree,
    parse_attributes,
)

# Tags, ARIA roles, and class/id keywords that commonly indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("nav menu aside header footer form dialog search".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search form dialog alert alertdialog".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies copyright disclaimer discussion footer gdpr header login masthead menu modal nav
    navbar navigation newsletter notice notices pager pagination popup promo related replies reply share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Tags and keywords that indicate main content, followed by tags whose contents are not rendered as body text.
_CONTENT_TAGS = frozenset(["article", "main"])
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_NON_TEXT_TAGS = frozenset(
    "template svg canvas object audio video button select datalist".split()
)

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as has-sidebar or category-social describe an element's context or topic, not the element itself.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMAS = ",\N{ARABIC COMMA}\N{IDEOGRAPHIC COMMA}\N{FULLWIDTH COMMA}"

_PLAIN, _CONTENT, _FURNITURE, _UNSEEN = range(4)

# Fraction of a paragraph's score propagated to its container, that container's parent, and so on.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score bonus for containers marked up as main content.
_CONTENT_BONUS = 25
# A sibling continues the article if it reaches both this absolute score and this fraction of the best score.
_SIBLING_SCORE, _SIBLING_SHARE = 10, 0.2
# Link density thresholds above which a sibling is not prose, and a container within the article is a menu.
_PROSE_LINKS, _MENU_LINKS = 0.25, 0.7
_MENU_TAGS = frozenset("div section ul ol dl table".split())


def extract_main_text(html: Column) -> Column:
    """Extract a page's article text: one block per line, in document order, with whitespace collapsed."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            ("\n".join(_Page(page.as_py()).article()) for page in pages),
            pa.string(),
            size=len(pages),
        )

    return extract(F.make_valid_utf8(F.coalesce(html, F.lit(""))))


def extract_articles(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column computed by ``extract_main_text``, without a shuffle.

    Null, empty and boilerplate-only pages produce an empty string. Pages are parsed in full regardless of length or
    depth, and common markup errors are recovered from as in browsers. Ties between containers go to the first one.
    Each input row, including duplicates, produces one output row, so empty input gives empty output. All other columns
    pass through unchanged, including nulls, except that an existing ``text`` column is overwritten.
    """
    return pages.withColumn("text", extract_main_text(F.col("html"))).drop("html")


def _classify_element(element: Element) -> int:
    if element.tag in _NON_TEXT_TAGS:
        return _UNSEEN
    role, words = "", ()
    if element.attributes:
        attrs = parse_attributes(element.attributes)
        if (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        ):
            return _UNSEEN
        # Ignore heading ids, which are usually generated from the heading text.
        element_id = "" if element.tag in HEADING_TAGS else attrs.get("id", "")
        class_and_id = _DESCRIPTIVE_CLASS_PATTERN.sub(
            "", f"{attrs.get('class', '')} {element_id}"
        )
        role = attrs.get("role", "").lower()
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(class_and_id)]
    if element.tag == "main" or role == "main":
        return _CONTENT
    if (
        element.tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    ):
        return _FURNITURE
    return (
        _CONTENT
        if element.tag in _CONTENT_TAGS or not _CONTENT_WORDS.isdisjoint(words)
        else _PLAIN
    )


def _score_paragraph(text: str) -> float:
    """Score a paragraph: up to 1 base point, plus 1 per comma, plus 1 per 100 characters (capped at 3)."""
    return (
        min(len(text) / 25, 1) + sum(map(text.count, _COMMAS)) + min(len(text) / 100, 3)
    )


class _Page:
    """A parsed page with its non-boilerplate ``paragraphs`` and per-element statistics, stored by element index."""

    def __init__(self, html: str) -> None:
        tree = HtmlTree(html.removeprefix("\N{BYTE ORDER MARK}"))
        self.elements = tree.elements
        self.kinds = list(map(_classify_element, tree.elements))
        is_excluded = self._set_aside(tree)
        self.paragraphs, text_lengths, link_lengths = (
            [],
            [0] * len(self.elements),
            [0] * len(self.elements),
        )
        for block in tree.blocks:
            fragments = [
                (index, text) for index, text in block.pieces if not is_excluded[index]
            ]
            if paragraph := " ".join("".join([text for _, text in fragments]).split()):
                self.paragraphs.append((block.owner, paragraph))
                for index, text in fragments:
                    text_lengths[block.owner] += len(text.strip())
                    link_lengths[block.owner] += (
                        len(text.strip()) * self.elements[index].in_link
                    )
        self.lengths = self._totals(text_lengths)
        self.link_density = [
            link_len / max(text_len, 1)
            for link_len, text_len in zip(self._totals(link_lengths), self.lengths)
        ]

    def _totals(self, values: list[int]) -> list[int]:
        """Sum ``values`` over each element's subtree, including the element itself."""
        totals = list(values)
        for index in range(len(totals) - 1, 0, -1):
            totals[self.elements[index].parent] += totals[index]
        return totals

    def _ancestry(self, index: int) -> Iterator[int]:
        """Yield the indices of the element and its block-level ancestors, innermost first."""
        while index:
            yield index
            index = self.elements[self.elements[index].parent].block
        yield 0

    def _set_aside(self, tree: HtmlTree) -> list[bool]:
        """Return an exclusion mask marking hidden and boilerplate elements and their descendants.

        An element that contains ``<main>``, or both the headline and most of the text, is treated as a mislabeled
        wrapper and kept. Headings in an article's own header are also kept, as are comments inside code blocks.
        """
        own_lengths = [0] * len(self.elements)
        for block in tree.blocks:
            if self.elements[block.owner].tag not in HEADING_TAGS:
                own_lengths[block.owner] += sum(
                    len(text.strip())
                    for i, text in block.pieces
                    if not self.elements[i].in_link
                )
        prose_lengths = self._totals(own_lengths)
        main_counts, h1_counts = (
            self._totals([el.tag == tag for el in self.elements])
            for tag in ("main", "h1")
        )

        is_excluded, contexts = [False], [""]
        for index, element in enumerate(self.elements[1:], 1):
            kind = self.kinds[index]
            context = contexts[element.parent]
            can_be_wrapper = (
                element.tag == "form" or element.tag not in _BOILERPLATE_TAGS
            )
            is_wrapper = main_counts[index] or (
                can_be_wrapper
                and h1_counts[index]
                and prose_lengths[index] > prose_lengths[0] / 2
            )
            is_boilerplate = kind == _UNSEEN or (
                kind == _FURNITURE and not is_wrapper and context != "code"
            )
            is_headline = context == "article header" and element.tag in HEADING_TAGS
            is_excluded.append(
                is_boilerplate or (is_excluded[element.parent] and not is_headline)
            )
            if is_boilerplate:
                context = (
                    "article header"
                    if (context, element.tag, kind) == ("article", "header", _FURNITURE)
                    else ""
                )
            elif element.tag in ("article", "pre", "code") and not is_excluded[-1]:
                context = "article" if element.tag == "article" else "code"
            contexts.append(context)
        return is_excluded

    def _scores(self) -> dict[int, float]:
        """Return the score of each candidate container, discounted by link density."""
        raw_scores: dict[int, float] = {}
        for owner, text in self.paragraphs:
            containers = self._ancestry(owner)
            paragraph_score = _score_paragraph(text)
            if self.elements[owner].tag in PARAGRAPH_TAGS:
                next(containers)
            for weight, index in zip(_ANCESTOR_WEIGHTS, containers):
                raw_scores[index] = raw_scores.get(index, 0) + weight * paragraph_score
        return {
            index: score * (1 - self.link_density[index])
            for index, score in raw_scores.items()
        }

    def _whole_article(self, candidate: int) -> int:
        """Return the ``<article>`` enclosing ``candidate``, or else its outermost wrapper that adds no text."""
        ancestors = list(self._ancestry(candidate))
        articles = (
            index for index in ancestors if self.elements[index].tag == "article"
        )
        wrappers = (
            index
            for index in reversed(ancestors)
            if self.lengths[index] == self.lengths[candidate]
        )
        return next(articles, None) or next(wrappers)

    def _continues(self, sibling: int, article_root: int, has_high_score: bool) -> bool:
        sibling_element = self.elements[sibling]
        article_element = self.elements[article_root]
        has_same_markup = (sibling_element.tag, sibling_element.attributes) == (
            article_element.tag,
            article_element.attributes,
        )
        if article_element.tag in _CONTENT_TAGS:
            return (has_same_markup and has_high_score) or (
                sibling_element.tag == "h1" and sibling < article_root
            )
        is_text = sibling_element.tag in PARAGRAPH_TAGS or sibling_element.tag in (
            "blockquote",
            "ul",
            "ol",
            "dl",
            "figure",
        )
        is_article_section = has_same_markup and (
            sibling_element.tag != "div" or bool(sibling_element.attributes)
        )
        return has_high_score or (
            (is_text or is_article_section)
            and self.link_density[sibling] <= _PROSE_LINKS
        )

    def article(self) -> list[str]:
        """Return the paragraphs of the best container and the siblings that continue it, excluding link lists."""
        scores = self._scores()

        def score_with_bonus(index: int) -> float:
            return scores[index] + _CONTENT_BONUS * (self.kinds[index] == _CONTENT) * (
                1 - self.link_density[index]
            )

        top_candidate = max(sorted(scores), key=score_with_bonus, default=None)
        if not scores.get(top_candidate):
            return []
        article_root = self._whole_article(top_candidate)
        min_sibling_score = max(_SIBLING_SCORE, _SIBLING_SHARE * scores[top_candidate])

        is_included = [article_root == 0]
        for index, element in enumerate(self.elements[1:], 1):
            if article_root and element.parent == self.elements[article_root].parent:
                is_included.append(
                    index == article_root
                    or self._continues(
                        index, article_root, scores.get(index, 0) >= min_sibling_score
                    )
                )
            else:
                is_menu = (
                    element.tag in _MENU_TAGS and self.link_density[index] > _MENU_LINKS
                )
                is_included.append(is_included[element.parent] and not is_menu)
        return [text for owner, text in self.paragraphs if is_included[owner]]
