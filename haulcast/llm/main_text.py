"""Extract the main content of a web page using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Article content has many
characters per tag and few links. Each node is scored by its density and by the sum of its children's densities, which
peaks at the container of the article's paragraphs. The minimum density on the path from that peak node to the body is
the threshold for including other parts of the page.

Density alone cannot distinguish a long comment or notice from a paragraph. Text that the markup identifies as
boilerplate is therefore weighted like link text, and is removed when it appears inside the article.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.llm.batches import elementwise_udf
from haulcast.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    parse_page,
)

# Tags, ARIA roles and class/id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies copyright disqus footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sharing "
    "sidebar signup social sponsor subscribe toolbar widget".split()
)
# Headings that start a comment section (with an optional count), and the tags that contain its posts.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(?:(?:reader )?comments?|replies|leave a (?:comment|reply)|kommentare|commentaires|comentarios)[\W\d]*",
    re.IGNORECASE,
)
_POST_TAGS = frozenset("article div form ol section ul".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Modifier classes such as "has-sidebar" or "tag-social" describe the article and do not indicate boilerplate.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HOMEPAGE_URL = re.compile(r"(?:(?:https?:)?//[^/]*)?/?(?:index\.\w+)?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "blockquote dl figure ol p pre table ul".split()
)
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8


def extract_main_text(pages: DataFrame, min_share: float = 0.3) -> DataFrame:
    """Extract the article from each full ``html`` page into ``text``, one line per block with whitespace collapsed.

    The densest subtree is selected, with ties broken by document order. Other subtrees that meet the density
    threshold are included if they are structurally similar, are in the same ``article`` element, or have at least
    ``min_share`` of its density sum. The headline and any paragraphs and subheadings in between are also included.

    Null and boilerplate-only pages produce an empty string. Malformed HTML and arbitrary nesting depth are
    supported. Rows are processed independently, so duplicates are preserved and there is no shuffle. Other columns
    pass through, but an existing ``text`` column is overwritten.
    """
    extract_udf = elementwise_udf(
        lambda html: main_text(html or "", min_share), pa.string()
    )
    return pages.withColumn("text", extract_udf(F.make_valid_utf8("html")))


def main_text(html: str, min_share: float = 0.3) -> str:
    """Extract the article text from a single HTML page."""
    page = PageDensities(parse_page(html))
    blocks = (
        " ".join(block.split())
        for part in page.article_parts(min_share)
        for block in page.blocks(part)
    )
    return "\n".join(filter(None, blocks))


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, boosted if the node has less link text than its page, or 0 if it has only links."""
    if chars == link_chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / (chars - link_chars) * link_chars + page_link_ratio * chars + math.e
    )
    return (
        chars
        / tags
        * max(math.log(chars / max(link_chars, 1) * tags / max(links, 1)), 0.0)
        / math.log(base)
    )


class PageDensities:
    """Per-element counts, ``density`` and ``density_sum`` for a page, stored in lists indexed by element number.

    Every pass is iterative and visits each element once.
    """

    def __init__(self, elements: Sequence[Element]):
        self.elements = elements
        own_chars = [
            sum(len(child.strip()) for child in el.children if isinstance(child, str))
            for el in elements
        ]
        self.own_chars = own_chars
        self.chars, self.tags = self._totals(own_chars), [
            n - 1 for n in self._totals([1] * len(elements))
        ]
        is_link = [el.tag == "a" and "href" in el.attributes for el in elements]
        # A single headline link is treated as a permalink rather than link text. Multiple ones are teasers.
        if len(permalinks := list(filter(_is_headline_link, elements))) == 1:
            is_link[permalinks[0].number] = False
        in_link = self._inherited(is_link)
        self.is_furniture = self._inherited(
            self._marked_as_furniture(own_chars, in_link)
        )
        self.furniture_chars = self._totals(
            [n * boilerplate for n, boilerplate in zip(own_chars, self.is_furniture)]
        )
        is_noise = [
            linked or boilerplate
            for linked, boilerplate in zip(in_link, self.is_furniture)
        ]
        self.link_chars = self._totals(
            [n * noise for n, noise in zip(own_chars, is_noise)]
        )
        self.links = self._totals(is_link)

        ratio = max(self.link_chars[0], 1) / max(self.chars[0], 1)
        self.density = [
            composite_density(*n, ratio)
            for n in zip(self.chars, self.tags, self.link_chars, self.links)
        ]
        # Count an element's direct text as a child, since some pages separate paragraphs only with line breaks.
        self.density_sum = [
            composite_density(n, 0, n * noise, 0, ratio)
            for n, noise in zip(own_chars, is_noise)
        ]
        for element in elements[1:]:
            self.density_sum[element.parent.number] += self.density[element.number]

    def article_parts(self, min_share: float) -> list[Element]:
        """Return the disjoint subtrees that make up the article, in document order."""
        peaks = self._peaks()
        if peaks[0] is None:
            return []
        peak = self._narrowed(peaks[0], peaks)
        path = list(_self_and_ancestors(peak))
        threshold = min(self.density[el.number] for el in path)
        scope = next(filter(_is_marked_as_content, path), path[-1])
        below_threshold = self._inherited(
            [density < threshold for density in self.density]
        )
        dense_elements = [
            el for el in self._subtree(scope) if not below_threshold[el.number]
        ]
        if scope.tag == "article":
            parts = [self._widened(path, dense_elements, scope)]
        else:
            candidates = {peaks[el.number] for el in dense_elements} - {None, *path}
            parts = self._outermost(
                [
                    peak,
                    *(
                        el
                        for el in candidates
                        if self._belongs_with(el, peak, min_share)
                    ),
                ]
            )
        return self._with_loose_blocks([*self._title_before(parts[0]), *parts], scope)

    def blocks(self, part: Element) -> Iterator[str]:
        """Yield a subtree's text split at block boundaries, skipping boilerplate and link lists."""
        fragments: list[str] = []
        stack: list[Element | str | None] = [None, *reversed(part.children)]
        while stack:
            node = stack.pop()
            if node is None:
                yield "".join(fragments)
                fragments.clear()
            elif isinstance(node, str):
                fragments.append(node)
            else:
                boundary = [None] if node.tag in BLOCK_TAGS else []
                is_excluded = self.is_furniture[node.number] or self._is_menu(node)
                stack += (
                    boundary
                    if is_excluded
                    else [*boundary, *reversed(node.children), *boundary]
                )

    def _peaks(self) -> list[Element | None]:
        """Return each subtree's peak: the container with the highest density sum among those with content text."""
        peaks = [
            el if _is_container(el) and self._plain_chars(el) else None
            for el in self.elements
        ]
        for element in reversed(self.elements[1:]):
            candidates = filter(
                None, (peaks[element.parent.number], peaks[element.number])
            )
            peaks[element.parent.number] = max(
                candidates, key=self._standing, default=None
            )
        return peaks

    def _standing(self, element: Element) -> tuple[float, int]:
        return self.density_sum[element.number], -element.number

    def _narrowed(self, peak: Element, peaks: Sequence[Element | None]) -> Element:
        """Refine the peak, since a long comment section or a short article's wrapper can have the highest sum.

        Prefer a peak inside a main or article element that has a headline plus other text, or most of the peak's text.
        """
        content_roots = [
            el for el in self.elements if _is_marked_as_content(el) and peaks[el.number]
        ]
        h1_chars = self._totals(
            [self._plain_chars(el) * (el.tag == "h1") for el in self.elements]
        )
        titled_peaks = [
            peaks[el.number]
            for el in content_roots
            if 0 < h1_chars[el.number] < self._plain_chars(el)
        ]
        peak = max(titled_peaks, key=self._standing, default=peak)
        nested_roots = (el for el in content_roots if self._holds(peak, el))
        dominant_roots = [
            el
            for el in nested_roots
            if 2 * self._plain_chars(el) > self._plain_chars(peak)
        ]
        return (
            peaks[dominant_roots[-1].number]
            if dominant_roots and peak.tag != "article"
            else peak
        )

    def _widened(
        self,
        path: Sequence[Element],
        dense_elements: Sequence[Element],
        article: Element,
    ) -> Element:
        """Return the first element on ``path`` that contains the article's other dense elements and text blocks."""
        wrappers = {el for el in path[1:] if not self.own_chars[el.number]}
        blocks = [el for el in self._subtree(article) if el.tag in _TEXT_BLOCK_TAGS]
        required = self._outermost(
            el for el in {*dense_elements, *blocks} - wrappers if self._plain_chars(el)
        )
        return next(
            el
            for el in path
            if self._holds(el, required[0]) and self._holds(el, required[-1])
        )

    def _with_loose_blocks(
        self, parts: Sequence[Element], scope: Element
    ) -> list[Element]:
        """Add sibling text blocks, such as lead paragraphs and subheadings, that have no container of their own.

        A sibling is included if it lies between the first and last parts, or inside a main or article ``scope``.
        """
        first, last = parts[0], parts[-1]
        parents = {
            el.parent
            for el in parts
            if el.tag not in HEADING_TAGS or self._holds(el.parent, last)
        } - {None}
        selected = set(parts)
        part_counts = self._totals([el in selected for el in self.elements])
        siblings = (
            el
            for el in self.elements
            if el.parent in parents and not part_counts[el.number]
        )
        sibling_blocks = (
            el
            for el in siblings
            if el.tag in _TEXT_BLOCK_TAGS and self._plain_chars(el)
        )

        def should_include(block: Element) -> bool:
            in_content = _is_marked_as_content(scope) and self._holds(scope, block)
            return (
                in_content or first.number < block.number < last.number
            ) and not self._is_menu(block)

        return self._outermost([*parts, *filter(should_include, sibling_blocks)])

    def _outermost(self, elements: Iterable[Element]) -> list[Element]:
        """Return the elements that are not nested inside any of the others, in document order."""
        roots: list[Element] = []
        for element in sorted(elements, key=lambda el: el.number):
            if not roots or not self._holds(roots[-1], element):
                roots.append(element)
        return roots

    def _belongs_with(self, part: Element, peak: Element, min_share: float) -> bool:
        keys = [(el.tag, el.attributes.get("class")) for el in (part, peak)]
        is_similar = (
            keys[0] == keys[1]
            and (keys[0][1] or part.tag == "section")
            and part.parent is peak.parent
        )
        return (
            bool(is_similar)
            or self.density_sum[part.number]
            >= min_share * self.density_sum[peak.number]
        )

    def _title_before(self, part: Element) -> list[Element]:
        """Return the nearest headline before ``part``, unless ``part`` already contains one.

        Headlines are too short to meet the density threshold. One in a separate menu is the site name and is skipped.
        """
        if any(el.tag == "h1" for el in self._subtree(part)):
            return []
        preceding = (
            el for el in self.elements[: part.number] if not self._holds(el, part)
        )
        headlines = (
            el
            for el in preceding
            if el.tag == "h1" or (el.tag in HEADING_TAGS and el.parent is part.parent)
        )
        titles = (
            el
            for el in headlines
            if self._holds(el.parent, part) or not self._is_menu(el.parent)
        )
        return [el for el in titles if self._plain_chars(el)][-1:]

    def _marked_as_furniture(
        self, own_chars: Sequence[int], in_link: Sequence[bool]
    ) -> list[bool]:
        """Flag the elements whose markup identifies them as boilerplate.

        Wrappers of the main element, or of a headline and most of the text, are exempt from the heuristic checks.
        Headlines are the page's highest-level headings. An article containing all of them counts as a main element.
        """
        text_chars = self._totals(
            [0 if linked else n for n, linked in zip(own_chars, in_link)]
        )
        comments = set(self._discussion())
        headline_tag = min(
            (
                el.tag
                for el in self.elements
                if el.tag in HEADING_TAGS and el not in comments
            ),
            default="",
        )
        headlines = self._totals(
            [el.tag == headline_tag and el not in comments for el in self.elements]
        )
        has_all_headlines = [0 < n == headlines[0] for n in headlines]
        mains = self._totals(
            [
                _is_main(el) or (el.tag == "article" and has_all_headlines[el.number])
                for el in self.elements
            ]
        )
        is_wrapper = [
            main or (headline and 2 * n > text_chars[0])
            for main, headline, n in zip(mains, headlines, text_chars)
        ]
        within_article = self._inherited(
            [_is_marked_as_content(el) for el in self.elements]
        )
        return [
            _is_boilerplate(el)
            or (
                not is_exempt
                and (el in comments or _is_likely_boilerplate(el, in_article))
            )
            for el, is_exempt, in_article in zip(
                self.elements, is_wrapper, within_article
            )
        ]

    def _discussion(self) -> Iterator[Element]:
        """Yield headings like "3 Comments" and their posts. One followed by a paragraph is a regular subheading."""
        comment_headings = {el for el in self.elements if _is_comments_heading(el)}
        for parent in {el.parent for el in comment_headings}:
            heading = None
            for child in parent.children:
                if isinstance(child, str):
                    continue
                if heading and child.tag in _POST_TAGS:
                    yield from (heading, child)
                else:
                    heading = child if child in comment_headings else None

    def _is_menu(self, element: Element) -> bool:
        idx = element.number
        is_list = element.tag in CONTAINER_TAGS or element.tag in ("ul", "ol")
        link_chars, total_chars = (
            chars[idx] - self.furniture_chars[idx]
            for chars in (self.link_chars, self.chars)
        )
        return (
            is_list
            and self.links[idx] >= _MENU_LINKS
            and link_chars > _MENU_LINK_SHARE * total_chars
        )

    def _plain_chars(self, element: Element) -> int:
        return self.chars[element.number] - self.link_chars[element.number]

    def _holds(self, outer: Element, inner: Element) -> bool:
        return outer.number <= inner.number <= outer.number + self.tags[outer.number]

    def _subtree(self, element: Element) -> Sequence[Element]:
        return self.elements[
            element.number : element.number + self.tags[element.number] + 1
        ]

    def _totals(self, values: Sequence[int]) -> list[int]:
        """Sum ``values`` over each element's subtree."""
        totals = list(values)
        for element in reversed(self.elements[1:]):
            totals[element.parent.number] += totals[element.number]
        return totals

    def _inherited(self, flags: Sequence[bool]) -> list[bool]:
        """Propagate ``flags`` from each flagged element to all of its descendants."""
        flags = list(flags)
        for element in self.elements[1:]:
            flags[element.number] = (
                flags[element.number] or flags[element.parent.number]
            )
        return flags


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _is_container(element: Element) -> bool:
    """Return whether the element is a container. Custom and inline elements qualify if a child is a text block."""
    if element.tag in BLOCK_TAGS:
        return element.tag in CONTAINER_TAGS
    return any(
        isinstance(child, Element) and child.tag in _TEXT_BLOCK_TAGS
        for child in element.children
    )


def _is_headline_link(element: Element) -> bool:
    is_in_headline = element.tag == "a" and element.parent.tag == "h1"
    return is_in_headline and not _HOMEPAGE_URL.fullmatch(
        element.attributes.get("href") or ""
    )


def _is_comments_heading(element: Element) -> bool:
    if element.tag not in HEADING_TAGS or element.tag == "h1":
        return False
    return bool(
        _COMMENTS_HEADING.fullmatch(
            "".join(child for child in element.children if isinstance(child, str))
        )
    )


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _is_marked_as_content(element: Element) -> bool:
    return element.tag == "article" or _is_main(element)


def _is_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style") or ""
    )
    return (
        element.tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or bool(is_hidden)
    )


def _is_likely_boilerplate(element: Element, within_article: bool) -> bool:
    """Match boilerplate keywords. Headings and article headers are exempt; inline elements only match ad keywords."""
    if element.tag in HEADING_TAGS or not (
        element.attributes or element.tag in ("form", "header")
    ):
        return False
    names = " ".join(
        element.attributes.get(attribute) or ""
        for attribute in ("class", "id", "itemprop")
    )
    label = (element.attributes.get("aria-label") or "").lower()
    words = {
        element.tag,
        label,
        *map(str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))),
    }
    if element.tag not in BLOCK_TAGS:
        return not words.isdisjoint(_ADVERT_WORDS)
    is_page_header = (
        "header" in words and not within_article and words.isdisjoint(_ARTICLE_WORDS)
    )
    return (
        element.tag == "form"
        or is_page_header
        or not words.isdisjoint(_BOILERPLATE_WORDS)
    )
