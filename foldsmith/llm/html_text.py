"""Main text extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

The standard library's streaming parser splits a page into lines, one per text block, so minified
and pretty-printed pages are treated alike. A line's ratio is its number of non-link characters per
tag. The ratios are smoothed with a Gaussian kernel and thresholded into sparse and dense lines. The
content region is the innermost container with most of the dense text. The whole region is
extracted, so short paragraphs and headings are retained.

Markup that indicates boilerplate only lowers the weight of its lines. The clustering still decides
whether they are removed: an element flagged as boilerplate is kept if it has a dense line.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import compress, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldsmith.llm.batches import as_binary
from foldsmith.llm.frames import convert_column

# HTML tags grouped by their role in a page.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = set("article body center div form html main section td".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | set(
        """address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer
    header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
    )
)
NON_TEXT_TAGS = set(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form label menu nav".split())
LIST_TAGS = set("dl ol table ul".split())
# Maps a start tag to the open elements that it implicitly closes.
IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_NAMES = set(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply search share
    sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Words that describe an element's position or structure rather than its content.
LAYOUT_NAMES = set(
    """area article bar block body bottom box button buttons container entry form global inner item
    items left link links list main outer page panel post posts primary reader right secondary
    section site slot text thread tools top unit user wrap wrapper""".split()
)
# A class starting with one of these words is a modifier and does not identify the element's role.
MODIFIER_WORDS = {"category", "has", "no", "tag", "with", "without"}

NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")
REGION_SHARE = 0.7
ARTICLE_WEIGHT = 6
MENU_LINK_SHARE = 0.7
MENU_ITEMS = 3
# Line weights for elements whose markup fully or partially matches boilerplate, respectively.
FURNITURE_WEIGHT, DOUBTFUL_WEIGHT = 0.1, 0.9
# Minimum share of a page's text for an element to count as a layout wrapper: the first applies if
# it contains a headline, the second if the page has no headline outside boilerplate.
HEADED_LAYOUT_SHARE, LAYOUT_SHARE = 0.5, 0.8


def extract_main_text(
    pages: DataFrame, *, smoothing: float = 1.0, html_column: str = "html"
) -> DataFrame:
    """Replace the HTML column with each page's main ``text``, as extracted by :func:`main_text`.

    Null pages, empty pages and pages without content yield an empty string. Long and malformed
    pages are parsed in full. Rows are processed independently, so duplicates and nulls in other
    columns are preserved. An existing ``text`` column is overwritten.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")

    def extract_batch(html_array: pa.Array) -> list[pa.Array]:
        sources = (
            page.decode("utf-8", "replace")
            for page in as_binary(html_array).to_pylist()
        )
        return [
            pa.array([main_text(source, smoothing) for source in sources], pa.string())
        ]

    return convert_column(pages, html_column, extract_batch, "text string")


def main_text(html: str, smoothing: float = 1.0) -> str:
    """Return the content region's blocks in page order, one per line, with whitespace collapsed.

    ``smoothing`` is the standard deviation of the Gaussian kernel, in lines. If no single container
    dominates, their common parent is used as the region.
    """
    parser = _PageParser()
    parser.feed(OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    lines = parser.lines
    weights = np.array([line.weight for line in lines])
    ratios = weights * np.log1p(
        [line.plain_characters / max(line.tags, 1) for line in lines]
    )
    if not ratios[weights > FURNITURE_WEIGHT].any():
        return ""
    smoothed = weights * gaussian_smooth(ratios, smoothing) * (ratios > 0)
    for i in np.flatnonzero(smoothed > density_threshold(smoothed)):
        lines[i].dense = True
    region = _find_content_region(
        parser.elements, lines, [line for line in lines if line.dense]
    )
    return "\n".join(line.text for line in _select_region_lines(lines, region))


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve ``values`` with a Gaussian kernel, padding both ends with the edge values."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    padded = values.take(np.arange(-radius, len(values) + radius), mode="clip")
    return np.convolve(padded, kernel / kernel.sum(), "valid")


def density_threshold(values: np.ndarray) -> float:
    """Return the boundary of the optimal 2-means clustering with the sparse centroid at zero."""
    cluster_sizes = np.arange(1, len(values) + 1)
    centroids = np.cumsum(np.sort(values)[::-1]) / cluster_sizes
    return centroids[np.argmax(cluster_sizes * centroids**2)] / 2


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element spanning the lines from ``first_line`` to ``end_line`` (exclusive).

    ``weight`` is derived from the element's own markup. ``named`` is the lowest-weight element
    among itself and its ancestors.
    """

    tag: str
    classes: str = ""
    parent: _Element | None = None
    weight: float = 1.0
    in_article: bool = False
    first_line: int = 0
    end_line: int = 0
    hidden: bool = False
    named: _Element | None = None
    listing: _Element | None = None
    characters: float = 0


@dataclass(slots=True)
class _Line:
    """A text block and the number of tags seen since the previous block.

    ``inline_weight`` is lowered only if all of the text is inside inline boilerplate elements.
    """

    text: str
    tags: int
    link_characters: int
    block: _Element
    inline_weight: float
    dense: bool = False

    @property
    def plain_characters(self) -> int:
        return max(len(self.text) - self.link_characters, 0)

    @property
    def weight(self) -> float:
        return min(self.inline_weight, self.block.named.weight)

    @property
    def is_link(self) -> bool:
        is_prose = self.block.tag == "p" or self.block.tag in HEADING_TAGS
        return not is_prose and self.link_characters > MENU_LINK_SHARE * len(self.text)


class _PageParser(HTMLParser):
    """Collects a page's lines and block elements from parser events."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.elements = [_Element("html")]
        self._open = list(self.elements)
        self._blocks = list(self.elements)
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = self._link_characters = self._inline_weight = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            if tag != "br":
                self._close("p")
            while self._blocks[-1].tag in IMPLICIT_CLOSE_RULES.get(tag, ()):
                self._close(self._blocks[-1].tag)
        self._tags += 1
        if tag in VOID_TAGS:
            return
        parent = self._blocks[-1]
        in_article = parent.in_article or tag in ("article", "main")
        attributes = {name: value or "" for name, value in attrs}
        weight = _compute_element_weight(tag, attributes, in_article)
        classes = attributes.get("class", "")
        element = _Element(tag, classes, parent, weight, in_article, len(self.lines))
        enclosing = self._open[-1]
        element.hidden = enclosing.hidden or _is_hidden(tag, attributes)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            element.listing = element if tag in LIST_TAGS else parent.listing
            self._blocks.append(element)
            self.elements.append(element)
        elif enclosing is not parent:
            element.weight = min(weight, enclosing.weight)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCK_TAGS:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.hidden:
            return
        self._parts.append(data)
        if visible_chars := len(data.strip()):
            self._link_characters += visible_chars if self._open_tags["a"] else 0
            weight = 1.0 if element is self._blocks[-1] else element.weight
            self._inline_weight = max(self._inline_weight, weight)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do, where the base class would raise."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self._blocks:
            element.end_line = len(self.lines)
        self._spread_weights()
        for wrapper in self._layout():
            wrapper.weight = 1.0
        self._spread_weights()

    def _spread_weights(self) -> None:
        for element in self.elements:
            inherited = element.parent.named if element.parent else element
            element.named = element if element.weight < inherited.weight else inherited

    def _layout(self) -> Iterator[_Element]:
        """Yield the layout containers that wrap the main content, even if marked as boilerplate."""
        _set_weighted_char_counts(self.elements, ((line, 1) for line in self.lines))
        total_chars = self.elements[0].characters
        headlines = [element for element in self.elements if element.tag == "h1"]
        content_ancestors = _collect_ancestors(
            [e for e in headlines if e.in_article][:1]
        )
        content_ancestors |= _collect_ancestors(
            [e for e in self.elements if e.tag == "main"][:1]
        )
        headline_ancestors = _collect_ancestors(headlines)
        no_content_headline = all(element.named.weight < 1 for element in headlines)
        for element in self.elements:
            min_share = (
                HEADED_LAYOUT_SHARE if element in headline_ancestors else LAYOUT_SHARE
            )
            is_large = element.characters >= min_share * total_chars and (
                element in headline_ancestors or no_content_headline
            )
            if element.tag in CONTAINER_TAGS and (
                is_large or element in content_ancestors
            ):
                yield element

    def _close(self, tag: str) -> None:
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag in BLOCK_TAGS:
                self._end_line()
                self._blocks.pop().end_line = len(self.lines)

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            block_and_weight = (self._blocks[-1], self._inline_weight)
            self.lines.append(
                _Line(text, self._tags, self._link_characters, *block_and_weight)
            )
            self._tags = 0
        self._parts, self._link_characters, self._inline_weight = [], 0, 0


def _collect_ancestors(elements: Iterable[_Element]) -> set[_Element]:
    """Return the given elements and all of their ancestors."""
    ancestors = set()
    for element in elements:
        while element and element not in ancestors:
            ancestors.add(element)
            element = element.parent
    return ancestors


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden or its contents are not rendered as page text."""
    marked_hidden = "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    return tag in NON_TEXT_TAGS or (bool(marked_hidden) and tag not in ("html", "body"))


def _compute_element_weight(
    tag: str, attributes: dict[str, str], in_article: bool
) -> float:
    """Return the weight for an element's text-to-tag ratios, from its tag, class, id and role."""
    if tag in BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return FURNITURE_WEIGHT
    weight = 1.0
    for key in (
        attributes.keys() & {"class", "id", "role"}
        if tag not in ("html", "body")
        else ()
    ):
        for name in attributes[key].split():
            words = [word.lower() for word in NAME_WORD_PATTERN.findall(name)]
            boilerplate_words = BOILERPLATE_NAMES.intersection(words)
            if "header" in words and not in_article:
                boilerplate_words.add("header")
            if not boilerplate_words or words[0] in MODIFIER_WORDS:
                continue
            if LAYOUT_NAMES.issuperset(set(words) - boilerplate_words):
                return FURNITURE_WEIGHT
            # Ignore partial matches in a section or heading id, which is usually a title slug.
            if key != "id" or not (tag == "section" or tag in HEADING_TAGS):
                weight = DOUBTFUL_WEIGHT
    return weight


def _set_weighted_char_counts(
    elements: list[_Element], weighted_lines: Iterable[tuple[_Line, float]]
) -> None:
    """Set each element's ``characters`` to the weighted non-link length of the given lines in it."""
    for element in elements:
        element.characters = 0
    for line, weight in weighted_lines:
        line.block.characters += weight * line.plain_characters
    for element in reversed(elements[1:]):
        element.parent.characters += element.characters


def _find_headline_section(elements: list[_Element]) -> slice:
    """Return the line range of a headline's nearest ancestor with dense text; the largest wins."""
    candidates = []
    for element in elements:
        if element.tag == "h1" and element.named.weight > FURNITURE_WEIGHT:
            while element.parent and not element.characters:
                element = element.parent
            candidates.append(element)
    section = max(
        candidates, key=lambda element: element.characters, default=elements[0]
    )
    return (
        slice(0)
        if section.tag in ("html", "body")
        else slice(section.first_line, section.end_line)
    )


def _find_content_region(
    elements: list[_Element], lines: list[_Line], dense_lines: list[_Line]
) -> _Element:
    """Return the innermost container with most of the dense text, or its enclosing article.

    Text in an article or near the headline is upweighted so it outweighs unmarked user comments.
    """
    _set_weighted_char_counts(
        elements,
        ((line, 1) for line in dense_lines if line.block.tag not in HEADING_TAGS),
    )
    boosted_ids = {id(line) for line in lines[_find_headline_section(elements)]}
    weights = (
        ARTICLE_WEIGHT if line.block.in_article or id(line) in boosted_ids else 1
        for line in dense_lines
    )
    _set_weighted_char_counts(
        elements,
        ((line, line.weight**2 * weight) for line, weight in zip(dense_lines, weights)),
    )
    sibling_counts = Counter(
        (id(e.parent), e.tag, e.classes) for e in elements if e.characters
    )

    min_chars = REGION_SHARE * elements[0].characters
    candidates = [
        e for e in elements if e.characters >= min_chars and e.tag in CONTAINER_TAGS
    ]
    articles = [element for element in candidates if element.tag == "article"]
    # A single line, or one of several dense siblings with the same tag and class, is a fragment.
    standalone = [
        element
        for element in candidates
        if element.end_line - element.first_line > 1
        and sibling_counts[id(element.parent), element.tag, element.classes] < 2
    ]
    return (articles or standalone or candidates)[-1]


def _select_region_lines(lines: list[_Line], region: _Element) -> list[_Line]:
    """Return the region's lines, extended back to a preceding headline unless a menu intervenes.

    Boilerplate elements without a dense line are dropped, as are menus outside the dense line span.
    """
    dense_elements = {line.block.named for line in lines if line.dense}
    groups = [line.block.listing or line.block.parent for line in lines]
    group_sizes = Counter(groups)
    link_counts = Counter(compress(groups, (line.is_link for line in lines)))
    menus = {
        group
        for group, n in link_counts.items()
        if n >= max(MENU_ITEMS, MENU_LINK_SHARE * group_sizes[group])
    }

    def is_menu_link(i: int) -> bool:
        return lines[i].is_link and groups[i] in menus

    def is_content(i: int) -> bool:
        line = lines[i]
        weight_source = lines[i].block.named
        return (line.dense or line.inline_weight == 1) and (
            weight_source.weight == 1 or weight_source in dense_elements
        )

    body_indices = list(filter(is_content, range(region.first_line, region.end_line)))
    if not any(lines[i].block.tag == "h1" for i in body_indices):
        preceding_indices = filter(is_content, reversed(range(region.first_line)))
        lead_indices = list(takewhile(lambda i: not is_menu_link(i), preceding_indices))
        headline_idx = next(
            (i for i in lead_indices if lines[i].block.tag == "h1"), region.first_line
        )
        body_indices = [
            i for i in reversed(lead_indices) if i >= headline_idx
        ] + body_indices
    dense_indices = [i for i in body_indices if lines[i].dense]
    return [
        lines[i]
        for i in body_indices
        if dense_indices[0] < i < dense_indices[-1] or not is_menu_link(i)
    ]
