"""Main content extraction from web pages using line-block text density (Chen, 2010).

Stripping the markup leaves one line per text block, with blank lines in place of layout elements
and boilerplate. The sliding-window sum of line lengths rises sharply where the article begins and
drops to zero where it ends. The text between those points is kept. If the page has a landmark
element (``<article>`` or ``<main>``), it is used to refine the result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelscore.llm.batches import map_values
from panelscore.llm.documents import sanitize_text

# HTML elements grouped by their role in a page.
_HIDDEN_TAGS = set(
    "script style title template noscript svg iframe select textarea button".split()
)
_BOILERPLATE_TAGS = set("nav header footer aside form menu dialog".split())
_LAYOUT_TAGS = set("body main article section div table center".split())
_LANDMARK_TAGS = ("article", "main")
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_OPTIONAL_END_TAGS = set("p li dt dd tr td th".split())
_BLOCK_TAGS = set(
    "br hr pre blockquote ul ol dl figure figcaption caption address summary".split()
)
_BLOCK_TAGS |= _BOILERPLATE_TAGS | _LAYOUT_TAGS | _HEADING_TAGS | _OPTIONAL_END_TAGS
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Blank lines inserted where a container opens or closes. Two adjacent boundaries zero the density.
_LINES_PER_BOUNDARY = 2

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus footer header masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply share sidebar social sponsor sponsored subscribe toolbar""".split()
)
# Names such as "has-sidebar" describe an element's context or topic, not the element itself.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def extract_main_text(
    pages: DataFrame,
    html: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
    window_lines: int = 3,
    threshold_ratio: float = 0.3,
    threshold_chars: int = 240,
) -> DataFrame:
    """Extract the main ``text`` from each full page, with its length in code points as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in page order. Malformed markup is parsed on a best-effort basis. A page that is
    null or has no main content produces an empty string. Duplicate rows are preserved, and empty
    input returns an empty DataFrame.

    Args:
        window_lines: size of the sliding window over line lengths. This many blank lines form a gap.
        threshold_ratio: fraction of the page's largest window sum at which a window counts as dense.
        threshold_chars: window sum that counts as dense on any page. A headline inside a landmark
            is given at least this length.
    """

    def extract_page(page: str) -> str:
        lines = _LineExtractor().strip(page)
        lengths = [
            max(line.running_chars, threshold_chars * line.heads_landmark)
            for line in lines
        ]
        content_range = find_content_range(
            lengths, window_lines, threshold_ratio, threshold_chars
        )
        blocks = [line for line in _prepend_headline(lines, content_range) if line.text]
        return "\n".join(line.text for line in _trim_to_article(blocks))

    def extract_batch(values: pa.Array) -> tuple[list[str], list[int]]:
        texts = [extract_page(page) for page in values.to_pylist()]
        return texts, [len(text) for text in texts]

    return map_values(
        pages, sanitize_text(html), extract_batch, "text string, n_chars long", keep
    )


def find_content_range(
    lengths: Sequence[int],
    window_lines: int,
    threshold_ratio: float,
    threshold_chars: int,
) -> slice:
    """Return the line range covering all dense windows, extended to the nearest gap on each side."""
    if not any(lengths):
        return slice(0)
    sums = np.convolve(lengths, np.ones(window_lines, np.int64))
    dense_windows = np.flatnonzero(
        sums >= min(threshold_ratio * sums.max(), threshold_chars)
    )
    gaps = np.flatnonzero(sums == 0)
    start = gaps[gaps < dense_windows[0]].max(initial=-1) + 1
    return slice(
        start, gaps[gaps > dense_windows[-1]].min(initial=len(sums)) - window_lines + 1
    )


@dataclass
class _BoilerplateCandidate:
    """An element that looks like boilerplate but may turn out to wrap the whole page."""

    is_header: bool
    chars: int = 0
    holds_headline: bool = False

    def wraps_page(self, page_chars: int) -> bool:
        return (
            self.holds_headline and not self.is_header and 2 * self.chars > page_chars
        )


@dataclass(frozen=True)
class _ElementScope:
    """An open element and the parser state that applies to its text."""

    tag: str = ""
    unseen: bool = False
    linked: bool = False
    landmark: str = ""
    furniture: _BoilerplateCandidate | None = None
    container: object | None = None


@dataclass(frozen=True)
class _Line:
    """A text block or a blank line. ``running_chars`` counts the characters outside links."""

    scope: _ElementScope
    text: str = ""
    running_chars: int = 0

    @property
    def heads_landmark(self) -> bool:
        return bool(self.text and self.scope.landmark) and self.scope.tag == "h1"


class _LineExtractor(HTMLParser):
    """Parses a single HTML page into lines."""

    def __init__(self) -> None:
        super().__init__()
        self._scopes = [_ElementScope()]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[_ElementScope, str]] = []
        self._lines: list[_Line] = []

    def strip(self, page: str) -> list[_Line]:
        # The parser fails on unknown marked sections and numeric references with thousands of digits.
        self.feed(_DECIMAL_REFERENCE.sub(r"&#\1", page.replace("<![", "<! [")))
        # A final tag flushes the text. Unlike close(), it discards incomplete markup in linear time.
        self.feed("<br>")
        while len(self._scopes) > 1:
            self._leave()
        self._end_line()

        page_chars = sum(len(line.text) for line in self._lines)

        def is_content(line: _Line) -> bool:
            boilerplate = line.scope.furniture
            return boilerplate is None or boilerplate.wraps_page(page_chars)

        lines = [
            line if is_content(line) else _Line(line.scope) for line in self._lines
        ]
        return _remove_inner_gaps(lines)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _OPTIONAL_END_TAGS and self._scopes[-1].tag == tag:
            self._leave()
        self._mark_border(tag)
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._scopes[-1], dict(attrs)
        markers = _find_boilerplate_markers(tag, attributes)
        boilerplate = (
            _BoilerplateCandidate(is_header="header" in markers)
            if markers
            else parent.furniture
        )
        if tag in ("h1", "main") and parent.furniture:
            parent.furniture.holds_headline = True
            if parent.landmark and parent.furniture.is_header:
                boilerplate = self._furniture_around_landmark()
        is_container = tag in _LANDMARK_TAGS or (
            tag in _LAYOUT_TAGS and not parent.landmark
        )
        self._open_tags[tag] += 1
        self._scopes.append(
            _ElementScope(
                tag,
                parent.unseen or _is_hidden(tag, attributes),
                parent.linked
                or (tag == "a" and "href" in attributes and parent.tag != "h1"),
                tag if tag in _LANDMARK_TAGS else parent.landmark,
                boilerplate,
                object() if is_container and tag != "body" else parent.container,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            self._mark_border(tag)
            return
        while self._leave() != tag:
            pass

    def handle_data(self, data: str) -> None:
        scope = self._scopes[-1]
        if not scope.unseen:
            self._pieces.append((scope, data))
            if scope.furniture:
                scope.furniture.chars += len(data.strip())

    def _furniture_around_landmark(self) -> _BoilerplateCandidate | None:
        """Return the enclosing landmark's boilerplate candidate, if any.

        A headline belongs to its article even when it is nested in that article's header.
        """
        landmark = self._scopes[-1].landmark
        return next(
            scope for scope in reversed(self._scopes) if scope.tag == landmark
        ).furniture

    def _leave(self) -> str:
        closed_scope = self._scopes.pop()
        inner = closed_scope.furniture
        outer = self._scopes[-1].furniture
        if inner and outer and inner is not outer and closed_scope.tag != "h1":
            outer.chars += inner.chars
            outer.holds_headline |= inner.holds_headline
        self._mark_border(closed_scope.tag)
        self._open_tags[closed_scope.tag] -= 1
        return closed_scope.tag

    def _mark_border(self, tag: str) -> None:
        scope = self._scopes[-1]
        if tag in _BLOCK_TAGS and not scope.unseen:
            self._end_line()
            if tag in _LAYOUT_TAGS or tag in _BOILERPLATE_TAGS:
                self._lines += [_Line(scope)] * _LINES_PER_BOUNDARY

    def _end_line(self) -> None:
        fragments, self._pieces = self._pieces, []
        text_scopes = [scope for scope, data in fragments if not data.isspace()]
        if not text_scopes:
            return
        # Remove inline boilerplate, such as a sponsored phrase, from the block.
        scope = max(
            text_scopes, key=lambda s: s.furniture.chars if s.furniture else np.inf
        )
        line_fragments = [
            fragment
            for fragment in fragments
            if fragment[0].furniture is scope.furniture
        ]
        text = " ".join("".join(data for _, data in line_fragments).split())
        link_chars = sum(
            len(" ".join(data.split())) for s, data in line_fragments if s.linked
        )
        if self._open_tags["h1"]:
            scope = replace(scope, tag="h1")
        is_link_list = 3 * link_chars > 2 * len(text.replace(" ", ""))
        # A link list should not count as dense text, nor create a gap inside a landmark.
        content_chars = (
            int(bool(scope.landmark)) if is_link_list else len(text) - link_chars
        )
        self._lines.append(_Line(scope, text, content_chars))


def _remove_inner_gaps(lines: list[_Line]) -> list[_Line]:
    """Remove blank lines, such as those left by ads or images, between blocks of one container."""
    result: list[_Line] = []
    last_text_end, container = 0, None
    for line in lines:
        if line.text and container and line.scope.container is container:
            del result[last_text_end:]
        result.append(line)
        if line.text:
            last_text_end = len(result)
            container = line.scope.container
    return result


def _prepend_headline(lines: list[_Line], content_range: slice) -> list[_Line]:
    """Return the content lines, prepending the nearest preceding headline if they have none."""
    headlines = [
        line
        for line in lines[: content_range.stop]
        if line.text and line.scope.tag == "h1"
    ]
    has_headline = any(line.scope.tag == "h1" for line in lines[content_range])
    return (
        lines[content_range] if has_headline else headlines[-1:] + lines[content_range]
    )


def _trim_to_article(lines: list[_Line]) -> list[_Line]:
    """Keep only a landmark's lines if it has a headline or over a third of the non-link text."""
    for landmark in _LANDMARK_TAGS:
        landmark_lines = [line for line in lines if line.scope.landmark == landmark]
        has_headline = any(line.heads_landmark for line in landmark_lines)
        if has_headline or 3 * _count_non_link_chars(
            landmark_lines
        ) > _count_non_link_chars(lines):
            return landmark_lines
    return lines


def _count_non_link_chars(lines: Sequence[_Line]) -> int:
    return sum(line.running_chars for line in lines)


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or bool(style and _HIDDEN_STYLE.search(style))
    )


def _find_boilerplate_markers(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Return the tag or attribute keywords that mark an element as boilerplate, if any."""
    if (
        not attributes
        or tag in _BOILERPLATE_TAGS
        or tag in ("html", "body", "main", "h1")
    ):
        return {tag} & _BOILERPLATE_TAGS
    # Ignore heading ids, which are usually generated from the heading text.
    attr_names = ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    attr_text = _DESCRIPTIVE_NAME.sub(
        "", " ".join(attributes.get(name) or "" for name in attr_names)
    )
    return {
        word.lower() for word in _NAME_WORD.findall(attr_text)
    } & _BOILERPLATE_KEYWORDS
