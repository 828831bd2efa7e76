"""Extract the main text of web pages using the line block distribution algorithm.

Stripping the markup turns a page into a list of lines, with blank lines between layout regions. Text density is the
sum of line lengths over a sliding window. The main content runs from the first density spike to the point where the
density drops to zero after the last spike (Chen Xin, "General web page text extraction based on the line block
distribution function", 2010). Spikes in regions unrelated to the largest segment, such as a long comment, are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from html import unescape
from itertools import accumulate, batched
from operator import attrgetter
from string import digits
from typing import NamedTuple

from pyspark.sql import DataFrame

from gridload.llm.runtime import Columns, with_text_metrics

_MARKUP = re.compile(
    r"""< (?: !-- .*? (?: --> | \Z )
        | (script|style|title|textarea|noscript|iframe) (?=[\s/>]) .*? (?: </\1\s*> | \Z )
        | (/?) ([a-z][^\s/>]*) ( (?: [^>=]++ | =\s*"[^"]*" | =\s*'[^']*' | = )*+ ) >?
        | [!?/] [^>]* >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{20,};?")


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


_REGION_TAGS = _name_set(
    "article aside body center div footer form header main nav section td"
)
_SUBHEADING_TAGS = _name_set("h2 h3 h4 h5 h6")
_PROSE_TAGS = _name_set("blockquote h1 p pre") | _SUBHEADING_TAGS
_OTHER_BLOCK_TAGS = _name_set(
    "address br caption dd details dialog dl dt fieldset figcaption figure hr li menu ol summary table th tr ul"
)
_BLOCK_TAGS = _REGION_TAGS | _PROSE_TAGS | _OTHER_BLOCK_TAGS
_VOID_TAGS = _name_set("area base br col embed hr img input link meta source track wbr")
_CLOSED_BY_SIBLING = _name_set("a dd dt li option td th tr")

# Tags and class, id or role keywords that identify boilerplate.
_BOILERPLATE_TAGS = _name_set(
    "aside audio button canvas dialog footer form menu nav object select svg template video"
)
_BOILERPLATE_WORDS = _name_set(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related replies reply share sharing
    side sidebar signup social sponsor sponsored subscribe toolbar topbar widget"""
)
# A class such as `has-sidebar` describes a wrapper of the article, not a sidebar.
_QUALIFIERS = _name_set("category has no tag with without")
# A `post-header` holds the article's title, not the site's.
_ARTICLE_WORDS = _name_set("article entry post story")
# Headings that identify their container as boilerplate.
_BOILERPLATE_HEADING = re.compile(
    r"""[\W\d]* (?: (?:readers?\W*|user\ )?comments? | replies | leave\ a\ (?:comment|reply)
        | kommentare? | commentaires? | comentarios? | related\ (?:articles|posts|stories) | advertisement ) [\W\d]*""",
    re.IGNORECASE | re.VERBOSE,
)

# Content levels: how specifically the semantic markup identifies a line as main content.
_UNMARKED, _IN_MAIN, _IN_ARTICLE = range(3)


@dataclass(frozen=True)
class LineBlockConfig:
    """Thresholds for main text extraction.

    A segment qualifies as content when its density over `window` lines reaches `surge_chars`, or the peak of the
    largest segment if that is lower. It also needs `min_share` of the largest segment's text, regardless of its peak.
    If the page marks up its article, text outside the article is weighted by `outside_weight`.
    """

    window: int = 3
    surge_chars: int = 160
    min_share: float = 0.2
    outside_weight: float = 0.05
    max_link_share: float = 0.6


def extract_main_text(
    pages: DataFrame, settings: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add or replace the `text` column with the main text extracted from `html`. Does not shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Null, empty and boilerplate-only pages produce an empty string. Malformed HTML is parsed on a best-effort basis.
    Duplicate rows are preserved.
    """
    return with_text_metrics(
        pages, "html", partial(_extract_text_batch, settings=settings), "text string"
    )


def _extract_text_batch(pages: Sequence[bytes], settings: LineBlockConfig) -> Columns:
    return {
        "text": [
            extract_page_text(page.decode(errors="replace"), settings) for page in pages
        ]
    }


def extract_page_text(html: str, settings: LineBlockConfig = LineBlockConfig()) -> str:
    """Return a page's text from the first content segment, or a title just before it, through the last one."""
    lines = _LineParser(settings).lines(html)
    level = _select_content_level(lines)
    lengths = (
        len(line.text) * (1 if line.mark >= level else settings.outside_weight)
        for line in lines
    )
    prefix_sums = [0, *accumulate(lengths)]
    densities = [
        right - left
        for left, right in zip(
            prefix_sums, prefix_sums[settings.window :], strict=False
        )
    ]
    boundaries = [
        i
        for i in range(1, len(densities))
        if bool(densities[i]) != bool(densities[i - 1])
    ]
    segments = [
        _DensitySegment(
            [line for line in lines[start:end] if line.text],
            max(densities[start:end]),
            sum(densities[start:end]),
        )
        for start, end in batched(boundaries, 2)
    ]
    if not segments:
        return ""
    content_indices = _select_content_segments(segments, settings)
    first, last = content_indices[0], content_indices[-1]
    if (
        first
        and not _has_title(segments[first].lines)
        and _has_title(segments[first - 1].lines, min(level, _IN_MAIN))
    ):
        first -= 1
    return "\n".join(
        line.text for segment in segments[first : last + 1] for line in segment.lines
    )


@dataclass(eq=False, slots=True)
class _Region:
    """An element that contains blocks. Regions with the same path of tags, classes and ids share a `kind`."""

    parent: _Region | None = None
    kind: int = 0

    def is_akin(self, other: _Region) -> bool:
        return self.kind == other.kind or self.parent is other or other.parent is self


class _Line(NamedTuple):
    text: str = ""
    mark: int = _UNMARKED
    region: _Region | None = None
    is_prose: bool = False
    is_title: bool = False


class _DensitySegment(NamedTuple):
    """A run of lines with nonzero text density, all in the same region."""

    lines: list[_Line]
    peak: float
    bulk: float

    @property
    def region(self) -> _Region:
        return self.lines[0].region


def _select_content_level(lines: Sequence[_Line]) -> int:
    """Choose the content level. Articles with no title and at most half of the main text are treated as teasers."""
    main_chars, article_chars = (
        sum(len(line.text) for line in lines if line.mark == level)
        for level in (_IN_MAIN, _IN_ARTICLE)
    )
    if article_chars > main_chars or _has_title(lines, _IN_ARTICLE):
        return _IN_ARTICLE
    return _IN_MAIN if main_chars else _UNMARKED


def _has_title(lines: Sequence[_Line], min_level: int = _UNMARKED) -> bool:
    return any(line.is_title and line.mark >= min_level for line in lines)


def _select_content_segments(
    segments: Sequence[_DensitySegment], settings: LineBlockConfig
) -> list[int]:
    """Return the indices of content segments, including prose split from the largest one by a nested container."""
    largest = max(segments, key=attrgetter("bulk"))
    min_peak = min(settings.surge_chars, largest.peak)
    min_total = settings.min_share * largest.bulk

    def is_content(segment: _DensitySegment) -> bool:
        if segment.region is largest.region and any(
            line.is_prose for line in segment.lines
        ):
            return True
        return (
            segment.peak >= min_peak
            and segment.bulk >= min_total
            and segment.region.is_akin(largest.region)
        )

    return [i for i, segment in enumerate(segments) if is_content(segment)]


@dataclass(slots=True)
class _Element:
    tag: str
    attributes: str = ""
    # Tag of the outermost element that marks this one as boilerplate, if any.
    furniture: str | None = None
    mark: int = _UNMARKED
    texts_before: int = 0
    in_link: bool = False
    in_prose: bool = False
    holds_blocks: bool = False


class _LineParser:
    """Parses a page into one line per text block, with `window` blank lines at each region boundary."""

    def __init__(self, settings: LineBlockConfig) -> None:
        self._settings = settings
        self._gap = [_Line()] * settings.window
        self._lines = list(self._gap)
        self._open = [_Element("")]
        self._open_tags = Counter()
        self._pending, self._link_chars = [], 0
        self._region, self._texts = _Region(), 0

    def lines(self, html: str) -> list[_Line]:
        parts = _MARKUP.split(html)
        self._text(parts[0])
        for is_closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            if is_closing:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._end_line()
        return self._lines + self._gap

    def _text(self, text: str) -> None:
        current = self._open[-1]
        if not current.furniture:
            self._pending.append(
                unescape(_OVERLONG_REFERENCE.sub("&#xFFFD;", text))
                if "&" in text
                else text
            )
            self._link_chars += len(text.strip()) if current.in_link else 0

    def _end_line(self) -> None:
        if self._pending:
            text = " ".join("".join(self._pending).split())
            current = self._open[-1]
            is_menu = (
                not current.in_prose
                and self._link_chars > self._settings.max_link_share * len(text)
            )
            if current.tag in _SUBHEADING_TAGS and self._announces_furniture(
                text, container := self._open[-2]
            ):
                container.furniture = container.tag
            elif text and not is_menu:
                self._lines.append(
                    _Line(
                        text,
                        current.mark,
                        self._region,
                        current.in_prose,
                        self._open_tags["h1"] > 0,
                    )
                )
                self._texts += 1
            self._pending, self._link_chars = [], 0

    def _announces_furniture(self, heading: str, container: _Element) -> bool:
        starts_container = (
            container.tag in ("div", "section", "td")
            and container.texts_before == self._texts
        )
        return starts_container and _BOILERPLATE_HEADING.fullmatch(heading) is not None

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _CLOSED_BY_SIBLING and self._open[-1].tag == tag:
            self._close(tag)
        if tag == "br":
            self._end_line()
        elif tag in _BLOCK_TAGS:
            current = self._open[-1]
            if current.tag in _REGION_TAGS and not (
                current.holds_blocks or current.mark or current.furniture
            ):
                self._begin_region(current)
            self._close("p")
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and tag not in _BLOCK_TAGS
            and tag != "a"
        ):
            return
        parent = self._open[-1]
        element = _Element(
            tag,
            attributes,
            _classify_boilerplate(tag, attributes, parent),
            parent.mark,
            self._texts,
        )
        element.in_link, element.in_prose = (
            parent.in_link or tag == "a",
            parent.in_prose or tag in _PROSE_TAGS,
        )
        if (
            not element.furniture
            and (level := _get_content_level(tag, attributes)) > parent.mark
        ):
            self._end_line()
            self._begin_region(element)
            element.mark = level
        self._open.append(element)
        self._open_tags[tag] += 1

    def _begin_region(self, element: _Element) -> None:
        element.holds_blocks = True
        self._lines += self._gap
        self._region = _Region(
            self._region,
            hash((self._region.kind, element.tag, _get_style_key(element.attributes))),
        )

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS or self._open[-1].holds_blocks:
                self._end_line()
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.holds_blocks:
                self._lines += self._gap
                self._region = self._region.parent
            if closed.tag == tag:
                break


def _get_content_level(tag: str, attributes: str) -> int:
    roles = tag, _infer_role(attributes)
    return (
        _IN_ARTICLE
        if "article" in roles
        else _IN_MAIN if "main" in roles else _UNMARKED
    )


def _classify_boilerplate(tag: str, attributes: str, parent: _Element) -> str | None:
    """Return the tag that marks this element as boilerplate, or None.

    `main` is never boilerplate. Neither is an article inside a form, since some sites wrap the whole page in one.
    """
    if (
        tag in ("html", "body", "main")
        or tag == "article"
        and parent.furniture == "form"
    ):
        return None
    role = "header" if tag == "header" else _infer_role(attributes)
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or role == "furniture"
        or role == "header"
        and not parent.mark
    )
    return parent.furniture or (tag if is_boilerplate else None)


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }


@lru_cache(maxsize=4096)
def _get_style_key(attributes: str) -> tuple[str, ...]:
    """Return the key shared by sections of one article: the first class and the id without trailing digits."""
    values = _parse_attributes(attributes)
    return *values.get("class", "").split()[:1], values.get("id", "").rstrip(digits)


@lru_cache(maxsize=4096)
def _infer_role(attributes: str) -> str | None:
    """Infer an element's role from its attributes: `main`, `article`, `header`, `furniture` (boilerplate) or None."""
    values = _parse_attributes(attributes)
    if values.get("itemprop") == "articlebody":
        return "article"
    if values.get("role") in ("main", "article"):
        return values["role"]
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return "furniture"
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    token_sets = [set(re.findall("[a-z]+", name)) for name in names]
    words = set().union(*(tokens for tokens in token_sets if not tokens & _QUALIFIERS))
    if words & _BOILERPLATE_WORDS:
        return "furniture"
    return "header" if "header" in words and not words & _ARTICLE_WORDS else None
