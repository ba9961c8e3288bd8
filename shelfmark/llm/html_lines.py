"""Extract text lines from an HTML page, with per-line features derived from the markup."""

import re
import zlib
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# Tags grouped by role. Any other tag is treated as a block element and starts a new line.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    """a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt
    ruby s samp small span strike strong sub sup time tt u var""".split()
)
HIDDEN_TAGS = set(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
# Keywords in a class, id or role attribute that indicate menus, notices, ads, comments, etc.
BOILERPLATE_KEYWORDS = set(
    """ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr
    header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to any open <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Auto-generated names such as "c3ad9f" can match a keyword by accident.
_GENERATED_NAME_PATTERN = re.compile(r"(?<![^\W_])[A-Za-z]*\d+[A-Za-z][^\W_]*")
_TRUNCATED_MARKUP_PATTERN = re.compile("<[!/A-Za-z]")
_OVERSIZED_CHARREF_PATTERN = re.compile("&#[0-9]{1000,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Line(NamedTuple):
    """A line of visible text. ``path`` is a hash of its ancestors' tags and classes. ``joint`` is
    the depth of the lowest common ancestor of this line and the previous one."""

    text: str
    path: int
    joint: int
    is_headline: bool
    is_prose: bool
    is_link: bool
    is_furniture: bool = False
    in_article: bool = False


class _Element(NamedTuple):
    tag: str
    role: str
    path: int
    first_line: int
    # Stack index of the innermost block element: either this element or an ancestor.
    block: int


def extract_visible_lines(html: str) -> list[Line]:
    """Return the visible lines in page order, with entities decoded and whitespace collapsed."""
    parser = _LineParser()
    # HTMLParser fails on unknown marked sections and character references with thousands of digits.
    parser.feed(
        _OVERSIZED_CHARREF_PATTERN.sub(
            "\ufffd", html.removeprefix("\ufeff").replace("<![", "<!")
        )
    )
    if not _TRUNCATED_MARKUP_PATTERN.match(parser.rawdata):
        parser.close()
    return parser.marked_lines()


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._stack = [_Element("", "block", 0, 0, 0)]
        self._open: Counter[str] = Counter()
        self._roles: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = self._joint = 0
        self._lines: list[Line] = []
        self._spans: dict[str, list[tuple[int, int]]] = {
            "furniture": [],
            "article": [],
            "main": [],
        }

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_line()
            return
        if tag not in INLINE_TAGS and tag not in HIDDEN_TAGS:
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (block := self._block()).tag == "p" or block.tag in tags_to_close:
                self._close_from(block.block)
        attributes = {name: value or "" for name, value in attrs}
        role = self._role(tag, attributes)
        parent = self._stack[-1]
        path_hash, block = parent.path, parent.block
        if role not in ("inline", "unseen"):
            self._end_line()
            path_hash = zlib.crc32(
                f"/{tag}.{attributes.get('class', '')}".encode(), path_hash
            )
            block = len(self._stack)
        self._stack.append(_Element(tag, role, path_hash, len(self._lines), block))
        self._open[tag] += 1
        self._roles[role] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            depths = reversed(range(len(self._stack)))
            self._close_from(
                next(depth for depth in depths if self._stack[depth].tag == tag)
            )
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._roles["unseen"] and not self._roles["hidden"]:
            self._parts.append(data)
            self._linked += len(data.strip()) if self._open["a"] else 0

    def marked_lines(self) -> list[Line]:
        """Close all open elements and return the lines with boilerplate and article flags set."""
        self._end_line()
        self._close_from(1)
        lines, spans = self._lines, self._spans
        offsets = list(accumulate((len(line.text) for line in lines), initial=0))
        main_starts = {start for start, _ in spans["main"]}
        starts_content = (
            line.is_headline or i in main_starts for i, line in enumerate(lines)
        )
        cum_content_starts = list(accumulate(starts_content, initial=0))

        def has_content_start(start: int, end: int) -> bool:
            return cum_content_starts[end] > cum_content_starts[start]

        def is_page_wrapper(start: int, end: int) -> bool:
            """Check whether a span wraps the page, e.g. an outer form or a "has-sidebar" layout."""
            return (
                has_content_start(start, end)
                and 2 * (offsets[end] - offsets[start]) > offsets[-1]
            )

        boilerplate_mask = _spans_to_mask(
            [span for span in spans["furniture"] if not is_page_wrapper(*span)], lines
        )
        if all(boilerplate_mask):
            boilerplate_mask = _spans_to_mask(
                [x for x in spans["furniture"] if not has_content_start(*x)], lines
            )
        cum_content_lines = list(
            accumulate(
                (not is_boilerplate for is_boilerplate in boilerplate_mask), initial=0
            )
        )
        article_spans = [
            (start, end)
            for start, end in spans["article"]
            if cum_content_lines[end] > cum_content_lines[start]
        ]
        article_mask = _spans_to_mask(
            [span for span in article_spans if has_content_start(*span)]
            or article_spans,
            lines,
        )
        return [
            Line(*line[:-2], *flags)
            for line, *flags in zip(lines, boilerplate_mask, article_mask, strict=True)
        ]

    def _role(self, tag: str, attributes: dict[str, str]) -> str:
        if tag in HIDDEN_TAGS or self._roles["unseen"]:
            return "unseen"
        if tag in ("html", "body"):
            return "block"
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        ):
            return "unseen" if tag in INLINE_TAGS else "hidden"
        if tag == "main" or attributes.get("role") == "main":
            return "main"
        boilerplate_matches = {tag} & BOILERPLATE_TAGS
        if attributes and not self._open["pre"] and not self._open["code"]:
            # Ignore id on prose tags, because heading ids are generated from the heading text.
            keys = ("class", "role") if tag in PROSE_TAGS else ("class", "id", "role")
            names = _GENERATED_NAME_PATTERN.sub(
                "", " ".join(attributes.get(key, "") for key in keys)
            )
            boilerplate_matches |= BOILERPLATE_KEYWORDS.intersection(
                map(str.lower, _NAME_PART_PATTERN.findall(names))
            )
        if self._roles["article"] or self._roles["main"]:
            boilerplate_matches.discard("header")
        if boilerplate_matches:
            return "furniture"
        if tag == "article" or attributes.get("itemprop") == "articleBody":
            return "article"
        return "inline" if tag in INLINE_TAGS else "block"

    def _block(self) -> _Element:
        return self._stack[self._stack[-1].block]

    def _close_from(self, depth: int) -> None:
        if self._stack[-1].block >= depth:
            self._end_line()
            self._joint = min(self._joint, self._stack[depth - 1].block)
        while len(self._stack) > depth:
            element = self._stack.pop()
            self._open[element.tag] -= 1
            self._roles[element.role] -= 1
            if element.role in self._spans:
                self._spans[element.role].append((element.first_line, len(self._lines)))

    def _end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            block = self._block()
            is_link = 3 * self._linked > 2 * len(text)
            line = Line(
                text,
                block.path,
                self._joint,
                block.tag == "h1",
                block.tag in PROSE_TAGS,
                is_link,
            )
            self._lines.append(line)
            self._joint = block.block
        self._parts, self._linked = [], 0


def _spans_to_mask(spans: list[tuple[int, int]], lines: list[Line]) -> list[bool]:
    deltas = [0] * (len(lines) + 1)
    for start, end in spans:
        deltas[start] += 1
        deltas[end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]
