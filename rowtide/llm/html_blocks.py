"""Parse HTML into text blocks annotated with their structural context."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# HTML tags grouped by role.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_PARAGRAPH_TAGS = _HEADINGS | frozenset(
    "blockquote dd dl dt figcaption figure hgroup li ol p pre ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe noframes noscript object script select style svg template
    textarea title video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Maps a start tag to the open elements it implicitly closes (their end tags are optional).
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in roles, classes and ids that indicate boilerplate or main content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    discussion foot footer gdpr header login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply respond responses search
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
# Class prefixes that describe a state or topic, as in "has-sidebar" or "tag-cookies".
_QUALIFIERS = frozenset("category has is no tag with without".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Character references far outside the Unicode range, which can exceed Python's int digit limit.
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,}")
_IMPLIED_END_DEPTH = 16
# Maximum number of ancestor containers and regions inspected per block.
MAX_NESTING = 32


@dataclass(eq=False)
class Region:
    """An element marked up as boilerplate or main content."""

    name: str
    outer: Region | None
    holds_main: bool = False


class Block(NamedTuple):
    """A text block with its innermost boilerplate (``furniture``) and content regions.

    ``heading`` is the heading level, or 0. ``boxes`` holds ancestor container ids, outermost first.
    ``kind`` is empty for paragraph text; otherwise it is the element's tag and class.
    """

    text: str
    link_density: float
    heading: int
    boxes: tuple[int, ...]
    kind: str
    furniture: Region | None
    content: Region | None

    @property
    def family(self) -> tuple:
        """Grouping key shared by sibling blocks."""
        return self.boxes[-1:], self.kind


class _Element(NamedTuple):
    tag: str = ""
    is_unseen: bool = False
    is_link: bool = False
    heading: int = 0
    inner_boxes: tuple[int, ...] = (0,)
    boxes: tuple[int, ...] = (0,)
    kind: str = ""
    furniture: Region | None = None
    content: Region | None = None


@lru_cache(maxsize=4096)
def _classify_attribute_names(names: str) -> tuple[str | None, bool]:
    """Return the first boilerplate keyword in ``names`` and whether any name indicates content."""
    boilerplate_word, is_content = None, False
    for name in names.split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if words and words[0] not in _QUALIFIERS:
            has_content_word = not _CONTENT_WORDS.isdisjoint(words)
            is_content |= has_content_word
            for word in words:
                if word in _BOILERPLATE_WORDS and not (
                    has_content_word and word == "header"
                ):
                    boilerplate_word = boilerplate_word or word
    return boilerplate_word, is_content


class _BlockParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, _Element]] = []
        self._after_break = False
        self._boxes = count(1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            if self._after_break:
                self._end_block()
            self.handle_data(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self._end_implied(tag)
            if not self._open[-1].is_unseen:
                self._end_block()
        elif tag == "a":
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def _end_implied(self, tag: str) -> None:
        for element in self._open[:-_IMPLIED_END_DEPTH:-1]:
            if element.tag in ("p", "title") or element.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.handle_endtag(element.tag)
            elif element.tag in _BLOCK_TAGS or element.tag in _INVISIBLE_TAGS:
                return

    def _element(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        _, is_hidden, is_link, heading, inner_path, path, kind, boilerplate, content = (
            self._open[-1]
        )
        boilerplate_name, has_content_word = None, False
        if attrs and tag not in ("html", "body"):
            is_hidden |= "hidden" in attrs or bool(
                _HIDDEN_STYLE.search(attrs.get("style") or "")
            )
            # Ignore heading ids, which just repeat the heading text.
            attr_keys = ["role", "class", "itemprop"] + ["id"] * (tag not in _HEADINGS)
            boilerplate_name, has_content_word = _classify_attribute_names(
                " ".join(attrs.get(key) or "" for key in attr_keys)
            )
        is_main = tag == "main" or attrs.get("role") == "main"
        if tag in _BOILERPLATE_TAGS and not boilerplate_name:
            boilerplate_name = tag
        if boilerplate_name and not (boilerplate_name == "header" and content):
            boilerplate = Region(boilerplate_name, boilerplate)
        if is_main or tag == "article":
            content = Region("main" if is_main else tag, content)
        elif has_content_word and not boilerplate_name and tag in _BLOCK_TAGS:
            content = Region("named", content)
        if boilerplate and is_main:
            boilerplate.holds_main = True
        if tag in _HEADINGS:
            heading = int(tag[1])
        if tag in _BLOCK_TAGS:
            path, kind = inner_path, ""
            # Treat list and blockquote items as siblings of the surrounding paragraphs.
            if tag not in _PARAGRAPH_TAGS:
                inner_path = (*inner_path[-MAX_NESTING:], next(self._boxes))
                kind = f"{tag}.{attrs.get('class')}"
        is_hidden |= tag in _INVISIBLE_TAGS
        is_link |= tag == "a" and "href" in attrs
        return _Element(
            tag,
            is_hidden,
            is_link,
            heading,
            inner_path,
            path,
            kind,
            boilerplate,
            content,
        )

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while True:
                closed_tag = self._open.pop().tag
                self._open_tags[closed_tag] -= 1
                if closed_tag == tag:
                    break
        if tag in _BLOCK_TAGS and not self._open[-1].is_unseen:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._pieces.append((data, self._open[-1]))
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if text := " ".join("".join(data for data, _ in fragments).split()):
            lengths = [len(data.strip()) for data, _ in fragments]
            link_chars = sum(
                n for n, (_, element) in zip(lengths, fragments) if element.is_link
            )
            dominant = fragments[lengths.index(max(lengths))][1]
            context = (
                dominant.heading,
                dominant.boxes,
                dominant.kind,
                dominant.furniture,
                dominant.content,
            )
            self.blocks.append(Block(text, link_chars / sum(lengths), *context))

    def close(self) -> None:
        # Don't emit a truncated tag or comment at the end of the page as text.
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            super().close()
        self._end_block()


def parse_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed.

    A block ends at a block-level element or two consecutive ``<br>`` tags. Malformed HTML never
    raises an error.
    """
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHAR_REF.sub("&#65533", html.lstrip("\ufeff")))
    parser.close()
    return parser.blocks
