"""Split an HTML page into leaf blocks: the runs of visible text between block element boundaries.

The page is parsed in one linear pass that, like a browser, tolerates missing and unmatched end tags. A named inline
element that contains whole sentences becomes a separate leaf within its line, since it may be an advert.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby
from typing import NamedTuple

# Block-level elements, which delimit text blocks.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Void elements, which have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as body text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes. Any block-level tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

SENTENCE_ENDS = (".", "!", "?", "。")

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        (script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}>?(.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
      | !--(?:-?>|.*?(?:-->|\Z))
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
# Attributes whose values are used as an element's names.
_NAME_ATTRIBUTES = (
    "class|id|role|itemprop|aria-label|data-component|data-module|data-role|data-testid"
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    rf"""(?:^|\s)({_NAME_ATTRIBUTES})\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_DATA_ATTRIBUTE_PATTERN = re.compile(r"(?<=\s)data-[\w-]++", re.IGNORECASE)
_HIDDEN_PATTERN = re.compile(
    r"""display\s*:\s*none|visibility\s*:\s*hidden|^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])"""
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``names`` holds its space-separated classes, id, role and label, or else its ``data-*`` keys."""

    tag: str
    names: str
    parent: "Element | None"


@dataclass(slots=True)
class Block:
    """A leaf block. ``glue`` is the separator before it: a newline or, within a line, a space or an empty string."""

    text: str
    linked_chars: int
    element: Element
    glue: str
    is_inline: bool


@dataclass(slots=True)
class Page:
    """A parsed page: its elements (parents before children) and its leaf blocks in document order."""

    title: str = ""
    elements: list[Element] = field(default_factory=lambda: [Element("html", "", None)])
    blocks: list[Block] = field(default_factory=list)


class _TextRun(NamedTuple):
    text: str
    linked_chars: int
    inset: Element | None


def _merge_runs(runs: list[_TextRun]) -> list[_TextRun]:
    groups = (
        (element, list(group))
        for element, group in groupby(runs, lambda run: run.inset)
    )
    return [
        _TextRun(
            "".join(run.text for run in group),
            sum(run.linked_chars for run in group),
            element,
        )
        for element, group in groups
    ]


def _split_into_leaves(runs: list[_TextRun]) -> list[_TextRun]:
    """Merge a line's runs, keeping named inline elements separate if they start and end at sentence boundaries."""
    runs, at_sentence_boundary = _merge_runs(runs), True
    last_visible = max((i for i, run in enumerate(runs) if run.text.strip()), default=0)
    for i, run in enumerate(runs):
        visible_text = run.text.strip()
        if run.inset and not (
            at_sentence_boundary
            and (i == last_visible or visible_text.endswith(SENTENCE_ENDS))
        ):
            runs[i] = run._replace(inset=None)
        at_sentence_boundary = (
            visible_text.endswith(SENTENCE_ENDS)
            if visible_text
            else at_sentence_boundary
        )
    return _merge_runs(runs)


def _extract_element_names(tag: str, attributes: str) -> str:
    matches = [
        (attr.lower(), value.strip("\"'").split())
        for attr, value in _NAME_ATTRIBUTE_PATTERN.findall(attributes)
    ]
    names = [
        ("-" if attr == "aria-label" else " ").join(parts)
        for attr, parts in matches
        if parts
    ]
    names = names or _DATA_ATTRIBUTE_PATTERN.findall(attributes)
    return " ".join([*names, tag] if "-" in tag else names)


class _BlockParser:
    def __init__(self) -> None:
        self.page = Page()
        # Stack of open elements: (tag, nearest block element, whether it is invisible, outermost named inline
        # element within that block). The block or inline element may be the open element itself.
        self._open: list[tuple[str, Element, bool, Element | None]] = [
            ("", self.page.elements[0], False, None)
        ]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._runs: list[_TextRun] = []

    def text(self, raw_text: str) -> None:
        _, _, is_invisible, inline_element = self._open[-1]
        if not is_invisible:
            text = unescape(raw_text)
            self._runs.append(
                _TextRun(
                    text, len(text.strip()) if self._depths["a"] else 0, inline_element
                )
            )

    def end_block(self) -> None:
        separator = "\n"
        for raw_text, linked_chars, inline_element in (
            _split_into_leaves(self._runs) if len(self._runs) > 1 else self._runs
        ):
            separator = separator or " " * raw_text[:1].isspace()
            if text := " ".join(raw_text.split()):
                element = inline_element or self._open[-1][1]
                self.page.blocks.append(
                    Block(
                        text,
                        min(linked_chars, len(text)),
                        element,
                        separator,
                        inline_element is not None,
                    )
                )
                separator = " " * raw_text[-1].isspace()
        self._runs = []

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self._open[-1][1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self.end(self._open[-1][1].tag)
        elif tag == "br":
            self.text(" ")
        elif tag == "a":
            self.end(tag)
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        _, element, is_invisible, inline_element = self._open[-1]
        names = (
            _extract_element_names(tag, attributes) if attributes or "-" in tag else ""
        )
        if tag in _BLOCK_TAGS:
            element = Element(tag, names, inline_element or element)
            inline_element = None
            self.page.elements.append(element)
        elif names and not inline_element:
            inline_element = Element(tag, names, element)
            self.page.elements.append(inline_element)
        is_hidden = (
            "hidden" in attributes or "none" in attributes
        ) and _HIDDEN_PATTERN.search(attributes) is not None
        self._depths[tag].append(len(self._open))
        self._open.append(
            (
                tag,
                element,
                is_invisible or is_hidden or tag in _NON_TEXT_TAGS,
                inline_element,
            )
        )

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        if (
            tag in _BLOCK_TAGS
            or tag in _NON_TEXT_TAGS
            or self._open[depth][1] is self._open[-1][1]
        ):
            while len(self._open) > depth:
                self._depths[self._open.pop()[0]].pop()


def join_block_text(blocks: list[Block], keep_mask: list[int]) -> str:
    """Concatenate the text of the blocks selected by ``keep_mask``, preserving line breaks."""
    parts, separator = [], ""
    for block, keep in zip(blocks, keep_mask):
        separator = (
            "\n"
            if "\n" in (separator, block.glue)
            else (separator or block.glue) if keep else " "
        )
        if keep:
            parts += separator, block.text
            separator = ""
    return "".join(parts[1:])


def parse_page(html: str) -> Page:
    """Parse a page into blocks, decoding character references and collapsing and trimming whitespace."""
    parser, position = _BlockParser(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        raw_tag, raw_text, is_end_tag, tag, attributes = markup.groups()
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        elif raw_tag and raw_tag.lower() == "title":
            parser.page.title = parser.page.title or " ".join(
                unescape(raw_text).split()
            )
    parser.text(html[position:])
    parser.end_block()
    return parser.page
