"""Feature extraction for leaf blocks, based on their text, ancestor tags and names, and position on the page.

There are no hard-coded keywords. Each word in a class, id, role or label becomes a feature, separate from the tags,
as does the text of a caption (a short block that introduces a section). Their weights are learned in training.
Names on the frame (the elements enclosing the headline) or on the article body that follows it get separate
features, because they describe the page's topic or contents rather than the role of a section.

A first labelling pass uses these features to locate the core, the element containing most of the article's prose.
The final pass adds each block's position relative to the core, which is independent of language and element names.
"""

import re
from collections import defaultdict
from collections.abc import Container, Iterator
from dataclasses import dataclass
from itertools import pairwise, takewhile

from vigilist.llm.html_blocks import SENTENCE_ENDS, Block, Element, Page

# Relationship between consecutive blocks: same parent, tag and names; same parent only; different parents; same line.
NUM_TRANSITION_TYPES = 4

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-zà-ÿ]+|[A-Z]+(?![a-z])")
_STEM_LENGTH = 5
# Use only the nearest named ancestors to keep the runtime linear regardless of DOM depth.
_MAX_NAMED_ANCESTORS = 6
_CAPTION_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_MAX_CAPTION_CHARS = 40
_MAX_NESTED_CAPTIONS = 3

_ARTICLE_TAGS = frozenset({"article", "main"})
_WRAPPER_TAGS = _ARTICLE_TAGS | {"div", "section"}
_GROUPING_TAGS = frozenset(
    {"blockquote", "dl", "figure", "header", "hgroup", "ol", "ul"}
)
_HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_CAPTION_TAGS = _HEADINGS | {
    "aside",
    "div",
    "header",
    "legend",
    "p",
    "section",
    "summary",
}


def name_features(names: str, prefix: str = "") -> list[str]:
    """Build features from each full name, its first and last words, all its words, and character n-grams.

    The n-grams cover compound words and related languages. An element's later names often only modify the
    first, so they get additional features with separate weights.
    """
    features = []
    for position, name in enumerate(names.split()):
        if words := [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]:
            features += (
                f"{prefix}name:{'-'.join(words)}",
                f"{prefix}first:{words[0]}",
                f"{prefix}last:{words[-1]}",
            )
            features += [f"{prefix}word:{word}" for word in words]
            if position:
                features += [f"further word:{word}" for word in words if len(words) > 1]
            elif not prefix:
                features += [
                    f"stem:{word[i : i + _STEM_LENGTH]}"
                    for word in words
                    for i in range(len(word) - _STEM_LENGTH + 1)
                ]
    return features


def _tokenize_caption(text: str) -> list[str]:
    return _CAPTION_WORD_PATTERN.findall(text.lower())


def _is_heading_anchor(name: str, heading: str) -> bool:
    """Check whether a name only repeats all or most of a heading, and so adds no information."""
    if len(heading) > 3 * len(name):
        return False
    name_words = set(_tokenize_caption(name))
    heading_words = set(_tokenize_caption(heading))
    return name_words <= heading_words and 2 * len(name_words) > len(heading_words)


def _is_title(block: Block, page: Page) -> bool:
    return 4 * len(block.text) > len(page.title) and block.text in page.title


def _line_element(block: Block) -> Element:
    return block.element.parent if block.is_inline else block.element


def _get_container(block: Block) -> Element:
    """Return the element whose content flow contains the block."""
    element = _line_element(block)
    container = (
        element if element.tag in ("td", *_WRAPPER_TAGS) else element.parent or element
    )
    return container.parent if container.tag in _GROUPING_TAGS else container


def _ancestor_distances(element: Element | None) -> dict[Element, int]:
    """Map the element and each of its ancestors to its distance from the element."""
    distances: dict[Element, int] = {}
    while element:
        distances[element], element = len(distances), element.parent
    return distances


def _quarter_bucket(count: int, total: int) -> int:
    return -(-4 * count // max(total, 1))


@dataclass(slots=True)
class _Extent:
    """Index range and aggregate statistics of the blocks within an element."""

    first: int
    last: int = -1
    chars: int = 0
    linked_chars: int = 0
    has_paragraph: bool = False
    has_form: bool = False

    @property
    def prose(self) -> int:
        return self.chars - self.linked_chars


def _compute_extents(page: Page) -> dict[Element, _Extent]:
    extents = {element: _Extent(len(page.blocks)) for element in page.elements}

    def update_extent(
        extent: _Extent, first: int, last: int, chars: int, linked_chars: int
    ) -> None:
        extent.first, extent.last = min(extent.first, first), max(extent.last, last)
        extent.chars, extent.linked_chars = (
            extent.chars + chars,
            extent.linked_chars + linked_chars,
        )

    for index, block in enumerate(page.blocks):
        update_extent(
            extents[block.element], index, index, len(block.text), block.linked_chars
        )
    for element in reversed(page.elements[1:]):
        extent, parent_extent = extents[element], extents[element.parent]
        update_extent(
            parent_extent, extent.first, extent.last, extent.chars, extent.linked_chars
        )
        parent_extent.has_paragraph |= element.tag == "p" and extent.chars > 0
        parent_extent.has_form |= element.tag == "form"
    return extents


def _find_headline_index(page: Page) -> int | None:
    """Return the block index of the most likely article headline, or None if there is no candidate."""
    in_article: dict[Element | None, bool] = {None: False}
    for element in page.elements:
        in_article[element] = in_article[element.parent] or element.tag in _ARTICLE_TAGS
    scores = {}
    for index, block in enumerate(page.blocks):
        tag = _line_element(block).tag
        if tag == "h1" or (tag == "h2" and _is_title(block, page)):
            scores[index] = (
                _is_title(block, page) + in_article[block.element],
                not block.linked_chars,
                len(block.text),
            )
    return max(scores, key=scores.get, default=None)


def _find_body_wrappers(
    page: Page, extents: dict[Element, _Extent], headline_index: int
) -> set[Element]:
    """Find wrappers that start right after the headline and contain over 75% of the surrounding prose."""
    ancestors = (
        _ancestor_distances(page.blocks[headline_index + 1].element)
        if headline_index + 1 < len(page.blocks)
        else ()
    )
    candidates = (
        element
        for element in reversed(ancestors)
        if extents[element].first > headline_index
    )
    wrappers = list(takewhile(lambda element: element.tag in _WRAPPER_TAGS, candidates))
    total_prose = (
        extents[wrappers[0].parent].prose - len(page.blocks[headline_index].text)
        if wrappers
        else 0
    )
    return {
        element
        for element in wrappers
        if 4 * extents[element].prose > 3 * total_prose > 0
    }


def _caption_features(
    page: Page, extents: dict[Element, _Extent], frame: Container[Element]
) -> Iterator[set[str]]:
    """Yield features for each block from its own text, if short, and from the captions in scope.

    A caption at the start of an element applies to the whole element. A later heading applies to the rest of it.
    """
    caption_stack: list[tuple[Element, list[str]]] = []
    for index, block in enumerate(page.blocks):
        element = _line_element(block)
        scope = element if extents[element].last > index else element.parent or element
        scope = (
            scope.parent
            if extents[scope].first == extents[scope].last and scope.tag == "header"
            else scope
        )
        while caption_stack and (
            extents[caption_stack[-1][0]].last < index
            or (caption_stack[-1][0] is scope and element.tag in _HEADINGS)
        ):
            caption_stack.pop()

        is_candidate = (
            len(block.text) <= _MAX_CAPTION_CHARS
            and not block.linked_chars
            and element.tag in _CAPTION_TAGS
        )
        words = (
            _tokenize_caption(block.text)
            if is_candidate and element not in frame
            else ()
        )
        text_features = (
            [f"is:{' '.join(words)}", f"begins:{words[0]}", f"ends:{words[-1]}"]
            if words
            else []
        )
        if text_features and extents[scope].first == index and scope not in frame:
            prefix = (
                "heading"
                if element.tag in _HEADINGS
                else f"label {extents[scope].last - index < 3}"
            )
            caption_stack.append(
                (scope, [f"{prefix} {feature}" for feature in text_features])
            )
        elif text_features and element.tag in _HEADINGS:
            caption_stack.append(
                (scope, [f"subheading {feature}" for feature in text_features])
            )
        yield set(text_features).union(
            *(features for _, features in caption_stack[-_MAX_NESTED_CAPTIONS:])
        )


def _transition_type(prev_block: Block, block: Block) -> int:
    prev = _line_element(prev_block)
    curr = _line_element(block)
    if block.glue != "\n":
        return 3
    return (
        2
        if prev.parent is not curr.parent
        else int(prev.tag != curr.tag or prev.names != curr.names)
    )


def extract_block_features(page: Page) -> tuple[list[list[str]], list[int]]:
    """Return each block's features and the transition types between consecutive blocks."""
    extents = _compute_extents(page)
    headline_index = _find_headline_index(page)
    frame = (
        {}
        if headline_index is None
        else _ancestor_distances(page.blocks[headline_index].element)
    )
    matches_title = headline_index is not None and _is_title(
        page.blocks[headline_index], page
    )
    body = (
        set()
        if headline_index is None
        else _find_body_wrappers(page, extents, headline_index)
    )
    article_count = min(sum(element.tag == "article" for element in page.elements), 2)

    def is_frame_candidate(element: Element) -> bool:
        return (
            headline_index is None
            and 2 * extents[element].prose > extents[page.elements[0]].prose
        )

    def get_name_features(element: Element) -> list[str]:
        first_block, names = page.blocks[extents[element].first], element.names.split()
        if _line_element(first_block).tag in _HEADINGS:
            names = [
                name for name in names if not _is_heading_anchor(name, first_block.text)
            ]
        prefix = (
            f"body {matches_title} "
            if element in body
            else "article " * (element.tag == "article")
        )
        return name_features(" ".join(names), prefix)

    def get_branch_point_features(element: Element) -> list[str]:
        """Describe where a subtree leaves the frame: the parent's height above the headline and its block span."""
        if element.parent not in frame:
            return []
        parent_extent = extents[element.parent]
        side = "before" if extents[element].first < headline_index else "after"
        span = f"{parent_extent.first == headline_index} {parent_extent.last == len(page.blocks) - 1}"
        return [
            f"fork {side} {min(frame[element.parent], 4)} {matches_title}",
            f"fork spans {span} {matches_title}",
        ]

    def get_structure_features(element: Element) -> list[str]:
        extent = extents[element]
        parent_extent = extents[element.parent]
        element_type = f"{'named ' * bool(element.names)}{element.tag}"
        parent_context = f"{'last' if extent.last == parent_extent.last else 'amid'} {parent_extent.has_paragraph}"
        return [
            f"{element_type} {parent_context}",
            f"{element_type} headed {_line_element(page.blocks[extent.first]).tag in _HEADINGS}",
            f"blocks {min((extent.last - extent.first).bit_length(), 4)} {parent_context} {element.tag in ('div', 'section')}",
            f"linked {_quarter_bucket(extent.linked_chars, extent.chars)}",
            *[f"form in {element_type} of {min(extent.prose // 150, 3)}"]
            * extent.has_form,
        ]

    # Per element: (tag features, name features of its ancestors, features of its branch off the frame).
    contexts = {None: (frozenset(), (), None)}
    for element in (element for element in page.elements if extents[element].chars):
        tags, names, branch = contexts[element.parent]
        if element in frame or element.tag in ("html", "body", "main"):
            innermost_names = (
                (name_features(element.names, "frame "),) if element.names else names
            )
            contexts[element] = tags | {f"frame:{element.tag}"}, innermost_names, None
        else:
            element_names = (get_name_features(element),) if element.names else ()
            tags |= {f"under:body {matches_title}"} if element in body else set()
            if element.tag == "article":
                tags |= {
                    f"under:article of {article_count} {'frame:article' in tags} {is_frame_candidate(element)} {not branch}"
                }
            tags |= (
                {"under:most of the prose"} if is_frame_candidate(element) else set()
            )
            branch = branch or [
                f"branch:{feature}"
                for feature in get_structure_features(element)
                + get_branch_point_features(element)
            ]
            contexts[element] = (
                tags | {f"under:{element.tag}"},
                (names + element_names)[-_MAX_NAMED_ANCESTORS:],
                branch,
            )

    features = []
    for index, (block, captions) in enumerate(
        zip(page.blocks, _caption_features(page, extents, frame.keys() | body))
    ):
        (tags, names, branch), text, tag = (
            contexts[block.element],
            block.text,
            _line_element(block).tag,
        )
        container = _get_container(block)
        features.append(
            [
                *tags.union(captions, *names),
                *(branch or ()),
                *(
                    [
                        f"container:{feature}"
                        for feature in get_structure_features(container)
                    ]
                    if contexts[container][2]
                    else ()
                ),
                f"tag:{tag} {block.is_inline}",
                f"headline:{'none' if headline_index is None else max(min(index - headline_index, 2), -1)} {matches_title}",
                f"length:{min(len(text).bit_length(), 9)}",
                f"linked:{_quarter_bucket(block.linked_chars, len(text))}",
                f"sentence:{text.endswith(SENTENCE_ENDS)}",
                f"title:{_is_title(block, page)} {tag}",
                f"copyright:{'©' in text}",
            ]
        )
    return features, [
        _transition_type(first, second) for first, second in pairwise(page.blocks)
    ]


def add_position_features(
    page: Page, features: list[list[str]], labels: list[int]
) -> list[list[str]]:
    """Add features for each block's position relative to the core element identified by the first-pass labels."""
    prose_chars: dict[Element, int] = defaultdict(int)
    for block, label in zip(page.blocks, labels):
        if label:
            prose_chars[_get_container(block)] += len(block.text) - block.linked_chars
    if not prose_chars:
        return [[*block_features, "place:none"] for block_features in features]

    core = max(prose_chars, key=prose_chars.get)
    # Per element: (levels up from the core to the lowest common ancestor, levels down from there,
    # whether an element on that path resembles the core).
    positions = {
        element: (up, 0, False) for element, up in _ancestor_distances(core).items()
    }
    for element in page.elements:
        if element not in positions:
            up, down, in_similar_subtree = positions[element.parent]
            matches_core = (element.tag, element.names) == (
                core.tag,
                core.names,
            ) and bool(core.names or core.tag != "div")
            positions[element] = (
                up,
                down + 1,
                in_similar_subtree or (matches_core and down + 1 == up),
            )

    enriched_features, side = [], "before"
    for block, block_features in zip(page.blocks, features):
        up, down, in_similar_subtree = positions[_line_element(block)]
        side = "after" if up == 0 else side
        position = f"place:{side} {min(up, 3)}" if up else "place:inside"
        details = (
            f"{position} down {min(down, 4)}",
            f"{position} {_line_element(block).tag}",
        )
        enriched_features.append(
            [*block_features, position, *details, f"alike:{in_similar_subtree}"]
        )
    return enriched_features
