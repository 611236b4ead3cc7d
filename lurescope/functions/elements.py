"""Stack-based HTML parser for processing that column expressions cannot do.

Implements a small subset of the HTML standard: void and self-closing elements are empty, some start
tags imply an end tag, an end tag also closes any open descendants, and an unmatched end tag closes
nothing. Each tag takes amortised constant time, however deep or malformed the nesting is.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from lurescope.functions.html import TAG_PATTERN

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is not body text.
CONTROL_TAGS = frozenset(
    "title template noscript svg iframe button label select textarea".split()
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CELLS, _TERMS = ("td", "th"), ("dd", "dt")
_ROW_GROUP_TAGS = ("thead", "tbody", "tfoot")
# Maps a start tag to the open elements it implicitly closes within the innermost table.
_IMPLIED_END_TAGS = {
    **{name: ("p", "head") for name in BLOCK_TAGS},
    **{name: (name,) for name in ("a", "button", "label", "option", "select")},
    **{name: ("p", *_CELLS) for name in _CELLS},
    **{name: ("caption", *_CELLS, "tr", *_ROW_GROUP_TAGS) for name in _ROW_GROUP_TAGS},
    "tr": ("caption", *_CELLS, "tr"),
}
# Maps a start tag to the siblings it closes, unless they contain an open block other than `div`.
_SIBLING_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(_TERMS, _TERMS),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_BLOCK_CLOSING_TAGS = BLOCK_TAGS | CONTROL_TAGS | {"a", "head"}
_TABLE_SCOPE_TAGS = ("table", "template")

_TAG = re.compile(TAG_PATTERN, re.ASCII)
_CLASS_ID_ROLE_ATTR = re.compile(
    r"""(?i)(?<![\w-])(?:class|id|role)\s*+=\s*+(?:"([^"]*)|'([^']*)|(\S*))"""
)
_LONG_NUMBER = re.compile(r"(?<=&#)0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A span of decoded, whitespace-normalised text uninterrupted by block elements.

    `element` is the nearest enclosing block element, and `step` is the index in `Page.steps` at
    which the span ends.
    """

    element: int
    step: int
    text: str
    link_length: int


class Page(NamedTuple):
    """A parsed page with its elements in document order. Element 0 is the document root.

    An element is `closed` if it is void, self-closing or has an explicit end tag. An unclosed inline
    element is never the parent of a block, so a missing `</a>` does not turn the page into a link.

    `steps` lists the parse events in order: `i` opens element `i`, `~i` closes it, and `(i, text)`
    is a text node directly inside it.
    """

    names: list[str]
    attributes: list[str]
    parents: list[int]
    closed: list[bool]
    steps: list[int | tuple[int, str]]

    def labels(self, element: int) -> str:
        """Return an element's `class`, `id` and `role` values, joined by spaces."""
        return " ".join(
            map("".join, _CLASS_ID_ROLE_ATTR.findall(self.attributes[element]))
        )

    def within(self, mask: Sequence[bool]) -> list[bool]:
        """Propagate a per-element mask from each flagged element to all its descendants."""
        propagated = list(mask)
        for element, parent in enumerate(self.parents):
            propagated[element] = propagated[element] or propagated[parent]
        return propagated

    def totals(self, values: Sequence[int]) -> list[int]:
        """Sum `values` over each element's subtree, including the element itself."""
        totals = list(values)
        for element in range(len(totals) - 1, 0, -1):
            totals[self.parents[element]] += totals[element]
        return totals

    def blocks(self, hidden: Sequence[bool]) -> Iterator[Block]:
        """Yield the non-blank text blocks, excluding the text of `hidden` elements.

        A single `<br>` becomes a space, and two in a row end the block.
        """
        names = self.names
        in_link = self.within([name == "a" for name in self.names])
        block_stack = [0]
        text_runs = []
        link_runs = []
        after_break = False
        for step_index, step in enumerate(self.steps):
            if type(step) is tuple:
                if not hidden[step[0]]:
                    text_runs.append(_decode_entities(step[1]))
                    after_break = after_break and text_runs[-1].isspace()
                    if in_link[step[0]]:
                        link_runs.append(text_runs[-1])
                continue
            name = names[max(step, ~step)]
            is_break = name == "br" and step > 0
            if is_break and not after_break:
                text_runs.append(" ")
                after_break = True
            elif is_break or name in BLOCK_TAGS or step == ~0:
                if text_runs and (text := _join_text_runs(text_runs)):
                    yield Block(
                        block_stack[-1],
                        step_index,
                        text,
                        len(_join_text_runs(link_runs)),
                    )
                text_runs, link_runs = [], []
                if step < 0:
                    block_stack.pop()
                elif not is_break:
                    block_stack.append(step)


def _decode_entities(text: str) -> str:
    return html.unescape(_LONG_NUMBER.sub(r"\1", text)) if "&" in text else text


def _join_text_runs(runs: list[str]) -> str:
    return " ".join("".join(runs).split())


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted attribute value."""
    if not attributes.endswith("/"):
        return False
    last_token = attributes.rsplit(None, 1)[-1]
    return "=" not in last_token or last_token[-2] in "\"'"


class _OpenElementStack:
    """Stack of open elements that tracks their depths by tag name and for all block elements."""

    def __init__(self):
        self.page = Page([""], [""], [0], [True], [])
        self.open = [0]
        self.depths = defaultdict(lambda: [0])
        self.block_depths, self.section_depths = [0], [0]

    def start(self, name: str, attributes: str) -> None:
        if name in ("html", "body") and self.depths[name][-1]:
            return
        for implied_end_tag in _IMPLIED_END_TAGS.get(name, ()):
            if (depth := self.depths[implied_end_tag][-1]) and depth > self._fence():
                self.close_from(depth)
        if self._innermost_section() in _SIBLING_END_TAGS.get(name, ()):
            self.close_from(self.section_depths[-1])
        page = self.page
        depth = len(self.open)
        element = len(self.page.names)
        page.names.append(name)
        page.attributes.append(attributes)
        page.parents.append(self.open[-1])
        page.closed.append(name in _VOID_TAGS or _is_self_closing(attributes))
        page.steps.append(element)
        if page.closed[-1]:
            page.steps.append(~element)
            return
        self.open.append(element)
        self.depths[name].append(depth)
        if name in BLOCK_TAGS:
            self.block_depths.append(depth)
            if name != "div":
                self.section_depths.append(depth)

    def end(self, name: str) -> None:
        if name in HEADING_TAGS and self._innermost_section() in HEADING_TAGS:
            name = self._innermost_section()
        depth = self.depths[name][-1]
        if name in _TABLE_SCOPE_TAGS:
            scope_depth = 0
        else:
            scope_depth = (
                self._fence() if name in _BLOCK_CLOSING_TAGS else self.block_depths[-1]
            )
        if depth > scope_depth and name not in ("html", "body"):
            self.page.closed[self.open[depth]] = True
            self.close_from(depth)
        elif name in ("p", "br"):
            self.start(name, "/")

    def close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            self.page.steps.append(~element)
            self.depths[self.page.names[element]].pop()
        for depths in (self.block_depths, self.section_depths):
            while depths[-1] >= depth:
                depths.pop()

    def _fence(self) -> int:
        return max(self.depths["table"][-1], self.depths["template"][-1])

    def _innermost_section(self) -> str:
        return self.page.names[self.open[self.section_depths[-1]]]


def parse_html(markup: str | None) -> Page:
    """Parse HTML into a `Page`, skipping comments, scripts, styles and a truncated final tag."""
    stack = _OpenElementStack()
    parts = _TAG.split(markup or "")
    page = stack.page
    if parts[0]:
        page.steps.append((0, parts[0]))
    for slash, name, attributes, tag_end, text in zip(
        *(parts[i::6] for i in range(2, 7))
    ):
        if tag_end and slash:
            stack.end(name.lower())
        elif tag_end:
            stack.start(name.lower(), attributes)
        if text:
            page.steps.append((stack.open[-1], text))
    stack.close_from(1)
    page.steps.append(~0)

    block_parents = list(range(len(page.names)))
    for element, (name, parent) in enumerate(zip(page.names, page.parents)):
        if name in BLOCK_TAGS:
            page.parents[element] = block_parents[parent]
        elif not page.closed[element]:
            block_parents[element] = block_parents[parent]
    return page
