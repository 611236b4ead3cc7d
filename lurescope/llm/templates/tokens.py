"""Tokenize a page for comparison with other pages from the same host.

The same tag or text can play different roles depending on where it appears, so each token is a
hash of the tag or text together with its DOM path.
"""

import re
from collections import Counter
from enum import IntEnum
from functools import cached_property

import xxhash

from lurescope.functions.elements import CONTROL_TAGS, HEADING_TAGS, parse_html
from lurescope.functions.furniture import (
    COMMENT_WORDS,
    BOILERPLATE_TAGS,
    name_words,
    names_furniture,
)

# Token for the document root, which occurs once per page.
ROOT = 0
MAX_FIELD_LENGTH = 200

_LAYOUT_TAGS = frozenset(("div", "section", "table", "tr", "td"))
_NAMING_EXEMPT_TAGS = frozenset(("html", "body", "main", "a", "span"))
# Additional class, id and role keywords that identify non-article containers.
_NON_ARTICLE_WORDS = frozenset(("notice", "banner", "complementary", "contentinfo"))
_DIGITS = re.compile(r"[0-9]+")


class Kind(IntEnum):
    """Token type: a block's full text, the first word of a short block, a tag or a heading tag."""

    TEXT, LEAD, TAG, HEADING = range(4)


def _hash_token(text: str, path_hash: int) -> int:
    return xxhash.xxh3_64_intdigest(text, path_hash) >> 1


class TokenPage:
    """A parsed page with element tokens in `roles` and text block tokens in `texts` and `leads`.

    An element's shape is its tag name and first CSS class, with digits removed from the class.
    Layout containers without a class are distinguished by sibling order.
    """

    def __init__(self, html: str | None):
        self.page = page = parse_html(html)
        self.labels = [
            attrs and page.labels(i) for i, attrs in enumerate(page.attributes)
        ]
        self.roles = [ROOT]
        self.shapes = [""]
        sibling_counts = Counter()
        for tag, parent, labels in zip(
            page.names[1:], page.parents[1:], self.labels[1:]
        ):
            shape = role = tag
            if labels.strip() and tag not in ("html", "body"):
                shape = role = f"{tag}.{_DIGITS.sub('', labels.split(None, 1)[0])}"
            elif tag in _LAYOUT_TAGS:
                sibling_counts[parent, tag] += 1
                role = f"{tag} {sibling_counts[parent, tag]}"
            self.shapes.append(shape)
            self.roles.append(_hash_token(f"<{role}", self.roles[parent]))
        self.in_article = page.within(
            [tag in ("article", "main") for tag in page.names]
        )
        self.blocks = list(
            page.blocks(page.within([tag in CONTROL_TAGS for tag in page.names]))
        )
        self.texts = [
            _hash_token(f"={block.text}", self.roles[block.element])
            for block in self.blocks
        ]
        self.leads = [
            (
                _hash_token(
                    f"^{block.text.split(' ', 1)[0]}", self.roles[block.element]
                )
                if len(block.text) <= MAX_FIELD_LENGTH
                and not (
                    self.in_article[block.element]
                    or page.names[block.element] in HEADING_TAGS
                )
                else None
            )
            for block in self.blocks
        ]

    def counts(self) -> Counter[tuple[int, Kind]]:
        """Count each token on this page, giving the page's entry in its occurrence vector."""
        kinds = (
            Kind.HEADING if tag in HEADING_TAGS else Kind.TAG for tag in self.page.names
        )
        counts = Counter(zip(self.roles, kinds))
        counts.update((token, Kind.TEXT) for token in self.texts)
        counts.update((token, Kind.LEAD) for token in self.leads if token)
        return counts

    def sequence(self) -> list[int]:
        """Return all tokens in document order, encoding each closing tag as `~token`."""
        block_index_by_step = {block.step: i for i, block in enumerate(self.blocks)}
        tokens = [ROOT]
        for step_index, step in enumerate(self.page.steps):
            if (block_index := block_index_by_step.get(step_index)) is not None:
                tokens += filter(
                    None, (self.leads[block_index], self.texts[block_index])
                )
            if type(step) is int:
                tokens.append(self.roles[step] if step > 0 else ~self.roles[~step])
        return tokens

    def holding(self, *tags: str) -> list[int]:
        """Count the given tags in each element's subtree, including the element itself."""
        return self.page.totals([tag in tags for tag in self.page.names])

    @cached_property
    def furniture(self) -> list[bool]:
        """Mask of elements whose markup identifies them as boilerplate.

        A template cannot detect boilerplate whose text varies between pages, such as ads. The
        markup is ignored for page wrappers: containers that enclose `main`, or that hold most of
        the text when no article or title with body text exists outside the flagged containers.
        User comments are excluded from text lengths, so they never make a container a wrapper.
        """
        page, h1_counts = self.page, self.holding("h1")
        flags = [
            self._looks_like_furniture(i, h1_counts[i]) for i in range(len(page.names))
        ]
        in_comments = page.within(
            [
                flagged and not h1_count and bool(name_words(labels) & COMMENT_WORDS)
                for flagged, h1_count, labels in zip(flags, h1_counts, self.labels)
            ]
        )
        lengths = [0] * len(flags)
        for block in self.blocks:
            if not in_comments[block.element]:
                lengths[block.element] += len(block.text) - block.link_length
        lengths = page.totals(lengths)
        main_counts = self.holding("main")
        content_nodes = self._anchored(flags)
        has_content = 0 in content_nodes
        for node in [element for element, flagged in enumerate(flags) if flagged]:
            may_be_wrapper = (
                page.names[node] not in BOILERPLATE_TAGS or not page.closed[node]
            )
            if (
                main_counts[node]
                or may_be_wrapper
                and not has_content
                and 2 * lengths[node] > lengths[0]
            ):
                flags[node] = False
                has_content |= node in content_nodes
        return page.within(flags)

    def _anchored(self, flags: list[bool]) -> set[int]:
        """Return the nearest flagged container (0 if none) of each `article`, `main` or `h1`.

        An `h1` with no accompanying body text is assumed to be the site name and is ignored.
        """
        tags = self.page.names
        nearest_flagged = [0] * len(flags)
        for element, parent in enumerate(self.page.parents):
            nearest_flagged[element] = (
                element if flags[element] else nearest_flagged[parent]
            )
        containers_with_text = {
            nearest_flagged[block.element]
            for block in self.blocks
            if tags[block.element] not in HEADING_TAGS
            and 2 * block.link_length < len(block.text)
        }
        return {
            container
            for tag, container in zip(tags, nearest_flagged)
            if tag in ("article", "main")
            or tag == "h1"
            and container in containers_with_text
        }

    def _looks_like_furniture(self, element: int, h1_count: int) -> bool:
        tag = self.page.names[element]
        labels = self.labels[element]
        if tag == "header" and not self.in_article[element]:
            return not h1_count or self.page.names[self.page.parents[element]] in (
                "",
                "body",
            )
        has_keyword = labels and (
            names_furniture(labels) or name_words(labels) & _NON_ARTICLE_WORDS
        )
        return (
            tag in BOILERPLATE_TAGS
            or tag == "form"
            or bool(has_keyword)
            and tag not in _NAMING_EXEMPT_TAGS
        )
