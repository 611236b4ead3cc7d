"""Detect boilerplate from a page's markup: landmarks, class and id keywords, and hidden elements."""

import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from itertools import compress

from lurescope.functions.elements import BLOCK_TAGS, CONTROL_TAGS, Block, Page

# Minimum length for a block to count as body text.
MIN_PROSE_LENGTH = 60

BOILERPLATE_TAGS = frozenset(("nav", "menu", "aside", "footer", "dialog"))
COMMENT_WORDS = frozenset(("comment", "comments", "commentlist", "replies"))
# Keywords and prefixes in a class or id that indicate a boilerplate container.
_BOILERPLATE_WORDS = COMMENT_WORDS | {"ad", "ads", "nav", "promo", "share", "social"}
_BOILERPLATE_STEMS = tuple(
    "advert breadcrumb consent cookie footer masthead menu navbar navigation newsletter related "
    "sidebar sponsor topbar".split()
)
# A class or id with one of these words describes the page's state or topic: `has-sidebar`, `tag-ads`.
_QUALIFIERS = frozenset(
    "has with without no open closed enabled disabled tag category".split()
)
# Maps ARIA roles to their equivalent HTML tags.
_ROLE_TO_TAG = {
    "main": "main",
    "article": "article",
    "banner": "header",
    "navigation": "nav",
    "complementary": "aside",
    "contentinfo": "footer",
}

_CONTAINER_TAGS = frozenset(("div", "section", "article", "ul", "ol", "li", "td", "p"))
# Digits are only allowed as a suffix: `x4ad` is a generated name, but `ad4` is an advert.
_WORD = re.compile(r"(?<![^\W_])([A-Za-z]++)[0-9]*+(?![^\W_])")
_WORD_PART = re.compile(r"[A-Za-z][a-z]{2,}|^no(?=[A-Z])")
_ROLE = re.compile(r"""(?i)(?<![\w-])role\s*+=\s*+["']?([a-z]+)""")
_HIDDEN = re.compile(
    r"""(?i)display\s*:\s*none|visibility\s*:\s*hidden|(?:^|["'])\s+hidden\b"""
)


@lru_cache(256)
def name_words(labels: str) -> frozenset[str]:
    """Split classes and ids such as `site-footer` or `pageFooter` into lowercase tokens.

    Names that contain a qualifier, such as `has-sidebar`, are skipped.
    """
    token_sets = (
        {
            part.lower()
            for word in _WORD.findall(name)
            for part in (word, *_WORD_PART.findall(word))
        }
        for name in labels.split()
    )
    return frozenset().union(
        *(tokens for tokens in token_sets if not tokens & _QUALIFIERS)
    )


def names_furniture(labels: str) -> bool:
    """Return whether classes or ids indicate boilerplate, such as a menu, advert or user comment."""
    tokens = name_words(labels)
    return any(
        token in _BOILERPLATE_WORDS or token.startswith(_BOILERPLATE_STEMS)
        for token in tokens
    )


def resolve_landmarks(page: Page) -> list[str]:
    """Return each element's tag name, or the equivalent tag if it has a known ARIA `role`."""
    roles = (attributes and _ROLE.search(attributes) for attributes in page.attributes)
    return [
        role and _ROLE_TO_TAG.get(role[1].lower()) or name
        for name, role in zip(page.names, roles)
    ]


def unread(page: Page) -> list[bool]:
    """Flag elements within a control, or within a hidden inline element that contains no blocks."""
    block_counts = page.totals([name in BLOCK_TAGS for name in page.names])
    return page.within(
        [
            name in CONTROL_TAGS
            or bool(attributes and not block_count and _HIDDEN.search(attributes))
            for name, attributes, block_count in zip(
                page.names, page.attributes, block_counts
            )
        ]
    )


class Layout:
    """A page's text `blocks` and the length of each element's `prose` (non-link text)."""

    def __init__(self, page: Page):
        self.page = page
        self.names = resolve_landmarks(page)
        self.blocks = list(page.blocks(unread(page)))
        self.prose = self._lengths(self.blocks)
        # An element is a content wrapper, not boilerplate, if it contains `main` or if a missing
        # end tag leaves most of the prose inside it.
        self.frames = [
            bool(main_count) or not closed and 2 * length > self.prose[0]
            for main_count, closed, length in zip(
                self._holding("main"), page.closed, self.prose
            )
        ]

    def inside(self, *landmarks: str) -> list[bool]:
        """Flag elements within any of the given landmarks."""
        return self.page.within([name in landmarks for name in self.names])

    def beside(self, *landmarks: str) -> list[bool]:
        """Like `inside`, but ignore landmarks that are content wrappers."""
        mask = [
            name in landmarks and not is_wrapper
            for name, is_wrapper in zip(self.names, self.frames)
        ]
        return self.page.within(mask)

    def furniture(self) -> list[bool]:
        """Flag elements within boilerplate, such as a menu, sidebar or hidden container.

        A candidate identified only by its attributes is kept if it contains the article, or has most
        of the prose and looks like a content wrapper. Length alone never makes user comments a
        wrapper. If the page has almost no other prose, siblings with the same labels are measured
        together, so a restaurant page keeps its menu and a forum keeps its comments.
        """
        page = self.page
        is_boilerplate = self.beside(*BOILERPLATE_TAGS)
        elements = range(len(is_boilerplate))
        is_candidate = [
            not (is_boilerplate[i] or self.frames[i]) and self._is_suspect(i)
            for i in elements
        ]
        if not any(is_candidate):
            return is_boilerplate

        in_candidate = page.within(is_candidate)
        in_article = self.inside("main", "article")
        remaining = [
            block for block in self.blocks if not is_boilerplate[block.element]
        ]
        non_candidate_len = self._lengths(
            block for block in remaining if not in_candidate[block.element]
        )[0]
        article_lens = self._lengths(
            block for block in remaining if in_article[block.element]
        )
        prose_lens = self._lengths(remaining)
        text_lens = self._lengths(self.blocks, links=True)
        candidates = list(compress(elements, is_candidate))
        h1_counts = self._holding("h1")
        if lacks_other_prose := non_candidate_len < MIN_PROSE_LENGTH:
            prose_lens = self._pooled(prose_lens, candidates)
            text_lens = self._pooled(text_lens, candidates)
        for element in candidates:
            labels = page.labels(element)
            has_article = (
                2 * article_lens[element] > article_lens[0]
                and article_lens[element] > non_candidate_len
            )
            first_label_is_neutral = not any(map(names_furniture, labels.split()[:1]))
            may_be_wrapper = (
                first_label_is_neutral
                or h1_counts[element]
                or 2 * text_lens[element] > text_lens[0]
            )
            is_wrapper = (
                has_article
                or may_be_wrapper
                and 2 * prose_lens[element] > prose_lens[0]
            )
            is_comment = name_words(labels) & COMMENT_WORDS and not (
                lacks_other_prose or h1_counts[element]
            )
            is_boilerplate[element] = bool(is_comment) or not is_wrapper
        return page.within(is_boilerplate)

    def _is_suspect(self, element: int) -> bool:
        """Return whether an element is a container labelled as boilerplate, or a hidden block."""
        name = self.page.names[element]
        attributes = self.page.attributes[element]
        if not attributes or name not in BLOCK_TAGS:
            return False
        has_boilerplate_label = name in _CONTAINER_TAGS and names_furniture(
            self.page.labels(element)
        )
        return has_boilerplate_label or bool(_HIDDEN.search(attributes))

    def _holding(self, tag: str) -> list[int]:
        """Count the `tag` elements that contain prose in each element's subtree, including itself."""
        mask = [
            name == tag and length > 0 for name, length in zip(self.names, self.prose)
        ]
        return self.page.totals(mask)

    def _lengths(self, blocks: Iterable[Block], links: bool = False) -> list[int]:
        """Sum the text length of `blocks` per subtree, counting link text only if `links` is set."""
        direct_lengths = [0] * len(self.names)
        for block in blocks:
            direct_lengths[block.element] += len(block.text) - (
                0 if links else block.link_length
            )
        return self.page.totals(direct_lengths)

    def _pooled(self, lengths: list[int], candidates: list[int]) -> list[int]:
        """Replace each candidate's length with its group total, grouping by parent and labels."""
        group_keys = {
            i: (self.page.parents[i], self.page.labels(i)) for i in candidates
        }
        totals = Counter()
        for element, key in group_keys.items():
            totals[key] += lengths[element]
        return [
            totals[group_keys[i]] if i in group_keys else length
            for i, length in enumerate(lengths)
        ]
