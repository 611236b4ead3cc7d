"""Match a host's template against a page: check token class nesting and extract slot content."""

from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from lurescope.functions.elements import HEADING_TAGS
from lurescope.llm.templates.tokens import TokenPage

# Sentinel arrangement hash for a token class that is out of order or improperly nested on a page.
INCONSISTENT = 0
# Share of its parent's text a child must exceed to be the main content; lower for a single article.
DOMINANT_SHARE, ARTICLE_SHARE = 2 / 3, 1 / 4
# Fixed text gets a small weight because a host with only duplicate pages has no variable text.
FIXED_WEIGHT = 0.1
# Above this fixed-to-variable text ratio, a container holds one article duplicated across the host.
COPY_RATIO = 4
MAX_LINK_DENSITY = 0.5

_PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
_NON_CONTAINER_TAGS = _PROSE_TAGS | {"ul", "ol", "dl", "figure"}


class Entry(NamedTuple):
    """Template metadata for a token.

    `is_record` marks a token class that repeats within a page and has its own fixed text, such as
    a comment wrapper. For an element, `variable` and `fixed` are the mean lengths of its slot text
    and its template text, respectively.
    """

    class_id: int
    is_record: bool
    variable: float = 0.0
    fixed: float = 0.0


Template = Mapping[int, Entry]


def hash_arrangements(tokens: TokenPage, template: Template) -> dict[int, int]:
    """Hash the token order and nesting position of each token class on a page.

    A class is `INCONSISTENT` unless all its occurrences have the same token order and fall entirely
    within the same gap between tokens of the same enclosing class.
    """
    class_sequence = []
    tokens_by_class = defaultdict(list)
    for token in tokens.sequence():
        if entry := template.get(max(token, ~token)):
            class_sequence.append(entry.class_id)
            tokens_by_class[entry.class_id].append(token)
    orders = {
        class_id: seq[: len(set(seq))] for class_id, seq in tokens_by_class.items()
    }
    inconsistent = {
        class_id
        for class_id, order in orders.items()
        if tokens_by_class[class_id]
        != order * (len(tokens_by_class[class_id]) // len(order))
    }
    class_stack, seen, gaps = [-1], Counter(), {}
    for class_id in class_sequence:
        if class_id in inconsistent:
            continue
        if not seen[class_id]:
            gap = class_stack[-1], seen[class_stack[-1]]
            if gaps.setdefault(class_id, gap) != gap:
                inconsistent.add(class_id)
                continue
            class_stack.append(class_id)
        while class_stack[-1] != class_id:
            inconsistent.add(class_stack.pop())
        seen[class_id] = (seen[class_id] + 1) % len(orders[class_id])
        if not seen[class_id]:
            class_stack.pop()
    return {
        c: INCONSISTENT if c in inconsistent else hash((*gaps[c], *orders[c]))
        for c in orders
    }


class Overlay:
    """A page matched to a template. `variable` and `fixed` are its text lengths per element."""

    def __init__(self, tokens: TokenPage, template: Template):
        self.tokens = tokens
        self.template = template
        page = tokens.page
        self.entries = [template.get(role) for role in tokens.roles]
        self.in_record = in_record = page.within(
            [
                bool(entry and entry.is_record) and tag not in _PROSE_TAGS
                for entry, tag in zip(self.entries, page.names)
            ]
        )
        self.is_fixed = [
            text in template
            or in_record[block.element]
            or self._in_class_of(lead, block.element)
            for block, text, lead in zip(tokens.blocks, tokens.texts, tokens.leads)
        ]
        text_lengths = [0] * len(page.names), [0] * len(page.names)
        for block, is_fixed in zip(tokens.blocks, self.is_fixed):
            if not tokens.furniture[block.element]:
                text_lengths[is_fixed][block.element] += (
                    len(block.text) - block.link_length
                )
        self.variable, self.fixed = map(page.totals, text_lengths)

    def _in_class_of(self, token: int | None, element: int) -> bool:
        token_entry = self.template.get(token)
        elem_entry = self.entries[element]
        return (
            bool(token_entry and elem_entry)
            and token_entry.class_id == elem_entry.class_id
        )

    def _weights(self, elements: list[int]) -> dict[int, float]:
        """Return each role's weighted text length: the host mean if known, else this page's."""
        weights = Counter()
        for element in elements:
            role = self.tokens.roles[element]
            if entry := self.entries[element]:
                weights[role] = entry.variable + FIXED_WEIGHT * entry.fixed
            else:
                weights[role] += (
                    self.variable[element] + FIXED_WEIGHT * self.fixed[element]
                )
        return weights

    def content_box(self) -> tuple[int, list[bool]]:
        """Return the innermost main content container and a mask of excluded sibling subtrees.

        Descend from the root while one child container clearly dominates the text. Stop at an
        article or at a variable-length list of similar containers. A record counts as such a list
        even if it occurs only once on the page, such as a single comment.
        """
        tokens, page = self.tokens, self.tokens.page
        children_by_parent = defaultdict(list)
        excluded = [False] * len(page.names)
        node = 0
        for element, parent in enumerate(page.parents):
            if element and not tokens.furniture[element]:
                children_by_parent[parent].append(element)
        article_counts, main_counts, h1_counts = map(
            tokens.holding, ("article", "main", "h1")
        )
        while page.names[node] != "article":
            children = children_by_parent[node]
            containers = [
                i for i in children if page.names[i] not in _NON_CONTAINER_TAGS
            ]
            weights = self._weights(children)
            direct_text_length = self.variable[node] - sum(
                self.variable[i] for i in children
            )
            total = direct_text_length + sum(weights.values())
            tagged = [i for i in containers if main_counts[i] or article_counts[i]]
            is_unique = len(tagged) == 1 and (
                main_counts[tagged[0]] or article_counts[tagged[0]] == 1
            )
            candidates = [(tagged[0], ARTICLE_SHARE)] if is_unique else []
            candidates += [
                (i, DOMINANT_SHARE) for i in containers if not self.in_record[i]
            ]
            best = next(
                (
                    i
                    for i, share in candidates
                    if weights[tokens.roles[i]] > share * total
                ),
                0,
            )
            siblings = [i for i in containers if i != best]
            if not best or any(
                self._in_one_list(sibling, best) for sibling in siblings
            ):
                break
            for sibling in siblings:
                excluded[sibling] = bool(h1_counts[best] or not h1_counts[sibling])
            node = best
        return node, page.within(excluded)

    def _in_one_list(self, element: int, other: int) -> bool:
        roles = self.tokens.roles
        shapes = self.tokens.shapes
        fixed_layout = roles[element] != roles[other] and self._in_class_of(
            roles[element], other
        )
        return shapes[element] == shapes[other] and not fixed_layout

    def main_blocks(self) -> list[str]:
        """Return the content container's slot text, plus surrounding standalone text and titles.

        Duplicated articles look like template text. Fixed text in the container is therefore kept
        if the host has almost no variable text there, and optional fixed text is kept if this page
        has none there.
        """
        tokens, tags = self.tokens, self.tokens.page.names
        node, excluded = self.content_box()
        inside = tokens.page.within([i == node for i in range(len(tags))])
        entry = self.entries[node]
        all_duplicates = bool(entry) and entry.fixed > COPY_RATIO * entry.variable
        content_blocks = []
        for block, text, is_fixed in zip(tokens.blocks, tokens.texts, self.is_fixed):
            element = block.element
            if tokens.furniture[element] or excluded[element]:
                continue
            if block.link_length > MAX_LINK_DENSITY * len(block.text):
                if not (tokens.in_article[element] and tags[element] in _PROSE_TAGS):
                    continue
            keep_fixed = all_duplicates or not (
                self.variable[node] or self._in_class_of(text, node)
            )
            if not is_fixed or inside[element] and keep_fixed:
                content_blocks.append(block.text)
        return content_blocks
