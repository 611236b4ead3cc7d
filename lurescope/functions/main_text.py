"""Extract a page's main text, removing menus, footers and other boilerplate.

Semantic elements and descriptive container names are used when present. Otherwise, blocks are
classified by length and link density, following Kohlschütter et al., "Boilerplate Detection Using
Shallow Text Features" (2010). Only tag matching needs Python; block selection uses expressions.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lurescope.functions.elements import parse_html
from lurescope.functions.furniture import MIN_PROSE_LENGTH, Layout
from lurescope.functions.strings import evaluate_once
from lurescope.tasks import prepare_tasks, slice_by_bytes

MAX_LINK_DENSITY = 0.5
# Articles below this fraction of a page's prose are treated as teasers rather than main content.
MIN_ARTICLE_SHARE = 0.25
# A short `main` element below this fraction is treated as a placeholder populated by scripts.
MIN_SHELL_SHARE = 0.05

_LEGAL_NOTICE = (
    r"(?i)^(©|\(c\)|copyright\b.{0,40}(©|\(c\)|[0-9]{4}|$))"
    r"|all rights reserved|\b(we use|uses) cookies"
)
_MAX_NOTICE_LENGTH = 400
_LINK_SEPARATOR = " [|·•»›/] "
# Kana, Han and Hangul characters, each carrying about as much information as three letters.
_CJK_CHARACTER = "[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7a3]"

_CONTAINER_TAGS = frozenset(
    "article center div fieldset form header main section td".split()
)
_BLOCKS_TYPE = (
    "array<struct<place:int,text:string,link_length:int,container:int,"
    "furniture:boolean,main:boolean,article:boolean,header:boolean>>"
)
_BLOCK_ARROW_TYPE = pa.struct(
    {
        "place": pa.int32(),
        "text": pa.string(),
        "link_length": pa.int32(),
        "container": pa.int32(),
    }
    | dict.fromkeys(("furniture", "main", "article", "header"), pa.bool_())
)


def _iter_page_blocks(html: str | None) -> Iterator[tuple]:
    layout = Layout(page := parse_html(html))
    flags = (
        layout.furniture(),
        *map(layout.inside, ("main", "article")),
        layout.beside("header"),
    )
    containers = [0] * len(page.names)
    for element, (name, parent) in enumerate(zip(page.names, page.parents)):
        containers[element] = element if name in _CONTAINER_TAGS else containers[parent]
    for position, (element, _, text, link_length) in enumerate(layout.blocks):
        # Text directly inside a cell indicates a data table, so group it with the surrounding text.
        container = containers[
            page.parents[element] if page.names[element] == "td" else element
        ]
        yield position, text, link_length, container, *(mask[element] for mask in flags)


def _extract_text_blocks(html: Column | str) -> Column:
    """Extract a page's text blocks as an array of structs.

    Each block has its array index (`place`), `text`, link text length (`link_length`), `container`
    index, and flags for boilerplate (`furniture`) and `main`, `article` and `header` elements.
    """

    def parse_slice(pages: pa.Array) -> pa.Array:
        return pa.array(
            [list(_iter_page_blocks(page.as_py())) for page in pages],
            pa.list_(_BLOCK_ARROW_TYPE),
        )

    def parse_batch(pages: pa.Array) -> pa.Array:
        return pa.concat_arrays([parse_slice(chunk) for chunk in slice_by_bytes(pages)])

    prepare_tasks(SparkSession.active())
    # Marked non-deterministic only to stop the optimiser from inlining it into later expressions.
    return F.arrow_udf(parse_batch, _BLOCKS_TYPE).asNondeterministic()(html)


def _rejection_reason(block: Column) -> Column:
    """Return the reason a block is rejected regardless of context, or null if it is a candidate."""
    length = F.length(block.text)
    cleaned_text = F.regexp_replace(block.text, _LINK_SEPARATOR, "")
    return (
        F.when(block.furniture, "furniture")
        .when(block.link_length >= MAX_LINK_DENSITY * F.length(cleaned_text), "links")
        .when(
            (length <= _MAX_NOTICE_LENGTH) & block.text.rlike(_LEGAL_NOTICE), "notice"
        )
    )


def _join_block_text(blocks: Column) -> Column:
    return F.array_join(blocks["text"], "\n")


def _is_long(text: Column) -> Column:
    length = F.length(text)
    weighted_length = length + 2 * F.regexp_count(text, F.lit(_CJK_CHARACTER))
    return (length >= MIN_PROSE_LENGTH) | (weighted_length >= MIN_PROSE_LENGTH)


def _group_passages(blocks: Column) -> Column:
    """Group blocks that are consecutive on the page and share a container into passages."""

    def mark_passage_start(block: Column, i: Column) -> Column:
        previous = F.get(blocks, i - 1)
        is_continuation = (previous.place + 1 == block.place) & (
            previous.container == block.container
        )
        return F.when(is_continuation, None).otherwise(i)

    def split_passages(starts: Column) -> Column:
        def slice_passage(start: Column, i: Column) -> Column:
            end = F.coalesce(F.get(starts, i + 1), F.array_size(blocks))
            return F.slice(blocks, start + 1, end - start)

        return F.transform(starts, slice_passage)

    return evaluate_once(
        F.array_compact(F.transform(blocks, mark_passage_start)), split_passages
    )


def _select_prose_blocks(blocks: Column) -> Column:
    """Select passages containing a long block, including their lists and tables.

    The block immediately before a long block is also selected.
    """

    def build_prose_mask(passage: Column) -> Column:
        return F.array_repeat(
            F.exists(passage["text"], _is_long), F.array_size(passage)
        )

    def filter_blocks(prose_mask: Column) -> Column:
        return F.filter(
            blocks, lambda _, i: prose_mask[i] | _is_long(F.get(blocks, i + 1).text)
        )

    return evaluate_once(
        F.flatten(F.transform(_group_passages(blocks), build_prose_mask)), filter_blocks
    )


def _select_content_blocks(blocks: Column) -> Column:
    """Select non-rejected blocks from `main`, falling back to articles and then to prose."""

    def build_regions(candidates: Column) -> Column:
        return F.array(
            F.filter(candidates, lambda block: block.main),
            F.filter(candidates, lambda block: block.article),
            evaluate_once(
                F.filter(candidates, lambda block: ~block.header), _select_prose_blocks
            ),
        )

    def select_region(regions: Column) -> Column:
        main = regions[0]
        articles = regions[1]
        prose = regions[2]
        main_length, articles_length, prose_length = (
            F.length(_join_block_text(region)) for region in (main, articles, prose)
        )
        return (
            F.when(
                (main_length > MIN_SHELL_SHARE * prose_length)
                | _is_long(_join_block_text(main)),
                main,
            )
            .when(articles_length >= MIN_ARTICLE_SHARE * prose_length, articles)
            .otherwise(prose)
        )

    return evaluate_once(
        evaluate_once(
            F.filter(blocks, lambda block: _rejection_reason(block).isNull()),
            build_regions,
        ),
        select_region,
    )


def main_text(html: Column | str) -> Column:
    """Return a page's content blocks, one per line, or an empty string if it has none.

    Blocks come from the `main` element, falling back to articles and then to prose.
    """
    return _join_block_text(_select_content_blocks(_extract_text_blocks(html)))


def classify_blocks(html: Column | str) -> Column:
    """Return every block in page order, with its 1-based `block_no`, `text` and `verdict`.

    Blocks marked `kept` make up `main_text`. The other verdicts are `furniture` (boilerplate),
    `links` (high link density), `notice` (legal notice) and `stray` (outside the main content).
    """

    def assign_verdicts(blocks: Column, content_positions: Column) -> Column:
        def build_entry(position: Column, verdict: Column) -> Column:
            fields = {
                "block_no": position + 1,
                "text": blocks[position].text,
                "verdict": verdict,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        def build_rejected_entry(position: Column) -> Column:
            return build_entry(
                position,
                F.coalesce(_rejection_reason(blocks[position]), F.lit("stray")),
            )

        rejected = F.transform(
            F.array_except(blocks["place"], content_positions), build_rejected_entry
        )
        return F.concat(
            F.transform(
                content_positions, lambda position: build_entry(position, F.lit("kept"))
            ),
            rejected,
        )

    def classify_page_blocks(blocks: Column) -> Column:
        return F.sort_array(
            evaluate_once(
                _select_content_blocks(blocks)["place"],
                lambda positions: assign_verdicts(blocks, positions),
            )
        )

    return evaluate_once(_extract_text_blocks(html), classify_page_blocks)
