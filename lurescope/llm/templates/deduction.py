"""Infer each host's template from all its pages, and extract the content of the template's slots.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). Tokens
generated by the same part of a template occur equally often on every page, so they share an
occurrence vector and form an *equivalence class*. A class is *valid* if its tokens appear in a
consistent order and it is always nested in the same gap of another class. The nested valid classes
make up the template.

Occurrence vectors are never materialised. Each is fingerprinted by the sum of its entries' hashes,
which can be aggregated across tasks, so even the largest host's pages never go to a single task.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.llm.joins import MAX_HOT_KEYS, join_group_facts
from lurescope.llm.tasks import make_batch_udf
from lurescope.llm.templates.slots import (
    INCONSISTENT,
    Entry,
    Overlay,
    hash_arrangements,
)
from lurescope.llm.templates.tokens import ROOT, Kind, TokenPage
from lurescope.operators.joins import broadcast_if_small
from lurescope.sources.scratch import checkpoint, stage_to_parquet

# Pages per salt bucket (`lane`) for large hosts, to limit skew when the template join shuffles.
PAGES_PER_LANE = 20_000
BLOCK_SEPARATOR = "\n\n"

_HOST = r"^\s*+(?:[^:/?#]*+:)?//(?:[^/?#@]*+@)?+([^/?#]{1,300})"
_TOKEN_COUNTS_TYPE = "array<struct<token:bigint,kind:int,count:int>>"
_TOKEN_COUNT_ARROW_TYPE = pa.struct(
    {"token": pa.int64(), "kind": pa.int32(), "count": pa.int32()}
)
_OCCURRENCES_TYPE = (
    "array<struct<token:bigint,class_id:bigint,is_record:boolean,"
    "arrangement:bigint,variable:bigint,fixed:bigint>>"
)
_OCCURRENCE_ARROW_TYPE = pa.struct(
    {"token": pa.int64(), "class_id": pa.int64(), "is_record": pa.bool_()}
    | dict.fromkeys(("arrangement", "variable", "fixed"), pa.int64())
)


@dataclass(frozen=True)
class TemplateOptions:
    """Support and agreement thresholds for template inference.

    A class must occur on at least `min_pages` and at least `min_share` of its host's pages, which
    limits a template to 1 / `min_share` times the tokens of an average page. A class is valid if it
    has the same arrangement on at least `min_agreement` of the pages that contain it.
    """

    min_pages: int = 3
    min_share: float = 0.1
    min_agreement: float = 0.9

    def __post_init__(self):
        if self.min_pages < 2 or not (
            0 < self.min_share <= 1 and 0 < self.min_agreement <= 1
        ):
            raise ValueError(
                "a template needs two pages, and shares above 0 and at most 1"
            )


def _token_counts(pages: pa.Array) -> pa.Array:
    counts = (TokenPage(html.as_py()).counts().items() for html in pages)
    return pa.array(
        [[(*key, count) for key, count in page] for page in counts],
        pa.list_(_TOKEN_COUNT_ARROW_TYPE),
    )


def _iter_overlays(rows: pa.StructArray) -> Iterator[Overlay]:
    templates = {}
    for host, entries, html in zip(*rows.flatten()):
        if (host := host.as_py()) not in templates:
            entry_values = (entry.values() for entry in entries.as_py() or ())
            templates[host] = {token: Entry(*fields) for token, *fields in entry_values}
        yield Overlay(TokenPage(html.as_py()), templates[host])


def _sightings(rows: pa.StructArray) -> pa.Array:
    def get_page_occurrences(overlay: Overlay) -> list[tuple]:
        tokens = overlay.tokens
        variable = Counter()
        fixed = Counter()
        for role, *prose_counts in zip(tokens.roles, overlay.variable, overlay.fixed):
            variable[role] += prose_counts[0]
            fixed[role] += prose_counts[1]
        arrangements = hash_arrangements(tokens, overlay.template)
        return [
            (
                token,
                *entry[:2],
                arrangements[entry.class_id],
                variable[token],
                fixed[token],
            )
            for token in {*tokens.roles, *tokens.texts, *tokens.leads}
            if (entry := overlay.template.get(token))
        ]

    return pa.array(
        list(map(get_page_occurrences, _iter_overlays(rows))),
        pa.list_(_OCCURRENCE_ARROW_TYPE),
    )


def _main_texts(rows: pa.StructArray) -> pa.Array:
    texts = [
        BLOCK_SEPARATOR.join(overlay.main_blocks()) for overlay in _iter_overlays(rows)
    ]
    return pa.array(texts, pa.string())


def _add_page_and_host_keys(
    pages: DataFrame, id_column: str, url: str, html: str
) -> DataFrame:
    """Add a `page` hash and a `host` key, falling back to the page hash if the URL has no host."""
    pages = pages.select(id_column, url, html).toDF("page_id", "url", "html")
    page_hash = F.xxhash64("page_id", "url", "html")
    host = F.lower(F.regexp_extract("url", _HOST, 1))
    host = F.when(host != "", host).otherwise(F.concat(F.lit("/"), page_hash))
    return pages.withColumns({"host": host, "page": page_hash})


def _join_templates(pages: DataFrame, templates: DataFrame, how: str) -> DataFrame:
    """Join each page to its host's `template`, salting hot hosts in case the join shuffles."""
    total_pages = templates.agg(F.sum("n_pages")).first()[0] or 0
    hot_hosts = templates.where(
        F.col("n_pages") > max(total_pages / MAX_HOT_KEYS, PAGES_PER_LANE)
    )
    hot_hosts = F.broadcast(
        hot_hosts.select(
            "host", F.ceil(F.col("n_pages") / PAGES_PER_LANE).alias("lanes")
        )
    )
    n_salts = F.coalesce("lanes", F.lit(1))
    salted_templates = templates.join(hot_hosts, "host", "left").select(
        "host", F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("lane"), "template"
    )
    salted_pages = pages.join(hot_hosts, "host", "left").withColumn(
        "lane", F.pmod("page", n_salts)
    )
    return salted_pages.join(
        broadcast_if_small(salted_templates), ["host", "lane"], how
    )


def _overlay_input_struct() -> Column:
    return F.struct("host", "template", "html")


def _find_equivalence_classes(pages: DataFrame, options: TemplateOptions) -> DataFrame:
    """Build a candidate `template` per host from its frequent classes that contain markup.

    A text-only class is a passage shared by many articles, so it is excluded from the template.
    """
    counts = make_batch_udf(pages.sparkSession, _token_counts, _TOKEN_COUNTS_TYPE)(
        "html"
    )
    entry_hash = F.xxhash64("page", "count")
    hash_sums = (
        F.sum(F.shiftright(entry_hash, shift).bitwiseAND(2**29 - 1))
        for shift in (0, 32)
    )
    vectors = checkpoint(
        pages.select("host", "page", F.inline(counts))
        .groupBy("host", "token", "kind")
        .agg(
            F.count("*").alias("support"),
            F.sum("count").alias("total"),
            F.xxhash64(*hash_sums).alias("vector"),
        )
        .where(F.col("support") >= options.min_pages)
    )
    hosts = vectors.where(F.col("token") == ROOT).select(
        "host", F.col("support").alias("n_pages")
    )
    is_record = (
        (F.col("total") > F.col("support"))
        & (F.min("kind") == Kind.TEXT.value)
        & (F.max("kind") == Kind.TAG.value)
    )
    classes = (
        join_group_facts(vectors, hosts, "host", "n_pages")
        .where(F.col("support") >= options.min_share * F.col("n_pages"))
        .groupBy("host", "n_pages", "support", "total", "vector")
        .agg(
            F.collect_list("token").alias("tokens"),
            F.min("token").alias("class_id"),
            is_record.alias("is_record"),
            (F.max("kind") >= Kind.TAG.value).alias("has_markup"),
        )
        .where("has_markup")
    )
    return stage_to_parquet(
        classes.withColumn("token", F.explode("tokens"))
        .groupBy("host", "n_pages")
        .agg(
            F.collect_list(F.struct("token", "class_id", "is_record")).alias("template")
        )
    )


def deduce_templates(
    pages: DataFrame,
    options: TemplateOptions = TemplateOptions(),
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return `host`, `n_pages` and `template` for every host that has a template.

    Makes two passes over all pages. A template lists the tokens of the valid classes, each with the
    fields of `slots.Entry`. Null HTML is treated as an empty page, and a page whose URL has
    no host is not grouped with other pages. Duplicate rows are counted separately, empty input
    returns no rows, and all other columns are ignored.
    """
    pages = _add_page_and_host_keys(pages, id_column, url, html)
    classes = _find_equivalence_classes(pages, options)
    occurrences = make_batch_udf(pages.sparkSession, _sightings, _OCCURRENCES_TYPE)(
        _overlay_input_struct()
    )
    token_cols = ["token", "class_id", "is_record"]
    prose_cols = ["variable", "fixed"]
    n_agreeing_pages = F.max(
        F.when(F.col("arrangement") != INCONSISTENT, F.col("pages"))
    )
    valid_templates = (
        _join_templates(pages, classes, "inner")
        .select("host", F.inline(occurrences))
        .groupBy("host", *token_cols, "arrangement")
        .agg(
            F.count("*").alias("pages"),
            *(F.sum(name).alias(name) for name in prose_cols),
        )
        .groupBy("host", *token_cols)
        .agg(
            (n_agreeing_pages / F.sum("pages")).alias("agreement"),
            *((F.sum(name) / F.sum("pages")).alias(name) for name in prose_cols),
        )
        .where(F.col("agreement") >= options.min_agreement)
        .groupBy("host")
        .agg(
            F.sort_array(F.collect_list(F.struct(*token_cols, *prose_cols))).alias(
                "template"
            )
        )
    )
    return stage_to_parquet(
        classes.select("host", "n_pages").join(valid_templates, "host")
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return each page's `page_id`, `url` and main `text`, inferring `templates` if not provided.

    The main text is the article without menus, headers, footers, sidebars, notices, adverts, forms
    or reader comments. Its blocks are decoded, whitespace-normalised and joined in page order with
    blank lines. If a host has no template, extraction falls back to the page's markup and prose.

    Pages are not truncated. Null or empty HTML produces empty text, and null ids and URLs stay
    null. When containers tie, neither is preferred. Each input row produces one output row, so
    duplicates are preserved and empty input returns no rows. All other columns are ignored.
    """
    if templates is None:
        templates = deduce_templates(pages, TemplateOptions(), id_column, url, html)
    text = make_batch_udf(pages.sparkSession, _main_texts, "string")(
        _overlay_input_struct()
    )
    joined = _join_templates(
        _add_page_and_host_keys(pages, id_column, url, html), templates, "left"
    )
    return joined.select("page_id", "url", text.alias("text"))
