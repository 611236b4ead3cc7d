"""Run one training-data operator on Parquet tables or web archives.

A table is written as Parquet to `--out`, which must not exist yet, so one command's output can be
the next one's input.
"""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lurescope.llm.jaccard.join import drop_near_duplicates, cluster_similar_documents
from lurescope.llm.jaccard.segments import Similarity
from lurescope.llm.licenses import scan_licenses
from lurescope.llm.neighbours.index import nearest_neighbours
from lurescope.llm.packing import PackingOptions, pack_token_ids
from lurescope.llm.phrases.mining import PhraseOptions, mine_collocations
from lurescope.llm.quality.classifier import classify_quality, drop_low_quality
from lurescope.llm.quality.host_rules import apply_host_rules
from lurescope.llm.search.index import build_index, load_index
from lurescope.llm.templates.deduction import (
    TemplateOptions,
    deduce_templates,
    extract_main_text,
)
from lurescope.llm.tokens.coding import DEFAULT_RANKS, encode_texts
from lurescope.llm.tokens.counting import DEFAULT_TOKENIZER, count_tokens
from lurescope.llm.toxicity import classifier as toxicity
from lurescope.llm.warc.columns import DEFAULT_SCHEMA
from lurescope.llm.warc.offsets import index_archives
from lurescope.llm.warc.pages import archive_pages
from lurescope.llm.warc.source import read_warc
from lurescope.session import build_session
from lurescope.sources.tables import spread

Command = Callable[[SparkSession, Namespace], DataFrame | None]

PATHS = {
    "docs": "table with doc_id and text",
    "encoded": "table with doc_id and token_ids, as `encode` writes it",
    "labels": "table with doc_id, and quality or toxic as 0 or 1",
    "pages": "table with page_id, url and html",
    "vectors": "table with vec_id and embedding",
    "queries": "table with vec_id and embedding",
    "items": "table with item_id and text",
    "postings": "the folder that `invert` wrote",
    "archives": "a web archive, or a folder of them",
    "out": "the folder to write",
}


def _read_docs(spark: SparkSession, args: Namespace) -> DataFrame:
    return spread(spark.read.parquet(args.docs), "doc_id")


def _rules(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply quality rules to documents and their hosts."""
    return apply_host_rules(_read_docs(spark, args), host=args.host)


def _quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score document quality using host and path priors."""
    operator = drop_low_quality if args.drop else classify_quality
    return operator(
        _read_docs(spark, args), spark.read.parquet(args.labels), args.host, args.path
    )


def _toxicity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a classifier on confirmed toxic documents and score all documents."""
    docs = _read_docs(spark, args)
    options = toxicity.ToxicityOptions(args.class_prior)
    model = toxicity.train_toxicity(docs, spark.read.parquet(args.labels), options)
    return (toxicity.drop_toxic if args.drop else toxicity.score_toxicity)(docs, model)


def _similar(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cluster exact and near-duplicate documents."""
    docs = _read_docs(spark, args)
    similarity = Similarity(args.words, args.percent)
    if args.drop:
        return drop_near_duplicates(docs, similarity)
    return cluster_similar_documents(docs, similarity, count_links=args.count_links)


def _licenses(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the license notices of each document."""
    return scan_licenses(_read_docs(spark, args))


def _count(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the token count of each document."""
    return count_tokens(_read_docs(spark, args), args.tokenizer)


def _encode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the token ids of each document."""
    return encode_texts(_read_docs(spark, args), args.ranks)


def _pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Pack encoded documents into padded training batches."""
    options = PackingOptions(args.buckets, args.max_length, args.token_budget)
    return pack_token_ids(spark.read.parquet(args.encoded), args.pad_id, options)


def _neighbours(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the nearest neighbours of each query vector."""
    vectors, queries = map(spark.read.parquet, (args.vectors, args.queries))
    return nearest_neighbours(vectors, queries, args.k, args.recall)


def _invert(spark: SparkSession, args: Namespace) -> None:
    """Build the inverted index used by `search`."""
    build_index(_read_docs(spark, args), args.out)


def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrieve the top-k documents for each item by keyword search."""
    return load_index(spark, args.postings).search(
        spark.read.parquet(args.items), args.k
    )


def _phrases(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the collocations of each language."""
    options = PhraseOptions(args.min_count, args.max_words, top=args.top)
    return mine_collocations(_read_docs(spark, args), options, lang=args.lang)


def _read_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    return spread(spark.read.parquet(args.pages), "page_id")


def _templates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Infer the page template of each host."""
    return deduce_templates(
        _read_pages(spark, args), TemplateOptions(args.min_pages, args.min_share)
    )


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract the main text of each page."""
    templates = spark.read.parquet(args.templates) if args.templates else None
    return extract_main_text(_read_pages(spark, args), templates)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Append pages to a directory of web archives, deduplicating payloads."""
    archive_pages(spark.read.parquet(args.pages), args.out)


def _index(spark: SparkSession, args: Namespace) -> None:
    """Index web archives written by other tools to make them splittable."""
    index_archives(spark, args.archives)


def _records(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read web archive records that match a filter into a table."""
    return read_warc(spark, args.archives, args.schema, args.where)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m lurescope.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, paths: str, **defaults: int | float | str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path in paths.split():
            subparser.add_argument(f"--{path}", required=True, help=PATHS[path])
        for option, value in defaults.items():
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(
                flag, type=type(value), default=value, help="default: %(default)s"
            )
        return subparser

    add_command("rules", _rules, "docs out", host="source")
    quality_parser = add_command(
        "quality", _quality, "docs labels out", host="source", path="lang"
    )
    toxicity_parser = add_command("toxicity", _toxicity, "docs labels out")
    toxicity_parser.add_argument(
        "--class-prior", type=float, help="the share of toxic documents, if known"
    )
    similar_parser = add_command(
        "similar",
        _similar,
        "docs out",
        words=Similarity.width,
        percent=Similarity.percent,
    )
    similar_parser.add_argument(
        "--count-links", action="store_true", help="quadratic in near copies"
    )
    for subparser in (quality_parser, toxicity_parser, similar_parser):
        subparser.add_argument(
            "--drop", action="store_true", help="write the kept documents instead"
        )
    add_command("licenses", _licenses, "docs out")
    add_command("count", _count, "docs out", tokenizer=DEFAULT_TOKENIZER)
    add_command("encode", _encode, "docs out", ranks=DEFAULT_RANKS)
    add_command(
        "pack",
        _pack,
        "encoded out",
        buckets=PackingOptions.n_buckets,
        max_length=PackingOptions.max_length,
        token_budget=PackingOptions.token_budget,
    ).add_argument(
        "--pad-id", type=int, required=True, help="the id that fills sequences up"
    )
    add_command("neighbours", _neighbours, "vectors queries out", k=10, recall=0.95)
    add_command("invert", _invert, "docs out")
    add_command("search", _search, "postings items out", k=10)
    add_command(
        "phrases",
        _phrases,
        "docs out",
        lang="lang",
        min_count=PhraseOptions.min_count,
        max_words=PhraseOptions.max_words,
        top=PhraseOptions.top,
    )
    add_command(
        "templates",
        _templates,
        "pages out",
        min_pages=TemplateOptions.min_pages,
        min_share=TemplateOptions.min_share,
    )
    extract_parser = add_command("extract", _extract, "pages out")
    extract_parser.add_argument(
        "--templates", help="what `templates` wrote; default: the pages' own"
    )
    add_command("archive", _archive, "pages out")
    add_command("index", _index, "archives")
    add_command(
        "records", _records, "archives out", schema=DEFAULT_SCHEMA, where="true"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    result = args.run(build_session(args.master), args)
    if result is not None:
        result.write.parquet(args.out)
