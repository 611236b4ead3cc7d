"""Command line entry points: `python -m lurescope <command>`.

Commands read raw files and write versioned tables. A TABLE argument accepts the output of another
command, a Parquet file or folder, or a CSV file with a header.
"""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lurescope.functions.urls import REJECTION_PATTERNS, SCHEMES
from lurescope.jobs import (
    corpus,
    crawl,
    end_to_end,
    explain,
    features,
    labels,
    lists,
    scoring,
    training,
)
from lurescope.models.boosted_trees import BoostingOptions
from lurescope.models.logistic import C_GRID
from lurescope.models.svd import COMPONENTS
from lurescope.operators import splits, terms
from lurescope.operators.crawl import crawl_queue
from lurescope.operators.domains import SuffixRules
from lurescope.operators.features import TextSource
from lurescope.plans.catalog import discover_queries
from lurescope.session import build_session
from lurescope.sources import csv_tables, files, filesystem, outputs, sample_folders
from lurescope.sources.scratch import OUTPUT_SETTING
from lurescope.sources.tables import read_table


def _is_csv(spark: SparkSession, path: str) -> bool:
    latest_path = [path, *outputs.list_current_versions(spark, path)][-1]
    return path.endswith((".csv", ".csv.gz")) or bool(
        filesystem.glob(spark, latest_path, "*.csv")
    )


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    if _is_csv(spark, path):
        return csv_tables.read_feature_csv(spark, path)
    if outputs.has_versions(spark, path):
        return outputs.read(spark, path)
    return spark.read.parquet(path)


def _read_model_bundles(spark: SparkSession, path: str) -> DataFrame:
    models_path = f"{path}/tree_models"
    return _read_table(
        spark, models_path if outputs.exists(spark, models_path) else path
    )


def _rules(spark: SparkSession, path: str) -> SuffixRules:
    return SuffixRules(
        files.read_suffix_list(spark, path)
        if path.endswith((".dat", ".txt"))
        else _read_table(spark, path)
    )


def _read_labels(spark: SparkSession, path: str) -> DataFrame:
    return (
        csv_tables.read_label_csv(spark, path)
        if _is_csv(spark, path)
        else _read_table(spark, path)
    )


def _read_samples(
    spark: SparkSession, args: Namespace, known_ids: DataFrame | None = None
) -> DataFrame:
    if args.folders:
        return sample_folders.read_sample_folders(spark, args.folders, known_ids)
    samples = _read_table(spark, args.samples)
    return (
        samples
        if known_ids is None
        else samples.join(known_ids.select("id"), "id", "left_anti")
    )


def _feature_options(args: Namespace) -> features.FeatureOptions:
    text_source = TextSource(args.main_text, args.text_length)
    return features.FeatureOptions(args.max_terms, args.components, text_source)


def _boosting_options(args: Namespace) -> BoostingOptions:
    return BoostingOptions(
        max_trees=args.max_trees, max_depth=args.max_depth, patience=args.patience
    )


def _training_options(args: Namespace) -> training.TrainingOptions:
    return training.TrainingOptions(
        args.max_terms,
        args.text_max_terms,
        tuple(args.c_grid),
        args.seed,
        _boosting_options(args),
    )


def audit_feeds(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report whether each feed file is fully readable and how many URLs it yields."""
    return lists.audit_feed_files(files.read_feeds(spark, args.feeds), args.out).table


def phish_list(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the phishing URL list from text and CSV feed files."""
    feed_lines = files.read_feeds(spark, args.feeds).lines
    rules = _rules(spark, args.suffixes)
    options = {
        "one_per_domain": args.one_per_domain,
        "seed": args.seed,
        "limit": args.limit,
    }
    return lists.build_phish_list(
        feed_lines, rules, args.out, allow=args.allow, **options
    ).table


def benign_list(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the benign URL list from ranking CSV files."""
    ranking_lines = files.read_rankings(spark, args.rankings)
    rules = _rules(spark, args.suffixes)
    options = {
        "one_per_domain": args.one_per_domain,
        "seed": args.seed,
        "limit": args.limit,
    }
    return lists.build_benign_list(
        ranking_lines, rules, args.out, scheme=args.scheme, **options
    ).table


def csv_lists(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert CSV feed files into lists of normalised URLs."""
    options = {
        "url_column": args.url_column or None,
        "default_scheme": args.scheme,
        "keep_repeats": args.keep_repeats,
    }
    feed_lines = files.read_feeds(spark, args.feeds).lines
    return lists.convert_csv_feeds(feed_lines, args.out, **options).table


def queue(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the crawler's work queue from URL lists."""
    return outputs.replace(
        crawl_queue(
            files.read_url_lists(spark, args.phish, args.benign), args.per_list
        ),
        args.out,
    )


def collect(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build samples, a log and run summaries from a crawl's recorded probes and attempts."""
    probes = _read_table(spark, args.probes)
    attempts = _read_table(spark, args.attempts)
    crawl_log = crawl.collect_crawl(
        probes, attempts, _rules(spark, args.suffixes), args.out, retries=args.retries
    ).table
    if args.export_folders:
        sample_folders.write_sample_folders(
            crawl.read_sample_store(spark, f"{args.out}/samples"), args.export_folders
        )
    return crawl_log


def inventory(spark: SparkSession, args: Namespace) -> DataFrame:
    """List every sample folder and report whether it can be loaded."""
    return corpus.take_inventory(spark, args.folders, args.out).table


def label(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the label table from the samples' metadata."""
    return labels.build_label_table(_read_samples(spark, args), args.out).table


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill missing labels from URL lists. OUT is a sample store, copied from the input if new."""
    samples = _read_samples(spark, args)
    url_lists = files.read_url_lists(spark, args.phish, args.benign)
    if not outputs.exists(spark, args.out):
        samples = outputs.replace(samples, args.out)
    return labels.backfill_labels(samples, url_lists, args.out).table


def extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the wide feature table from samples."""
    return features.build_feature_table(
        _read_samples(spark, args), args.out, _feature_options(args)
    ).table


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Audit the join between a page or feature table and the labels."""
    table = _read_table(spark, args.table)
    rules = _rules(spark, args.suffixes)
    return labels.audit_join(table, _read_labels(spark, args.labels), rules).table


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, save and evaluate all models on a feature table."""
    table = _read_table(spark, args.table)
    page_labels = args.labels and _read_labels(spark, args.labels)
    return training.train_suite(
        table, page_labels, args.out, _training_options(args), args.text_column
    ).table


def continue_training(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add trees to saved tree models by training on a newly labelled page or feature table."""
    table = _read_table(spark, args.table)
    page_labels = _read_labels(spark, args.labels)
    options = training.TrainingOptions(seed=args.seed, boosting=_boosting_options(args))
    bundles = _read_model_bundles(spark, args.models)
    return training.continue_tree_models(
        table, page_labels, bundles, args.out, options
    ).table


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a page or feature table with saved tree models."""
    table = _read_table(spark, args.table)
    bundles = _read_model_bundles(spark, args.models)
    return scoring.score_pages(table, bundles, args.out).table


def classify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Classify new samples with all tree and text models in a training run's output folder."""
    samples = _read_samples(
        spark, args, _read_table(spark, args.known) if args.known else None
    )
    return scoring.score_samples(samples, args.models, args.out).table


def explain_text(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute each page's term contributions with a text model in a training run's output folder."""
    job = explain.explain_flagged_texts if args.reasons else explain.explain_text_model
    return outputs.replace(
        job(_read_table(spark, args.table), args.models, args.c), args.out
    )


def mistakes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Explain every misclassified page in the given predictions using saved tree models."""
    table = _read_table(spark, args.table)
    predictions = _read_table(spark, args.predictions)
    bundles = _read_model_bundles(spark, args.models)
    return explain.explain_predictions(table, bundles, predictions, args.out).table


def importance(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute feature importances for saved tree models on a sample of pages.

    If labels are given, also explain the first misclassified pages.
    """
    table = _read_table(spark, args.table)
    bundles = _read_model_bundles(spark, args.models)
    sampling_options = {
        "sample_size": args.sample_size,
        "background_size": args.background_size,
    }
    importances = explain.explain_models(
        table, bundles, args.out, top_features=args.top_features, **sampling_options
    ).table
    if args.labels:
        explanation = explain.Explanation.draw(table, bundles, **sampling_options)
        explain.explain_mistakes(
            explanation, _read_labels(spark, args.labels), f"{args.out}/mistakes"
        )
    return importances


def run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run every stage on a folder of input tables, resuming any earlier run with the same OUT."""
    missing_tables = [
        name
        for name in ("feed_lines", "ranking_lines")
        if not filesystem.glob(spark, args.data, f"{name}.parquet")
    ]
    tables = (
        None if name in missing_tables else read_table(spark, args.data, name)
        for name in end_to_end.RunInputs._fields
    )
    options = end_to_end.RunOptions(
        args.phish_limit,
        args.benign_limit,
        args.skip_lists,
        _feature_options(args),
        _training_options(args),
    )
    return end_to_end.run_all(end_to_end.RunInputs(*tables), args.out, options)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query. OUT stores its result, job tables and streaming checkpoints."""
    if not args.out:
        return discover_queries()[args.name](spark, args.data)
    spark.conf.set(OUTPUT_SETTING, args.out)
    try:
        return outputs.replace(
            discover_queries()[args.name](spark, args.data), f"{args.out}/result"
        )
    finally:
        spark.conf.unset(OUTPUT_SETTING)


def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a table as CSV."""
    table = _read_table(spark, args.table)
    csv_tables.replace_csv(table, args.out, args.order_by)
    return table


def export_features(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a saved feature table as flat CSV, sorted by id, that the train command can read."""
    return features.export_feature_table(_read_table(spark, args.table), args.out).table


OPTIONS = {
    "out": {"help": "output folder"},
    "data": {"help": "folder of input tables"},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "feeds": {
        "nargs": "+",
        "metavar": "FILE",
        "help": "text or .csv feed files, in order of precedence",
    },
    "rankings": {
        "nargs": "+",
        "metavar": "FILE",
        "help": "ranking CSV files, in order of precedence",
    },
    "phish": {
        "nargs": "+",
        "default": [],
        "metavar": "LIST",
        "help": "phishing URL lists",
    },
    "benign": {
        "nargs": "+",
        "default": [],
        "metavar": "LIST",
        "help": "benign URL lists",
    },
    "suffixes": {"help": "suffix list (.dat or .txt) or TABLE of suffix rules"},
    "probes": {"metavar": "TABLE"},
    "attempts": {"metavar": "TABLE"},
    "samples": {"metavar": "TABLE", "help": "sample files as rows"},
    "folders": {
        "nargs": "+",
        "metavar": "ROOT",
        "help": "folders that hold one folder a sample",
    },
    "known": {
        "metavar": "TABLE",
        "help": "ids of samples to leave out, such as the corpus",
    },
    "table": {"metavar": "TABLE"},
    "labels": {"help": ".csv file or TABLE with id and label"},
    "models": {"help": "output folder of a training, or a TABLE of model bundles"},
    "predictions": {"metavar": "TABLE", "help": "with id, y_true and y_pred"},
    "allow": {
        "nargs": "+",
        "default": [],
        "choices": list(REJECTION_PATTERNS),
        "help": "filters to switch off",
    },
    "one_per_domain": {"action": argparse.BooleanOptionalAction, "default": True},
    "scheme": {"choices": SCHEMES, "default": "https"},
    "url_column": {"default": "url", "help": "empty if the files have no header"},
    "order_by": {"nargs": "+", "default": [], "metavar": "COLUMN"},
    "keep_repeats": {"action": "store_true"},
    "seed": {"type": int, "default": splits.SEED},
    "limit": {"type": int, "default": lists.LIST_LIMIT, "help": "0 keeps all"},
    "phish_limit": {"type": int, "default": lists.LIST_LIMIT, "help": "0 keeps all"},
    "benign_limit": {"type": int, "default": lists.LIST_LIMIT, "help": "0 keeps all"},
    "per_list": {
        "type": int,
        "default": 0,
        "help": "entries taken from each list; 0 keeps all",
    },
    "skip_lists": {
        "action": "store_true",
        "help": "keep the lists that are already in OUT",
    },
    "retries": {"type": int, "default": 1},
    "export_folders": {
        "metavar": "ROOT",
        "help": "also write every sample as a real folder",
    },
    "max_terms": {"type": int, "default": terms.VOCABULARY_SIZE},
    "text_max_terms": {"type": int, "default": terms.LARGE_VOCABULARY_SIZE},
    "components": {"type": int, "default": COMPONENTS},
    "main_text": {
        "action": "store_true",
        "help": "read pages without their boilerplate",
    },
    "text_length": {
        "type": int,
        "default": TextSource().max_length,
        "help": "0 keeps whole texts",
    },
    "text_column": {"default": "text"},
    "c_grid": {"nargs": "+", "type": float, "default": C_GRID, "metavar": "C"},
    "max_trees": {"type": int, "default": BoostingOptions.max_trees},
    "max_depth": {"type": int, "default": BoostingOptions.max_depth},
    "patience": {"type": int, "default": BoostingOptions.patience},
    "c": {"type": float, "default": 1.0, "help": "which of the text models"},
    "reasons": {
        "action": "store_true",
        "help": "only the strongest terms of the flagged pages",
    },
    "sample_size": {"type": int, "default": splits.SAMPLE_SIZE},
    "background_size": {"type": int, "default": splits.BACKGROUND_SIZE},
    "top_features": {"type": int, "default": explain.TOP_FEATURES},
}

# Maps each command to its (required, optional) options. "a|b" requires exactly one of the two.
COMMANDS: dict[Callable[[SparkSession, Namespace], DataFrame], tuple[str, str]] = {
    audit_feeds: ("feeds out", ""),
    phish_list: ("feeds suffixes out", "allow one_per_domain seed limit"),
    benign_list: ("rankings suffixes out", "scheme one_per_domain seed limit"),
    csv_lists: ("feeds out", "url_column scheme keep_repeats"),
    queue: ("out", "phish benign per_list"),
    collect: ("probes attempts suffixes out", "retries export_folders"),
    inventory: ("folders out", ""),
    label: ("samples|folders out", ""),
    backfill: ("samples|folders out", "phish benign"),
    extract: ("samples|folders out", "max_terms components main_text text_length"),
    audit: ("table labels suffixes", ""),
    train: (
        "table out",
        "labels text_column max_terms text_max_terms c_grid max_trees max_depth patience seed",
    ),
    continue_training: ("table labels models out", "max_trees max_depth patience seed"),
    score: ("table models out", ""),
    classify: ("samples|folders models out", "known"),
    explain_text: ("table models out", "c reasons"),
    importance: ("table models out", "labels sample_size background_size top_features"),
    mistakes: ("table models predictions out", ""),
    run_all: (
        "data out",
        "phish_limit benign_limit skip_lists max_terms text_max_terms components "
        "main_text text_length c_grid max_trees max_depth patience seed",
    ),
    query: ("name data", "out"),
    export: ("table out", "order_by"),
    export_features: ("table out", ""),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command line arguments. The result's `run` attribute is the command handler."""
    parser = argparse.ArgumentParser(prog="lurescope", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, (required, optional) in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for spec in f"{required} {optional}".split():
            group = subparser.add_mutually_exclusive_group(
                required=spec in required.split()
            )
            for name in spec.split("|"):
                group.add_argument(f"--{name.replace('_', '-')}", **OPTIONS[name])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lurescope").setLevel(logging.INFO)
    args.run(build_session(), args).show(truncate=60)
