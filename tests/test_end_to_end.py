"""End-to-end tests for running pipeline stages and resuming a run through the CLI."""

from dataclasses import replace

import pytest

from lurescope import cli
from lurescope.sources import outputs
from lurescope.sources.tables import read_table
from tests.brute_force import crawl, lists


def fail(*_, **__):
    raise RuntimeError("stopped")


def test_cli_runs_pipeline_from_raw_files_to_explanations(spark, small_dir, tmp_path):
    def run(command):
        args = cli.parse_arguments(
            command.replace("DATA", small_dir).replace("WORK", str(tmp_path)).split()
        )
        return args.run(spark, args).count()

    (tmp_path / "feed.csv").write_text(
        "url\nhttps://a.test/1\nhttps://www.a.test/2\nhttp://10.0.0.1/\n"
    )
    (tmp_path / "ranking.csv").write_text("1,b.test\n")
    (tmp_path / "suffixes.dat").write_text("test\n")
    assert (
        run(
            "phish-list --feeds WORK/feed.csv --suffixes WORK/suffixes.dat --allow ip_host "
            "--out WORK/phish"
        )
        == 2
    )
    assert (
        run(
            "benign-list --rankings WORK/ranking.csv --suffixes WORK/suffixes.dat --out WORK/benign"
        )
        == 1
    )
    assert run("csv-lists --feeds WORK/feed.csv --out WORK/converted") == 3
    assert run("queue --phish WORK/phish --benign WORK/benign --out WORK/queue") == 3
    run(
        "collect --probes DATA/url_probes.parquet --attempts DATA/render_attempts.parquet "
        "--suffixes DATA/suffix_rules.parquet --out WORK/crawl --export-folders WORK/folders"
    )
    sample_count = run("label --samples WORK/crawl/samples --out WORK/labels")
    assert (
        run("backfill --folders WORK/folders --phish WORK/phish --out WORK/store")
        == sample_count
    )
    assert (
        run("extract --samples WORK/store --components 3 --out WORK/wide")
        == sample_count
    )
    assert (
        run(
            "audit --table WORK/wide/features --labels WORK/labels --suffixes WORK/suffixes.dat"
        )
        == 1
    )
    assert (
        run(
            "train --table WORK/wide/features --labels WORK/labels --max-terms 10 --c-grid 1 "
            "--out WORK/models"
        )
        == 5
    )
    models_arg = "--models WORK/models/tree_models"
    for _ in range(2):
        assert (
            run(f"score --table WORK/wide/pages {models_arg} --out WORK/scores")
            == 4 * sample_count
        )
    assert (
        run("classify --folders WORK/folders --models WORK/models --out WORK/new")
        == 5 * sample_count
    )
    predictions_arg = "--predictions WORK/models/reports/test_predictions"
    case_row_count = run(
        f"mistakes --table WORK/wide/pages {models_arg} {predictions_arg} --out WORK/cases"
    )
    assert case_row_count % (14 + 9 + 28 + 38) == 0
    assert (
        run(
            f"importance --table WORK/wide/features {models_arg} --labels WORK/labels --out WORK/why"
        )
        == 14 + 9 + 28 + 38
    )
    assert (
        run("export --table WORK/scores --order-by id model --out WORK/csv")
        == 4 * sample_count
    )
    assert run("query --name class_weights --data DATA") == 2
    assert (
        run("export-features --table WORK/wide/features --out WORK/flat")
        == sample_count
    )
    flat_table_args = "--table WORK/flat --labels WORK/labels --text-column none"
    assert run(f"train {flat_table_args} --out WORK/flat-models") == 3


def test_query_persists_tables_and_resumes_stream(spark, small_dir, out_dir):
    args = cli.parse_arguments(
        ["query", "--name", "stream_url_state", "--data", small_dir, "--out", out_dir]
    )
    assert args.run(spark, args).count() == args.run(spark, args).count() > 0
    assert len(outputs.list_current_versions(spark, f"{out_dir}/url-state/table")) == 1
