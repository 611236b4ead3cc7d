"""End-to-end CLI tests that feed each command's output into the next command."""

import pytest
from pyspark.errors import AnalysisException

from lurescope.llm.cli import main
from tests.llm.corpus import documents


def run(command, *flags, **options):
    main(
        [
            command,
            *flags,
            *(f"--{key.replace('_', '-')}={options[key]}" for key in options),
        ]
    )


def test_deduplicate_encode_and_pack_pipeline(spark, tmp_path):
    raw_path, deduplicated_path, encoded_path, batches_path = (
        str(tmp_path / name) for name in "abcd"
    )
    documents(
        spark, ["one text", "ONE text", "and then another text", None]
    ).write.parquet(raw_path)
    run("similar", "--drop", docs=raw_path, out=deduplicated_path)
    run("encode", docs=deduplicated_path, out=encoded_path)
    run("pack", encoded=encoded_path, out=batches_path, pad_id=50256, buckets=1)
    (batch,) = spark.read.parquet(batches_path).collect()
    assert dict(zip(batch.doc_ids, batch.lengths)) == {0: 2, 2: 4}
    with pytest.raises(AnalysisException, match="already exists"):
        run("licenses", docs=raw_path, out=encoded_path)


def test_page_archive_round_trip(spark, small_dir, tmp_path, out_dir):
    pages_path = f"{small_dir}/pages.parquet"
    archives_path = tmp_path / "archives"
    run("archive", pages=pages_path, out=archives_path)
    run("index", archives=archives_path)
    schema = "page_id bigint, http_status int"
    run(
        "records",
        archives=archives_path,
        out=out_dir,
        schema=schema,
        where="http_status = 200",
    )
    actual_df, expected_df = (
        spark.read.parquet(path).select("page_id") for path in (out_dir, pages_path)
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


@pytest.mark.parametrize(
    ("command", "column"),
    [
        ("rules", "host_blocked"),
        ("quality", "kept"),
        ("toxicity", "score"),
        ("licenses", "license_scan"),
        ("count", "n_tokens"),
    ],
)
def test_every_document_gets_a_result(spark, small_dir, out_dir, command, column):
    docs_path = f"{small_dir}/documents.parquet"
    flags = (
        [f"--labels={small_dir}/labels.parquet"]
        if command in ("quality", "toxicity")
        else []
    )
    run(command, *flags, docs=docs_path, out=out_dir)
    actual_df = spark.read.parquet(out_dir).dropna(subset=column)
    assert actual_df.count() == spark.read.parquet(docs_path).count()


def test_neighbours_returns_top_k(spark, small_dir, out_dir):
    vectors_path = f"{small_dir}/embeddings.parquet"
    run("neighbours", vectors=vectors_path, queries=vectors_path, out=out_dir, k=2)
    assert {row.rank for row in spark.read.parquet(out_dir).collect()} == {1, 2}


def test_extract_index_search_and_phrase_mining_pipeline(spark, small_dir, tmp_path):
    pages_path = f"{small_dir}/pages.parquet"
    get_path = lambda name: str(tmp_path / name)
    run("templates", pages=pages_path, out=get_path("templates"))
    run(
        "extract",
        pages=pages_path,
        templates=get_path("templates"),
        out=get_path("texts"),
    )
    texts_df = (
        spark.read.parquet(get_path("texts"))
        .where("length(text) > 500")
        .dropDuplicates(["text"])
    )
    docs_df = texts_df.selectExpr(
        "page_id AS doc_id", "page_id AS item_id", "'xx' AS lang", "text"
    )
    docs_df.write.parquet(get_path("docs"))
    run("invert", docs=get_path("docs"), out=get_path("index"))
    run(
        "search",
        postings=get_path("index"),
        items=get_path("docs"),
        out=get_path("hits"),
        k=3,
    )
    run("phrases", docs=get_path("docs"), out=get_path("phrases"), min_count=3, top=5)
    assert (
        spark.read.parquet(get_path("hits")).where("item_id = doc_id").count()
        == texts_df.count()
        > 0
    )
    assert spark.read.parquet(get_path("phrases")).count() == 5
