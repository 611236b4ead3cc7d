"""Test the pipeline stages from raw documents to batches on a corpus with injected defects."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from lurescope.llm import queries
from lurescope.llm.tables import read_table
from lurescope.llm.tokens.coding import decode_ids
from lurescope.sources.scratch import stage_to_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_toxic_text,
    junk,
    prose,
    with_conflicting_columns,
    write_corpus,
)


@pytest.fixture
def planted(spark, tmp_path):
    """Write a corpus with injected defects and return its directory and doc IDs by category."""
    rng = random.Random(4)
    clean = [prose(rng, rng.randint(100, 300)) for _ in range(400)] + [prose(rng, 6000)]
    texts_by_category = {
        "clean": clean,
        "junk": [junk(rng, rng.randint(100, 300)) for _ in range(80)] + [None, ""],
        "toxic": [generate_toxic_text(rng, rng.randint(100, 300)) for _ in range(80)],
        "copy": clean[:10] + [apply_random_edits(rng, text, 1) for text in clean[5:30]],
    }
    rows = [
        (category, text)
        for category, texts in texts_by_category.items()
        for text in texts
    ]
    documents = [
        (i, text, None, [None, "a", "b"][i % 3], None)
        for i, (_, text) in enumerate(rows)
    ]
    labels = [
        (i, int(category != "junk"), int(category == "toxic"))
        for i, (category, _) in enumerate(rows)
    ]
    ids = {
        category: {i for i, row in enumerate(rows) if row[0] == category}
        for category in texts_by_category
    }
    return (
        write_corpus(tmp_path, documents=documents + documents[:1], labels=labels[::2]),
        ids,
    )


def test_each_stage_drops_only_its_target_category(spark, planted):
    corpus_dir, ids_by_category = planted
    docs = with_conflicting_columns(read_table(spark, corpus_dir, "documents"))
    columns = docs.columns
    remaining_ids = set().union(*ids_by_category.values())
    dropped_categories = ("junk", "toxic", "copy", None)
    for (_, stage), category in zip(
        corpus_pipeline.STAGES, dropped_categories, strict=True
    ):
        docs = stage_to_parquet(stage(spark, docs, corpus_dir))
        remaining_ids -= ids_by_category.get(category, set())
        assert {row.doc_id for row in docs.select("doc_id").collect()} == remaining_ids
        assert category is None or docs.columns == columns
    assert docs.where("doc_id = 0").count() == 2 and docs.where("piece > 0").count() > 0


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_classifier", {-1, -2, -3}),
        ("toxicity", {-7, "rude"}),
        ("ngram_jaccard_join", {-5}),
    ],
)
def test_filter_stage_handles_edge_cases_in_isolation(
    spark, planted, tmp_path_factory, name, dropped
):
    rng = random.Random(5)
    duplicate = prose(rng, 200)
    toxic = generate_toxic_text(rng, 100)
    cases = [
        (-1, None),
        (-2, ""),
        (-3, " \n"),
        (-4, prose(rng, 20_000)),
        (-5, duplicate),
        (-6, duplicate),
    ]
    cases += [
        (-6, duplicate),
        (-7, toxic),
        ("null", None),
        ("tied", duplicate),
        ("rude", toxic),
    ]
    rows = [
        (key if type(key) is int else None, text, None, None, -1) for key, text in cases
    ]
    corpus_dirs = planted[0], write_corpus(
        tmp_path_factory.mktemp("awkward"), documents=rows
    )
    base_df, edge_case_df = (
        read_table(spark, corpus_dir, "documents") for corpus_dir in corpus_dirs
    )
    docs = with_conflicting_columns(base_df.union(edge_case_df))
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, planted[0])
    assert filtered_df.columns == docs.columns
    assert Counter(
        row[:5] for row in filtered_df.where("n_chars = -1").collect()
    ) == Counter(row for row, (key, _) in zip(rows, cases) if key not in dropped)


def test_edge_case_batches_match_plan_and_decode_to_original_texts(spark, tmp_path):
    cases = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "two"),
        (None, "six"),
        (None, None),
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=[(*case, None, None, None) for case in cases]
    )
    docs = with_conflicting_columns(read_table(spark, corpus_dir, "documents"))
    plan = corpus_pipeline.pack(spark, docs, corpus_dir)
    assignments = plan.select(
        "batch_id", "slot", "doc_id", "piece", "n_tokens"
    ).collect()
    sequences = (
        queries.filled_token_batches(spark, corpus_dir)
        .selectExpr("*", "posexplode(lengths) AS (slot, n_tokens)")
        .selectExpr(
            *(
                "batch_id",
                "slot",
                "doc_ids[slot] AS doc_id",
                "pieces[slot] AS piece",
                "n_tokens",
            ),
            "slice(input_ids[slot], 1, n_tokens) AS token_ids",
        )
    )
    decoded_rows = sorted(decode_ids(sequences).collect(), key=lambda row: row.piece)
    empty_rows = [(None, None, doc_id, 0, 0) for doc_id, text in cases if not text]
    assert Counter(map(tuple, assignments)) == Counter(
        [*empty_rows, *(row[:5] for row in decoded_rows)]
    )
    longest_id = len(EDGE_CASE_TEXTS) - 1
    texts = [row.decoded for row in decoded_rows if row.doc_id != longest_id]
    texts.append(
        b"".join(row.decoded for row in decoded_rows if row.doc_id == longest_id)
    )
    assert sorted(texts) == sorted(text.encode() for _, text in cases if text)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, documents=[], labels=[])
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
