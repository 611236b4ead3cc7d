"""Tests for the distributed truncated SVD, using NumPy's exact SVD as the reference."""

import numpy as np
import pytest
from lurescope.models import limits, svd
from lurescope.models.tfidf import project_tfidf
from lurescope.plans import features
from lurescope.sources import outputs
from lurescope.sources.tables import read_table
from tests.brute_force import Tables, crawl, pages
from tests.support import assert_same_rows, collect_records, table


def weight_matrix(tables, page_ids, vocabulary):
    matrix = np.zeros((len(page_ids), len(vocabulary)))
    for row, page_id in zip(matrix, page_ids):
        for term, weight in pages.weights(
            pages.terms_by_page(tables)[page_id], vocabulary
        ).items():
            row[vocabulary[term]["term_index"]] = weight
    return matrix


def corpus_matrix(tables, page_ids):
    return weight_matrix(
        tables, page_ids, {row["term"]: row for row in pages.tfidf_vocabulary(tables)}
    )


def assert_good_reduction(rows, matrix):
    reduced = np.array([row["svd"] for row in rows])
    num_components = min(200, matrix.shape[1] - 1)
    singular_values = np.linalg.svd(matrix, compute_uv=False)
    energies = (reduced**2).sum(axis=0)
    assert reduced.shape == (len(matrix), num_components)
    assert (
        0.99
        <= energies.sum() / (singular_values[:num_components] ** 2).sum()
        <= 1 + 1e-9
    )
    assert (np.diff(energies) <= 1e-9).all()
    assert (
        np.linalg.norm(reduced, axis=1) <= np.linalg.norm(matrix, axis=1) + 1e-9
    ).all()
    assert not reduced[:, np.count_nonzero(singular_values > 1e-9) :].any()
    assert len(np.unique(reduced, axis=0)) <= len(np.unique(matrix, axis=0))


def test_duplicate_pages_do_not_mask_smaller_singular_values(spark, out_dir):
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 900, 30)) for _ in range(1500)]
    df = table(spark, "text string", zip(texts + ["the same kit"] * 30_000))
    vocabulary = svd.fit_reduction(df, out_dir, max_terms=905, components=20).vocabulary
    tfidf_df = df.limit(len(texts)).select(
        project_tfidf(vocabulary, np.eye(vocabulary.size))
    )
    singular_values = np.linalg.svd(
        [row[0] for row in tfidf_df.collect()], compute_uv=False
    )
    spectrum = outputs.read(spark, f"{out_dir}/spectrum").toArrow().sort_by("component")
    expected = [np.sqrt(30_000), *singular_values[:19]]
    assert spectrum["singular_value"].to_pylist() == pytest.approx(expected, rel=0.01)


@pytest.mark.parametrize(
    ("texts", "expected"),
    [(["word", "", None], [[1.0], [0.0], [0.0]]), (["a", "b"], [[], []])],
)
def test_fewer_than_two_terms_pass_through(spark, out_dir, texts, expected):
    df = table(spark, "text string", zip(texts))
    assert [
        row[0] for row in df.select(svd.fit_reduction(df, out_dir).column()).collect()
    ] == expected


def test_feature_table(spark, odd_dir):
    samples = crawl.sample_folder_load(Tables(odd_dir))
    expected = [
        pages.scalar_row(page) | {"text": row["text"]}
        for page, row in zip(samples, pages.text_rows(samples))
    ]
    rows = collect_records(features.feature_table_build(spark, odd_dir))
    assert len({len(row.pop("svd")) for row in rows}) == 1
    assert_same_rows(rows, expected)


def test_main_text_table_excludes_footers_and_scripts(spark, small_dir):
    full_text_by_id = {
        row["id"]: row["text"]
        for row in pages.text_rows(crawl.sample_folder_load(Tables(small_dir)))
    }
    main_text_by_id = {
        row["id"]: row["text"]
        for row in collect_records(
            features.build_main_text_feature_table(spark, small_dir)
        )
    }
    assert main_text_by_id.keys() == full_text_by_id.keys() and sum(
        map(bool, main_text_by_id.values())
    ) > 0.8 * len(main_text_by_id)
    for raw_marker, extracted_marker in (("&copy;", "©"), ("window.", "window.")):
        assert any(raw_marker in text for text in full_text_by_id.values()) and not any(
            extracted_marker in text for text in main_text_by_id.values()
        )


@pytest.fixture
def random_texts(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 400, 20)) for _ in range(600)]
    return table(spark, "text string", zip(texts))


def test_spectrum_is_stable_across_restarts_and_partitioning(
    spark, random_texts, out_dir, monkeypatch
):
    def compute_spectrum(texts_df):
        svd.fit_reduction(texts_df, out_dir, max_terms=400, components=5)
        rows = outputs.read(spark, f"{out_dir}/spectrum").collect()
        return sorted(row.singular_value for row in rows)

    expected = compute_spectrum(random_texts)
    monkeypatch.setattr(svd, "_BLOCKS_BEFORE_RESTART", 2)
    monkeypatch.setattr("lurescope.models.blocks.MERGE_FAN_IN", 3)
    assert compute_spectrum(random_texts.repartition(8)) == pytest.approx(
        expected, rel=0.01
    )


def test_reduction_raises_on_non_convergence_or_oversized_vocabulary(
    random_texts, out_dir, monkeypatch
):
    monkeypatch.setattr(svd, "_MAX_PASSES", 2)
    with pytest.raises(limits.ConvergenceError):
        svd.fit_reduction(random_texts, out_dir, components=5)
    with pytest.raises(ValueError, match="use fewer terms"):
        svd.decompose(None, None, width=2_000_000, count=200)
