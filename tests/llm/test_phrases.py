"""Test prefix-free parsing and collocation mining against brute-force n-gram counts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lurescope.llm.phrases import counting
from lurescope.llm.phrases.mining import PhraseOptions, mine_collocations
from lurescope.llm.phrases.parsing import Chunks, Parser
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import table


def count_phrases(texts, max_words):
    counts = Counter()
    for text in texts:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^ \t]+", segment)
            for size in range(1, max_words + 1):
                counts.update(zip(*(words[i:] for i in range(size))))
    return counts


def brute_force_collocations(rows, options):
    collocations = []
    for lang in {"und" if lang is None else lang for lang, _ in rows}:
        texts = [
            text
            for row_lang, text in rows
            if lang == ("und" if row_lang is None else row_lang)
        ]
        counts = count_phrases(texts, options.max_words)
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = [
            phrase
            for phrase in counts
            if len(phrase) > 1 and counts[phrase] >= options.min_count
        ]
        nested_phrases = {
            candidate[i:j]
            for candidate in candidates
            for j in range(len(candidate) + 1)
            for i in range(j)
            if j - i < len(candidate)
            and 100 * counts[candidate]
            >= options.nested_percent * counts[candidate[i:j]]
        }
        scored = []
        for phrase in set(candidates) - nested_phrases:
            splits = (
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            )
            score, _, *split_counts = min(
                (2_000_000 * counts[phrase] // (a + b), k, a, b) for k, a, b in splits
            )
            scored.append((-score, -counts[phrase], b" ".join(phrase), *split_counts))
        collocations += [
            (
                lang,
                rank,
                phrase.decode(),
                -neg_count,
                left_count,
                right_count,
                total_words,
                -neg_score,
            )
            for rank, (
                neg_score,
                neg_count,
                phrase,
                left_count,
                right_count,
            ) in enumerate(sorted(scored)[: options.top], 1)
        ]
    return sorted(collocations)


def collect_collocations(spark, rows, options):
    docs_df = with_conflicting_columns(table(spark, "lang string, text string", rows))
    return sorted(map(tuple, mine_collocations(docs_df, options).collect()))


def generate_random_text(rng, n_words):
    words = [
        "a",
        "B",
        "b",
        "É",
        "old town",
        "so as to",
        "x\xa0y",
        "\x00",
        "z.",
        "q,",
        "\t",
        "\r",
    ]
    return " ".join(rng.choices(words, k=n_words))


@pytest.mark.parametrize(
    ("window", "modulus"), [(3, 1), (3, 3), (3, 1000), (1, 2), (5, 4)]
)
def test_every_phrase_is_counted_in_exactly_one_chunk(window, modulus):
    rng = random.Random(modulus)
    texts = [
        generate_random_text(rng, rng.randrange(60)) for _ in range(200)
    ] + EDGE_CASE_TEXTS[:-1]
    parsed_chunks = (
        Parser(window, modulus).chunks(pa.array(texts)).flatten().to_pylist()
    )
    dictionary = [
        {"lang": "", "chunk": chunk, "owned": owned, "frequency": frequency}
        for (chunk, owned), frequency in Counter(
            tuple(row.values()) for row in parsed_chunks
        ).items()
    ]
    chunks = Chunks(pa.RecordBatch.from_pylist(dictionary))
    counts = {}
    for size in range(1, window + 2):
        ngram_counts = chunks.counts(
            np.flatnonzero((chunks.weight > 0) & (chunks.room >= size)), size
        )
        counts |= {
            tuple(row["phrase"].encode().split(b" ")): row["f"]
            for row in ngram_counts.to_pylist()
        }
    assert counts == count_phrases(texts, window + 1)


def test_dictionary_deduplicates_passage_at_any_offset(spark):
    rng = random.Random(2)
    passage, *fillers = (
        re.sub("[.,]", "", prose(rng, size)) for size in [2000, *range(1, 41)]
    )
    texts_df = table(
        spark,
        "lang string, text string",
        [("", f"{filler} {passage} {filler}") for filler in fillers],
    )
    totals_df = (
        Parser(3, 16)
        .dictionary(texts_df)
        .selectExpr("sum(owned)", "sum(owned * frequency)")
    )
    stored_words, total_words = totals_df.first()
    assert total_words == 40 * 2041 and stored_words < total_words / 10


@pytest.mark.parametrize(
    ("options", "sieve_cells"),
    [
        (PhraseOptions(trigger_modulus=3), counting.MAX_SIEVE_CELLS),
        (PhraseOptions(min_count=2, max_words=5, nested_percent=50, top=25), 1),
        (PhraseOptions(min_count=300, max_words=2), counting.MAX_SIEVE_CELLS),
    ],
)
def test_collocations_match_brute_force_on_edge_cases(
    spark, monkeypatch, options, sieve_cells
):
    rng = random.Random(3)
    texts = [
        generate_random_text(rng, rng.randrange(200)) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    rows = [(rng.choice([None, "und", "", "en"]), text) for text in texts]
    rows += [("ties", "one two. three four. é è. " + "la " * 20)] * 300
    monkeypatch.setattr(counting, "MAX_SIEVE_CELLS", sieve_cells)
    expected = brute_force_collocations(rows, options)
    assert (
        len({lang for lang, *_ in expected}) == 4
        and collect_collocations(spark, rows, options) == expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("en", ""), ("en", "too rare to count")]]
)
def test_returns_no_collocations_without_frequent_phrases(spark, rows):
    assert collect_collocations(spark, rows, PhraseOptions()) == []
