"""Helpers for building small test corpora. All text, including junk and insults, is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lurescope.llm.tables import SCHEMAS
from tests.support import arrow_table, table

SYLLABLES = "ka lo mi ten su ra ve do nil é po ber".split()
TOXIC_WORDS = "zorkface glumbrain snivelwort".split()
# Column names the operators also use, for testing name collisions with input columns.
CONFLICTING_COLUMN_NAMES = (
    "score kept words key count label host site weight block digest payload bucket place "
    "text_hash summary shape part vector total toxicity"
).split()


def prose(draw: random.Random, n_words: int) -> str:
    words = [
        "".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word + draw.choice(["", "", "", "", "", ",", "."]) for word in words
    )


def junk(draw: random.Random, n_words: int) -> str:
    words = prose(draw, n_words).split()
    return draw.choice(
        ["### ".join(words), "!! ".join(words).upper(), f"{words[0]} " * n_words]
    )


def generate_toxic_text(draw: random.Random, n_words: int) -> str:
    words = prose(draw, n_words).split()
    for _ in range(max(2, n_words // 40)):
        words.insert(draw.randrange(len(words)), draw.choice(TOXIC_WORDS))
    return " ".join(words)


def apply_random_edits(draw: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = draw.randrange(len(words) + 1)
        words[pos : pos + draw.randint(0, 1)] = prose(draw, draw.randint(0, 1)).split()
    return " ".join(words)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Twice the same text.",
    "Twice the same text.",
    "it's\xa0they'll  　've\n\n 12٣ ÉÀ İ 😀\x00\x1c<|endoftext|>end ",
    "a" * 20_001,
    prose(random.Random(0), 60_000),
]


def documents(spark, texts, sources=None, ids=None):
    """Build a `documents` DataFrame, defaulting to a single source and sequential IDs from 0."""
    sources, ids = sources or ["site"] * len(texts), ids or range(len(texts))
    rows = [
        (doc_id, text, "en", source, None)
        for doc_id, text, source in zip(ids, texts, sources)
    ]
    return table(spark, SCHEMAS["documents"], rows)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def write_corpus(out_dir, **tables) -> str:
    for name, rows in tables.items():
        pq.write_table(arrow_table(SCHEMAS[name], rows), out_dir / f"{name}.parquet")
    return str(out_dir)
