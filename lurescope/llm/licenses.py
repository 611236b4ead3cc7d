"""Fuzzy matching of short license notices in full documents.

A notice that allows k edits is split into k + 1 seeds. Each edit affects at most one seed, so every
match contains at least one seed exactly. A single Aho-Corasick pass finds the seeds of all notices,
and the slow fuzzy matching of the `regex` library only runs on a small window around each seed.

Texts and notices are normalized to words joined by single spaces, with A to Z lowercased. Case,
punctuation, comment markers and line breaks cost no edits, and matches align with word boundaries.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lurescope.llm.ragged import Ragged
from lurescope.llm.tasks import make_batch_udf
from lurescope.llm.words import PUNCTUATION_SPLIT_TABLE, SPACE_BYTE, Words

MIN_SEED_LENGTH = 3
SCAN_TYPE = (
    "struct<n_words:bigint,notices:array<struct<start:bigint,end:bigint,word:bigint,"
    "label:string,phrase:string,edits:int,found:string>>>"
)


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a license, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# Common license phrases. An exact match is required where a single edit could change the meaning.
NOTICES = (
    Notice("agpl", "affero general public license", 2),
    Notice("apache", "apache license version", 2),
    Notice("apache", "apache software license", 2),
    Notice("bsd", "bsd license"),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "cc by"),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc0", "cc0 1 0"),
    Notice("cc0", "public domain dedication", 2),
    Notice("gfdl", "free documentation license", 2),
    Notice("gpl", "general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "mit license"),
    Notice("mit", "under the mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("reserved", "all rights reserved", 2),
    Notice("unlicense", "free and unencumbered software", 3),
)


def _join_words(words: Words) -> list[str]:
    """Join the words of each text with single spaces. A trailing space may remain."""
    text = words.text
    in_word = np.append(text.values != SPACE_BYTE, False)
    after_word = np.roll(in_word, 1)
    after_word[text.offsets] = False
    return (
        text.where((in_word | after_word)[:-1])
        .to_binary()
        .cast(pa.string())
        .to_pylist()
    )


def _merge_windows(windows: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(windows):
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _utf8_char_offsets(encoded: np.ndarray) -> np.ndarray:
    return np.flatnonzero(encoded & 0xC0 != 0x80)


class NoticeFinder:
    """Matches notices using an Aho-Corasick seed search followed by regex verification."""

    def __init__(self, notices: Sequence[Notice]):
        if not notices:
            raise ValueError("at least one notice is needed")
        raw_phrases = pa.array([notice.phrase for notice in notices], pa.string())
        self.notices = notices
        self.phrases = [
            phrase.strip(" ")
            for phrase in _join_words(Words.of(raw_phrases, PUNCTUATION_SPLIT_TABLE))
        ]
        self.patterns, seed_index = [], defaultdict(list)
        for notice_idx, (notice, phrase) in enumerate(zip(notices, self.phrases)):
            n_seeds = notice.max_edits + 1
            if not 0 < n_seeds <= len(phrase) // MIN_SEED_LENGTH:
                raise ValueError(
                    f"{notice.phrase!r} cannot allow {notice.max_edits} edits"
                )
            seed_offsets = [len(phrase) * i // n_seeds for i in range(n_seeds + 1)]
            for start, end in zip(seed_offsets, seed_offsets[1:]):
                seed_index[phrase[start:end]].append((notice_idx, end))
            edit_bounds = ["", *(f"{{e<={edits}}}" for edits in range(1, n_seeds))]
            self.patterns.append(
                [
                    regex.compile(f"(?<= )(?:{regex.escape(phrase)}){bound}(?= )")
                    for bound in edit_bounds
                ]
            )
        self.seeds = ahocorasick.Automaton()
        for seed, postings in seed_index.items():
            self.seeds.add_word(seed, postings)
        self.seeds.make_automaton()

    def scan(self, texts: pa.Array) -> list[dict]:
        """Return each text's word count and its matched notices, ordered by position."""
        words = Words.of(texts, PUNCTUATION_SPLIT_TABLE)
        results = [
            {"n_words": count, "notices": []} for count in words.starts.lengths.tolist()
        ]
        for row, normalized in enumerate(_join_words(words)):
            padded = f" {normalized.rstrip(' ')} "
            matches = [
                (start, end, notice_idx, edits)
                for notice_idx, windows in self._candidates(padded).items()
                for start, end, edits in self._verified(
                    padded, notice_idx, _merge_windows(windows)
                )
            ]
            if matches:
                results[row]["notices"] = self._report(
                    texts[row : row + 1], padded, sorted(matches)
                )
        return results

    def _candidates(self, padded: str) -> dict[int, list[tuple[int, int]]]:
        """Return each notice's candidate windows around seed hits, with room for boundary spaces."""
        windows = defaultdict(list)
        for last_char_idx, postings in self.seeds.iter(padded):
            for notice_idx, seed_end in postings:
                start = last_char_idx + 1 - seed_end
                margin = self.notices[notice_idx].max_edits + 1
                end = start + len(self.phrases[notice_idx])
                windows[notice_idx].append((max(start - margin, 0), end + margin))
        return windows

    def _verified(
        self, padded: str, notice_idx: int, windows: list[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, edits) per match. Higher edit counts only search the unmatched gaps."""
        for edits, pattern in enumerate(self.patterns[notice_idx]):
            gaps = []
            for start, end in windows:
                gap_start = start
                for match in pattern.finditer(padded[start:end]):
                    yield start + match.start(), start + match.end(), edits
                    gaps.append((gap_start, start + match.start()))
                    gap_start = start + match.end()
                gaps.append((gap_start, end))
            windows = gaps

    def _report(self, text: pa.Array, padded: str, matches: list[tuple]) -> list[dict]:
        """Map matches to word indices and character offsets in the single original `text`."""
        space_offsets = np.flatnonzero(
            np.frombuffer(padded.encode("utf-32-le"), "<u4") == SPACE_BYTE
        )
        words = Words.of(text, PUNCTUATION_SPLIT_TABLE)
        original = text[0].as_py()
        char_offsets = _utf8_char_offsets(Ragged.of_bytes(text).values)
        starts = np.searchsorted(char_offsets, words.starts.values).tolist()
        ends = np.searchsorted(
            char_offsets, words.starts.values + words.lengths
        ).tolist()
        records = []
        for start, end, notice_idx, edits in matches:
            first_word, last_word = (
                np.searchsorted(space_offsets, [start, end]) - 1
            ).tolist()
            records.append(
                {
                    "start": starts[first_word],
                    "end": ends[last_word],
                    "word": first_word,
                    "label": self.notices[notice_idx].label,
                    "phrase": self.phrases[notice_idx],
                    "edits": edits,
                    "found": original[starts[first_word] : ends[last_word]],
                }
            )
        return records


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    text_column: str = "text",
    output_column: str = "license_scan",
) -> DataFrame:
    """Add a struct column with each text's word count (`n_words`) and matched `notices`.

    Each match has a `label`, `phrase`, edit distance (`edits`), the original substring (`found`),
    its code point offsets (`start` inclusive, `end` exclusive) and the index of its first `word`.
    All positions are zero-based. Matches of the same phrase never overlap: the one with the fewest
    edits is preferred, then the leftmost. Matches of different phrases may overlap.

    Null or empty texts have no words or notices, and texts are never truncated. Rows are scanned
    independently without a shuffle, so duplicates are preserved and empty input gives empty
    output. Other columns are preserved; an existing `output_column` is overwritten.
    """
    spark = docs.sparkSession
    finder = spark.sparkContext.broadcast(NoticeFinder(tuple(dict.fromkeys(notices))))
    scan_type = to_arrow_type(DataType.fromDDL(SCAN_TYPE))

    def license_scan(texts: pa.Array) -> pa.Array:
        return pa.array(finder.value.scan(texts), scan_type)

    return docs.withColumn(
        output_column, make_batch_udf(spark, license_scan, SCAN_TYPE)(text_column)
    )


def format_labels(notices: Column) -> Column:
    """Return the sorted, distinct labels as a comma-separated string, empty if there are none."""
    return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")


def match_confidence(notices: Column) -> Column:
    """Return the highest match similarity (1 - edits / phrase length), or 0 with no matches."""
    similarities = F.transform(
        notices, lambda notice: 1 - notice["edits"] / F.length(notice["phrase"])
    )
    return F.coalesce(F.array_max(similarities), F.lit(0.0))
