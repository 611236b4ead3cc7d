"""Rank frequent phrases by the association strength (Dice coefficient) of their words."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurescope.llm.phrases.counting import count_frequent_phrases
from lurescope.llm.phrases.parsing import Parser
from lurescope.sources.scratch import checkpoint, stage_to_parquet

UNKNOWN_LANGUAGE = "und"


@dataclass(frozen=True)
class PhraseOptions:
    """Collocation mining settings.

    Candidates have 2 to `max_words` words and occur at least `min_count` times. A candidate is
    dropped if a longer one accounts for at least `nested_percent` percent of its occurrences. Up
    to `top` phrases are returned per language. `trigger_modulus` sets the typical chunk length and
    never changes the result.
    """

    min_count: int = 30
    max_words: int = 4
    nested_percent: int = 80
    top: int = 2000
    trigger_modulus: int = 16

    def __post_init__(self):
        if min(self.min_count, self.max_words - 1, self.top, self.trigger_modulus) < 1:
            raise ValueError(
                "phrases have two words or more, and all other options are positive"
            )


def _slice_words(start: int, count: int) -> Column:
    """Join up to `count` elements of the `words` column, from the zero-based index `start`."""
    return F.array_join(F.slice("words", start + 1, count), " ")


def _drop_nested_phrases(candidates: DataFrame, options: PhraseOptions) -> DataFrame:
    n_words = F.array_size("words")
    subphrases = [
        F.when(
            (n_words >= start + count) & (n_words > count), _slice_words(start, count)
        )
        for count in range(2, options.max_words)
        for start in range(options.max_words - count + 1)
    ]
    if not subphrases:
        return candidates
    enclosing_counts = (
        candidates.select(
            "lang",
            F.explode(F.array_compact(F.array(*subphrases))).alias("phrase"),
            "a",
        )
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    is_not_nested = f"longer IS NULL OR 100BD * longer < {options.nested_percent}BD * a"
    return candidates.join(enclosing_counts, ["lang", "phrase"], "left").where(
        is_not_nested
    )


def _score_weakest_splits(
    candidates: DataFrame, counts: DataFrame, max_words: int
) -> DataFrame:
    """Return each candidate with the `l`, `r` and Dice `score` of its lowest-scoring split."""
    splits = (
        F.struct(
            F.lit(k).alias("k"),
            _slice_words(0, k).alias("head"),
            _slice_words(k, max_words).alias("rest"),
        )
        for k in range(1, max_words)
    )
    return (
        candidates.select("lang", "phrase", "a", F.inline(F.array(*splits)))
        .where(F.col("rest") != "")
        .join(counts.toDF("lang", "head", "l"), ["lang", "head"])
        .join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
        .withColumn("score", F.expr("(2000000BD * a) div (cast(l AS decimal(20)) + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def _rank_top_phrases(scored: DataFrame, max_rows: int, top_k: int) -> DataFrame:
    """Rank in two stages, salting the first so no task sorts over ~`sqrt(max_rows * top_k)` rows."""
    salt = F.pmod(F.xxhash64("phrase"), math.isqrt(max_rows // top_k) + 1)
    for partition_keys in (["lang", salt], ["lang"]):
        window = Window.partitionBy(*partition_keys).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        scored = scored.withColumn("rank", F.row_number().over(window)).where(
            F.col("rank") <= top_k
        )
    return scored.withColumn("rank", F.col("rank").cast("bigint"))


def mine_collocations(
    docs: DataFrame,
    options: PhraseOptions = PhraseOptions(),
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return the top collocations per language.

    The output columns are `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    Texts are lowercased (ASCII only), split into segments at sentence punctuation, commas and line
    breaks, and tokenized on spaces and tabs. `a` counts a phrase's occurrences within segments,
    including overlapping ones, and `n` is the total word count of its language. For a two-way
    split, `l` and `r` count the left and right parts, and `score` is `2a / (l + r)` in integer
    millionths. The lowest-scoring split is used, with ties going to the first. Phrases are ranked
    by descending score, then descending `a`, then phrase byte order.

    All counts are exact and cover full texts. Null text is treated as empty and a null language as
    `und`. Duplicate rows are counted, empty input returns no rows, and other columns are ignored.
    """
    language = F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN_LANGUAGE))
    parser = Parser(options.max_words - 1, options.trigger_modulus)
    dictionary = stage_to_parquet(
        parser.dictionary(docs.select(language, text).toDF("lang", "text"))
    )
    word_totals = checkpoint(
        dictionary.groupBy("lang").agg(
            F.sum("owned").alias("owned"),
            F.sum(F.col("owned") * F.col("frequency")).alias("n"),
        )
    )
    n_owned = word_totals.agg(F.sum("owned")).first()[0] or 0
    counts = stage_to_parquet(
        count_frequent_phrases(
            dictionary, n_owned, options.min_count, options.max_words
        )
    )
    candidates = counts.where(F.col("phrase").contains(" ")).select(
        "lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("words")
    )
    scored = _score_weakest_splits(
        _drop_nested_phrases(candidates, options), counts, options.max_words
    )
    return (
        _rank_top_phrases(scored, counts.count(), options.top)
        .join(word_totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
