"""Evaluate quality rules per document and per host, using only built-in DataFrame functions.

Heuristic rules flag low-quality pages. A host that mostly serves such pages is rarely worth keeping
even when a page passes, so failures are also aggregated per host. The rates are shrunk toward a beta
prior fitted on all hosts, which prevents a few bad pages from blocking a small host.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.functions.strings import evaluate_once, coalesce_or_empty
from lurescope.llm.joins import digest_key, join_group_facts
from lurescope.llm.quality.shrinkage import fit_prior, shrunk_rate
from lurescope.sources.scratch import stage_to_parquet

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]+"
REPEAT_WINDOW = 5
BASE_RULES = ("too_short", "repetitive")
ANY_RULE = "any"


@dataclass(frozen=True)
class RuleThresholds:
    """Document rule thresholds, and the shrunk failure rate above which a host is blocked."""

    min_words: int = 10
    max_repeated_percent: int = 20
    max_symbols_per_word: float = 0.3
    max_duplicate_line_share: float = 0.5
    max_mean_word_length: float = 25.0
    max_host_failure_rate: float = 0.6

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure predicate over `compute_text_statistics` output."""
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeated_percent * n_words,
            "symbol_heavy": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "duplicate_lines": (
                F.col("n_dup_lines") > self.max_duplicate_line_share * F.col("n_lines")
            ),
            "overlong_words": F.col("word_chars") > self.max_mean_word_length * n_words,
        }


def _sorted_windows(words: Column) -> Column:
    """Return sliding word windows with their start positions, sorted so duplicates are adjacent."""
    n_windows = F.array_size(words) - (REPEAT_WINDOW - 1)
    shifted_words = [
        F.slice(words, offset + 1, n_windows) for offset in range(REPEAT_WINDOW)
    ]
    windows = F.arrays_zip(*shifted_words, F.sequence(F.lit(1), n_windows))
    return F.when(n_windows > 1, F.sort_array(windows))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by a window that occurs more than once."""

    def equals_previous(i: Column) -> Column:
        # Adjacent sorted windows tend to share a prefix, so compare the last word first.
        fields = [str(offset) for offset in reversed(range(REPEAT_WINDOW))]
        return reduce(
            and_, (windows[i][field] == windows[i - 1][field] for field in fields)
        )

    def get_pair_starts(i: Column) -> Column:
        return F.array(
            windows[i - 1][str(REPEAT_WINDOW)], windows[i][str(REPEAT_WINDOW)]
        )

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)

    duplicate_indices = F.filter(
        F.sequence(F.lit(1), F.array_size(windows) - 1), equals_previous
    )
    starts = F.sort_array(F.flatten(F.transform(duplicate_indices, get_pair_starts)))
    return F.coalesce(evaluate_once(starts, count_covered_words), F.lit(0))


def compute_text_statistics(
    docs: DataFrame, id_column: str, text: str, host: Column | str
) -> DataFrame:
    """Return each row's `doc_id`, `host` and the full-text counts used by the rules."""
    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        F.nullif(F.lower(F.trim(host)), F.lit("")).alias("host"),
        coalesce_or_empty(text).alias("text"),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    tokenized = texts.withColumns(
        {"words": F.regexp_extract_all("text", F.lit(WORD), 0), "lines": lines}
    ).withColumn("windows", _sorted_windows(F.col("words")))
    counts = {
        "n_words": F.array_size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.octet_length("text")
        - F.octet_length(F.regexp_replace("text", SYMBOLS, "")),
        "n_dup_lines": F.array_size("lines") - F.array_size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.array_size("lines"),
    }
    return tokenized.select(
        "doc_id",
        "host",
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def evaluate_hosts(
    doc_results: DataFrame, rules: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Aggregate a DataFrame with `host` and `failed_rules` to one row per host.

    The output has `host_docs`, `host_failure_rate` (the shrunk rate of failing any rule),
    `host_worst_rule` (the failed rule with the highest shrunk rate, with ties going to the last by
    name) and `host_blocked`. A separate prior is fitted for each rule.
    """
    failed_rules = F.col("failed_rules")
    counts = {
        name: F.count_if(F.array_contains(failed_rules, name))
        for name in rules.failures()
    }
    counts[ANY_RULE] = F.count_if(F.array_size(failed_rules) > 0)
    host_rule_counts = (
        doc_results.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("n"),
            *(count.alias(name) for name, count in counts.items())
        )
        .unpivot(["host", "n"], list(counts), "rule", "total")
        .withColumn("squares", F.col("total"))
    )
    rule_priors = F.broadcast(fit_prior(host_rule_counts, per=["rule"]))
    rate = shrunk_rate(
        F.col("total"), F.col("n"), F.col("prior_mean"), F.col("strength")
    )
    is_overall = F.col("rule") == ANY_RULE
    worst = F.max(
        F.when(~is_overall & (F.col("total") > 0), F.struct(rate.alias("rate"), "rule"))
    )
    return (
        host_rule_counts.join(rule_priors, "rule")
        .groupBy("host")
        .agg(
            F.max("n").alias("host_docs"),
            F.max(F.when(is_overall, rate)).alias("host_failure_rate"),
            worst["rule"].alias("host_worst_rule"),
        )
        .withColumn(
            "host_blocked", F.col("host_failure_rate") > rules.max_host_failure_rate
        )
    )


def apply_host_rules(
    docs: DataFrame,
    rules: RuleThresholds = RuleThresholds(),
    id_column: str = "doc_id",
    text: str = "text",
    host: Column | str = "source",
) -> DataFrame:
    """Return one row per document with text statistics, `failed_rules`, host results and `kept`.

    A document is kept if it fails no rule and its host is not blocked. `base_failed` indicates
    whether it is too short or repetitive. Texts are read once and never shuffled.

    Null or empty text has no words and fails `too_short`. Text is never truncated. Hosts are
    trimmed and lowercased. Documents with a null or blank host are checked against the document
    rules only and have a null host rate. All rows are counted, including duplicates and those with
    a null id. A value equal to a threshold passes. Empty input returns no rows, and all other
    columns are ignored.
    """
    failed_rules = F.array_compact(
        F.array(
            *(F.when(predicate, name) for name, predicate in rules.failures().items())
        )
    )
    doc_results = stage_to_parquet(
        compute_text_statistics(docs, id_column, text, host)
    ).withColumn("failed_rules", failed_rules)
    host_results = stage_to_parquet(
        evaluate_hosts(doc_results, rules).withColumn("site", digest_key("host"))
    )
    joined = join_group_facts(
        doc_results.withColumn("site", digest_key("host")).where(
            F.col("host").isNotNull()
        ),
        host_results.drop("host"),
        "site",
        "host_docs",
    ).unionByName(doc_results.where(F.col("host").isNull()), allowMissingColumns=True)
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    return joined.drop("site").withColumns(
        {
            "host_blocked": is_blocked,
            "base_failed": F.arrays_overlap("failed_rules", F.lit(list(BASE_RULES))),
            "kept": (F.array_size("failed_rules") == 0) & ~is_blocked,
        }
    )
