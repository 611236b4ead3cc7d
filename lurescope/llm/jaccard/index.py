"""Inverted index of segments and their one-deletion neighbours, with cost-based probe selection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurescope.llm.jaccard.segments import (
    SEGMENTATIONS_TYPE,
    PROBE_ONLY,
    POSTINGS_TYPE,
    Similarity,
)
from lurescope.llm.joins import join_group_facts
from lurescope.llm.tasks import make_batch_udf
from lurescope.sources.scratch import stage_to_parquet

# Per-entry increment of a key's `tally`: larger than any encoded `cut`, and exact as a double.
_ENTRY = 2.0**40


def count_pruned_bands(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Count the bands with a zero-cost probe allocation for each `set_id`, as `cleared`.

    In these bands the set has enough unique segments to rule out any match. Most sets in a corpus
    are pruned in all their bands, so their deletion neighbours are never generated.

    This shuffles every segment in the corpus, so rows are kept narrow. A set's two bands are
    adjacent, so a single number (`cut`) encodes both the band and the unique segments required.
    It is added to `_ENTRY` before summing, so the sum reveals whether a key has multiple entries
    and, if it has only one, preserves the encoded value.
    """
    segmentations_udf = make_batch_udf(
        sets.sparkSession, similarity.cuts, SEGMENTATIONS_TYPE
    )
    tally = (_ENTRY + 2 * F.col("needed") + F.col("band") % 2).alias("tally")
    unique_segment_counts = (
        sets.select("set_id", F.inline(segmentations_udf("text")))
        .select("set_id", tally, F.explode("keys").alias("key"))
        .groupBy("key")
        .agg(F.min("set_id").alias("set_id"), F.sum("tally").alias("tally"))
        .where(F.col("tally") < 2 * _ENTRY)
        .groupBy("set_id", (F.col("tally") - _ENTRY).cast("bigint").alias("cut"))
        .count()
    )
    return unique_segment_counts.groupBy("set_id").agg(
        F.count_if(F.col("count") >= F.shiftright("cut", 1)).alias("cleared")
    )


def find_shared_postings(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the postings of staged `sets` whose key is not unique, with posting list lengths.

    A posting is a full segment (`whole`) or a segment with one shingle deleted. `n_whole` and
    `n_deleted` count each kind per key, and `first_set` is the key's smallest set id. Two deletions
    never form a match, so deletions that match no full segment are dropped.
    """

    def build_postings(postings_fn, is_whole: bool) -> DataFrame:
        postings = make_batch_udf(sets.sparkSession, postings_fn, POSTINGS_TYPE)("text")
        return sets.select("set_id", F.inline(postings), F.lit(is_whole).alias("whole"))

    segments = stage_to_parquet(build_postings(similarity.segment_postings, True))
    # Stage the keys so the join uses a plain exchange, whose skewed partitions Spark can split.
    segment_keys = stage_to_parquet(segments.select("key").distinct())
    deletions = build_postings(similarity.deletion_postings, False).join(
        segment_keys, "key", "left_semi"
    )
    postings = segments.unionByName(stage_to_parquet(deletions))
    key_stats = postings.groupBy("key").agg(
        F.count("*").alias("entries"),
        F.count_if("whole").alias("n_whole"),
        F.count_if(~F.col("whole")).alias("n_deleted"),
        F.min("set_id").alias("first_set"),
    )
    joined = join_group_facts(
        postings,
        stage_to_parquet(key_stats.where(F.col("entries") > 1)),
        "key",
        "entries",
    )
    return stage_to_parquet(joined.where(F.col("entries").isNotNull()).drop("entries"))


def posting_list_key(is_whole: Column) -> Column:
    """Return the id of the full-segment or deletion posting list for a row's `key`."""
    return F.when(is_whole, F.col("key")).otherwise(F.bitwise_not("key"))


def allocate_probes(shared_postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Select the cheapest posting lists for each set to probe, as (`set_id`, `list`) rows.

    Raising a segment's allowance from 0 to 1 costs the number of other sets with an identical
    segment. Raising it to 2 costs the number whose segment has one shingle more or fewer. Greedily
    taking the cheapest step is equivalent to ranking all steps, provided a segment's second step
    never precedes its first. Each set skips its `spare` most expensive steps. Zero-cost steps have
    no postings to probe, so they need no rows.
    """
    is_whole, key = F.col("whole"), F.col("key")
    n_exact = F.when(is_whole, F.col("n_whole") - 1).otherwise(0)
    n_one_edit = F.when(is_whole, F.col("n_deleted")).otherwise(F.col("n_whole"))

    def build_step(allowance: int, cost: Column, list_key: Column) -> Column:
        fields = {
            "allowance": F.lit(allowance),
            "price": cost,
            "lists": F.collect_list(list_key),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    steps = F.array(
        build_step(1, F.sum(n_exact), F.when(n_exact > 0, key)),
        build_step(
            2,
            F.greatest(F.sum(n_exact), F.sum(n_one_edit)),
            F.when(n_one_edit > 0, posting_list_key(~is_whole)),
        ),
    )
    cost_desc_window = Window.partitionBy("set_id").orderBy(
        F.desc("price"), F.desc("allowance"), "segment"
    )
    return (
        shared_postings.where(F.col("segment") != PROBE_ONLY)
        .join(sets.select("set_id", "spare"), "set_id")
        .groupBy("set_id", "spare", "segment")
        .agg(steps.alias("steps"))
        .select("set_id", "spare", "segment", F.inline("steps"))
        .withColumn("place", F.row_number().over(cost_desc_window))
        .where(F.col("place") > F.col("spare"))
        .select("set_id", F.explode("lists").alias("list"))
    )
