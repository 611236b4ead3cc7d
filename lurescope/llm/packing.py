"""Build training batches that minimize padding for a given number of length buckets.

Every sequence is padded to the upper bound of its bucket, so that a trainer compiles only a few
shapes. The bounds are chosen by dynamic programming over the length histogram. Within a bucket,
sequences are shuffled with a seed and assigned to batches that fit a token budget.
"""

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.operators.ordering import with_row_number
from lurescope.sources.scratch import stage_to_parquet

MAX_SEQUENCE_LENGTH = 1 << 20


@dataclass(frozen=True)
class PackingOptions:
    """Packing settings. `max_length` also bounds the histogram, the only data the driver collects."""

    n_buckets: int = 16
    max_length: int = 8192
    token_budget: int = 65_536
    seed: int = 42

    def __post_init__(self):
        if self.n_buckets < 1 or not 1 <= self.max_length <= MAX_SEQUENCE_LENGTH:
            raise ValueError(
                f"need a bucket, and a max_length from 1 to {MAX_SEQUENCE_LENGTH}"
            )
        if self.token_budget < self.max_length:
            raise ValueError("the token budget must hold a sequence of max_length")


def _bucket_dp_step(
    costs: list[int], lengths: list[int], cum_counts: list[int]
) -> tuple[list[int], list[int]]:
    """Allow one more bucket and return the new cost and the last bucket's start for each `j`.

    `costs[i]` is the minimum padded size of the `cum_counts[i]` sequences with the `i` shortest
    lengths. With one more bucket, the cost at `j` is the minimum over `i < j` of
    `costs[i] + lengths[j - 1] * (cum_counts[j] - cum_counts[i])`. Each `i` defines a line in the
    length. Keeping only their lower envelope (the convex hull trick) makes a step linear in time.
    """

    def is_dominated(a: int, b: int, c: int) -> bool:
        delta_b = costs[b] - costs[a]
        delta_c = costs[c] - costs[a]
        return delta_c * (cum_counts[b] - cum_counts[a]) <= delta_b * (
            cum_counts[c] - cum_counts[a]
        )

    def split_cost(i: int, j: int) -> int:
        return costs[i] + lengths[j - 1] * (cum_counts[j] - cum_counts[i])

    new_costs, splits, envelope = [0], [0], deque()
    for j in range(1, len(lengths) + 1):
        while len(envelope) > 1 and is_dominated(envelope[-2], envelope[-1], j - 1):
            envelope.pop()
        envelope.append(j - 1)
        while len(envelope) > 1 and split_cost(envelope[1], j) < split_cost(
            envelope[0], j
        ):
            envelope.popleft()
        new_costs.append(split_cost(envelope[0], j))
        splits.append(envelope[0])
    return new_costs, splits


def find_optimal_bucket_bounds(
    histogram: Mapping[int, int], n_buckets: int
) -> list[int]:
    """Return the ascending upper bounds of at most `n_buckets` buckets that minimize padding."""
    lengths = sorted(length for length, count in histogram.items() if count)
    cum_counts = [0, *accumulate(histogram[length] for length in lengths)]
    costs = [0, *(length * count for length, count in zip(lengths, cum_counts[1:]))]
    backpointers = [[0] * len(costs)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        costs, splits = _bucket_dp_step(costs, lengths, cum_counts)
        backpointers.append(splits)
    bounds, end = [], len(lengths)
    while end:
        bounds.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return bounds[::-1]


def _split_into_sequences(
    docs: DataFrame, id_column: str, length_column: str, max_length: int
) -> DataFrame:
    """Split each document into sequences of at most `max_length` tokens, or one row if empty."""
    doc_length = F.greatest(F.col(length_column).cast("bigint"), F.lit(0))
    doc_lengths = docs.select(
        F.col(id_column).alias("doc_id"), doc_length.alias("total")
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(max_length)
    )
    pieces = doc_lengths.select("*", F.posexplode(starts).alias("piece", "first_token"))
    n_tokens = F.least(F.col("total") - F.col("first_token"), F.lit(max_length))
    return pieces.select("doc_id", "piece", "first_token", n_tokens.alias("n_tokens"))


def pack_batches(
    docs: DataFrame,
    options: PackingOptions = PackingOptions(),
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
) -> DataFrame:
    """Assign every document's tokens to batches and return one row per sequence.

    A sequence is identified by `doc_id` and `piece`, and covers `n_tokens` tokens starting at
    `first_token`. It belongs to `bucket`, needs `padding` tokens to reach `padded_length`, and is
    row `slot` of batch `batch_id`. All indices are zero-based and contiguous. Batch size times
    padded length never exceeds the token budget, and only a bucket's last batch can be partial.

    Documents longer than `max_length` are split into several sequences, never truncated. A null,
    zero or negative length yields one row with 0 tokens and a null bucket and batch. Null and
    duplicate ids are packed normally, and equal lengths are ordered by a seeded hash. Empty input
    returns no rows, and all other columns are ignored.
    """
    return _assign_batch_slots(
        stage_to_parquet(
            _split_into_sequences(docs, id_column, length_column, options.max_length)
        ),
        options,
    )


def pack_token_ids(
    docs: DataFrame,
    pad_id: int,
    options: PackingOptions = PackingOptions(),
    id_column: str = "doc_id",
    tokens_column: str = "token_ids",
) -> DataFrame:
    """Pack token ids into the same batches as `pack_batches` and return one row per batch.

    `input_ids` has one array of `padded_length` ids per sequence, right-padded with `pad_id`.
    `lengths`, `doc_ids` and `pieces` describe the sequences in the same order. Batches are planned
    on lengths alone, padding is added after the last shuffle, and no group exceeds the budget.

    Null and empty arrays are skipped, and long arrays are split into several sequences. Rows with
    null or duplicate ids keep their own tokens. Empty input returns no rows, and all other columns
    are ignored.
    """
    tokens = docs.select(id_column, tokens_column).toDF("doc_id", "ids")
    n_tokens = F.array_size("ids")
    starts = F.sequence(F.lit(1), n_tokens, F.lit(options.max_length))
    pieces = F.transform(
        starts, lambda start: F.slice("ids", start, options.max_length)
    )
    sequences = stage_to_parquet(
        tokens.select(
            "doc_id", F.posexplode(F.when(n_tokens > 0, pieces)).alias("piece", "ids")
        )
        .withColumn("n_tokens", n_tokens)
        .withColumn("sequence", F.monotonically_increasing_id())
    )
    assignments = _assign_batch_slots(sequences.drop("ids"), options)
    batch_row = F.struct("slot", "doc_id", "piece", "n_tokens", "ids")

    def pad_sequence(row: Column) -> Column:
        n_padding = (F.col("padded_length") - row.n_tokens).cast("int")
        return F.concat(row.ids, F.array_repeat(F.lit(pad_id), n_padding))

    return (
        sequences.select("sequence", "ids")
        .join(assignments.hint("shuffle_hash"), "sequence")
        .groupBy("batch_id", "bucket", "padded_length")
        .agg(F.sort_array(F.collect_list(batch_row)).alias("rows"))
        .withColumns(
            {
                "input_ids": F.transform("rows", pad_sequence),
                "lengths": F.col("rows.n_tokens"),
                "doc_ids": F.col("rows.doc_id"),
                "pieces": F.col("rows.piece"),
            }
        )
        .drop("rows")
    )


def _assign_batch_slots(sequences: DataFrame, options: PackingOptions) -> DataFrame:
    """Add bucket, batch and slot to staged rows with `doc_id`, `piece` and `n_tokens`."""
    non_empty = sequences.where(F.col("n_tokens") > 0)
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    bounds = find_optimal_bucket_bounds(histogram, options.n_buckets) or [
        options.max_length
    ]

    batch_sizes = [options.token_budget // bound for bound in bounds]
    bucket_counts = [
        sum(histogram.get(n_tokens, 0) for n_tokens in range(low + 1, high + 1))
        for low, high in zip([0, *bounds], bounds)
    ]
    batch_offsets = [
        0,
        *accumulate(
            -(-count // size) for count, size in zip(bucket_counts, batch_sizes)
        ),
    ]

    def lookup_by_bucket(values: list[int]) -> Column:
        return F.lit(values).cast("array<bigint>")[F.col("bucket")]

    bucket = F.array_size(
        F.filter(F.lit(bounds), lambda bound: bound < F.col("n_tokens"))
    )
    sort_key = F.xxhash64("doc_id", "piece", F.lit(options.seed))
    ranked = with_row_number(
        non_empty.withColumns({"bucket": bucket, "draw": sort_key}),
        ["draw", *sequences.columns],
        "place",
        keys=["bucket"],
    )
    row_index = F.col("place") - 1
    batch_size = lookup_by_bucket(batch_sizes)
    batches = ranked.select(
        *sequences.columns,
        "bucket",
        lookup_by_bucket(bounds).alias("padded_length"),
        (lookup_by_bucket(bounds) - F.col("n_tokens")).alias("padding"),
        (
            lookup_by_bucket(batch_offsets)
            + F.call_function("div", row_index, batch_size)
        ).alias("batch_id"),
        (row_index % batch_size).alias("slot"),
    )
    return batches.unionByName(
        sequences.where(F.col("n_tokens") == 0), allowMissingColumns=True
    )


def padding_report(batches: DataFrame) -> DataFrame:
    """Summarize `pack_batches` output by bucket: sequence, batch and token counts and padding share.

    Rows with a null bucket are excluded, duplicates are counted, and empty input returns no rows.
    """
    return (
        batches.where(F.col("bucket").isNotNull())
        .groupBy("bucket", "padded_length")
        .agg(
            F.count("*").alias("n_sequences"),
            F.count_if(F.col("slot") == 0).alias("n_batches"),
            F.sum("n_tokens").alias("n_tokens"),
            (F.sum("padding") / F.sum("padded_length")).alias("padding_share"),
        )
    )
