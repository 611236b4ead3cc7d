"""70/15/15 train/val/test split by domain, split audit, class weights and explanation sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.functions.urls import resolve_final_url
from lurescope.operators.domains import SuffixRules, group_key
from lurescope.operators.labels import get_valid_labels
from lurescope.operators.ordering import seeded_digest, seeded_sample
from lurescope.sources.scratch import checkpoint

SPLITS = ("train", "val", "test")
TRAIN_PERCENT = 70
VAL_PERCENT_OF_REST = 50

SEED = 42
BACKGROUND_SEED = 13
SAMPLE_SIZE = 200
BACKGROUND_SIZE = 100

_BUCKET_HEX_DIGITS = 3


def _is_in_first_percent(groups: DataFrame, seed: int, percent: int) -> Column:
    """Return a `group_key` predicate matching the first `percent` of `groups` by seeded hash.

    Only the cutoff group is needed, so there is no global sort. Digests are uniformly distributed:
    a histogram of their 4,096 prefixes locates the cutoff, and only that bucket is sorted.
    """
    digest = seeded_digest(seed, "group_key")
    key = F.col("group_key")
    bucket = F.substring(digest, 1, _BUCKET_HEX_DIGITS)
    bucket_counts = (
        groups.groupBy(bucket.alias("bucket")).count().toArrow().sort_by("bucket")
    )
    cumulative_counts = bucket_counts["count"].to_numpy().cumsum()
    target_count = (
        int(cumulative_counts[-1]) * percent // 100 if len(cumulative_counts) else 0
    )
    if not target_count:
        return F.lit(False)
    bucket_index = int(cumulative_counts.searchsorted(target_count))
    candidates = groups.where(
        bucket == bucket_counts["bucket"][bucket_index].as_py()
    ).withColumn("digest", digest)
    excess_count = int(cumulative_counts[bucket_index]) - target_count
    cutoff = (
        candidates.orderBy(F.desc("digest"), key.desc()).offset(excess_count).first()
    )
    return (digest < cutoff.digest) | (
        (digest == cutoff.digest) & (key <= cutoff.group_key)
    )


def with_split(labelled_pages: DataFrame, seed: int = SEED) -> DataFrame:
    """Add `group_key` and `split`, assigning each domain to exactly one split.

    Split percentages apply to domains, not pages. The split is an expression over the key, so
    pages are never shuffled by domain and large domains cause no skew.
    """
    labelled_pages = labelled_pages.withColumn("group_key", group_key())
    groups = checkpoint(labelled_pages.select("group_key").distinct())
    in_train = _is_in_first_percent(groups, seed, TRAIN_PERCENT)
    in_val = _is_in_first_percent(
        groups.where(~in_train), seed + 1, VAL_PERCENT_OF_REST
    )
    split = F.when(in_train, "train").when(in_val, "val").otherwise("test")
    return labelled_pages.withColumn("split", split)


def split_pages(
    pages: DataFrame, page_labels: DataFrame, seed: int = SEED
) -> DataFrame:
    """Return `id`, `label`, `group_key` and `split` for every page with a valid label."""
    labelled_pages = checkpoint(
        pages.select("id", "domain").join(get_valid_labels(page_labels), "id")
    )
    return with_split(labelled_pages, seed).drop("domain")


def audit_splits(
    pages: DataFrame, assignments: DataFrame, rules: SuffixRules
) -> DataFrame:
    """Report each split's class balance, largest domain size and leakage.

    A page counts as leaked if the domain of its final URL also occurs in another split.
    """
    split, label = F.col("split"), F.col("label")
    group_counts = assignments.groupBy("split", "group_key").agg(
        F.count("*").alias("pages"),
        F.count_if(label == 0).alias("benign"),
        F.count_if(label == 1).alias("phish"),
    )
    split_stats = group_counts.groupBy("split").agg(
        *(F.sum(name).alias(name) for name in ("pages", "benign", "phish")),
        F.count("*").alias("domain_groups"),
        F.max("pages").alias("largest_group"),
    )
    final_domains = rules.with_domain(
        pages.select("id", resolve_final_url().alias("url"))
    )
    pages_per_split = F.array(
        *(
            F.struct(
                F.lit(name).alias("split"), F.count_if(split == name).alias("pages")
            )
            for name in SPLITS
        )
    )
    leakage = (
        final_domains.where(F.col("domain") != "")
        .join(assignments, "id")
        .groupBy("domain")
        .agg(F.filter(pages_per_split, lambda entry: entry.pages > 0).alias("presence"))
        .where(F.size("presence") > 1)
        .select(F.inline("presence"))
        .groupBy("split")
        .agg(F.sum("pages").alias("leaked_pages"))
    )
    all_splits = pages.sparkSession.tvf.explode(F.lit(list(SPLITS))).toDF("split")
    return (
        all_splits.join(split_stats, "split", "left")
        .join(leakage, "split", "left")
        .fillna(0)
    )


def compute_class_weights(assignments: DataFrame) -> DataFrame:
    """Compute each class's training page count and the weights that correct class imbalance.

    `tree_weight` only ever upweights the phishing class. `balanced_weight` gives each class half
    of the total weight.
    """
    train = assignments.where(F.col("split") == "train")
    counts = train.agg(
        F.count_if(F.col("label") == 0).alias("benign"),
        F.count_if(F.col("label") == 1).alias("phish"),
    )
    benign = F.col("benign")
    phish = F.col("phish")
    one = F.lit(1.0)

    def build_row(label: int, page_count: Column, tree_weight: Column) -> Column:
        return F.struct(
            F.lit(label).alias("label"),
            page_count.alias("pages"),
            tree_weight.alias("tree_weight"),
            F.try_divide(benign + phish, page_count * 2).alias("balanced_weight"),
        )

    phish_weight = F.greatest(one, benign / F.greatest(one, phish))
    return counts.select(
        F.inline(F.array(build_row(0, benign, one), build_row(1, phish, phish_weight)))
    )


def sample_explanation_ids(
    pages: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    background_size: int = BACKGROUND_SIZE,
) -> DataFrame:
    """Sample the page ids to explain (`sample`) and the ids used as a baseline (`background`)."""

    def sample_ids(role: str, seed: int, size: int) -> DataFrame:
        sampled = seeded_sample(pages.select("id").repartition("id"), "id", seed, size)
        return sampled.select(
            F.lit(role).alias("role"), "id", F.col("position").cast("int")
        )

    sample = sample_ids("sample", SEED, sample_size)
    return sample.unionByName(
        sample_ids("background", BACKGROUND_SEED, background_size)
    )
