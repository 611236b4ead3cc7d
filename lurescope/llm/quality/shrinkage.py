"""Empirical Bayes shrinkage of group rates, using beta priors fitted by the method of moments.

A beta prior with mean m and strength k (alpha + beta) turns s successes in n trials into the rate
(s + k * m) / (n + k). The strength is the within-group variance divided by the variance of the true
group rates. The more similar the groups are, the more a small one is shrunk toward the mean.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_STRENGTH, MAX_STRENGTH = 2.0, 1000.0


def fit_prior(
    groups: DataFrame, per: Sequence[str] = (), within: Sequence[str] = ()
) -> DataFrame:
    """Fit one `prior_mean` and `strength` for each distinct value of the `per` columns.

    `groups` has one row per group with the count `n`, sum `total` and sum of `squares` of its
    values, which lie in [0, 1]. With `within`, groups are compared only to those with the same
    parent. The variances come from a one-way ANOVA, which allows for unequal group sizes.

    The strength is clamped to [`MIN_STRENGTH`, `MAX_STRENGTH`], so that a single row never
    dominates its group's rate and a large group can always differ from the rest. If it cannot be
    estimated, such as when every group has one row, it defaults to the maximum.
    """
    n = F.col("n").cast("double")
    total = F.col("total").cast("double")
    parent_stats = groups.groupBy(*per, *within).agg(
        F.sum(n).alias("n"),
        F.sum(total).alias("total"),
        F.sum(n - 1).alias("freedom_within"),
        F.sum(F.col("squares") - total * total / n).alias("spread_within"),
        (F.count("*") - 1).alias("freedom_between"),
        (F.sum(total * total / n) - F.sum(total) ** 2 / F.sum(n)).alias(
            "spread_between"
        ),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("effective_rows"),
    )
    var_within = F.try_divide(F.sum("spread_within"), F.sum("freedom_within"))
    excess_sum_squares = F.sum("spread_between") - F.sum("freedom_between") * var_within
    var_between = F.try_divide(excess_sum_squares, F.sum("effective_rows"))
    strength = F.when(
        var_between > 0, F.greatest(var_within / var_between, F.lit(MIN_STRENGTH))
    )
    return parent_stats.groupBy(*per).agg(
        (F.sum("total") / F.sum("n")).alias("prior_mean"),
        F.least(strength, F.lit(MAX_STRENGTH)).alias("strength"),
    )


def shrunk_rate(
    total: Column, n: Column, mean: Column | float, strength: Column | float
) -> Column:
    """Return the posterior mean of a rate under a beta prior."""
    return (total + strength * mean) / (n + strength)
