"""Extract registrable domains (`shop.example.co.uk` -> `example.co.uk`) using suffix rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurescope.functions.strings import null_if_empty, coalesce_or_empty
from lurescope.functions.urls import is_ip_address, site_host
from lurescope.operators.joins import broadcast_if_small
from lurescope.sources.scratch import checkpoint

NO_DOMAIN = "__NA__"

# Sanity limit: the Public Suffix List has only about 10,000 rules.
MAX_SUFFIX_RULES = 200_000

# Replaces the "!" prefix of exception rules because, unlike "!", it cannot occur in a host.
_EXCEPTION_MARK = "/"


def group_key(domain: Column | str = "domain") -> Column:
    """Return the domain as a grouping key, mapping null or empty values to `NO_DOMAIN`."""
    return F.coalesce(null_if_empty(domain), F.lit(NO_DOMAIN))


class SuffixRules:
    """The public section of a suffix rule table, validated to be small enough to broadcast.

    Rules have few distinct shapes (label count and wildcard positions). A host can match only one
    rule per shape, so one broadcast join per shape finds all its matches without exploding or
    shuffling the URLs. This also makes the lookup work on streaming DataFrames.
    """

    def __init__(self, suffix_rules: DataFrame):
        rule = F.col("rule")
        is_exception = rule.startswith("!")
        suffix_label_count = F.size(F.split(rule, r"\.")) - is_exception.cast("int")
        self._rules = suffix_rules.where(F.col("section") == "public").select(
            F.regexp_replace(rule, "^!", _EXCEPTION_MARK).alias("_rule"),
            F.struct(
                is_exception.alias("is_exception"), suffix_label_count.alias("labels")
            ).alias("_match"),
        )
        rule_texts = [
            row[0] for row in self._rules.select("_rule").take(MAX_SUFFIX_RULES + 1)
        ]
        if len(rule_texts) > MAX_SUFFIX_RULES:
            raise ValueError(f"expected at most {MAX_SUFFIX_RULES} public suffix rules")
        if len(set(rule_texts)) < len(rule_texts):
            self._rules = self._rules.distinct()
        self._shapes = sorted({_get_rule_shape(text) for text in rule_texts})

    def with_domain(
        self,
        df: DataFrame,
        url: Column | str = "url",
        domain: str = "domain",
        suffix: str | None = None,
    ) -> DataFrame:
        """Add each URL's registrable domain and, if a column name is given, its suffix.

        Exception rules take precedence, then the longest match. An IP address is its own domain,
        and a host that matches no rule is reduced to its last label. Both have an empty suffix.
        """
        no_match = F.struct(
            F.lit(False).alias("is_exception"), F.lit(0).alias("labels")
        )
        host, best_match = F.col("_host"), F.col("_best")
        df = df.withColumns(
            {"_host": site_host(coalesce_or_empty(url)), "_best": no_match}
        )
        for shape in self._shapes:
            df = df.join(
                F.broadcast(self._rules),
                _candidate_rule(host, *shape) == F.col("_rule"),
                "left",
            )
            df = df.withColumn("_best", F.greatest(best_match, "_match")).drop(
                "_rule", "_match"
            )
        is_ip = is_ip_address(host)
        new_columns = {
            domain: F.when(is_ip, host).otherwise(
                _last_labels(host, best_match.labels + 1)
            )
        }
        if suffix:
            new_columns[suffix] = F.when(is_ip, "").otherwise(
                _last_labels(host, best_match.labels)
            )
        return df.withColumns(new_columns).drop("_host", "_best")


def _get_rule_shape(rule: str) -> tuple[bool, tuple[bool, ...]]:
    labels = rule.removeprefix(_EXCEPTION_MARK).split(".")
    return rule.startswith(_EXCEPTION_MARK), tuple(label == "*" for label in labels)


def _last_labels(host: Column, count: Column | int) -> Column:
    return F.call_function("substring_index", host, F.lit("."), F.lit(-count))


def _candidate_rule(
    host: Column, is_exception: bool, wildcards: tuple[bool, ...]
) -> Column:
    """Build the join key: the only rule of this shape that could match the host."""
    rule = _last_labels(host, len(wildcards))
    if any(wildcards):
        replacement = ".".join(
            "*" if is_wildcard else f"${i}"
            for i, is_wildcard in enumerate(wildcards, 1)
        )
        rule = F.regexp_replace(
            rule, "^" + r"\.".join(["([^.]*)"] * len(wildcards)), replacement
        )
    return F.concat(F.lit(_EXCEPTION_MARK), rule) if is_exception else rule


def find_cross_domain_redirects(pages: DataFrame, rules: SuffixRules) -> DataFrame:
    """Return pages that redirected to another domain, with the redirect count per target domain."""
    redirected = pages.where(F.col("final_url") != "").select("id", "url", "final_url")
    with_domains = rules.with_domain(
        rules.with_domain(redirected, "url", "requested_domain"),
        "final_url",
        "final_domain",
    )
    cross_domain = with_domains.where(
        F.col("requested_domain") != F.col("final_domain")
    )
    cross_domain = checkpoint(
        cross_domain.select("id", "requested_domain", "final_domain")
    )
    target_counts = broadcast_if_small(
        cross_domain.groupBy("final_domain").agg(F.count("*").alias("pages_to_target"))
    )
    return cross_domain.join(target_counts, "final_domain").select(
        *cross_domain.columns, "pages_to_target"
    )
