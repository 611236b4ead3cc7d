"""Reference scoring of stored tree models, with exact SHAP values from coalition enumeration."""

import math
from collections import Counter
from functools import cache
from itertools import combinations
from statistics import fmean

from tests.brute_force import definition, group_by, metrics, select_columns, values
from tests.brute_force.lists import feed_urls
from tests.brute_force.pages import (
    landing_url,
    scalars_by_page,
    seeded_sample,
    terms_by_page,
    training_labels,
    weights,
)

URL_FEATURE_NAMES = set(values.url_features(""))
SCALAR_FEATURE_NAMES = {
    "meta_is_https",
    "status",
    *URL_FEATURE_NAMES,
    *values.html_features(""),
}


def extract_leaf_paths(bundle):
    """Return each leaf's value and the split conditions `(feature, split_at, goes_left)` on its path."""

    def collect_leaves(tree, node, conditions):
        if node["feature"] is None:
            return [(node["leaf_value"], conditions)]
        children = ((node["left_node"], True), (node["right_node"], False))
        split = node["feature"], node["split_at"]
        return [
            leaf
            for child, goes_left in children
            for leaf in collect_leaves(
                tree, tree[child], [*conditions, (*split, goes_left)]
            )
        ]

    trees = [
        {node["node"]: node for node in nodes}
        for nodes in group_by(bundle["nodes"], "tree").values()
    ]
    return [leaf for tree in trees for leaf in collect_leaves(tree, tree[0], [])]


def _failed_split_features(conditions, inputs):
    return frozenset(
        feature
        for feature, split_at, goes_left in conditions
        if (inputs[feature] <= split_at) != goes_left
    )


def margin(leaf_paths, inputs):
    return math.fsum(
        value
        for value, conditions in leaf_paths
        if not _failed_split_features(conditions, inputs)
    )


@cache
def _leaf_shapley_values(page_fails, background_fails):
    """Compute exact Shapley values for a leaf by enumerating feature coalitions.

    A coalition has value 1 if the leaf is reached when its features come from the explained
    page and the remaining features come from the background page.
    """
    features = page_fails | background_fails

    def coalition_value(coalition):
        return not (page_fails & coalition) and background_fails <= coalition

    return {
        feature: math.fsum(
            (coalition_value({feature, *coalition}) - coalition_value({*coalition}))
            / len(features)
            / math.comb(len(features) - 1, size)
            for size in range(len(features))
            for coalition in combinations(features - {feature}, size)
        )
        for feature in features
    }


def build_explainer(leaf_paths, background):
    failure_counts_by_leaf = [
        Counter(_failed_split_features(conditions, inputs) for inputs in background)
        for _, conditions in leaf_paths
    ]

    def explain(inputs):
        contributions = dict.fromkeys(inputs, 0.0)
        for (leaf_value, conditions), failure_counts in zip(
            leaf_paths, failure_counts_by_leaf
        ):
            page_fails = _failed_split_features(conditions, inputs)
            for background_fails, page_count in failure_counts.items():
                for feature, shapley_value in _leaf_shapley_values(
                    page_fails, background_fails
                ).items():
                    contributions[feature] += (
                        leaf_value * shapley_value * page_count / len(background)
                    )
        return contributions

    return explain


def _build_model_inputs(bundle, scalars, term_counts):
    term_weights = weights(
        term_counts, {entry["term"]: entry for entry in bundle["features"]}
    )
    return {
        entry["name"]: (
            scalars[entry["name"]] / (entry["scale"] or 1.0)
            if entry["term"] is None
            else term_weights.get(entry["term"], 0.0)
        )
        for entry in bundle["features"]
    }


def _predict(bundle, leaf_paths, inputs):
    log_odds = margin(leaf_paths, inputs)
    score = 1 / (1 + math.exp(-log_odds))
    return {
        "model": bundle["model"],
        "margin": log_odds,
        "score": score,
        "predicted": int(score >= bundle["threshold"]),
    }


@cache
def _bundles_with_inputs(tables):
    """Return `(bundle, leaf_paths, inputs_by_page)` for each bundle that uses only known features."""
    scalars = scalars_by_page(tables)
    terms = terms_by_page(tables)
    return [
        (
            bundle,
            extract_leaf_paths(bundle),
            {
                page_id: _build_model_inputs(bundle, scalars[page_id], terms[page_id])
                for page_id in scalars
            },
        )
        for bundle in tables.model_bundles
        if all(
            entry["term"] is not None or entry["name"] in SCALAR_FEATURE_NAMES
            for entry in bundle["features"]
        )
    ]


def _sampled_ids(tables, role):
    return [row["id"] for row in seeded_sample(tables) if row["role"] == role]


@definition
def bundle_design_matrix(tables):
    for bundle, _, inputs_by_page in _bundles_with_inputs(tables):
        for page_id, inputs in inputs_by_page.items():
            key = {"model": bundle["model"], "id": page_id}
            yield from (
                key | {"feature": name, "feature_value": value}
                for name, value in inputs.items()
                if value
            )


@definition
def score_pages(tables):
    for bundle, leaf_paths, inputs_by_page in _bundles_with_inputs(tables):
        yield from (
            _predict(bundle, leaf_paths, inputs) | {"id": page_id}
            for page_id, inputs in inputs_by_page.items()
        )


@definition
def stream_page_alerts(tables):
    pages_by_id = {
        page["id"]: {"url": landing_url(page), "fetched_at": page["fetched_at"]}
        for page in tables.collected_pages
    }
    return (
        select_columns(row, "model id score") | pages_by_id[row["id"]]
        for row in score_pages(tables)
        if row["predicted"]
    )


@definition
def score_feed_urls(tables):
    for bundle in tables.model_bundles:
        if all(
            entry["term"] is None and entry["name"] in URL_FEATURE_NAMES
            for entry in bundle["features"]
        ):
            leaf_paths = extract_leaf_paths(bundle)
            for url, rows in group_by(feed_urls(tables), "url").items():
                prediction = _predict(
                    bundle,
                    leaf_paths,
                    _build_model_inputs(bundle, values.url_features(url), {}),
                )
                yield select_columns(prediction, "model score predicted") | {
                    "url": url,
                    "times_seen": len(rows),
                }


@definition
def shap_values(tables):
    for bundle, leaf_paths, inputs_by_page in _bundles_with_inputs(tables):
        background = [
            inputs_by_page[page_id] for page_id in _sampled_ids(tables, "background")
        ]
        explain = build_explainer(leaf_paths, background)
        background_margins = [margin(leaf_paths, inputs) for inputs in background]
        for page_id in _sampled_ids(tables, "sample"):
            page_fields = {
                "model": bundle["model"],
                "id": page_id,
                "base_value": fmean(background_margins),
            }
            for name, value in explain(inputs_by_page[page_id]).items():
                yield page_fields | {
                    "feature": name,
                    "feature_value": inputs_by_page[page_id][name],
                    "shap_value": value,
                }


@definition
def explain_model(tables):
    for model, rows in group_by(shap_values(tables), "model").items():
        mean_abs_shap = {
            name: fmean(abs(row["shap_value"]) for row in group)
            for name, group in group_by(rows, "feature").items()
        }
        for rank, name in enumerate(
            sorted(
                mean_abs_shap, key=lambda name: (-round(mean_abs_shap[name], 9), name)
            ),
            1,
        ):
            importance_stats = {
                "mean_abs_shap": mean_abs_shap[name],
                "importance_rank": rank,
                "sample_rows": len(_sampled_ids(tables, "sample")),
            }
            yield {"model": model, "feature": name} | importance_stats


@definition
def shap_top_features(tables):
    importance_ranks = {
        (row["model"], row["feature"]): row["importance_rank"]
        for row in explain_model(tables)
    }
    ranked_rows = (
        row | {"importance_rank": importance_ranks[row["model"], row["feature"]]}
        for row in shap_values(tables)
    )
    return (row for row in ranked_rows if row["importance_rank"] <= 30)


@definition
def misclassified_cases(tables):
    labels = {row["id"]: row["label"] for row in training_labels(tables)}
    explanations = group_by(shap_values(tables), lambda row: (row["model"], row["id"]))
    for model, rows in group_by(score_pages(tables), "model").items():
        misclassified_ids = (
            row["id"]
            for row in rows
            if (model, row["id"]) in explanations
            and labels[row["id"]] == 1 - row["predicted"]
        )
        for case_no, page_id in enumerate(sorted(misclassified_ids)[:5], 1):
            case_fields = {
                "case_no": case_no,
                "y_true": labels[page_id],
                "y_pred": 1 - labels[page_id],
            }
            yield from (row | case_fields for row in explanations[model, page_id])


@definition
def explain_given_predictions(tables):
    misclassified_rows = (
        row
        for row in metrics.test_predictions(tables)
        if row["y_true"] != row["y_pred"]
    )
    errors_by_page = group_by(misclassified_rows, "id")
    for bundle, leaf_paths, inputs_by_page in _bundles_with_inputs(tables):
        background = [
            inputs_by_page[page_id] for page_id in _sampled_ids(tables, "background")
        ]
        explain = build_explainer(leaf_paths, background)
        background_margins = [margin(leaf_paths, inputs) for inputs in background]
        for page_id in errors_by_page.keys() & inputs_by_page.keys():
            case_fields = {
                "model": bundle["model"],
                "id": page_id,
                "false_positives": sum(
                    row["y_pred"] for row in errors_by_page[page_id]
                ),
                "false_negatives": sum(
                    row["y_true"] for row in errors_by_page[page_id]
                ),
                "base_value": fmean(background_margins),
                "margin": margin(leaf_paths, inputs_by_page[page_id]),
            }
            for name, value in explain(inputs_by_page[page_id]).items():
                feature_fields = {
                    "feature": name,
                    "feature_value": inputs_by_page[page_id][name],
                }
                yield case_fields | feature_fields | {"shap_value": value}


@definition
def flagged_page_reasons(tables):
    flagged_by_model = group_by(
        (row for row in score_pages(tables) if row["predicted"]), "model"
    )
    for bundle, leaf_paths, inputs_by_page in _bundles_with_inputs(tables):
        explain = build_explainer(
            leaf_paths,
            [inputs_by_page[page_id] for page_id in _sampled_ids(tables, "background")],
        )
        for row in flagged_by_model[bundle["model"]]:
            inputs = inputs_by_page[row["id"]]
            reasons = sorted(
                (-round(value, 9), name, value)
                for name, value in explain(inputs).items()
                if value > 1e-9
            )
            for reason_no, (_, name, value) in enumerate(reasons[:3], 1):
                reason = {
                    "reason_no": reason_no,
                    "feature": name,
                    "feature_value": inputs[name],
                    "shap_value": value,
                }
                yield select_columns(row, "model id score") | reason
