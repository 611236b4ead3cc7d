"""Reference model evaluation metrics, computed by comparing every score with every threshold."""

import math
from statistics import fmean

from tests.brute_force import definition, group_by, select_columns


def _valid_score_rows(tables, split=None):
    rows = (row for row in tables.model_scores if split in (None, row["split"]))
    return [
        row
        for row in rows
        if row["y_true"] in (0, 1)
        and row["score"] is not None
        and not math.isnan(row["score"])
    ]


def _group_by_model_and_split(tables):
    for rows in group_by(
        _valid_score_rows(tables), lambda row: (row["model"], row["split"])
    ).values():
        yield select_columns(rows[0], "model split"), rows


def _scores_for_class(rows, y_true):
    return [row["score"] for row in rows if row["y_true"] == y_true]


def _safe_divide(part, total, default=0.0):
    return part / total if total else default


def metrics_at_threshold(rows, threshold):
    pairs = [(row["y_true"], row["score"] >= threshold) for row in rows]
    tp, fp, fn, tn = (
        pairs.count(pair) for pair in ((1, True), (0, True), (1, False), (0, False))
    )
    return {
        "threshold": threshold,
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
        "f1": _safe_divide(2 * tp, 2 * tp + fp + fn),
        "precision": _safe_divide(tp, tp + fp),
        "recall": _safe_divide(tp, tp + fn, None),
    }


def _sweep_thresholds(rows):
    return [
        metrics_at_threshold(rows, score)
        for score in sorted({row["score"] for row in rows}, reverse=True)
    ]


def auc(rows):
    concordances = [
        (pos_score > neg_score) + (pos_score == neg_score) / 2
        for pos_score in _scores_for_class(rows, 1)
        for neg_score in _scores_for_class(rows, 0)
    ]
    return fmean(concordances) if concordances else None


def best_f1(rows):
    return max(
        (metrics_at_threshold(rows, step / 20) for step in range(1, 20)),
        key=lambda metrics: metrics["f1"],
    )


@definition
def roc_auc(tables):
    for key, rows in _group_by_model_and_split(tables):
        yield key | {
            "positives": len(_scores_for_class(rows, 1)),
            "negatives": len(_scores_for_class(rows, 0)),
            "auc": auc(rows),
        }


@definition
def average_precision(tables):
    for key, rows in _group_by_model_and_split(tables):
        precisions = [
            metrics_at_threshold(rows, score)["precision"]
            for score in _scores_for_class(rows, 1)
        ]
        yield key | {
            "scored_rows": len(rows),
            "positives": len(precisions),
            "ap": fmean(precisions) if precisions else None,
        }


@definition
def roc_curve(tables):
    for model, rows in group_by(_valid_score_rows(tables, "test"), "model").items():
        points = _sweep_thresholds(rows)
        corner_points = [
            point
            for i, point in enumerate(points)
            if i in (0, len(points) - 1)
            or any(
                2 * point[metric] != points[i - 1][metric] + points[i + 1][metric]
                for metric in ("tp", "fp")
            )
        ]
        for point_no, point in enumerate(
            [{"threshold": None, "tp": 0, "fp": 0}, *corner_points]
        ):
            rates = {
                f"{metric}r": _safe_divide(point[metric], points[-1][metric], None)
                for metric in ("tp", "fp")
            }
            yield {"model": model, "point_no": point_no} | select_columns(
                point, "threshold tp fp"
            ) | rates


@definition
def pr_curve(tables):
    for model, rows in group_by(_valid_score_rows(tables, "test"), "model").items():
        for point_no, point in enumerate(
            [
                *reversed(_sweep_thresholds(rows)),
                {"threshold": None, "precision": 1.0, "recall": 0.0},
            ]
        ):
            yield {"model": model, "point_no": point_no} | select_columns(
                point, "threshold precision recall"
            )


@definition
def stream_threshold_counts(tables):
    for key, rows in _group_by_model_and_split(tables):
        for step in range(1, 20):
            yield (
                key
                | {"step": step}
                | select_columns(
                    metrics_at_threshold(rows, step / 20), "threshold tp fp fn tn f1"
                )
            )


@definition
def best_f1_threshold(tables):
    for model, rows in group_by(_valid_score_rows(tables, "val"), "model").items():
        yield {"model": model} | select_columns(best_f1(rows), "threshold f1 tp fp fn")


@definition
def recall_target_threshold(tables):
    for model, rows in group_by(_valid_score_rows(tables), "model").items():
        rows_by_split = group_by(rows, "split")
        candidate_thresholds = [
            point["threshold"]
            for point in _sweep_thresholds(rows_by_split["val"])
            if (point["recall"] or 0) >= 0.95
        ]
        for mode, select_threshold in (("max", max), ("first", min)):
            point = metrics_at_threshold(
                rows_by_split["test"],
                select_threshold(candidate_thresholds, default=0.5),
            )
            metrics = {
                "flagged": point["tp"] + point["fp"],
                "recall": point["recall"] or 0.0,
            }
            yield {"model": model, "mode": mode} | select_columns(
                point, "threshold precision"
            ) | metrics


@definition
def test_predictions(tables):
    thresholds = {row["model"]: row["threshold"] for row in best_f1_threshold(tables)}
    for row in _valid_score_rows(tables, "test"):
        threshold = thresholds.get(row["model"], 0.5)
        yield select_columns(row, "model id y_true score") | {
            "threshold": threshold,
            "y_pred": int(row["score"] >= threshold),
        }


def _label_prediction_pairs(rows):
    return [(row["y_true"], row["y_pred"]) for row in rows]


@definition
def confusion_matrix(tables):
    for model, rows in group_by(test_predictions(tables), "model").items():
        for y_true, y_pred in ((0, 0), (0, 1), (1, 0), (1, 1)):
            yield {
                "model": model,
                "y_true": y_true,
                "y_pred": y_pred,
                "cases": _label_prediction_pairs(rows).count((y_true, y_pred)),
            }


@definition
def classification_report(tables):
    for model, rows in group_by(test_predictions(tables), "model").items():
        pairs, class_metrics = _label_prediction_pairs(rows), []
        for label in (0, 1):
            tp = pairs.count((label, label))
            support = sum(y_true == label for y_true, _ in pairs)
            precision = _safe_divide(tp, sum(y_pred == label for _, y_pred in pairs))
            recall = _safe_divide(tp, support)
            class_metrics.append(
                {"precision": precision, "recall": recall, "support": support}
            )
            class_metrics[-1]["f1"] = _safe_divide(
                2 * precision * recall, precision + recall
            )
            yield {"model": model, "entry": str(label)} | class_metrics[-1]
        summary_fields = {"model": model, "support": len(rows)}
        yield summary_fields | {
            "entry": "accuracy",
            "precision": None,
            "recall": None,
            "f1": fmean(y_true == y_pred for y_true, y_pred in pairs),
        }
        for entry, weights in (
            ("macro avg", None),
            ("weighted avg", [metrics["support"] for metrics in class_metrics]),
        ):
            averages = {
                name: fmean([metrics[name] for metrics in class_metrics], weights)
                for name in ("precision", "recall", "f1")
            }
            yield summary_fields | {"entry": entry} | averages


@definition
def model_comparison(tables):
    predictions_by_model = group_by(test_predictions(tables), "model")
    auc_by_model = {model: auc(rows) for model, rows in predictions_by_model.items()}
    ap_by_model = {
        row["model"]: row["ap"]
        for row in average_precision(tables)
        if row["split"] == "test"
    }
    target_metrics = {
        row["model"]: row
        for row in recall_target_threshold(tables)
        if row["mode"] == "max"
    }
    ranked_models = sorted(
        predictions_by_model,
        key=lambda model: (
            1 if auc_by_model[model] is None else -round(auc_by_model[model], 9),
            model,
        ),
    )
    for rank, model in enumerate(ranked_models, 1):
        rows = predictions_by_model[model]
        point = metrics_at_threshold(rows, rows[0]["threshold"])
        yield {
            "model": model,
            "test_rows": len(rows),
            "auc": auc_by_model[model],
            "ap": ap_by_model[model],
            "f1_threshold": point["threshold"],
            "accuracy": (point["tp"] + point["tn"]) / len(rows),
            "f1": point["f1"],
            "recall_threshold": target_metrics[model]["threshold"],
            "precision_at_target": target_metrics[model]["precision"],
            "recall_at_target": target_metrics[model]["recall"],
            "auc_rank": rank,
        }


@definition
def errors_by_domain(tables):
    domains_by_id = {page["id"]: page["domain"] for page in tables.collected_pages}
    for model, rows in group_by(test_predictions(tables), "model").items():
        total_errors = sum(
            y_true != y_pred for y_true, y_pred in _label_prediction_pairs(rows)
        )
        for key, group in group_by(
            rows, lambda row: domains_by_id.get(row["id"]) or "__NA__"
        ).items():
            errors = {
                "false_positives": _label_prediction_pairs(group).count((0, 1)),
                "false_negatives": _label_prediction_pairs(group).count((1, 0)),
            }
            if error_count := sum(errors.values()):
                yield (
                    {
                        "model": model,
                        "group_key": key,
                        "cases": len(group),
                        "error_share": error_count / total_errors,
                    }
                    | errors
                )
