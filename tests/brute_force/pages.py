"""Brute-force reference implementations of page features, labels, splits and TF-IDF vectors."""

import math
from collections import Counter
from functools import cache
from statistics import fmean, pstdev

from tests.brute_force import definition, group_by, select_columns, values
from tests.brute_force.crawl import merged_corpus
from tests.brute_force.lists import domain_of


def landing_url(page):
    return page["final_url"] or page["url"] or ""


def scalar_row(page):
    identifiers = {
        "id": page["id"],
        "url": landing_url(page),
        "domain": page["domain"] or "",
    }
    meta_features = {
        "meta_is_https": int(page["is_https"] is True),
        "status": page["status"],
    }
    return (
        identifiers
        | meta_features
        | values.url_features(landing_url(page))
        | values.html_features(page["html"])
    )


def text_rows(pages):
    rows = []
    for page in pages:
        stripped = values.strip_tags(page["html"] or "")
        truncated_text = stripped[:100_000]
        rows.append(
            {
                "id": page["id"],
                "text": truncated_text if values.trim(truncated_text) else "",
                "truncated": truncated_text != stripped,
            }
        )
    return (
        rows
        if any(row["text"] for row in rows)
        else [row | {"text": "dummy"} for row in rows]
    )


@cache
def scalars_by_page(tables):
    id_columns = ("id", "url", "domain")
    return {
        row["id"]: {
            name: float(value or 0)
            for name, value in row.items()
            if name not in id_columns
        }
        for row in page_scalar_features(tables)
    }


@cache
def terms_by_page(tables):
    return {row["id"]: values.count_terms(row["text"]) for row in page_text(tables)}


@definition
def visible_text(tables):
    for page in tables.collected_pages:
        text, _ = values.parse_page(page["html"] or "")
        yield {"id": page["id"], "text": text, "text_len": len(text)}


@definition
def html_features(tables):
    return (
        {"id": page["id"], **values.html_features(page["html"])}
        for page in tables.collected_pages
    )


@definition
def page_scalar_features(tables):
    return map(scalar_row, tables.collected_pages)


@definition
def feature_table_refresh(tables):
    return (
        scalar_row(page) | {"refreshed": page["action"] in ("inserted", "replaced")}
        for page in merged_corpus(tables)
    )


@definition
def page_text(tables):
    return text_rows(tables.collected_pages)


def _join_pages_and_labels(tables):
    labels_by_id = group_by(tables.page_labels, "id")
    return [
        (page, [row["label"] for row in labels_by_id[page["id"]]])
        for page in tables.collected_pages
    ]


@definition
def label_join(tables):
    for page, labels in _join_pages_and_labels(tables):
        yield from (
            select_columns(page, "id url domain") | {"label": label}
            for label in labels
            if label is not None
        )


@definition
def training_labels(tables):
    for page, labels in _join_pages_and_labels(tables):
        valid_labels = set(labels) & {0, 1}
        status = (
            ("invalid", "ok", "conflict")[len(valid_labels)] if labels else "missing"
        )
        label = valid_labels.pop() if status == "ok" else None
        yield {
            "id": page["id"],
            "label": label,
            "label_status": status,
            "label_rows": len(labels),
        }


@definition
def join_audit(tables):
    joined_labels = [
        label for _, labels in _join_pages_and_labels(tables) for label in labels
    ]
    yield {
        "page_rows": len(tables.collected_pages),
        "label_rows": len(tables.page_labels),
        "joined_rows": len(joined_labels),
        "benign_rows": joined_labels.count(0),
        "phish_rows": joined_labels.count(1),
        "other_rows": sum(label not in (0, 1) for label in joined_labels),
        "pages_without_label": sum(
            not labels for _, labels in _join_pages_and_labels(tables)
        ),
        "labels_without_page": len(tables.page_labels) - len(joined_labels),
        "domain_groups": len(
            {
                domain_of(tables, landing_url(page))
                for page, labels in _join_pages_and_labels(tables)
                if labels
            }
        ),
    }


@definition
def domain_group_split(tables):
    return _split_by(tables, lambda page: page["domain"])


@definition
def landing_domain_split(tables):
    return _split_by(tables, lambda page: domain_of(tables, landing_url(page)))


def _split_by(tables, domain):
    group_keys = {
        page["id"]: domain(page) or "__NA__" for page in tables.collected_pages
    }
    labelled_rows = [
        row for row in training_labels(tables) if row["label_status"] == "ok"
    ]
    groups = values.seeded_shuffle(42, {group_keys[row["id"]] for row in labelled_rows})
    held_out_groups = values.seeded_shuffle(43, groups[len(groups) * 7 // 10 :])
    held_out_splits = {
        key: "val" if i < len(held_out_groups) // 2 else "test"
        for i, key in enumerate(held_out_groups)
    }
    for row in labelled_rows:
        yield select_columns(row, "id label") | {
            "group_key": group_keys[row["id"]],
            "split": held_out_splits.get(group_keys[row["id"]], "train"),
        }


def rows_in_splits(tables, *splits):
    return [row for row in domain_group_split(tables) if row["split"] in splits]


@definition
def split_audit(tables):
    final_domains = {
        page["id"]: domain_of(tables, landing_url(page))
        for page in tables.collected_pages
    }
    for split in ("train", "val", "test"):
        rows = rows_in_splits(tables, split)
        group_sizes = Counter(row["group_key"] for row in rows)
        other_split_domains = {
            final_domains[row["id"]]
            for row in domain_group_split(tables)
            if row["split"] != split
        } - {""}
        yield {
            "split": split,
            "pages": len(rows),
            "benign": sum(row["label"] == 0 for row in rows),
            "phish": sum(row["label"] == 1 for row in rows),
            "domain_groups": len(group_sizes),
            "largest_group": max(group_sizes.values(), default=0),
            "leaked_pages": sum(
                final_domains[row["id"]] in other_split_domains for row in rows
            ),
        }


@definition
def class_weights(tables):
    class_counts = Counter(row["label"] for row in rows_in_splits(tables, "train"))
    for label, tree_weight in enumerate(
        (1.0, max(1.0, class_counts[0] / max(1, class_counts[1])))
    ):
        balanced_weight = (
            class_counts.total() / (2 * class_counts[label])
            if class_counts[label]
            else None
        )
        yield {
            "label": label,
            "pages": class_counts[label],
            "tree_weight": tree_weight,
            "balanced_weight": balanced_weight,
        }


@definition
def seeded_sample(tables):
    for role, seed, size in (("sample", 42, 200), ("background", 13, 100)):
        for position, page_id in enumerate(
            values.seeded_shuffle(seed, group_by(tables.collected_pages, "id"))[:size],
            1,
        ):
            yield {"role": role, "id": page_id, "position": position}


@definition
def scaler_stats(tables):
    train_rows = [
        scalars_by_page(tables)[row["id"]] for row in rows_in_splits(tables, "train")
    ]
    for feature in train_rows[0] if train_rows else ():
        feature_values = [row[feature] for row in train_rows]
        std = pstdev(feature_values)
        yield {
            "feature": feature,
            "train_rows": len(train_rows),
            "mean": fmean(feature_values),
            "std": std,
            "scale": std or 1.0,
        }


@definition
def term_counts(tables):
    for page_id, counts in terms_by_page(tables).items():
        yield from (
            {"id": page_id, "term": term, "words": len(term.split(" ")), "tf": tf}
            for term, tf in counts.items()
        )


def fit_vocabulary(pages, size, min_pages=1):
    corpus_counts, doc_counts = Counter(), Counter()
    for counts in pages:
        corpus_counts.update(counts)
        doc_counts.update(counts.keys())
    ranked_terms = sorted(
        (-count, term)
        for term, count in corpus_counts.items()
        if doc_counts[term] >= min_pages
    )
    return {
        term: {
            "term": term,
            "term_index": index,
            "corpus_count": corpus_counts[term],
            "doc_count": doc_counts[term],
            "idf": math.log((1 + len(pages)) / (1 + doc_counts[term])) + 1,
        }
        for index, term in enumerate(sorted(term for _, term in ranked_terms[:size]))
    }


def train_vocabulary(tables, size, min_pages=1):
    return fit_vocabulary(
        [terms_by_page(tables)[row["id"]] for row in rows_in_splits(tables, "train")],
        size,
        min_pages,
    )


def weights(counts, vocabulary):
    raw_weights = {
        term: tf * vocabulary[term]["idf"]
        for term, tf in counts.items()
        if term in vocabulary
    }
    norm = math.hypot(*raw_weights.values())
    return {term: weight / norm for term, weight in raw_weights.items() if norm}


def _weight_rows(counts, vocabulary):
    return (
        select_columns(vocabulary[term], "term term_index") | {"weight": weight}
        for term, weight in weights(counts, vocabulary).items()
    )


@definition
def tfidf_vocabulary(tables):
    return fit_vocabulary(terms_by_page(tables).values(), 5000).values()


@definition
def tfidf_weights(tables):
    vocabulary = {row["term"]: row for row in tfidf_vocabulary(tables)}
    for page_id, counts in terms_by_page(tables).items():
        yield from ({"id": page_id} | row for row in _weight_rows(counts, vocabulary))


@definition
def tfidf_train_vocabulary(tables):
    return train_vocabulary(tables, 80_000, 2).values()


@definition
def tfidf_heldout_transform(tables):
    vocabulary = train_vocabulary(tables, 80_000, 2)
    for page in rows_in_splits(tables, "val", "test"):
        yield from (
            select_columns(page, "id split") | row
            for row in _weight_rows(terms_by_page(tables)[page["id"]], vocabulary)
        )


@definition
def train_design_matrix(tables):
    vocabulary = train_vocabulary(tables, 5000)
    scales = {row["feature"]: row["scale"] for row in scaler_stats(tables)}
    for page in domain_group_split(tables) if scales else ():
        tfidf_rows = _weight_rows(terms_by_page(tables)[page["id"]], vocabulary)
        features = {f"tfidf_{row['term_index']}": row["weight"] for row in tfidf_rows}
        features |= {
            name: value / scales[name]
            for name, value in scalars_by_page(tables)[page["id"]].items()
            if value
        }
        for name, value in features.items():
            yield select_columns(page, "id split label") | {
                "feature": name,
                "feature_value": value,
            }
