"""Reference implementations of the crawl, fetch log and sample folder queries."""

import re
from statistics import fmean

from tests.brute_force import (
    definition,
    distinct,
    group_by,
    select_columns,
    non_null_values,
    values,
)
from tests.brute_force.lists import domain_of


def _url_list_entries(tables):
    lines = sorted(tables.url_lists, key=lambda row: (row["list_id"], row["line_no"]))
    return [
        row | {"url": values.trim(row["line"])}
        for row in lines
        if values.trim(row["line"])
    ]


def _label(row):
    return -1 if row["label"] is None else row["label"]


def _stored_fetches(rows):
    return [row for row in rows if row["html_path"]]


@definition
def crawl_queue(tables):
    for entries in group_by(_url_list_entries(tables), "list_id").values():
        for index, row in enumerate(entries, 1):
            yield select_columns(row, "list_id url") | {
                "list_index": index,
                "label": {"phish": 1, "benign": 0}.get(row["kind"], -1),
                "is_http": values.is_http(row["url"]),
                "sample_id": values.sample_id(index, row["url"]),
            }


@definition
def crawl_resume_queue(tables):
    fetches_by_url = group_by(distinct(tables.fetch_log), "url")
    for url, entries in group_by(_url_list_entries(tables), "url").items():
        if values.is_http(url) and not _stored_fetches(fetches_by_url[url]):
            last_tried_at = max(
                non_null_values(fetches_by_url[url], "fetched_at"), default=None
            )
            yield select_columns(entries[0], "url list_id line_no kind") | {
                "failed_fetches": len(fetches_by_url[url]),
                "last_tried_at": last_tried_at,
            }


def _classify_probe(probe):
    head_status = probe["head_status"]
    get_status = probe["get_status"]
    content_type = (probe["content_type"] or "").lower()
    if not values.is_http(probe["url"]):
        return "not_http"
    if head_status is None and get_status is None:
        return "precheck_" + (probe["get_error"] or "")
    if head_status is None:
        return f"get_{get_status}" if get_status >= 400 else "ok_get"
    if head_status >= 400:
        return f"head_{head_status}"
    return (
        "ok"
        if re.search("text/html|application/xhtml|text/plain", content_type)
        else "ctype_" + content_type[:40]
    )


@definition
def precheck_verdict(tables):
    for probe in tables.url_probes:
        yield {
            "probe_id": probe["probe_id"],
            "verdict": _classify_probe(probe),
            "passed": _classify_probe(probe) in ("ok", "ok_get"),
        }


def _final_render_attempts(tables):
    valid_attempts = sorted(
        (row for row in tables.render_attempts if row["attempt"] in (1, 2)),
        key=lambda row: row["attempt"],
    )
    attempts_by_probe = group_by(valid_attempts, "probe_id")
    return {
        probe_id: next((row for row in rows if row["html"] is not None), rows[-1])
        for probe_id, rows in attempts_by_probe.items()
    }


@definition
def final_attempt(tables):
    for row in _final_render_attempts(tables).values():
        succeeded = row["html"] is not None
        outcome = {
            "attempts": row["attempt"],
            "succeeded": succeeded,
            "error": None if succeeded else row["error"],
        }
        yield select_columns(row, "probe_id started_at status") | outcome


@definition
def collector_text_len(tables):
    for row in distinct(tables.render_attempts):
        if row["html"] is not None:
            yield select_columns(row, "probe_id attempt") | {
                "text_len": values.quick_text_length(row["html"])
            }


@definition
def crawl_collect(tables):
    final_attempts = _final_render_attempts(tables)
    for probe in tables.url_probes:
        url = probe["url"]
        verdict = _classify_probe(probe)
        attempt = final_attempts.get(probe["probe_id"])
        url_fields = {
            "domain": domain_of(tables, url),
            "is_https": url.lower().startswith("https:"),
        }
        row = select_columns(probe, "probe_id url label list_index") | {
            "sample_id": None,
            "domain": "",
            "is_https": False,
        }
        if verdict not in ("ok", "ok_get"):
            row |= {
                "precheck": "fail",
                "attempts": 0,
                "text_len": 0,
                "status": None,
                "fetched_at": probe["checked_at"],
            }
            row |= (
                {"error": verdict}
                if verdict == "not_http"
                else {"error": f"precheck:{verdict}", **url_fields}
            )
        elif attempt:
            row |= {
                "precheck": "ok",
                "attempts": attempt["attempt"],
                "text_len": 0,
                "fetched_at": attempt["started_at"],
            }
            row |= select_columns(attempt, "status error")
            if attempt["html"] is not None:
                row |= {
                    "error": None,
                    "sample_id": values.sample_id(probe["list_index"], url),
                    **url_fields,
                }
                row |= {"text_len": values.quick_text_length(attempt["html"])}
        else:
            continue
        yield row | {"fetched_at": row["fetched_at"].replace(microsecond=0)}


@definition
def fetch_log_compact(tables):
    complete_rows = (
        row
        for row in tables.fetch_log
        if None
        not in select_columns(
            row, "label fetched_at list_index attempts precheck"
        ).values()
    )
    normalized_rows = (
        row | {name: row[name] or None for name in ("html_path", "domain", "error")}
        for row in complete_rows
    )
    for duplicates in group_by(
        normalized_rows, lambda row: tuple(row.values())
    ).values():
        yield duplicates[0] | {
            "copies": len(duplicates),
            "fetch_date": duplicates[0]["fetched_at"].date(),
        }


def _outcome(row):
    if row["html_path"] or not row["error"]:
        return "stored" if row["html_path"] else "unknown"
    return (
        row["error"][9:]
        if row["error"].startswith("precheck:")
        else row["error"].split(":")[0]
    )


@definition
def fetch_outcomes(tables):
    for key, rows in group_by(
        distinct(tables.fetch_log),
        lambda row: (row["run_id"], _label(row), _outcome(row)),
    ).items():
        text_lengths = non_null_values(rows, "text_len")
        yield dict(zip(("run_id", "label", "outcome"), key)) | {
            "fetches": len(rows),
            "distinct_urls": len(group_by(rows, "url")),
            "attempts": sum(non_null_values(rows, "attempts")),
            "avg_text_len": fmean(text_lengths) if text_lengths else None,
        }


@definition
def domain_crawl_profile(tables):
    fetches = distinct(tables.fetch_log)
    total_stored = len(_stored_fetches(fetches))
    for key, rows in group_by(fetches, lambda row: row["domain"] or "__NA__").items():
        labels = [row["label"] for row in _stored_fetches(rows)]
        yield {
            "group_key": key,
            "fetches": len(rows),
            "distinct_urls": len(group_by(rows, "url")),
            "stored": len(labels),
            "stored_phish": labels.count(1),
            "stored_benign": labels.count(0),
            "stored_share": len(labels) / max(1, total_stored),
            "first_fetched_at": min(non_null_values(rows, "fetched_at"), default=None),
            "last_fetched_at": max(non_null_values(rows, "fetched_at"), default=None),
        }


@definition
def log_corpus_reconcile(tables):
    fetches_by_id = group_by(
        distinct(tables.fetch_log),
        lambda row: re.split(r"[/\\]", "/" + (row["html_path"] or ""))[-2],
    )
    fetches_by_id.pop("", None)
    pages_by_id = group_by(tables.collected_pages, "id")
    for page_id in fetches_by_id.keys() ^ pages_by_id.keys():
        problem = "page_missing" if page_id in fetches_by_id else "log_missing"
        last_fetched_at = max(
            non_null_values(
                fetches_by_id[page_id] + pages_by_id[page_id], "fetched_at"
            ),
            default=None,
        )
        yield {
            "id": page_id,
            "problem": problem,
            "log_rows": len(fetches_by_id[page_id]),
            "fetched_at": last_fetched_at,
        }


@definition
def stream_fetch_health(tables):
    timestamped_rows = (row for row in distinct(tables.fetch_log) if row["fetched_at"])
    hourly_groups = group_by(
        timestamped_rows,
        lambda row: (
            row["fetched_at"].replace(minute=0, second=0, microsecond=0),
            _label(row),
        ),
    )
    for (hour, label), rows in hourly_groups.items():
        precheck_failure_flags = [
            row["precheck"] == "fail" for row in rows if not row["html_path"]
        ]
        counts = {
            "stored": len(_stored_fetches(rows)),
            "precheck_failed": precheck_failure_flags.count(True),
            "other_failed": precheck_failure_flags.count(False),
        }
        yield {"hour_start": hour, "label": label, "fetches": len(rows)} | counts


@definition
def stream_url_state(tables):
    for url, rows in group_by(
        (row for row in tables.fetch_log if row["fetched_at"]), "url"
    ).items():
        latest_fetch = max(
            (row["fetched_at"], bool(row["html_path"]), row["run_id"]) for row in rows
        )
        yield dict(
            zip(("last_fetched_at", "last_stored", "last_run_id"), latest_fetch)
        ) | {
            "url": url,
            "first_fetched_at": min(non_null_values(rows, "fetched_at")),
            "last_stored_at": max(
                non_null_values(_stored_fetches(rows), "fetched_at"), default=None
            ),
        }


def _iter_sample_folders(tables):
    for sample_id, files in group_by(tables.sample_files, "id").items():
        contents = {file["file_name"]: file["content"] for file in files}
        yield sample_id, files, contents.get("page.html"), contents.get(
            "page.meta.json"
        )


def _with_html_len(page):
    return {name: value for name, value in page.items() if name != "html"} | {
        "html_len": None if page["html"] is None else len(page["html"])
    }


@definition
def sample_folder_load(tables):
    for sample_id, _, html, raw_meta in _iter_sample_folders(tables):
        if html is not None and (meta := values.metadata(raw_meta)) is not None:
            yield {"id": sample_id, **values.page_columns(meta), "html": html}


@definition
def sample_folder_quarantine(tables):
    for sample_id, files, html, raw_meta in _iter_sample_folders(tables):
        if html is None or values.metadata(raw_meta) is None:
            reason = (
                "no_meta"
                if raw_meta is None
                else "no_html" if html is None else "corrupt_meta"
            )
            last_modified_at = max(non_null_values(files, "modified_at"))
            yield {
                "id": sample_id,
                "reason": reason,
                "files": len(files),
                "raw_meta": raw_meta,
                "last_modified_at": last_modified_at,
            }


@definition
def stream_sample_ingest(tables):
    files_by_id = group_by(
        (
            file
            for file in tables.sample_files
            if file["file_name"] in ("page.html", "page.meta.json")
        ),
        "id",
    )
    for page in sample_folder_load(tables):
        yield _with_html_len(page) | {
            "completed_at": max(non_null_values(files_by_id[page["id"]], "modified_at"))
        }


def merged_corpus(tables):
    merged = {page["id"]: page | {"action": "kept"} for page in tables.collected_pages}
    for page in sample_folder_load(tables):
        existing = merged.get(page["id"])
        if (
            existing
            and existing["fetched_at"]
            and page["fetched_at"]
            and page["fetched_at"] < existing["fetched_at"]
        ):
            existing["action"] = "stale"
        else:
            merged[page["id"]] = page | {
                "action": "replaced" if existing else "inserted"
            }
    return merged.values()


@definition
def corpus_upsert(tables):
    return map(_with_html_len, merged_corpus(tables))


def _metadata_files(tables):
    return [
        (file["id"], values.metadata(file["content"]))
        for file in tables.sample_files
        if file["file_name"] == "page.meta.json"
    ]


@definition
def label_table_build(tables):
    for sample_id, meta in _metadata_files(tables):
        if (label := values.label((meta or {}).get("label"))) is not None:
            yield {"id": sample_id, "label": label}


@definition
def label_backfill(tables):
    entries_by_kind = group_by(
        (row for row in _url_list_entries(tables) if row["url"][0] != "#"), "kind"
    )
    labels_by_url = {row["url"]: 0 for row in entries_by_kind["benign"]} | {
        row["url"]: 1 for row in entries_by_kind["phish"]
    }
    for sample_id, meta in _metadata_files(tables):
        if meta is None or "label" in meta:
            yield {
                "id": sample_id,
                "outcome": "unreadable" if meta is None else "has_label",
                "new_label": None,
            }
        else:
            label = labels_by_url.get(values.page_columns(meta)["url"])
            yield {
                "id": sample_id,
                "outcome": "unknown" if label is None else "updated",
                "new_label": label,
            }


@definition
def crawl_run_summary(tables):
    has_page = {
        row["probe_id"]: row["sample_id"] is not None for row in crawl_collect(tables)
    }
    for run_id, probes in group_by(tables.url_probes, "run_id").items():
        outcomes = [has_page.get(probe["probe_id"]) for probe in probes]
        yield {
            "run_id": run_id,
            "total_urls": len(probes),
            "stored": outcomes.count(True),
            "failed": outcomes.count(False),
            "pending": outcomes.count(None),
        }
