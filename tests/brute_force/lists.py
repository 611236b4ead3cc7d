"""Reference implementations of the feed, domain ranking, URL list and URL parsing queries."""

import re
from collections import Counter

from tests.brute_force import definition, group_by, select_columns, values


def domain_of(tables, url):
    return values.suffix_and_domain(url, tables.suffix_rules)[1]


def _sort_by_source_order(lines):
    return sorted(lines, key=lambda row: (row["source_order"], row["line_no"]))


def _group_by_domain(tables, rows):
    groups = group_by(rows, lambda row: domain_of(tables, row["url"]))
    return {domain: group for domain, group in groups.items() if domain}


def _valid_feed_urls(tables):
    return [
        row
        for row in feed_urls(tables)
        if not any(values.url_filter_flags(row["url"]).values())
    ]


def _ranked_urls(tables):
    return [{"url": "https://" + row["entry"]} for row in ranked_domains_read(tables)]


def _shuffled_url_list(tables, rows):
    domains_by_url = {
        group[0]["url"]: domain
        for domain, group in _group_by_domain(tables, rows).items()
    }
    for position, url in enumerate(values.seeded_shuffle(42, domains_by_url)[:2000], 1):
        yield {"position": position, "url": url, "domain": domains_by_url[url]}


@definition
def feed_urls(tables):
    for row in _sort_by_source_order(tables.feed_lines):
        cells = (
            values.parse_csv_line(row["line"])
            if row["file_format"] == "csv"
            else row["line"].split("#")[:1]
        )
        for cell_no, url in enumerate(map(values.trim, cells), 1):
            if values.is_http(url):
                yield select_columns(row, "source_order line_no source") | {
                    "cell_no": cell_no,
                    "url": url,
                }


@definition
def feed_filter_flags(tables):
    for url in {row["url"] for row in feed_urls(tables)}:
        yield {
            "url": url,
            **values.url_filter_flags(url),
            "kept": not any(values.url_filter_flags(url).values()),
        }


@definition
def feed_first_seen(tables):
    for position, group in enumerate(
        group_by(_valid_feed_urls(tables), "url").values(), 1
    ):
        yield group[0] | {"position": position, "times_seen": len(group)}


@definition
def feed_one_per_domain(tables):
    for domain, group in _group_by_domain(tables, _valid_feed_urls(tables)).items():
        yield select_columns(group[0], "url source") | {
            "domain": domain,
            "distinct_urls": len(group_by(group, "url")),
        }


@definition
def stream_feed_domains(tables):
    for domain, group in _group_by_domain(tables, _valid_feed_urls(tables)).items():
        yield select_columns(group[0], "url source_order line_no cell_no") | {
            "domain": domain,
            "sightings": len(group),
        }


@definition
def feed_filter_funnel(tables):
    stages = {
        "lines": tables.feed_lines,
        "urls": feed_urls(tables),
        "kept": _valid_feed_urls(tables),
        "first_seen": feed_first_seen(tables),
        "first_of_domain": feed_one_per_domain(tables),
    }
    for flag in ("ip_host", "odd_port", "binary_ext", "bad_path"):
        stages[flag] = [
            row
            for row in feed_urls(tables)
            if values.url_filter_flags(row["url"])[flag]
        ]
    for source in group_by(tables.feed_lines, "source"):
        yield {"source": source} | {
            stage: len(group_by(rows, "source")[source])
            for stage, rows in stages.items()
        }


@definition
def ranked_domains_read(tables):
    for lines in group_by(
        _sort_by_source_order(tables.ranking_lines), "source_order"
    ).values():
        if re.match(r"\s*[0-9]+\s*,\s*[^,]+$", lines[0]["line"]):
            column_index = 1
        else:
            header = values.parse_csv_line(lines.pop(0)["line"])
            column_index = next(
                (header.index(name) for name in ("domain", "site") if name in header), 0
            )
        for row in lines:
            if entry := values.trim(
                "".join(
                    values.parse_csv_line(row["line"])[column_index : column_index + 1]
                )
            ):
                yield select_columns(row, "source_order line_no") | {"entry": entry}


@definition
def list_domain_conflicts(tables):
    benign_by_domain = _group_by_domain(tables, _ranked_urls(tables))
    for row in feed_one_per_domain(tables):
        if entries := benign_by_domain.get(row["domain"]):
            phish_fields = {
                "domain": row["domain"],
                "phish_url": row["url"],
                "phish_urls": row["distinct_urls"],
            }
            yield phish_fields | {
                "benign_url": entries[0]["url"],
                "ranking_entries": len(entries),
            }


@definition
def phish_list_build(tables):
    return _shuffled_url_list(tables, _valid_feed_urls(tables))


@definition
def benign_list_build(tables):
    return _shuffled_url_list(tables, _ranked_urls(tables))


@definition
def csv_feed_to_url_list(tables):
    csv_lines = _sort_by_source_order(
        row for row in tables.feed_lines if row["file_format"] == "csv"
    )
    for header, *lines in group_by(csv_lines, "source_order").values():
        column_index = {
            name.lower(): i
            for i, name in enumerate(values.parse_csv_line(header["line"]))
        }.get("url", 0)
        lines_by_url = group_by(
            lines,
            lambda row: values.normalize_url(
                "".join(
                    values.parse_csv_line(row["line"])[column_index : column_index + 1]
                )
            ),
        )
        yield from (
            select_columns(group[0], "source_order line_no") | {"url": url}
            for url, group in lines_by_url.items()
            if url
        )


@definition
def url_parts(tables):
    for row in tables.url_probes:
        yield (
            select_columns(row, "probe_id")
            | dict(zip(("scheme", "host", "path"), values.split_url(row["url"])))
        )


@definition
def url_features(tables):
    return (
        select_columns(row, "probe_id") | values.url_features(row["url"])
        for row in tables.url_probes
    )


@definition
def registrable_domain(tables):
    for row in tables.url_probes:
        suffix, domain = values.suffix_and_domain(row["url"], tables.suffix_rules)
        yield {"probe_id": row["probe_id"], "suffix": suffix, "domain": domain}


@definition
def redirect_domain_shift(tables):
    pages_with_final_url = (
        page for page in tables.collected_pages if page["final_url"]
    )
    redirects = [
        (
            page["id"],
            domain_of(tables, page["url"]),
            domain_of(tables, page["final_url"]),
        )
        for page in pages_with_final_url
    ]
    target_counts = Counter(
        final_domain
        for _, requested_domain, final_domain in redirects
        if requested_domain != final_domain
    )
    for page_id, requested_domain, final_domain in redirects:
        if requested_domain != final_domain:
            yield {
                "id": page_id,
                "requested_domain": requested_domain,
                "final_domain": final_domain,
                "pages_to_target": target_counts[final_domain],
            }
