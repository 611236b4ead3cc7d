"""Explicit input table schemas, declared to avoid schema inference on read."""

SCHEMAS = {
    "feed_lines": (
        "source_order bigint, line_no bigint, source string, file_format string, line string"
    ),
    "ranking_lines": "source_order bigint, line_no bigint, line string",
    "suffix_rules": "rule string, section string",
    "url_lists": "list_id bigint, line_no bigint, kind string, line string",
    "url_probes": (
        "probe_id bigint, run_id bigint, list_index int, url string, label int, "
        "checked_at timestamp_ntz, head_status int, content_type string, head_error string, "
        "get_status int, get_error string"
    ),
    "render_attempts": (
        "probe_id bigint, attempt int, started_at timestamp_ntz, status int, error string, "
        "html string"
    ),
    "fetch_log": (
        "run_id bigint, url string, label int, html_path string, domain string, is_https boolean, "
        "status int, text_len int, fetched_at timestamp_ntz, list_index int, error string, "
        "attempts int, precheck string"
    ),
    "sample_files": "id string, file_name string, modified_at timestamp_ntz, content string",
    "collected_pages": (
        "id string, url string, final_url string, domain string, is_https boolean, status int, "
        "fetched_at timestamp_ntz, html string"
    ),
    "layout_pages": "page_id bigint, url string, html string",
    "page_labels": "id string, label int",
    "model_scores": "id string, model string, split string, y_true int, score double",
    "model_bundles": (
        "model string, threshold double, "
        "features array<struct<name:string,scale:double,term:string,idf:double>>, "
        "nodes array<struct<tree:int,node:int,feature:string,split_at:double,"
        "left_node:int,right_node:int,leaf_value:double>>"
    ),
}

# Spark CSV options for RFC 4180: quotes are escaped by doubling and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Column metadata key for the folder of the fitted reduction that produced the column's values.
REDUCTION_METADATA_KEY = "reduction"

HTML_FILE = "page.html"
METADATA_FILE = "page.meta.json"


def get_column_names(table_name: str) -> list[str]:
    """Return the column names of an input table in schema order."""
    return [field.split()[0] for field in SCHEMAS[table_name].split(", ")]
