"""Track the first valid URL per domain as feed lines arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurescope.operators import feeds
from lurescope.operators.domains import SuffixRules
from lurescope.operators.ordering import first_per_key
from lurescope.streaming.sinks import LiveTable, upsert_changes


def track_feed_domains(
    feed_lines_df: DataFrame,
    rules: SuffixRules,
    out_dir: str,
    interval: str | None = None,
) -> LiveTable:
    """Upsert each domain's first URL in feed order, regardless of arrival time."""
    urls_df = feeds.with_known_domain(
        feeds.feed_urls(feed_lines_df).where(feeds.is_kept()), rules
    )
    first_urls_df = first_per_key(
        urls_df, ["domain"], feeds.CELL_ORDER, ["url"], sightings=F.count("*")
    )
    return upsert_changes(
        first_urls_df.select("domain", "url", *feeds.CELL_ORDER, "sightings"),
        ["domain"],
        out_dir,
        interval,
    )
