"""A Spark data source for web archives (WARC), and page archiving with revisit records."""
