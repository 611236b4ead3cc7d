"""Main text extraction using the template shared by a host's pages."""
