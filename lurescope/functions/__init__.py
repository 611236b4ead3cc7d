"""Scalar column expressions for URLs, HTML, CSV records, metadata and text."""
