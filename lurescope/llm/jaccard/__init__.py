"""Exact, partition-based Jaccard similarity self-join on word shingles."""
