"""Lurescope: Spark jobs that classify web pages as phishing (1) or benign (0)."""

__version__ = "0.1.0"
