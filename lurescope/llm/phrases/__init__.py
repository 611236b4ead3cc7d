"""Collocation mining over the dictionary of a prefix-free parse."""
