"""Operators that prepare web text for training language models.

They filter, deduplicate, tokenise, pack, archive and search a corpus. Nothing else in the library
depends on them.
"""
