"""Byte-level BPE over a corpus: counting tokens, encoding texts and decoding ids."""
