"""Ranked lexical search over an index that is stratified by document length."""
