"""Predefined queries: each takes a session and a folder of input tables and returns a DataFrame.

Queries that run a job write its outputs under `spark.lurescope.outputDir` or, if that is unset,
to a new scratch folder. Call the job in `lurescope.jobs` or `lurescope.streaming` directly to
configure its options.
"""
