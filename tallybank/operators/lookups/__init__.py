"""Batch lookups that run many queries in one job.

Each takes the bank and a ``questions`` DataFrame with one row per query, and returns the query
columns alongside the result. For a single lookup, pass a one-row DataFrame.
"""
