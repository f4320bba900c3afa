"""Builders for small bank datasets and naive reference implementations of the jobs."""
