"""Utilities shared across operators."""
