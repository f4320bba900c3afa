"""Readers and writers for stored tables, the command journal, text dumps and snapshots."""
