"""Data quality checks that validate stored and staged rows against the declared rules."""
