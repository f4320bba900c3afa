"""Cross-table analytics: summaries, time series, estimates, network analysis and models."""
