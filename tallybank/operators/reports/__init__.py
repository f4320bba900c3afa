"""Standard reports and views.

Reports with a heavily repeated sort key also sort by a unique column. This tiebreaker adds no cost
and avoids skew by letting Spark spread a frequent value across multiple partitions.
"""
