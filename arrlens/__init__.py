"""arrlens: subscription revenue (ARR) analytics on Spark DataFrames.

The library turns raw subscription periods into a gap-filled monthly ARR fact
table with movement labels, quarantines invalid records, runs declared
data-quality checks and derives reporting tables, all as DataFrame jobs that
partition and shuffle across a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
