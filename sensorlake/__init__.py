"""Spark-native analytics for building sensors and utility meters.

Readings arrive as broker records whose text lines carry a sensor name, a
wall-clock minute and a value.  The package turns them into daily metrics
(means, sums, motion counts, meter differences and unmetered residuals),
separates readings that arrive too late to count, keeps versioned raw,
aggregated and late tables, and serves incremental feeds and dashboard
series.  Everything is expressed with DataFrames, Spark SQL and Structured
Streaming so that Catalyst plans the work and it scales with the cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
