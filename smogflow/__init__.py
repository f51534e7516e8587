"""smogflow: air-quality analytics on Spark.

Feeds of air-quality readings are collected as JSON, turned into a typed
reading stream keyed by city, and summarised as 30-minute tumbling-window
means.  Every job is a DataFrame transform, so the same code serves batch
tables (Parquet landings of topics) and Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
