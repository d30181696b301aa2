"""Parking analytics on Spark.

Gate tickets, desk sessions, operator shifts and the raw request feeds of a
group of parking lots, turned into DataFrame operators: pricing, traffic,
occupancy, revenue and shift reports, bulk state changes that apply request
tables to snapshots, and Structured Streaming jobs over the feeds.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
