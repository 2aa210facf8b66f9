"""emberline: wildfire response analytics as Spark DataFrame jobs.

Fire sensor readings (position, wind, temperature) and fire truck reports
(position, water, fuel) are loaded into typed tables; every analysis is a
DataFrame-to-DataFrame transform built from Spark's own expressions, so one
code path serves a single incident on a laptop and thousands on a cluster.
"""

__all__ = ["session", "schemas"]
