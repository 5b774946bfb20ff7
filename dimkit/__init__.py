"""dimkit: dimensional-warehouse building blocks on Spark.

Type 2 dimensions, generated calendars, surrogate keys, rerun-safe fact
loads, point-in-time joins and warehouse audits, as DataFrame operations.
"""

__version__ = "0.1.0"
