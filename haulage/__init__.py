"""haulage: freight and delivery analytics on Apache Spark.

Operational tables (orders, shipments, deliveries and their dimensions), a feed of
status events and a log of raw API calls are read as DataFrames; reports, dashboards,
data-quality checks, set-based changes and streaming status tracking are expressed as
DataFrame plans so that Catalyst and Spark's executors do the work at any scale.
"""

__version__ = "0.1.0"
