"""skylane: flight-delay analytics and prediction as Spark DataFrame jobs.

Every operator is a function from DataFrames to a DataFrame; the caller owns the
SparkSession. ``skylane.plans.reports`` holds one ``(spark, tables_dir)`` entry
point per report, reading the Parquet tables ``flights``, ``airports`` and
``flight_feed`` from ``tables_dir``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
