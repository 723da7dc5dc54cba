"""sextant: DataFrame analytics jobs on Spark.

Case-notification statistics, market-quote statistics, sensor classification,
per-series forecasting, drift detection on tables and streams, TF-IDF and fuzzy
word matching, and the consolidation of nested CRM records. Every job is a
Spark plan built from DataFrame operations; see README.md for the catalogue.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
