"""ratesmith: an exchange-rate lake on Spark.

Fetches nested JSON rate documents, lands them in a raw zone, flattens them into
a four-column rate table stored as Parquet or CSV, samples and validates query
results, and turns run logs, audit logs and metric datapoints into period sums,
alarm states and alerts. Everything runs as Spark DataFrame, SQL or Structured
Streaming jobs.
"""

__version__ = "0.1.0"
