"""Jobs over the raw zone's delivery history (``raw_objects``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratesmith.operators import raw_zone as R
from ratesmith.sources.lake import read_table

# Reference SQL: the current delivery of every key.
NEWEST_DELIVERY_PER_KEY_SQL = """
SELECT key, arg_max(delivery_id, (landed_at, delivery_id)) AS delivery_id,
       max(landed_at) AS landed_at
FROM raw_objects GROUP BY key
"""

# Reference SQL: current keys ending in .json.
LIST_RAW_FILES_SQL = """
SELECT key, arg_max(delivery_id, (landed_at, delivery_id)) AS delivery_id
FROM raw_objects WHERE suffix(key, '.json') GROUP BY key
"""

# Reference SQL: processed-file key of each listed document (Parquet output).
DERIVE_OUTPUT_KEY_SQL = """
SELECT DISTINCT key,
       'exchange_rates/' || replace(string_split(key, '/')[-1], '.json', '.parquet') AS output_key
FROM raw_objects WHERE suffix(key, '.json')
"""

# Reference SQL: listed keys whose processed outputs collide.
OUTPUT_KEY_COLLISIONS_SQL = """
WITH k AS (
  SELECT DISTINCT key,
         'exchange_rates/' || replace(string_split(key, '/')[-1], '.json', '.parquet') AS output_key
  FROM raw_objects WHERE suffix(key, '.json'))
SELECT output_key, key, count(*) OVER (PARTITION BY output_key) AS n_keys
FROM k QUALIFY n_keys >= 2
"""


def newest_delivery_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw zone as it stands: per key, the delivery that replaced all earlier ones."""
    return R.newest_delivery_per_key(read_table(spark, tables_dir, "raw_objects"))


def list_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current keys ending in ``.json`` (case-sensitive, any depth), whatever their body."""
    return R.list_raw_files(read_table(spark, tables_dir, "raw_objects"))


def derive_output_key(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """For each listed raw document, the processed file key it becomes."""
    return R.derive_output_key(R.list_raw_files(read_table(spark, tables_dir, "raw_objects")), fmt)


def output_key_collisions(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Listed documents whose processed files would overwrite one another."""
    return R.output_key_collisions(R.list_raw_files(read_table(spark, tables_dir, "raw_objects")), fmt)
