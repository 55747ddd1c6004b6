"""Streaming sources: lake tables arriving as Parquet files in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratesmith.sources.lake import SCHEMAS


def read_stream(spark: SparkSession, name: str, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of table ``name`` as they land under ``landing_dir``, oldest first (file streams never infer)."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)
