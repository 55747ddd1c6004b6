"""Readers for the lake's landed tables.

Every table is read with its declared schema: nothing is inferred, so a
reader never opens file footers to plan, and a query that needs two columns of
a wide table prunes the rest at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratesmith.session import table_path

DIMENSIONS = "array<struct<name: string, value: string>>"

_DELIVERIES = (
    "delivery_id bigint, key string, body string, start_date string, end_date string, base_currency string, "
    "source string, landed_at timestamp"
)

SCHEMAS = {
    "rate_requests": (
        "request_id bigint, base_currency string, start_date string, end_date string, api_root string, "
        "requested_at timestamp"
    ),
    "api_replies": (
        "reply_id bigint, request_id bigint, fetched_at timestamp, status_code int, elapsed_ms int, body string"
    ),
    "raw_objects": _DELIVERIES,
    "mirror_objects": _DELIVERIES,
    "query_runs": (
        "query_execution_id string, workgroup string, state string, submitted_at timestamp, "
        "completed_at timestamp, query_text string, output_location string, scanned_bytes bigint, reused boolean"
    ),
    "query_results": "query_execution_id string, row_index int, cells array<string>",
    "validation_calls": "call_id bigint, called_at timestamp, payload string",
    "stage_runs": (
        "event_id bigint, execution_id string, pipeline string, stage string, resource string, ts timestamp, "
        "outcome string, error string, ingested_at timestamp"
    ),
    "metric_points": (
        f"point_id bigint, ts timestamp, received_at timestamp, namespace string, metric_name string, "
        f"dimensions {DIMENSIONS}, value double, unit string"
    ),
    "audit_events": "event_id string, event_time timestamp, ingested_at timestamp, log_stream string, message string",
    "alarm_rules": (
        f"rule string, namespace string, metric_name string, dimensions {DIMENSIONS}, period_s int, n int, m int, "
        f"threshold double, missing string"
    ),
}

def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read lake table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
