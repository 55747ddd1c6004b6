"""Datapoints derived from logs: unauthorized calls, stage failures, query-engine counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratesmith.functions.json import is_one_json_value, parse_typed
from ratesmith.functions.time import period_index, period_start

# Error codes that count as an unauthorized call: a prefix and an exact code.
DENIED_PREFIX = "AccessDenied"
UNAUTHORIZED_CODE = "UnauthorizedOperation"

AUDIT_NAMESPACE = "audit"
UNAUTHORIZED_METRIC = "UnauthorizedCalls"
ETL_NAMESPACE = "etl"

# Stage-run outcomes that feed each failure counter.
FAILED_OUTCOMES = ("FAILED", "TIMED_OUT")
EXECUTION_FAILED_OUTCOMES = ("FAILED", "TIMED_OUT", "ABORTED")
STAGE_METRICS = {"ingest": "IngestErrors", "transform": "TransformFailures", "query": "QueryFailed"}


def is_unauthorized(message) -> "F.Column":
    """True when a log message is one JSON object whose top-level string ``errorCode``
    starts with ``AccessDenied`` or equals ``UnauthorizedOperation`` (case-sensitive, untrimmed).

    The cheap typed parse runs on every message; the strict whole-text check only
    on the few that match.
    """
    code = parse_typed(message, "struct<errorCode: string>")["errorCode"]
    matched = code.startswith(DENIED_PREFIX) | (code == UNAUTHORIZED_CODE)
    return F.when(F.coalesce(matched, F.lit(False)), is_one_json_value(message)).otherwise(F.lit(False))


def unauthorized_call_metrics(audit: DataFrame) -> DataFrame:
    """One datapoint of 1 per distinct unauthorized event (exact copies once)."""
    denied = audit.filter(is_unauthorized(F.col("message"))).select("event_id", "event_time")
    return denied.dropDuplicates(["event_id"]).select(
        "event_id",
        F.col("event_time").alias("ts"),
        F.lit(AUDIT_NAMESPACE).alias("namespace"),
        F.lit(UNAUTHORIZED_METRIC).alias("metric_name"),
        F.lit(1.0).alias("value"),
    )


def stage_metric_name(stage, outcome) -> "F.Column":
    """The failure counter a stage-run row feeds, or null."""
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for stage_name, metric in STAGE_METRICS.items():
        expr = expr.when((stage == stage_name) & outcome.isin(*FAILED_OUTCOMES), F.lit(metric))
    return (
        expr.when((stage == "execution") & outcome.isin(*EXECUTION_FAILED_OUTCOMES), F.lit("ExecutionsFailed"))
        .when((stage == "execution") & (outcome == "THROTTLED"), F.lit("ExecutionThrottled"))
    )


def stage_failure_metrics(stage_runs: DataFrame) -> DataFrame:
    """The five failure counters from the stage-run log, one datapoint per distinct event."""
    named = stage_runs.select(
        "event_id", "ts", "resource", "pipeline", stage_metric_name(F.col("stage"), F.col("outcome")).alias("metric_name")
    ).filter(F.col("metric_name").isNotNull())
    return named.dropDuplicates(["event_id"]).select(
        "event_id",
        "ts",
        F.lit(ETL_NAMESPACE).alias("namespace"),
        "metric_name",
        F.col("resource").alias("dim_resource"),
        F.col("pipeline").alias("dim_pipeline"),
        F.lit(1.0).alias("value"),
        F.lit("Count").alias("unit"),
    )


def workgroup_query_metrics(runs: DataFrame) -> DataFrame:
    """Per workgroup and minute of completion: succeeded, failed, cancelled and bytes scanned."""
    done = runs.filter(F.col("completed_at").isNotNull() & ~F.col("state").isin("RUNNING", "QUEUED"))
    keyed = done.select(
        F.coalesce(F.col("workgroup"), F.lit("default")).alias("workgroup"),
        period_index(F.col("completed_at"), 60).alias("k"),
        "state",
        "scanned_bytes",
    )
    agg = keyed.groupBy("workgroup", "k").agg(
        F.count_if(F.col("state") == "SUCCEEDED").alias("succeeded"),
        F.count_if(F.col("state") == "FAILED").alias("failed"),
        F.count_if(F.col("state") == "CANCELLED").alias("cancelled"),
        F.sum("scanned_bytes").cast("bigint").alias("scanned_bytes"),
    )
    return agg.select(
        "workgroup", period_start(F.col("k"), 60).alias("period_start"), "succeeded", "failed", "cancelled", "scanned_bytes"
    )
