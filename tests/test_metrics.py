"""Log-derived datapoints: the unauthorized-call filter and the failure counters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ratesmith.operators import metrics as M

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# Audit messages made up for the test, with whether each counts as an unauthorized call.
MESSAGES = [
    ('{"errorCode": "AccessDenied"}', True),
    ('{"errorCode": "AccessDeniedException", "eventName": "GetObject"}', True),
    ('{"errorCode": "UnauthorizedOperation"}', True),
    ('{"errorCode": "AccessDenied "}', True),
    ('{"errorCode": "Client.UnauthorizedOperation"}', False),
    ('{"errorCode": "accessdenied"}', False),
    ('{"errorCode": " AccessDenied"}', False),
    ('{"errorCode": null}', False),
    ('{"eventName": "GetObject"}', False),
    ('{"error": {"errorCode": "AccessDenied"}}', False),
    ('{"errorCode": "AccessDenied", "eventName": "Get', False),
    ('{"errorCode": "AccessDenied"} trailing', False),
    ('[{"errorCode": "AccessDenied"}]', False),
    ("not json at all", False),
    ('{"errorCode": "ThrottlingException"}', False),
]


def test_unauthorized_filter(spark):
    df = spark.createDataFrame([(str(i), T0, m) for i, (m, _) in enumerate(MESSAGES)],
                               "event_id string, event_time timestamp, message string")
    got = {r.event_id for r in M.unauthorized_call_metrics(df).collect()}
    assert got == {str(i) for i, (_, hit) in enumerate(MESSAGES) if hit}


def test_repeated_events_count_once(spark):
    rows = [("e1", T0, '{"errorCode": "AccessDenied"}')] * 3 + [("e2", T0, '{"errorCode": "AccessDenied"}')]
    df = spark.createDataFrame(rows, "event_id string, event_time timestamp, message string")
    assert sorted(r.event_id for r in M.unauthorized_call_metrics(df).collect()) == ["e1", "e2"]


def test_stage_failure_counters(spark):
    rows = [
        (1, "ingest", "FAILED", "fx-ingest", "fx-daily"), (2, "ingest", "TIMED_OUT", "fx-ingest", "fx-daily"),
        (3, "transform", "FAILED", "fx-transform", "fx-daily"), (4, "query", "TIMED_OUT", "fx-wg", "fx-backfill"),
        (5, "execution", "ABORTED", "fx-etl", "fx-daily"), (6, "execution", "THROTTLED", "fx-etl", "fx-daily"),
        (7, "validate", "FAILED", "fx-validate", "fx-daily"), (8, "ingest", "THROTTLED", "fx-ingest", "fx-daily"),
        (9, "execution", "SUCCEEDED", "fx-etl", "fx-daily"), (9, "execution", "SUCCEEDED", "fx-etl", "fx-daily"),
        (1, "ingest", "FAILED", "fx-ingest", "fx-daily"),
    ]
    df = spark.createDataFrame(rows, "event_id bigint, stage string, outcome string, resource string, pipeline string") \
        .withColumn("ts", F.lit(T0))
    got = {r.event_id: r.metric_name for r in M.stage_failure_metrics(df).collect()}
    assert got == {1: "IngestErrors", 2: "IngestErrors", 3: "TransformFailures", 4: "QueryFailed",
                   5: "ExecutionsFailed", 6: "ExecutionThrottled"}
