"""The validator: call screening, row counts, verdicts, datapoints and log records."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest

import brute
from conftest import data_dir
from ratesmith.operators import validation as V
from ratesmith.plans import validation as VP

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _frames(spark):
    # Runs, stored rows and validator calls made up for the test.
    runs = spark.createDataFrame(
        [
            ("empty", "fx-wg", "SUCCEEDED", T0, T0),
            ("one", None, "SUCCEEDED", T0, T0),
            ("many", "", "SUCCEEDED", T0, T0),
            ("failed", "fx-wg", "FAILED", T0, T0),
            ("header", "fx-wg", "SUCCEEDED", T0, T0),
        ],
        "query_execution_id string, workgroup string, state string, submitted_at timestamp, completed_at timestamp",
    )
    header = ["base_currency", "target_currency", "rate", "date"]
    results = [("one", 0, header), ("one", 1, ["EUR", "USD", "1.1", "d"]), ("one", 1, ["EUR", "USD", "1.1", "d"]),
               ("header", 0, header)]
    results += [("many", i, header) for i in range(7001)]
    results = spark.createDataFrame(results, "query_execution_id string, row_index int, cells array<string>")
    payloads = [
        '{"QueryExecutionId": "empty"}', '{"QueryExecutionId": "one", "extra": 1}', '{"QueryExecutionId": "many"}',
        '{"QueryExecutionId": "failed"}', '{"QueryExecutionId": "nope"}', "{}", '{"QueryExecutionId": ""}',
        '{"QueryExecutionId": null}', '{"QueryExecutionId": 123}', "not json", '{"QueryExecutionId": "one"}',
        '{"QueryExecutionId": "header"}', '["one"]', '{"QueryExecutionId": "one"} trailing',
    ]
    calls = spark.createDataFrame(
        [(i, T0 + dt.timedelta(minutes=i), p) for i, p in enumerate(payloads)],
        "call_id bigint, called_at timestamp, payload string",
    )
    return calls, runs, results


def test_screening_and_verdicts(spark):
    calls, runs, results = _frames(spark)
    got = {r.call_id: (r.query_execution_id, r.reason, r.workgroup, r.rows, r.status)
           for r in V.validate_calls(calls, runs, results).collect()}
    assert got == {
        0: ("empty", None, "fx-wg", 0, "FAILED"),
        1: ("one", None, "default", 1, "SUCCEEDED"),
        2: ("many", None, "", 7000, "SUCCEEDED"),
        3: ("failed", "not_succeeded", "fx-wg", None, None),
        4: ("nope", "unknown_run", None, None, None),
        5: (None, "missing_id", None, None, None),
        6: (None, "missing_id", None, None, None),
        7: (None, "missing_id", None, None, None),
        8: (None, "missing_id", None, None, None),
        9: (None, "missing_id", None, None, None),
        10: ("one", None, "default", 1, "SUCCEEDED"),
        11: ("header", None, "fx-wg", 0, "FAILED"),
        12: (None, "missing_id", None, None, None),
        13: (None, "missing_id", None, None, None),
    }


def test_metrics_and_log_records(spark):
    calls, runs, results = _frames(spark)
    validated = V.validate_calls(calls, runs, results)
    points = {r.call_id: (r.value, r.dim_workgroup, r.dim_pipeline) for r in V.empty_result_metrics(validated).collect()}
    assert points[0] == (1.0, "fx-wg", "fx-daily") and points[2] == (0.0, "", "fx-daily")
    assert set(points) == {0, 1, 2, 10, 11}
    records = {r.call_id: json.loads(r.record) for r in V.validation_log(validated).collect()}
    assert records[1] == {"query_execution_id": "one", "rows_returned": 1, "namespace": "etl/queries",
                          "workgroup": "default"}


def test_strict_mode_fails_on_first_rejection(spark):
    calls, runs, _ = _frames(spark)
    with pytest.raises(ValueError, match="call 3 rejected: not_succeeded"):
        V.strict_check(V.check_query_runs(calls, runs))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_validate_query_runs_on_tables(spark, scale):
    tables = data_dir(scale)
    expected = brute.validate(
        brute.table(tables, "validation_calls"), brute.table(tables, "query_runs"), brute.table(tables, "query_results")
    )
    got = {r.call_id: (r.query_execution_id, r.accepted, r.reason, r.workgroup, r.rows, r.is_empty, r.status)
           for r in VP.validate_query_runs(spark, tables).collect()}
    assert got == expected


def test_save_query_result_round_trip(spark):
    tables = data_dir("odd")
    got = VP.save_query_result(spark, tables).collect()
    runs = brute.table(tables, "query_runs")
    res = brute.table(tables, "query_results").drop_duplicates(["query_execution_id", "row_index"])
    res = res[res["query_execution_id"].isin(set(runs["query_execution_id"]))]
    assert len(got) == len(res)
    dates = {}
    for r in runs.itertuples():
        ts = r.completed_at if r.completed_at is not None and str(r.completed_at) != "NaT" else r.submitted_at
        dates[r.query_execution_id] = ts.tz_convert("UTC").date()
    for row in got:
        assert row.run_date == dates[row.query_execution_id]
