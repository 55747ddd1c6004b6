"""Whole jobs: overlapping rates, output keys, and the orchestrated run."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

import brute
from conftest import data_dir
from ratesmith.operators import raw_zone as R
from ratesmith.operators import validation as V
from ratesmith.operators.alarms import default_rules
from ratesmith.plans import monitoring as MP
from ratesmith.plans import transform as TP
from ratesmith.plans import validation as VP
from ratesmith.sinks import rate_table as T
from ratesmith.sources.lake import read_table

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_overlapping_rate_keys(spark, scale):
    tables = data_dir(scale)
    groups = defaultdict(lambda: [set(), 0, set()])
    for key, base, target, rate, date in brute.flatten(brute.table(tables, "raw_objects")):
        g = groups[(base, target, date)]
        g[0].add(key)
        g[1] += 1
        if rate is not None:
            g[2].add("nan" if math.isnan(rate) else rate)
    expected = {k: (len(v[0]), v[1], len(v[2])) for k, v in groups.items() if len(v[0]) >= 2}
    got = {(r.base_currency, r.target_currency, r.date): (r.n_sources, r.n_rows, r.n_rates)
           for r in TP.overlapping_rate_keys(spark, tables).collect()}
    assert got == expected


def test_output_keys_for_csv(spark):
    keys = ["a.json", "sub/g.json.json", "x/y/z.json", "nodir.JSON.json"]
    files = spark.createDataFrame([(k,) for k in keys], "key string")
    got = {r.key: r.output_key for r in R.derive_output_key(files, "CSV").collect()}
    assert got == {"a.json": "exchange_rates/a.csv", "sub/g.json.json": "exchange_rates/g.csv.csv",
                   "x/y/z.json": "exchange_rates/z.csv", "nodir.JSON.json": "exchange_rates/nodir.JSON.csv"}
    with pytest.raises(ValueError):
        R.derive_output_key(files, "json")


def _lake(spark, bodies, replies_ok=True):
    # Requests, replies and raw deliveries made up for the test.
    requests = spark.createDataFrame(
        [(1, "EUR", "2024-01-01", "2024-01-02", "https://rates.example.org/v1", T0)],
        "request_id bigint, base_currency string, start_date string, end_date string, api_root string, "
        "requested_at timestamp",
    )
    body = '{"base": "EUR", "rates": {"2024-01-02": {"USD": 1.1}}}'
    replies = spark.createDataFrame(
        [(10, 1, T0, 200 if replies_ok else 500, 10, body)],
        "reply_id bigint, request_id bigint, fetched_at timestamp, status_code int, elapsed_ms int, body string",
    )
    raw = spark.createDataFrame(
        [(i, f"k{i}.json", b, None, None, None, None, T0) for i, b in enumerate(bodies)],
        "delivery_id bigint, key string, body string, start_date string, end_date string, base_currency string, "
        "source string, landed_at timestamp",
    )
    return requests, replies, raw


def _rows(spark, lake, name):
    return read_table(spark, lake, name).collect()


def test_two_published_empty_results_raise_the_alert(spark, tmp_dir):
    # Validator calls one minute apart, made up for the test; the second is published twice.
    schema = "call_id bigint, called_at timestamp, workgroup string, accepted boolean, rows bigint"
    default_rules(spark).write.parquet(f"{tmp_dir}/alarm_rules.parquet")
    for call, minute in ((1, 5), (2, 6), (2, 6)):
        validated = spark.createDataFrame([(call, T0 + dt.timedelta(minutes=minute), "default", True, 0)], schema)
        VP.publish_datapoints(V.empty_result_metrics(validated), f"{tmp_dir}/metric_points.parquet")
    sums = {r.period_start.minute: r.total for r in MP.period_sums(spark, tmp_dir).collect()}
    assert sums == {5: 1.0, 6: 1.0}
    assert [(r.rule, r.period_start.minute) for r in MP.alert_events(spark, tmp_dir).collect()] == [("empty-results", 6)]


def test_monitoring_again_counts_derived_datapoints_once(spark, tmp_dir):
    tables = [read_table(spark, data_dir("odd"), x) for x in ("metric_points", "stage_runs", "audit_events", "alarm_rules")]
    first, second = (sorted(map(tuple, MP.monitoring_job(*tables, tmp_dir).collect())) for _ in range(2))
    assert first == second
