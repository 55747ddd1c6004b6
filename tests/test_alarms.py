"""Alarm evaluation: hand-worked state tables and dense brute-force checks."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from ratesmith.functions.time import micros_of
from ratesmith.operators import alarms as A
from ratesmith.plans import monitoring as MP

# Period sums per case; None is a period without data.
STATE_TABLES = [
    (dict(n=2, m=2, threshold=0.0, missing="notBreaching"), [1, 1, 1, 0, 1, None, 1], "OAAOOOO", 1),
    (dict(n=1, m=1, threshold=0.0, missing="notBreaching"), [0, 3, None, 1], "OAOA", 2),
    (dict(n=3, m=2, threshold=1.0, missing=None), [2, 1, 2, None, None, None, 1], "OOAOOIO", 1),
]
LETTER = {"O": "OK", "A": "ALARM", "I": "INSUFFICIENT_DATA"}


@pytest.mark.parametrize("rule,sums,states,alerts", STATE_TABLES)
def test_state_tables(spark, rule, sums, states, alerts):
    rows = [("r", 60, rule["n"], rule["m"], rule["threshold"], rule["missing"], 1000 + i, float(v))
            for i, v in enumerate(sums) if v is not None]
    df = spark.createDataFrame(rows, "rule string, period_s int, n int, m int, threshold double, missing string, "
                                     "k bigint, total double")
    evaluated = {r.k: r for r in A.evaluate(df).collect()}
    no_data = "INSUFFICIENT_DATA" if rule["missing"] is None else "OK"
    got = "".join(
        next(k for k, v in LETTER.items() if v == (evaluated[1000 + i].state if 1000 + i in evaluated else no_data))
        for i in range(len(sums))
    )
    assert got == states
    assert A.alert_events(A.evaluate(df)).count() == alerts


def _rules(tables):
    return brute.table(tables, "alarm_rules")


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_evaluate_all_alarms_matches_dense_evaluation(spark, scale):
    tables = data_dir(scale)
    points = pd.concat([
        brute.table(tables, "metric_points").drop_duplicates("point_id"),
        brute.stage_failure_points(brute.table(tables, "stage_runs")),
        brute.unauthorized_points(brute.table(tables, "audit_events")),
    ])
    rules = _rules(tables)
    series = brute.rule_series(points, rules)
    as_of = micros_of(MP.AS_OF)
    expected = {}
    for rule in rules.itertuples():
        states = brute.dense_states(series[rule.rule], rule.n, rule.m, rule.threshold, rule.missing)
        closed = {k: s for k, s in states.items() if (k + 1) * rule.period_s * 1_000_000 <= as_of}
        changes = brute.state_changes(closed, rule.missing)
        final_k = as_of // (rule.period_s * 1_000_000) - 1
        expected[rule.rule] = (
            sum(1 for s in closed.values() if s == "ALARM"),
            sum(1 for _, s in changes if s == "ALARM"),
            states.get(final_k, brute.no_data_state(rule.missing)),
        )
    got = {r.rule: (r.alarm_periods, r.alerts, r.final_state) for r in MP.evaluate_all_alarms(spark, tables).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_health_summary_matches_brute_force(spark, scale):
    tables = data_dir(scale)
    points = brute.table(tables, "metric_points").drop_duplicates("point_id")
    rules = _rules(tables)
    as_of = micros_of(MP.AS_OF)
    minute = 60_000_000
    expected = {}
    alert_minutes = {}
    per_rule = brute.rule_series(points, rules)
    for rule in rules.itertuples():
        one_minute = brute.rule_series(points, rules.assign(period_s=60)[rules["rule"] == rule.rule])[rule.rule]
        done = [k for k in one_minute if (k + 1) * minute <= as_of]
        expected[rule.rule] = (max(done), one_minute[max(done)][0]) if done else (None, None)
        states = brute.dense_states(per_rule[rule.rule], rule.n, rule.m, rule.threshold, rule.missing)
        for k, s in brute.state_changes(states, rule.missing):
            if s == "ALARM":
                m1 = ((k + 1) * rule.period_s * 1_000_000) // minute
                alert_minutes[m1] = alert_minutes.get(m1, 0) + 1
    done = [m for m in alert_minutes if (m + 1) * minute <= as_of]
    expected["notifications"] = (max(done), float(alert_minutes[max(done)])) if done else (None, None)
    got = {}
    for r in MP.health_summary(spark, tables).collect():
        got[r.tile] = (None if r.period_start is None else brute.micros(r.period_start) // minute, r.value)
    assert got.keys() == expected.keys()
    for tile, (k, v) in expected.items():
        assert got[tile][0] == k, tile
        assert (got[tile][1] is None and v is None) or abs(got[tile][1] - v) < 1e-9, tile


FIXED = [
    ("ingest_error_alarm", lambda s: (s.stage == "ingest") & s.outcome.isin(["FAILED", "TIMED_OUT"])
     & (s.resource == "fx-ingest"), 60, 2, 2, 0, "notBreaching"),
    ("transform_failure_alarm", lambda s: (s.stage == "transform") & s.outcome.isin(["FAILED", "TIMED_OUT"])
     & (s.resource == "fx-transform"), 60, 2, 2, 0, "notBreaching"),
    ("query_failure_alarm", lambda s: (s.stage == "query") & s.outcome.isin(["FAILED", "TIMED_OUT"])
     & (s.resource == "fx-wg") & (s.pipeline == "fx-daily"), 60, 2, 2, 0, "notBreaching"),
    ("execution_failure_alarm", lambda s: (s.stage == "execution") & s.outcome.isin(["FAILED", "TIMED_OUT", "ABORTED"])
     & (s.resource == "fx-etl"), 60, 2, 2, 0, "notBreaching"),
    ("execution_throttle_alarm", lambda s: (s.stage == "execution") & (s.outcome == "THROTTLED")
     & (s.resource == "fx-etl"), 300, 1, 1, 0, "notBreaching"),
]


def _dense_report(series, period_s, n, m, threshold, missing):
    states = brute.dense_states(series, n, m, threshold, missing)
    prev = brute.no_data_state(missing)
    out = {}
    for k in sorted(states):
        if states[k] == "ALARM":
            out[k * period_s] = (series.get(k, [0.0, 0])[0], prev != "ALARM")
        prev = states[k]
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
@pytest.mark.parametrize("name,select,period_s,n,m,threshold,missing", FIXED, ids=[f[0] for f in FIXED])
def test_fixed_stage_alarms(spark, scale, name, select, period_s, n, m, threshold, missing):
    tables = data_dir(scale)
    runs = brute.table(tables, "stage_runs").drop_duplicates("event_id")
    series = brute.count_per_period(runs[select(runs)]["ts"], period_s)
    expected = _dense_report(series, period_s, n, m, threshold, missing)
    got = {brute.micros(r[0]) // 1_000_000: (float(r[1]), r[2]) for r in getattr(MP, name)(spark, tables).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_unauthorized_call_alarm(spark, scale):
    tables = data_dir(scale)
    pts = brute.unauthorized_points(brute.table(tables, "audit_events"))
    expected = _dense_report(brute.count_per_period(pts["ts"], 300), 300, 3, 2, 1.0, None)
    got = {brute.micros(r.period_start) // 1_000_000: (float(r.calls), r.alert)
           for r in MP.unauthorized_call_alarm(spark, tables).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_empty_result_alarm(spark, scale):
    tables = data_dir(scale)
    pts = brute.table(tables, "metric_points").drop_duplicates("point_id")
    sel = pts[(pts.namespace == "etl/queries") & (pts.metric_name == "EmptyQueryResults")
              & pts.dimensions.map(lambda ds: any(d["name"] == "Pipeline" and d["value"] == "fx-daily" for d in ds))]
    series = {}
    for p in sel.itertuples():
        k = brute.micros(p.ts) // 60_000_000
        series.setdefault(k, [0.0, 0])
        series[k][0] += p.value
    expected = _dense_report(series, 60, 2, 2, 0.0, "notBreaching")
    got = {brute.micros(r.period_start) // 1_000_000: (r.total, r.alert)
           for r in MP.empty_result_alarm(spark, tables).collect()}
    assert got == expected


def test_rule_match_needs_every_rule_dimension(spark):
    rules = spark.createDataFrame(
        [("r", "ns", "M", [("A", "1")], 60, 1, 1, 0.0, "notBreaching")],
        "rule string, namespace string, metric_name string, dimensions array<struct<name:string,value:string>>, "
        "period_s int, n int, m int, threshold double, missing string",
    )
    points = spark.createDataFrame(
        [(1, "ns", "M", [("B", "2"), ("A", "1")], 1.0), (2, "ns", "M", [("A", "x")], 1.0),
         (3, "ns", "m", [("A", "1")], 1.0), (4, "ns", "M", [], 1.0), (5, "ns", "M", [("A", "1")], 2.0)],
        "point_id bigint, namespace string, metric_name string, dimensions array<struct<name:string,value:string>>, "
        "value double",
    ).withColumn("ts", F.timestamp_seconds(F.lit(0)))
    assert sorted(r.value for r in A.match_rules(A.with_point_key(points), rules).collect()) == [1.0, 2.0]


def test_repeated_points_count_once(spark):
    rules = spark.createDataFrame(
        [("r", "ns", "M", [], 60, 1, 1, 0.0, "notBreaching")],
        "rule string, namespace string, metric_name string, dimensions array<struct<name:string,value:string>>, "
        "period_s int, n int, m int, threshold double, missing string",
    )
    points = spark.createDataFrame(
        [(1, "ns", "M", [], 1.0), (1, "ns", "M", [], 1.0), (2, "ns", "M", [], 2.0)],
        "point_id bigint, namespace string, metric_name string, dimensions array<struct<name:string,value:string>>, "
        "value double",
    ).withColumn("ts", F.timestamp_seconds(F.lit(120)))
    sums = A.period_sums(A.match_rules(A.with_point_key(points), rules)).collect()
    assert [(r.k, r.total, r.points) for r in sums] == [(2, 3.0, 2)]


def test_default_rules_are_the_table_rules(spark):
    table = {r.rule: tuple(r) for r in spark.read.parquet(f"{data_dir('sf0.01')}/alarm_rules.parquet").collect()}
    for rule in A.default_rules(spark).collect():
        assert tuple(rule) == table[rule.rule]
