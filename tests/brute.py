"""Plain-Python statements of what each job computes, used as test oracles.

They read the same Parquet tables with pandas and apply the documented rules
row by row with the standard ``json`` module, sharing no code with the library.
"""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict

import pandas as pd

EPOCH = pd.Timestamp("1970-01-01", tz="UTC")


def table(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


def micros(ts) -> int:
    ts = pd.Timestamp(ts)
    if ts.tzinfo is None:
        ts = ts.tz_localize("UTC")
    return (ts - EPOCH) // pd.Timedelta(microseconds=1)


# ---------------------------------------------------------------- documents

def check_document(body: str):
    """(reason, obj): reason None when accepted."""
    try:
        obj = json.loads(body)
    except (ValueError, TypeError):
        return "not_one_object", None
    if not isinstance(obj, dict):
        return "not_one_object", None
    if "rates" in obj:
        rates = obj["rates"]
        if not isinstance(rates, dict):
            return "rates_not_object", None
        if any(not isinstance(day, dict) for day in rates.values()):
            return "day_not_object", None
        for day in rates.values():
            for rate in day.values():
                if rate is None:
                    continue
                if isinstance(rate, bool) or not isinstance(rate, (int, float)):
                    return "rate_not_number", None
    return None, obj


def base_text(obj):
    if "base" not in obj or obj["base"] is None:
        return None
    base = obj["base"]
    return base if isinstance(base, str) else json.dumps(base, separators=(",", ":"))


def newest_per_key(raw: pd.DataFrame, json_only: bool = True) -> pd.DataFrame:
    df = raw[raw["key"].str.endswith(".json")] if json_only else raw
    df = df.sort_values(["landed_at", "delivery_id"])
    return df.groupby("key", sort=False).tail(1)


def document_rows(obj) -> list[tuple]:
    rows = []
    base = base_text(obj)
    for date, day in (obj.get("rates") or {}).items():
        for cur, rate in day.items():
            rows.append((base, cur, None if rate is None else float(rate), date))
    return rows


def read_documents(raw: pd.DataFrame) -> dict:
    out = {}
    for r in newest_per_key(raw).itertuples():
        reason, obj = check_document(r.body)
        if reason:
            out[r.key] = (r.delivery_id, False, reason, None, None, None)
        else:
            rates = obj.get("rates") or {}
            out[r.key] = (r.delivery_id, True, None, base_text(obj), len(rates), sum(len(d) for d in rates.values()))
    return out


def flatten(raw: pd.DataFrame) -> list[tuple]:
    rows = []
    for r in newest_per_key(raw).itertuples():
        reason, obj = check_document(r.body)
        if reason is None:
            rows.extend((r.key, *row) for row in document_rows(obj))
    return rows


def newest_accepted_rows(raw: pd.DataFrame) -> list[tuple]:
    best = {}
    for r in raw[raw["key"].str.endswith(".json")].sort_values(["landed_at", "delivery_id"]).itertuples():
        reason, obj = check_document(r.body)
        if reason is None:
            best[r.key] = obj
    return [(k, *row) for k, obj in best.items() for row in document_rows(obj)]


# ---------------------------------------------------------------- ingestion

def counted_replies(replies: pd.DataFrame) -> dict:
    out = {}
    for r in replies.sort_values(["fetched_at", "reply_id"]).itertuples():
        out[r.request_id] = r
    return out


def is_one_json_value(text) -> bool:
    try:
        json.loads(text)
        return True
    except (ValueError, TypeError):
        return False


def fetch(requests: pd.DataFrame, replies: pd.DataFrame) -> dict:
    counted = counted_replies(replies)
    out = {}
    for q in requests.itertuples():
        r = counted.get(q.request_id)
        if r is None:
            reason = "no_reply"
        elif r.elapsed_ms > 30000:
            reason = "timeout"
        elif r.status_code >= 400:
            reason = "http_status"
        elif not is_one_json_value(r.body):
            reason = "not_json"
        else:
            reason = None
        out[q.request_id] = (
            "ok" if reason is None else "error",
            reason,
            None if r is None else int(r.status_code),
            r.body if reason is None else None,
        )
    return out


# ---------------------------------------------------------------- validation

def call_id_of(payload):
    try:
        obj = json.loads(payload)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict):
        return None
    qid = obj.get("QueryExecutionId")
    return qid if isinstance(qid, str) and qid else None


def result_rows(results: pd.DataFrame) -> dict:
    distinct = results.drop_duplicates(["query_execution_id", "row_index"])
    counts = distinct.groupby("query_execution_id").size()
    return {k: max(0, int(v) - 1) for k, v in counts.items()}


def validate(calls, runs, results) -> dict:
    run_by_id = {r.query_execution_id: r for r in runs.itertuples()}
    rows = result_rows(results)
    out = {}
    for c in calls.itertuples():
        qid = call_id_of(c.payload)
        run = run_by_id.get(qid) if qid is not None else None
        if qid is None:
            reason = "missing_id"
        elif run is None:
            reason = "unknown_run"
        elif run.state != "SUCCEEDED":
            reason = "not_succeeded"
        else:
            reason = None
        wg = None if run is None else ("default" if run.workgroup is None else run.workgroup)
        n = rows.get(qid, 0) if reason is None else None
        out[c.call_id] = (qid, reason is None, reason, wg, n,
                          None if n is None else n == 0,
                          None if n is None else ("FAILED" if n == 0 else "SUCCEEDED"))
    return out


# ---------------------------------------------------------------- alarms (dense)

def rule_series(points: pd.DataFrame, rules: pd.DataFrame) -> dict:
    """rule -> {period index: (sum, count)}."""
    pts = points.drop_duplicates("point_id")
    out = {}
    for rule in rules.itertuples():
        need = [(d["name"], d["value"]) for d in rule.dimensions]
        series = defaultdict(lambda: [0.0, 0])
        sel = pts[(pts["namespace"] == rule.namespace) & (pts["metric_name"] == rule.metric_name)]
        for p in sel.itertuples():
            have = {(d["name"], d["value"]) for d in p.dimensions}
            if all(x in have for x in need):
                k = micros(p.ts) // (rule.period_s * 1_000_000)
                series[k][0] += p.value
                series[k][1] += 1
        out[rule.rule] = dict(series)
    return out


def dense_states(series: dict, n: int, m: int, threshold: float, missing) -> dict:
    """period index -> state, over every period from the first data to n after the last."""
    if not series:
        return {}
    k0, k1 = min(series), max(series) + n
    states = {}
    for k in range(k0, k1 + 1):
        window = [series.get(j) for j in range(k - n + 1, k + 1)]
        breaches = sum(1 for w in window if w is not None and w[0] > threshold)
        with_data = sum(1 for w in window if w is not None)
        if breaches >= m:
            states[k] = "ALARM"
        elif with_data == 0 and missing is None:
            states[k] = "INSUFFICIENT_DATA"
        else:
            states[k] = "OK"
    return states


def no_data_state(missing):
    return "INSUFFICIENT_DATA" if missing is None else "OK"


def state_changes(states: dict, missing) -> list[tuple]:
    prev = no_data_state(missing)
    out = []
    for k in sorted(states):
        if states[k] != prev:
            out.append((k, states[k]))
        prev = states[k]
    return out


def is_nan(x) -> bool:
    return isinstance(x, float) and math.isnan(x)


# ---------------------------------------------------------------- derived datapoints

def stage_failure_points(stage_runs: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for r in stage_runs.drop_duplicates("event_id").itertuples():
        metric = None
        if r.stage in ("ingest", "transform", "query") and r.outcome in ("FAILED", "TIMED_OUT"):
            metric = {"ingest": "IngestErrors", "transform": "TransformFailures", "query": "QueryFailed"}[r.stage]
        elif r.stage == "execution" and r.outcome in ("FAILED", "TIMED_OUT", "ABORTED"):
            metric = "ExecutionsFailed"
        elif r.stage == "execution" and r.outcome == "THROTTLED":
            metric = "ExecutionThrottled"
        if metric:
            rows.append(dict(point_id=f"s{r.event_id}", ts=r.ts, namespace="etl", metric_name=metric,
                             dimensions=[{"name": "Resource", "value": r.resource},
                                         {"name": "Pipeline", "value": r.pipeline}], value=1.0))
    return pd.DataFrame(rows, columns=["point_id", "ts", "namespace", "metric_name", "dimensions", "value"])


def unauthorized(message) -> bool:
    try:
        obj = json.loads(message)
    except (ValueError, TypeError):
        return False
    if not isinstance(obj, dict):
        return False
    code = obj.get("errorCode")
    return isinstance(code, str) and (code.startswith("AccessDenied") or code == "UnauthorizedOperation")


def unauthorized_points(audit: pd.DataFrame) -> pd.DataFrame:
    rows = [dict(point_id=f"a{r.event_id}", ts=r.event_time, namespace="audit", metric_name="UnauthorizedCalls",
                 dimensions=[], value=1.0)
            for r in audit.drop_duplicates("event_id").itertuples() if unauthorized(r.message)]
    return pd.DataFrame(rows, columns=["point_id", "ts", "namespace", "metric_name", "dimensions", "value"])


def count_per_period(times, period_s: int) -> dict:
    out = defaultdict(lambda: [0.0, 0])
    for t in times:
        k = micros(t) // (period_s * 1_000_000)
        out[k][0] += 1
        out[k][1] += 1
    return dict(out)
