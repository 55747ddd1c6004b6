"""Alarm rules over metric series: period sums, M-of-N states, changes and alerts.

A rule selects the datapoints of one namespace and metric name whose dimensions
include all of the rule's own (extra dimensions allowed), sums them per
epoch-aligned period of ``period_s`` seconds, and calls a period *breaching*
when it has data and its sum exceeds ``threshold``. The state at period ``p``
looks at the ``n`` periods ending at ``p``: ``ALARM`` if at least ``m`` breach;
else ``INSUFFICIENT_DATA`` if none has data and ``missing`` is null; else ``OK``.
Before its first data a rule is in that no-data state.

**Sparse evaluation.** Only periods with data are stored. Each period sum is
expanded to the ``n + 1`` periods ``p = k .. k + n`` whose look-back windows
(of ``p`` and of ``p - 1``) it falls in, and one ``groupBy(rule, p)`` counts
breaches and data in both windows. That yields, for every period where the
state can change, both its state and the previous period's state, without a
window function and without walking empty time: cost follows the data, and
each rule may have its own ``n``. Periods outside the expansion keep the
no-data state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratesmith.functions.time import period_index, period_start

ALARM = "ALARM"
OK = "OK"
INSUFFICIENT_DATA = "INSUFFICIENT_DATA"
NOT_BREACHING = "notBreaching"

RULE_PARAMS = ("rule", "period_s", "n", "m", "threshold", "missing")

RULE_SCHEMA = (
    "rule string, namespace string, metric_name string, dimensions array<struct<name: string, value: string>>, "
    "period_s int, n int, m int, threshold double, missing string"
)

# The pipeline's seven alarm rules as default data: (rule, namespace, metric, dimensions,
# period seconds, n periods evaluated, m breaching needed, threshold, missing-data policy).
DEFAULT_RULES = [
    ("ingest-errors", "etl", "IngestErrors", [("Resource", "fx-ingest")], 60, 2, 2, 0.0, NOT_BREACHING),
    ("transform-failures", "etl", "TransformFailures", [("Resource", "fx-transform")], 60, 2, 2, 0.0, NOT_BREACHING),
    ("query-failures", "etl", "QueryFailed", [("Resource", "fx-wg"), ("Pipeline", "fx-daily")], 60, 2, 2, 0.0,
     NOT_BREACHING),
    ("empty-results", "etl/queries", "EmptyQueryResults", [("Pipeline", "fx-daily")], 60, 2, 2, 0.0, NOT_BREACHING),
    ("executions-failed", "etl", "ExecutionsFailed", [("Resource", "fx-etl")], 60, 2, 2, 0.0, NOT_BREACHING),
    ("executions-throttled", "etl", "ExecutionThrottled", [("Resource", "fx-etl")], 300, 1, 1, 0.0, NOT_BREACHING),
    ("unauthorized-calls", "audit", "UnauthorizedCalls", [], 300, 3, 2, 1.0, None),
]


def default_rules(spark) -> DataFrame:
    """The default alarm rules as a DataFrame; rules are data, so deployments edit or extend them."""
    return spark.createDataFrame(DEFAULT_RULES, RULE_SCHEMA)


def with_point_key(points: DataFrame) -> DataFrame:
    """Metric-store datapoints keyed for de-duplication: rows repeating a ``point_id`` are copies."""
    return points.withColumn("point_key", F.concat(F.lit("m:"), F.col("point_id").cast("string")))


def match_rules(points: DataFrame, rules: DataFrame) -> DataFrame:
    """(rule params, point_key, ts, value) for every datapoint a rule selects.

    Equi-join on (namespace, metric_name) plus a dimension-subset test. The rule
    table is tiny and fixed, so Spark broadcasts it by its size estimate; the
    point side is never shuffled for the match, however skewed its metrics are,
    and points of metrics no rule watches are dropped before any shuffle.
    Repeated points are removed later, per rule and period.
    """
    r = rules.select(
        *RULE_PARAMS,
        F.col("namespace").alias("_r_ns"),
        F.col("metric_name").alias("_r_name"),
        F.col("dimensions").alias("_r_dims"),
    )
    p = points.select("point_key", "ts", "value", "namespace", "metric_name", "dimensions")
    cond = (p["namespace"] == r["_r_ns"]) & (p["metric_name"] == r["_r_name"])
    joined = p.join(r, cond, "inner").filter(
        F.forall(F.col("_r_dims"), lambda d: F.array_contains(F.col("dimensions"), d))
    )
    return joined.select(*RULE_PARAMS, "point_key", "ts", "value")


def distinct_points(matched: DataFrame, period_s) -> DataFrame:
    """Matched points once each, with their period index ``k``.

    Copies of a point are equal rows, so they share their period; grouping by
    (rule, period, point) aggregates on the map side and spreads even a hot
    rule's points over many tasks.
    """
    keyed = matched.select(*RULE_PARAMS, period_index(F.col("ts"), period_s).alias("k"), "point_key", "value")
    return keyed.groupBy(*RULE_PARAMS, "k", "point_key").agg(F.first("value").alias("value"))


def period_sums(matched: DataFrame) -> DataFrame:
    """Per rule and period with data: ``k``, ``total`` and ``points``; rule params kept."""
    return distinct_points(matched, F.col("period_s")).groupBy(*RULE_PARAMS, "k").agg(
        F.sum("value").alias("total"), F.count("*").cast("bigint").alias("points")
    )


def no_data_state(missing: Column) -> Column:
    """The state of a window without data: INSUFFICIENT_DATA without a policy, else OK."""
    return F.when(missing.isNull(), F.lit(INSUFFICIENT_DATA)).otherwise(F.lit(OK))


def _state(breaches: Column, with_data: Column) -> Column:
    return (
        F.when(breaches >= F.col("m"), F.lit(ALARM))
        .when((with_data == 0) & F.col("missing").isNull(), F.lit(INSUFFICIENT_DATA))
        .otherwise(F.lit(OK))
    )


def evaluate(sums: DataFrame) -> DataFrame:
    """States at every period where a rule's state can change.

    Input: rule params, ``k``, ``total`` per period with data. Output per
    (rule, ``k``): ``state``, ``prev_state`` (of period ``k - 1``), ``total``
    (0 without data), ``has_data`` and ``period_start``.
    """
    breach = F.col("total") > F.col("threshold")
    expanded = sums.select(
        *RULE_PARAMS, "k", "total", breach.alias("_breach"), F.explode(F.sequence(F.lit(0), F.col("n"))).alias("_j")
    )
    j, n, b = F.col("_j"), F.col("n"), F.col("_breach")
    agg = expanded.groupBy(*RULE_PARAMS, (F.col("k") + j).alias("p")).agg(
        F.count_if(j < n).alias("_cur_data"),
        F.count_if((j < n) & b).alias("_cur_breach"),
        F.count_if(j >= 1).alias("_prev_data"),
        F.count_if((j >= 1) & b).alias("_prev_breach"),
        F.sum(F.when(j == 0, F.col("total"))).alias("_total"),
        F.count_if(j == 0).alias("_here"),
    )
    return agg.select(
        *RULE_PARAMS,
        F.col("p").alias("k"),
        period_start(F.col("p"), F.col("period_s")).alias("period_start"),
        _state(F.col("_cur_breach"), F.col("_cur_data")).alias("state"),
        _state(F.col("_prev_breach"), F.col("_prev_data")).alias("prev_state"),
        F.coalesce(F.col("_total"), F.lit(0.0)).alias("total"),
        (F.col("_here") > 0).alias("has_data"),
    )


def alarm_periods(states: DataFrame) -> DataFrame:
    """Periods in ALARM."""
    return states.filter(F.col("state") == ALARM)


def state_changes(states: DataFrame) -> DataFrame:
    """Periods whose state differs from the period before."""
    return states.filter(F.col("state") != F.col("prev_state"))


def alert_events(states: DataFrame) -> DataFrame:
    """Periods entering ALARM: one alert each; recoveries send nothing."""
    return states.filter((F.col("state") == ALARM) & (F.col("prev_state") != ALARM))


def rule_states(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Match, de-duplicate, sum and evaluate metric-store datapoints in one plan."""
    return evaluate(period_sums(match_rules(with_point_key(points), rules)))


def fixed_rule(
    series: DataFrame, period_s: int, n: int, m: int, threshold: float, missing: str | None = NOT_BREACHING
) -> DataFrame:
    """Evaluate one fixed rule over a series of (``k``, ``total``) period sums."""
    return evaluate(
        series.select(
            F.lit("rule").alias("rule"),
            F.lit(period_s).alias("period_s"),
            F.lit(n).alias("n"),
            F.lit(m).alias("m"),
            F.lit(float(threshold)).alias("threshold"),
            F.lit(missing).cast("string").alias("missing"),
            "k",
            F.col("total").cast("double").alias("total"),
        )
    )


def fixed_alarm_report(states: DataFrame, value_name: str, as_count: bool) -> DataFrame:
    """ALARM periods of a fixed rule with their value and whether an alert was sent."""
    value = F.col("total").cast("bigint") if as_count else F.col("total")
    return alarm_periods(states).select(
        "period_start", value.alias(value_name), (F.col("prev_state") != ALARM).alias("alert")
    )


def count_series(events: DataFrame, ts: str, period_s: int) -> DataFrame:
    """Per period with events: ``k`` and the event count as ``total``."""
    return events.groupBy(period_index(F.col(ts), period_s).alias("k")).agg(F.count("*").alias("total"))


def evaluate_up_to(states: DataFrame, rules: DataFrame, as_of_micros: int) -> DataFrame:
    """Per rule: ALARM periods and alerts among periods ending by ``as_of``, and the
    final state (of the period ending at ``as_of``). Rules without data are included."""
    end_micros = (F.col("k") + 1) * F.col("period_s").cast("bigint") * F.lit(1_000_000)
    closed = states.filter(end_micros <= F.lit(as_of_micros))
    final_k = F.floor(F.lit(as_of_micros) / (F.col("period_s").cast("bigint") * F.lit(1_000_000))).cast("bigint") - 1
    per_rule = closed.groupBy("rule").agg(
        F.count_if(F.col("state") == ALARM).cast("bigint").alias("alarm_periods"),
        F.count_if((F.col("state") == ALARM) & (F.col("prev_state") != ALARM)).cast("bigint").alias("alerts"),
        F.max_by(F.col("state"), F.col("k")).alias("_last_state"),
        F.max("k").alias("_last_k"),
    )
    rule_keys = rules.select("rule", "period_s", "missing").withColumn("_final_k", final_k)
    joined = rule_keys.join(per_rule, "rule", "left")
    final_state = F.when(F.col("_last_k") == F.col("_final_k"), F.col("_last_state")).otherwise(
        no_data_state(F.col("missing"))
    )
    return joined.select(
        "rule",
        F.coalesce(F.col("alarm_periods"), F.lit(0)).cast("bigint").alias("alarm_periods"),
        F.coalesce(F.col("alerts"), F.lit(0)).cast("bigint").alias("alerts"),
        final_state.alias("final_state"),
    )


def health_summary(matched: DataFrame, alerts: DataFrame, rules: DataFrame, as_of_micros: int) -> DataFrame:
    """Latest one-minute sum before ``as_of`` per rule series, plus a ``notifications`` tile.

    ``matched``: (rule, ts, value) of every datapoint a rule selects. ``alerts``:
    (rule, period_s, k) of every alert; an alert ends at its period's end and
    counts in the minute holding that end.
    """
    cutoff = F.lit(as_of_micros)
    minute_end = (F.col("m1") + 1) * F.lit(60_000_000)
    per_minute = (
        distinct_points(matched, 60)
        .groupBy("rule", F.col("k").alias("m1"))
        .agg(F.sum("value").alias("v"))
        .filter(minute_end <= cutoff)
    )
    latest = per_minute.groupBy("rule").agg(F.max_by(F.struct("m1", "v"), F.col("m1")).alias("x"))
    tiles = rules.select(F.col("rule").alias("tile")).join(
        latest.withColumnRenamed("rule", "tile"), "tile", "left"
    ).select("tile", period_start(F.col("x.m1"), 60).alias("period_start"), F.col("x.v").alias("value"))
    alert_end = (F.col("k") + 1) * F.col("period_s").cast("bigint")
    notified = (
        alerts.select(F.floor(alert_end / 60).cast("bigint").alias("m1"))
        .groupBy("m1")
        .agg(F.count("*").cast("double").alias("v"))
        .filter(minute_end <= cutoff)
        .agg(F.max_by(F.struct("m1", "v"), F.col("m1")).alias("x"))
        .select(
            F.lit("notifications").alias("tile"),
            period_start(F.col("x.m1"), 60).alias("period_start"),
            F.col("x.v").alias("value"),
        )
    )
    return tiles.unionByName(notified)
