"""The monitoring jobs: derived datapoints, period sums, alarm states, alerts,
dashboard numbers and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesmith.functions.time import micros_of, period_index, period_start
from ratesmith.operators import alarms as A
from ratesmith.operators import metrics as M
from ratesmith.session import fresh_dir, table_path
from ratesmith.sinks import log_store
from ratesmith.sinks.metric_store import COLUMNS, as_points, publish
from ratesmith.sources.lake import read_table

AS_OF = "2026-03-01T00:00:00Z"
AUDIT_AS_OF = "2026-04-15T00:00:00Z"
QUERY_RESULT_DAYS = 1
RUN_LOG_DAYS = 30
AUDIT_LOG_DAYS = 90

# Reference SQL: unauthorized-call datapoints.
UNAUTHORIZED_CALL_METRICS_SQL = """
SELECT DISTINCT event_id, event_time AS ts, 'audit' AS namespace, 'UnauthorizedCalls' AS metric_name, CAST(1.0 AS DOUBLE) AS value
FROM audit_events
WHERE json_valid(message) AND json_type(message) = 'OBJECT'
  AND json_type(message, '$.errorCode') = 'VARCHAR'
  AND (starts_with(json_extract_string(message, '$.errorCode'), 'AccessDenied')
       OR json_extract_string(message, '$.errorCode') = 'UnauthorizedOperation')
"""

# Reference SQL: the five failure counters from the stage-run log.
STAGE_FAILURE_METRICS_SQL = """
SELECT DISTINCT event_id, ts, 'etl' AS namespace,
       CASE WHEN stage = 'ingest' THEN 'IngestErrors'
            WHEN stage = 'transform' THEN 'TransformFailures'
            WHEN stage = 'query' THEN 'QueryFailed'
            WHEN outcome = 'THROTTLED' THEN 'ExecutionThrottled'
            ELSE 'ExecutionsFailed' END AS metric_name,
       resource AS dim_resource, pipeline AS dim_pipeline, CAST(1.0 AS DOUBLE) AS value, 'Count' AS unit
FROM stage_runs
WHERE (stage IN ('ingest', 'transform', 'query') AND outcome IN ('FAILED', 'TIMED_OUT'))
   OR (stage = 'execution' AND outcome IN ('FAILED', 'TIMED_OUT', 'ABORTED', 'THROTTLED'))
"""

# Reference SQL (shared part): datapoints each rule selects, per period, from a source of
# (point_key, ts, namespace, metric_name, dimensions, value) rows.
def rule_points_sql(source: str) -> str:
    return f"""
WITH src AS ({source}),
p AS (SELECT DISTINCT ON (point_key) * FROM src),
m AS (
  SELECT r.rule, r.period_s, r.n, r.m, r.threshold, r.missing,
         CAST(floor(epoch_us(p.ts) / (r.period_s * 1000000)) AS BIGINT) AS k, p.value
  FROM p JOIN alarm_rules r ON p.namespace = r.namespace AND p.metric_name = r.metric_name
  WHERE list_has_all(p.dimensions, r.dimensions)),
s AS (SELECT rule, k, sum(value) AS total, CAST(count(*) AS BIGINT) AS points FROM m GROUP BY rule, k)
"""


_METRIC_STORE_SQL = (
    "SELECT CAST(point_id AS VARCHAR) AS point_key, ts, namespace, metric_name, dimensions, value FROM metric_points"
)

# Reference SQL: per-rule period sums.
PERIOD_SUMS_SQL = rule_points_sql(_METRIC_STORE_SQL) + """
SELECT s.rule, to_timestamp(s.k * r.period_s) AS period_start, s.total, s.points
FROM s JOIN alarm_rules r USING (rule)
"""


# Reference SQL (shared part): the state of every period, on a dense grid from each
# rule's first data to n periods after its last, with window counts from running sums.
def dense_states_sql(source: str) -> str:
    return rule_points_sql(source) + """,
b AS (SELECT rule, min(k) AS k0, max(k) AS k1 FROM s GROUP BY rule),
grid AS (SELECT r.rule, r.period_s, r.n, r.m, r.threshold, r.missing, unnest(generate_series(b.k0, b.k1 + r.n)) AS k
         FROM alarm_rules r JOIN b USING (rule)),
d AS (SELECT g.*, coalesce(s.total, 0.0) AS total,
             CAST(s.total IS NOT NULL AND s.total > g.threshold AS INT) AS breach,
             CAST(s.total IS NOT NULL AS INT) AS has
      FROM grid g LEFT JOIN s USING (rule, k)),
c AS (SELECT *, sum(breach) OVER (PARTITION BY rule ORDER BY k) AS cb,
                sum(has) OVER (PARTITION BY rule ORDER BY k) AS cd FROM d),
w AS (SELECT a.*, a.cb - coalesce(o.cb, 0) AS nb, a.cd - coalesce(o.cd, 0) AS nd
      FROM c a LEFT JOIN c o ON o.rule = a.rule AND o.k = a.k - a.n),
st AS (SELECT *, CASE WHEN nb >= m THEN 'ALARM'
                      WHEN nd = 0 AND missing IS NULL THEN 'INSUFFICIENT_DATA' ELSE 'OK' END AS state FROM w),
ch AS (SELECT *, lag(state, 1, CASE WHEN missing IS NULL THEN 'INSUFFICIENT_DATA' ELSE 'OK' END)
                   OVER (PARTITION BY rule ORDER BY k) AS prev_state FROM st)
"""


_DENSE_STATES_SQL = dense_states_sql(_METRIC_STORE_SQL)

# Reference SQL: ALARM periods of every rule.
M_OF_N_ALARMS_SQL = _DENSE_STATES_SQL + """
SELECT rule, to_timestamp(k * period_s) AS period_start FROM ch WHERE state = 'ALARM'
"""

# Reference SQL: ALARM periods of rules with m = n.
CONSECUTIVE_ALARMS_SQL = _DENSE_STATES_SQL + """
SELECT rule, to_timestamp(k * period_s) AS period_start FROM ch WHERE state = 'ALARM' AND m = n
"""

# Reference SQL: state changes of every rule.
ALARM_STATES_SQL = _DENSE_STATES_SQL + """
SELECT rule, to_timestamp(k * period_s) AS period_start, state FROM ch WHERE state <> prev_state
"""

# Reference SQL: entries into ALARM with the period's sum.
ALERT_EVENTS_SQL = _DENSE_STATES_SQL + """
SELECT rule, to_timestamp(k * period_s) AS period_start, total FROM ch WHERE state = 'ALARM' AND prev_state <> 'ALARM'
"""

def _fixed_alarm_sql(events: str, period_s: int, n: int, m: int, threshold: float, value: str, value_name: str) -> str:
    """Reference SQL for one fixed rule over ``events`` (columns ``ts`` and ``v``): dense grid,
    constant window frame, ALARM periods with their value and whether they alert."""
    return f"""
WITH e AS ({events}),
s AS (SELECT CAST(floor(epoch_us(ts) / {period_s * 1_000_000}) AS BIGINT) AS k, sum(v) AS total FROM e GROUP BY 1),
b AS (SELECT min(k) AS k0, max(k) AS k1 FROM s),
g AS (SELECT unnest(generate_series(k0, k1 + {n})) AS k FROM b WHERE k0 IS NOT NULL),
d AS (SELECT g.k, s.total, CAST(s.total IS NOT NULL AND s.total > {threshold} AS INT) AS breach
      FROM g LEFT JOIN s USING (k)),
w AS (SELECT *, sum(breach) OVER (ORDER BY k ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) >= {m} AS alarm FROM d),
c AS (SELECT *, coalesce(lag(alarm) OVER (ORDER BY k), false) AS prev FROM w)
SELECT to_timestamp(k * {period_s}) AS period_start, {value} AS {value_name}, NOT prev AS alert FROM c WHERE alarm
"""


def _stage_events(stage: str, outcomes: tuple[str, ...], resource: str, pipeline: str | None = None) -> str:
    wanted = ", ".join(f"'{o}'" for o in outcomes)
    extra = f" AND pipeline = '{pipeline}'" if pipeline else ""
    return (
        "SELECT DISTINCT event_id, ts, 1 AS v FROM stage_runs "
        f"WHERE stage = '{stage}' AND outcome IN ({wanted}) AND resource = '{resource}'{extra}"
    )


_COUNT = "CAST(coalesce(total, 0) AS BIGINT)"

# Reference SQL: ALARM minutes of ingestion failures.
INGEST_ERROR_ALARM_SQL = _fixed_alarm_sql(
    _stage_events("ingest", ("FAILED", "TIMED_OUT"), "fx-ingest"), 60, 2, 2, 0, _COUNT, "failures")
# Reference SQL: ALARM minutes of transform failures.
TRANSFORM_FAILURE_ALARM_SQL = _fixed_alarm_sql(
    _stage_events("transform", ("FAILED", "TIMED_OUT"), "fx-transform"), 60, 2, 2, 0, _COUNT, "failures")
# Reference SQL: ALARM minutes of daily sample-query failures in the main workgroup.
QUERY_FAILURE_ALARM_SQL = _fixed_alarm_sql(
    _stage_events("query", ("FAILED", "TIMED_OUT"), "fx-wg", "fx-daily"), 60, 2, 2, 0, _COUNT, "failures")
# Reference SQL: ALARM minutes of failed executions.
EXECUTION_FAILURE_ALARM_SQL = _fixed_alarm_sql(
    _stage_events("execution", ("FAILED", "TIMED_OUT", "ABORTED"), "fx-etl"), 60, 2, 2, 0, _COUNT, "failures")
# Reference SQL: ALARM five-minute periods with a throttled execution.
EXECUTION_THROTTLE_ALARM_SQL = _fixed_alarm_sql(
    _stage_events("execution", ("THROTTLED",), "fx-etl"), 300, 1, 1, 0, _COUNT, "throttles")
# Reference SQL: ALARM minutes of the daily run's empty-result datapoints.
EMPTY_RESULT_ALARM_SQL = _fixed_alarm_sql(
    "SELECT DISTINCT ON (point_id) ts, value AS v FROM metric_points "
    "WHERE namespace = 'etl/queries' AND metric_name = 'EmptyQueryResults' "
    "AND list_has(dimensions, {'name': 'Pipeline', 'value': 'fx-daily'})",
    60, 2, 2, 0, "coalesce(total, 0.0)", "total")
# Reference SQL: ALARM five-minute periods of unauthorized calls (more than one in 2 of 3).
UNAUTHORIZED_CALL_ALARM_SQL = _fixed_alarm_sql(
    "SELECT ts, 1 AS v FROM (" + UNAUTHORIZED_CALL_METRICS_SQL + ")", 300, 3, 2, 1, _COUNT, "calls")


# Reference SQL: the monitoring job's report per rule, the log-derived datapoints included.
EVALUATE_ALL_ALARMS_SQL = dense_states_sql(
    _METRIC_STORE_SQL
    + " UNION ALL SELECT 's:' || CAST(event_id AS VARCHAR), ts, namespace, metric_name,"
    " [{'name': 'Resource', 'value': dim_resource}, {'name': 'Pipeline', 'value': dim_pipeline}], value FROM ("
    + STAGE_FAILURE_METRICS_SQL
    + ") UNION ALL SELECT 'a:' || event_id, ts, namespace, metric_name,"
    " CAST([] AS STRUCT(name VARCHAR, value VARCHAR)[]), value FROM ("
    + UNAUTHORIZED_CALL_METRICS_SQL
    + ")"
) + """,
closed AS (SELECT * FROM ch WHERE (k + 1) * period_s <= epoch(TIMESTAMPTZ '2026-03-01 00:00:00+00')),
agg AS (SELECT rule, count(*) FILTER (WHERE state = 'ALARM') AS alarm_periods,
               count(*) FILTER (WHERE state = 'ALARM' AND prev_state <> 'ALARM') AS alerts
        FROM closed GROUP BY rule),
fin AS (SELECT rule, state FROM ch
        WHERE k = CAST(floor(epoch(TIMESTAMPTZ '2026-03-01 00:00:00+00') / period_s) AS BIGINT) - 1)
SELECT r.rule, CAST(coalesce(agg.alarm_periods, 0) AS BIGINT) AS alarm_periods,
       CAST(coalesce(agg.alerts, 0) AS BIGINT) AS alerts,
       coalesce(fin.state, CASE WHEN r.missing IS NULL THEN 'INSUFFICIENT_DATA' ELSE 'OK' END) AS final_state
FROM alarm_rules r LEFT JOIN agg USING (rule) LEFT JOIN fin USING (rule)
"""

# Reference SQL: dashboard tiles before 2026-03-01.
HEALTH_SUMMARY_SQL = _DENSE_STATES_SQL + """,
m60 AS (SELECT r.rule, CAST(floor(epoch_us(p.ts) / 60000000) AS BIGINT) AS k, p.value
        FROM p JOIN alarm_rules r ON p.namespace = r.namespace AND p.metric_name = r.metric_name
        WHERE list_has_all(p.dimensions, r.dimensions)),
s60 AS (SELECT rule, k, sum(value) AS v FROM m60
        WHERE (k + 1) * 60 <= epoch(TIMESTAMPTZ '2026-03-01 00:00:00+00') GROUP BY rule, k),
t AS (SELECT rule, max(k) AS k, arg_max(v, k) AS v FROM s60 GROUP BY rule),
al AS (SELECT CAST(floor((k + 1) * period_s / 60) AS BIGINT) AS m1 FROM ch
       WHERE state = 'ALARM' AND prev_state <> 'ALARM'),
nc AS (SELECT m1, count(*) AS c FROM al WHERE (m1 + 1) * 60 <= epoch(TIMESTAMPTZ '2026-03-01 00:00:00+00')
       GROUP BY m1),
last_nc AS (SELECT max(m1) AS m1 FROM nc)
SELECT r.rule AS tile, to_timestamp(t.k * 60) AS period_start, t.v AS value
FROM alarm_rules r LEFT JOIN t USING (rule)
UNION ALL
SELECT 'notifications', to_timestamp(l.m1 * 60), CAST(nc.c AS DOUBLE) FROM last_nc l LEFT JOIN nc USING (m1)
"""

# Reference SQL: the thirty-day run-log retention.
EXPIRE_RUN_LOGS_SQL = """
SELECT * FROM stage_runs WHERE ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00' - INTERVAL 30 DAY
"""

# Reference SQL: the ninety-day audit-log retention.
EXPIRE_AUDIT_LOGS_SQL = """
SELECT * FROM audit_events WHERE event_time >= TIMESTAMPTZ '2026-04-15 00:00:00+00' - INTERVAL 90 DAY
"""

# Reference SQL: the one-day query-result retention.
EXPIRE_QUERY_RESULTS_SQL = """
SELECT * FROM query_results
WHERE query_execution_id IN (SELECT query_execution_id FROM query_runs
                             WHERE completed_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' - INTERVAL 1 DAY)
"""


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def unauthorized_call_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unauthorized-call datapoints from the audit log."""
    return M.unauthorized_call_metrics(_t(spark, tables_dir, "audit_events"))


def stage_failure_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five failure counters from the stage-run log."""
    return M.stage_failure_metrics(_t(spark, tables_dir, "stage_runs"))


def _rule_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rule_states(_t(spark, tables_dir, "metric_points"), _t(spark, tables_dir, "alarm_rules"))


def period_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per alarm rule, the sum and count of its series in each period with data."""
    points, rules = _t(spark, tables_dir, "metric_points"), _t(spark, tables_dir, "alarm_rules")
    sums = A.period_sums(A.match_rules(A.with_point_key(points), rules))
    return sums.select("rule", period_start(F.col("k"), F.col("period_s")).alias("period_start"), "total", "points")


def consecutive_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ALARM periods of rules that need all of their last N periods to breach (M = N)."""
    points, rules = _t(spark, tables_dir, "metric_points"), _t(spark, tables_dir, "alarm_rules")
    states = A.rule_states(points, rules.filter(F.col("m") == F.col("n")))
    return A.alarm_periods(states).select("rule", "period_start")


def m_of_n_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ALARM periods of every rule: at least M of its last N periods breach."""
    return A.alarm_periods(_rule_states(spark, tables_dir)).select("rule", "period_start")


def alarm_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule's state changes, the missing-data policy applied."""
    return A.state_changes(_rule_states(spark, tables_dir)).select("rule", "period_start", "state")


def alert_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per entry into ALARM, with that period's sum."""
    return A.alert_events(_rule_states(spark, tables_dir)).select("rule", "period_start", "total")


def health_summary(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Dashboard tiles: latest one-minute sum per rule series and of alerts sent, before ``as_of``."""
    points, rules = _t(spark, tables_dir, "metric_points"), _t(spark, tables_dir, "alarm_rules")
    matched = A.match_rules(A.with_point_key(points), rules)
    alerts = A.alert_events(A.evaluate(A.period_sums(matched))).select("rule", "period_s", "k")
    return A.health_summary(matched, alerts, rules, micros_of(as_of))


def derived_datapoints(stage_runs: DataFrame, audit: DataFrame) -> DataFrame:
    """Datapoints derived from the run log (dimensions Resource, Pipeline) and the audit log (none)."""
    stages = as_points(
        M.stage_failure_metrics(stage_runs), F.col("event_id"), {"Resource": "dim_resource", "Pipeline": "dim_pipeline"}
    )
    return stages.unionByName(as_points(M.unauthorized_call_metrics(audit), F.col("event_id"), {}))


def monitoring_job(
    metric_points: DataFrame,
    stage_runs: DataFrame,
    audit: DataFrame,
    rules: DataFrame,
    out_dir: str,
    as_of: str = AS_OF,
) -> DataFrame:
    """Derive counters, evaluate every rule and report per rule.

    Appends the derived datapoints to the metric store under ``out_dir``, evaluates all
    that is there together with ``metric_points``, stores period sums and state changes
    there too, and writes one notification row per alert. Returns alarm periods, alerts
    and the final state per rule. A second run derives the same datapoints, with the same
    ids, so they count once.
    """
    spark, store = rules.sparkSession, table_path(out_dir, "metric_points")
    sums = states = None
    try:
        publish(derived_datapoints(stage_runs, audit), store)
        points = metric_points.select(COLUMNS).unionByName(read_table(spark, out_dir, "metric_points").select(COLUMNS))
        sums = A.period_sums(A.match_rules(A.with_point_key(points), rules)).persist()
        states = A.evaluate(sums).persist()
        sums.select("rule", period_start(F.col("k"), F.col("period_s")).alias("period_start"), "total", "points") \
            .write.mode("overwrite").parquet(f"{out_dir}/period_sums")
        A.state_changes(states).select("rule", "period_start", "state").write.mode("overwrite").parquet(
            f"{out_dir}/state_changes"
        )
        A.alert_events(states).select("rule", "period_start", "total").write.mode("overwrite").parquet(
            f"{out_dir}/notifications"
        )
        A.evaluate_up_to(states, rules, micros_of(as_of)).write.mode("overwrite").parquet(f"{out_dir}/rule_report")
    finally:
        for cached in (sums, states):
            if cached is not None:
                cached.unpersist()
    return spark.read.parquet(f"{out_dir}/rule_report")


def evaluate_all_alarms(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The monitoring job over the lake's metric store and logs."""
    return monitoring_job(
        _t(spark, tables_dir, "metric_points"),
        _t(spark, tables_dir, "stage_runs"),
        _t(spark, tables_dir, "audit_events"),
        _t(spark, tables_dir, "alarm_rules"),
        fresh_dir(spark, "monitoring"),
        as_of,
    )


# Fixed alarms on the run and audit logs: (stage, outcomes, resource, pipeline or None).
def _stage_failures(stage_runs: DataFrame, stage: str, outcomes: tuple[str, ...], resource: str,
                    pipeline: str | None = None) -> DataFrame:
    cond = (F.col("stage") == stage) & F.col("outcome").isin(*outcomes) & (F.col("resource") == resource)
    if pipeline is not None:
        cond = cond & (F.col("pipeline") == pipeline)
    return stage_runs.filter(cond).select("event_id", "ts").dropDuplicates(["event_id"])


def _two_minutes(events: DataFrame, ts: str, value_name: str) -> DataFrame:
    states = A.fixed_rule(A.count_series(events, ts, 60), period_s=60, n=2, m=2, threshold=0)
    return A.fixed_alarm_report(states, value_name, as_count=True)


def ingest_error_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ALARM minutes of ingestion failures (2 of 2 minutes with a failure)."""
    events = _stage_failures(_t(spark, tables_dir, "stage_runs"), "ingest", M.FAILED_OUTCOMES, "fx-ingest")
    return _two_minutes(events, "ts", "failures")


def transform_failure_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ALARM minutes of transform failures (2 of 2)."""
    events = _stage_failures(_t(spark, tables_dir, "stage_runs"), "transform", M.FAILED_OUTCOMES, "fx-transform")
    return _two_minutes(events, "ts", "failures")


def query_failure_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ALARM minutes of sample-query failures in the daily run's main workgroup (2 of 2)."""
    events = _stage_failures(_t(spark, tables_dir, "stage_runs"), "query", M.FAILED_OUTCOMES, "fx-wg", "fx-daily")
    return _two_minutes(events, "ts", "failures")


def execution_failure_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ALARM minutes of failed orchestrated executions (2 of 2)."""
    events = _stage_failures(
        _t(spark, tables_dir, "stage_runs"), "execution", M.EXECUTION_FAILED_OUTCOMES, "fx-etl"
    )
    return _two_minutes(events, "ts", "failures")


def execution_throttle_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ALARM five-minute periods with a throttled execution (1 of 1)."""
    events = _stage_failures(_t(spark, tables_dir, "stage_runs"), "execution", ("THROTTLED",), "fx-etl")
    states = A.fixed_rule(A.count_series(events, "ts", 300), period_s=300, n=1, m=1, threshold=0)
    return A.fixed_alarm_report(states, "throttles", as_count=True)


def empty_result_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ALARM minutes of the daily run's empty-result datapoints (2 of 2, total > 0)."""
    points = _t(spark, tables_dir, "metric_points")
    selected = points.filter(
        (F.col("namespace") == "etl/queries")
        & (F.col("metric_name") == "EmptyQueryResults")
        & F.exists(F.col("dimensions"), lambda d: (d["name"] == "Pipeline") & (d["value"] == "fx-daily"))
    ).dropDuplicates(["point_id"])
    series = selected.groupBy(period_index(F.col("ts"), 60).alias("k")).agg(F.sum("value").alias("total"))
    states = A.fixed_rule(series, period_s=60, n=2, m=2, threshold=0)
    return A.fixed_alarm_report(states, "total", as_count=False)


def unauthorized_call_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ALARM five-minute periods: more than one unauthorized call in 2 of 3 periods."""
    calls = M.unauthorized_call_metrics(_t(spark, tables_dir, "audit_events"))
    states = A.fixed_rule(A.count_series(calls, "ts", 300), period_s=300, n=3, m=2, threshold=1, missing=None)
    return A.fixed_alarm_report(states, "calls", as_count=True)


def _retained(rows: DataFrame, name: str, time_column: str, as_of: str, days: int) -> DataFrame:
    """Keep ``rows`` in a log store of their own, let it expire, and read what the store then holds."""
    spark = rows.sparkSession
    path = fresh_dir(spark, f"retention_{name}")
    table = f"fx_logs.{name}_{path.rpartition('/')[2]}"
    log_store.append(rows, table, path, time_column)
    log_store.expire(spark, table, time_column, as_of, days)
    return spark.table(table)


def expire_query_results(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Drop result rows of runs that completed more than a day ago, never, or are unknown."""
    results, runs = _t(spark, tables_dir, "query_results"), _t(spark, tables_dir, "query_runs")
    timed = results.join(runs.select("query_execution_id", "completed_at"), "query_execution_id", "left")
    kept = _retained(timed, "query_results", "completed_at", as_of, QUERY_RESULT_DAYS)
    return kept.select(*results.columns)


def expire_run_logs(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Drop run-log rows older than thirty days."""
    rows = _t(spark, tables_dir, "stage_runs")
    return _retained(rows, "stage_runs", "ts", as_of, RUN_LOG_DAYS).select(*rows.columns)


def expire_audit_logs(spark: SparkSession, tables_dir: str, as_of: str = AUDIT_AS_OF) -> DataFrame:
    """Drop audit events older than ninety days."""
    rows = _t(spark, tables_dir, "audit_events")
    return _retained(rows, "audit_events", "event_time", as_of, AUDIT_LOG_DAYS).select(*rows.columns)
