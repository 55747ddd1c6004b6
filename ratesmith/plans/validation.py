"""The validator jobs over validator calls, query runs and stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesmith.operators import validation as V
from ratesmith.operators.metrics import workgroup_query_metrics as _workgroup_query_metrics
from ratesmith.session import fresh_dir
from ratesmith.sinks import results as S
from ratesmith.sinks.metric_store import as_points, publish
from ratesmith.sources.lake import read_table

# Reference SQL: data rows per run (distinct row indexes minus the header).
COUNT_RESULT_ROWS_SQL = """
SELECT r.query_execution_id,
       CAST(greatest(coalesce(c.n, 0) - 1, 0) AS BIGINT) AS rows
FROM query_runs r
LEFT JOIN (SELECT query_execution_id, count(DISTINCT row_index) AS n
           FROM query_results GROUP BY query_execution_id) c
  ON c.query_execution_id = r.query_execution_id
"""

# Reference SQL: verdict per succeeded run.
VALIDATE_NOT_EMPTY_SQL = """
SELECT r.query_execution_id,
       CAST(greatest(coalesce(c.n, 0) - 1, 0) AS BIGINT) AS rows,
       greatest(coalesce(c.n, 0) - 1, 0) = 0 AS is_empty,
       CASE WHEN greatest(coalesce(c.n, 0) - 1, 0) = 0 THEN 'FAILED' ELSE 'SUCCEEDED' END AS status
FROM query_runs r
LEFT JOIN (SELECT query_execution_id, count(DISTINCT row_index) AS n
           FROM query_results GROUP BY query_execution_id) c
  ON c.query_execution_id = r.query_execution_id
WHERE r.state = 'SUCCEEDED'
"""

# Reference SQL: screening of every validator call.
CHECK_QUERY_RUNS_SQL = """
WITH ids AS (
  SELECT call_id,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.QueryExecutionId') = 'VARCHAR'
                   AND length(json_extract_string(payload, '$.QueryExecutionId')) > 0
              THEN json_extract_string(payload, '$.QueryExecutionId') END AS qid
  FROM validation_calls)
SELECT i.call_id, i.qid AS query_execution_id,
       i.qid IS NOT NULL AND r.query_execution_id IS NOT NULL AND r.state = 'SUCCEEDED' AS accepted,
       CASE WHEN i.qid IS NULL THEN 'missing_id'
            WHEN r.query_execution_id IS NULL THEN 'unknown_run'
            WHEN r.state <> 'SUCCEEDED' THEN 'not_succeeded' END AS reason,
       CASE WHEN r.query_execution_id IS NOT NULL THEN coalesce(r.workgroup, 'default') END AS workgroup
FROM ids i LEFT JOIN query_runs r ON r.query_execution_id = i.qid
"""

# Reference SQL (shared part): every call screened and, when accepted, counted.
_VALIDATED_SQL = """
WITH ids AS (
  SELECT call_id, called_at,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.QueryExecutionId') = 'VARCHAR'
                   AND length(json_extract_string(payload, '$.QueryExecutionId')) > 0
              THEN json_extract_string(payload, '$.QueryExecutionId') END AS qid
  FROM validation_calls),
counts AS (SELECT query_execution_id, greatest(count(DISTINCT row_index) - 1, 0) AS n
           FROM query_results GROUP BY query_execution_id),
v AS (
  SELECT i.call_id, i.called_at, i.qid AS query_execution_id,
         i.qid IS NOT NULL AND r.query_execution_id IS NOT NULL AND r.state = 'SUCCEEDED' AS accepted,
         CASE WHEN i.qid IS NULL THEN 'missing_id'
              WHEN r.query_execution_id IS NULL THEN 'unknown_run'
              WHEN r.state <> 'SUCCEEDED' THEN 'not_succeeded' END AS reason,
         CASE WHEN r.query_execution_id IS NOT NULL THEN coalesce(r.workgroup, 'default') END AS workgroup,
         coalesce(c.n, 0) AS n
  FROM ids i LEFT JOIN query_runs r ON r.query_execution_id = i.qid
             LEFT JOIN counts c ON c.query_execution_id = i.qid)
"""

# Reference SQL: the validator over every call.
VALIDATE_QUERY_RUNS_SQL = _VALIDATED_SQL + """
SELECT call_id, query_execution_id, accepted, reason, workgroup,
       CASE WHEN accepted THEN CAST(n AS BIGINT) END AS rows,
       CASE WHEN accepted THEN n = 0 END AS is_empty,
       CASE WHEN accepted THEN CASE WHEN n = 0 THEN 'FAILED' ELSE 'SUCCEEDED' END END AS status
FROM v
"""

# Reference SQL: one EmptyQueryResults datapoint per accepted call.
EMPTY_RESULT_METRICS_SQL = _VALIDATED_SQL + """
SELECT call_id, called_at AS ts, 'etl/queries' AS namespace, 'EmptyQueryResults' AS metric_name,
       workgroup AS dim_workgroup, 'fx-daily' AS dim_pipeline,
       CASE WHEN n = 0 THEN CAST(1.0 AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END AS value, 'Count' AS unit
FROM v WHERE accepted
"""

# Reference SQL: one log record per accepted call.
VALIDATION_LOG_SQL = _VALIDATED_SQL + """
SELECT call_id, CAST(json_object('query_execution_id', query_execution_id, 'rows_returned', CAST(n AS BIGINT),
                                 'namespace', 'etl/queries', 'workgroup', workgroup) AS VARCHAR) AS record
FROM v WHERE accepted
"""

# Reference SQL: stored result rows of known runs with their run date.
SAVE_QUERY_RESULT_SQL = """
SELECT DISTINCT ON (q.query_execution_id, q.row_index)
       q.query_execution_id, CAST(timezone('UTC', coalesce(r.completed_at, r.submitted_at)) AS DATE) AS run_date,
       q.row_index, q.cells
FROM query_results q JOIN query_runs r ON r.query_execution_id = q.query_execution_id
"""

# Reference SQL: query-engine counts per workgroup and minute.
WORKGROUP_QUERY_METRICS_SQL = """
SELECT coalesce(workgroup, 'default') AS workgroup,
       to_timestamp(floor(epoch_us(completed_at) / 60000000) * 60) AS period_start,
       CAST(count(*) FILTER (WHERE state = 'SUCCEEDED') AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE state = 'FAILED') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE state = 'CANCELLED') AS BIGINT) AS cancelled,
       CAST(sum(scanned_bytes) AS BIGINT) AS scanned_bytes
FROM query_runs
WHERE completed_at IS NOT NULL AND state NOT IN ('RUNNING', 'QUEUED')
GROUP BY 1, 2
"""


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def check_query_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screen every validator call."""
    calls, runs = _tables(spark, tables_dir, "validation_calls", "query_runs")
    return V.check_query_runs(calls, runs).drop("called_at")


def count_result_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows returned by each query run."""
    runs, results = _tables(spark, tables_dir, "query_runs", "query_results")
    return V.count_result_rows(runs, results)


def validate_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict per succeeded query run."""
    runs, results = _tables(spark, tables_dir, "query_runs", "query_results")
    return V.validate_not_empty(runs, results)


def _validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls, runs, results = _tables(spark, tables_dir, "validation_calls", "query_runs", "query_results")
    return V.validate_calls(calls, runs, results)


def empty_result_points(datapoints: DataFrame) -> DataFrame:
    """EmptyQueryResults datapoints in the metric store's shape, each made from its validator call."""
    return as_points(datapoints, F.col("call_id"), {"WorkGroup": "dim_workgroup", "Pipeline": "dim_pipeline"})


def publish_datapoints(datapoints: DataFrame, metric_store: str) -> None:
    """Append EmptyQueryResults datapoints to the metric store; a failed publish is logged, not raised."""
    import logging

    try:
        publish(empty_result_points(datapoints), metric_store)
    except Exception as exc:  # publishing must not fail the validation
        logging.getLogger("ratesmith.validation").error("failed to publish EmptyQueryResults datapoints: %s", exc)


def empty_result_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One EmptyQueryResults datapoint per accepted validator call, published to a metric store."""
    datapoints = V.empty_result_metrics(_validated(spark, tables_dir))
    publish_datapoints(datapoints, f"{fresh_dir(spark, 'metrics')}/metric_points")
    return datapoints


def validation_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON log record per accepted validator call."""
    return V.validation_log(_validated(spark, tables_dir))


def validator_job(validated: DataFrame, out_dir: str, namespace: str = V.DEFAULT_NAMESPACE,
                  pipeline: str = V.DEFAULT_PIPELINE) -> None:
    """Publish datapoints, log records and the rejected-call list of a validation run.

    Publishing appends to the metric store; a failed publish is logged and the
    verdicts still stand.
    """
    publish_datapoints(V.empty_result_metrics(validated, namespace, pipeline), f"{out_dir}/metric_points")
    V.validation_log(validated, namespace).write.mode("append").parquet(f"{out_dir}/validation_log")
    validated.filter(~F.col("accepted")).select("call_id", "query_execution_id", "reason").write.mode(
        "append"
    ).parquet(f"{out_dir}/rejected_calls")


VERDICT_SCHEMA = (
    "call_id bigint, called_at timestamp, query_execution_id string, accepted boolean, reason string, "
    "workgroup string, rows bigint, is_empty boolean, status string"
)


def validate_query_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validator job over all calls: screen, count, verdict, publish and log.

    The verdicts are written once; datapoints, log records and the rejected-call
    list are derived from that written table.
    """
    out = fresh_dir(spark, "validation")
    _validated(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/verdicts")
    validated = spark.read.schema(VERDICT_SCHEMA).parquet(f"{out}/verdicts")
    validator_job(validated, out)
    return validated.drop("called_at")


def save_query_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every known run's result rows by run date and run id, and read them back."""
    runs, results = _tables(spark, tables_dir, "query_runs", "query_results")
    out = fresh_dir(spark, "results")
    rows = S.stored_results(results, runs).persist()
    try:
        locations = S.save_query_results(rows, f"{out}/results")
        locations.write.mode("overwrite").parquet(f"{out}/result_locations")
    finally:
        rows.unpersist()
    return S.read_query_results(spark, f"{out}/results")


def workgroup_query_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workgroup and minute, succeeded, failed and cancelled queries and bytes scanned."""
    (runs,) = _tables(spark, tables_dir, "query_runs")
    return _workgroup_query_metrics(runs)
