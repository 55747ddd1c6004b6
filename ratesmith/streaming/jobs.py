"""Streaming jobs: continuous sums, alarms, counts, loads and validation.

Every job keeps its progress (and any window state) in a checkpoint folder and
writes through an exactly-once sink, so it can be stopped and restarted at any
point without losing or repeating input. Each ``run_*`` starts the query and
returns it; each ``current_*`` reads the job's result as it stands.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratesmith.functions.time import period_index
from ratesmith.operators import alarms as A
from ratesmith.plans.monitoring import dense_states_sql, rule_points_sql
from ratesmith.plans.validation import empty_result_points
from ratesmith.operators import validation as V
from ratesmith.operators.loads import check_deliveries, newest_accepted, rejected_documents
from ratesmith.operators.raw_zone import check_format
from ratesmith.session import broadcast_if_small
from ratesmith.sinks import rate_table as T
from ratesmith.streaming.aggregations import period_sums_stream, stage_failures_stream, unauthorized_calls_stream
from ratesmith.streaming.sinks import EPOCH, day_of, read_latest, start_append, start_upsert, write_epoch

# Reference SQL: the final per-rule period sums of the metric stream (10-minute lateness bound).
STREAMING_PERIOD_SUMS_SQL = rule_points_sql(
    "SELECT CAST(point_id AS VARCHAR) AS point_key, ts, namespace, metric_name, dimensions, value "
    "FROM metric_points WHERE epoch_us(received_at) - epoch_us(ts) <= 600000000"
) + """
SELECT s.rule, to_timestamp(s.k * r.period_s) AS period_start, s.total, s.points
FROM s JOIN alarm_rules r USING (rule)
"""

# Reference SQL: the final ALARM periods of the metric stream, with their sums.
STREAMING_ALARMS_SQL = dense_states_sql(
    "SELECT CAST(point_id AS VARCHAR) AS point_key, ts, namespace, metric_name, dimensions, value "
    "FROM metric_points WHERE epoch_us(received_at) - epoch_us(ts) <= 600000000"
) + """
SELECT rule, to_timestamp(k * period_s) AS period_start, total FROM ch WHERE state = 'ALARM'
"""

# Reference SQL: unauthorized calls per five-minute period of the audit stream (1-hour bound).
STREAMING_UNAUTHORIZED_CALLS_SQL = """
SELECT to_timestamp(floor(epoch_us(event_time) / 300000000) * 300) AS period_start,
       CAST(count(DISTINCT event_id) AS BIGINT) AS calls
FROM audit_events
WHERE epoch_us(ingested_at) - epoch_us(event_time) <= 3600000000
  AND json_valid(message) AND json_type(message) = 'OBJECT'
  AND json_type(message, '$.errorCode') = 'VARCHAR'
  AND (starts_with(json_extract_string(message, '$.errorCode'), 'AccessDenied')
       OR json_extract_string(message, '$.errorCode') = 'UnauthorizedOperation')
GROUP BY 1
"""

# Reference SQL: stage failures per minute of the run-log stream (10-minute bound).
STREAMING_STAGE_FAILURES_SQL = """
SELECT CASE WHEN stage = 'ingest' THEN 'IngestErrors'
            WHEN stage = 'transform' THEN 'TransformFailures'
            WHEN stage = 'query' THEN 'QueryFailed'
            WHEN outcome = 'THROTTLED' THEN 'ExecutionThrottled'
            ELSE 'ExecutionsFailed' END AS metric_name,
       resource, pipeline, to_timestamp(floor(epoch_us(ts) / 60000000) * 60) AS period_start,
       CAST(count(DISTINCT event_id) AS BIGINT) AS failures
FROM stage_runs
WHERE epoch_us(ingested_at) - epoch_us(ts) <= 600000000
  AND ((stage IN ('ingest', 'transform', 'query') AND outcome IN ('FAILED', 'TIMED_OUT'))
       OR (stage = 'execution' AND outcome IN ('FAILED', 'TIMED_OUT', 'ABORTED', 'THROTTLED')))
GROUP BY ALL
"""

PERIOD_SUMS_SCHEMA = "rule string, period_start timestamp, total double, points bigint"
CALLS_SCHEMA = "period_start timestamp, calls bigint"
FAILURES_SCHEMA = "metric_name string, resource string, pipeline string, period_start timestamp, failures bigint"
VERDICTS_SCHEMA = (
    "call_id bigint, called_at timestamp, query_execution_id string, accepted boolean, reason string, "
    "workgroup string, rows bigint, is_empty boolean, status string"
)


def _max_period(rules: DataFrame) -> int:
    # The rule table is small and fixed; its longest period sizes the watermark delay.
    value = rules.agg(F.max("period_s")).first()[0]
    return int(value or 60)


def run_period_sums(
    spark: SparkSession, points: DataFrame, rules: DataFrame, sink_dir: str, checkpoint_dir: str,
    lateness_s: int = 600, state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain per-rule period sums of the metric stream."""
    updates = period_sums_stream(points, rules, lateness_s, _max_period(rules))
    return start_upsert(updates, sink_dir, checkpoint_dir, state_partitions=state_partitions)


def current_period_sums(spark: SparkSession, sink_dir: str, days: Iterable[int] | None = None) -> DataFrame:
    """Per-rule period sums as they stand, of all periods or of those that start on some days."""
    return read_latest(spark, sink_dir, PERIOD_SUMS_SCHEMA, ["rule", "period_start"], days)


STATES_SCHEMA = "rule string, period_start timestamp, total double, alarm boolean"


def affected_days(updated: DataFrame, longest_window_s: int) -> list[int]:
    """The days that hold any period whose sum can decide the state of an updated period or be decided with it."""
    margin = F.expr(f"INTERVAL {int(longest_window_s)} SECONDS")
    shifted = F.explode(F.array(F.col("period_start") - margin, F.col("period_start"), F.col("period_start") + margin))
    found = {row["day"] for row in updated.select(shifted.alias("at")).select(day_of(F.col("at")).alias("day")).distinct().collect()}
    # A window longer than a day also spans the days between.
    between = range(longest_window_s // 86_400 + 1)
    return sorted({day + k for day in found for k in between if day + k <= max(found)})


def affected_states(updated: DataFrame, sums: DataFrame, rules: DataFrame) -> DataFrame:
    """States of the periods whose look-back window holds an updated period sum.

    For a rule with ``n`` periods, an update at period ``k`` can change the
    states of ``k .. k + n - 1``. ``sums`` must hold all sums that these look back on.
    """
    params = broadcast_if_small(rules.select(*A.RULE_PARAMS))
    index = period_index(F.col("period_start"), F.col("period_s")).alias("k")
    changed = updated.join(params, "rule").select("rule", "n", index)
    affected = changed.select("rule", F.explode(F.sequence(F.col("k"), F.col("k") + F.col("n") - 1)).alias("k"))
    states = A.evaluate(sums.join(params, "rule").select(*A.RULE_PARAMS, index, "total"))
    settled = states.join(affected, ["rule", "k"], "left_semi")
    return settled.select("rule", "period_start", "total", (F.col("state") == A.ALARM).alias("alarm"))


def run_alarms(
    spark: SparkSession, points: DataFrame, rules: DataFrame, sums_dir: str, alarms_dir: str, checkpoint_dir: str,
    lateness_s: int = 600, state_partitions: int | None = None,
) -> StreamingQuery:
    """Evaluate alarm rules continuously: after each batch of sums, re-evaluate the affected periods.

    A batch reads the stored sums of the days it touches, not the whole history. The period
    states go to an upsert sink keyed by (rule, period); a period's latest state says whether
    it is in ALARM.
    """
    static_rules = rules.select(*A.RULE_PARAMS).persist()
    longest_window_s = int(rules.agg(F.max(F.col("n") * F.col("period_s"))).first()[0] or 0)

    def evaluate(batch: DataFrame, epoch_id: int) -> None:
        sums = current_period_sums(spark, sums_dir, affected_days(batch, longest_window_s))
        write_epoch(affected_states(batch, sums, static_rules), epoch_id, alarms_dir)

    updates = period_sums_stream(points, rules, lateness_s, _max_period(rules))
    return start_upsert(updates, sums_dir, checkpoint_dir, after_batch=evaluate, state_partitions=state_partitions)


def current_alarms(spark: SparkSession, alarms_dir: str) -> DataFrame:
    """Periods in ALARM according to each period's latest evaluation."""
    latest = read_latest(spark, alarms_dir, STATES_SCHEMA, ["rule", "period_start"])
    return latest.filter(F.col("alarm")).select("rule", "period_start", "total")


def run_unauthorized_calls(
    spark: SparkSession, audit: DataFrame, sink_dir: str, checkpoint_dir: str, lateness_s: int = 3600,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Count unauthorized API calls per five-minute period continuously."""
    return start_upsert(
        unauthorized_calls_stream(audit, lateness_s), sink_dir, checkpoint_dir, state_partitions=state_partitions
    )


def current_unauthorized_calls(spark: SparkSession, sink_dir: str) -> DataFrame:
    return read_latest(spark, sink_dir, CALLS_SCHEMA, ["period_start"])


def run_stage_failures(
    spark: SparkSession, stage_runs: DataFrame, sink_dir: str, checkpoint_dir: str, lateness_s: int = 600,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Count stage failures and throttles per minute continuously."""
    return start_upsert(
        stage_failures_stream(stage_runs, lateness_s), sink_dir, checkpoint_dir, state_partitions=state_partitions
    )


def current_stage_failures(spark: SparkSession, sink_dir: str) -> DataFrame:
    return read_latest(spark, sink_dir, FAILURES_SCHEMA, ["metric_name", "resource", "pipeline", "period_start"])


def run_incremental_load(
    spark: SparkSession, deliveries: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Load raw deliveries as they arrive: per batch, the newest accepted delivery of each key
    replaces its unit; rejected deliveries are quarantined and change nothing."""
    fmt = check_format(fmt)

    def load(batch: DataFrame, _epoch_id: int) -> None:
        checked = check_deliveries(batch).persist()
        try:
            T.write_quarantine(rejected_documents(checked), quarantine_dir)
            T.write_rate_units(newest_accepted(checked), table_dir, fmt)
        finally:
            checked.unpersist()

    return start_append(load, deliveries, checkpoint_dir)


def run_validation(
    spark: SparkSession, calls: DataFrame, runs: DataFrame, results: DataFrame, verdicts_dir: str,
    points_dir: str, checkpoint_dir: str,
) -> StreamingQuery:
    """Validate calls as they arrive against the runs and results as they stand.

    Each batch's verdicts and EmptyQueryResults datapoints are stored under its
    epoch, so a replayed batch replaces its own output.
    """

    def validate(batch: DataFrame, epoch_id: int) -> None:
        # Only results of runs that the batch asks for are counted.
        wanted = batch.select(V.call_query_id(F.col("payload")).alias("query_execution_id"))
        validated = V.validate_calls(batch, runs, results.join(wanted, "query_execution_id", "left_semi")).persist()
        try:
            write_epoch(validated, epoch_id, verdicts_dir)
            write_epoch(empty_result_points(V.empty_result_metrics(validated)), epoch_id, points_dir)
        finally:
            validated.unpersist()

    return start_append(validate, calls, checkpoint_dir)


def current_verdicts(spark: SparkSession, verdicts_dir: str) -> DataFrame:
    """Every validated call once."""
    return spark.read.schema(f"{VERDICTS_SCHEMA}, {EPOCH} bigint").parquet(verdicts_dir).drop(EPOCH)
