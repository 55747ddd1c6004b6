"""The result validator: screen calls, count result rows, give verdicts, publish.

A validator call names a query run in its JSON payload
(``{"QueryExecutionId": id}``). A call is rejected ``missing_id`` without a
non-empty string id, ``unknown_run`` when no run has that id and
``not_succeeded`` when the run did not succeed. An accepted run's row count is
the number of distinct stored result rows minus the header row (row 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratesmith.functions.json import string_field

SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
DEFAULT_WORKGROUP = "default"
DEFAULT_NAMESPACE = "etl/queries"
DEFAULT_PIPELINE = "fx-daily"
EMPTY_RESULTS_METRIC = "EmptyQueryResults"


def call_query_id(payload: Column) -> Column:
    """The payload's top-level ``QueryExecutionId`` when it is a non-empty string."""
    qid = string_field(payload, "QueryExecutionId")
    return F.when(F.length(qid) > 0, qid)


def run_workgroup(workgroup: Column) -> Column:
    """A run's workgroup, ``default`` when the engine reported none (an empty one stays)."""
    return F.coalesce(workgroup, F.lit(DEFAULT_WORKGROUP))


def result_row_counts(results: DataFrame) -> DataFrame:
    """Per run id with stored rows: distinct ``row_index`` values minus the header, never below 0.

    Exact repeats are removed by the distinct on (id, row_index), which shuffles on
    both columns, so one run with a huge result still spreads over many tasks.
    """
    distinct_rows = results.select("query_execution_id", "row_index").distinct()
    counted = distinct_rows.groupBy("query_execution_id").agg(F.count("*").alias("_r"))
    return counted.select("query_execution_id", F.greatest(F.col("_r") - 1, F.lit(0)).cast("bigint").alias("rows"))


def count_result_rows(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Data rows of every run (any state), 0 when nothing is stored; no cap."""
    counts = result_row_counts(results)
    return runs.select("query_execution_id").join(counts, "query_execution_id", "left").select(
        "query_execution_id", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def verdict(rows: Column) -> tuple[Column, Column]:
    """(is_empty, status) for a row count: ``FAILED`` when empty, else ``SUCCEEDED``; null without a count."""
    is_empty = rows == 0
    return is_empty, F.when(rows.isNull(), F.lit(None).cast("string")).when(is_empty, F.lit(FAILED)).otherwise(
        F.lit(SUCCEEDED)
    )


def validate_not_empty(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Verdict per succeeded run."""
    succeeded = runs.filter(F.col("state") == SUCCEEDED)
    counted = count_result_rows(succeeded, results)
    is_empty, status = verdict(F.col("rows"))
    return counted.select("query_execution_id", "rows", is_empty.alias("is_empty"), status.alias("status"))


def check_query_runs(calls: DataFrame, runs: DataFrame) -> DataFrame:
    """Screen every call: accepted, or rejected with the first failing reason."""
    ids = calls.select("call_id", "called_at", call_query_id(F.col("payload")).alias("query_execution_id"))
    known = runs.select(
        F.col("query_execution_id").alias("_run_id"), "state", run_workgroup(F.col("workgroup")).alias("_wg")
    )
    joined = ids.join(known, ids["query_execution_id"] == known["_run_id"], "left")
    reason = (
        F.when(F.col("query_execution_id").isNull(), F.lit("missing_id"))
        .when(F.col("_run_id").isNull(), F.lit("unknown_run"))
        .when(F.col("state") != SUCCEEDED, F.lit("not_succeeded"))
    )
    return joined.select(
        "call_id",
        "called_at",
        "query_execution_id",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        F.col("_wg").alias("workgroup"),
    )


def strict_check(checked: DataFrame) -> DataFrame:
    """Fail the job on the first rejected call (by ``call_id``) instead of listing it."""
    rejected = checked.filter(~F.col("accepted")).orderBy("call_id").limit(1).collect()
    if rejected:
        row = rejected[0]
        raise ValueError(f"validator call {row['call_id']} rejected: {row['reason']}")
    return checked


def validate_calls(calls: DataFrame, runs: DataFrame, results: DataFrame) -> DataFrame:
    """The validator over all calls: screening plus, for accepted calls, rows and verdict."""
    checked = check_query_runs(calls, runs)
    counts = result_row_counts(results)
    joined = checked.join(counts, "query_execution_id", "left")
    rows = F.when(F.col("accepted"), F.coalesce(F.col("rows"), F.lit(0))).cast("bigint")
    is_empty, status = verdict(rows)
    return joined.select(
        "call_id",
        "called_at",
        "query_execution_id",
        "accepted",
        "reason",
        "workgroup",
        rows.alias("rows"),
        is_empty.alias("is_empty"),
        status.alias("status"),
    )


def empty_result_metrics(
    validated: DataFrame, namespace: str = DEFAULT_NAMESPACE, pipeline: str = DEFAULT_PIPELINE
) -> DataFrame:
    """One ``EmptyQueryResults`` datapoint per accepted call: 1 when empty, else 0."""
    return validated.filter(F.col("accepted")).select(
        "call_id",
        F.col("called_at").alias("ts"),
        F.lit(namespace).alias("namespace"),
        F.lit(EMPTY_RESULTS_METRIC).alias("metric_name"),
        F.col("workgroup").alias("dim_workgroup"),
        F.lit(pipeline).alias("dim_pipeline"),
        F.when(F.col("rows") == 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("value"),
        F.lit("Count").alias("unit"),
    )


def validation_log(validated: DataFrame, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """One JSON log record per accepted call."""
    record = F.to_json(
        F.struct(
            "query_execution_id",
            F.col("rows").alias("rows_returned"),
            F.lit(namespace).alias("namespace"),
            "workgroup",
        )
    )
    return validated.filter(F.col("accepted")).select("call_id", record.alias("record"))
