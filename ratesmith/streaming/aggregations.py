"""Continuous per-period counts and sums over log and metric streams.

Late rows are those that arrive more than a bound ``L`` after their event
time; they are dropped by an explicit, deterministic filter. Each stream is
read in arrival order, and arrival never precedes event time, so a row that is
not late always has a period start at or after ``max(period start seen) - L - P``.
A watermark on the period start with that delay therefore never drops a
counted row, while letting Spark evict the state of closed periods. Repeated
ids are removed within the watermark, in the checkpointed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratesmith.functions.time import period_index, period_start
from ratesmith.operators.metrics import is_unauthorized, stage_metric_name
from ratesmith.session import broadcast_if_small


def _delay(lateness_s: int, period_s: int) -> str:
    return f"{int(lateness_s) + int(period_s)} seconds"


def _on_time(arrived: str, event: str, lateness_s: int):
    return (F.unix_micros(F.col(arrived)) - F.unix_micros(F.col(event))) <= F.lit(int(lateness_s) * 1_000_000)


def period_sums_stream(points: DataFrame, rules: DataFrame, lateness_s: int, max_period_s: int) -> DataFrame:
    """(rule, period_start, total, points) kept up to date as datapoints arrive.

    ``rules`` is static; the stream-static join broadcasts it once its size is checked.
    """
    r = rules.select(
        "rule", "period_s", F.col("namespace").alias("_r_ns"), F.col("metric_name").alias("_r_name"),
        F.col("dimensions").alias("_r_dims"),
    )
    on_time = points.filter(_on_time("received_at", "ts", lateness_s))
    cond = (on_time["namespace"] == r["_r_ns"]) & (on_time["metric_name"] == r["_r_name"])
    matched = on_time.join(broadcast_if_small(r), cond).filter(
        F.forall(F.col("_r_dims"), lambda d: F.array_contains(F.col("dimensions"), d))
    )
    keyed = matched.select(
        "rule", "point_id", "value",
        period_start(period_index(F.col("ts"), F.col("period_s")), F.col("period_s")).alias("period_start"),
    )
    deduped = keyed.withWatermark("period_start", _delay(lateness_s, max_period_s)).dropDuplicatesWithinWatermark(
        ["rule", "point_id"]
    )
    return deduped.groupBy("rule", "period_start").agg(
        F.sum("value").alias("total"), F.count("*").cast("bigint").alias("points")
    )


def unauthorized_calls_stream(audit: DataFrame, lateness_s: int, period_s: int = 300) -> DataFrame:
    """(period_start, calls) of unauthorized API calls per five-minute period."""
    calls = audit.filter(_on_time("ingested_at", "event_time", lateness_s) & is_unauthorized(F.col("message")))
    keyed = calls.select("event_id", period_start(period_index(F.col("event_time"), period_s), period_s).alias("period_start"))
    deduped = keyed.withWatermark("period_start", _delay(lateness_s, period_s)).dropDuplicatesWithinWatermark(["event_id"])
    return deduped.groupBy("period_start").agg(F.count("*").cast("bigint").alias("calls"))


def stage_failures_stream(stage_runs: DataFrame, lateness_s: int, period_s: int = 60) -> DataFrame:
    """(metric_name, resource, pipeline, period_start, failures) per minute."""
    named = stage_runs.filter(_on_time("ingested_at", "ts", lateness_s)).select(
        "event_id", "resource", "pipeline",
        stage_metric_name(F.col("stage"), F.col("outcome")).alias("metric_name"),
        period_start(period_index(F.col("ts"), period_s), period_s).alias("period_start"),
    ).filter(F.col("metric_name").isNotNull())
    deduped = named.withWatermark("period_start", _delay(lateness_s, period_s)).dropDuplicatesWithinWatermark(["event_id"])
    return deduped.groupBy("metric_name", "resource", "pipeline", "period_start").agg(
        F.count("*").cast("bigint").alias("failures")
    )
