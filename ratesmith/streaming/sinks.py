"""Exactly-once sinks for streaming results.

An *upsert* sink stores each micro-batch's changed rows under its own epoch
folder, replacing that folder if Spark replays the batch after a failure; the
current value of a key is its row from the latest epoch. Restarts from the
checkpoint therefore neither lose nor double-count anything.

Rows with a ``period_start`` are kept by the day it falls in, so whoever needs a few
periods lists and reads only their days, however long the job has been running.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratesmith.functions.time import period_index
from ratesmith.session import exists

EPOCH = "_epoch"
DAY = "_day"


def day_of(period_start: Column) -> Column:
    """Number of the UTC day, from 1970, in which a period starts."""
    return period_index(period_start, 86_400).cast("int")


def write_epoch(batch: DataFrame, epoch_id: int, path: str) -> None:
    """Write one micro-batch's rows under ``path``, replacing an earlier attempt of the same epoch."""
    keys = [EPOCH]
    if "period_start" in batch.columns:
        batch, keys = batch.withColumn(DAY, day_of(F.col("period_start"))).repartition(DAY), [DAY, EPOCH]
    batch.withColumn(EPOCH, F.lit(epoch_id).cast("bigint")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*keys).parquet(path)


def _stored(spark: SparkSession, path: str, schema: str, days: Iterable[int] | None = None) -> DataFrame:
    """All rows of an upsert sink, or those of some days."""
    fields = schema if "period_start" not in schema else f"{schema}, {DAY} int"
    reader = spark.read.schema(f"{fields}, {EPOCH} bigint")
    if days is None:
        return reader.parquet(path)
    folders = [folder for day in days if exists(spark, folder := f"{path}/{DAY}={day}")]
    return reader.option("basePath", path).parquet(*folders) if folders else spark.createDataFrame([], f"{fields}, {EPOCH} bigint")


def read_latest(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], days: Iterable[int] | None = None
) -> DataFrame:
    """Current rows of an upsert sink: per key, the row of the latest epoch.

    With ``days``, only rows of periods that start on these days, without looking at others.
    """
    stored = _stored(spark, path, schema, days)
    values = [c for c in stored.columns if c not in keys and c not in (EPOCH, DAY)]
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, path: str, schema: str, keys: Sequence[str], into: str) -> int:
    """Write the current rows of the upsert sink at ``path`` as one epoch under ``into``.

    Long-running jobs accumulate one folder per batch; the compacted copy holds
    one row per key, stamped with the latest epoch, so readers (and a job
    restarted with ``into`` as its sink) see the same current values. Nothing is
    deleted: the owner retires the old folder. Returns the epoch written.
    """
    latest_epoch = _stored(spark, path, schema).agg(F.max(EPOCH)).first()[0]
    if latest_epoch is None:
        return -1
    write_epoch(read_latest(spark, path, schema, keys), int(latest_epoch), into)
    return int(latest_epoch)


_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start_with_state_partitions(writer, spark: SparkSession, state_partitions: int | None) -> StreamingQuery:
    """Start a streaming query whose state is split into ``state_partitions`` partitions.

    A stateful query fixes its state partitioning from the shuffle-partition
    setting when it first starts (a restart keeps the checkpoint's value), and
    adaptive execution does not resize it; the setting is applied for the start
    only and the session's own value is restored.
    """
    if not state_partitions:
        return writer.start()
    previous = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, str(int(state_partitions)))
    try:
        return writer.start()
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, previous)


def start_upsert(
    updates: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    after_batch: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run an update-mode streaming aggregation into an upsert sink.

    ``after_batch`` runs after each batch is stored, for work that reads the
    sink (such as re-evaluating alarms). ``state_partitions`` sizes the state of
    a new query (default: the session's shuffle-partition setting).
    """

    def store(batch: DataFrame, epoch_id: int) -> None:
        if after_batch is None:
            write_epoch(batch, epoch_id, sink_dir)
            return
        batch.persist()
        try:
            write_epoch(batch, epoch_id, sink_dir)
            after_batch(batch, epoch_id)
        finally:
            batch.unpersist()

    writer = updates.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_state_partitions(writer, updates.sparkSession, state_partitions)


def start_append(
    batches: Callable[[DataFrame, int], None],
    source: DataFrame,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Run a stateless stream through ``batches(batch_df, epoch_id)``."""
    writer = source.writeStream.foreachBatch(batches).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
