"""Retention: expired rows leave a log store, whole days unread."""

from __future__ import annotations

import datetime as dt

from ratesmith.session import exists, names_in
from ratesmith.sinks import log_store

SCHEMA = "id bigint, ts timestamp, note string"
AS_OF = "2026-01-31T12:00:00Z"


def _at(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def test_expired_rows_are_gone_from_the_store(spark, tmp_dir):
    rows = [(k, _at(day, hour), "x") for k, (day, hour) in enumerate([(1, 5), (19, 23), (21, 11), (21, 12), (21, 12), (22, 0), (30, 1)])]
    path = f"{tmp_dir}/logs"
    log_store.append(spark.createDataFrame([*rows, rows[4], (99, None, "never")], SCHEMA), "log_test.events", path, "ts")
    assert spark.table("log_test.events").count() == 9

    assert log_store.expire(spark, "log_test.events", "ts", AS_OF, 10) == ["0001-01-01", "2026-01-01", "2026-01-19", "2026-01-21"]
    kept = lambda: sorted(row.id for row in spark.table("log_test.events").collect())
    assert kept() == [3, 4, 4, 5, 6]
    # The files are gone too, as this process made them.
    assert [x for x in names_in(spark, path) if x.startswith("day=")] == ["day=2026-01-22", "day=2026-01-30"]
    assert spark.read.option("recursiveFileLookup", "true").parquet(path).count() == 5

    # Again, nothing is left to do; the store takes further rows, also for the day written anew.
    assert log_store.expire(spark, "log_test.events", "ts", AS_OF, 10) == []
    log_store.append(spark.createDataFrame([(7, _at(21, 20), "y"), (8, _at(31, 0), None)], SCHEMA), "log_test.events", path, "ts")
    assert kept() == [3, 4, 4, 5, 6, 7, 8]


def test_folders_of_others_leave_the_table_but_stay_on_storage(spark, tmp_dir):
    path = f"{tmp_dir}/theirs"
    theirs = spark.createDataFrame([(1, _at(1, 0), "old", "2026-01-01"), (2, _at(30, 0), "new", "2026-01-30")], f"{SCHEMA}, day string")
    theirs.write.partitionBy("day").parquet(path)
    spark.sql("CREATE DATABASE IF NOT EXISTS log_test")
    spark.sql(f"CREATE TABLE log_test.theirs ({SCHEMA}, day string) USING parquet PARTITIONED BY (day) LOCATION '{path}'")
    spark.sql("ALTER TABLE log_test.theirs RECOVER PARTITIONS")
    assert log_store.expire(spark, "log_test.theirs", "ts", AS_OF, 10) == ["2026-01-01"]
    assert [row.id for row in spark.table("log_test.theirs").collect()] == [2]
    assert exists(spark, f"{path}/day=2026-01-01")
