"""Upsert sinks: replays replace their own epoch, the latest epoch wins, compaction keeps the answer."""

from __future__ import annotations

import datetime as dt

from ratesmith.operators.alarms import RULE_SCHEMA
from ratesmith.streaming import jobs as J
from ratesmith.streaming import sinks as S

SCHEMA = "k string, v bigint"


def test_latest_epoch_wins_and_replay_replaces(spark, tmp_dir):
    path = f"{tmp_dir}/sink"
    S.write_epoch(spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), 0, path)
    S.write_epoch(spark.createDataFrame([("a", 2)], SCHEMA), 1, path)
    S.write_epoch(spark.createDataFrame([("a", 3)], SCHEMA), 1, path)  # a replayed batch
    got = sorted(tuple(r) for r in S.read_latest(spark, path, SCHEMA, ["k"]).collect())
    assert got == [("a", 3), ("b", 1)]
    assert S.compact(spark, path, SCHEMA, ["k"], f"{tmp_dir}/compact") == 1
    compacted = sorted(tuple(r) for r in S.read_latest(spark, f"{tmp_dir}/compact", SCHEMA, ["k"]).collect())
    assert compacted == got


def _sums(spark, *rows):
    # Period sums of one rule made up for the test: day of January, minute and total.
    found = [("r", dt.datetime(2026, 1, day) + dt.timedelta(minutes=minute), total, 1) for day, minute, total in rows]
    return spark.createDataFrame(found, J.PERIOD_SUMS_SCHEMA)


def test_alarm_batches_read_only_the_days_they_affect(spark, tmp_dir):
    rules = spark.createDataFrame([("r", "n", "m", [], 60, 2, 2, 0.0, "notBreaching")], RULE_SCHEMA)
    path = f"{tmp_dir}/sums"
    S.write_epoch(_sums(spark, (1, 5, 1.0), (4, 1439, 1.0), (9, 3, 1.0), (9, 4, 1.0), (20, 5, 1.0)), 0, path)
    batch = _sums(spark, (5, 0, 1.0), (20, 6, 1.0))
    S.write_epoch(batch, 1, path)

    sums = J.current_period_sums(spark, path, J.affected_days(batch, 120))
    assert {x.rsplit("_day=")[1].split("/")[0] for x in sums.inputFiles()} == {"20457", "20458", "20473"}
    found = {(row.period_start, row.alarm) for row in J.affected_states(batch, sums, rules).collect()}
    at = lambda day, minute: dt.datetime(2026, 1, day, 0, minute)
    assert found == {(at(5, 0), True), (at(5, 1), False), (at(20, 6), True), (at(20, 7), False)}


def test_days_of_windows_longer_than_a_day_include_those_between(spark):
    assert J.affected_days(_sums(spark, (5, 0, 1.0)), 3 * 86_400) == list(range(20455, 20462))
    assert J.affected_days(_sums(spark), 60) == []
