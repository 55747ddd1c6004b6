"""The rate table on storage: formats, units per source, reruns and the catalog."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from ratesmith.operators import loads as L
from ratesmith.plans import transform as TP
from ratesmith.session import discard, exists, fresh_dir, names_in
from ratesmith.sinks import rate_table as T

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
UNITS = "source_key string, base_currency string, target_currency string, rate double, date string"


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else ("<null>" if v is None else str(v)) for v in row)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_round_trip_keeps_every_value(spark, tmp_dir, fmt):
    # Awkward values written for the test: quotes, commas, spaces, newlines, empty and null text.
    rows = [
        ("a/b c.json", " EUR ", 'q"x', 1e-5, "2024-01-01"),
        ("a/b c.json", "", "a,b", None, "2024-01-02"),
        ("_h.json", None, "n\nl", float("nan"), "d"),
        ("é.json", "5", "USD", 17008.0, "2024-01-01"),
        ("1", "EUR", "USD", 0.30000000000000004, "2024-01-01"),
    ]
    T.write_rate_units(spark.createDataFrame(rows, UNITS), f"{tmp_dir}/t", fmt)
    back = T.read_rate_units(spark, f"{tmp_dir}/t", fmt).collect()
    assert sorted(map(_key, back)) == sorted(map(_key, rows))


def test_unknown_format_fails_before_work(spark, tmp_dir):
    with pytest.raises(ValueError):
        TP.transform_all(spark, None, f"{tmp_dir}/t", "json", f"{tmp_dir}/q")


def _deliveries(spark, items):
    rows = [(i, k, b, T0 + dt.timedelta(hours=i)) for i, (k, b) in enumerate(items)]
    return spark.createDataFrame(rows, "delivery_id bigint, key string, body string, landed_at timestamp")


def _load(spark, deliveries, path):
    units, _ = L.newest_accepted_units(deliveries)
    T.write_rate_units(units, path, "parquet")
    return sorted(tuple(r) for r in T.read_rate_units(spark, path, "parquet").collect())


def test_successive_loads_replace_only_their_source(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    a1 = '{"base": "EUR", "rates": {"d1": {"USD": 1.0, "GBP": 0.8}}}'
    b1 = '{"base": "GBP", "rates": {"d1": {"USD": 1.2}}}'
    first = _load(spark, _deliveries(spark, [("a.json", a1), ("b.json", b1)]), path)
    assert len(first) == 3
    # Reloading the same deliveries changes nothing.
    assert _load(spark, _deliveries(spark, [("a.json", a1), ("b.json", b1)]), path) == first
    # A new accepted delivery of a.json replaces its rows; b.json stays.
    a2 = '{"base": "EUR", "rates": {"d2": {"USD": 1.1}}}'
    second = _load(spark, _deliveries(spark, [("a.json", a2)]), path)
    assert second == [("a.json", "EUR", "USD", 1.1, "d2"), ("b.json", "GBP", "USD", 1.2, "d1")]
    # A rejected delivery leaves the key's rows alone.
    assert _load(spark, _deliveries(spark, [("a.json", "{broken")]), path) == second
    # An accepted delivery without entries clears the key.
    third = _load(spark, _deliveries(spark, [("a.json", '{"base": "EUR", "rates": {}}')]), path)
    assert third == [("b.json", "GBP", "USD", 1.2, "d1")]


def test_within_a_load_the_newest_accepted_delivery_counts(spark, tmp_dir):
    items = [
        ("a.json", '{"base": "EUR", "rates": {"d1": {"USD": 1.0}}}'),
        ("a.json", '{"base": "EUR", "rates": {"d2": {"USD": 2.0}}}'),
        ("a.json", "not json"),
        ("a.JSON", '{"base": "EUR", "rates": {"d3": {"USD": 3.0}}}'),
    ]
    assert _load(spark, _deliveries(spark, items), f"{tmp_dir}/t") == [("a.json", "EUR", "USD", 2.0, "d2")]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_transform_all_on_tables(spark, tmp_dir, fmt):
    tables = data_dir("odd")
    raw = spark.read.parquet(f"{tables}/raw_objects.parquet")
    got = TP.transform_all(spark, raw, f"{tmp_dir}/t", fmt.upper(), f"{tmp_dir}/q").collect()
    expected = brute.flatten(brute.table(tables, "raw_objects"))
    assert sorted(map(_key, got)) == sorted(map(_key, expected))
    quarantined = {r.source_key: r.reason for r in T.read_quarantine(spark, f"{tmp_dir}/q").collect()}
    assert quarantined == {k: v[2] for k, v in brute.read_documents(brute.table(tables, "raw_objects")).items()
                           if not v[1]}


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_catalog_table_shows_later_units(spark, tmp_dir, fmt):
    path = f"{tmp_dir}/t"
    T.write_rate_units(spark.createDataFrame([("a.json", "EUR", "USD", 1.0, "d")], UNITS), path, fmt)
    table = T.register_rate_table(spark, path, fmt, "fx_test", f"rates_{fmt}")
    assert table.columns == ["base_currency", "target_currency", "rate", "date"]
    assert table.count() == 1
    T.write_rate_units(spark.createDataFrame([("b.json", "GBP", "USD", 2.0, "d")], UNITS), path, fmt)
    assert spark.table(f"fx_test.rates_{fmt}").count() == 2


def test_sample_is_bounded_sub_multiset(spark):
    tables = data_dir("odd")
    sample = TP.sample_rates(spark, tables).collect()
    table = {_key(r) for r in TP.conform_rates(spark, tables).collect()}
    assert len(sample) == 100 and all(_key(r) in table for r in sample)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_transform_job_leaves_table_in_catalog(spark, fmt):
    tables = data_dir("odd")
    loaded = TP.transform_and_register(spark, tables, fmt, "fx_job", f"rates_{fmt}")
    through_catalog = spark.table(f"fx_job.rates_{fmt}")
    assert sorted(map(_key, through_catalog.collect())) == sorted(map(_key, loaded.drop("source_key").collect()))


def test_only_a_newer_delivery_replaces_a_source(spark, tmp_dir):
    schema = "source_key string, landed_at timestamp, delivery_id bigint, base_currency string, target_currency string, rate double, date string"
    long_key = "folder/" * 40 + "rates.json"
    at = [dt.datetime(2026, 1, day) for day in (1, 2, 3)]

    def load(*rows):
        T.write_rate_units(spark.createDataFrame(list(rows), schema), f"{tmp_dir}/rates")
        found = T.read_rate_units(spark, f"{tmp_dir}/rates")
        return sorted((r.source_key, r.rate) for r in found.collect())

    new = (long_key, at[1], 7, "EUR", "USD", 1.5, "2026-01-01")
    assert load(new, ("b", at[0], 1, "EUR", "USD", 3.0, "2026-01-01")) == [("b", 3.0), (long_key, 1.5)]
    # Loaded again, and an older delivery that arrives late: nothing changes.
    assert load(new) == load((long_key, at[0], 9, "EUR", "USD", 9.0, "2026-01-01")) == [("b", 3.0), (long_key, 1.5)]
    # A newer delivery without rates clears its source.
    assert load(("b", at[2], 2, None, None, None, None)) == [(long_key, 1.5)]
    T.compact_rate_table(spark, f"{tmp_dir}/rates")
    # Compacted, a cleared source still turns away older deliveries, and others still give way to newer ones.
    assert load(("b", at[0], 1, "EUR", "USD", 3.0, "2026-01-01")) == [(long_key, 1.5)]
    assert load((long_key, at[2], 1, "EUR", "USD", 2.5, "2026-01-01")) == [(long_key, 2.5)]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_compaction_replaces_many_files_by_few_for_all_readers(spark, tmp_dir, fmt):
    path = f"{tmp_dir}/t"
    for k in range(5):
        rows = [(f"{k}-{j}.json", "EUR", "USD", float(j), "d") for j in range(20)]
        T.write_rate_units(spark.createDataFrame(rows, UNITS).repartition(4), path, fmt)
    T.register_rate_table(spark, path, fmt, "fx_compact", fmt)
    before, replaced = sorted(map(_key, T.read_rate_units(spark, path, fmt).collect())), T.current_files(spark, path)
    assert len([x for x in names_in(spark, replaced) if x.startswith("part-")]) >= 20

    T.compact_rate_table(spark, path, fmt, "fx_compact", fmt)
    files = T.current_files(spark, path)
    assert files != replaced and not exists(spark, replaced)
    assert len([x for x in names_in(spark, files) if x.startswith("part-")]) <= 2
    assert sorted(map(_key, T.read_rate_units(spark, path, fmt).collect())) == before
    assert spark.table(f"fx_compact.{fmt}").count() == 100
    T.write_rate_units(spark.createDataFrame([("0-0.json", "EUR", "USD", 99.0, "d")], UNITS), path, fmt)
    assert spark.table(f"fx_compact.{fmt}").where("rate = 99").count() == 1
    assert spark.table(f"fx_compact.{fmt}").count() == 100


def test_an_unfinished_compaction_is_not_read(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    T.write_rate_units(spark.createDataFrame([("a", "EUR", "USD", 1.0, "d")], UNITS), path)
    rows = spark.createDataFrame([("a", "EUR", "USD", 2.0, "d")], UNITS)
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/rates-00002")
    assert [r.rate for r in T.read_rate_units(spark, path).collect()] == [1.0]


def test_only_folders_of_this_process_are_removed(spark, tmp_dir):
    spark.range(1).write.parquet(f"{tmp_dir}/theirs")
    assert not discard(spark, f"{tmp_dir}/theirs") and exists(spark, f"{tmp_dir}/theirs")
    ours = fresh_dir(spark, "case")
    spark.range(1).write.parquet(f"{ours}/x")
    assert discard(spark, f"{ours}/x") and not exists(spark, f"{ours}/x")


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_a_transform_of_an_unchanged_raw_zone_writes_nothing(spark, tmp_dir, fmt):
    raw = spark.read.parquet(f"{data_dir('odd')}/raw_objects.parquet")
    first = TP.transform_all(spark, raw, f"{tmp_dir}/t", fmt, f"{tmp_dir}/q").collect()
    stored = lambda: spark.read.format(fmt).option("header", True).load(T.current_files(spark, f"{tmp_dir}/t")).count()
    files, rows = names_in(spark, T.current_files(spark, f"{tmp_dir}/t")), stored()
    again = TP.transform_all(spark, raw, f"{tmp_dir}/t", fmt, f"{tmp_dir}/q").collect()
    assert sorted(map(_key, again)) == sorted(map(_key, first))
    assert names_in(spark, T.current_files(spark, f"{tmp_dir}/t")) == files
    # One more document is loaded alone.
    more = _deliveries(spark, [("new.json", '{"base": "EUR", "rates": {"d": {"USD": 4.5}}}')])
    columns = [c if c in more.columns else F.lit(None).cast("string").alias(c) for c in raw.columns]
    third = TP.transform_all(spark, raw.unionByName(more.select(*columns)), f"{tmp_dir}/t", fmt, f"{tmp_dir}/q")
    assert third.count() == len(first) + 1
    assert stored() == rows + 1


def test_table_of_rejected_documents_is_empty_and_readable(spark, tmp_dir):
    schema = "source_key string, base_currency string, target_currency string, rate double, date string"
    for fmt in ("parquet", "csv"):
        path = f"{tmp_dir}/{fmt}"
        T.write_rate_units(spark.createDataFrame([], schema), path, fmt)
        assert T.register_rate_table(spark, path, fmt, "fx", f"none_{fmt}").count() == 0
        T.write_rate_units(spark.createDataFrame([("a", "EUR", "\ue000", 1.0, "d")], schema), path, fmt)
        assert [r.target_currency for r in spark.table(f"fx.none_{fmt}").collect()] == ["\ue000"]
