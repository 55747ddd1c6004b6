"""Strict parse and flatten of raw rate documents, against plain-Python parsing."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from ratesmith.functions.json import string_field
from ratesmith.operators import documents as D
from ratesmith.operators import loads as L
from ratesmith.plans import transform as TP

# Bodies written for the test: every accepted and rejected shape of a rate document.
CASES = [
    ('{"note": "ignored", "base": "EUR", "rates": {"2024-01-02": {"IDR": 17008, "USD": 1.1}, "2024-01-03": {"USD": 1.09}}}', None),
    ('{"rates": {"d": {"USD": 1.5}}}', None),
    ('{"base": "EUR"}', None),
    ('{"base": "EUR", "rates": {}}', None),
    ('{"base": "EUR", "rates": {"d": {}}}', None),
    ('{"base": "EUR", "rates": {"d": {"USD": null}}}', None),
    ('{"base": "EUR", "rates": {"d": {"USD": NaN, "X": 2}}}', None),
    ('  \n {"base": " eur ", "rates": {"d": {"USD": 1}}} \t', None),
    ('{"base": 5, "rates": {"d": {"USD": 1}}}', None),
    ('{"base": 1.50, "rates": {"d": {"USD": 1}}}', None),
    ('{"base": true, "rates": {"d": {"USD": 1}}}', None),
    ('{"base": null, "rates": {"d": {"USD": 1}}}', None),
    ('{"base": "E", "rates": {"d": {"USD": 1, "USD": 2, "GBP": 3}}}', None),
    ('{"base": "E", "rates": {"d": {"USD": 1}, "e": {"X": 1}, "d": {"GBP": 3}}}', None),
    ('{"base": "A", "base": "B", "rates": {"d": {"USD": 0.1}}}', None),
    ('{"base": "E", "rates": {"d": {"USD": 0.30000000000000004, "JPY": 1e-7, "BIG": 123456789012345678901}}}', None),
    ('{"base": "E", "rates": {"d": {"USD": 1.1}}', "not_one_object"),
    ("", "not_one_object"),
    ("   ", "not_one_object"),
    ('[{"base": "EUR", "rates": {}}]', "not_one_object"),
    ("{'base': 'EUR', 'rates': {}}", "not_one_object"),
    ('{"base": "E"}{"base": "F"}', "not_one_object"),
    ('{"base": "E"} {"base": "F"}', "not_one_object"),
    ('{"base": "E"}],[{"base": "F"}', "not_one_object"),
    ('"{\\"base\\": \\"E\\"}"', "not_one_object"),
    ("null", "not_one_object"),
    ("base,target,rate,date\nEUR,USD,1.1,2024-01-01", "not_one_object"),
    ('{"base": "E", "rates": null}', "rates_not_object"),
    ('{"base": "E", "rates": "x"}', "rates_not_object"),
    ('{"base": "E", "rates": [1]}', "rates_not_object"),
    ('{"base": "E", "rates": {"USD": 1.1}}', "day_not_object"),
    ('{"base": "E", "rates": {"d": null}}', "day_not_object"),
    ('{"base": "E", "rates": {"d": "{}"}}', "day_not_object"),
    ('{"base": "E", "rates": {"d": {"USD": 1}, "e": null}}', "day_not_object"),
    ('{"base": "E", "rates": {"d": {"USD": "1.1"}}}', "rate_not_number"),
    ('{"base": "E", "rates": {"d": {"USD": true}}}', "rate_not_number"),
    ('{"base": "E", "rates": {"d": {"USD": {"x": 1}}}}', "rate_not_number"),
    ('{"base": "E", "rates": {"d": {"USD": "NaN"}}}', "rate_not_number"),
    ('{"base": "E", "rates": {"d": {"USD": "-Infinity", "X": 1}}}', "rate_not_number"),
    ('{"base": "E", "rates": {"d": {"USD": Infinity, "X": -Infinity}}}', None),
    ('{"base": "E", "note": "NaN", "rates": {"d": {"USD": NaN}}}', None),
    ('{"base": "E", "rates": {"d": {"USD": "NaN", "USD": 1.5}}}', None),
    ('{"base": "E", "rates": {"d": {"USD": "x", "USD": 1.5, "GBP": {}, "GBP": null}}}', None),
    ('{"base": "E", "rates": {"d": {"USD": 1.5, "USD": "x"}}}', "rate_not_number"),
    ('{"base": "E", "rates": {"d": 5, "d": {"USD": 1.5}}}', None),
    ('{"base": "E", "rates": {"d": {"USD": 1.5}, "d": 5}}', "day_not_object"),
    ('{"base": "E", "rates": 5, "rates": {"d": {"USD": 1.5}}}', None),
    ('{"base": "E", "rates": {"d": {"USD": 1.5}}, "rates": 5}', "rates_not_object"),
    ('{"base": "E", "rates": {"d": {"USD": {"x": 1, "x": 2}}}}', "rate_not_number"),
]


def _docs(spark, bodies):
    when = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"k{i:03d}.json", i, when, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "source_key string, delivery_id bigint, landed_at timestamp, body string")


def _norm(rows):
    def key(v):
        return tuple("" if x is None else ("nan" if brute.is_nan(x) else str(x)) for x in v)

    return sorted((key(r) for r in rows))


def test_brute_force_agrees_with_expected_reasons():
    for body, reason in CASES:
        assert brute.check_document(body)[0] == reason, body


def test_reasons_match_plain_json(spark):
    parsed = D.document_report(D.parse_documents(_docs(spark, [b for b, _ in CASES])))
    got = {r.source_key: r for r in parsed.collect()}
    for i, (body, reason) in enumerate(CASES):
        row = got[f"k{i:03d}.json"]
        assert row.reason == reason, body
        assert row.accepted == (reason is None)
        if reason is None:
            _, obj = brute.check_document(body)
            assert row.base == brute.base_text(obj), body
            rates = obj.get("rates") or {}
            assert row.n_days == len(rates)
            assert row.n_entries == sum(len(d) for d in rates.values())
        else:
            assert row.base is None and row.n_days is None and row.n_entries is None


def test_flatten_matches_plain_json(spark):
    parsed = D.parse_documents(_docs(spark, [b for b, _ in CASES]))
    got = D.flatten_rates(parsed).collect()
    expected = []
    for i, (body, _) in enumerate(CASES):
        reason, obj = brute.check_document(body)
        if reason is None:
            expected.extend((f"k{i:03d}.json", *row) for row in brute.document_rows(obj))
    assert _norm(got) == _norm(expected)


def test_golden_document(spark):
    parsed = D.parse_documents(_docs(spark, [CASES[0][0]]))
    rows = D.conform_rates(D.flatten_rates(parsed)).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("EUR", "IDR", 17008.0, "2024-01-02"),
        ("EUR", "USD", 1.09, "2024-01-03"),
        ("EUR", "USD", 1.1, "2024-01-02"),
    ]


def test_rates_are_nearest_doubles(spark):
    body = '{"base": "E", "rates": {"d": {"A": 0.1, "B": 1.0000000000000002, "C": 2.2250738585072014e-308, "D": 17008}}}'
    rows = {r.target_currency: r.rate for r in D.flatten_rates(D.parse_documents(_docs(spark, [body]))).collect()}
    assert rows == {"A": 0.1, "B": 1.0000000000000002, "C": 2.2250738585072014e-308, "D": 17008.0}


def test_flatten_plan_has_no_shuffle_or_python(spark):
    parsed = D.parse_documents(_docs(spark, [CASES[0][0]]))
    plan = D.flatten_rates(parsed)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_read_documents_on_tables(spark, scale):
    tables = data_dir(scale)
    expected = brute.read_documents(brute.table(tables, "raw_objects"))
    got = {r.source_key: tuple(r)[1:] for r in TP.read_documents(spark, tables).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_flatten_on_tables(spark, scale):
    tables = data_dir(scale)
    expected = brute.flatten(brute.table(tables, "raw_objects"))
    assert _norm(TP.flatten_rates(spark, tables).collect()) == _norm(expected)


def test_newest_accepted_units_on_tables(spark):
    tables = data_dir("odd")
    raw = spark.read.parquet(f"{tables}/raw_objects.parquet")
    units, _ = L.newest_accepted_units(raw)
    got = units.filter(F.col("date").isNotNull()).drop("landed_at", "delivery_id").collect()
    assert _norm(got) == _norm(brute.newest_accepted_rows(brute.table(tables, "raw_objects")))


def test_nan_rates_survive(spark):
    rows = D.flatten_rates(D.parse_documents(_docs(spark, ['{"base":"E","rates":{"d":{"X":NaN}}}']))).collect()
    assert len(rows) == 1 and math.isnan(rows[0].rate)


def test_reference_sql_agrees_with_plain_json_on_edge_cases():
    raw_objects = pd.DataFrame(
        [dict(delivery_id=i, key=f"k{i:03d}.json", body=b, landed_at=pd.Timestamp("2026-01-01", tz="UTC"))
         for i, (b, _) in enumerate(CASES)]
    )
    con = duckdb.connect()
    con.register("raw_objects", raw_objects)
    got = {r[0]: r for r in con.execute(TP.READ_DOCUMENTS_SQL).fetchall()}
    for i, (body, reason) in enumerate(CASES):
        row = got[f"k{i:03d}.json"]
        assert row[3] == reason, body
        if reason is None:
            assert row[4] == brute.base_text(brute.check_document(body)[1]), body


def test_numbers_without_digits(spark):
    # Bodies made up for the test.
    day = '{"base": %s, "rates": {"d": {"A": %s, "B": %s}}}'
    cases = [
        (day % ('"E"', "NaN", '"NaN"'), "rate_not_number", None),
        (day % ('"E"', "-Infinity", "1"), None, "E"),
        (day % ('"E"', "+INF", "1"), "not_one_object", None),
        (day % ('"E"', "-INF", "1"), "not_one_object", None),
        (day % ('"+INF \\" INF"', "1", "1"), None, '+INF " INF'),
        (day % ("NaN", "1", "1"), None, "NaN"),
        (day % ('"NaN"', "1", "1"), None, "NaN"),
        (day % ('"\\"NaN\\""', "1", "1"), None, '"NaN"'),
    ]
    found = D.parse_documents(spark.createDataFrame([(k, c[0]) for k, c in enumerate(cases)], "k int, body string"))
    assert [(r.reason, r.base) for r in found.orderBy("k").collect()] == [c[1:] for c in cases]


def test_string_fields_are_not_numbers(spark):
    # Payloads made up for the test.
    cases = [('{"id": NaN}', None), ('{"id": "NaN"}', "NaN"), ('{"id": 5}', None), ('{"id": "5"}', "5"), ('{"id": "\\"NaN\\""}', '"NaN"')]
    found = spark.createDataFrame([(k, c[0]) for k, c in enumerate(cases)], "k int, body string")
    assert [r[0] for r in found.orderBy("k").select(string_field(F.col("body"), "id")).collect()] == [c[1] for c in cases]
