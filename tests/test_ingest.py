"""Ingestion: URLs and keys, replayed fetches, landing and receipts."""

from __future__ import annotations

import datetime as dt
import json
from urllib.parse import quote_plus

import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from ratesmith.functions.text import form_encode
from ratesmith.operators import ingest as I
from ratesmith.plans import ingest as IP

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_form_encoding_matches_quote_plus(spark):
    samples = ["EUR", " eur", "a b", "~*-._", "%7E", "é/ü?&=+", "日本", "tab\tnew\nline", "", "'\"<>#"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(form_encode(F.col("s"))).collect()]
    assert got == [quote_plus(s, safe="") for s in samples]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_plan_requests(spark, scale):
    tables = data_dir(scale)
    got = {r.request_id: (r.url, r.key) for r in IP.plan_requests(spark, tables).collect()}
    expected = {
        q.request_id: (
            f"{q.api_root}/{q.start_date}..{q.end_date}?base={quote_plus(q.base_currency, safe='')}",
            f"exchange_rates_{q.base_currency}_{q.start_date}_to_{q.end_date}.json",
        )
        for q in brute.table(tables, "rate_requests").itertuples()
    }
    assert got == expected


def _requests_and_replies(spark):
    # Requests and replies made up for the test, one per fetch outcome.
    requests = [
        (1, "EUR", "2024-01-01", "2024-12-31", "https://rates.example.org/v1", T0),
        (2, "GBP", "2024-01-01", "2024-12-31", "https://rates.example.org/v1", T0),
        (3, "USD", "2024-01-01", "2024-01-02", "https://rates.example.org/v1", T0),
        (4, "CHF", "2024-01-01", "2024-01-02", "https://rates.example.org/v1", T0),
        (5, "SEK", "2024-01-01", "2024-01-02", "https://rates.example.org/v1", T0),
        (6, "EUR", "2024-01-01", "2024-12-31", "https://fx.example.net/api", T0 + dt.timedelta(hours=1)),
        (7, "JPY", "2024-01-01", "2024-01-02", "https://rates.example.org/v1", T0),
    ]
    ok = '{"base": "EUR", "rates": {}}'
    replies = [
        (10, 1, T0, 200, 100, ok),
        (11, 1, T0, 200, 100, ok),
        (20, 2, T0, 200, 31000, ok),
        (30, 3, T0, 500, 10, '{"error": "boom"}'),
        (40, 4, T0, 200, 10, "<html>down</html>"),
        (41, 4, T0 - dt.timedelta(minutes=1), 200, 10, ok),
        (60, 6, T0, 503, 10, "x"),
        (61, 6, T0 + dt.timedelta(minutes=1), 200, 30000, '{"base": "EUR", "rates": {"d": {"USD": 1}}}'),
        (70, 7, T0, 200, 10, '{"a": 1} {"b": 2}'),
    ]
    return (
        spark.createDataFrame(requests, "request_id bigint, base_currency string, start_date string, "
                              "end_date string, api_root string, requested_at timestamp"),
        spark.createDataFrame(replies, "reply_id bigint, request_id bigint, fetched_at timestamp, "
                              "status_code int, elapsed_ms int, body string"),
    )


def test_fetch_outcomes(spark):
    requests, replies = _requests_and_replies(spark)
    got = {r.request_id: (r.outcome, r.reason, r.status_code) for r in I.fetch_rates(requests, replies).collect()}
    assert got == {
        1: ("ok", None, 200),
        2: ("error", "timeout", 200),
        3: ("error", "http_status", 500),
        4: ("error", "not_json", 200),
        5: ("error", "no_reply", None),
        6: ("ok", None, 200),
        7: ("error", "not_json", 200),
    }


def test_land_raw_latest_request_wins(spark):
    requests, replies = _requests_and_replies(spark)
    landed = I.land_raw(I.fetched_documents(requests, replies)).collect()
    assert len(landed) == 1
    row = landed[0]
    assert row.key == "exchange_rates_EUR_2024-01-01_to_2024-12-31.json"
    assert row.request_id == 6 and row.source == "rates-api"
    assert json.loads(row.body) == {"base": "EUR", "rates": {"d": {"USD": 1}}}
    receipts = {r.request_id for r in I.ingestion_receipts(I.fetched_documents(requests, replies)).collect()}
    assert receipts == {1, 6}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_fetch_on_tables(spark, scale):
    tables = data_dir(scale)
    expected = brute.fetch(brute.table(tables, "rate_requests"), brute.table(tables, "api_replies"))
    got = {r.request_id: (r.outcome, r.reason, r.status_code, r.body) for r in IP.fetch_rates(spark, tables).collect()}
    assert got == expected


def test_daily_ingestion_lands_and_acknowledges(spark, tmp_dir):
    requests, replies = _requests_and_replies(spark)
    receipts = IP.daily_ingestion_job(
        requests, replies, f"{tmp_dir}/landing", f"{tmp_dir}/failed", F.timestamp_micros(F.lit(1))
    ).collect()
    assert sorted(r.request_id for r in receipts) == [1, 6]
    landed = IP.read_landings(spark, f"{tmp_dir}/landing").collect()
    assert [(r.key, r.delivery_id) for r in landed] == [("exchange_rates_EUR_2024-01-01_to_2024-12-31.json", 6)]
    failed = {r.request_id: r.reason for r in spark.read.parquet(f"{tmp_dir}/failed").collect()}
    assert failed == {2: "timeout", 3: "http_status", 4: "not_json", 5: "no_reply", 7: "not_json"}
