"""Live calls to the rates service, through a made-up transport."""

from __future__ import annotations

import datetime as dt

from ratesmith.operators import ingest as I
from ratesmith.operators import service as S

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_live_calls_feed_the_fetch_decision(spark, tmp_dir):
    def fake_transport(url: str, timeout_s: float):
        # Replies made up for the test, chosen by the requested base currency.
        if url.endswith("base=EUR"):
            return 200, '{"base": "EUR", "rates": {"2024-01-02": {"USD": 1.1}}}'
        if url.endswith("base=GBP"):
            return 503, "<html>busy</html>"
        if url.endswith("base=JPY"):
            raise TimeoutError()
        raise ConnectionError("unreachable")

    requests = spark.createDataFrame(
        [(i, base, "2024-01-01", "2024-01-02", "https://rates.example.org/v1", T0)
         for i, base in enumerate(["EUR", "GBP", "JPY", "CHF"])],
        "request_id bigint, base_currency string, start_date string, end_date string, api_root string, "
        "requested_at timestamp",
    )
    replies = S.call_service(I.plan_requests(requests), fake_transport, concurrency=2)
    S.record_replies(replies, f"{tmp_dir}/replies")
    recorded = spark.read.schema(S.REPLY_SCHEMA).parquet(f"{tmp_dir}/replies")
    got = {r.request_id: (r.outcome, r.reason) for r in I.fetch_rates(requests, recorded).collect()}
    assert got == {0: ("ok", None), 1: ("error", "http_status"), 2: ("error", "timeout"), 3: ("error", "no_reply")}
