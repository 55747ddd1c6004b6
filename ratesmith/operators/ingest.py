"""Ingestion: plan the calls, fetch the documents, land them and acknowledge.

The rates service is reached through recorded replies (``api_replies``): a
request's fetch is decided by its counted reply, the one with the latest
``fetched_at`` (ties: larger ``reply_id``); exact repeated replies count once.
A fetch is ``ok`` when that reply arrived within the time limit, has a status
below 400 and a body that is exactly one JSON value. There is no retry.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratesmith.functions.json import is_one_json_value
from ratesmith.functions.text import form_encode

TIMEOUT_MS = 30000
DEFAULT_SOURCE = "rates-api"
OK = "ok"


def landing_key(base: Column, start: Column, end: Column) -> Column:
    """``exchange_rates_{base}_{start}_to_{end}.json`` with the values as stored."""
    return F.concat(F.lit("exchange_rates_"), base, F.lit("_"), start, F.lit("_to_"), end, F.lit(".json"))


def request_url(api_root: Column, base: Column, start: Column, end: Column) -> Column:
    """``{api_root}/{start}..{end}?base={base}``, the base form-encoded, nothing trimmed."""
    return F.concat(api_root, F.lit("/"), start, F.lit(".."), end, F.lit("?base="), form_encode(base))


def plan_requests(requests: DataFrame) -> DataFrame:
    """Per request: the service URL to call and the key its raw document lands under."""
    return requests.select(
        "request_id",
        request_url(F.col("api_root"), F.col("base_currency"), F.col("start_date"), F.col("end_date")).alias("url"),
        landing_key(F.col("base_currency"), F.col("start_date"), F.col("end_date")).alias("key"),
    )


def counted_replies(replies: DataFrame) -> DataFrame:
    """The reply that decides each request: latest ``fetched_at``, ties larger ``reply_id``.

    ``max_by`` aggregates partially, so a request with many replies shuffles one
    row per input partition.
    """
    pick = F.max_by(
        F.struct("reply_id", "status_code", "elapsed_ms", "body"), F.struct("fetched_at", "reply_id")
    )
    return replies.groupBy("request_id").agg(pick.alias("r")).select(
        "request_id", "r.reply_id", "r.status_code", "r.elapsed_ms", "r.body"
    )


def fetch_rates(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Per request: ``ok`` or ``error`` with the reason, the status and the body when ok."""
    counted = counted_replies(replies)
    joined = requests.select("request_id").join(counted, "request_id", "left")
    reason = (
        F.when(F.col("reply_id").isNull(), F.lit("no_reply"))
        .when(F.col("elapsed_ms") > TIMEOUT_MS, F.lit("timeout"))
        .when(F.col("status_code") >= 400, F.lit("http_status"))
        .when(~is_one_json_value(F.col("body")), F.lit("not_json"))
    )
    # The observation point keeps filters on the outcome from re-parsing bodies.
    decided = joined.select("request_id", "status_code", "body", reason.alias("reason")).observe(
        f"rate_fetches_{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("reason").isNull()).alias("fetched"),
    )
    ok = F.col("reason").isNull()
    return decided.select(
        "request_id",
        F.when(ok, F.lit(OK)).otherwise(F.lit("error")).alias("outcome"),
        "reason",
        F.col("status_code").cast("int").alias("status_code"),
        F.when(ok, F.col("body")).alias("body"),
    )


def fetched_documents(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Successfully fetched requests with their metadata, key and body."""
    fetched = fetch_rates(requests, replies).filter(F.col("outcome") == OK).select("request_id", "body")
    return requests.join(fetched, "request_id").select(
        "request_id",
        "requested_at",
        "start_date",
        "end_date",
        "base_currency",
        landing_key(F.col("base_currency"), F.col("start_date"), F.col("end_date")).alias("key"),
        "body",
    )


def land_raw(fetched: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """One landed object per key: the latest request (``requested_at``, ties larger id) wins.

    A later write of a key replaces the earlier object, so only the winner stays.
    """
    pick = F.max_by(
        F.struct("request_id", "body", "start_date", "end_date", "base_currency"),
        F.struct("requested_at", "request_id"),
    )
    winners = fetched.groupBy("key").agg(pick.alias("w"))
    return winners.select(
        "key",
        "w.body",
        "w.start_date",
        "w.end_date",
        "w.base_currency",
        F.lit(source).alias("source"),
        "w.request_id",
    )


def ingestion_receipts(fetched: DataFrame) -> DataFrame:
    """A receipt for every fetched and landed request, overwritten keys included."""
    return fetched.select(
        "request_id",
        F.lit(OK).alias("status"),
        "key",
        "start_date",
        "end_date",
        F.col("base_currency").alias("base"),
    )


def as_deliveries(landed: DataFrame, landed_at: Column) -> DataFrame:
    """Landed objects in the raw zone's delivery shape; the request id names the delivery."""
    return landed.select(
        F.col("request_id").alias("delivery_id"),
        "key",
        "body",
        "start_date",
        "end_date",
        "base_currency",
        "source",
        landed_at.alias("landed_at"),
    )
