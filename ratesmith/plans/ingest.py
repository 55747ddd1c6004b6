"""The ingestion jobs: plan, fetch (replayed from recorded replies), land, acknowledge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesmith.operators import ingest as I
from ratesmith.operators.raw_zone import current_objects
from ratesmith.session import fresh_dir
from ratesmith.sources.lake import SCHEMAS, read_table

# Reference SQL: URL and landing key per request (form encoding: space as '+').
PLAN_REQUESTS_SQL = """
SELECT request_id,
       api_root || '/' || start_date || '..' || end_date || '?base=' || replace(url_encode(base_currency), '%20', '+') AS url,
       'exchange_rates_' || base_currency || '_' || start_date || '_to_' || end_date || '.json' AS key
FROM rate_requests
"""

# Reference SQL (shared part): each request's counted reply and fetch verdict.
_FETCHED_SQL = """
WITH c AS (SELECT DISTINCT ON (request_id) * FROM api_replies ORDER BY request_id, fetched_at DESC, reply_id DESC),
d AS (SELECT q.*, c.reply_id, c.status_code, c.body,
             CASE WHEN c.reply_id IS NULL THEN 'no_reply'
                  WHEN c.elapsed_ms > 30000 THEN 'timeout'
                  WHEN c.status_code >= 400 THEN 'http_status'
                  WHEN NOT json_valid(c.body) THEN 'not_json' END AS reason
      FROM rate_requests q LEFT JOIN c USING (request_id))
"""

# Reference SQL: the outcome of every request's fetch.
FETCH_RATES_SQL = _FETCHED_SQL + """
SELECT request_id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'error' END AS outcome, reason, status_code,
       CASE WHEN reason IS NULL THEN body END AS body
FROM d
"""

# Reference SQL: a receipt per fetched request.
INGESTION_RECEIPTS_SQL = _FETCHED_SQL + """
SELECT request_id, 'ok' AS status,
       'exchange_rates_' || base_currency || '_' || start_date || '_to_' || end_date || '.json' AS key,
       start_date, end_date, base_currency AS base
FROM d WHERE reason IS NULL
"""

# Reference SQL: the object landed under each key (latest request wins).
LAND_RAW_SQL = _FETCHED_SQL + """
SELECT DISTINCT ON (key) key, body, start_date, end_date, base_currency, 'rates-api' AS source, request_id
FROM (SELECT *, 'exchange_rates_' || base_currency || '_' || start_date || '_to_' || end_date || '.json' AS key
      FROM d WHERE reason IS NULL)
ORDER BY key, requested_at DESC, request_id DESC
"""


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "rate_requests"), read_table(spark, tables_dir, "api_replies")


def plan_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rate request, the service URL and the landing key."""
    requests, _ = _inputs(spark, tables_dir)
    return I.plan_requests(requests)


def fetch_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, the outcome of its one call to the rates service."""
    requests, replies = _inputs(spark, tables_dir)
    return I.fetch_rates(requests, replies)


def write_landings(landed: DataFrame, landing_dir: str, landed_at) -> None:
    """Append landed objects to the landing area as deliveries of the raw zone.

    The raw zone is a delivery history; a later delivery of a key replaces the
    earlier object for every reader (see :mod:`ratesmith.operators.raw_zone`).
    """
    I.as_deliveries(landed, landed_at).write.mode("append").parquet(landing_dir)


def read_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every delivery in a landing area, replaced ones included."""
    return spark.read.schema(SCHEMAS["raw_objects"]).parquet(landing_dir)


def read_landings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The objects in a landing area: the newest delivery of each key."""
    history = read_history(spark, landing_dir)
    return current_objects(history, history.columns)


def land_raw(spark: SparkSession, tables_dir: str, source: str = I.DEFAULT_SOURCE) -> DataFrame:
    """Land each fetched document under its key with its metadata; return the landed objects."""
    requests, replies = _inputs(spark, tables_dir)
    landed = I.land_raw(I.fetched_documents(requests, replies), source)
    landing_dir = fresh_dir(spark, "landing")
    write_landings(landed, landing_dir, F.current_timestamp())
    stored = read_landings(spark, landing_dir)
    return stored.select(
        "key", "body", "start_date", "end_date", "base_currency", "source", F.col("delivery_id").alias("request_id")
    )


def ingestion_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A receipt for every request whose document was fetched and landed."""
    requests, replies = _inputs(spark, tables_dir)
    return I.ingestion_receipts(I.fetched_documents(requests, replies))


def daily_ingestion_job(
    requests: DataFrame,
    replies: DataFrame,
    landing_dir: str,
    failures_dir: str,
    landed_at,
    source: str = I.DEFAULT_SOURCE,
) -> DataFrame:
    """Plan, fetch, land and acknowledge every request at once.

    Failed requests are written with their reason and do not stop the others.
    Returns the receipts.
    """
    outcomes = I.fetch_rates(requests, replies).persist()
    try:
        plan = I.plan_requests(requests)
        outcomes.filter(F.col("outcome") != I.OK).join(plan, "request_id").select(
            "request_id", "url", "key", "reason", "status_code"
        ).write.mode("append").parquet(failures_dir)
        ok = outcomes.filter(F.col("outcome") == I.OK).select("request_id", "body")
        fetched = requests.join(ok, "request_id").select(
            "request_id",
            "requested_at",
            "start_date",
            "end_date",
            "base_currency",
            I.landing_key(F.col("base_currency"), F.col("start_date"), F.col("end_date")).alias("key"),
            "body",
        )
        write_landings(I.land_raw(fetched, source), landing_dir, landed_at)
        return I.ingestion_receipts(fetched)
    finally:
        outcomes.unpersist()


def daily_ingestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled ingestion over all rate requests, returning receipts."""
    requests, replies = _inputs(spark, tables_dir)
    run = fresh_dir(spark, "ingestion")
    return daily_ingestion_job(requests, replies, f"{run}/landing", f"{run}/failed_requests", F.current_timestamp())
