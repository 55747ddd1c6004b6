"""Calling the rates service for real: one HTTP GET per planned request.

The call is the only per-row Python step in the library and stays small: a
``transport(url, timeout_s) -> (status_code, body)`` function run inside
``mapInPandas`` over the planned requests, spread over ``concurrency`` tasks.
Replies come out in the recorded-replies shape (``api_replies``), so the same
fetch decision (:func:`ratesmith.operators.ingest.fetch_rates`) applies to live
and replayed calls. Spark may rerun a task, so replies must be written before
anything reads them again (:func:`record_replies`).
"""

from __future__ import annotations

import datetime as _dt
import http.client
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from ratesmith.operators.ingest import TIMEOUT_MS

REPLY_SCHEMA = (
    "reply_id bigint, request_id bigint, fetched_at timestamp, status_code int, elapsed_ms int, body string"
)

#: Replies held in memory at once.
_GROUP = 64

Transport = Callable[[str, float], tuple[int, str]]


def _text(body: bytes) -> str:
    """The reply's text; empty, and so no JSON, if it is not valid UTF-8."""
    try:
        return body.decode("utf-8")
    except UnicodeDecodeError:
        return ""


def http_transport(url: str, timeout_s: float) -> tuple[int, str]:
    """GET ``url`` with the standard library; an HTTP error status still returns its body."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as reply:
            return reply.status, _text(reply.read())
    except urllib.error.HTTPError as err:
        return err.code, _text(err.read())
    except urllib.error.URLError as err:
        if isinstance(err.reason, TimeoutError):
            raise TimeoutError(str(err)) from err
        raise


def _caller(transport: Transport, timeout_s: float):
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups = (batch[k : k + _GROUP] for batch in batches for k in range(0, len(batch), _GROUP))
        for batch in groups:
            rows = []
            for request_id, url in zip(batch["request_id"], batch["url"]):
                fetched_at = _dt.datetime.now(_dt.timezone.utc)
                started = time.monotonic()
                try:
                    status, body = transport(url, timeout_s)
                except TimeoutError:
                    status, body = None, None
                    elapsed = int(timeout_s * 1000) + 1
                except (OSError, ValueError, http.client.HTTPException):
                    continue  # no reply at all, or no valid URL to call
                else:
                    elapsed = int((time.monotonic() - started) * 1000)
                if status is None:
                    rows.append((int(request_id), int(request_id), fetched_at, 0, elapsed, ""))
                else:
                    rows.append((int(request_id), int(request_id), fetched_at, int(status), elapsed, body))
            yield pd.DataFrame(
                rows, columns=["reply_id", "request_id", "fetched_at", "status_code", "elapsed_ms", "body"]
            )

    return call


def call_service(
    plan: DataFrame, transport: Transport = http_transport, concurrency: int = 8, timeout_s: float = TIMEOUT_MS / 1000
) -> DataFrame:
    """One call per planned request (``request_id``, ``url``), no retry; ``concurrency`` bounds parallel calls."""
    return plan.select("request_id", "url").repartition(concurrency).mapInPandas(
        _caller(transport, timeout_s), REPLY_SCHEMA
    )


def record_replies(replies: DataFrame, replies_dir: str) -> None:
    """Append the replies of one ingestion to the recorded-replies table."""
    replies.write.mode("append").parquet(replies_dir)
