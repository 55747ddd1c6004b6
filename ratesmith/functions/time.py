"""Epoch-aligned periods: ``[kP, (k+1)P)`` seconds from the Unix epoch, UTC.

Computed from microseconds with exact integer arithmetic, so the result does
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def period_index(ts: Column, period_s) -> Column:
    """Index ``k`` of the ``period_s``-second period holding ``ts`` (floor division)."""
    micros = F.unix_micros(ts)
    step = _as_column(period_s).cast("bigint") * F.lit(1_000_000)
    return ((micros - F.pmod(micros, step)) / step).cast("bigint")


def period_start(index: Column, period_s) -> Column:
    """Start timestamp of period ``index``."""
    return F.timestamp_seconds(index * _as_column(period_s).cast("bigint"))


def real_date(text: Column) -> Column:
    """The date that a text names as YYYY-MM-DD, null if it is written otherwise or does not exist."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def micros_of(ts_text: str) -> int:
    """Microseconds since the epoch of an ISO-8601 UTC time such as ``2026-03-01T00:00:00Z``."""
    from datetime import datetime, timezone

    parsed = datetime.fromisoformat(ts_text.replace("Z", "+00:00"))
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=timezone.utc)
    delta = parsed - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
