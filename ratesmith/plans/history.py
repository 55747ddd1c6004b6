"""The history of the rates in force, to reproduce figures as they were reported at any earlier time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesmith.operators import documents as D
from ratesmith.plans.reports import accepted_in_order
from ratesmith.plans.transform import ALL_DELIVERIES_SQL, checked_documents_sql
from ratesmith.session import fresh_dir
from ratesmith.sources.lake import read_table

ENTRY = ["base_currency", "target_currency", "date"]
SPAN_SCHEMA = "base_currency string, target_currency string, date string, from_us bigint, to_us bigint, rate double"
ARROW_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ENTRY] + [("from_us", pa.int64()), ("to_us", pa.int64()), ("rate", pa.float64())]
)
ROWS_PER_BATCH = 10_000
#: The end, in microseconds, of what still holds.
STILL = 2**63 - 1

# Reference SQL: the rate in force at every time at which a delivery of an entry begins or ends, equal neighbours merged.
RATE_HISTORY_SQL = checked_documents_sql(ALL_DELIVERIES_SQL) + """,
standing AS (SELECT doc_id, lead(landed_at) OVER (PARTITION BY source_key ORDER BY landed_at, delivery_id) AS until
             FROM checked WHERE reason IS NULL),
given AS (SELECT f.base_currency AS base, f.target_currency AS target, f.date, f.rate, f.landed_at, f.delivery_id, s.until
          FROM flat f JOIN standing s ON s.doc_id = f.doc_id WHERE f.rate IS NOT NULL AND NOT isnan(f.rate)),
times AS (SELECT base, target, date, landed_at AS t FROM given
          UNION SELECT base, target, date, until FROM given WHERE until IS NOT NULL),
force AS (SELECT t.base, t.target, t.date, t.t, arg_max(g.rate, (g.landed_at, g.delivery_id)) AS rate
          FROM times t LEFT JOIN given g ON g.base IS NOT DISTINCT FROM t.base AND g.target = t.target AND g.date = t.date
            AND g.landed_at <= t.t AND (g.until IS NULL OR g.until > t.t)
          GROUP BY ALL),
changes AS (SELECT * FROM force WINDOW w AS (PARTITION BY base, target, date ORDER BY t)
            QUALIFY row_number() OVER w = 1 OR rate IS DISTINCT FROM lag(rate) OVER w),
spans AS (SELECT *, lead(t) OVER (PARTITION BY base, target, date ORDER BY t) AS valid_to FROM changes)
SELECT base, target, date, t AS valid_from, valid_to, rate FROM spans WHERE rate IS NOT NULL
"""


def _pieces(deliveries: Iterable[tuple[int, int, float]]) -> Iterator[tuple[int, int, float]]:
    standing: list[tuple[int, float]] = []
    now, crowded = 0, 16
    for landed, until, rate in chain(deliveries, [(STILL, STILL, 0.0)]):
        while standing and now < landed:
            end, current = standing[-1]
            if end > now:
                start, now = now, min(end, landed)
                yield start, now, current
            if end <= now:
                standing.pop()
        now = landed
        standing.append((until, rate))
        # Deliveries that ended beneath one that still stands would pile up.
        if len(standing) > crowded:
            standing = [x for x in standing if x[0] > now]
            crowded = 2 * len(standing) + 16


def spans_in_force(deliveries: Iterable[tuple[int, int, float]]) -> Iterator[tuple[int, int, float]]:
    """The (from, to, rate) spans of one entry, from its deliveries (landed, until, rate) in landing order.

    The last delivery that stands at a time counts; when it ends, an earlier one that still
    stands does again. Neighbouring spans with the same rate are one. :data:`STILL` means no end.
    """
    span = None
    for start, end, rate in _pieces(deliveries):
        if span and span[1] == start and span[2] == rate:
            span = span[0], end, rate
        else:
            if span:
                yield span
            span = start, end, rate
    if span:
        yield span


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of every entry in a partition sorted by entry and landing; holds one entry's standing deliveries."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    entries = groupby(rows, key=lambda row: row[:3])
    found = (entry + span for entry, given in entries for span in spans_in_force(row[3:] for row in given))
    while chunk := list(islice(found, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(zip(*chunk), ARROW_SCHEMA)], schema=ARROW_SCHEMA)


def rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every rate that was ever in force per base, target and date, with the span in which it held.

    A document's accepted delivery stands until the next one of the same document lands. Among
    those that stand and give an entry a number, the latest counts. ``valid_to`` is exclusive, and
    null while the rate holds. The rates at time T are the rows with valid_from <= T < valid_to.
    """
    documents = accepted_in_order(spark, read_table(spark, tables_dir, "raw_objects"))
    rates = D.flatten_rates(documents, keep=("landed_at", "delivery_id", "next_at")).where("rate IS NOT NULL AND NOT isnan(rate)")
    until = F.coalesce(F.unix_micros("next_at"), F.lit(STILL)).alias("until")
    given = rates.select(*ENTRY, F.unix_micros("landed_at").alias("landed"), until, "rate", "delivery_id")
    in_order = given.repartition(*ENTRY).sortWithinPartitions(*ENTRY, "landed", "delivery_id").drop("delivery_id")
    spans = in_order.mapInArrow(_sweep, SPAN_SCHEMA)
    path = fresh_dir(spark, "rate_history")
    spans.select(
        *ENTRY, F.timestamp_micros("from_us").alias("valid_from"),
        F.when(F.col("to_us") < STILL, F.timestamp_micros("to_us")).alias("valid_to"), "rate",
    ).write.parquet(path)
    return spark.read.parquet(path)
