"""The transform jobs: raw documents to the rate table.

Every job reads ``raw_objects`` from a tables folder. Jobs that write take an
output folder; the ``(spark, tables_dir)`` forms write under a fresh folder in
the session's shared checkpoint area and return what reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesmith.functions.time import micros_of
from ratesmith.operators import documents as D
from ratesmith.operators import loads as L
from ratesmith.operators.raw_zone import check_format
from ratesmith.session import exists, fresh_dir
from ratesmith.sinks import rate_table as T
from ratesmith.sources.lake import read_table


# Reference SQL (shared part): a set of .json documents checked strictly, repeated keys
# resolved to their last occurrence through json_each ids. ``documents`` yields
# (doc_id, source_key, delivery_id, landed_at, body).
def checked_documents_sql(documents: str) -> str:
    return f"""
WITH cur AS ({documents}),
obj AS (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS one_obj FROM cur),
top AS (SELECT o.doc_id, e.key, e.value, e.type, e.id
        FROM obj o, json_each(CASE WHEN o.one_obj THEN o.body ELSE '{{}}' END) e
        WHERE o.one_obj AND e.key IN ('base', 'rates')),
toplast AS (SELECT doc_id, key, arg_max(value, id) AS value, arg_max(type, id) AS type FROM top GROUP BY ALL),
days AS (SELECT t.doc_id, e.key AS date, e.value, e.type, e.id
         FROM toplast t, json_each(CASE WHEN t.key = 'rates' AND t.type = 'OBJECT' THEN t.value ELSE '{{}}' END) e
         WHERE t.key = 'rates' AND t.type = 'OBJECT'),
dayslast AS (SELECT doc_id, date, arg_max(value, id) AS value, arg_max(type, id) AS type FROM days GROUP BY ALL),
ents AS (SELECT d.doc_id, d.date, e.key AS target_currency, e.value, e.type, e.id
         FROM dayslast d, json_each(CASE WHEN d.type = 'OBJECT' THEN d.value ELSE '{{}}' END) e
         WHERE d.type = 'OBJECT'),
entslast AS (SELECT doc_id, date, target_currency, arg_max(value, id) AS value, arg_max(type, id) AS type
             FROM ents GROUP BY ALL),
bad_day AS (SELECT DISTINCT doc_id FROM dayslast WHERE type <> 'OBJECT'),
bad_rate AS (SELECT DISTINCT doc_id FROM entslast WHERE type NOT IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'NULL')),
checked AS (
  SELECT o.doc_id, o.source_key, o.delivery_id, o.landed_at,
         CASE WHEN NOT o.one_obj THEN 'not_one_object'
              WHEN r.type IS NOT NULL AND r.type <> 'OBJECT' THEN 'rates_not_object'
              WHEN bd.doc_id IS NOT NULL THEN 'day_not_object'
              WHEN br.doc_id IS NOT NULL THEN 'rate_not_number' END AS reason,
         CASE WHEN b.type = 'VARCHAR' THEN json_extract_string(b.value, '$')
              WHEN b.type = 'NULL' THEN NULL ELSE CAST(b.value AS VARCHAR) END AS base
  FROM obj o
  LEFT JOIN toplast r ON r.doc_id = o.doc_id AND r.key = 'rates'
  LEFT JOIN toplast b ON b.doc_id = o.doc_id AND b.key = 'base'
  LEFT JOIN bad_day bd ON bd.doc_id = o.doc_id
  LEFT JOIN bad_rate br ON br.doc_id = o.doc_id),
flat AS (
  SELECT c.doc_id, c.source_key, c.delivery_id, c.landed_at, c.base AS base_currency, x.target_currency,
         CASE WHEN x.type = 'NULL' THEN NULL ELSE CAST(CAST(x.value AS JSON) AS DOUBLE) END AS rate, x.date
  FROM checked c JOIN entslast x ON x.doc_id = c.doc_id WHERE c.reason IS NULL)
"""


_CURRENT_DOCUMENTS = """
SELECT key AS doc_id, key AS source_key, arg_max(delivery_id, (landed_at, delivery_id)) AS delivery_id,
       max(landed_at) AS landed_at, arg_max(body, (landed_at, delivery_id)) AS body
FROM raw_objects WHERE suffix(key, '.json') GROUP BY key
"""

ALL_DELIVERIES_SQL = """
SELECT CAST(delivery_id AS VARCHAR) AS doc_id, key AS source_key, delivery_id, landed_at, body
FROM raw_objects WHERE suffix(key, '.json')
"""

_CHECKED_DOCUMENTS_SQL = checked_documents_sql(_CURRENT_DOCUMENTS)

# Reference SQL: strict-parse verdict, base and size of every current document.
READ_DOCUMENTS_SQL = _CHECKED_DOCUMENTS_SQL + """
SELECT c.source_key, c.delivery_id, c.reason IS NULL AS accepted, c.reason,
       CASE WHEN c.reason IS NULL THEN c.base END AS base,
       CASE WHEN c.reason IS NULL THEN CAST(coalesce(nd.n, 0) AS INTEGER) END AS n_days,
       CASE WHEN c.reason IS NULL THEN CAST(coalesce(ne.n, 0) AS BIGINT) END AS n_entries
FROM checked c
LEFT JOIN (SELECT doc_id, count(*) AS n FROM dayslast GROUP BY 1) nd ON nd.doc_id = c.doc_id
LEFT JOIN (SELECT doc_id, count(*) AS n FROM entslast GROUP BY 1) ne ON ne.doc_id = c.doc_id
"""

# Reference SQL: rejected current documents with their reason.
QUARANTINE_BAD_DOCUMENTS_SQL = _CHECKED_DOCUMENTS_SQL + """
SELECT source_key, delivery_id, landed_at, reason FROM checked WHERE reason IS NOT NULL
"""

# Reference SQL: long rows of every accepted current document.
FLATTEN_RATES_SQL = _CHECKED_DOCUMENTS_SQL + """
SELECT source_key, base_currency, target_currency, rate, date FROM flat
"""

# Reference SQL: the four rate-table columns.
CONFORM_RATES_SQL = _CHECKED_DOCUMENTS_SQL + """
SELECT base_currency, target_currency, rate, date FROM flat
"""

# Reference SQL: rates given by two or more source documents for one (base, target, date).
OVERLAPPING_RATE_KEYS_SQL = _CHECKED_DOCUMENTS_SQL + """
SELECT base_currency, target_currency, date, CAST(count(DISTINCT source_key) AS BIGINT) AS n_sources,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT rate) AS BIGINT) AS n_rates
FROM flat GROUP BY ALL HAVING count(DISTINCT source_key) >= 2
"""


# Reference SQL: per key, the rows of its newest accepted delivery.
REPLACE_BY_SOURCE_SQL = checked_documents_sql(ALL_DELIVERIES_SQL) + """,
winner AS (SELECT source_key, arg_max(doc_id, (landed_at, delivery_id)) AS doc_id
           FROM checked WHERE reason IS NULL GROUP BY source_key)
SELECT f.source_key, f.base_currency, f.target_currency, f.rate, f.date
FROM flat f JOIN winner w ON w.doc_id = f.doc_id
"""


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_objects")


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current ``.json`` document: strict-parse verdict, base and size."""
    parsed = L.parsed_current_documents(_raw(spark, tables_dir))
    return D.document_report(parsed).select(
        "source_key", "delivery_id", "accepted", "reason", "base", "n_days", "n_entries"
    )


def quarantine_bad_documents(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write the rejected current documents with their reason to the quarantine area and return them."""
    rejected = L.rejected_documents(L.parsed_current_documents(_raw(spark, tables_dir)))
    quarantine_dir = quarantine_dir or fresh_dir(spark, "quarantine")
    T.write_quarantine(rejected, quarantine_dir)
    return T.read_quarantine(spark, quarantine_dir).select("source_key", "delivery_id", "landed_at", "reason")


def flatten_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long rows (source_key, base, target, rate, date) of every accepted current document."""
    return D.flatten_rates(L.parsed_current_documents(_raw(spark, tables_dir)))


def conform_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flattened rates with the rate table's names, types and column order."""
    return D.conform_rates(flatten_rates(spark, tables_dir))


def _write_and_read(spark: SparkSession, tables_dir: str, fmt: str, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or fresh_dir(spark, f"rates_{fmt}")
    T.write_rate_units(flatten_rates(spark, tables_dir), out_dir, fmt)
    return T.read_rate_units(spark, out_dir, fmt)


def write_parquet(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the conformed rates as Snappy Parquet, one unit per source, and read them back."""
    return _write_and_read(spark, tables_dir, "parquet", out_dir)


def write_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the conformed rates as CSV with a header, one unit per source, and read them back."""
    return _write_and_read(spark, tables_dir, "csv", out_dir)


def transform_all(
    spark: SparkSession,
    raw: DataFrame,
    table_dir: str,
    fmt: str,
    quarantine_dir: str,
) -> DataFrame:
    """The transform job: check, quarantine, flatten and load every current raw document that is new.

    The format is checked before any work. Documents that the table has taken in
    before are not read again. Accepted documents replace their own unit (an accepted
    document without entries clears it); rejected ones are quarantined and leave their
    unit alone. Returns the rate table after the run.
    """
    fmt = check_format(fmt)
    new = T.not_loaded(L.newest_keys(raw), table_dir).persist()
    parsed = L.parsed_deliveries(raw, new).persist()
    try:
        if not new.isEmpty() or not exists(spark, T.current_files(spark, table_dir)):
            T.write_quarantine(L.rejected_documents(parsed), quarantine_dir)
            T.write_rate_units(L.unit_rows(parsed), table_dir, fmt)
            T.record_loaded(new, table_dir)
    finally:
        parsed.unpersist()
        new.unpersist()
    return T.read_rate_units(spark, table_dir, fmt)


def transform_and_register(
    spark: SparkSession, tables_dir: str, fmt: str, database: str = "fx", table: str = "rates"
) -> DataFrame:
    """The transform job into a fresh table folder, leaving the table registered in the catalog
    in the format written. Returns the table read back with ``source_key``."""
    fmt = check_format(fmt)
    run = fresh_dir(spark, "transform")
    table_dir = f"{run}/exchange_rates"
    loaded = transform_all(spark, _raw(spark, tables_dir), table_dir, fmt, f"{run}/quarantine")
    T.register_rate_table(spark, table_dir, fmt, database, table)
    return loaded


def transform_all_parquet(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """The transform job with Parquet output."""
    return transform_and_register(spark, tables_dir, fmt)


def transform_all_csv(spark: SparkSession, tables_dir: str, fmt: str = "CSV") -> DataFrame:
    """The transform job with CSV output, the same rows as the Parquet run."""
    return transform_and_register(spark, tables_dir, fmt)


def register_rate_table(
    spark: SparkSession, tables_dir: str, database: str = "fx", table: str = "rates", fmt: str = "parquet"
) -> DataFrame:
    """Load the rate table, register it as ``database.table`` and read it through the catalog."""
    run = fresh_dir(spark, "catalog")
    table_dir = f"{run}/exchange_rates"
    transform_all(spark, _raw(spark, tables_dir), table_dir, fmt, f"{run}/quarantine")
    return T.register_rate_table(spark, table_dir, fmt, database, table)


def overlapping_rate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates given by two or more source documents for one (base, target, date).

    Grouping keys include nulls as their own group. ``n_rates`` counts distinct
    non-null rates, NaN once (Spark's NaN equals NaN in grouping and distinct).
    """
    flat = flatten_rates(spark, tables_dir)
    grouped = flat.groupBy("base_currency", "target_currency", "date").agg(
        F.countDistinct("source_key").alias("n_sources"),
        F.count("*").alias("n_rows"),
        F.countDistinct("rate").alias("n_rates"),
    )
    return grouped.filter(F.col("n_sources") >= 2).select(
        "base_currency", "target_currency", "date", "n_sources", "n_rows", "n_rates"
    )


def replace_by_source(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Idempotent load of the whole delivery history: per key the newest accepted delivery's rows."""
    run = fresh_dir(spark, "replace_by_source")
    table_dir = f"{run}/exchange_rates"
    return load_deliveries(spark, _raw(spark, tables_dir), table_dir, fmt, f"{run}/quarantine")


def load_deliveries(spark: SparkSession, deliveries: DataFrame, table_dir: str, fmt: str, quarantine_dir: str) -> DataFrame:
    """Apply a set of raw deliveries as one load: per key the newest accepted delivery
    replaces its unit; rejected deliveries are quarantined and change nothing.
    Loading the same deliveries again leaves the table unchanged."""
    fmt = check_format(fmt)
    checked = L.check_deliveries(deliveries).persist()
    try:
        T.write_quarantine(L.rejected_documents(checked), quarantine_dir)
        T.write_rate_units(L.newest_accepted(checked), table_dir, fmt)
    finally:
        checked.unpersist()
    return T.read_rate_units(spark, table_dir, fmt)


def compact_rate_table(
    spark: SparkSession, tables_dir: str, fmt: str = "parquet", before: str = "2026-02-01T00:00:00Z", database: str = "fx",
    table: str = "rates",
) -> DataFrame:
    """Load what landed before a time, compact the table, load the rest, and read it through the catalog.

    Compacting changes no row, so the time does not matter. Returns the rates with their source_key.
    """
    run, raw = fresh_dir(spark, "compaction"), _raw(spark, tables_dir)
    table_dir = f"{run}/exchange_rates"
    early = F.unix_micros("landed_at") < micros_of(before)
    load_deliveries(spark, raw.where(early), table_dir, fmt, f"{run}/quarantine")
    T.register_rate_table(spark, table_dir, fmt, database, table)
    T.compact_rate_table(spark, table_dir, fmt, database, table)
    load_deliveries(spark, raw.where(~early), table_dir, fmt, f"{run}/quarantine")
    return spark.table(f"`{database}`.`{table}_by_source`")


def sample_rates_of(table: DataFrame, n: int = 100, order_by: list[str] | None = None) -> DataFrame:
    """Any ``n`` rows of a rate table, all four columns, in no order.

    With ``order_by`` the sample is the first ``n`` rows in that order (a top-n
    sort, so fixed rows can be compared between runs).
    """
    rows = table.select(*D.RATE_TABLE_COLUMNS)
    if order_by:
        rows = rows.orderBy(*order_by)
    return rows.limit(n)


def sample_rates(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The smoke query over the rate table built from the raw zone."""
    return sample_rates_of(conform_rates(spark, tables_dir), n)
