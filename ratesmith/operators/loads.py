"""Loading rate documents into the rate table, unit by unit.

Two ways to decide what a load writes:

* :func:`unit_rows` of :func:`parsed_deliveries` (the transform job): the newest delivery per key is
  taken whatever it holds; a rejected newest delivery loads nothing and is
  quarantined.
* :func:`newest_accepted_units` (successive loads, batch or streaming): every
  delivery is checked, and per key the newest *accepted* delivery replaces the
  unit; a rejected delivery leaves the key's earlier rows.

Both give the rows to write, tombstones included (see
:mod:`ratesmith.sinks.rate_table`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratesmith.operators import documents as D
from ratesmith.operators.raw_zone import current_json_objects, is_json_key

DOC_COLUMNS = ("delivery_id", "landed_at", "body")


def current_documents(raw: DataFrame) -> DataFrame:
    """The newest delivery of every ``.json`` key, as documents keyed by ``source_key``."""
    return current_json_objects(raw, DOC_COLUMNS).withColumnRenamed("key", "source_key")


def parsed_current_documents(raw: DataFrame) -> DataFrame:
    """Current documents with the strict parse applied."""
    return D.parse_documents(current_documents(raw))


def newest_keys(raw: DataFrame) -> DataFrame:
    """Which delivery of each ``.json`` key is the newest: source_key, landed_at and delivery_id, without texts."""
    return current_json_objects(raw, ("delivery_id", "landed_at")).select(
        F.col("key").alias("source_key"), "landed_at", "delivery_id"
    )


def parsed_deliveries(raw: DataFrame, wanted: DataFrame) -> DataFrame:
    """The deliveries that ``wanted`` names, with the strict parse applied.

    Spark broadcasts ``wanted`` when it is small, so texts stay where they are read.
    """
    docs = raw.select(F.col("key").alias("source_key"), *DOC_COLUMNS)
    return D.parse_documents(docs.join(wanted, ["source_key", "landed_at", "delivery_id"], "left_semi"))


def unit_rows(parsed: DataFrame) -> DataFrame:
    """Rows to write for accepted documents: their entries, or one tombstone if none."""
    return D.flatten_with_tombstones(parsed, keep=("source_key", "landed_at", "delivery_id"))


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """Rejected documents with their reason, for the quarantine area."""
    return parsed.filter(~F.col("accepted")).select("source_key", "delivery_id", "landed_at", "reason", "body")


def check_deliveries(deliveries: DataFrame) -> DataFrame:
    """Every ``.json`` delivery with the strict parse applied, keyed by ``source_key``."""
    docs = deliveries.filter(is_json_key(F.col("key"))).select(
        F.col("key").alias("source_key"), "delivery_id", "landed_at", "body"
    )
    return D.parse_documents(docs)


def newest_accepted(checked: DataFrame, *parts: str) -> DataFrame:
    """Rows to write when checked deliveries are loaded in landing order, or each of the ``parts`` as a load of its own.

    Per key, ``max_by`` picks the newest accepted delivery and carries its parsed
    rates (not its raw text) through the shuffle, aggregating partially on the
    map side, so a key delivered many times sends one row per input partition.
    """
    winners = (
        checked.filter(F.col("accepted"))
        .groupBy("source_key", *parts)
        .agg(
            F.max_by(F.struct("landed_at", "delivery_id", "base", "_rates"), F.struct("landed_at", "delivery_id")).alias("w")
        )
        .select("source_key", F.lit(True).alias("accepted"), "w.landed_at", "w.delivery_id", "w.base", "w._rates")
    )
    return unit_rows(winners)


def newest_accepted_units(deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows to write, rejected deliveries) when ``deliveries`` are loaded in landing order."""
    checked = check_deliveries(deliveries)
    return newest_accepted(checked), rejected_documents(checked)
