"""Strict parsing and flattening of raw rate documents.

A rate document is one JSON object ``{"base": ..., "rates": {day: {currency: rate}}}``;
other fields are ignored. A document is accepted when its body is exactly one
JSON object, ``rates`` (if present) is an object, every day value is an object
and every rate is a number or null. Otherwise the first failing check names the
reason: ``not_one_object``, ``rates_not_object``, ``day_not_object``,
``rate_not_number``. A key repeated inside one object keeps its last value.

Each document is one row, so parsing, checking and flattening run inside the
task that read it: the plan has no shuffle and both ``explode`` generators run
in the scan's stage. Extra parses that only explain a rejection are evaluated
lazily, for rejected documents only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratesmith.functions import json as J

RATES_TYPED = "struct<rates: map<string, map<string, double>>>"
RATES_AS_OBJECT = "struct<rates: map<string, string>>"
RATES_DAYS_AS_OBJECTS = "struct<rates: map<string, map<string, string>>>"
RATES_AS_VALUES = "struct<rates: map<string, map<string, variant>>>"
DAYS_AS_VALUES = "struct<rates: map<string, variant>>"

NOT_ONE_OBJECT = "not_one_object"
RATES_NOT_OBJECT = "rates_not_object"
DAY_NOT_OBJECT = "day_not_object"
RATE_NOT_NUMBER = "rate_not_number"


EMPTY_RATES = "map<string, map<string, double>>"


def _has_null_day(rates_map) -> "F.Column":
    return F.exists(F.map_values(rates_map), lambda d: d.isNull())


def _any_rate(rates_map, test) -> "F.Column":
    return F.exists(F.map_values(rates_map), lambda day: F.exists(F.map_values(J.dedupe_map(day)), test))


def _last_values(text) -> "F.Column":
    """The last value of each day and currency with its own JSON type; a day that is no object is null.

    Unlike a parse to numbers, this one is not put off by an earlier value of a repeated key.
    It is null where a day or a rate holds an object that itself repeats a key.
    """
    by_rate = J.dedupe_map(J.parse_typed(text, RATES_AS_VALUES)["rates"])
    by_day = J.dedupe_map(J.parse_typed(text, DAYS_AS_VALUES)["rates"])
    is_object = lambda value: F.schema_of_variant(value).startswith("OBJECT")
    as_rates = lambda _, value: F.when(is_object(value), F.try_variant_get(value, "$", "map<string, variant>"))
    return F.coalesce(by_rate, F.transform_values(by_day, as_rates))


def parse_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``accepted``, ``reason``, ``base`` and ``_rates`` to a frame of documents.

    ``_rates`` is ``map<string, map<string,double>>``: day to currency to rate,
    repeated day keys resolved (last wins; repeated currencies are resolved
    when flattening). It is null when the document is rejected and empty when
    the document has no rates. Other input columns pass through.
    """
    text = F.col(body)
    stage0 = docs.select("*", J.object_entries_array(text).alias("_objects"), J.syntax_ok(text).alias("_syntax_ok"))
    stage1 = stage0.select("*", J.single_element(F.col("_objects")).alias("_top"))
    one_object = F.col("_top").isNotNull() & F.coalesce(F.col("_syntax_ok"), F.lit(False))
    # Of repeated ``rates``, only the last is parsed.
    times = F.size(F.filter(F.map_keys("_top"), lambda key: key == "rates"))
    has_rates = F.coalesce(times > 0, F.lit(False))
    last_rates = F.concat(F.lit('{"rates":'), J.last_value(F.col("_top"), "rates"), F.lit("}"))
    rates_text = F.when(times > 1, last_rates).otherwise(text)
    stage2 = stage1.select(
        "*",
        one_object.alias("_one_object"),
        (one_object & has_rates).alias("_has_rates"),
        J.dedupe_map(F.when(one_object & has_rates, J.parse_typed(rates_text, RATES_TYPED)["rates"])).alias("_typed"),
    )
    # The parse to numbers fails on any value of another type, even one that a repeated key replaces,
    # and takes the strings "NaN" and "Infinity" for numbers. Only such documents are parsed again.
    typed = F.col("_typed")
    special = _any_rate(typed, lambda r: F.isnan(r) | (F.abs(r) == F.lit(float("inf"))))
    unsure = F.col("_has_rates") & (typed.isNull() | F.coalesce(special, F.lit(False)))
    stage3 = stage2.select(
        "*",
        unsure.alias("_unsure"),
        F.when(unsure, _last_values(rates_text)).alias("_exact"),
        F.when(unsure, J.parse_typed(rates_text, RATES_AS_OBJECT)["rates"]).alias("_as_object"),
        F.when(unsure, J.dedupe_map(J.parse_typed(rates_text, RATES_DAYS_AS_OBJECTS)["rates"])).alias("_days_as_objects"),
    )
    exact, days_as_objects = F.col("_exact"), F.col("_days_as_objects")
    not_a_number = _any_rate(exact, lambda r: ~F.schema_of_variant(r).rlike("^(BIGINT|DECIMAL|DOUBLE|VOID)"))
    reason = (
        F.when(~F.col("_one_object"), F.lit(NOT_ONE_OBJECT))
        .when(F.col("_unsure") & F.col("_as_object").isNull(), F.lit(RATES_NOT_OBJECT))
        .when(~F.col("_unsure") & F.coalesce(_has_null_day(typed), F.lit(False)), F.lit(DAY_NOT_OBJECT))
        .when(exact.isNotNull() & _has_null_day(exact), F.lit(DAY_NOT_OBJECT))
        .when(exact.isNotNull() & F.coalesce(not_a_number, F.lit(False)), F.lit(RATE_NOT_NUMBER))
        .when(F.col("_unsure") & exact.isNull() & (days_as_objects.isNull() | _has_null_day(days_as_objects)), F.lit(DAY_NOT_OBJECT))
        .when(F.col("_unsure") & exact.isNull(), F.lit(RATE_NOT_NUMBER))
    )
    stage4 = stage3.select("*", reason.alias("reason"))
    accepted = F.col("reason").isNull()
    numbers = F.transform_values(
        exact, lambda _, day: F.transform_values(day, lambda _, rate: F.try_variant_get(rate, "$", "double"))
    )
    result = stage4.select(
        "*",
        accepted.alias("accepted"),
        F.when(accepted, J.scalar_text(text, F.col("_top"), "base")).alias("base"),
        F.when(accepted, F.coalesce(numbers, typed, F.create_map().cast(EMPTY_RATES))).alias("_rates"),
    )
    parsed = result.drop(
        "_objects", "_top", "_syntax_ok", "_one_object", "_has_rates", "_typed", "_unsure", "_exact", "_as_object",
        "_days_as_objects",
    )
    # Parse counts as observed metrics. The observation point also keeps Catalyst
    # from copying the parse expressions into filters on ``accepted`` further up,
    # which would evaluate every parse again for each reference.
    return parsed.observe(
        f"rate_documents_{uuid.uuid4().hex[:12]}",
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("accepted")).alias("accepted"),
    )


def entry_count(rates) -> "F.Column":
    """Distinct (day, currency) entries of a parsed rates map."""
    return F.aggregate(F.map_values(rates), F.lit(0).cast("bigint"), lambda acc, d: acc + J.distinct_key_count(d))


def document_report(parsed: DataFrame) -> DataFrame:
    """Per document: accepted, reason, base, distinct day count and distinct (day, currency) count."""
    rates = F.col("_rates")
    return parsed.select(
        "*",
        F.when(F.col("accepted"), F.size(rates)).cast("int").alias("n_days"),
        F.when(F.col("accepted"), entry_count(rates)).alias("n_entries"),
    )


def _explode_entries(days: DataFrame, keep: tuple[str, ...], outer: bool) -> DataFrame:
    explode = F.explode_outer if outer else F.explode
    by_day = days.select(*keep, "base", explode("_rates").alias("date", "_day"))
    return by_day.select(
        *keep, "base", "date", explode(J.dedupe_map(F.col("_day"))).alias("target_currency", "rate")
    ).select(
        *keep,
        F.col("base").alias("base_currency"),
        "target_currency",
        F.col("rate").cast("double").alias("rate"),
        "date",
    )


def flatten_rates(parsed: DataFrame, keep: tuple[str, ...] = ("source_key",)) -> DataFrame:
    """One row per (day, currency) entry of every accepted document.

    ``base_currency`` is the document's base, ``target_currency`` the currency,
    ``rate`` the number (null and NaN kept), ``date`` the day text. Empty maps
    give no rows; nothing is trimmed, re-cased or deduplicated across documents.
    Two map ``explode``s run inside the scan's stage.
    """
    return _explode_entries(parsed.filter(F.col("accepted")), keep, outer=False)


def flatten_with_tombstones(parsed: DataFrame, keep: tuple[str, ...] = ("source_key",)) -> DataFrame:
    """Like :func:`flatten_rates`, plus one all-null row (date null) for each
    accepted document without any entry, so that loading it clears its unit."""
    accepted = parsed.filter(F.col("accepted"))
    no_entries = entry_count(F.col("_rates")) == 0
    emptied = accepted.withColumn(
        "_rates", F.when(no_entries, F.create_map().cast(EMPTY_RATES)).otherwise(F.col("_rates"))
    )
    rows = _explode_entries(emptied, keep, outer=True)
    return rows.filter(F.col("target_currency").isNotNull() | F.col("date").isNull())


RATE_TABLE_COLUMNS = ("base_currency", "target_currency", "rate", "date")


def conform_rates(flat: DataFrame) -> DataFrame:
    """The rate table's fixed names, types and column order."""
    return flat.select(
        F.col("base_currency").cast("string"),
        F.col("target_currency").cast("string"),
        F.col("rate").cast("double"),
        F.col("date").cast("string"),
    )
