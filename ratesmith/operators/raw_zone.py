"""The raw zone as it currently stands, and the keys the transform selects.

``raw_objects`` is a delivery history: a later delivery of a key replaces the
earlier ones. The current object per key is the delivery with the latest
``landed_at`` (ties: larger ``delivery_id``).

The winner is picked with ``max_by`` in a ``groupBy``. Spark aggregates it
partially on the map side, so a key that was redelivered millions of times
sends one row per input partition through the shuffle, not all its deliveries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_SUFFIX = ".json"
OUTPUT_FOLDER = "exchange_rates/"
OUTPUT_FORMATS = ("parquet", "csv")


def is_json_key(key: Column) -> Column:
    """Keys the transform reads: ending in ``.json``, case-sensitive, at any depth."""
    return key.endswith(JSON_SUFFIX)


def current_objects(raw: DataFrame, columns: Sequence[str] = ("delivery_id", "landed_at")) -> DataFrame:
    """One row per key: the newest delivery's ``columns`` (plus ``key``)."""
    cols = [c for c in columns if c != "key"]
    order = F.struct("landed_at", "delivery_id")
    newest = F.max_by(F.struct(*cols), order)
    return raw.groupBy("key").agg(newest.alias("_newest")).select("key", *[F.col(f"_newest.{c}").alias(c) for c in cols])


def newest_delivery_per_key(raw: DataFrame) -> DataFrame:
    """Every key of the raw zone, whatever its suffix, with its surviving delivery."""
    return current_objects(raw, ["delivery_id", "landed_at"])


def current_json_objects(raw: DataFrame, columns: Sequence[str] = ("delivery_id", "landed_at")) -> DataFrame:
    """Current objects whose key ends in ``.json``; the key filter runs before the shuffle."""
    return current_objects(raw.filter(is_json_key(F.col("key"))), columns)


def list_raw_files(raw: DataFrame) -> DataFrame:
    """The raw documents the transform will process: current keys ending in ``.json``."""
    return current_json_objects(raw, ["delivery_id"])


def check_format(fmt: str) -> str:
    """Normalise an output format name; anything but csv or parquet is an error."""
    normalised = (fmt or "").lower()
    if normalised not in OUTPUT_FORMATS:
        raise ValueError(f"output format must be 'csv' or 'parquet', got {fmt!r}")
    return normalised


def output_key(key: Column, fmt: str) -> Column:
    """``exchange_rates/`` + the key's last ``/`` segment, every ``.json`` made ``.<fmt>``."""
    last_segment = F.substring_index(key, "/", -1)
    return F.concat(F.lit(OUTPUT_FOLDER), F.replace(last_segment, F.lit(JSON_SUFFIX), F.lit(f".{fmt}")))


def derive_output_key(files: DataFrame, fmt: str = "parquet") -> DataFrame:
    """For each listed raw document, the key of the processed file it becomes."""
    fmt = check_format(fmt)
    return files.select("key", output_key(F.col("key"), fmt).alias("output_key"))


def output_key_collisions(files: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Listed keys whose processed outputs would overwrite one another.

    Keys are counted per ``output_key`` (aggregated on the map side) and the
    shared output keys joined back; only listed (current, ``.json``) keys take
    part, one row each.
    """
    keyed = derive_output_key(files, fmt)
    counts = keyed.groupBy("output_key").agg(F.count("*").alias("n_keys")).filter(F.col("n_keys") >= 2)
    return keyed.join(counts, "output_key").select("output_key", "key", "n_keys")
