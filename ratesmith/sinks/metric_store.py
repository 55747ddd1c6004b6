"""The metric store: datapoints from every publisher in one table.

A datapoint's id is derived from what it says and what it was made from, so
publishing the same one again does not count twice, and datapoints of different
calls or events stay apart however alike they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratesmith.sources.lake import DIMENSIONS

COLUMNS = ["point_id", "ts", "received_at", "namespace", "metric_name", "dimensions", "value", "unit"]


def as_points(datapoints: DataFrame, origin: Column, dimensions: dict[str, str]) -> DataFrame:
    """Datapoints in the metric store's shape.

    ``datapoints`` has ts, namespace, metric_name and value; ``origin`` names the call or
    event behind each, and ``dimensions`` maps dimension names to columns. The unit is
    ``Count`` unless there is a column for it. They count as received when they happened.
    """
    pairs = [F.struct(F.lit(name).alias("name"), F.col(column).alias("value")) for name, column in dimensions.items()]
    named = datapoints.withColumns(
        {"dimensions": F.array(*pairs).cast(DIMENSIONS), "unit": F.col("unit") if "unit" in datapoints.columns else F.lit("Count")}
    )
    said = ["namespace", "metric_name", F.to_json("dimensions"), F.unix_micros("ts"), "value"]
    named = named.withColumns({"point_id": F.xxhash64(*said, origin.cast("string")), "received_at": F.col("ts")})
    return named.select(*COLUMNS)


def publish(points: DataFrame, store: str) -> None:
    """Append datapoints to the metric store in the folder ``store``."""
    points.select(*COLUMNS).write.mode("append").parquet(store)
