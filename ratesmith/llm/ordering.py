"""Running totals over a whole table in a global order, without gathering it in one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratesmith.llm.text import stored


def with_total_before(frame: DataFrame, order: list[Column], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows that come earlier in ``order``.

    Rows are dealt out by ranges of the order and summed within each range; only
    one sum for each range reaches the Spark driver. Rows equal in ``order`` come
    in any order. ``frame`` should be narrow, as it is written once.
    """
    dealt = frame.withColumn("amount_", amount.cast("long")).repartitionByRange(*order)
    dealt = stored(dealt.withColumn("range_", F.spark_partition_id()), "ranges")
    totals = dealt.groupBy("range_").agg(F.sum("amount_").alias("total")).orderBy("range_").toArrow()
    sums = np.cumsum(totals["total"].fill_null(0).to_numpy())
    # An Arrow table needs no further Python processes on the executors, as a list of rows would.
    bases = pa.table({"range_": totals["range_"], "base_": np.concatenate(([0], sums))[: len(totals)].astype(np.int64)})
    before = Window.partitionBy("range_").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    starts = frame.sparkSession.createDataFrame(bases)
    summed = dealt.withColumn(name, F.coalesce(F.sum("amount_").over(before), F.lit(0)))
    summed = summed.join(F.broadcast(starts), "range_").withColumn(name, F.col(name) + F.col("base_"))
    return summed.select(*frame.columns, name)
