"""Queries run on record: each leaves a row in the run registry and its result by id.

The registry and the stored results have the shape of the lake's ``query_runs`` and
``query_results`` tables, so the validator looks a run up there like any other.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratesmith.operators.validation import FAILED, SUCCEEDED
from ratesmith.session import table_path
from ratesmith.sources.lake import SCHEMAS


def result_rows(results: DataFrame, run_ids: list[str]) -> DataFrame:
    """Query results as stored rows: row 0 holds the column names, a null is an empty text.

    ``results`` names each row's run in its first column, ``run_``. For results small enough
    to be numbered in one task each, such as limited samples.
    """
    columns = results.columns[1:]
    cells = F.array(*[F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("")) for name in columns])
    place = F.row_number().over(Window.partitionBy("run_").orderBy(F.lit(1)))
    numbered = results.select(F.col("run_").alias("query_execution_id"), place.alias("row_index"), cells.alias("cells"))
    runs = results.sparkSession.createDataFrame([(x,) for x in run_ids], "query_execution_id string")
    return runs.select("*", F.lit(0).alias("row_index"), F.array(*map(F.lit, columns)).alias("cells")).unionByName(numbered)
