"""Log stores: tables in day partitions, from which expired rows are dropped.

Retention works on whole days. Partitions that have expired leave the table without
being read; only the day in which the limit falls is written anew, and the table moves
to it in one step. Folders that this process made are removed as well. Others are no longer
part of the table, and the storage's lifecycle rules remove them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesmith.functions.time import micros_of
from ratesmith.session import claim, discard, exists

DAY = "day"
#: The partition of rows without a time, older than any other.
_NO_TIME = "0001-01-01"
_DAY_MICROS = 86_400 * 1_000_000


def _day(time: Column) -> Column:
    """The UTC date of a time, as text."""
    return F.coalesce(F.date_from_unix_date(F.floor(F.unix_micros(time) / _DAY_MICROS).cast("int")).cast("string"), F.lit(_NO_TIME))


def append(rows: DataFrame, table: str, path: str, time_column: str) -> None:
    """Append rows to the log table ``table``, which is created in the folder ``path`` if it is new."""
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        if not exists(spark, path):
            claim(path)
        database = table.rpartition(".")[0]
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
        spark.sql(f"CREATE TABLE {table} ({columns}, {DAY} STRING) USING parquet PARTITIONED BY ({DAY}) LOCATION '{path}'")
    # Rebalanced by day, each day gets files of a good size, and a busy day several.
    dated = rows.withColumn(DAY, _day(F.col(time_column)))
    dated.hint("rebalance", DAY).write.insertInto(table)


def expire(spark: SparkSession, table: str, time_column: str, as_of: str, days: int) -> list[str]:
    """Drop all rows older than ``days`` days at the time ``as_of``, and those without a time.

    Returns the days whose partitions were dropped or written anew.
    """
    limit = micros_of(as_of) - days * _DAY_MICROS
    last_day = dt.date(1970, 1, 1) + dt.timedelta(days=limit // _DAY_MICROS)
    known = [row["partition"].partition("=")[2] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    expired = [day for day in known if day < str(last_day)]
    for day in expired:
        folder = _folder(spark, table, day)
        spark.sql(f"ALTER TABLE {table} DROP PARTITION ({DAY} = '{day}')")
        discard(spark, folder)
    if str(last_day) not in known or limit % _DAY_MICROS == 0:
        return expired

    whole = spark.table(table).where(F.col(DAY) == str(last_day))
    if whole.where(F.unix_micros(time_column) < limit).isEmpty():
        return expired
    replaced = _folder(spark, table, str(last_day))
    kept = claim(f"{replaced.rpartition('/')[0]}/kept-{last_day}-{uuid.uuid4().hex}")
    whole.where(F.unix_micros(time_column) >= limit).drop(DAY).write.parquet(kept)
    spark.sql(f"ALTER TABLE {table} PARTITION ({DAY} = '{last_day}') SET LOCATION '{kept}'")
    discard(spark, replaced)
    return [*expired, str(last_day)]


def _folder(spark: SparkSession, table: str, day: str) -> str:
    """Where the files of one day lie."""
    found = spark.sql(f"DESCRIBE TABLE EXTENDED {table} PARTITION ({DAY} = '{day}')").where("col_name = 'Location'").first()
    return found["data_type"].removeprefix("file:")
