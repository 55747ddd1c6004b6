"""The rate table on storage: loads of source documents, of which the newest counts.

Each load appends its rows, so the number of files follows the amount of data and
not the number of documents. Every row names its source document, when that
delivery landed and which load wrote it. Readers take, for each source, the rows
of its newest delivery, so an older one that arrives late changes nothing, and a
delivery loaded again counts once. A source whose newest delivery has no rates is
one row without a date, which readers leave out.

The files lie in a numbered folder of the table. :func:`compact_rate_table` writes
what counts to the next one, which readers follow from the moment Spark has marked
it complete. Next to it the table lists the deliveries it has taken in, so that a
later run can tell what is new.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratesmith.functions.time import period_index
from ratesmith.operators.raw_zone import check_format
from ratesmith.session import claim, discard, exists, names_in

UNIT_COLUMN = "source_key"
DATA_SCHEMA = "base_currency string, target_currency string, rate double, date string"
STORED_SCHEMA = f"{DATA_SCHEMA}, {UNIT_COLUMN} string, landed_us bigint, delivery_id bigint, load_id string"
_VERSION = "struct(landed_us, delivery_id, load_id)"
_FOLDER = "rates-"
DELIVERY = [UNIT_COLUMN, "landed_at", "delivery_id"]
DELIVERY_SCHEMA = f"{UNIT_COLUMN} string, landed_at timestamp, delivery_id bigint"

# CSV dialect: header, commas, '"' quoting with '"' doubled inside, spaces kept,
# null as an empty field and the empty string as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}
# On read an unquoted empty field is null and a quoted one is the empty string.
# The null marker, written as in SQL, is half a surrogate pair, which no UTF-8 text can hold.
CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": "\\uD800",
    "emptyValue": "",
}


def current_files(spark: SparkSession, path: str) -> str:
    """The folder that holds the table's files: the last one that was written completely."""
    folders = [name for name in names_in(spark, path) if name.startswith(_FOLDER)]
    complete = [name for name in folders if exists(spark, f"{path}/{name}/_SUCCESS")]
    return f"{path}/{max(complete, default=_FOLDER + '00001')}"


def _write(units: DataFrame, folder: str, fmt: str) -> str:
    load_id = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    for name, kind in (("landed_at", "timestamp"), ("delivery_id", "bigint")):
        if name not in units.columns:
            units = units.withColumn(name, F.lit(None).cast(kind))
    landed = F.unix_micros("landed_at").alias("landed_us")
    rows = units.select(
        "base_currency", "target_currency", "rate", "date", UNIT_COLUMN, landed, "delivery_id", F.lit(load_id).alias("load_id")
    )
    if not exists(units.sparkSession, folder):
        claim(folder)
    writer = rows.write.mode("append")
    if fmt == "parquet":
        writer.option("compression", "snappy").parquet(folder)
    else:
        writer.options(**CSV_WRITE_OPTIONS).csv(folder)
    return load_id


def write_rate_units(units: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Append ``units``: the four rate columns with source_key, landed_at and delivery_id. Returns the load's id.

    Without the last two, the latest load of a source counts.
    Parquet is Snappy-compressed. CSV follows :data:`CSV_WRITE_OPTIONS`.
    """
    fmt = check_format(fmt)
    return _write(units, current_files(units.sparkSession, path), fmt)


def _stored(folder: str, fmt: str) -> str:
    """SQL for the rows of all loads in a folder."""
    options = ", ".join(f"'{name}' = '{value}'" for name, value in CSV_READ_OPTIONS.items())
    columns = ", ".join(f"CAST({name} AS {kind}) AS {name}" for name, kind in (x.split() for x in STORED_SCHEMA.split(", ")))
    return f"parquet.`{folder}`" if fmt == "parquet" else f"(SELECT {columns} FROM csv.`{folder}` WITH ({options}))"


def _current(folder: str, fmt: str) -> str:
    """SQL for the rows of each source's newest delivery among the loads in a folder."""
    source = _stored(folder, fmt)
    return (
        f"SELECT r.* FROM {source} r JOIN (SELECT {UNIT_COLUMN}, max({_VERSION}) AS newest FROM {source} "
        f"GROUP BY {UNIT_COLUMN}) n ON r.{UNIT_COLUMN} = n.{UNIT_COLUMN} "
        "AND struct(r.landed_us, r.delivery_id, r.load_id) <=> n.newest"
    )


def read_rate_units(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The rate table with ``source_key``: the rows of each source's newest delivery."""
    rows = spark.sql(_current(current_files(spark, path), check_format(fmt))).where("date IS NOT NULL")
    return rows.select(UNIT_COLUMN, "base_currency", "target_currency", "rate", "date")


def history_by_day(spark: SparkSession, path: str, load_id: str, fmt: str = "parquet") -> DataFrame:
    """When each delivery counted, if those of one load had been loaded day by day as they landed.

    Columns source_key, version, size (its rows), change (by which it altered the table's size), since and
    until: the UTC dates from which it counted and from which another one did. ``since`` is null for what
    earlier loads left, ``until`` for what still counts.
    """
    stored = spark.sql(f"SELECT * FROM {_stored(current_files(spark, path), check_format(fmt))}")
    landed = F.date_from_unix_date(period_index(F.timestamp_micros("landed_us"), 86_400).cast("int"))
    sizes = stored.groupBy(UNIT_COLUMN, F.expr(_VERSION).alias("version")).agg(F.count("date").alias("size"), F.first(landed).alias("day"))
    days = sizes.groupBy(UNIT_COLUMN, F.when(F.col("version.load_id") == load_id, F.col("day")).alias("since"))
    newest = days.agg(F.max(F.struct("version", "size")).alias("newest"))
    in_order = Window.partitionBy(UNIT_COLUMN).orderBy("since")
    counting = newest.withColumns({"newest": F.max("newest").over(in_order), "until": F.lead("since").over(in_order)})
    change = F.col("newest.size") - F.lag("newest.size", 1, 0).over(in_order)
    return counting.select(UNIT_COLUMN, "newest.version", "newest.size", change.alias("change"), "since", "until")


def first_rows(wanted: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """For each row of ``wanted`` (run_, source_key, version, size), ``size`` rates of that delivery with its ``run_``."""
    spark = wanted.sparkSession
    rows = spark.sql(f"SELECT *, {_VERSION} AS version FROM {_stored(current_files(spark, path), check_format(fmt))}")
    same = [F.col(f"r.{UNIT_COLUMN}") == F.col(f"w.{UNIT_COLUMN}"), F.col("r.version").eqNullSafe(F.col("w.version"))]
    most = wanted.groupBy(UNIT_COLUMN, "version").agg(F.max("size").alias("most"))
    kept = rows.where("date IS NOT NULL").alias("r").join(F.broadcast(most).alias("w"), same).select("r.*", "most")
    place = F.row_number().over(Window.partitionBy(UNIT_COLUMN, "version").orderBy("date", "target_currency"))
    kept = kept.withColumn("place_", place).where(F.col("place_") <= F.col("most"))
    found = kept.alias("r").join(F.broadcast(wanted).alias("w"), [*same, F.col("place_") <= F.col("w.size")])
    return found.select("run_", "base_currency", "target_currency", "rate", "date")


def register_rate_table(
    spark: SparkSession, path: str, fmt: str = "parquet", database: str = "fx", table: str = "rates"
) -> DataFrame:
    """Expose every unit under ``path`` as the four-column table ``database.table``.

    Creates the database if absent. The table is a view over the folder of files
    itself, so units written later show without registering again. A second view,
    ``<table>_by_source``, also names the source document of each row.
    """
    rows = f"FROM ({_current(current_files(spark, path), check_format(fmt))}) WHERE date IS NOT NULL"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, columns in ((table, ""), (f"{table}_by_source", f"{UNIT_COLUMN}, ")):
        select = f"SELECT {columns}base_currency, target_currency, rate, date {rows}"
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {select}")
    return spark.table(f"`{database}`.`{table}`")


def compact_rate_table(
    spark: SparkSession, path: str, fmt: str = "parquet", database: str | None = None, table: str = "rates"
) -> None:
    """Replace the table's files by few that hold only the rows that count.

    Readers of ``path`` move to the new files when these are complete, and readers of
    ``database.table``, if given, when its view is replaced. Each source stays replaceable,
    cleared ones too. The replaced files are removed if this process made their folder;
    others are left to the storage's lifecycle rules. Loads must not run meanwhile.
    """
    fmt = check_format(fmt)
    replaced = current_files(spark, path)
    # Rebalanced, the number of files follows the size of the data.
    rows = spark.sql(_current(replaced, fmt)).withColumn("landed_at", F.timestamp_micros("landed_us")).hint("rebalance")
    number = int(replaced.rsplit(_FOLDER, 1)[1])
    _write(rows, f"{path}/{_FOLDER}{number + 1:05d}", fmt)
    if database is not None:
        register_rate_table(spark, path, fmt, database, table)
    discard(spark, replaced)


def record_loaded(deliveries: DataFrame, path: str) -> None:
    """List deliveries (source_key, landed_at, delivery_id) as taken in, rejected ones included."""
    deliveries.select(*DELIVERY).write.mode("append").parquet(f"{path}/loaded")


def not_loaded(deliveries: DataFrame, path: str) -> DataFrame:
    """The ``deliveries`` that the table at ``path`` has not taken in yet."""
    spark = deliveries.sparkSession
    if not exists(spark, f"{path}/loaded/_SUCCESS"):
        return deliveries
    return deliveries.join(spark.read.schema(DELIVERY_SCHEMA).parquet(f"{path}/loaded"), DELIVERY, "left_anti")


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Append rejected deliveries with their reason to the quarantine area."""
    rejected.select("source_key", "delivery_id", "landed_at", "reason", "body").write.mode("append").parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined deliveries, each once even if a rerun appended it again."""
    return spark.read.parquet(path).dropDuplicates(["source_key", "delivery_id", "landed_at"])
