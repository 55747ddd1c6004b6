"""How the filters of a corpus interact, for every order in which they can run.

A filter that runs late finds fewer documents left to remove, so what it removes
says little about what it is worth. The audit reduces all documents to cells: how
many fail exactly the same filters. A recursive query then extends the empty order
by one unused filter at a time, joins the cells and reads off what the new filter
does after those before it. Its work depends on the number of filters and parts
of the corpus, not on the number of documents.

Null texts count as empty. Repeated rows count each time. A row without an id is
nobody's later copy. No documents give no rows.
"""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratesmith.llm import text

_CAPITALS = bytes(range(0x41, 0x5B))
_MARKS = b"#$%&*|"
_WITHIN_CHARACTERS = bytes(range(0x80, 0xC0))

SHORT, REPETITIVE, LOUD, MARKED, COPY = (1 << k for k in range(5))

#: One step of every order, with what its filter does there. ``{cells}`` has part and cells.
_STEPS_SQL = """
WITH RECURSIVE steps(part, filter_order, letter, step, applied, kept, removed, redundant, unique_fails, good_lost, toxic_lost) AS (
  SELECT part, '', '', 0, 0, 0L, 0L, 0L, 0L, 0L, 0L FROM {cells}
  UNION ALL
  SELECT part, filter_order || next.letter, next.letter, step + 1, applied | next.bit,
         aggregate(cells, 0L, (n, c) -> n + if(c.failed & (applied | next.bit) = 0, c.documents, 0L)),
         aggregate(cells, 0L, (n, c) -> n + if(c.failed & applied = 0 AND c.failed & next.bit <> 0, c.documents, 0L)),
         aggregate(cells, 0L, (n, c) -> n + if(c.failed & applied <> 0 AND c.failed & next.bit <> 0, c.documents, 0L)),
         aggregate(cells, 0L, (n, c) -> n + if(c.failed = next.bit, c.documents, 0L)),
         aggregate(cells, 0L, (n, c) -> n + if(c.failed & applied = 0 AND c.failed & next.bit <> 0, c.good, 0L)),
         aggregate(cells, 0L, (n, c) -> n + if(c.failed & applied = 0 AND c.failed & next.bit <> 0, c.toxic, 0L))
  FROM (
    SELECT s.part, s.filter_order, s.step, s.applied, c.cells,
           explode(filter({filters}, f -> f.bit & s.applied = 0)) AS next
    FROM steps s JOIN {cells} c ON s.part = c.part
  )
)
SELECT * FROM steps LIMIT ALL
"""


def _failures(column: pa.Array) -> list:
    """The bits of the text filters that each text fails, and the text's digest."""
    bits, digests = [], []
    for stretches in text.stretches(column):
        distinct, digest = set(), hashlib.sha256()
        words = characters = capitals = marks = 0
        for data in stretches:
            found = data.split()
            words += len(found)
            distinct.update(found)
            digest.update(data)
            characters += len(data.translate(None, _WITHIN_CHARACTERS))
            capitals += len(data) - len(data.translate(None, _CAPITALS))
            marks += len(data) - len(data.translate(None, _MARKS))
        bits.append(
            SHORT * (words < 200)
            | REPETITIVE * (100 * len(distinct) < 50 * words)
            | LOUD * (100 * capitals > 3 * characters)
            | MARKED * (marks > 0)
        )
        digests.append(digest.digest())
    return [bits, digests]


def failed_filters(documents: DataFrame, part: Column) -> DataFrame:
    """Columns doc_id, part and ``failed``: the filters that a document fails, as bits.

    In order of their bits these are: under 200 words; fewer distinct words than half
    of all; more than 3% capitals; one of the characters ``#$%&*|``; a text that a
    smaller doc_id has too. The first of equal texts is found by its digest, and
    documents meet it by their id, so texts with very many copies do not gather in one task.
    """
    found = text.with_columns(
        documents.select("doc_id", part.alias("part"), "text"), "text", [("failed", "int"), ("digest", "binary")], _failures, ["doc_id", "part"]
    )
    found = text.stored(found, "filter-failures")
    first = found.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    found = found.join(first.withColumn("first", F.lit(True)), ["doc_id", "digest"], "left")
    copy = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), COPY).otherwise(0)
    return found.select("doc_id", "part", F.col("failed").bitwiseOR(copy).alias("failed"))


def with_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``good`` and ``toxic``: 1 for documents that a label calls so, else 0."""
    marks = [F.max(F.when(F.col(name) == 1, 1).otherwise(0)).alias(mark) for name, mark in (("quality", "good"), ("toxic", "toxic"))]
    marked = documents.join(labels.groupBy("doc_id").agg(*marks), "doc_id", "left")
    return marked.withColumns({mark: F.coalesce(mark, F.lit(0)) for mark in ("good", "toxic")})


def interactions(documents: DataFrame, letters: str) -> DataFrame:
    """What each filter does at each step of every order, for rows with part, failed, good and toxic.

    The filter with bit ``1 << k`` has the k-th of ``letters``. One row for each part,
    ``filter_order`` (all orders of the letters) and ``step`` (from 1), with the number of
    documents that are kept after the step, removed in it, redundant (failing its filter
    but removed before), failing its filter only, and lost though good or toxic.
    ``shapley`` is what the step's filter removes, summed over all orders.
    """
    spark = documents.sparkSession
    counts = documents.groupBy("part", "failed").agg(
        F.count("*").alias("documents"), F.sum("good").cast("long").alias("good"), F.sum("toxic").cast("long").alias("toxic")
    )
    cells = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("cells"))
    view = f"filter_cells_{uuid.uuid4().hex}"
    text.stored(cells, "filter-cells").createTempView(view)
    filters = "array({})".format(", ".join(f"named_struct('letter', '{x}', 'bit', {1 << k})" for k, x in enumerate(letters)))
    steps = text.stored(spark.sql(_STEPS_SQL.format(cells=view, filters=filters)).where("step > 0"), "filter-steps")
    spark.catalog.dropTempView(view)

    orders = steps.where(F.col("step") == len(letters)).select("part", "filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    begun = steps.withColumnRenamed("filter_order", "begun")
    orders = orders.withColumn("begun", F.expr("left(filter_order, step)")).join(begun, ["part", "begun", "step"])
    whole = F.sum("removed").over(Window.partitionBy("part", "letter"))
    metrics = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    return orders.select("part", "filter_order", "step", *metrics, whole.alias("shapley"))
