"""Document fingerprints by SimHash, and search for fingerprints that differ in few bits.

Each distinct term of a text, a pair of neighbouring words, votes on every bit of
the fingerprint with the bits of its hash; a term's weight grows slowly with its
count. Texts that share most of their terms get fingerprints that differ in few bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratesmith.llm import text

BITS = 128


def fingerprints(column: pa.Array) -> np.ndarray:
    """One row of ``BITS`` / 8 bytes for each text; equal texts have equal rows, texts without words zeros."""
    hashes, bounds = text.word_hashes(column, cased=True)
    pairs = text.mixed(hashes ^ np.concatenate((text.mixed(hashes[1:]), hashes[:1])))
    found = np.zeros((len(column), BITS // 8), np.uint8)
    for row, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        if start == end:
            continue
        terms, counts = np.unique(pairs[start : max(end - 1, start + 1)] if end - start > 1 else hashes[start:end], return_counts=True)
        weights = 1 + np.log(counts, dtype=np.float32)
        found[row] = np.packbits(weights @ _signs(terms) > weights.sum() / 2)
    return found


def _signs(terms: np.ndarray) -> np.ndarray:
    """The hash bits of each term, as 0 or 1."""
    lanes = np.stack([text.mixed(terms + np.uint64(lane)) for lane in range(BITS // 64)], axis=1)
    return np.unpackbits(lanes.view(np.uint8), axis=1).astype(np.float32)


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated cosine of two texts' weighted terms, 0 to 1, from the bits that differ."""
    differ = np.bitwise_count(one ^ other).sum(axis=1)
    return np.clip(np.cos(np.pi * differ / BITS), 0, 1)


def edited(content: str, following: str) -> str:
    """The text with its last third replaced by as many characters from the start of the following one."""
    size = len(content) // 3
    return content[: len(content) - size] + following[:size]


def _with_following(documents: DataFrame) -> DataFrame:
    """Deal ``id`` and ``text`` out by ranges of ids, each range sorted from large to small.

    At the end of each range stands a copy of the row that follows in the whole
    order, marked by ``copy``; the largest id follows the smallest. A null id counts
    as the smallest. Only one id for each range reaches the Spark driver.
    """
    key = F.coalesce(F.col("id").cast("long"), F.lit(-(2**63)))
    count = max(documents.rdd.getNumPartitions(), int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    steps = [k / count for k in range(1, count + 1)]
    tops = documents.agg(F.percentile_approx(key, steps, 100 * count)).first()[0]
    tops = np.unique(np.array([*(tops or [0]), documents.agg(F.max(key)).first()[0] or 0], np.int64))

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(tops, keys).astype(np.int32))

    rows = documents.withColumn("key", key).withColumn("range", range_of("key"))
    here = F.struct(F.col("range"), F.lit(False).alias("copy"))
    above = F.struct(((F.col("range") + 1) % len(tops)).alias("range"), F.lit(True).alias("copy"))
    places = F.when(F.col("key").isin(tops.tolist()), F.array(here, above)).otherwise(F.array(here))
    rows = rows.withColumn("place", F.explode(places)).select("id", "text", "key", "place.*")
    return rows.repartition(count, "range").sortWithinPartitions("range", "copy", F.desc("key"), "text")


def compare_with_edits(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and an edited form of it, to see how well likeness follows change.

    The edited form ends with the start of the next document by descending id, in
    place of the text's last third. Returns the id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next: the likeness to the
    edited form and to the next document. Null counts as an empty text. Rows that
    share an id follow each other by text.
    """
    source = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    schema = T.StructType([T.StructField(id_column, source.schema["id"].dataType)])
    for field in T.StructType.fromDDL(
        "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    ):
        schema.add(field)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in text.slices(batches, 1):
            table = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
            last = table.slice(table.num_rows - 1).to_batches()[0]
            contents, copies = table["text"].to_pylist(), table["copy"].to_numpy()
            at = np.flatnonzero(~copies[:-1])
            if not len(at):
                continue
            edits = [edited(contents[k], contents[k + 1]) for k in at]
            own = fingerprints(table["text"])
            new = fingerprints(pa.array(edits, pa.string()))
            yield pa.RecordBatch.from_arrays(
                [
                    table["id"].combine_chunks().take(pa.array(at)),
                    pa.array([len(contents[k]) for k in at], pa.int64()),
                    pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edits]),
                    pa.array([x.tobytes().hex() for x in own[at]]),
                    pa.array([x.tobytes().hex() for x in new]),
                    pa.array(likeness(own[at], new)),
                    pa.array(likeness(own[at], own[at + 1])),
                ],
                names=schema.names,
            )

    return _with_following(source).mapInArrow(compare, schema)


def within_radius(known: DataFrame, queries: DataFrame, radius: int = 8) -> DataFrame:
    """All fingerprints that differ from a queried one in at most ``radius`` bits.

    Both inputs have a column ``fingerprint``; repeated ones count once. The bits are
    cut into ``radius`` + 2 blocks. Fingerprints within the radius agree in at least
    two blocks, so one table for each pair of blocks, keyed by their bits, finds them
    all. Returns query, fingerprint and distance; null fingerprints match nothing.
    """
    edges = [round(k * BITS / (radius + 2)) for k in range(radius + 3)]

    def tables(frame: DataFrame, name: str) -> DataFrame:
        halves = [F.conv(F.substring("fingerprint", 16 * k + 1, 16), 16, -10).cast("long") for k in range(BITS // 64)]
        frame = frame.select("fingerprint").dropna().distinct().withColumn("halves", F.array(*halves))
        digits = F.concat(*(F.lpad(F.conv(F.substring("fingerprint", k, 8), 16, 2), 32, "0") for k in range(1, BITS // 4, 8)))
        blocks = [F.substring("digits", low + 1, high - low) for low, high in zip(edges, edges[1:])]
        keys = [F.concat(F.lit(f"{i}-{j}:"), blocks[i], blocks[j]) for i, j in combinations(range(radius + 2), 2)]
        frame = frame.withColumn("digits", digits).withColumn("key", F.explode(F.array(*keys)))
        return frame.select("key", F.col("fingerprint").alias(name), F.col("halves").alias(f"{name}_halves"))

    both = tables(queries, "query").join(tables(known, "fingerprint"), "key")
    distance = F.aggregate(
        F.zip_with("query_halves", "fingerprint_halves", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda a, b: a + b
    )
    return both.select("query", "fingerprint", distance.alias("distance")).where(F.col("distance") <= radius).distinct()
