"""Packing tokenised documents into sequences of one length with hardly any padding.

A document gives whole windows of its own and a rest shorter than a window. All rests
are packed by their lengths alone: every way to fill a window with two or three lengths
is a column, and non-negative least squares finds how often to use each so that together
they use up the histogram of lengths. The counts are rounded, and what they leave is packed
greedily: first by any filling that its lengths still allow, then one rest after the other,
cut wherever a sequence is full. Only the last sequence of all can have padding.

The histogram and the fillings do not grow with the corpus. Tasks number the rests of each
length, and a rest's number tells its place, so no task sees more than its own documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratesmith.llm import text
from ratesmith.llm.token_files import token_coder

#: Fitting stops after so many steps; later ones hardly change the counts.
_STEPS = 300
#: Whole windows are numbered within their task, above all sequences of rests.
_TASK_BITS = _LENGTH_BITS = 40
_TOKENISED = "part int, ids binary, rest int, number bigint, windows_before bigint"
_PIECE = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


class Plan(NamedTuple):
    """Where rests go: by length and number into fillings, later numbers one after the other.

    ``keys`` are ascending (length, first number) pairs in one integer each; the rests from there
    on fill the sequences from ``sequences`` on, each at ``offsets``. Per length, ``planned`` rests
    have such a place and the next one begins at token ``tape`` of the sequences from ``first_cut`` on.
    """

    window: int
    keys: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray
    planned: np.ndarray
    tape: np.ndarray
    first_cut: int


def fillings(window: int) -> np.ndarray:
    """All ways to fill a window with two or three lengths, longest first; 0 stands for no third."""
    second, third = np.meshgrid(np.arange(1, window), np.arange(window), indexing="ij")
    found = np.stack([window - second - third, second, third], axis=-1).reshape(-1, 3)
    return found[(found[:, 0] >= found[:, 1]) & (found[:, 1] >= found[:, 2])]


def repeat_counts(histogram: np.ndarray, ways: np.ndarray, steps: int = _STEPS) -> np.ndarray:
    """How often to use each filling: non-negative least squares by multiplicative steps.

    Every step moves each count by the ratio of the wanted to the reached number of its
    lengths, which lowers the squared error and never makes a count negative.
    """
    wanted = histogram.astype(float)
    wanted[0] = 0
    goal, counts = wanted[ways].sum(1), np.full(len(ways), wanted.sum() / max(1, len(ways)))
    for _ in range(steps):
        reached = np.bincount(ways.ravel(), np.repeat(counts, 3), len(histogram))
        reached[0] = 0
        counts *= goal / np.maximum(reached[ways].sum(1), 1e-300)
    return counts


def make_plan(histogram: np.ndarray) -> Plan:
    """Pack rests of which there are ``histogram[length]``; the window is the histogram's size."""
    window, left = len(histogram), histogram.astype(np.int64)
    left[0] = 0
    ways = fillings(window)
    ways = ways[(left[ways] > 0).sum(1) == (ways > 0).sum(1)]
    # Rounding the running sum keeps the total of neighbouring fillings, most of which count less than one.
    rounded = np.diff(np.floor(np.cumsum(repeat_counts(left, ways)) + 0.5), prepend=0).astype(np.int64)
    left, used, entries, sequence = left.tolist(), [0] * window, [], 0
    for limits in (rounded, np.full(len(ways), np.iinfo(np.int64).max)):
        at = np.flatnonzero(limits)
        for limit, way in zip(limits[at].tolist(), ways[at].tolist(), strict=True):
            way = [length for length in way if length]
            times = min(limit, *(left[length] // way.count(length) for length in way))
            if times:
                offset = 0
                for length in way:
                    entries.append((length << _LENGTH_BITS | used[length], sequence, offset))
                    used[length] += times
                    left[length] -= times
                    offset += length
                sequence += times
    keys, sequences, offsets = np.array(sorted(entries), np.int64).reshape(-1, 3).T
    tokens = (np.array(left, np.int64) * np.arange(window))[::-1]
    return Plan(window, keys, sequences, offsets, np.array(used), (np.cumsum(tokens) - tokens)[::-1], sequence)


def rest_places(plan: Plan, length: int, number: int) -> list[tuple[int, int, int]]:
    """The pieces of the rest with this number among those of its length: size, sequence and offset of each."""
    if number < plan.planned[length]:
        key = length << _LENGTH_BITS | number
        at = int(np.searchsorted(plan.keys, key, side="right")) - 1
        return [(length, int(plan.sequences[at]) + key - int(plan.keys[at]), int(plan.offsets[at]))]
    start = int(plan.tape[length]) + (number - int(plan.planned[length])) * length
    sequence, offset = plan.first_cut + start // plan.window, start % plan.window
    here = min(length, plan.window - offset)
    return [(here, sequence, offset), *([(length - here, sequence + 1, 0)] if here < length else [])]


def tokenised(documents: DataFrame, tokenizer_file: str, window: int, end_id: int) -> DataFrame:
    """Columns doc_id, its ``ids`` and their ``rest`` beyond whole windows, numbered within each task.

    ``number`` counts earlier rests of the same length in the task ``part``, ``windows_before``
    the whole windows of earlier documents. A null text counts as empty.
    """
    schema = T.StructType([documents.schema["doc_id"], *T.StructType.fromDDL(_TOKENISED)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = token_coder(tokenizer_file), TaskContext.get().partitionId()
        seen, windows = np.zeros(window, np.int64), 0
        for batch in text.slices(batches, 1):
            ids, rests, numbers, before = [], [], [], []
            for found in coder.encode([x or "" for x in batch.column(1).to_pylist()]):
                ids.append(np.append(found, end_id).astype("<u4").tobytes())
                whole, rest = divmod(len(found) + 1, window)
                rests.append(rest)
                numbers.append(seen[rest])
                before.append(windows)
                seen[rest] += 1
                windows += whole
            columns = [[part] * len(ids), ids, rests, numbers, before]
            columns = [pa.array(x, y) for x, y in zip(columns, (pa.int32(), pa.binary(), pa.int32(), pa.int64(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    return documents.select("doc_id", "text").mapInArrow(encode, schema)


def placed(tokens: DataFrame, plan: Plan) -> DataFrame:
    """One row for each piece of the documents in ``tokens``, whose numbers hold for all tasks together."""
    schema = T.StructType([tokens.schema["doc_id"], *T.StructType.fromDDL(_PIECE)])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches, 1):
            rows, pieces = [], []
            parts, contents, rests, numbers, before = (column.to_pylist() for column in batch.columns[1:])
            for row, ids in enumerate(contents):
                size, start = len(ids) // 4, 0
                first = (parts[row] + 1 << _TASK_BITS) + before[row]
                places = [(plan.window, first + k, 0) for k in range(size // plan.window)]
                if rests[row]:
                    places += rest_places(plan, rests[row], numbers[row])
                for length, sequence, offset in places:
                    checksum = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    pieces.append((start, length, checksum, size, sequence, offset))
                    start += length
                rows += [row] * len(places)
            columns = [pa.array(x, pa.int64()) for x in np.array(pieces, np.int64).reshape(-1, 6).T]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns], names=schema.names)

    return tokens.select("doc_id", "part", "ids", "rest", "number", "windows_before").mapInArrow(place, schema)


def pack(documents: DataFrame, tokenizer_file: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack all documents (doc_id, text), each ended by ``end_id``, into sequences of ``window`` tokens.

    Returns a row for each piece: doc_id, start (tokens of the document before it), length,
    ids_crc32 (of its ids as little-endian 32-bit integers), doc_tokens, sequence_id and offset
    (its place there). Null and empty texts are one end id. Repeated rows are packed each time.
    No documents give no rows.
    """
    tokens = text.stored(tokenised(documents, tokenizer_file, window, end_id), "tokenised")
    counted = text.stored(tokens.groupBy("part", "rest").agg(F.count("*").alias("rests")), "rest-counts")
    histogram = np.zeros(window, np.int64)
    for row in counted.groupBy("rest").agg(F.sum("rests").alias("rests")).collect():
        histogram[row["rest"]] = row["rests"]
    earlier = F.sum("rests").over(Window.partitionBy("rest").orderBy("part")) - F.col("rests")
    numbered = tokens.join(counted.select("part", "rest", earlier.alias("earlier")), ["part", "rest"])
    return placed(numbered.withColumn("number", F.col("number") + F.col("earlier")), make_plan(histogram))
