"""Whole texts as byte arrays: words, their places and their hashes without a loop over words.

Operators that run Python read texts as Arrow arrays. The functions here find
words in a whole batch of texts at once with NumPy. Long batches are handled in
pieces of a few MB, cut between words, so memory stays bounded whatever the
length of a text.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ratesmith.session import discard, fresh_dir

#: Finding words takes about 45 times as much memory as the piece has bytes.
PIECE_BYTES = 1 << 19
_SLICE_ROWS = 2048
_FILTER_BITS = 22
_PART_ROWS = 100_000
#: About a megabyte of a text, up to the end of a word.
_STRETCH = re.compile(rb"(?s).{1,1048576}\S*")

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes of words: everything but space, tab and line ends.
WORD_BYTES = ~_SPACE
#: Bytes of plain words: letters and digits, and all bytes of characters outside ASCII.
PLAIN_BYTES = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])

_LOWER = np.arange(256)
_LOWER[0x41:0x5B] += 0x20
#: A random value for each byte; capital and small ASCII letters share theirs.
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BYTE_VALUES_CASED = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Piece(NamedTuple):
    """Part of a batch: bytes, where each row's part begins and ends in them, and which rows they are."""

    data: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray


class Words(NamedTuple):
    """Words in reading order: 64-bit hash, row, and first and last byte within the piece."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the n + 1 offsets of the rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_string())
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a batch into pieces of about ``limit`` bytes, between rows or else between words."""
    data, offsets = buffers(column)
    row, at, n = 0, int(offsets[0]), len(offsets) - 1
    while row < n:
        last = int(np.searchsorted(offsets, at + limit, side="right")) - 1
        if last > row or offsets[row + 1] - at <= limit:
            last = max(last, row + 1)
            bounds = np.concatenate(([at], offsets[row + 1 : last + 1]))
            yield Piece(data[at : bounds[-1]], bounds - at, np.arange(row, last))
            row, at = last, int(bounds[-1])
            continue
        end, stop = int(offsets[row + 1]), at + limit
        while stop < end and not _SPACE[data[stop]]:
            spaces = np.flatnonzero(_SPACE[data[stop : min(end, stop + 65536)]])
            stop = stop + int(spaces[0]) if len(spaces) else min(end, stop + 65536)
        yield Piece(data[at:stop], np.array([0, stop - at]), np.array([row]))
        row, at = (row + 1, stop) if stop == end else (row, stop)


def slices(batches: Iterator[pa.RecordBatch], column: int = 0, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a text column has at most ``limit`` bytes in each, or one row, and rows are not too many."""
    for batch in batches:
        offsets = buffers(batch.column(column))[1]
        row, n = 0, batch.num_rows
        while row < n:
            last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
            last = min(last, row + _SLICE_ROWS)
            yield batch.slice(row, last - row)
            row = last
        # Freed buffers go back to the system, as Spark keeps its Python processes.
        pa.default_memory_pool().release_unused()


def stretches(column: pa.Array) -> Iterator[Iterator[bytes]]:
    """Each text's UTF-8 bytes, about a megabyte at a time, cut before a blank or line end; none for null."""
    for data in column.cast(pa.large_binary()).to_pylist():
        yield (found[0] for found in _STRETCH.finditer(data or b""))


@functools.lru_cache(maxsize=1)
def _power_table(size: int) -> np.ndarray:
    steps = np.full(size, _BASE)
    steps[0] = 1
    return np.cumprod(steps)


def _powers(n: int) -> np.ndarray:
    return _power_table(max(1024, 1 << (n - 1).bit_length()))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each bit depends on all bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def words(piece: Piece, inside: np.ndarray = WORD_BYTES, cased: bool = False) -> Words:
    """All words of a piece, as runs of the bytes marked in ``inside``; ``cased`` tells A from a."""
    data, bounds, rows = piece
    within = inside[data]
    if not within.any():
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none)
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    begins, finishes = within.copy(), within.copy()
    begins[1:] &= ~within[:-1] | edge[1:-1]
    finishes[:-1] &= ~within[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    places = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    values = (_BYTE_VALUES_CASED if cased else _BYTE_VALUES)[data[within]]
    values *= _powers(int(lengths.max()))[places]
    hashes = mixed(np.add.reduceat(values, first))
    return Words(hashes, rows[np.searchsorted(bounds, starts, side="right") - 1], starts, ends)


def word_hashes(column: pa.Array, cased: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch in order, and the n + 1 offsets of each row's words."""
    found = [words(piece, cased=cased) for piece in pieces(column)]
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    counts = np.bincount(np.concatenate([w.rows for w in found]), minlength=len(column))
    return np.concatenate([w.hashes for w in found]), np.concatenate(([0], np.cumsum(counts)))


def matches(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``hashes`` has values of the ascending ``table``, and which values these are.

    A bit map on the leading bits turns most other values away before the search.
    """
    near = np.zeros(1 << _FILTER_BITS, bool)
    shift = np.uint64(64 - _FILTER_BITS)
    near[table >> shift] = True
    at = np.flatnonzero(near[hashes >> shift])
    if not len(table):
        return at, at
    place = np.minimum(np.searchsorted(table, hashes[at]), len(table) - 1)
    hit = table[place] == hashes[at]
    return at[hit], place[hit]


def with_columns(
    frame: DataFrame,
    text_column: str,
    fields: list[tuple[str, str]],
    compute: Callable[[pa.Array], list],
    keep: list[str] | None = None,
) -> DataFrame:
    """Add columns that ``compute`` derives from the texts of an Arrow batch.

    ``fields`` names the new columns and their Spark types. A column of ``frame``
    that has the name of a new one is replaced. ``keep`` limits the other columns.
    If these hold nested rows, they stay in the JVM and only texts go to Python.
    """
    added = T.StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in fields))
    new = {field.name.lower() for field in added}
    kept = [f for f in frame.schema if f.name.lower() not in new and (keep is None or f.name in keep)]
    names = [field.name for field in kept]
    if any(isinstance(field.dataType, T.StructType) for field in kept):
        made = _computed(added, compute)(F.col(text_column)).alias("made_")
        return frame.select(*names, made).select(*names, "made_.*")
    source = frame.select(*names, *([] if text_column in names else [text_column]))
    place, is_text = source.columns.index(text_column), source.schema[text_column].dataType == T.StringType()
    schema = T.StructType([*kept, *added])
    kinds = [to_arrow_type(field.dataType) for field in added]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, place) if is_text else batches:
            made = compute(batch.column(place))
            columns = [batch.column(batch.schema.get_field_index(name)) for name in names]
            columns += [x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(made, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(apply, schema)


def _computed(fields: T.StructType, compute: Callable[[pa.Array], list]) -> Callable[[Column], Column]:
    """``compute`` as a function of a text column that gives one struct column."""
    kind = to_arrow_type(fields)

    @F.arrow_udf(fields)
    def made(column: pa.Array) -> pa.Array:
        found = [pa.array([], kind)]
        for part in slices(iter([pa.RecordBatch.from_arrays([column], names=["text"])])):
            values = zip(compute(part.column(0)), kind, strict=True)
            arrays = [x if isinstance(x, pa.Array) else pa.array(x, field.type) for x, field in values]
            found.append(pa.StructArray.from_arrays(arrays, fields=list(kind)))
        return pa.concat_arrays(found)

    return made


def in_few_parts(frame: DataFrame, rows: int) -> DataFrame:
    """``frame``, which has about so many short rows, in no more partitions than these or the cluster's cores need.

    Each partition becomes a file, and on local disks Hadoop starts processes for every file.
    """
    return frame.coalesce(max(frame.sparkSession.sparkContext.defaultParallelism, rows // _PART_ROWS))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once to the cluster's shared folder and read it back, which cuts its lineage."""
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class Workspace:
    """Intermediate tables of one run, in a folder of its own, which can be dropped once later ones are written."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.path = spark, fresh_dir(spark, name)

    def stored(self, frame: DataFrame, name: str) -> DataFrame:
        """Write ``frame`` as table ``name`` and read it back, which cuts its lineage."""
        frame.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(frame.schema).parquet(f"{self.path}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that nothing reads any more."""
        for name in names:
            discard(self.spark, f"{self.path}/{name}")
