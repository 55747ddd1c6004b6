"""Groups of documents whose sets of word n-grams overlap, by T-occurrence search.

Two sets of ``m`` and ``n`` shingles are similar enough if they share ``T`` of them.
Every shingle has an inverted list of the sets that hold it. Following DivideSkip,
a set's lists are divided by length: all but its few shortest are skipped at first,
because similar sets must meet in a short one. The short lists are merged, with
Spark's shuffle in place of a heap, and the long ones are only probed: a binary
search tells whether the other set holds their shingles, until T is reached or out
of reach.

Members of a long list are first compared with a few sets that are the same for the
whole list, then only across the groups that this leaves. So thousands of near copies
cost about as many comparisons as there are copies, and no link is lost. Before two
sets meet, a parity sketch of each (one bit flipped by every shingle) tells pairs
apart that differ in too many shingles: the sketches never differ in more bits than
the sets differ in shingles. Lists compared across groups carry 256 bits for each
member, which is enough for short texts. Pairs are told apart by outlines, sketches
that have at least a bit for each shingle, so that long texts which share a few
phrases by chance are not compared either.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratesmith.llm import text
from ratesmith.llm.components import components

#: Number of common shingles whose list lengths are known to all tasks; others count as rare.
_COMMON = 100_000
#: A bit map has about 16 bits for each value, but at most 2 ** 26 (8 MB).
_MOST_MAP_BITS = 26
_SKETCH_WORDS = 4
#: About how many shared short lists a text is in, and how many short rows are as much work as comparing two sets.
_LISTS, _PROBES = 15, 20


def shingles(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text in ascending order, as 64-bit hashes.

    Texts with fewer than ``width`` words have their whole sequence as one; those without words have none.
    """
    hashes, bounds = text.word_hashes(column)
    count = max(len(hashes) - width + 1, 0)
    grams = np.zeros(count, np.uint64)
    for place in range(width):
        grams = text.mixed(grams + hashes[place : place + count])
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= width:
            yield np.unique(grams[start : end - width + 1])
        else:
            whole = np.full(min(end - start, 1), end - start, np.uint64)
            for word in hashes[start:end]:
                whole = text.mixed(whole + word)
            yield whole


def _common(documents: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The commonest shingles in ascending order, and how many texts hold each.

    Each task reports what at least three of its texts hold. The counts only decide
    which lists are short; the result is whole whatever they miss.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            found = [np.zeros(0, np.uint64), *shingles(batch.column(0), width)]
            known, counts = np.unique(np.concatenate(found), return_counts=True)
            columns = [pa.array(known[counts > 2].view(np.int64)), pa.array(counts[counts > 2])]
            yield pa.RecordBatch.from_arrays(columns, names=["shingle", "texts"])

    counted = documents.mapInArrow(count, "shingle bigint, texts bigint").groupBy("shingle")
    best = counted.agg(F.sum("texts").alias("texts")).orderBy(F.desc("texts"), "shingle").limit(_COMMON).toPandas()
    known = best["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    return known[order], best["texts"].to_numpy(np.int64)[order]


def _digest(found: np.ndarray) -> int:
    """A set's id: equal for equal sets."""
    total = text.mixed(found).sum(dtype=np.uint64) + np.uint64(len(found))
    return int(text.mixed(np.array([total], np.uint64)).view(np.int64)[0])


def _sketch(found: np.ndarray, words: int = _SKETCH_WORDS) -> np.ndarray:
    """A set's parity sketch of so many 64-bit words (a power of two): every shingle flips one of its bits."""
    flips = np.bincount((found & np.uint64(64 * words - 1)).view(np.int64), minlength=64 * words)
    return np.packbits(flips & 1).view(np.int64)


def _outline(found: np.ndarray) -> np.ndarray:
    """A parity sketch with at least one bit for each shingle."""
    return _sketch(found, 1 << (max(len(found) - 1, 0) >> 6).bit_length())


def _sets(documents: DataFrame, width: int, percent: int, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Each document's set id, number of shingles, parity sketches, and the shingles whose lists are short for it."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            ids, sizes, sketches, outlines, short = [], [], [], [], []
            for found in shingles(batch.column(0), width):
                n = len(found)
                texts = np.zeros(n, np.int64)
                if n:
                    at, which = _lookup(common[0], found)
                    texts[at] = common[1][which]
                # Similar sets share at least this many, so they meet in one of the remaining lists.
                needed = -(-percent * n // 100)
                ids.append(_digest(found) if n else None)
                sizes.append(n)
                sketches.append(_sketch(found))
                outlines.append(_outline(found))
                short.append(found[np.argsort(texts, kind="stable")[: n - needed + 1 if n else 0]].view(np.int64))
            columns = [batch.column(1), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64())]
            columns += [pa.array(x, pa.list_(pa.int64())) for x in (sketches, outlines, short)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    made = T.StructType.fromDDL("set bigint, size bigint, sketch array<bigint>, outline array<bigint>, short array<bigint>")
    schema = T.StructType([documents.schema["id"], *made])
    return documents.mapInArrow(describe, schema)


def _lookup(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    at = np.flatnonzero(table[place] == hashes)
    return at, place[at]


def _needed(a: str, b: str, percent: int) -> Column:
    """T: the number of shingles that two sets of these sizes must share."""
    return F.ceil((F.col(a) + F.col(b)) * percent / F.lit(100 + percent) - 1e-9)


def _reachable(percent: int) -> Column:
    """Whether sets x and y can share T shingles if those before this list's place are not shared."""
    rest = F.least(F.col("x_size") - F.col("x_place"), F.col("y_size") - F.col("y_place"))
    return rest >= _needed("x_size", "y_size", percent)


def _alike(percent: int) -> Column:
    """Whether sets x and y can share T shingles by their sketches."""
    bits = [F.bit_count(F.col("x_sketch")[k].bitwiseXOR(F.col("y_sketch")[k])) for k in range(_SKETCH_WORDS)]
    return sum(bits[1:], bits[0]) <= F.col("x_size") + F.col("y_size") - 2 * _needed("x_size", "y_size", percent)


def _outlines_alike(percent: int) -> Column:
    """Whether sets x and y can share T shingles by their outlines, the longer of which is folded to the other's length."""
    x, y = F.col("x_outline"), F.col("y_outline")
    words = F.least(F.size(x), F.size(y))

    def folded(outline: Column) -> Column:
        halves = F.slice(outline, F.lit(1), words), F.slice(outline, words + 1, words)
        return F.when(F.size(outline) > words, F.zip_with(*halves, lambda p, q: p.bitwiseXOR(q))).otherwise(outline)

    bits = F.zip_with(folded(x), folded(y), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    near = F.aggregate(bits, F.lit(0), lambda total, n: total + n) <= F.col("x_size") + F.col("y_size") - 2 * _needed("x_size", "y_size", percent)
    return near | (F.greatest(F.size(x), F.size(y)) > 2 * words)


def _near(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids that can share enough shingles by their outlines."""
    outlines = sets.select("set", "size", "outline")
    for name, column in (("x", "a"), ("y", "b")):
        pairs = pairs.join(_side(outlines.withColumnRenamed("set", column), name, (column,)), column)
    return pairs.where(_outlines_alike(percent)).select("a", "b")


def _side(frame: DataFrame, name: str, keys: tuple[str, ...] = ("shingle", "band")) -> DataFrame:
    return frame.select(*keys, *(F.col(c).alias(f"{name}_{c}") for c in frame.columns if c not in keys))


def _marks(frame: DataFrame, column: str, count: int) -> np.ndarray:
    """A bit map of bounded size in which the ``count`` values of a bigint column leave their marks."""
    bits = 1 << min(max((16 * count).bit_length(), 12), _MOST_MAP_BITS)
    spot = F.pmod(column, F.lit(bits))
    bit = F.expr(f"shiftleft(1L, cast(pmod({column}, {bits}) % 64 as int))")
    marks = np.zeros(bits // 64, np.int64)
    found = frame.groupBy(F.shiftright(spot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks[found["word"].to_numpy()] = found["bits"].to_numpy()
    return marks


def _marked(marks: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values may be among those marked; none that is gets lost."""
    spots = values & (64 * len(marks) - 1)
    return marks[spots >> 6] >> (spots & 63) & 1 == 1


def without(rows: DataFrame, dropped: DataFrame, column: str) -> DataFrame:
    """The rows whose bigint ``column``, never null, has none of the values in ``dropped``.

    A bit map tells most rows to be kept at once, so that only the others are shuffled.
    """
    mark = F.xxhash64(column)
    marks = _marks(dropped.select(mark.alias("mark")), "mark", dropped.count())

    @F.arrow_udf(T.BooleanType())
    def marked(values: pa.Array) -> pa.Array:
        return pa.array(_marked(marks, values.to_numpy()))

    return rows.where(~marked(mark)).union(rows.where(marked(mark)).join(dropped, column, "left_anti").select(rows.columns))


def _members(once: DataFrame, marks: np.ndarray) -> DataFrame:
    """The members of all lists that are marked, with their place among the set's short lists."""

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.diff(batch.column(2).offsets.to_numpy())
            shingle = batch.column(2).flatten().to_numpy()
            place = np.arange(len(shingle)) - np.repeat(np.cumsum(counts) - counts, counts)
            kept = np.flatnonzero(_marked(marks, shingle))
            rows = np.repeat(np.arange(batch.num_rows), counts)[kept]
            columns = [x.take(pa.array(rows)) for x in batch.columns[:2]]
            columns += [pa.array(place[kept]), pa.array(shingle[kept])]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    schema = T.StructType.fromDDL("set bigint, size bigint, place bigint, shingle bigint")
    return once.select("set", "size", "short").mapInArrow(unfold, schema)


def _packed(found: np.ndarray) -> bytes:
    """Ascending hashes by their five leading bytes, enough to tell the shingles of two sets apart."""
    return np.ascontiguousarray(found.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    found = np.zeros((len(data) // 5, 8), np.uint8)
    found[:, 3:] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return found.view(">u8").ravel().astype(np.uint64)


def _similar(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids that share enough shingles, found by probing one set for the other's.

    Only sets that occur in a pair are made again from their texts. A bit map turns
    most others away where the texts are read.
    """
    marks = _marks(pairs.select(F.explode(F.array("a", "b")).alias("set")), "set", 2 * pairs.count())

    def remake(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            made = {}
            for found in shingles(batch.column(0), width):
                if len(found):
                    key = _digest(found)
                    if key not in made and _marked(marks, np.int64(key)):
                        made[key] = _packed(found)
            columns = [pa.array(list(made), pa.int64()), pa.array(list(made.values()), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["set", "shingles"])

    sets = documents.mapInArrow(remake, "set bigint, shingles binary").groupBy("set").agg(F.first("shingles").alias("shingles"))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for k, (one, other) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
                one, other = _unpacked(one.as_py()), _unpacked(other.as_py())
                needed = -(-percent * (len(one) + len(other)) // (100 + percent))
                keep[k] = min(len(one), len(other)) >= needed and len(_lookup(other, one)[0]) >= needed
            yield batch.select([0, 1]).filter(pa.array(keep))

    both = pairs.join(sets.withColumnsRenamed({"set": "a", "shingles": "one"}), "a")
    both = both.join(sets.withColumnsRenamed({"set": "b", "shingles": "other"}), "b")
    return both.select("a", "b", "one", "other").mapInArrow(probe, "a bigint, b bigint")


def similar_groups(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """For each document its number of distinct shingles and its group.

    Words are runs of anything but white space, with A-Z in small letters; shingles
    are ``width`` words long. Documents link when they share at least ``percent`` % of
    their joint shingles. Returns the id, ``n_shingles`` and ``component_id``, the
    smallest id that can be reached by links. Texts that are null or have no words link with nothing.
    """
    source = documents.select(F.col(text_column).alias("text"), F.col(id_column).alias("id"))
    tables = text.Workspace(documents.sparkSession, "similar-groups")
    described = tables.stored(_sets(source, width, percent, _common(source.select("text"), width)), "described")
    total = described.count()
    sets = tables.stored(text.in_few_parts(described.select("id", "size", "set"), total), "sets")

    # One row for each different set and short list, kept only where sets of about one size can meet in a list.
    band = F.floor(F.log(F.col("size").cast("double")) / -math.log(percent / 100 * 0.999))
    once = described.where("size > 0").groupBy("set").agg(*(F.first(c).alias(c) for c in ("size", "sketch", "outline", "short")))
    once = tables.stored(once, "different-sets")
    tables.drop("described")
    counted = once.select(F.explode("short").alias("shingle"), band.alias("band")).groupBy("shingle")
    counted = counted.agg(F.count("*").alias("n"), F.min("band").alias("low"), F.max("band").alias("high"))
    shared = counted.where("n > 2 OR n = 2 AND high - low <= 1").select("shingle")
    shared = tables.stored(text.in_few_parts(shared, _LISTS * total), "lists")
    lists = _members(once, _marks(shared, "shingle", shared.count())).withColumn("band", band)
    lists = tables.stored(text.in_few_parts(lists.join(shared, "shingle"), _LISTS * total), "list-members")
    size = lists.count()

    # First each member of a list with the same few ones of about its size, which are the outermost in two orders.
    member, mark = F.struct("set", "size", "place"), F.xxhash64("set")
    ends = F.array_distinct(F.array(F.min(member), F.max(member), F.min_by(member, mark), F.max_by(member, mark)))
    pivots = lists.groupBy("shingle", "band").agg(ends.alias("ends")).where(F.size("ends") > 1)
    pivots = _side(pivots.select("shingle", "band", F.explode("ends").alias("end")).select("shingle", "band", "end.*"), "x")
    met = pivots.join(_side(lists, "y"), ["shingle", "band"]).where((F.col("x_set") != F.col("y_set")) & _reachable(percent))
    met = met.select(F.least("x_set", "y_set").alias("a"), F.greatest("x_set", "y_set").alias("b")).distinct()
    pairs = tables.stored(text.in_few_parts(_near(met, once, percent), size), "pairs")
    links = _similar(pairs, source.select("text"), width, percent)
    links = tables.stored(text.in_few_parts(links, _PROBES * pairs.count()), "links")
    groups = tables.stored(text.in_few_parts(components(links), total), "groups")

    # Then members of different groups, for lists that still have several. Up to three members of one band have all met.
    root = F.coalesce("root", "set")
    rooted = lists.join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn("root", root)
    spread = [f(c).alias(f"{name}_{c}") for c in ("root", "band") for name, f in (("low", F.min), ("high", F.max))]
    still_open = rooted.groupBy("shingle").agg(F.count("*").alias("n"), *spread)
    still_open = still_open.where("low_root < high_root AND (n > 3 OR low_band < high_band)").select("shingle")
    lists = rooted.join(still_open, "shingle").join(once.select("set", "sketch"), "set")
    lists = tables.stored(text.in_few_parts(lists, size), "open-lists")
    tables.drop("lists", "list-members")
    # The smaller set of a pair is x. It shares more of its shingles than a larger one must, so fewer of its lists count.
    near = lists.where(F.col("size") - F.col("place") >= _needed("size", "size", percent))
    near = near.withColumn("band", F.explode(F.array("band", F.col("band") + 1)))
    across = _side(near, "x").join(_side(lists, "y"), ["shingle", "band"])
    once_each = F.struct("x_size", "x_set") < F.struct("y_size", "y_set")
    across = across.where(once_each & (F.col("x_root") != F.col("y_root")) & _reachable(percent) & _alike(percent))
    across = across.select(F.least("x_set", "y_set").alias("a"), F.greatest("x_set", "y_set").alias("b")).distinct()
    across = _near(across.join(pairs, ["a", "b"], "left_anti"), once, percent)
    across = tables.stored(text.in_few_parts(across, size), "pairs-across")
    tables.drop("open-lists", "pairs", "different-sets")
    more = _similar(across, source.select("text"), width, percent)
    links = links.union(tables.stored(text.in_few_parts(more, _PROBES * across.count()), "links-across"))
    groups = tables.stored(text.in_few_parts(components(links), total), "all-groups")

    members = sets.join(groups.withColumnRenamed("node", "set"), "set", "left")
    members = tables.stored(text.in_few_parts(members.select("id", "size", root.alias("root")), total), "members")
    tables.drop("sets", "groups", "all-groups", "pairs-across", "links", "links-across")
    lowest = members.where("root is not null").groupBy("root").agg(F.min("id").alias("lowest"))
    return members.join(lowest, "root", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("lowest", "id").alias("component_id")
    )
