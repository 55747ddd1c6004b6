"""How far the sources of each language differ in their words.

Every task folds whole documents into stripes: for a term, the number of documents
that hold it and how often each source uses it. A task hands its stripes on whenever
they fill their share of memory, so a term may leave it several times; sorted by term,
these parts are merged as they pass. Terms in enough documents of their language stay.
The merged stripes give each source's share of a term, and from these directly the
distance between sources and the terms by which a source stands out.

Null texts, languages and sources count as empty ones. Repeated rows count each time.
No documents give no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratesmith.llm import text

#: Letters and all characters outside ASCII, after lower-casing A to Z.
_TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Counts that a task keeps before it hands its stripes on.
_HELD = 400_000
_STRIPE = "lang string, term string, documents bigint, sources array<int>, counts array<bigint>"
_NAMES = ["lang", "term", "documents", "sources", "counts"]
_SHARES = 1_000_000_000


class Totals(NamedTuple):
    """What the shares of a language need: its sources, how many terms it keeps, and their uses by source."""

    sources: list[str]
    terms: int
    uses: np.ndarray


def _stripes(lang: list[str], terms: list, documents, sizes, sources, counts) -> pa.RecordBatch:
    ends = np.concatenate(([0], np.cumsum(np.asarray(sizes, np.int64)))).astype(np.int32)
    columns = [
        pa.array(lang, pa.string()),
        terms if isinstance(terms, pa.Array) else pa.array(terms, pa.binary()).cast(pa.string()),
        pa.array(documents, pa.int64()),
        pa.ListArray.from_arrays(ends, pa.array(sources, pa.int32())),
        pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64())),
    ]
    return pa.RecordBatch.from_arrays(columns, names=_NAMES)


def _handed_on(stripes: dict[tuple[str, bytes], list]) -> Iterator[pa.RecordBatch]:
    items = list(stripes.items())
    for k in range(0, len(items), 20_000):
        keys, found = zip(*items[k : k + 20_000], strict=True)
        langs, terms = zip(*keys, strict=True)
        uses = [stripe[1] for stripe in found]
        sources, counts = [s for u in uses for s in u], [n for u in uses for n in u.values()]
        yield _stripes(langs, terms, [stripe[0] for stripe in found], [len(u) for u in uses], sources, counts)


def fold_documents(documents: DataFrame, sources: dict[str, list[str]], held: int = _HELD) -> DataFrame:
    """Stripes of the documents of each task, several for a term if they exceed ``held`` counts.

    ``documents`` has lang, source and text; ``sources`` lists the sources of each language,
    whose places stand for them in the stripes.
    """
    places = {lang: {source: k for k, source in enumerate(names)} for lang, names in sources.items()}

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes, size = {}, 0
        for batch in text.slices(batches, 2):
            langs, names = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang, source, stretches in zip(langs, names, text.stretches(batch.column(2)), strict=True):
                place, uses = places[lang][source], Counter()
                for data in stretches:
                    uses.update(_TERM.findall(data.lower()))
                for term, count in uses.items():
                    stripe = stripes.get((lang, term))
                    if stripe is None:
                        stripe = stripes[lang, term] = [0, {}]
                    stripe[0] += 1
                    if place in stripe[1]:
                        stripe[1][place] += count
                    else:
                        stripe[1][place] = count
                        size += 1
                if size > held:
                    yield from _handed_on(stripes)
                    stripes, size = {}, 0
        yield from _handed_on(stripes)

    return documents.select("lang", "source", "text").mapInArrow(fold, _STRIPE)


def _merged(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Add up neighbouring stripes of the same term."""
    langs, terms = batch.column(0), batch.column(1)
    new = np.ones(batch.num_rows, bool)
    same = pc.and_(pc.equal(langs[1:], langs[:-1]), pc.equal(terms[1:], terms[:-1]))
    new[1:] = ~same.to_numpy(zero_copy_only=False)
    first = np.flatnonzero(new)
    documents = np.add.reduceat(batch.column(2).to_numpy(), first)
    rows = np.repeat(np.cumsum(new) - 1, batch.column(3).value_lengths().to_numpy())
    sources, counts = batch.column(3).flatten().to_numpy(), batch.column(4).flatten().to_numpy()
    order = np.lexsort((sources, rows))
    rows, sources, counts = rows[order], sources[order], counts[order]
    starts = np.flatnonzero(np.concatenate(([True], (np.diff(rows) != 0) | (np.diff(sources) != 0))))
    sizes = np.bincount(rows[starts], minlength=len(first))
    return _stripes(langs.take(first), terms.take(first), documents, sizes, sources[starts], np.add.reduceat(counts, starts))


def merge_stripes(stripes: DataFrame, least_documents: int) -> DataFrame:
    """One stripe for each term of a language that occurs in ``least_documents`` of its documents or more."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_ = None
        for batch in batches:
            if batch.num_rows:
                whole = _merged(pa.concat_batches([open_, batch]) if open_ else batch)
                open_ = whole.slice(whole.num_rows - 1)
                yield whole.slice(0, whole.num_rows - 1)
        if open_:
            yield open_

    dealt = stripes.repartition("lang", "term").sortWithinPartitions("lang", "term")
    return dealt.mapInArrow(merge, _STRIPE).where(F.col("documents") >= least_documents)


def totals(stripes: DataFrame, sources: dict[str, list[str]]) -> dict[str, Totals]:
    """The totals of each language over its merged stripes."""
    found = {lang: Totals(names, 0, np.zeros(len(names), np.int64)) for lang, names in sources.items()}
    for row in stripes.groupBy("lang").count().collect():
        found[row["lang"]] = found[row["lang"]]._replace(terms=row["count"])
    uses = stripes.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("use"))
    for row in uses.groupBy("lang", "use.sources").agg(F.sum("use.counts").alias("uses")).collect():
        found[row["lang"]].uses[row["sources"]] = row["uses"]
    return found


def shares(counts: np.ndarray, uses: np.ndarray, terms: int, prior: int = 5) -> np.ndarray:
    """Shares of terms in billionths, from 1: each term counts ``prior`` times more than it was used.

    Whole numbers throughout, for up to 9 * 10 ** 15 uses.
    """
    whole = uses + prior * terms
    found, rest = np.divmod(counts + prior, whole)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, whole)
        found = found * 1000 + more
    return found + 1


def _distances(share: np.ndarray) -> np.ndarray:
    """The sum of differences between each two columns."""
    return np.stack([np.abs(share - share[:, [k]]).sum(0) for k in range(share.shape[1])])


def emit_divergences(stripes: DataFrame, known: dict[str, Totals], top: int) -> DataFrame:
    """Parts of the distances between sources, and candidates for the ``top`` terms of each source.

    Columns lang, source, part (``pair`` or ``term``), item and value. The distance of a pair
    is the sum of its rows. The top terms of a source are among its rows.
    """

    def rows(lang: str, part: str, sources: list[str], items: list, values: np.ndarray) -> pa.RecordBatch:
        n = len(sources)
        columns = [pa.array([lang] * n, pa.string()), pa.array(sources, pa.string()), pa.array([part] * n, pa.string())]
        columns += [pa.array(items, pa.string()), pa.array(values, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "source", "part", "item", "value"])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distances = {}
        for whole in batches:
            langs = whole.column(0)
            for lang in langs.unique().to_pylist():
                found, (names, kept, uses) = whole.filter(pc.equal(langs, lang)), known[lang]
                for low in range(0, found.num_rows, height := max(1, 2_000_000 // len(names))):
                    batch = found.slice(low, height)
                    batch = batch.take(pc.sort_indices(batch.column(1)))
                    counts = np.zeros((batch.num_rows, len(names)), np.int64)
                    at = np.repeat(np.arange(batch.num_rows), batch.column(3).value_lengths().to_numpy())
                    counts[at, batch.column(3).flatten().to_numpy()] = batch.column(4).flatten().to_numpy()
                    share = shares(counts, uses, kept)
                    distances[lang] = distances.get(lang, 0) + _distances(share)
                    usual = shares(counts.sum(1), uses.sum(), kept)
                    more = np.where(counts > 0, share - usual[:, None], 0)
                    for k, name in enumerate(names):
                        best = np.argsort(-more[:, k], kind="stable")[:top]
                        best = best[more[best, k] > 0]
                        yield rows(lang, "term", [name] * len(best), batch.column(1).take(best).to_pylist(), more[best, k])
        for lang, found in distances.items():
            names = known[lang].sources
            for k, name in enumerate(names):
                others = [j for j in range(len(names)) if j != k]
                yield rows(lang, "pair", [name] * len(others), [names[j] for j in others], found[k, others])

    return stripes.mapInArrow(emit, "lang string, source string, part string, item string, value bigint")


def source_divergences(documents: DataFrame, least_documents: int = 30, top: int = 50) -> DataFrame:
    """What sets the sources of each language apart, for documents with lang, source and text.

    Part ``pair`` ranks, for each source, the language's other sources by their distance: the
    sum of the differences of all terms' shares, in billionths. Part ``term`` ranks the ``top``
    terms that a source uses more than its language does. Equal values rank by item.
    Columns lang, source, part, item, value and rank.

    Every task knows the names and totals of all sources. These are few beside the result,
    which has a row for each pair of them.
    """
    named = documents.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    groups = text.stored(named.select("lang", "source").distinct(), "sources")
    sources = {row["lang"]: row["names"] for row in groups.groupBy("lang").agg(F.sort_array(F.collect_list("source")).alias("names")).collect()}
    stripes = text.stored(merge_stripes(fold_documents(named, sources), least_documents), "stripes")
    emitted = text.stored(emit_divergences(stripes, totals(stripes, sources), top), "divergences")

    # Sources of a language that keeps no terms do not differ.
    others = groups.withColumnRenamed("source", "item")
    pairs = groups.join(others, "lang").where("source <> item").select("lang", "source", "item", F.lit(0).alias("value"))
    pairs = pairs.unionByName(emitted.where("part = 'pair'").drop("part")).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    terms = emitted.where("part = 'term'").drop("part")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    ranked = [
        pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank),
        terms.select("lang", "source", F.lit("term").alias("part"), "item", "value", rank).where(F.col("rank") <= top),
    ]
    return ranked[0].unionByName(ranked[1])
