"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound
into one vector: the product of their letter vectors, each rotated by its place.
A text is the bundle (sum) of its three-letter vectors, a language the bundle of
its texts. A text's language is the profile with the largest cosine. Limits learned
for each length of text tell whether that cosine is more than chance.
"""

from __future__ import annotations

import functools
import random
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratesmith.llm import text

DIMENSIONS = 2048
UNKNOWN = "und"
#: Letters up to this code point have vectors of their own; later ones share them by remainder.
_LETTERS = 4093
_BATCH_BYTES = 1 << 18
#: Most groups of three letters, and most counts of them in texts, that are bundled at a time.
_GROUPS, _COUNTS = 1 << 12, 1 << 21
#: Lengths in characters at which texts are compared with random letters.
_LENGTHS = [12 << k for k in range(8)]
#: Up to this many texts, each is compared at all of these lengths, and at one of them otherwise.
_FEW_TEXTS = 20_000


class Profiles(NamedTuple):
    """Learned languages and one unit vector for each."""

    languages: list[str]
    vectors: np.ndarray


@functools.cache
def _letter_table() -> np.ndarray:
    """For every code point its letter's number, from 1, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.int64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = 1 + ord(char.lower()[0]) % _LETTERS
    return table


@functools.cache
def _rotated() -> list[np.ndarray]:
    """The letter vectors as first, second and third letter; 0 stands for the edge of a word."""
    letters = np.random.default_rng(11).integers(0, 2, (_LETTERS + 1, DIMENSIONS)).astype(np.int8) * 2 - 1
    return [np.roll(letters, 2 - place, axis=1) for place in range(3)]


def text_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bundled vector of each text, all zero for texts without letters, and its number of letters."""
    table, (first, second, third) = _letter_table(), _rotated()
    size = _LETTERS + 1
    bundles, sizes = np.zeros((len(column), DIMENSIONS), np.float32), np.zeros(len(column), np.int64)
    for piece in text.pieces(column, _BATCH_BYTES):
        chars = (piece.data & 0xC0) != 0x80
        ends = np.concatenate(([0], np.cumsum(chars)))[piece.bounds]
        codes = np.frombuffer(piece.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), "<u4")
        letters = table[codes]
        before, after = np.zeros_like(letters), np.zeros_like(letters)
        before[1:], after[:-1] = letters[:-1], letters[1:]
        inner = ends[(ends > 0) & (ends < len(letters))]
        before[inner], after[inner - 1] = 0, 0
        at = np.flatnonzero(letters)
        if not len(at):
            continue
        grams = (before[at] * size + letters[at]) * size + after[at]
        rows = np.searchsorted(ends, at, side="right") - 1
        sizes[piece.rows] += np.bincount(rows, minlength=len(piece.rows))
        known, which = np.unique(grams, return_inverse=True)
        order, n = np.argsort(which, kind="stable"), len(piece.rows)
        rows, which = rows[order], which[order]
        # Some of the distinct letter groups at a time, so that memory stays bounded however many there are.
        width = min(_GROUPS, max(64, _COUNTS // n))
        for low in range(0, len(known), width):
            part = known[low : low + width]
            begin, end = np.searchsorted(which, [low, low + len(part)])
            counts = np.bincount(rows[begin:end] * len(part) + which[begin:end] - low, minlength=n * len(part))
            a, b, c = part // size**2, part // size % size, part % size
            bound = (first[a] * second[b] * third[c]).astype(np.float32)
            bundles[piece.rows] += counts.reshape(n, -1).astype(np.float32) @ bound
    return bundles, sizes


def fit_profiles(documents: DataFrame, text_column: str = "text", language_column: str = "lang") -> Profiles:
    """Bundle all texts of each language into its profile.

    Rows without text or language teach nothing; without any labelled row there are no profiles.
    """
    known = documents.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).dropna()

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in text.slices(batches):
            vectors = text_vectors(batch.column(0))[0]
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            langs, which = np.unique(batch.column(1).to_pylist(), return_inverse=True)
            for k, lang in enumerate(langs.tolist()):
                totals[lang] = totals.get(lang, 0) + vectors[which == k].sum(axis=0, dtype=np.float64)
        for lang, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * DIMENSIONS, pa.string()), pa.array(range(DIMENSIONS), pa.int32()), pa.array(total)],
                names=["lang", "place", "value"],
            )

    sums = known.mapInArrow(bundled, "lang string, place int, value double")
    rows = sums.groupBy("lang", "place").agg(F.sum("value").alias("value")).collect()
    languages = sorted({row.lang for row in rows})
    index = {lang: k for k, lang in enumerate(languages)}
    vectors = np.zeros((len(languages), DIMENSIONS), np.float32)
    for lang, place, value in rows:
        vectors[index[lang], place] = value
    return Profiles(languages, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def _likeness(column: pa.Array, profiles: Profiles) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text its nearest profile, the cosine with it, and the text's number of letters."""
    vectors, sizes = text_vectors(column)
    cosines = vectors @ profiles.vectors.T / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
    return cosines.argmax(axis=1), cosines.max(axis=1), sizes


def _length_class(sizes: np.ndarray) -> np.ndarray:
    """The power of two at or below each number of letters."""
    return np.log2(np.maximum(sizes, 1)).astype(np.int64)


def _with_random_letters(content: str, all_lengths: bool) -> list[tuple[str, str]]:
    """Beginnings of a text, each with its letters replaced by random ones of the text.

    There is one for each of the lengths that the text has, or for one of these by the text's hash.
    """
    content, lengths = content[: _LENGTHS[-1]], [n for n in _LENGTHS if n <= len(content)]
    if not lengths:
        return []
    seed = zlib.crc32(content.encode("utf-8", "replace"))
    lengths = lengths if all_lengths else [lengths[seed % len(lengths)]]
    letters = sorted(c for c in set(content.lower()) if c.isalpha()) or [""]
    drawn = random.Random(seed).choices(letters, k=lengths[-1])
    replaced = [new if old.isalpha() else old for old, new in zip(content, drawn)]
    return [(content[:n], "".join(replaced[:n])) for n in lengths]


def fit_limits(documents: DataFrame, profiles: Profiles, text_column: str = "text", language_column: str = "lang") -> np.ndarray:
    """Learn the least cosine of a text in a known language, by the power of two of its number of letters.

    Every text with a language is compared with random letters, in a small corpus at
    several lengths. The limit is what 99% of the random texts stay below. Short texts
    overlap with chance, so a limit is at most a fifth of the median cosine of real
    texts. Below 8 letters there is none. Cosines are counted in steps of 0.0001, so
    that what is kept of them does not grow with the number of texts.
    """
    known = documents.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).dropna().select("text")
    if not profiles.languages:
        return np.full(1, -1.0)
    all_lengths = known.count() <= _FEW_TEXTS

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            pairs = [pair for x in batch.column(0).to_pylist() for pair in _with_random_letters(x, all_lengths)]
            if not pairs:
                continue
            (_, cosines, sizes), (_, chance, _) = (_likeness(pa.array(side), profiles) for side in zip(*pairs, strict=True))
            classes = pa.array(_length_class(sizes))
            for drawn, found in ((False, cosines), (True, chance)):
                columns = [classes, pa.array([drawn] * len(found)), pa.array(np.round(found * 10_000).astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["length", "drawn", "cosine"])

    compared = known.mapInArrow(compare, "length bigint, drawn boolean, cosine bigint").where("length >= 3")
    counted = compared.groupBy("length", "drawn", "cosine").count()
    found = counted.groupBy("length").agg(
        F.expr("percentile(cosine, 0.99, count) FILTER (WHERE drawn)").alias("chance"),
        F.expr("percentile(cosine, 0.5, count) FILTER (WHERE NOT drawn)").alias("median"),
    )
    limits = {row.length: min(row.chance, row.median / 5) / 10_000 for row in found.collect()}
    out = np.full(max(limits, default=0) + 1, -1.0)
    for length in range(3, len(out)):
        out[length] = limits.get(length, out[length - 1])
    return out


def identify(
    documents: DataFrame,
    profiles: Profiles,
    text_column: str = "text",
    keep: list[str] | None = None,
    limits: np.ndarray | None = None,
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine with that language's profile (0 to 1).

    A text that is null or has no letter, or any text if there are no profiles, is
    ``und`` with score 0; so is one whose cosine is below its limit, if ``limits``
    are given. Equal cosines go to the language that comes first. The new columns
    replace columns of the same names.
    """

    def compute(column: pa.Array) -> list:
        if not profiles.languages:
            return [[UNKNOWN] * len(column), np.zeros(len(column))]
        best, cosines, sizes = _likeness(column, profiles)
        known = sizes > 0
        if limits is not None:
            known &= cosines >= limits[np.minimum(_length_class(sizes), len(limits) - 1)]
        names = np.array([*profiles.languages, UNKNOWN], object)[np.where(known, best, -1)]
        return [names, np.where(known, np.clip(cosines, 0, 1), 0).astype(np.float64)]

    return text.with_columns(documents, text_column, [("lang_pred", "string"), ("score", "double")], compute, keep)
