"""Document quality without labels: rules vote, their accuracies are estimated, a linear scorer learns.

Each rule looks at one trait of a text and votes for good or bad, or abstains.
Expectation-maximisation finds how accurate each rule is from where they agree,
starting from the expectation that most texts are good.
The resulting probability of being good is the label from which a linear scorer
over hashed character patterns and repeated words learns, so that it also judges
texts on which the rules abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratesmith.llm import text

_BUCKETS = 1024
#: Traits in which a text's words are bad from the second value on and good below the first.
RULES = {
    "symbols": (0.05, 0.15),
    "capitals": (0.15, 0.4),
    "repeats": (0.05, 0.2),
    "sameness": (0.6, 0.85),
    "bare": (0.1, 0.3),
}

#: Character classes: small and capital letters, digits, letters outside ASCII, white space; others keep their own.
_CLASS = np.arange(256)
_CLASS[ord("a") : ord("z") + 1], _CLASS[ord("A") : ord("Z") + 1] = ord("a"), ord("A")
_CLASS[ord("0") : ord("9") + 1], _CLASS[0x80:], _CLASS[0x09:0x0E] = ord("0"), ord("a"), ord(" ")
_PLAIN = np.isin(np.arange(256), [*b" .,;:'\"()-?!", *range(0x09, 0x0E)]) | text.PLAIN_BYTES
_LETTER = np.array([chr(b).isalpha() or b >= 0x80 for b in range(256)])


class Scorer(NamedTuple):
    """Weights of the hashed patterns and the constant."""

    weights: np.ndarray
    constant: float


def traits(column: pa.Array) -> np.ndarray:
    """For each text the five traits of ``RULES``, 0 to 1; NaN for texts without words.

    Shares of symbols and capitals among characters, of words equal to the word
    before, of words that occur again, and of words without letters.
    """
    n = len(column)
    symbols, capitals, size, bare, count, same, known = (np.zeros(n) for _ in range(7))
    for piece in text.pieces(column):
        rows = np.repeat(piece.rows, np.diff(piece.bounds))
        symbols += np.bincount(rows, ~_PLAIN[piece.data], minlength=n)
        capitals += np.bincount(rows, (piece.data >= 0x41) & (piece.data <= 0x5A), minlength=n)
        size += np.bincount(rows, minlength=n)
        words = text.words(piece)
        if not len(words.hashes):
            continue
        letters = np.concatenate(([0], np.cumsum(_LETTER[piece.data])))
        bare += np.bincount(words.rows, letters[words.ends] == letters[words.starts], minlength=n)
        count += np.bincount(words.rows, minlength=n)
        again = (words.hashes[1:] == words.hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
        same += np.bincount(words.rows[1:], again, minlength=n)
        once = np.unique(words.hashes ^ text.mixed(words.rows.astype(np.uint64)), return_index=True)[1]
        known += np.bincount(words.rows[once], minlength=n)
    with np.errstate(invalid="ignore", divide="ignore"):
        found = np.stack([symbols / size, capitals / size, same / count, 1 - known / count, bare / count], axis=1)
    return np.where(count[:, None] > 0, found, np.nan)


def votes(values: np.ndarray) -> np.ndarray:
    """For each text and rule 1 (good), 0 (bad) or -1 (abstains)."""
    low, high = (np.array(x) for x in zip(*RULES.values(), strict=True))
    return np.where(values >= high, 0, np.where(values < low, 1, -1))


#: How a rule is expected to abstain, vote bad and vote good on bad and on good texts, before any are seen.
_EXPECTED = np.array([[0.05, 0.2, 0.75], [0.098, 0.002, 0.9]]).T[:, :, None]


#: Rules are taken to call at most this share of good texts bad.
_MISTAKES = 0.01


def accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate, from how often each pattern of votes occurs, how the rules vote on good and bad texts.

    Returns each vote's probability by rule and class, the classes' shares and each
    pattern's probability of being good. Class 1 starts out as the texts without a
    bad vote. Expectations count as much as half of the texts; without them, traits
    that never occur together would not be recognised as the same thing.
    """
    good = np.where((patterns == 0).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        belief = np.stack([1 - good, good]) * counts
        share = (belief.sum(axis=1) + 1) / (belief.sum() + 2)
        chance = np.stack([(belief[:, :, None] * (patterns == vote)).sum(axis=1) for vote in (-1, 0, 1)])
        chance += _EXPECTED * (1 + counts.sum() / 2)
        chance /= chance.sum(axis=0)
        chance[1, 1] = np.minimum(chance[1, 1], _MISTAKES)
        chosen = np.stack([np.take_along_axis(np.log(chance[:, k]), patterns + 1, axis=0).sum(axis=1) for k in (0, 1)])
        logs = chosen + np.log(share)[:, None]
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
    return chance, share, good


def patterns_of(column: pa.Array) -> np.ndarray:
    """For each text the shares of its hashed patterns: three characters' classes in a row, and repeated words."""
    found = np.zeros((len(column), _BUCKETS), np.float32)
    for piece in text.pieces(column, 1 << 19):
        rows = np.repeat(np.arange(len(piece.rows)), np.diff(piece.bounds))
        kinds = _CLASS[piece.data]
        grams = kinds[:-2] * 961 + kinds[1:-1] * 31 + kinds[2:]
        inner = rows[2:] == rows[:-2]
        spots = rows[2:][inner] * _BUCKETS + 1 + grams[inner] % (_BUCKETS - 1)
        counts = np.bincount(spots, minlength=len(piece.rows) * _BUCKETS).reshape(-1, _BUCKETS)
        words = text.words(piece)
        again = (words.hashes[1:] == words.hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
        counts[:, 0] += 10 * np.bincount(words.rows[1:] - piece.rows[0], again, minlength=len(piece.rows)).astype(np.int64)
        found[piece.rows] += counts
    return np.sqrt(found / np.maximum(found.sum(axis=1, keepdims=True), 1))


def fit_scorer(documents: DataFrame, text_column: str = "text", max_documents: int = 6000) -> Scorer:
    """Estimate the rules' accuracies over all documents and train the scorer on a sample.

    About ``max_documents`` texts, chosen by the hash of the text, train the scorer;
    the accuracies come from the votes on every text. Without texts all score one half.
    """
    texts = documents.select(F.col(text_column).alias("text")).where("text is not null")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            values = traits(batch.column(0))
            found = votes(values[~np.isnan(values[:, 0])])
            known, counts = np.unique(found, axis=0, return_counts=True)
            columns = [pa.array(list(known.astype(np.int32)), pa.list_(pa.int32())), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["votes", "texts"])

    counted = texts.mapInArrow(vote, "votes array<int>, texts bigint").groupBy("votes").agg(F.sum("texts")).collect()
    total = sum(row[1] for row in counted)
    if not total:
        return Scorer(np.zeros(_BUCKETS), 0.0)
    patterns = np.array([row[0] for row in counted])
    good = dict(zip(map(tuple, patterns.tolist()), accuracies(patterns, np.array([row[1] for row in counted]))[2], strict=True))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            values = traits(batch.column(0))
            at = np.flatnonzero(~np.isnan(values[:, 0]))
            labels = [good[tuple(x)] for x in votes(values[at]).tolist()]
            found = patterns_of(batch.column(0))[at]
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.list_(pa.float32())), pa.array(labels, pa.float64())], names=["x", "y"])

    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < min(1.0, max_documents / total) * (1 << 30)
    sample = texts.where(drawn).mapInArrow(describe, "x array<float>, y double").toArrow()
    if not sample.num_rows:
        return Scorer(np.zeros(_BUCKETS), 0.0)
    return _train(sample["x"].combine_chunks().flatten().to_numpy().reshape(-1, _BUCKETS), sample["y"].to_numpy())


def _train(found: np.ndarray, labels: np.ndarray, steps: int = 300) -> Scorer:
    """Logistic regression on probabilities as labels, both classes weighing the same."""
    weights, constant = np.zeros(_BUCKETS, np.float32), 0.0
    share = np.clip(labels.mean(), 0.01, 0.99)
    balance = labels / share + (1 - labels) / (1 - share)
    squares = np.full(_BUCKETS, 1e-8)
    for _ in range(steps):
        off = balance * (labels - 1 / (1 + np.exp(-(found @ weights + constant)))) / len(labels)
        slope = off.astype(np.float32) @ found - 1e-5 * weights
        squares = 0.95 * squares + 0.05 * slope**2
        weights += (0.1 * slope / np.sqrt(squares + 1e-12)).astype(np.float32)
        constant += off.sum()
    return Scorer(weights, float(constant))


def score(documents: DataFrame, scorer: Scorer, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``quality`` (1 from one half, else 0).

    Null and empty texts score 0. The new columns replace columns of the same names.
    """

    def compute(column: pa.Array) -> list:
        found = patterns_of(column)
        value = 1 / (1 + np.exp(-(found @ scorer.weights + scorer.constant).astype(np.float64)))
        value[found.sum(axis=1) == 0] = 0
        return [value, (value >= 0.5).astype(np.int32)]

    return text.with_columns(documents, text_column, [("score", "double"), ("quality", "int")], compute, keep)
