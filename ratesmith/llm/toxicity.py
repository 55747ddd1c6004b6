"""Toxic spans and document scores from a linear-chain conditional random field.

The field tags each word as toxic or plain. A word's features are its whole form
and its first letters; only features that speak for toxicity in labelled texts
have weights. Forward-backward sums give each word's probability of being toxic
in its context. Words at or above one half form the offending spans, and a
logistic curve turns a text's expected number of toxic words into its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratesmith.llm import text

#: Lengths in bytes of the word beginnings that are features besides the whole word.
PREFIXES = (4, 5, 6)
#: Words on each side of a labelled word that training sees.
_CONTEXT = 4
#: Least log-likelihood ratio of a cue: chance alone reaches it about once in 100,000 features.
_EVIDENCE = 18.2


class Tagger(NamedTuple):
    """Feature hashes in ascending order and their weights, the chain's weights, and the score curve."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray
    curve: tuple[float, float]


def _lowered(piece: text.Piece) -> text.Piece:
    """Small letters for the capitals of Latin scripts whose UTF-8 forms differ in one bit."""
    data = piece.data.copy()
    capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)
    data[1:][capital] += 0x20
    data[(data >= 0x41) & (data <= 0x5A)] += 0x20
    return piece._replace(data=data)


def _features(piece: text.Piece) -> tuple[text.Words, list[np.ndarray]]:
    """The plain words of a piece, and for each kind of feature one hash a word (0: none)."""
    piece = _lowered(piece)
    words = text.words(piece, text.PLAIN_BYTES)
    lengths = words.ends - words.starts
    packed = np.zeros(len(lengths), np.uint64)
    found = [words.hashes | np.uint64(1)]
    for place in range(max(PREFIXES)):
        here = piece.data[np.minimum(words.starts + place, len(piece.data) - 1)] if len(lengths) else packed
        packed |= np.where(lengths > place, here, 0).astype(np.uint64) << np.uint64(8 * place)
        if place + 1 in PREFIXES:
            hashes = text.mixed(packed ^ np.uint64(0xA5 << 56)) | np.uint64(1)
            found.append(np.where(lengths > place, hashes, np.uint64(0)))
    return words, found


def _emissions(tagger: Tagger, kinds: list[np.ndarray]) -> np.ndarray:
    """Each word's own evidence for being toxic, as log odds."""
    out = np.full(len(kinds[0]), tagger.bias)
    for hashes in kinds:
        at, which = text.matches(tagger.features, hashes)
        out[at] += tagger.weights[which]
    return out


def marginals(emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each word's probability of being toxic, by forward and backward sums along each chain.

    ``bounds`` holds the chains' n + 1 offsets. Both sums are kept as the ratio of
    the toxic to the plain state, one step of all chains at a time.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    stay, enter, leave, remain = np.exp(transitions).ravel()
    own = np.exp(np.clip(emissions, -40, 40))
    ahead, behind = np.empty_like(own), np.ones_like(own)
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(1, longest + 1), side="right")
    for step in range(longest):
        at = starts[: active[step]] + step
        if step:
            past = ahead[at - 1]
            ahead[at] = own[at] * (enter + past * remain) / (stay + past * leave)
        else:
            ahead[at] = own[at]
    for step in range(longest - 2, -1, -1):
        at = starts[: active[step + 1]] + step
        future = own[at + 1] * behind[at + 1]
        behind[at] = (leave + remain * future) / (stay + enter * future)
    odds = ahead * behind
    return odds / (1 + odds)


def _tagged(column: pa.Array, tagger: Tagger) -> Iterator[tuple[text.Piece, text.Words, np.ndarray]]:
    """Pieces of a batch with their words and toxic probabilities; each text is a chain."""
    for piece in text.pieces(column):
        words, kinds = _features(piece)
        bounds = np.searchsorted(words.starts, piece.bounds)
        yield piece, words, marginals(_emissions(tagger, kinds), tagger.transitions, bounds)


def _evidence(column: pa.Array, tagger: Tagger) -> np.ndarray:
    """Each text's sum of squared probabilities: near its number of toxic words, however long it is."""
    found, counts = [np.zeros(0)], np.zeros(len(column), np.int64)
    for piece in text.pieces(column):
        words, kinds = _features(piece)
        found.append(_emissions(tagger, kinds))
        counts += np.bincount(words.rows, minlength=len(column))
    bounds = np.concatenate(([0], np.cumsum(counts)))
    toxic = marginals(np.concatenate(found), tagger.transitions, bounds)
    return np.diff(np.concatenate(([0.0], np.cumsum(toxic**2)))[bounds])


def score(documents: DataFrame, tagger: Tagger, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more likely toxic) and ``predicted`` (1 from one half).

    A null or empty text scores as one without toxic words. The new columns
    replace columns of the same names.
    """

    def compute(column: pa.Array) -> list:
        slope, middle = tagger.curve
        value = 1 / (1 + np.exp(-slope * (np.log(_evidence(column, tagger) + 1e-3) - middle)))
        return [value, (value >= 0.5).astype(np.int32)]

    return text.with_columns(documents, text_column, [("score", "double"), ("predicted", "int")], compute, keep)


def spans(documents: DataFrame, tagger: Tagger, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``toxic_spans``: character offsets (start, end) and probability of each toxic passage.

    Neighbouring words at or above one half form one passage. Texts without any,
    null texts included, have an empty list.
    """

    def compute(column: pa.Array) -> list:
        found: list[list] = [[] for _ in range(len(column))]
        done = np.zeros(len(column), np.int64)
        for piece, words, toxic in _tagged(column, tagger):
            chars = np.concatenate(([0], np.cumsum((piece.data & 0xC0) != 0x80)))
            base = dict(zip(piece.rows.tolist(), (done[piece.rows] - chars[piece.bounds[:-1]]).tolist(), strict=True))
            last = -2
            for k in np.flatnonzero(toxic >= 0.5).tolist():
                row = int(words.rows[k])
                start, end = (int(chars[x]) + base[row] for x in (words.starts[k], words.ends[k]))
                if k == last + 1 and found[row]:
                    found[row][-1] |= {"end": end, "probability": max(found[row][-1]["probability"], float(toxic[k]))}
                else:
                    found[row].append({"start": start, "end": end, "probability": float(toxic[k])})
                last = k
            done[piece.rows] += np.diff(chars[piece.bounds])
        return [found]

    kind = "array<struct<start: bigint, end: bigint, probability: double>>"
    return text.with_columns(documents, text_column, [("toxic_spans", kind)], compute, keep)


def fit_tagger(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_documents: int = 3000,
) -> Tagger:
    """Learn a tagger from documents labelled 1 (toxic) or 0.

    At most ``max_documents`` of each label are used, chosen by the hash of their
    ids. Their words become labelled tokens: a word of a toxic document is toxic if
    one of its features is far commoner in toxic documents than in others. Without
    documents of both labels the tagger finds nothing toxic.
    """
    labels = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).dropna()
    drawn = labels.where("toxic = 1").orderBy(F.xxhash64("id"), "id").limit(max_documents)
    drawn = drawn.union(labels.where("toxic = 0").orderBy(F.xxhash64("id"), "id").limit(max_documents))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).dropna()
    sample = text.stored(texts.join(F.broadcast(drawn), "id").select("text", "toxic"), "toxicity-sample")
    sizes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Tagger(np.ones(1, np.uint64), np.zeros(1), -20.0, np.zeros((2, 2)), (1.0, 0.0))
    features = _cues(sample, sizes)
    tagger = _train(features, _windows(sample, features))
    return tagger._replace(curve=_curve(sample, tagger))


def _cues(sample: DataFrame, sizes: dict[int, int], most: int = 20_000) -> np.ndarray:
    """Hashes of features that are 20 times commoner in toxic texts by more than chance, at most ``most``."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            toxic = np.asarray(batch.column(1))
            for piece in text.pieces(batch.column(0)):
                words, kinds = _features(piece)
                hashes, rows = np.concatenate(kinds), np.tile(words.rows, len(kinds))
                once = np.unique(hashes ^ text.mixed(rows.astype(np.uint64)), return_index=True)[1]
                once = once[hashes[once] > 0]
                label_of = toxic[rows[once]]
                for label in (0, 1):
                    known, counts = np.unique(hashes[once[label_of == label]], return_counts=True)
                    columns = [known.view(np.int64), np.full(len(known), label, np.int32), counts]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["feature", "label", "texts"])

    counted = sample.mapInArrow(distinct, "feature bigint, label int, texts bigint").groupBy("feature")
    counted = counted.agg(
        F.sum(F.expr("if(label = 1, texts, 0)")).alias("toxic"), F.sum(F.expr("if(label = 0, texts, 0)")).alias("plain")
    )
    share = sizes[1] / (sizes[0] + sizes[1])
    evidence = F.expr(
        f"2 * (toxic * ln(toxic / ((toxic + plain) * {share!r}D)) + if(plain = 0, 0, plain * ln(plain / ((toxic + plain) * {1 - share!r}D))))"
    )
    ratio = (F.col("toxic") / sizes[1]) / ((F.col("plain") + 0.5) / sizes[0])
    best = counted.where((F.col("toxic") > 0) & (evidence >= _EVIDENCE) & (ratio >= 20)).orderBy(F.desc("toxic"), "feature").limit(most)
    found = np.array([row.feature for row in best.select("feature").collect()], np.int64).view(np.uint64)
    return np.sort(found) if len(found) else np.ones(1, np.uint64)


def _windows(sample: DataFrame, features: np.ndarray, most: int = 8_000) -> list:
    """At most ``most`` short stretches of labelled words around cues and around other words."""
    finder = Tagger(features, np.ones(len(features)), 0.0, np.zeros((2, 2)), (1.0, 0.0))
    kinds_n, width = 1 + len(PREFIXES), 2 * _CONTEXT + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            toxic = np.asarray(batch.column(1))
            for piece in text.pieces(batch.column(0)):
                words, kinds = _features(piece)
                cue = _emissions(finder, kinds) > 0
                chosen = cue | (words.hashes % np.uint64(50) == 0)
                centre = np.flatnonzero(chosen[_CONTEXT : len(cue) - _CONTEXT]) + _CONTEXT
                if not len(centre):
                    continue
                at = centre[:, None] + np.arange(-_CONTEXT, _CONTEXT + 1)
                same = words.rows[at] == words.rows[centre][:, None]
                centre, at = centre[same.all(axis=1)], at[same.all(axis=1)]
                tags = cue[at] & (toxic[words.rows[centre]] == 1)[:, None]
                hashes = np.stack([k[at] for k in kinds], axis=2).reshape(len(at), -1).view(np.int64)
                columns = [pa.array(list(hashes)), pa.array(list(tags.astype(np.int32)))]
                yield pa.RecordBatch.from_arrays(columns, names=["hashes", "tags"])

    cuts = sample.mapInArrow(cut, "hashes array<bigint>, tags array<int>")
    rows = cuts.orderBy(F.xxhash64("hashes"), "hashes", "tags").limit(most).collect()
    hashes = np.array([r.hashes for r in rows], np.int64).view(np.uint64).reshape(-1, width, kinds_n)
    return [hashes, np.array([r.tags for r in rows], float).reshape(-1, width)]


def _train(features: np.ndarray, windows: list, steps: int = 100, rate: float = 0.3, decay: float = 1e-4) -> Tagger:
    """Maximise the likelihood of the labelled stretches by gradient ascent with adaptive steps."""
    hashes, tags = windows
    place = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
    known = features[place] == hashes
    place[~known] = len(features)
    n, width = tags.shape
    # Feature weights, the bias, then the four weights of neighbouring tags.
    values = np.zeros(len(features) + 6)
    values[-5] = -6.0
    squares = np.full(len(values), 1e-8)
    bounds = np.arange(n + 1) * width
    pairs = np.array([((tags[:, :-1] == a) & (tags[:, 1:] == b)).sum() for a in (0, 1) for b in (0, 1)])
    for _ in range(steps if n else 0):
        values[len(features)] = 0
        emissions = values[place].sum(axis=2) + values[-5]
        chain = values[-4:].reshape(2, 2)
        toxic = marginals(emissions.ravel(), chain, bounds).reshape(n, width)
        slope = np.zeros(len(values))
        slope[: len(features) + 1] = np.bincount(place.ravel(), np.repeat((tags - toxic).ravel(), place.shape[2]), len(features) + 1)
        slope[-5] = (tags - toxic).sum()
        slope[-4:] = pairs - _pair_counts(emissions, chain, toxic)
        slope = slope / n - decay * values
        squares = 0.9 * squares + 0.1 * slope**2
        values += rate * slope / np.sqrt(squares + 1e-10) * 0.3
    return Tagger(features, values[: len(features)], float(values[-5]), values[-4:].reshape(2, 2), (1.0, 0.0))


def _pair_counts(emissions: np.ndarray, chain: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Expected number of neighbours tagged plain-plain, plain-toxic, toxic-plain and toxic-toxic."""
    n, width = emissions.shape
    weight = np.exp(chain)
    own = np.stack([np.ones_like(emissions), np.exp(np.clip(emissions, -40, 40))], axis=2)
    ahead, behind = np.empty_like(own), np.ones_like(own)
    for step in range(width):
        ahead[:, step] = own[:, step] * (ahead[:, step - 1] @ weight if step else 1)
        ahead[:, step] /= ahead[:, step].sum(axis=1, keepdims=True)
    for step in range(width - 2, -1, -1):
        behind[:, step] = (own[:, step + 1] * behind[:, step + 1]) @ weight.T
        behind[:, step] /= behind[:, step].sum(axis=1, keepdims=True)
    joint = ahead[:, :-1, :, None] * weight * (own * behind)[:, 1:, None, :]
    joint /= joint.sum(axis=(2, 3), keepdims=True)
    return joint.sum(axis=(0, 1)).ravel()


def _curve(sample: DataFrame, tagger: Tagger) -> tuple[float, float]:
    """Slope and middle of the logistic curve from a text's evidence to its label."""

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            columns = [pa.array(_evidence(batch.column(0), tagger)), batch.column(1)]
            yield pa.RecordBatch.from_arrays(columns, names=["evidence", "toxic"])

    rows = sample.mapInArrow(evidence, "evidence double, toxic int").collect()
    value = np.log(np.array([r.evidence for r in rows]) + 1e-3)
    label = np.array([r.toxic for r in rows], float)
    design = np.stack([value, np.ones_like(value)], axis=1)
    weights = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-design @ weights))
        slope = design.T @ (label - chance) - 0.1 * weights
        bend = (design * (chance * (1 - chance))[:, None]).T @ design + 0.1 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(weights[0]), float(-weights[1] / weights[0]) if weights[0] else 0.0
