"""Encoding and decoding with a SentencePiece model of merge type, exactly as its own library does.

Merging joins the best-scored neighbours until none can be joined. The same result
is found from left to right: take the longest piece that begins here, check that
merging would keep it apart from the piece before it, and otherwise try a shorter
piece or step back. A bit field marks places from which no valid way leads on, so
that none is tried twice. Pieces never reach over the start of a word, so each
distinct word is encoded once and remembered.
"""

from __future__ import annotations

import functools
import hashlib
import re
import struct

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from ratesmith.llm import text

SPACE = "▁"
#: Piece types of the model format.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_REMEMBERED, _REMEMBERED_PAIRS = 250_000, 250_000
#: Longer words hardly recur and would fill the memory. They are cut where that is safe.
_LONG = 100


class PieceCoder:
    """Encoder and decoder for one model file (merge type, byte fallback, no text normalisation)."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback:
            raise ValueError("the model must be of merge type with byte fallback")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("the model must keep texts as they are and begin them with a space")
        self.ids = {p.piece: k for k, p in enumerate(model.pieces) if p.type == _NORMAL}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == _NORMAL}
        self.begin, self.end = (next(k for k, p in enumerate(model.pieces) if p.piece == x) for x in ("<s>", "</s>"))
        byte_ids = [k for k, p in enumerate(model.pieces) if p.type == _BYTE]
        self.byte_ids = {int(model.pieces[k].piece[1:-1], 16): k for k in byte_ids}
        unknown = model.trainer_spec.unk_surface.encode()
        surface = {_CONTROL: b"", _UNKNOWN: unknown}
        self.surfaces = [surface.get(p.type, p.piece.replace(SPACE, " ").encode()) for p in model.pieces]
        for byte, k in self.byte_ids.items():
            self.surfaces[k] = bytes([byte])
        self._spaced = {k for piece, k in self.ids.items() if piece.startswith(SPACE)}
        self._pieces = [p.piece for p in model.pieces]
        #: Pieces that merging leaves whole. Others never occur in a text.
        self._whole = {piece: k for piece, k in self.ids.items() if self.merged(piece) == [piece]}
        self._longest = max(map(len, self._whole))
        self._matches = ahocorasick.Automaton()
        for piece in self._whole:
            self._matches.add_word(piece, piece)
        #: For two pieces, whether merging their joint text anew gives these two again.
        self._apart = _Memory(self._stay_apart, _REMEMBERED_PAIRS)
        #: All neighbouring characters within pieces, with plain spaces.
        self._joined = {piece[k : k + 2].replace(SPACE, " ") for piece in self.ids for k in range(len(piece) - 1)}
        singles = "".join(re.escape(piece) for piece in self.ids if len(piece) == 1)
        #: Matches one character that the model has no piece for.
        self._foreign = re.compile(f"([^{singles}])")
        self._words = _Memory(self._encode_word, _REMEMBERED)
        #: Long runs of spaces become this many at a time, if merging doubles them up to there.
        self._spaces = 1
        while SPACE * 2 * self._spaces in self._whole:
            self._spaces *= 2

    def merged(self, word: str) -> list[str]:
        """The word's pieces by plain merging: join the best-scored neighbours, the leftmost of equals."""
        parts, score = list(word), self.scores.get
        joined = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while joined and (best := max(joined)) != -np.inf:
            k = joined.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del joined[k]
            if k < len(joined):
                joined[k] = score(parts[k] + parts[k + 1], -np.inf)
            if k:
                joined[k - 1] = score(parts[k - 1] + parts[k], -np.inf)
        return parts

    def _stay_apart(self, pair: int) -> bool:
        first, second = self._pieces[pair >> 32], self._pieces[pair & 0xFFFFFFFF]
        return self.merged(first + second) == [first, second]

    def search(self, word: str) -> list[int] | None:
        """Ids of the word's pieces by backtracking over longest matches; None if there is no way through."""
        longest, known, apart, reach = self._matches.longest_prefix, self._whole.get, self._apart, self._longest
        found: list[int] = []
        last, failed, at, size = -1, 0, 0, len(word)
        length = longest(word[:reach])
        while at < size:
            while length:
                piece = known(word[at : at + length])
                if piece is not None and not (failed and failed >> (at + length) & 1) and (last < 0 or apart[last << 32 | piece]):
                    break
                length -= 1
            if length:
                found.append(piece)
                last = piece
                at += length
                length = longest(word[at : at + reach])
            elif found:
                failed |= 1 << at
                length = len(self._pieces[found.pop()])
                at -= length
                length -= 1
                last = found[-1] if found else -1
            else:
                return None
        return found

    def _encode_word(self, word: str) -> bytes:
        """Ids of one word with the spaces before it, as little-endian 32-bit integers."""
        if word.startswith("  "):
            return self._encode_spaced(word)
        if len(word) > _LONG:
            # Where no piece holds two neighbouring characters together, the parts are encoded by themselves.
            cuts = [k for k in range(1, len(word)) if word[k - 1 : k + 1] not in self._joined]
            if cuts:
                return b"".join([self._words[word[a:b]] for a, b in zip([0, *cuts], [*cuts, len(word)])])
        word = word.replace(" ", SPACE)
        found = self.search(word)
        if found is None:
            found = []
            for part in self._foreign.split(word):
                found += (self.search(part) or self._encode_char(part)) if part else []
        return struct.pack(f"<{len(found)}I", *found)

    def _encode_spaced(self, word: str) -> bytes:
        """Ids of a word after several spaces. These have equal scores, which only plain merging settles."""
        count = len(word) - len(word.lstrip(" "))
        # Merging pairs them up from the left, so what comes first in a long run is alike.
        whole = max(0, count // self._spaces - 2)
        found = [self._whole.get(SPACE * self._spaces)] * whole
        rest = word[whole * self._spaces :]
        # Only characters that a piece may join to the spaces can change how these merge.
        end = next((k for k in range(count - whole * self._spaces + 1, len(rest)) if rest[k - 1 : k + 1] not in self._joined), len(rest))
        for part in self.merged(rest[:end].replace(" ", SPACE)):
            found += [self.ids[part]] if part in self.ids else self._encode_char(part)
        return np.array(found, "<u4").tobytes() + (self._words[rest[end:]] if end < len(rest) else b"")

    def _encode_char(self, char: str) -> list[int]:
        """Ids of a character without a piece: one for each of its bytes."""
        return [self.byte_ids[x] for x in char.encode("utf-8", "replace")]

    def encode(self, content: str) -> np.ndarray:
        """Ids of a text, without begin and end."""
        if not content:
            return np.zeros(0, "<u4")
        content = " " + content.replace(SPACE, " ")
        if "  " in content or "\0" in content:
            words = re.findall(" +[^ \n]*|\n|[^ \n]+", content)
        else:
            words = content.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        return np.frombuffer(b"".join(map(self._words.__getitem__, words)), "<u4")

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; bytes that form no character become U+FFFD, one each."""
        data = b"".join(map(self.surfaces.__getitem__, ids))
        first = next((k for k in ids if k not in (self.begin, self.end)), None)
        if first in self._spaced:
            data = data[1:]
        try:
            return data.decode("utf-8")
        except UnicodeDecodeError:
            return _decode_each(data)


def _decode_each(data: bytes) -> str:
    out, at = [], 0
    while at < len(data):
        try:
            out.append(data[at:].decode("utf-8"))
            break
        except UnicodeDecodeError as error:
            out.append(data[at : at + error.start].decode("utf-8") + "�")
            at += error.start + 1
    return "".join(out)


class _Memory(dict):
    """Results of a function by argument, but for long texts; begins anew when it holds too many."""

    def __init__(self, function, limit: int) -> None:
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if isinstance(key, str) and len(key) > _LONG:
            return self.function(key)
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value


@functools.lru_cache(maxsize=2)
def coder(model_file: str) -> PieceCoder:
    """The coder of a model file, made once in each process."""
    return PieceCoder(model_file)


def encode_texts(
    documents: DataFrame, model_file: str, text_column: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``piece_ids``: the ids of each whole text between the begin and end ids.

    A null text is encoded like an empty one. The model file must be readable on
    every executor. A column named ``piece_ids`` is replaced.
    """

    def compute(column: pa.Array) -> list:
        model = coder(model_file)
        ends = np.array([model.begin], "<u4"), np.array([model.end], "<u4")
        parts = [np.concatenate((ends[0], model.encode(x or ""), ends[1])) for x in column.to_pylist()]
        return [_lists(parts)]

    return text.with_columns(documents, text_column, [("piece_ids", "array<int>")], compute, keep)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    places = np.concatenate(([0], np.cumsum([len(x) for x in parts]))).astype(np.int32)
    values = np.concatenate(parts) if parts else np.zeros(0, "<u4")
    return pa.ListArray.from_arrays(pa.array(places), pa.array(values.astype(np.int32)))


def decode_ids(documents: DataFrame, model_file: str, ids_column: str = "piece_ids", keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``: the text of each list of ids; null for a null list."""

    def compute(column: pa.Array) -> list:
        model = coder(model_file)
        return [[None if ids is None else model.decode(ids) for ids in column.to_pylist()]]

    return text.with_columns(documents, ids_column, [("decoded", "string")], compute, keep)


def digests(documents: DataFrame, model_file: str, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encode and decode each whole text, and add digests that tell whether two systems agree.

    Adds ``n_tokens`` (ids with begin and end), ``ids_sha256`` (of the ids as
    little-endian 32-bit integers) and ``decoded_sha256`` (of the decoded text).
    Null counts as an empty text. Columns of these names are replaced.
    """

    def compute(column: pa.Array) -> list:
        model = coder(model_file)
        counts, of_ids, of_texts = [], [], []
        for content in column:
            ids = np.concatenate(([model.begin], model.encode(content.as_py() or ""), [model.end])).astype("<u4")
            counts.append(len(ids))
            of_ids.append(hashlib.sha256(ids.tobytes()).hexdigest())
            of_texts.append(hashlib.sha256(model.decode(ids.tolist()).encode()).hexdigest())
        return [counts, of_ids, of_texts]

    fields = [("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    return text.with_columns(documents, text_column, fields, compute, keep)
