"""Token ids in compressed block files, by adaptive context mixing and range coding.

Each id is predicted from what its block has shown so far: how often each id came
(order 0), and which id last followed the previous one and the previous two (orders
1 and 2). The three predictions are mixed by how often each has been right, and the
id's share of the mixed distribution drives a range coder (of the kind called rANS,
which reads without dividing by the range). Counts and shares are taken anew whenever
the block has doubled, so an id takes few steps. Blocks start afresh and carry a checksum, so each can be read and verified on its own. All blocks of a batch
are coded side by side, one id of each at a time.

A file is a Parquet table. Each row holds some documents in ascending order: their
ids and numbers of tokens, and the coded blocks of their joined tokens.
"""

from __future__ import annotations

import functools
import itertools
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ratesmith.llm import text

BLOCK = 4096
#: Ids must be smaller than this.
IDS = 1 << 17
_ROW_TOKENS = 64 * BLOCK
_LANES = 1024
#: The coder's range, the smallest state between two ids, and the bits by which a state may exceed an id's width.
_BITS = np.uint64(28)
_TOTAL = 1 << 28
_SPOT = np.uint64(_TOTAL - 1)
_LEAST = np.uint64(1 << 31)
_ROOM = np.uint64(35)
_WORD, _LOW = np.uint64(32), np.uint64(0xFFFFFFFF)
_FIRST = 32
_SLOTS = 1 << 11
_REMEMBERED = 1_500_000
_SLOT_BITS = 22
_SLOT_SHIFT = np.uint64(64 - _SLOT_BITS)
#: ASCII marks, but for the apostrophe, which may begin a token of its own with the letters after it.
_MARKS = "".join(x for x in string.punctuation if x != "'")
#: Letters below this have been letters in every version of Unicode that tokenizers use.
_OLD_LETTERS = "\u0250"
#: Byte-level tokenizers write bytes that are no visible character of Latin-1 as characters from U+0100 on.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_NAMES = {byte: chr(0x100 + k) for k, byte in enumerate(_HIDDEN)}
_BLANK = _BYTE_NAMES[0x20]
#: White space that takes more care than single blanks and line ends.
_UNEVEN = ["  ", " \n", "\n ", "\n\n", *(x for x in map(chr, range(0x3001)) if x.isspace() and x not in " \n")]


class _Orders:
    """What orders 1 and 2 expect in many blocks at the same position: the id that last came in this context."""

    def __init__(self, lanes: int) -> None:
        self.bases = np.arange(lanes) * _SLOTS
        self.tables = [np.zeros(lanes * _SLOTS, np.int32) for _ in (1, 2)]
        self.one = self.before = np.zeros(lanes, np.int64)

    def guess(self) -> list[np.ndarray]:
        """The ids that orders 2 and 1 expect."""
        mixed = self.one * 40503
        self.slots = [self.bases + (x >> 4 & _SLOTS - 1) for x in (mixed + self.before, mixed)]
        return [table.take(slot, mode="clip") for table, slot in zip(self.tables, self.slots, strict=True)]

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids that came."""
        for table, slot in zip(self.tables, self.slots, strict=True):
            table[slot] = ids
        self.before, self.one = self.one * 30011, ids


class _Parts:
    """How the coder's range is mixed: a part each for order 2, order 1, ids seen before, and all ids.

    A part is as wide as its model was right in the last stretch of the block.
    ``right`` has for each block how often order 2 was, it or order 1, and these or order 0.
    """

    def __init__(self, right: np.ndarray, length: int, seen: int) -> None:
        unit = _TOTAL // (length + 4)
        second, first, common = right
        #: Width of each id seen, for each time, and of each id in the last part.
        self.seen = unit * (common - first + 1) // seen
        self.any = unit * (length - common + 1) // IDS
        self.last = _TOTAL - self.any * IDS
        self.common = self.last - self.seen * seen
        self.first = self.common - unit * (first - second + 1)


def _stretches(longest: int) -> Iterator[tuple[int, int]]:
    """Parts of a block in which the mixture stays as it is: each is as long as all before it."""
    start, end = 0, _FIRST
    while start < longest:
        yield start, min(end, longest)
        start, end = end, 2 * end


def _at_first(lanes: int) -> _Parts:
    return _Parts(np.zeros((3, lanes), np.int64), 12, 1)


def encode_blocks(blocks: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Code each row of ``blocks``, whose first ``sizes`` ids count."""
    lanes = _LANES // 2
    return [payload for k in range(0, len(blocks), lanes) for payload in _encode(blocks[k : k + lanes], sizes[k : k + lanes])]


def _encode(blocks: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    lanes, longest = len(blocks), int(sizes.max())
    by_step = np.ascontiguousarray(blocks.T[:longest], np.int64)
    by_second, by_first = np.zeros((2, longest, lanes), bool)
    orders = _Orders(lanes)
    for step, ids in enumerate(by_step):
        second, first = orders.guess()
        by_second[step], by_first[step] = second == ids, first == ids
        orders.learn(ids)

    starts, widths = np.zeros((2, longest, lanes), np.int64)
    parts, known = _at_first(lanes), np.zeros((lanes, 1), np.int64)
    for start, end in _stretches(longest):
        if start:
            parts, known = _Parts(right, start - last, start), np.sort(blocks[:, :start], axis=1)
        coming, here = blocks[:, start:end], slice(start, end)
        smaller = np.stack([np.searchsorted(x, y) for x, y in zip(known, coming, strict=True)], axis=1)
        at = np.arange(lanes) * known.shape[1] + np.minimum(smaller, known.shape[1] - 1)
        times = np.where(known.take(at) == by_step[here], _runs(known)[1].take(at), 0)
        second, first, common = by_second[here], by_second[here] | by_first[here], times > 0
        starts[here] = np.where(common, parts.common + parts.seen * smaller, parts.last + parts.any * by_step[here])
        widths[here] = np.where(common, parts.seen * times, parts.any)
        starts[here] = np.where(second, 0, np.where(first, parts.first, starts[here]))
        widths[here] = np.where(second, parts.first, np.where(first, parts.common - parts.first, widths[here]))
        right, last = np.stack([x.sum(axis=0) for x in (second, first, first | common)]), start
    ended = np.arange(longest)[:, None] >= sizes
    starts[ended], widths[ended] = 0, _TOTAL

    # The coder goes backwards, so that ids are read forwards.
    out, places = np.zeros((lanes, BLOCK + 2), "<u4"), np.full(lanes, BLOCK + 2)
    state, starts, widths = np.full(lanes, _LEAST), starts.view(np.uint64), widths.view(np.uint64)
    for start, width in zip(starts[::-1], widths[::-1], strict=True):
        full = np.flatnonzero(state >= width << _ROOM)
        places[full] -= 1
        out[full, places[full]] = state[full] & _LOW
        state[full] >>= _WORD
        times = state // width
        state += times * (np.uint64(_TOTAL) - width) + start
    for word in (state & _LOW, state >> _WORD):
        places -= 1
        out[np.arange(lanes), places] = word
    return [row[place:].tobytes() for row, place in zip(out, places.tolist(), strict=True)]


def decode_blocks(payloads: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """The ids of all blocks in a row; ``sizes`` tells how many each holds."""
    found = np.zeros((len(payloads), BLOCK), np.int64)
    for k in range(0, len(payloads), _LANES):
        longest = int(sizes[k : k + _LANES].max())
        found[k : k + _LANES, :longest] = _decode(payloads[k : k + _LANES], longest)
    return found[np.arange(BLOCK) < sizes[:, None]]


def _decode(payloads: list[bytes], longest: int) -> np.ndarray:
    lanes = len(payloads)
    data = np.zeros((lanes, BLOCK + 3), "<u4")
    for row, payload in zip(data, payloads, strict=True):
        row[: len(payload) // 4] = np.frombuffer(payload, "<u4")
    state = data[:, 0].astype(np.uint64) << _WORD | data[:, 1]
    data, places = data.ravel(), np.arange(lanes) * (BLOCK + 3) + 2
    ends = places + BLOCK
    found, orders = np.zeros((longest, lanes), np.int64), _Orders(lanes)
    parts, known = _at_first(lanes), np.zeros((lanes, 1), np.int64)
    for start, end in _stretches(longest):
        if start:
            parts, known = _Parts(right, start - last, start), np.sort(found[:start].T, axis=1)
        smaller, times = _runs(known)
        # Half a unit more than the spot keeps the quotient's whole part exact.
        rows, share = np.arange(lanes) * known.shape[1], 1 / parts.seen
        shift = rows + (0.5 - parts.common) * share
        # One number for all that is looked up together: the id, how many are smaller and how many equal it.
        known = known.ravel() << 32 | smaller << 16 | times
        right, last = np.zeros((3, lanes), np.int64), start
        for step in range(start, end):
            second, first = orders.guess()
            spot = (state & _SPOT).view(np.int64)
            by_second, by_first, common = spot < parts.first, spot < parts.common, spot < parts.last
            right += (by_second, by_first, common)
            # First as if all ids had been seen and none was guessed.
            at = (spot * share + shift).astype(np.int64)
            entry = known.take(at, mode="clip")
            ids, width = entry >> 32, (entry & 0xFFFF) * parts.seen
            begin = (entry >> 16 & 0xFFFF) * parts.seen + parts.common
            new = np.flatnonzero(~common)
            if len(new):
                unit = parts.any[new]
                ids[new] = place = (spot[new] - parts.last[new]) // unit
                begin[new], width[new] = parts.last[new] + unit * place, unit
            guessed = np.flatnonzero(by_first)
            if len(guessed):
                two, middle = by_second[guessed], parts.first[guessed]
                ids[guessed] = np.where(two, second[guessed], first[guessed])
                begin[guessed] = np.where(two, 0, middle)
                width[guessed] = np.where(two, middle, parts.common[guessed] - middle)
            state = width.view(np.uint64) * (state >> _BITS) + (spot - begin).view(np.uint64)
            low = np.flatnonzero(state < _LEAST)
            # Blocks that have ended go on with meaningless but valid ids.
            state[low] = state[low] << _WORD | data[np.minimum(places[low], ends[low])]
            places[low] += 1
            found[step] = ids
            orders.learn(ids)
    return found.T


def _runs(known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place in rows of ascending ids, how many are smaller than its id and how many equal it."""
    lanes, size = known.shape
    new = np.ones((lanes, size), bool)
    new[:, 1:] = known[:, 1:] != known[:, :-1]
    starts = np.flatnonzero(new)
    counts = np.diff(starts, append=lanes * size)
    return np.repeat(starts % size, counts), np.repeat(counts, counts)


class TokenCoder:
    """Ids of texts from a byte-level tokenizer file; each distinct word is encoded once and remembered.

    A word is looked up by a 64-bit hash of its bytes and of what stands before it:
    nothing, a blank (part of the word's first token) or a line end (a token of its own).
    The leading bits of the hash tell its slot in a table; words whose slot was taken stand in a sorted list.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        [self.line_end] = self._ids("\n").tolist()
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str("é b.,")
        #: Whether the tokenizer changes no text and splits it into runs of letters, with the blank before them, and of marks.
        self._by_runs = self.tokenizer.normalizer is None and [x for x, _ in split] == ["Ã©", "Ġb", ".,"]
        self._forget()

    def _ids(self, content: str) -> np.ndarray:
        [found] = self.tokenizer.encode_batch_fast([content], add_special_tokens=False)
        return np.array(found.ids, "<u4")

    def _forget(self) -> None:
        # The first entry stands for empty slots.
        self.keys, self.ids = np.zeros(1, np.uint64), np.zeros(0, "<u4")
        self.starts = self.counts = np.zeros(1, np.int64)
        self.slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self.crowded, self.crowded_places = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def _run_ids(self, run: str) -> list[int]:
        """Ids of one run of letters or marks, for which the tokenizer's model needs no further splitting."""
        if not run.isascii():
            run = run.encode().decode("latin-1").translate(_BYTE_NAMES)
        elif run[0] == " ":
            run = _BLANK + run[1:]
        return [token.id for token in self.tokenizer.model.tokenize(run)]

    def _encode_words(self, words: list[str], lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row and their number for each; the line end before those in ``lines`` counts."""
        found: list[list[int] | None] = [None] * len(words)
        marks: dict[str, list[int]] = {"": []}
        if self._by_runs:
            for k, word in enumerate(words):
                letters = word.rstrip(_MARKS)
                if letters[letters[:1] == " " :].isalpha() and max(letters) < _OLD_LETTERS:
                    rest = word[len(letters) :]
                    if rest not in marks:
                        marks[rest] = self._run_ids(rest)
                    found[k] = self._run_ids(letters) + marks[rest]
        others = [k for k, ids in enumerate(found) if ids is None]
        if others:
            ids = self._ids("\n" + "\n".join([words[k] for k in others]))
            ends = np.flatnonzero(ids == self.line_end)
            for k, part in zip(others, np.split(ids, ends[1:]), strict=True):
                found[k] = part[1:].tolist()
        for k in np.flatnonzero(lines).tolist():
            found[k] = [self.line_end, *found[k]]
        return np.fromiter(itertools.chain.from_iterable(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found))

    def _remember(self, keys: np.ndarray, words: list[str], lines: np.ndarray) -> None:
        """Encode new words, each of which has a key that is not known yet."""
        ids, counts = self._encode_words(words, lines)
        places = np.arange(len(self.keys), len(self.keys) + len(keys), dtype=np.int32)
        self.keys = np.concatenate((self.keys, keys))
        self.starts = np.concatenate((self.starts, np.cumsum(counts) - counts + len(self.ids)))
        self.counts = np.concatenate((self.counts, counts))
        self.ids = np.concatenate((self.ids, ids))
        slots = keys >> _SLOT_SHIFT
        free = self.slots[slots] == 0
        self.slots[slots[free]] = places[free]
        late = self.slots[slots] != places
        crowded = np.concatenate((self.crowded, keys[late]))
        order = np.argsort(crowded, kind="stable")
        self.crowded = crowded[order]
        self.crowded_places = np.concatenate((self.crowded_places, places[late]))[order]

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is remembered; 0 if it is not."""
        places = self.slots[keys >> _SLOT_SHIFT]
        other = np.flatnonzero(self.keys[places] != keys)
        places[other] = 0
        if len(other) and len(self.crowded):
            at = np.minimum(np.searchsorted(self.crowded, keys[other]), len(self.crowded) - 1)
            places[other] = np.where(self.crowded[at] == keys[other], self.crowded_places[at], 0)
        return places

    def _apart(self, content: str) -> bool:
        """Whether blanks and line ends come one at a time between words, so that no token reaches over a word's start."""
        return not (
            content[-1:] in (" ", "\n")
            or any(x in content for x in _UNEVEN)
            or any(x in content for x in self.special)
        )

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the tokenizer gives them for the whole text."""
        apart = [self._apart(x) for x in texts]
        found = [[] if ok else [self._ids(x)] for x, ok in zip(texts, apart, strict=True)]
        for piece in text.pieces(pa.array([x if ok else "" for x, ok in zip(texts, apart, strict=True)], pa.string()), 1 << 20):
            words = text.words(piece, cased=True)
            if not len(words.rows):
                continue
            before = np.where(np.isin(words.starts, piece.bounds), 0, piece.data[words.starts - 1])
            keys = text.mixed(words.hashes + before.astype(np.uint64))
            if len(self.keys) > _REMEMBERED:
                self._forget()
            place = self._places(keys)
            missing = np.flatnonzero(place == 0)
            if len(missing):
                new, first = np.unique(keys[missing], return_index=True)
                at = missing[first]
                starts = words.starts[at] - (before[at] == 0x20)
                contents = [piece.data[x:y].tobytes().decode() for x, y in zip(starts.tolist(), words.ends[at].tolist(), strict=True)]
                self._remember(new, contents, before[at] == 0x0A)
                place[missing] = self._places(keys[missing])
            counts = self.counts[place]
            ends = np.cumsum(counts)
            ids = self.ids[np.repeat(self.starts[place] - ends + counts, counts) + np.arange(ends[-1])]
            last = np.flatnonzero(np.diff(words.rows, append=-1))
            for row, part in zip(words.rows[last].tolist(), np.split(ids, ends[last[:-1]]), strict=True):
                found[row].append(part)
        return [np.concatenate(x) if x else np.zeros(0, "<u4") for x in found]


@functools.lru_cache(maxsize=2)
def token_coder(tokenizer_file: str) -> TokenCoder:
    """The coder of a tokenizer file, made once in each process."""
    return TokenCoder(tokenizer_file)


def write_token_files(
    documents: DataFrame, tokenizer_file: str, path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode all texts and write their ids to ``path``, a new folder, in ascending order of document ids.

    ``end_id`` is appended to each document. A null text counts as empty.
    """
    source = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = T.StructType([T.StructField("doc_ids", T.ArrayType(source.schema["doc_id"].dataType))])
    for field in T.StructType.fromDDL("sizes array<bigint>, blocks array<binary>, checksums array<bigint>"):
        schema.add(field)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, documents, encoded = token_coder(tokenizer_file), [], []
        for batch in text.slices(batches, 1, 1 << 24):
            texts = [x or "" for x in batch.column(1).to_pylist()]
            for k in range(0, len(texts), 1024):
                encoded += [np.append(x, np.uint32(end_id)) for x in coder.encode(texts[k : k + 1024])]
            documents.append(batch.column(0))
            # Many blocks side by side take less time each.
            if sum(map(len, encoded)) >= _LANES * BLOCK:
                yield from _file_rows(pa.concat_arrays(documents), encoded, schema.names)
                documents, encoded = [], []
        if encoded:
            yield from _file_rows(pa.concat_arrays(documents), encoded, schema.names)

    ordered.mapInArrow(encode, schema).write.parquet(path)


def _file_rows(documents: pa.Array, encoded: list[np.ndarray], names: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of a token file for some documents and their ids."""
    sizes = np.array([len(x) for x in encoded])
    rows = np.split(np.arange(len(encoded)), np.flatnonzero(np.diff(np.cumsum(sizes) // _ROW_TOKENS)) + 1)
    parts = [np.concatenate([encoded[k] for k in row]) for row in rows]
    for row, payloads in zip(rows, _coded_together(parts), strict=True):
        columns = [
            pa.ListArray.from_arrays(pa.array([0, len(row)], pa.int32()), documents.slice(int(row[0]), len(row))),
            pa.array([sizes[row]], pa.list_(pa.int64())),
            pa.array([payloads], pa.list_(pa.binary())),
            pa.array([[zlib.crc32(x) for x in payloads]], pa.list_(pa.int64())),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=names)


def _coded_together(parts: list[np.ndarray]) -> list[list[bytes]]:
    """The coded blocks of each part, made side by side; a part's last block may be short."""
    counts = [-(-len(x) // BLOCK) for x in parts]
    blocks = np.zeros((sum(counts), BLOCK), np.int64)
    sizes = np.full(sum(counts), BLOCK)
    for last, part in zip(np.cumsum(counts), parts, strict=True):
        first = last - -(-len(part) // BLOCK)
        blocks[first:last].ravel()[: len(part)] = part
        sizes[last - 1] = len(part) - (last - first - 1) * BLOCK
    coded = encode_blocks(blocks, sizes)
    ends = np.cumsum(counts)
    return [coded[end - count : end] for end, count in zip(ends, counts, strict=True)]


def read_token_files(files: DataFrame) -> DataFrame:
    """Columns doc_id and ids of all documents in token files; ``files`` is the table that was written.

    A block whose checksum differs raises an error.
    """
    schema = T.StructType([T.StructField("doc_id", files.schema["doc_ids"].dataType.elementType)])
    schema.add("ids", T.ArrayType(T.IntegerType()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, documents in _decoded(batches):
            sizes = np.array([len(x) for x in ids])
            places = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
            values = pa.array(np.concatenate(ids).astype(np.int32))
            yield pa.RecordBatch.from_arrays([documents, pa.ListArray.from_arrays(places, values)], names=schema.names)

    return files.select("doc_ids", "sizes", "blocks", "checksums").mapInArrow(decode, schema)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], pa.Array]]:
    """The documents' token arrays and their ids, for a bounded number of rows at a time."""
    for whole in batches:
        for low in range(0, whole.num_rows, 32):
            batch = whole.slice(low, 32)
            payloads = batch.column(2).flatten().to_pylist()
            sums = batch.column(3).flatten().to_numpy()
            if any(zlib.crc32(x) != y for x, y in zip(payloads, sums.tolist(), strict=True)):
                raise ValueError("a block of a token file is damaged")
            sizes = batch.column(1).flatten().to_numpy()
            counts = []
            for row in batch.column(1):
                total = int(row.values.to_numpy().sum())
                counts += [BLOCK] * (total // BLOCK) + [total % BLOCK] * (total % BLOCK > 0)
            tokens = decode_blocks(payloads, np.array(counts))
            yield np.split(tokens, np.cumsum(sizes)[:-1]), batch.column(0).flatten()


def checksums(files: DataFrame) -> DataFrame:
    """Read token files and return each document's ``doc_id``, ``n_tokens`` and ``ids_crc32``.

    The CRC-32 is that of the ids as little-endian 32-bit integers.
    """
    schema = T.StructType([T.StructField("doc_id", files.schema["doc_ids"].dataType.elementType)])
    schema.add("n_tokens", T.LongType()).add("ids_crc32", T.LongType())

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, documents in _decoded(batches):
            sums = [zlib.crc32(x.astype("<u4").tobytes()) for x in ids]
            columns = [documents, pa.array([len(x) for x in ids], pa.int64()), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return files.select("doc_ids", "sizes", "blocks", "checksums").mapInArrow(verify, schema)
