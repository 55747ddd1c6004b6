"""Packing and the two corpus audits against brute force, on small made-up documents."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratesmith.llm import divergence, filter_audit, packing

# Columns after source are named like the operators' own.
SCHEMA = "doc_id bigint, text string, lang string, source string, part string, failed string, value string, number string"
WORDS = "river Water house été 水 time PEOPLE light a b stone".split()


@pytest.fixture
def documents(spark):
    """Null, empty, repeated, odd and long texts among plain ones of uneven sources; one row twice."""
    rng = random.Random(5)
    texts = [None, "", " \t\n ", "... !!! 123", "<|endoftext|> a  b\n\n", "x" * 5000, " ".join(WORDS[k % 9] for k in range(30_000))]
    for _ in range(160):
        first = rng.randrange(5)
        texts.append(" ".join(rng.choice(WORDS[first:]) for _ in range(int(rng.lognormvariate(5, 1)))) + rng.choice(["", " #1", " A B C"]))
    texts += texts[7:30]
    rows = [
        (k, x, rng.choice(["en", "fr", None, "en"]), rng.choice(["s", "t", "ü", None]), "old", "old", "old", "old")
        for k, x in enumerate(texts)
    ]
    rows += [rows[9], (500, "the only one", "de", "s", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def _expected_divergences(rows, least):
    uses, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for row in rows:
        lang, source = row.lang or "", row.source or ""
        lowered = re.sub("[A-Z]", lambda x: x[0].lower(), row.text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        sources[lang].add(source)
        uses[lang, source].update(found)
        documents[lang].update(set(found))
    for lang, names in sources.items():
        terms = [x for x, n in documents[lang].items() if n >= least]
        uses[lang, None] = sum((uses[lang, x] for x in names), Counter())
        whole = {x: sum(uses[lang, x][t] for t in terms) + 5 * len(terms) for x in [*names, None]}
        share = {(x, t): 1 + 10**9 * (uses[lang, x][t] + 5) // whole[x] for x in whole for t in terms}
        for x in names:
            pairs = [(-sum(abs(share[x, t] - share[y, t]) for t in terms), y) for y in names - {x}]
            more = [(share[None, t] - share[x, t], t) for t in terms if uses[lang, x][t] and share[x, t] > share[None, t]]
            for part, found, top in (("pair", pairs, None), ("term", more, 3)):
                ranked = sorted(found, key=lambda y: (y[0], y[1].encode()))[:top]
                yield from ((lang, x, part, item, -value, k + 1) for k, (value, item) in enumerate(ranked))


def test_source_divergences_equal_brute_force(documents):
    found = divergence.source_divergences(documents, least_documents=8, top=3)
    expected = list(_expected_divergences(documents.collect(), 8))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert any(x[2] == "term" for x in expected)


def test_stripes_that_leave_a_task_in_parts_merge_again(documents):
    named = documents.select(*(F.coalesce(x, F.lit("")).alias(x) for x in ("lang", "source", "text")))
    sources = {x: ["", "s", "t", "ü"] for x in ("", "de", "en", "fr")}
    whole, parts = (divergence.fold_documents(named.coalesce(1), sources, held) for held in (10**6, 10))
    assert parts.count() > whole.count()
    merged = [sorted(map(str, divergence.merge_stripes(x, 1).collect())) for x in (whole, parts)]
    assert merged[0] == merged[1]


def test_shares_are_exact_for_counts_beyond_a_double():
    counts, uses = np.array([0, 7, 3 * 10**15 + 1]), 4 * 10**15 + 3
    assert divergence.shares(counts, uses, 11).tolist() == [1 + 10**9 * (int(x) + 5) // (uses + 55) for x in counts]


def test_no_documents_have_no_divergences(no_documents):
    assert divergence.source_divergences(no_documents).count() == 0


def _sequences(pieces):
    sequences = defaultdict(list)
    for row in pieces:
        sequences[row.sequence_id].append((row.offset, row.length))
    return {k: sorted(x) for k, x in sequences.items()}


def test_packed_pieces_hold_each_token_once_and_leave_no_gaps(documents):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = packing.pack(documents, tokenizer_file, window=256, end_id=0).collect()

    found = Counter((x.doc_id, x.start, x.length, x.ids_crc32, x.doc_tokens) for x in pieces)
    starts = defaultdict(set)
    for row in pieces:
        starts[row.doc_id].add(row.start)
    repeated = documents.groupBy("doc_id").count().where("count > 1").first()["doc_id"]
    for row in documents.where(F.col("doc_id") != repeated).collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [*sorted(starts[row.doc_id]), len(ids)]
        for low, high in itertools.pairwise(cuts):
            assert found[row.doc_id, low, high - low, zlib.crc32(ids[low:high].tobytes()), len(ids)] == 1
    copies = [x for x in pieces if x.doc_id == repeated]
    assert sum(x.length for x in copies) == 2 * copies[0].doc_tokens

    padding = 0
    for parts in _sequences(pieces).values():
        ends = list(itertools.accumulate(length for _, length in parts))
        assert [offset for offset, _ in parts] == [0, *ends[:-1]]
        padding += 256 - ends[-1]
    assert 0 <= padding < 256


@pytest.mark.parametrize("histogram", [{600: 9000}, {1: 5}, {}, {512: 7, 3: 100, 1021: 40}, {k: 1 + k % 90 for k in range(1, 1024)}])
def test_rests_of_any_lengths_fill_all_sequences_but_one(histogram):
    counts = np.zeros(1024, np.int64)
    counts[list(histogram)] = list(histogram.values())
    plan, filled = packing.make_plan(counts), defaultdict(list)
    for length, n in histogram.items():
        for number in range(n):
            for size, sequence, offset in packing.rest_places(plan, length, number):
                filled[sequence].append((offset, size))
    ends = []
    for parts in filled.values():
        parts.sort()
        ends.append(sum(size for _, size in parts))
        assert [offset for offset, _ in parts] == [0, *itertools.accumulate(size for _, size in parts[:-1])]
    assert sorted(ends)[1:] == [1024] * (len(ends) - 1)


def test_fillings_found_by_least_squares_use_up_a_histogram_made_of_them():
    ways = packing.fillings(64)
    times = np.random.default_rng(3).integers(0, 50, len(ways))
    histogram = np.bincount(ways.ravel(), np.repeat(times, 3), 64)
    histogram[0] = 0
    reached = np.bincount(ways.ravel(), np.repeat(packing.repeat_counts(histogram, ways), 3), 64)
    assert np.abs(reached - histogram)[1:].max() < 0.02 * histogram.max()


def test_no_documents_have_no_pieces(no_documents):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert packing.pack(no_documents, tokenizer_file).count() == 0


def _failed(row, first):
    content = row.text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", content)
    tests = {
        "A": len(found) < 200,
        "B": 100 * len(set(found)) < 50 * len(found),
        "C": 100 * len(re.findall("[A-Z]", content)) > 3 * len(content),
        "D": bool(re.search(r"[#$%&*|]", content)),
        "E": first[content] < row.doc_id,
    }
    return {letter for letter, fails in tests.items() if fails}


def test_filter_interactions_equal_brute_force(spark, documents):
    labels = spark.createDataFrame([(k, k % 2, k % 3 == 0 and 1 or None) for k in range(0, 190, 2)] + [(4, 1, 1)], "doc_id bigint, quality int, toxic int")
    flagged = filter_audit.with_labels(filter_audit.failed_filters(documents, F.coalesce("lang", F.lit(""))), labels)
    found = filter_audit.interactions(flagged, "ABCDE").collect()

    rows, marks = documents.collect(), defaultdict(lambda: [0, 0])
    for row in labels.collect():
        marks[row.doc_id] = [max(marks[row.doc_id][0], row.quality), max(marks[row.doc_id][1], row.toxic or 0)]
    first = defaultdict(lambda: 10**9)
    for row in rows:
        first[row.text or ""] = min(first[row.text or ""], row.doc_id)
    failed = [(row.lang or "", _failed(row, first), *marks[row.doc_id]) for row in rows]
    expected, shapley = {}, Counter()
    for part in {x[0] for x in failed}:
        for order in itertools.permutations("ABCDE"):
            kept, gone = [x for x in failed if x[0] == part], []
            for step, letter in enumerate(order, 1):
                removed = [x for x in kept if letter in x[1]]
                redundant = sum(letter in x[1] for x in gone)
                kept, gone = [x for x in kept if letter not in x[1]], gone + removed
                alone = sum(x[0] == part and x[1] == {letter} for x in failed)
                lost = [sum(x[k] for x in removed) for k in (2, 3)]
                expected[part, "".join(order), step] = [len(kept), len(removed), redundant, alone, *lost]
                shapley[part, letter] += len(removed)
    assert len(found) == len(expected) == 600 * 4
    for part, order, step, *metrics, whole in found:
        assert metrics == expected[part, order, step] and whole == shapley[part, order[step - 1]]


def test_texts_without_an_id_are_no_copies_and_no_documents_give_no_rows(spark, no_documents):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (3, "a"), (2, "a")], "doc_id bigint, text string")
    found = filter_audit.failed_filters(rows, F.lit("all")).collect()
    assert Counter((x.doc_id, bool(x.failed & filter_audit.COPY)) for x in found) == {(None, False): 2, (3, True): 1, (2, False): 1}
    flagged = filter_audit.failed_filters(no_documents, F.col("lang")).withColumns({"good": F.lit(0), "toxic": F.lit(0)})
    assert filter_audit.interactions(flagged, "AB").count() == 0
