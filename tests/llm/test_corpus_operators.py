"""The corpus operators against brute force, exact round trips and made-up labelled texts."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from ratesmith.llm import (
    fingerprints,
    jaccard,
    language,
    mixture,
    neighbours,
    pieces,
    quality,
    text,
    token_files,
    tool_calls,
    toxicity,
)
from ratesmith.llm.components import components

SCHEMA = "doc_id bigint, text string, lang string, source string, score string, size string, `set` string"


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def odd_documents(spark):
    """Null, empty, tiny, repeated and very long texts, with columns named like the operators' own."""
    long_text = " ".join(f"word{k % 977} and line{k % 31}" for k in range(60_000))
    texts = [None, "", " \t\n ", "a", "a", "The cat sat on the mat.", "... !!! 123", "Été à la plage", long_text, None]
    rows = [(k, x, "en" if k % 2 else None, "s" if k % 3 else None, "old", "old", "old") for k, x in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, None, None, None, None)], SCHEMA)


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


WORDS = {
    "en": "the of and that with is was for this house river water people time".split(),
    "fr": "le la les des une est dans pour maison rivière eau gens temps été".split(),
}


def _text(rng, lang="en", n=40):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_languages_are_told_apart(spark, odd_documents, no_documents):
    rng = random.Random(1)
    rows = [(k, _text(rng, lang), lang) for k, lang in enumerate(["en", "fr"] * 40)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    profiles = language.fit_profiles(documents.where("doc_id < 40"))
    found = language.identify(documents.where("doc_id >= 40"), profiles).collect()
    assert all(row.lang == row.lang_pred and 0 < row.score <= 1 for row in found)
    odd = {row.doc_id: row for row in language.identify(odd_documents, profiles).collect()}
    assert [odd[k].lang_pred for k in (0, 1, 2, 6)] == ["und"] * 4
    assert odd[7].lang_pred == "fr" and odd[0].score == 0
    nothing = language.fit_profiles(no_documents)
    assert {row.lang_pred for row in language.identify(odd_documents, nothing).collect()} == {"und"}
    assert language.identify(no_documents, profiles).count() == 0


def test_every_text_takes_part_in_learning_languages(spark):
    # One long text among thousands of short ones: only it tells how long texts compare with chance.
    rng = random.Random(5)
    rows = [(_text(rng, "en", 4), "en") for _ in range(4000)] + [(_text(rng, "en", 900), "en")]
    documents = spark.createDataFrame(rows, "text string, lang string")
    profiles = language.fit_profiles(documents)
    vectors = language.text_vectors(pa.array([content for content, _ in rows]))[0].astype(float)
    total = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).sum(axis=0)
    assert np.allclose(profiles.vectors[0], total / np.linalg.norm(total), atol=1e-5)
    limits = language.fit_limits(documents, profiles)
    assert len(limits) > 10 and limits[10] > 0


def test_marginals_equal_the_sum_over_all_taggings():
    rng = np.random.default_rng(3)
    emissions, transitions = rng.normal(size=7), rng.normal(size=(2, 2))
    bounds = np.array([0, 4, 4, 5, 7])
    found = toxicity.marginals(emissions, transitions, bounds)
    for start, end in zip(bounds, bounds[1:]):
        n, total, toxic = end - start, 0.0, np.zeros(end - start)
        for code in range(2**n):
            tags = [code >> k & 1 for k in range(n)]
            value = sum(emissions[start + k] for k in range(n) if tags[k])
            weight = np.exp(value + sum(transitions[a, b] for a, b in zip(tags, tags[1:])))
            total, toxic = total + weight, toxic + weight * np.array(tags)
        assert np.allclose(found[start:end], toxic / total if n else [])


def test_toxic_words_are_learned_and_located(spark, odd_documents, no_documents):
    rng = random.Random(2)
    texts = [_text(rng) + (" grumble snarkish " if k % 4 == 0 else " ") + _text(rng) for k in range(200)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(160)], "doc_id bigint, toxic int")
    tagger = toxicity.fit_tagger(documents, labels)
    found = toxicity.spans(toxicity.score(documents, tagger), tagger).collect()
    assert all(row.predicted == (row.doc_id % 4 == 0) for row in found)
    spans = {row.text[s.start : s.end] for row in found for s in row.toxic_spans}
    assert spans == {"grumble snarkish"}
    scored = toxicity.score(odd_documents, tagger).collect()
    assert len(scored) == odd_documents.count() and all(0 <= row.score <= 1 for row in scored)
    idle = toxicity.fit_tagger(no_documents, labels)
    assert toxicity.score(documents, idle).where("predicted = 1").count() == 0


def test_toxic_words_of_a_small_minority_are_learned(spark):
    rng = random.Random(12)
    # Made-up toxic words; one toxic text in a hundred has its own.
    texts = [(k, _text(rng, n=15) + (" " if k % 4 else " quarkel " if k % 400 == 0 else " snarkish ") + _text(rng, n=15)) for k in range(4400)]
    documents = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(4000)], "doc_id bigint, toxic int")
    found = toxicity.score(documents.where("doc_id >= 4000"), toxicity.fit_tagger(documents, labels)).collect()
    assert all(row.predicted == (row.doc_id % 4 == 0) for row in found)


def test_mixture_reaches_capped_targets(spark):
    rng = random.Random(5)
    rows = [(k, "w " * rng.randint(0, 60), rng.choice(["a", "b", "c", None])) for k in range(900)]
    rows.append((None, None, "empty"))
    measured = mixture.sized(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).cache()
    taken = mixture.with_copies(measured, mixture.mixture_plan(measured, 1.5, 2)).collect()
    sizes, target, words = defaultdict(int), {}, defaultdict(int)
    for row in taken:
        sizes[row.source] += row["size"]
        target[row.source] = row.target
        words[row.source] += row["size"] * (row.copies or 0)
        assert row.copies <= 2
    weights, total = {"a": 3, "b": 1, "c": 2, "empty": 3, None: 1}, 1.5 * sum(sizes.values())
    full: set = set()
    while True:
        level = (total - sum(2 * sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        more = {s for s, w in weights.items() if s not in full and w * level >= 2 * sizes[s]}
        if not more:
            break
        full |= more
    for source, weight in weights.items():
        assert target[source] == pytest.approx(2 * sizes[source] if source in full else weight * level)
        assert abs(words[source] - target[source]) <= 60


def test_pieces_equal_those_of_the_library(spark, tokenizer_dir, odd_documents):
    model_file = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    coder, library = pieces.coder(model_file), sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = random.Random(4)
    texts = ["".join(rng.choice("ab the  \n\t▁éß日ing1.,-   stion<s>") for _ in range(rng.randint(0, 50))) for _ in range(3000)]
    for content in [*texts, "", " ", "\0", "<s> </s> <unk>", "🙂 " * 30]:
        ids = library.encode(content)
        assert coder.encode(content).tolist() == ids
        assert coder.decode([1, *ids, 2]) == library.decode([1, *ids, 2])
    for ids in ([200, 300, 131, 132], [0, 261], [261, 0, 2, 261]):
        assert coder.decode(ids) == library.decode(ids)
    back = pieces.decode_ids(pieces.encode_texts(odd_documents, model_file), model_file).collect()
    assert all(row.decoded == (row.text or "") for row in back)


@pytest.mark.parametrize("letters", ["0123456789", "日本語中文字的一是不", "กาขคงจ", "7日a, "])
def test_pieces_of_long_runs_equal_those_of_the_library(tokenizer_dir, letters):
    model_file = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    content = "".join(random.Random(5).choices(letters, k=100_000))
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert pieces.coder(model_file).encode(content).tolist() == library.encode(content)


def test_pieces_of_runs_of_blanks_equal_those_of_the_library(tokenizer_dir):
    model_file = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    model, library = pieces.coder(model_file), sentencepiece.SentencePieceProcessor(model_file=model_file)
    for count in [*range(70), 100_000]:
        for word in ("", "the", "1", "水", "\n", "▁"):
            content = "a" + " " * count + word + " b"
            assert model.encode(content).tolist() == library.encode(content)


def test_pieces_stay_known_after_very_many_different_words(tokenizer_dir):
    model_file = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    model, library = pieces.PieceCoder(model_file), sentencepiece.SentencePieceProcessor(model_file=model_file)
    model._words.limit = model._apart.limit = 1000
    model.encode(" ".join(map(chr, range(0x20000, 0x20000 + 60_000))))
    content = "The quick brown fox jumps over the lazy dog."
    assert model.encode(content).tolist() == library.encode(content)


@pytest.mark.parametrize("ids", [[5], [0] * 9000, [50256, 0] * 3000, list(range(0, 131072, 9))])
def test_blocks_round_trip(ids):
    count = -(-len(ids) // token_files.BLOCK)
    blocks, sizes = np.zeros((count, token_files.BLOCK), np.int64), np.full(count, token_files.BLOCK)
    blocks.ravel()[: len(ids)] = ids
    sizes[-1] = len(ids) - (count - 1) * token_files.BLOCK
    assert token_files.decode_blocks(token_files.encode_blocks(blocks, sizes), sizes).tolist() == ids


def test_coded_blocks_are_close_to_the_entropy_of_their_ids():
    # Made-up ids: 256 equally common ones, which take a byte each at best.
    blocks = np.random.default_rng(3).integers(0, 256, (8, token_files.BLOCK))
    coded = token_files.encode_blocks(blocks, np.full(8, token_files.BLOCK))
    assert sum(map(len, coded)) < 1.2 * blocks.size


def test_token_ids_equal_the_library_on_odd_texts(tokenizer_dir):
    coder = token_files.TokenCoder(f"{tokenizer_dir}/byte_bpe_50k.json")
    # Texts made up for the test: white space of all kinds, special tokens, zero bytes.
    odd = ["", " ", "\n", "a\n", "\na", " a", "a ", "a  b", "a\n\nb", "<|endoftext|>x", "é\xa0b", "x\0y z", "a\tb", "日本 語\nx", "a a\na"]
    want = [coder.tokenizer.encode(x, add_special_tokens=False).ids for x in odd]
    assert [x.tolist() for x in coder.encode(odd)] == want
    assert [x.tolist() for x in coder.encode(odd)] == want


def test_plain_words_go_straight_to_the_model(tokenizer_dir, monkeypatch):
    coder = token_files.TokenCoder(f"{tokenizer_dir}/byte_bpe_50k.json")
    # Made-up words: letters with and without accents, marks behind them, line ends before them.
    texts = ["Gloomy,\nthe ÉTÉ_ was (été)... über.", "über $x", "a\nüber. ª"]
    want = [coder.tokenizer.encode(x, add_special_tokens=False).ids for x in texts]
    split = []
    monkeypatch.setattr(coder, "_ids", lambda content, whole=coder._ids: split.append(content) or whole(content))
    assert [x.tolist() for x in coder.encode(texts)] == want
    assert sorted("".join(split).split()) == ["$x", "(été)..."]


def test_words_whose_slot_is_taken_are_found(tokenizer_dir):
    coder = token_files.TokenCoder(f"{tokenizer_dir}/byte_bpe_50k.json")
    keys = np.array([5, 7, 1 << 60, 6], np.uint64)
    coder._remember(keys[:3], ["one", "two", "three"], np.zeros(3, bool))
    assert coder._places(keys).tolist() == [1, 2, 3, 0]
    coder._remember(keys[3:], ["four"], np.zeros(1, bool))
    assert coder._places(keys[::-1]).tolist() == [4, 3, 2, 1]


def test_token_files_hold_every_document(spark, tokenizer_dir, odd_documents, tmp_dir):
    tokenizer_file = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    token_files.write_token_files(odd_documents, tokenizer_file, f"{tmp_dir}/tokens", end_id=2)
    files = spark.read.parquet(f"{tmp_dir}/tokens")
    want = sorted(
        (row.doc_id is not None, row.doc_id or 0, [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2])
        for row in odd_documents.collect()
    )
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.ids) for r in token_files.read_token_files(files).collect()) == want
    sums = sorted(row.ids_crc32 for row in token_files.checksums(files).collect())
    assert sums == sorted(zlib.crc32(np.array(ids, "<u4").tobytes()) for _, _, ids in want)
    damaged = files.selectExpr("doc_ids", "sizes", "blocks", "transform(checksums, x -> x + 1) AS checksums")
    with pytest.raises(Exception, match="damaged"):
        token_files.checksums(damaged).collect()


def _groups(texts, width, percent):
    sets = {}
    for key, content in texts:
        words = (content or "").split()
        grams = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))}
        sets[key] = grams if words else set()
    root = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                    root[a] = root[b] = min(root[a], root[b])
    return {key: (len(sets[key]), root[key]) for key in sets}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_similar_groups_equal_brute_force(spark, width, percent):
    rng, texts = random.Random(width), []
    for _ in range(12):
        words = [rng.choice("abcdefghijklmnop") for _ in range(rng.randint(1, 60))]
        for _ in range(rng.randint(1, 5)):
            texts.append(" ".join(words))
            words = [*words, rng.choice("qrst")] if rng.random() < 0.5 else words
    rows = list(enumerate([*texts, None, "", " \n"]))
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = jaccard.similar_groups(documents, width=width, percent=percent).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == _groups(rows, width, percent)


def test_long_texts_are_told_apart_without_their_shingles(spark):
    rng = np.random.default_rng(3)
    first, other = rng.integers(0, 2**63, (2, 1030), np.uint64)
    sets = {1: first, 2: first[:1020], 3: other, 4: np.append(first[:60], other[60:])}
    rows = [(k, len(x), jaccard._outline(x).tolist()) for k, x in sets.items()]
    frame = spark.createDataFrame(rows, "set bigint, size bigint, outline array<bigint>")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (1, 4), (2, 4), (3, 4)], "a bigint, b bigint")
    assert sorted(map(tuple, jaccard._near(pairs, frame, 80).collect())) == [(1, 2), (3, 4)]


def test_similar_groups_of_long_texts_equal_brute_force(spark):
    words = [f"w{k}" for k in range(1100)]
    texts = [words, words[:1000], words[:890], ["x"] * 700 + words[:400], words[400:] + ["y"] * 9, words[::-1]]
    rows = list(enumerate(map(" ".join, texts)))
    found = jaccard.similar_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), width=3, percent=90).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == _groups(rows, 3, 90)


def test_rows_are_left_out_without_shuffling_the_others(spark):
    rows = spark.range(0, 3000, 1, 4).select((F.col("id") % 2000).alias("row_"), F.lit("text").alias("text"))
    dropped = spark.range(0, 2500, 50).withColumnRenamed("id", "row_")
    kept = jaccard.without(rows, dropped, "row_")
    assert sorted(r.row_ for r in kept.collect()) == sorted(k % 2000 for k in range(3000) if k % 2000 % 50)
    # The files of the first part hold the rows that the bit map tells apart: nearly all.
    places = kept.groupBy(F.spark_partition_id().alias("part")).count().orderBy("part").limit(4).collect()
    assert sum(r["count"] for r in places) > 2500


def test_similar_groups_take_odd_tables(odd_documents, no_documents):
    assert jaccard.similar_groups(odd_documents).count() == odd_documents.count()
    assert jaccard.similar_groups(no_documents).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    found = {row.node: row.root for row in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}


def test_fingerprints_follow_edits(spark, odd_documents, no_documents):
    rng = random.Random(6)
    rows = [(k, " ".join(f"{rng.choice('abcdefgh')}{rng.randint(0, 999)}" for _ in range(80))) for k in range(60)]
    found = fingerprints.compare_with_edits(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(found) == 60 and all(row.near_edited > row.near_next for row in found)
    assert fingerprints.compare_with_edits(odd_documents).count() == odd_documents.count()
    assert fingerprints.compare_with_edits(no_documents).count() == 0


def test_fingerprints_within_a_radius_are_all_found(spark):
    rng = random.Random(8)
    base = [rng.getrandbits(fingerprints.BITS) for _ in range(5)]
    values = [x ^ sum(1 << rng.randrange(fingerprints.BITS) for _ in range(rng.randint(0, 12))) for x in base for _ in range(20)]
    texts = [f"{x % 2**fingerprints.BITS:0{fingerprints.BITS // 4}x}" for x in [*base, *values]]
    known = spark.createDataFrame([(x,) for x in [*texts, None]], "fingerprint string")
    queries = spark.createDataFrame([(x,) for x in texts[:5]], "fingerprint string")
    found = {(row["query"], row.fingerprint) for row in fingerprints.within_radius(known, queries, 6).collect()}
    assert found == {(a, b) for a in texts[:5] for b in texts if (int(a, 16) ^ int(b, 16)).bit_count() <= 6}


def test_vector_search_finds_nearly_all_neighbours(spark):
    points = np.random.default_rng(9).normal(size=(3000, 16))
    points[10:40] = points[10]
    rows = [(k, x.tolist()) for k, x in enumerate(points)]
    # Rows that take no part.
    rows += [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (None, [1.0] * 16), (5060, [1.0, None] * 8), (5080, [1.0])]
    vectors = neighbours.usable(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    index = neighbours.fit_index(vectors)
    found = defaultdict(list)
    for row in neighbours.search(vectors, vectors.where("id % 20 = 0"), index, 10).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row.vec_id)
    hits = []
    for query in range(0, 3000, 20):
        scores = points @ points[query]
        scores[query] = -np.inf
        hits.append(len({*np.lexsort((np.arange(3000), -scores.round(9)))[:10].tolist()} & {*found[query]}))
    assert sorted(found) == [*range(0, 3000, 20)] and np.mean(hits) >= 9
    assert found[20] == [k for k in range(10, 21) if k != 20] or points[20] @ points[20] < max(points @ points[20])
    assert neighbours.search(vectors.limit(0), vectors.limit(0), neighbours.fit_index(vectors.limit(0))).count() == 0


def test_cells_come_in_order():
    first, second = np.random.default_rng(1).normal(size=(2, 9))
    sums = [first[a] + second[b] for a, b in neighbours.cells_in_order(first, second)]
    assert len(sums) == 81 and sums == sorted(sums, reverse=True)


def test_quality_is_learned_from_agreeing_rules(spark, odd_documents, no_documents):
    rng = random.Random(7)
    spoil = [*[lambda x: x] * 7, lambda x: x.upper().replace(" ", "!!! "), lambda x: x.replace(" ", "%%% "), lambda x: "spam " * 60]
    endings = ["", "s", "ing", "ed", "er", "ly", "ness"]
    rows = [(k, spoil[k % 10](" ".join(w + rng.choice(endings) for w in _text(rng, n=60).split()))) for k in range(400)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    scorer = quality.fit_scorer(documents)
    found = quality.score(documents, scorer).collect()
    assert np.mean([row.quality == (row.doc_id % 10 < 7) for row in found]) > 0.97
    assert {row.doc_id: row.score for row in quality.score(odd_documents, scorer).collect()}[0] == 0
    assert quality.score(odd_documents, quality.fit_scorer(no_documents)).count() == odd_documents.count()


def test_tool_calls_are_linked_checked_and_ordered(spark):
    # Made-up calls: one depends on a later turn, two on each other, others are broken.
    calls = [
        ("c", 5, "a", "find", '{"b": 1, "a": "x"}', ["z"]),
        ("c", 9, "z", "find", '{"a": "y"}', None),
        ("d", 1, "a", "lose", "{}", []),
        ("d", 2, "b", "find", '{"a": 3}', []),
        ("d", 3, "e", "find", "{", []),
        ("e", 1, "a", "find", '{"a": "1"}', ["b"]),
        ("e", 2, "b", "find", '{"a": "1"}', ["a"]),
        (None, 1, "a", "find", None, None),
    ]
    results = [("c", 6, "a", 'say "hi"'), ("c", 7, "a", "later"), ("c", 10, "z", None), ("d", 9, "q", "lost"), ("e", 3, "a", "1"), ("e", 3, "b", "1")]
    tools = "SELECT 'find' AS name, array(named_struct('name', 'a', 'type', 'string', 'required', true), named_struct('name', 'b', 'type', 'integer', 'required', false)) AS parameters"
    found = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id string, turn bigint, call_id string, name string, arguments string, after array<string>"),
        spark.createDataFrame(results, "conv_id string, turn bigint, call_id string, content string"),
        spark.sql(tools),
    )
    rows = defaultdict(list)
    for row in found.orderBy("conv_id", "place", "turn", "call_id").collect():
        rows[row.conv_id].append(row)
    assert [row.call for row in rows["c"]] == [
        '{"arguments":{"a":"y"},"id":"z","name":"find","result":null}',
        '{"arguments":{"a":"x","b":1},"id":"a","name":"find","result":"say \\"hi\\""}',
    ]
    assert all(row.problems == [] for row in rows["c"])
    problems = {(row.call_id, p) for row in rows["d"] for p in row.problems}
    assert {("a", "unknown tool"), ("b", "arguments do not fit"), ("e", "arguments are no JSON object"), ("q", "result without call")} <= problems
    assert [row.problems for row in rows["e"]] == [["depends on itself"]] * 2


@pytest.mark.parametrize(
    ("arguments", "canonical", "problems"),
    [
        ('{"a": "x", "a": "y"}', '{"a":"y"}', []),
        ('{"a": 1, "a": "y", "b": 2}', '{"a":"y","b":2}', []),
        ('{"b": null, "a": "\\u00e9 \\"q\\""}', '{"a":"é \\"q\\"","b":null}', ["arguments do not fit"]),
        ('{"a": NaN}', '"{\\"a\\": NaN}"', ["arguments are no JSON object"]),
        ('{"a": {"x": 1, "x": 2}}', '"{\\"a\\": {\\"x\\": 1, \\"x\\": 2}}"', ["arguments are no JSON object"]),
        ("[1]", '"[1]"', ["arguments are no JSON object"]),
        ("{}", "{}", ["arguments do not fit"]),
        (None, "null", ["arguments are no JSON object"]),
    ],
)
def test_no_argument_is_lost(spark, arguments, canonical, problems):
    # Made-up calls.
    calls = spark.createDataFrame(
        [("c", 1, "k", "find", arguments, [])], "conv_id string, turn bigint, call_id string, name string, arguments string, after array<string>"
    )
    results = spark.createDataFrame([("c", 2, "k", "x")], "conv_id string, turn bigint, call_id string, content string")
    tools = spark.sql(
        "SELECT 'find' AS name, array(named_struct('name', 'a', 'type', 'string', 'required', true), "
        "named_struct('name', 'b', 'type', 'integer', 'required', false)) AS parameters"
    )
    [found] = tool_calls.link_tool_calls(calls, results, tools).collect()
    assert found.call == f'{{"arguments":{canonical},"id":"k","name":"find","result":"x"}}'
    assert found.problems == problems


def test_a_conversation_of_any_length_is_linked(spark):
    # Made-up calls: a long chain, and a circle that waits for a later call.
    chain = spark.range(50_000).selectExpr("'long' AS conv_id", "id AS turn", "string(id) AS call_id", "array(string(id - 1)) AS after")
    circle = spark.createDataFrame([("c", 1, "a", ["b", "z"]), ("c", 2, "b", ["a"]), ("c", 9, "z", [])], chain.schema)
    calls = chain.union(circle).selectExpr("*", "'find' AS name", "'{}' AS arguments")
    results = calls.selectExpr("conv_id", "turn", "call_id", "'x' AS content")
    tools = spark.sql("SELECT 'find' AS name, CAST(array() AS array<struct<name: string, type: string, required: boolean>>) AS parameters")
    found = tool_calls.link_tool_calls(calls, results, tools)
    ordered = found.where("conv_id = 'long'").orderBy("place", "turn", "call_id").select("call_id", "problems").collect()
    assert [(row.call_id, row.problems) for row in ordered] == [(str(k), []) for k in range(50_000)]
    assert {row.call_id for row in found.where("conv_id = 'c'").collect() if row.problems} == {"a", "b"}


def test_batches_of_very_many_short_texts_are_cut():
    batch = pa.RecordBatch.from_arrays([pa.array(["a b"] * 9000)], names=["text"])
    parts = list(text.slices(iter([batch])))
    assert max(part.num_rows for part in parts) <= 2048
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
