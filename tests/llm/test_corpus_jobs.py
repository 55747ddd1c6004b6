"""The corpus jobs over whole tables, and the pipeline on odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from conftest import data_dir
from tokenizers import Tokenizer
from ratesmith.llm import jobs

SENTENCES = {
    "en": "the house by the river was quiet and people had time for their work in this old town",
    "fr": "la maison dans le village est calme et les gens ont du temps pour leur travail avec une lampe",
}


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").toPandas().sort_values("doc_id")


def _fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_languages_are_learned_from_the_other_folds(spark, documents):
    found = jobs.identify_languages(spark, data_dir("sf0.001")).toPandas().set_index("doc_id")
    assert sorted(found.index) == list(documents.doc_id)
    assert all(held == (_fold(k, 4) == 2) for k, held in found.held_out.items())
    known = documents[documents.lang.notna() & documents.text.fillna("").str.contains("[a-z]")].set_index("doc_id").lang
    held_out = [found.lang_pred[k] == lang for k, lang in known.items() if _fold(k, 4) == 2]
    assert np.mean(held_out) > 0.9


def test_toxicity_holds_out_its_fold(spark, documents):
    found = jobs.score_toxicity(spark, data_dir("sf0.001")).toPandas().set_index("doc_id")
    assert sorted(found.index) == list(documents.doc_id)
    assert all(held == (_fold(k, 5) == 0) for k, held in found.held_out.items())
    assert ((found.score >= 0.5) == (found.predicted == 1)).all() and found.score.between(0, 1).all()


def test_written_tokens_equal_the_tokenizer(spark, documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected, start = {}, 0
    for doc_id, content in zip(documents.doc_id, documents.text, strict=True):
        ids = np.array([*tokenizer.encode(content or "", add_special_tokens=False).ids, 2], "<u4")
        expected[doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {row[0]: tuple(row[1:]) for row in jobs.write_tokens(spark, data_dir("sf0.001")).collect()} == expected


def test_piece_digests_equal_the_library(spark, documents):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = {}
    for doc_id, content in zip(documents.doc_id, documents.text, strict=True):
        ids = library.encode(content or "", add_bos=True, add_eos=True)
        digests = [hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), library.decode(ids).encode())]
        expected[doc_id] = (len(ids), *digests)
    assert {row[0]: tuple(row[1:]) for row in jobs.encode_pieces(spark, data_dir("sf0.001")).collect()} == expected
