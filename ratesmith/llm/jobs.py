"""Corpus jobs: each applies one operator to the whole of its table.

Every job takes ``(spark, tables_dir)``, the folder that holds ``documents.parquet``
and the other tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratesmith.llm import (
    divergence,
    filter_audit,
    fingerprints,
    jaccard,
    language,
    mixture,
    neighbours,
    ordering,
    packing,
    pieces,
    quality,
    text,
    token_files,
    toxicity,
)
from ratesmith.session import fresh_dir, table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(folds: int) -> F.Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds.

    Returns doc_id, held_out (the fold that taught nothing), lang_pred and score.
    """
    documents = _table(spark, tables_dir, "documents")
    profiles = language.fit_profiles(documents.where(_fold(4) != 2))
    found = language.identify(documents, profiles, keep=["doc_id"])
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four of five folds.

    Returns doc_id, held_out (the fold that taught nothing), score and predicted.
    """
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    tagger = toxicity.fit_tagger(documents, labels.where(_fold(5) != 0))
    found = toxicity.score(documents, tagger, keep=["doc_id"])
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a training mix of one and a half times the corpus takes each document.

    Sources weigh 3, 1 and 2 in turn and repeat a document at most twice. Returns
    doc_id, size, source_size, target (of its source) and taken, all in words.
    """
    documents = mixture.sized(_table(spark, tables_dir, "documents"))
    measured = text.stored(documents.select("doc_id", "source", "size", "ticket"), "sizes")
    found = mixture.with_copies(measured, mixture.mixture_plan(measured, share=1.5, max_epochs=2))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def encode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them.

    Returns doc_id, n_tokens, ids_sha256 and decoded_sha256. The model file is
    found in the folder that ``TOKENIZER_DIR`` names.
    """
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = _table(spark, tables_dir, "documents")
    return pieces.digests(documents, model_file, keep=["doc_id"])


def join_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles.

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the group.
    """
    return jaccard.similar_groups(_table(spark, tables_dir, "documents"), width=3, percent=90)


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, with their likeness."""
    return fingerprints.compare_with_edits(_table(spark, tables_dir, "documents"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding among all others, by inner product."""
    vectors = neighbours.usable(_table(spark, tables_dir, "embeddings"))
    return neighbours.search(vectors, vectors.where("id % 20 = 0"), neighbours.fit_index(vectors))


def write_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to compressed files, read them back and return what they hold.

    Returns doc_id, start (tokens of all documents before it), n_tokens (with end id 2) and ids_crc32.
    """
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = fresh_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), tokenizer_file, path, end_id=2)
    found = text.stored(token_files.checksums(spark.read.parquet(path)), "token-sums")
    found = ordering.with_total_before(found, [F.col("doc_id")], F.col("n_tokens"), "start")
    return found.select("doc_id", "start", "n_tokens", "ids_crc32")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned without labels from agreeing rules.

    Returns doc_id, score (0 to 1, higher is better) and quality (1 from one half).
    """
    documents = _table(spark, tables_dir, "documents")
    return quality.score(documents, quality.fit_scorer(documents), keep=["doc_id"])


def compare_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms by which each stands out.

    Returns lang, source, part (``pair`` or ``term``), item, value and rank.
    """
    return divergence.source_divergences(_table(spark, tables_dir, "documents"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents, packed into sequences of 1,024 tokens.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.
    """
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(_table(spark, tables_dir, "documents"), tokenizer_file)


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove in each language, at each step of every order.

    A stands for short texts, B for repeated words, C for capitals, D for marks and E for
    copies. Returns part (the language), filter_order, step and the metrics of
    :func:`ratesmith.llm.filter_audit.interactions`.
    """
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    failed = filter_audit.failed_filters(documents, F.coalesce("lang", F.lit("")))
    return filter_audit.interactions(filter_audit.with_labels(failed, labels), "ABCDE")
