"""The language-model data operators, applied to whole tables of a folder.

Each job takes the session and a folder with the tables ``documents``,
``embeddings``, ``benchmark`` and ``labels``. Jobs that learn leave out every
fifth or tenth document, chosen by a checksum of its id, to measure on.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainweave.llm import (
    decontamination, embedding_dedup, fill_in_middle, language_id, language_model, minhash_dedup, packing, piece_codec, sharding, token_counts, toxicity)
from chainweave.llm.unigram import Vocabulary, read_vocabulary
from chainweave.sources.recorded import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _held_out(one_in: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % one_in == 0


def _vocabulary(file: str | None) -> Vocabulary:
    """The given SentencePiece model, or the one in the folder that TOKENIZER_DIR names."""
    return read_vocabulary(file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document, by five-word shingles at a similarity of 0.75."""
    return minhash_dedup.near_duplicates(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to the same text."""
    encoded = piece_codec.encode_texts(_table(spark, folder, "documents"), _vocabulary(model_file))
    return encoded.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", (F.col("decoded_crc32") == F.col("text_crc32")).alias("round_trip"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items inside documents, with their place and similarity."""
    return decontamination.benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model trained on nine tenths of them."""
    documents = _table(spark, folder, "documents")
    scored = language_model.score_language(documents, ~_held_out(10))
    return scored.select("doc_id", _held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    documents = _table(spark, folder, "documents")
    found = language_id.identify(documents, language_id.train(documents.where(~_held_out(5))))
    return found.select("doc_id", _held_out(5).alias("held_out"), "lang_pred", "score", "rejected")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of vectors with equal labels and a cosine of 0.93 or more."""
    return embedding_dedup.near_vectors(_table(spark, folder, "embeddings"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of four fifths of them."""
    documents = _table(spark, folder, "documents")
    model = toxicity.train(documents, _table(spark, folder, "labels").where(~_held_out(5)))
    return toxicity.score_texts(documents, model).select("doc_id", _held_out(5).alias("held_out"), "score", "predicted")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of equal row counts, each with the whole table's mixture of sources."""
    placed = sharding.mixture_shards(_table(spark, folder, "documents"), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def document_token_counts(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Number of tokens of every document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _vocabulary(model_file))


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, by the given tokenizer or the one in the folder that TOKENIZER_DIR names."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(_table(spark, folder, "documents"), file, end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fill-in-the-middle form, with hashes of the output and of the text restored from it."""
    moved = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    return moved.withColumn("restored", fill_in_middle.restored_column()).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.col("restored.sha256").alias("restored_sha256"))
