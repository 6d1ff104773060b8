"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

``STAGES`` names the steps in order. Each takes the session, the documents that
its predecessor kept and the folder of tables, and returns the documents it
keeps, with their columns unchanged; the last returns their piece ids. ``run``
applies them to a folder's documents and writes each step's rows to the shared
folder, so a lost executor never sets back more than a step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainweave.llm import decontamination, language_id, minhash_dedup, piece_codec, toxicity
from chainweave.llm.storage import store
from chainweave.llm.unigram import read_vocabulary
from chainweave.sources.recorded import table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told, by a model trained on their own language labels."""
    found = language_id.language_column(language_id.train(docs))
    return docs.where(~found["rejected"])


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half, by a model trained on the table of labels."""
    model = toxicity.train(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(toxicity.toxicity_column(model) < 0.5)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once if its row is repeated.

    Documents without an id take part under a number made from their text, above all usual ids.
    """
    number = F.expr("coalesce(cast(doc_id as long), 9223372036854775807 - shiftrightunsigned(xxhash64(text), 2))")
    numbered = docs.withColumn("number", number)
    found = minhash_dedup.near_duplicates(numbered.select(F.col("number").alias("doc_id"), "text"))
    kept = store(found.where("kept").groupBy(F.col("doc_id").alias("number")).count(), "kept")
    once = numbered.join(kept.where("count = 1"), "number", "left_semi")
    repeated = numbered.join(kept.where("count > 1"), "number", "left_semi").dropDuplicates(["number", "text"])
    return once.select(docs.columns).union(repeated.select(docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return docs.where(F.size(decontamination.passages_column(benchmark)) == 0)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, by the SentencePiece model in the folder that TOKENIZER_DIR names."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return piece_codec.encode_texts(docs, vocabulary).select("doc_id", "piece_ids")


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
