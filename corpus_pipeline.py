"""Turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, folder of tables) and works on all
that the one before it kept.  All but the last return the columns of
``documents``; the last returns the pieces of documents with their token ids
and their place in a sequence.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm import decontamination, jaccard_join, line_dedup, packing, toxicity
from quipu.session import materialize


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Rejects documents that the model of the ``toxic`` labels finds toxic."""
    model = toxicity.fit_on_tables(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return toxicity.drop_toxic(docs, model)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cuts passages that repeat earlier documents; a document that held
    nothing else goes."""
    cut = line_dedup.drop_repeated_lines(docs)
    emptied = (F.col("lines_removed") > 0) & (F.trim(F.translate("text", "\n\r\t", "")) == "")
    n_chars = F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.where(~emptied).withColumn("n_chars", n_chars).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return jaccard_join.keep_one_of_each_group(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Rejects documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenises the documents and packs them into sequences.  The vocabulary
    is the byte-level one in TOKENIZER_DIR."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(packing.store_pieces(packing.tokenize(docs.select("doc_id", "text"), ranks)))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies all stages to ``documents``, each written before the next reads it."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, base))
    return docs
