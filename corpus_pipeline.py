"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the stage before it kept, as a stored table, and returns those that it keeps. The last returns
the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.decontamination import without_contaminated
from storelens.llm.packing import pack, token_pieces
from storelens.llm.secret_scan import without_secrets
from storelens.llm.simhash import without_near_duplicates
from storelens.llm.toxicity import held_out, toxicity_scores
from storelens.llm.workers import read_tokenizer
from storelens.sources.tables import TableStore, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model takes for clean; it learns from the labels outside the held-out fifth."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return toxicity_scores(docs.select(F.struct("*").alias("row"), "doc_id", "text"), labels).filter("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose SimHashes of 4-word shingles are linked by 4 bits or fewer."""
    return without_near_duplicates(docs, shingle=4, distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to a twentieth or more."""
    return without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return without_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document and their place in the training sequences."""
    return pack(token_pieces(docs.select("doc_id", "text"), read_tokenizer()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    store, docs = TableStore(spark), read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store.write(stage(spark, docs, data_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
