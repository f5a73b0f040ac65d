"""Training corpus pipeline: quality rules, near duplicates, pseudonyms, mixing, packing.

Each stage reads what the one before it wrote. ``run`` applies all of them to a
folder's documents and returns the packed sequences.
"""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesift.llm import jobs
from sitesift.llm.names import free_names
from sitesift.llm.ngram_join import similarity_classes
from sitesift.llm.pseudonyms import pseudonymise
from sitesift.llm.quality import with_quality
from sitesift.session import ensure_checkpoint_dir, ship_package


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return with_quality(docs).where("quality.kept").select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates (5-word n-grams, Jaccard 0.8).

    ``docs`` is read from files: rows are known by their place in them, so that
    documents with the same id, or none, are judged one by one. Texts without
    words are like no other and stay.
    """
    ship_package(spark)
    (row,) = free_names(docs, "row")
    placed = docs.withColumn(row, F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    repeats = (similarity_classes(placed, width=5, percent=80, id_col=row)
               .where(F.col("component_id") != F.col(row)).select(row))
    return placed.join(repeats, row, "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data.

    Without PSEUDONYM_KEY a secret random key serves this run alone: equal values
    still get equal pseudonyms, but other ones than in the next run.
    """
    ship_package(spark)
    key = jobs.pseudonym_key() if os.environ.get("PSEUDONYM_KEY") else secrets.token_bytes(32)
    return pseudonymise(docs, key).select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents to the target weights of sources, languages and topics."""
    ship_package(spark)
    return jobs.mix_documents(docs, *docs.columns).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    ship_package(spark)
    return jobs.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_class),
    ("pseudonyms", replace_personal_data),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``data_dir``'s documents, each stored before the next reads it."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
