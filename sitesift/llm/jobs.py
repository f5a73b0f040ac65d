"""Jobs over a folder of tables: ``(spark, data_dir) -> DataFrame``, each with its production settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesift.llm.licenses import documents_with_licenses
from sitesift.llm.line_dedup import without_repeats
from sitesift.llm.mixing import mixed
from sitesift.llm.names import free_names
from sitesift.llm.ngram_join import similarity_classes
from sitesift.llm.packing import packed_sequences
from sitesift.llm.pseudonyms import pseudonymise
from sitesift.llm.quality import with_quality
from sitesift.llm.shuffled_shards import with_places
from sitesift.llm.token_files import read_token_files, write_token_files
from sitesift.llm.tokens import read_tokenizer, with_token_counts
from sitesift.session import ensure_checkpoint_dir, materialize, ship_package

#: Tokens in a training sequence.
SEQUENCE = 2048
#: Id that ends a document in token files.
END_ID = 1
#: Shards of the shuffled corpus, and what the order of the shuffle depends on.
SHARDS, SHUFFLE_SEED = 8, 1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def pseudonym_key() -> bytes:
    """The secret key of pseudonyms, from PSEUDONYM_KEY."""
    key = os.environ.get("PSEUDONYM_KEY")
    if not key:
        raise ValueError("set PSEUDONYM_KEY to the secret key of the pseudonyms")
    return key.encode()[:64]


def topic(text: Column) -> Column:
    """A coarse topic from surface cues: legal notices, contact details, tables, prose."""
    return (F.when(text.rlike("(?i)licen[sc]e|copyright"), "legal").when(text.rlike(r"[\w.]@\w|\+\d"), "contact")
            .when(text.contains(" | "), "table").otherwise("prose"))


def documents_by_similarity_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of documents it is nearly equal to (3-word n-grams, Jaccard 0.9)."""
    ship_package(spark)
    return similarity_classes(table(spark, data_dir, "documents"), width=3, percent=90)


def documents_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape counts, histogram distances and the quality verdict of every document."""
    return with_quality(table(spark, data_dir, "documents")).select("doc_id", "quality.*")


def documents_with_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and where."""
    ship_package(spark)
    return pseudonymise(table(spark, data_dir, "documents"), pseudonym_key())


def documents_as_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    ship_package(spark)
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    write_token_files(table(spark, data_dir, "documents"), path, tokenizer(), END_ID)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Training sequences of ``docs`` without near copies; texts equal but for case and white space never share one."""
    plain = F.lower(F.regexp_replace(F.col("text"), r"\s+", " "))
    lengths = with_token_counts(docs, tokenizer(), "doc_id", "source", F.xxhash64(plain).alias("cluster"))
    return packed_sequences(materialize(lengths, "lengths"), SEQUENCE)


def pack_apart(docs: DataFrame) -> DataFrame:
    """Training sequences of ``docs``; near copies (5-word n-grams, Jaccard 0.8) never share one."""
    # Repeated ids may have different texts, so a row is known by both.
    docs = docs.select("doc_id", "source", "text", F.xxhash64("doc_id", "text").alias("row"))
    classes = (similarity_classes(docs, width=5, percent=80, id_col="row")
               .select("row", F.col("component_id").alias("cluster")).distinct())
    lengths = materialize(with_token_counts(docs, tokenizer(), "doc_id", "source", "row"), "lengths")
    return packed_sequences(materialize(lengths.join(classes, "row").drop("row"), "clusters"), SEQUENCE)


def documents_in_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    ship_package(spark)
    return pack_apart(table(spark, data_dir, "documents"))


def mix_documents(docs: DataFrame, *keep: str) -> DataFrame:
    """Documents drawn so that small sources, languages and topics weigh more than their tokens.

    The result has the columns ``keep`` of ``docs`` and ``mix``. Tokens are counted once and stored with them.
    """
    topics, tokens = free_names(docs, "topics", "tokens")
    marked = docs.withColumn(topics, topic(F.coalesce("text", F.lit(""))))
    columns = [*dict.fromkeys([*keep, "doc_id", "source", "lang", topics])]
    counted = materialize(with_token_counts(marked, tokenizer(), *columns, count_col=tokens), "counted")
    cell = {"source": F.col("source"), "lang": F.col("lang"), "topic": F.col(topics)}
    return mixed(counted, cell, F.col(tokens)).select(*keep, "mix")


def documents_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn for training, with their cell and probability."""
    ship_package(spark)
    return mix_documents(table(spark, data_dir, "documents"), "doc_id").select("doc_id", "mix.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents already have."""
    ship_package(spark)
    return without_repeats(table(spark, data_dir, "documents"))


def documents_in_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document in a shuffle over eight shards, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = with_places(docs, docs.columns, SHARDS, SHUFFLE_SEED)
    # Row counts are even; adding a shard moves most rows.
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "place.shard", "place.slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    ship_package(spark)
    return documents_with_licenses(table(spark, data_dir, "documents"))
