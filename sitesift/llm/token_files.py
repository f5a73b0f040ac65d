"""Token files: documents' token ids in id order, entropy-coded, written and read in parallel.

A folder of Parquet files; each row is one section of whole documents with its
document ids and lengths, and their token ids as one coded run (see ``ans``).
Sections are bounded in size, carry their own tables, checkpoints and checksums
and are decoded independently. A single document longer than a section gets a
section of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitesift.llm.ans import Run, decode, encode
from sitesift.llm.tokens import encoder

SECTION_IDS = 4_000_000
COLUMNS = {
    "shard": (pa.int32(), "int"), "first": (pa.int64(), "long"), "doc_ids": (pa.list_(pa.int64()), "array<long>"),
    "lengths": (pa.list_(pa.int64()), "array<long>"), "n": (pa.int64(), "long"), "tables": (pa.binary(), "binary"),
    "states": (pa.binary(), "binary"), "points": (pa.list_(pa.int64()), "array<long>"),
    "checksums": (pa.list_(pa.int64()), "array<long>"), "words": (pa.binary(), "binary")}


def _sections(shared_tokenizer, end_id: int):
    """Encode a task's sorted documents; ``first`` counts the shard's ids before the section."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first = TaskContext.get().partitionId(), 0
        docs, ids, size = [], [], 0

        def section() -> pa.RecordBatch:
            coded = encode(np.concatenate(ids))
            row = {"shard": shard, "first": first, "doc_ids": docs, "lengths": [len(x) for x in ids],
                   **{k: getattr(coded, k) for k in ("n", "tables", "states", "points", "checksums", "words")}}
            return pa.RecordBatch.from_arrays([pa.array([row[k]], kind) for k, (kind, _) in COLUMNS.items()], [*COLUMNS])

        for batch in batches:
            for doc, got in zip(batch["id"].to_pylist(), encoder(shared_tokenizer.value).encode(batch["text"])):
                docs.append(doc)
                ids.append(np.append(got, np.uint32(end_id)))
                size += len(ids[-1])
                if size >= SECTION_IDS:
                    yield section()
                    first += size
                    docs, ids, size = [], [], 0
        if docs:
            yield section()
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text, append ``end_id``, and write the ids to ``path`` in ascending document order.

    ``tokenizer`` is the text of a tokenizer file. A null text counts as empty and
    gives the end id alone; rows with a null id come first; repeated ids keep all
    their rows. Fails if ``path`` exists.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    schema = ", ".join(f"{k} {kind}" for k, (_, kind) in COLUMNS.items())
    ordered.mapInArrow(_sections(shared, end_id), schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document: id, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``token_ids`` (little-endian unsigned 32-bit integers)."""
    files = spark.read.parquet(path)
    # One row per written shard, so this window is small.
    shards = files.groupBy("shard").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                r = batch.slice(row, 1).to_pylist()[0]
                ids = decode(Run(**{k: r[k] for k in ("n", "tables", "states", "points", "checksums", "words")}))
                ends = np.cumsum(r["lengths"])
                starts = ends - r["lengths"]
                data = ids.astype("<u4").tobytes()
                for k in range(0, len(ends), 1000):
                    a, b = starts[k:k + 1000], ends[k:k + 1000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(r["doc_ids"][k:k + 1000], pa.int64()), pa.array(a + r["first"] + r["before"]),
                         pa.array(b - a), pa.array([data[4 * i:4 * j] for i, j in zip(a, b)], pa.binary())],
                        [id_col, "start", "n_tokens", "token_ids"])
    return (files.join(shards, "shard")
            .mapInArrow(run, f"`{id_col}` long, start long, n_tokens long, token_ids binary"))
