"""A reproducible shuffle into shards in which every row's place can be computed.

Rows are numbered in a stated order. A Feistel network permutes the numbers: it
mixes one half of a number's bits into the other, back and forth, which can be
undone step by step. It permutes a power of two, so numbers that land beyond the
last row are permuted again until they fall inside (cycle walking). Permuted
number p stands in shard p % n_shards at slot p // n_shards, so shards differ
by one row at most, whatever the keys, sources or texts of the rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesift.llm.text_hash import mix
from sitesift.operators.ranking import global_rank
from sitesift.session import ship_package

ROUNDS = 8


def permuted(numbers: np.ndarray, size: int, seed: int, undo: bool = False) -> np.ndarray:
    """A permutation of 0 .. size - 1, applied to ``numbers``; with ``undo``, its inverse."""
    bits = max(2, (size - 1).bit_length())
    low = np.uint64(bits // 2)
    low_mask, high_mask = np.uint64((1 << bits // 2) - 1), np.uint64((1 << bits - bits // 2) - 1)
    keys = mix(np.arange(ROUNDS, dtype=np.uint64) + mix(np.array([seed % 2**64], dtype=np.uint64)))
    out = np.array(numbers, dtype=np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        x = out[outside]
        for k in reversed(range(ROUNDS)) if undo else range(ROUNDS):
            if k % 2:
                x ^= mix((x >> low) ^ keys[k]) & low_mask
            else:
                x ^= (mix((x & low_mask) ^ keys[k]) & high_mask) << low
        out[outside] = x
        outside = outside[x >= size]
    return out.astype(np.int64)


def rows_at(shard: int, slots: np.ndarray, size: int, n_shards: int, seed: int) -> np.ndarray:
    """The row numbers (from 0) that stand in some slots of a shard, without reading any data."""
    return permuted(np.asarray(slots) * n_shards + shard, size, seed, undo=True)


def with_places(rows: DataFrame, order: list[str], n_shards: int, seed: int) -> DataFrame:
    """``rows`` with ``place``, a struct of row (its number, from 0), shard and slot.

    ``order`` names the columns that number the rows, nulls first. Rows equal in
    all of them are interchangeable: name enough columns to tell rows apart. An
    input column named ``place`` is replaced. An empty table stays empty.
    """
    ship_package(rows.sparkSession)
    columns = [c for c in rows.columns if c != "place"]
    numbered = global_rank(rows.select(F.struct(*rows.columns).alias("row")),
                           [F.col("row").getField(c) for c in order], rank_col="number")
    size = numbered.agg(F.max("number")).first()[0] or 0

    @F.pandas_udf("long")
    def shuffled(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy() - 1, size, seed))

    place = F.struct((F.col("number") - 1).alias("row"), (F.col("p") % n_shards).cast("int").alias("shard"),
                     F.floor(F.col("p") / n_shards).alias("slot"))
    return (numbered.withColumn("p", shuffled("number"))
            .select(*[F.col("row").getField(c).alias(c) for c in columns], place.alias("place")))


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write the rows of ``with_places`` as one sub-folder a shard, whose files hold its slots in order."""
    (placed.select("*", F.col("place.shard").alias("_shard")).repartitionByRange("place.shard", "place.slot")
     .sortWithinPartitions("place.shard", "place.slot").write.partitionBy("_shard").parquet(folder))
