"""Best-fit packing of documents into sequences of equal capacity, with conflicts.

A bin never holds two documents of one duplicate cluster, nor more documents of
one source than its share of the corpus allows. Bins are kept by their free room;
for each document, the search starts at the tightest bin that has the room and
goes on to the next until one is compatible. A bin's sources and clusters are
bitmaps, so a compatibility test is one bit operation.

Rows are spread over groups of bounded size by a hash of their place in the
table, so a large source or cluster is spread too, and every group is packed on its own.
"""

from __future__ import annotations

from collections import Counter
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens and rows that a group holds on average at most.
GROUP_TOKENS, GROUP_ROWS = 16_000_000, 50_000


def pack(lengths: list[int], sources: list, clusters: list, capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset within it for each piece of 1 to ``capacity`` tokens, longest first."""
    share = Counter(sources)
    per_bin = max(1.0, len(lengths) * capacity / max(1, sum(lengths)))
    slots, next_bit = {}, 0
    for source, n in sorted(share.items(), key=lambda x: str(x[0])):
        # A source gets twice the places that its share of the pieces would fill.
        slots[source] = [1 << (next_bit + k) for k in range(max(1, ceil(2 * per_bin * n / len(lengths))))]
        next_bit += len(slots[source])
    repeated = [c for c, n in Counter(c for c in clusters if c is not None).items() if n > 1]
    cluster_bit = {c: 1 << k for k, c in enumerate(repeated)}

    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    occupied = 0
    bin_sources, bin_clusters = [], []
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need, places, own = lengths[i], slots[sources[i]], cluster_bit.get(clusters[i], 0)
        chosen, room, left = None, need, occupied >> need
        while left and chosen is None:
            step = (left & -left).bit_length() - 1
            room, left = room + step, left >> step
            for k, b in enumerate(free[room]):
                if not bin_clusters[b] & own and any(not bin_sources[b] & p for p in places):
                    chosen = free[room].pop(k)
                    break
            else:
                room, left = room + 1, left >> 1
        if chosen is None:
            chosen, room = len(bin_sources), capacity
            bin_sources.append(0)
            bin_clusters.append(0)
        elif not free[room]:
            occupied ^= 1 << room
        bin_sources[chosen] |= next(p for p in places if not bin_sources[chosen] & p)
        bin_clusters[chosen] |= own
        bins[i], offsets[i] = chosen, capacity - room
        if room > need:
            free[room - need].append(chosen)
            occupied |= 1 << (room - need)
    return bins, offsets


def packed_sequences(docs: DataFrame, capacity: int, id_col: str = "doc_id", length_col: str = "n_tokens",
                     source_col: str = "source", cluster_col: str = "cluster") -> DataFrame:
    """Where every document's tokens go: rows (id, ``doc_start``, ``n_tokens``, ``sequence_id``, ``sequence_start``).

    A document longer than ``capacity`` fills whole sequences first and packs its
    rest. Documents without tokens, or with a null length, take no place and have
    no row. Null sources count as one source, null clusters never conflict. Ids of
    sequences are unique, not consecutive. ``docs`` should be a stored, narrow table.
    """
    length = F.coalesce(F.col(length_col).cast("long"), F.lit(0))
    rows = docs.select(F.col(id_col).alias("id"), length.alias("length"), F.col(source_col).cast("string").alias("source"),
                       F.col(cluster_col).alias("cluster")).where("length > 0")
    total = rows.agg(F.sum("length").alias("tokens"), F.count("*").alias("rows")).first()
    groups = max(1, ceil((total.tokens or 0) / GROUP_TOKENS), ceil(total.rows / GROUP_ROWS))
    # Equal rows (repeated ids) differ in their place in the table, and so in their group.
    rows = rows.withColumn("group", F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(groups)))

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        rest = group["length"] % capacity
        some = rest > 0
        part = group[some]
        source = part["source"].where(part["source"].notna(), None).tolist()
        cluster = [None if pd.isna(c) else c for c in part["cluster"]]
        bins, offsets = pack(rest[some].tolist(), source, cluster, capacity)
        tail = pd.DataFrame({"id": part["id"], "doc_start": part["length"] - rest[some], "n_tokens": rest[some],
                             "bin": bins, "sequence_start": offsets})
        full = group.loc[group.index.repeat(group["length"] // capacity), ["id"]]
        full["doc_start"] = full.groupby(level=0).cumcount() * capacity
        full["n_tokens"], full["sequence_start"] = capacity, 0
        full["bin"] = range(max(bins, default=-1) + 1, max(bins, default=-1) + 1 + len(full))
        out = pd.concat([tail, full])
        out["sequence_id"] = out["bin"] + (int(key[0]) << 32)
        return out[["id", "doc_start", "n_tokens", "sequence_id", "sequence_start"]]
    id_type = docs.schema[id_col].dataType.simpleString()
    return (rows.groupBy("group").applyInPandas(run, f"id {id_type}, doc_start long, n_tokens long, sequence_id long,"
                                                     " sequence_start long").withColumnRenamed("id", id_col))
