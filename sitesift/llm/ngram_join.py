"""Similarity classes of documents by the Jaccard similarity of their word n-grams.

The join follows prefix filtering. All n-grams get one global order, rare ones
first. Two sets that are similar enough must share an n-gram among the first few
of each (the prefix), so only prefixes are shuffled and joined. Pairs that their
sizes (length filter), the places of the shared n-gram (positional filter) or a
lower bound on how many n-grams differ (suffix filter) rule out are dropped
inside the joins; each remaining pair is verified once on whole sets. The bound
comes from parity sketches: every n-gram flips one of 256 bits, so two sets
differ in at least as many n-grams as their sketches differ in bits.

Groups of copies do not turn into all their pairs. Documents with equal n-gram
sets are one node. Nodes are first compared with a few others each; after that,
just the nodes that are still in different components are compared with one
another, so no link that could join two components is lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesift.llm.components import connected_components
from sitesift.llm.text_hash import mix, set_hash, shingle_sets
from sitesift.session import materialize

#: Counters of the n-gram frequency table, fixed so that its size does not grow with the input.
COUNTERS = 1 << 20
#: Bits of the table that marks documents whose sets are needed.
MARKS = 1 << 24
#: Masks that reorder nodes; each order gives a group of near copies another node to be compared with.
ORDERS = [int(x) for x in (mix(np.arange(1, 7, dtype=np.uint64)) >> np.uint64(1))]
#: 64-bit words of the parity sketch that the suffix filter compares.
SKETCH = 4


def _set_features(width: int):
    """Per text: set size, a hash of the set and its parity sketch; at the end one table of n-gram counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.uint32)
        for batch in batches:
            size, node, sketch = [0] * len(batch), [None] * len(batch), [None] * len(batch)
            for row, grams in shingle_sets(batch["text"], width):
                if len(grams):
                    np.add.at(counts, (grams & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
                    size[row] = len(grams)
                    node[row] = set_hash(grams)
                    odd = np.bincount((grams >> np.uint64(56)).astype(np.int64), minlength=64 * SKETCH) & 1
                    sketch[row] = np.packbits(odd.astype(np.uint8)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(size, pa.int64()), pa.array(node, pa.int64()),
                 pa.array(sketch, pa.list_(pa.int64())), pa.nulls(len(batch), pa.binary())],
                ["id", "size", "node", "sketch", "counts"])
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()),
             pa.nulls(1, pa.list_(pa.int64())), pa.array([zlib.compress(counts.tobytes(), 1)], pa.binary())],
            ["id", "size", "node", "sketch", "counts"])
    return run


def _total_counts(features: DataFrame) -> np.ndarray:
    """Sum the tasks' count tables in the executors; one table of fixed size comes back."""
    tables = features.where("counts is not null").select("counts").rdd
    return (tables.map(lambda r: np.frombuffer(zlib.decompress(r[0]), dtype=np.uint32))
            .treeAggregate(np.zeros(COUNTERS, dtype=np.uint32), np.add, np.add, depth=3))


def _prefixes(width: int, percent: int, shared_counts):
    """The first n-grams of each set in the global order (frequency class, hash)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = shared_counts.value
        for batch in batches:
            keep = []
            for _, grams in shingle_sets(batch["text"], width):
                n = len(grams)
                if n:
                    take = n - (percent * n + 99) // 100 + 1
                    order = np.argsort(classes[(grams & np.uint64(COUNTERS - 1)).astype(np.int64)], kind="stable")
                    keep.append((grams[order[:take]].astype(np.int64), set_hash(grams), n))
            if keep:
                reps = [len(g) for g, _, _ in keep]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([g for g, _, _ in keep])),
                     pa.array(np.repeat([x for _, x, _ in keep], reps)),
                     pa.array(np.repeat([n for _, _, n in keep], reps).astype(np.int32)),
                     pa.array(np.concatenate([np.arange(r, dtype=np.int32) for r in reps]))],
                    ["gram", "node", "size", "place"])
    return run


def _marked_texts(shared_marks):
    """Compressed texts of the marked documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared_marks.value
        for batch in batches:
            keys = batch["key"].to_numpy(zero_copy_only=False).astype(np.uint64)
            some = batch.filter(pa.array(marks[(keys % np.uint64(MARKS)).astype(np.int64)]))
            packed = [zlib.compress((t.as_py() or "").encode(), 1) for t in some["text"]]
            yield pa.RecordBatch.from_arrays([some["key"], pa.array(packed, pa.binary())], ["key", "packed"])
    return run


def _similar_pairs(width: int, percent: int):
    """The pairs whose whole sets, taken from both texts, are similar enough.

    Rows that repeat an id with another text bring that text along; such a text
    is told by the hash of its set and left out.
    """
    def sets(packed: pa.Array) -> list[np.ndarray]:
        texts = pa.array([zlib.decompress(p.as_py()).decode() for p in packed], pa.large_string())
        return [grams for _, grams in shingle_sets(texts, width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), dtype=bool)
            for k in range(0, len(batch), 100):
                part = batch.slice(k, 100)
                pairs = zip(part["a"].to_pylist(), part["b"].to_pylist(), sets(part["a_packed"]), sets(part["b_packed"]))
                for row, (a, b, x, y) in enumerate(pairs, start=k):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep[row] = (common * (100 + percent) >= percent * (len(x) + len(y))
                                 and set_hash(x) == a and set_hash(y) == b)
            yield batch.select(["a", "b"]).filter(pa.array(keep))
    return run


def _marks(keys: DataFrame) -> np.ndarray:
    """A table of fixed size with a mark for each key (others may share it)."""
    def mark(rows):
        out = np.zeros(MARKS, dtype=bool)
        for r in rows:
            out[r[0] % MARKS] = True
        yield zlib.compress(np.packbits(out).tobytes(), 1)
    tables = keys.rdd.mapPartitions(mark).map(lambda b: np.frombuffer(zlib.decompress(b), dtype=np.uint8))
    none = np.zeros(MARKS // 8, dtype=np.uint8)
    return np.unpackbits(tables.treeAggregate(none, np.bitwise_or, np.bitwise_or, depth=3)).astype(bool)


def _may_link(percent: int):
    """Length and positional filters on a pair of prefix entries a and b."""
    a, b = "a_size", "b_size"
    common = f"1 + least({a} - a_place, {b} - b_place) - 1"
    return F.expr(f"100 * least({a}, {b}) >= {percent} * greatest({a}, {b})"
                  f" and ({common}) * {100 + percent} >= {percent} * ({a} + {b})")


def _few_differ(percent: int):
    """Suffix filter: the sketches of a and b do not prove that too many n-grams differ."""
    differ = " + ".join(f"bit_count(a_sketch[{k}] ^ b_sketch[{k}])" for k in range(SKETCH))
    return F.expr(f"({differ}) * {100 + percent} <= {100 - percent} * (a_size + b_size)")


def _sided(entries: DataFrame, side: str, *keep: str) -> DataFrame:
    return entries.select("gram", *[F.col(c).alias(f"{side}_{c}") for c in ("node", "size", "place", *keep)])


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes whose whole sets are similar enough."""
    sc = pairs.sparkSession.sparkContext
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("key").alias(f"{side}_key"),
                                        F.col("size").alias(f"{side}_size"), F.col("sketch").alias(f"{side}_sketch")), side)
    similar_size = F.expr(f"100 * least(a_size, b_size) >= {percent} * greatest(a_size, b_size)")
    pairs = materialize(pairs.where(similar_size).where(_few_differ(percent)).drop("a_sketch", "b_sketch"), "pairs")
    keys = pairs.select(F.explode(F.array("a_key", "b_key")).alias("key")).distinct()
    marks = sc.broadcast(_marks(keys))
    texts = docs.mapInArrow(_marked_texts(marks), "key long, packed binary")
    both = (pairs.join(texts.select(F.col("key").alias("a_key"), F.col("packed").alias("a_packed")), "a_key")
            .join(texts.select(F.col("key").alias("b_key"), F.col("packed").alias("b_packed")), "b_key"))
    similar = both.select("a", "b", "a_packed", "b_packed").mapInArrow(_similar_pairs(width, percent), "a long, b long")
    return materialize(similar.distinct(), "links")


def _first_partners(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) of each node b with up to ``len(ORDERS)`` nodes that it shares a prefix n-gram with.

    Each order names one node per n-gram, the same for most of a group of near
    copies; the group is connected through these nodes at a cost that grows with its size only.
    """
    firsts = [f"struct({k} as k, min(node ^ {order}) ^ {order} as a)" for k, order in enumerate(ORDERS)]
    leads = shared.groupBy("gram").agg(F.expr(f"array({', '.join(firsts)})").alias("leads"))
    # Of the nodes that an order names, the one that shares most of b's prefix is the likeliest to link.
    counts = (shared.select("gram", F.col("node").alias("b")).join(leads, "gram")
              .select("b", F.explode("leads").alias("lead")).where("lead.a != b")
              .groupBy("b", "lead").agg(F.count("*").alias("n")))
    return (counts.groupBy("b", "lead.k").agg(F.max(F.struct("n", "lead.a")).alias("best"))
            .select("best.a", "b").distinct())


def similarity_classes(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    Two documents link when the Jaccard similarity of their sets of ``width``-word
    n-grams is at least ``percent`` / 100; ``component_id`` is the smallest id
    that links reach. Words are runs without white space, A-Z lower-cased. A text
    with fewer words has its word sequence as its one n-gram. A null or empty text
    links with nothing and is its own component. Ids are integers; a row with a
    null id keeps its row and may join a class. Other columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    features = materialize(docs.mapInArrow(
        _set_features(width), "id long, size long, node long, sketch array<long>, counts binary"), "sets")
    rows = features.where("size is not null").drop("counts")
    counts = _total_counts(features)
    classes = sc.broadcast(np.ceil(4 * np.log2(1 + counts.astype(np.float64))).astype(np.uint8))
    entries = (docs.select("text").mapInArrow(_prefixes(width, percent, classes),
                                              "gram long, node long, size int, place int"))
    lists = entries.groupBy("gram").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    shared = materialize(entries.join(lists.select("gram"), "gram").distinct(), "prefixes")
    nodes = (rows.where("node is not null").groupBy("node")
             .agg(F.min(F.struct(F.xxhash64("id").alias("key"), "size", "sketch")).alias("x"))
             .select("node", "x.*"))
    texts = docs.select(F.xxhash64("id").alias("key"), "text")

    star = materialize(_first_partners(shared), "partners")
    links = _verified(star, nodes, texts, width, percent)
    found = materialize(connected_components(links, "a", "b"), "classes")

    entries = (shared.join(found, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    mixed = entries.groupBy("gram").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    entries = materialize(entries.join(mixed.select("gram"), "gram", "left_semi")
                          .join(nodes.select("node", "sketch"), "node"), "prefixes")
    rest = (_sided(entries, "a", "component", "sketch").join(_sided(entries, "b", "component", "sketch"), "gram")
            .where(F.col("a_component") < F.col("b_component")).where(_may_link(percent)).where(_few_differ(percent))
            .select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b")).distinct())
    more = _verified(rest.join(star, ["a", "b"], "left_anti"), nodes, texts, width, percent)
    found = materialize(connected_components(links.unionByName(more), "a", "b"), "classes")

    classed = rows.drop("sketch").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = (classed.where("node is not null").groupBy("component").agg(F.min("id").alias("least")))
    return (classed.join(least, "component", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.coalesce("least", "id").alias("component_id")))
