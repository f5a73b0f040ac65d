"""Document fingerprints from a randomised edit embedding.

A shared random walk reads every text: at each step, the step number and the
character under the reader decide both a vote and whether the reader moves on.
After an insertion or deletion two walks soon fall into step again, so texts
within a small edit distance get vote sequences within a small Hamming distance.
The votes of steps ``b, b + 256, ...`` are summed, and the sum's sign is bit ``b`` of
the fingerprint. Candidates for near duplicates share a sample of bits (a band);
they are verified on the whole fingerprint.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesift.llm.components import connected_components
from sitesift.llm.text_hash import mix
from sitesift.session import materialize

BITS = 256
#: Steps after which the walk's random table repeats; a multiple of BITS. Each bit sums the votes of
#: many table rows, else frequent characters would pull it the same way in all texts.
PERIOD = 1 << 15
#: Shorter texts are read repeatedly up to this length, so that each bit gets votes.
SHORTEST = 1024
#: Walks left in a batch at which reading them one by one is faster than together.
FEW = 48
BATCH_CHARS = 8_000_000

_random = mix(np.arange(PERIOD * 256, dtype=np.uint64) + np.uint64(0x5EED)).reshape(PERIOD, 256)
_moves = (_random & np.uint64(1)).astype(np.int8)
_votes = (((_random >> np.uint64(1)) & np.uint64(1)).astype(np.int8) * 2) - 1
del _random
_moves[:, 0] = _votes[:, 0] = 0
_codes = [bytes(row) for row in (_moves + (_votes + 1)).astype(np.uint8)]
#: Character classes 1 to 255 by code point; 0 ends a text.
_class = (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(255) + np.uint64(1)).astype(np.uint8)


def _walk_alone(data: bytes, at: int, step: int, votes: list[int]) -> None:
    """Finish one walk; a code is the move (0 or 1) plus the vote (-1 or 1) plus 1."""
    codes, c = _codes, data[at]
    while c:
        code = codes[step & (PERIOD - 1)][c]
        votes[step & (BITS - 1)] += (code & 2) - 1
        if code & 1:
            at += 1
            c = data[at]
        step += 1


def fingerprints(texts: list[str]) -> list[str]:
    """Fingerprints of non-empty texts as 64 hexadecimal digits."""
    full = [t * -(-SHORTEST // len(t)) if len(t) < SHORTEST else t for t in texts]
    lengths = np.array([len(t) for t in full])
    points = np.frombuffer("\0".join([*full, ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    data = _class[points & 0xFFFF]
    at = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
    data[at + lengths] = 0
    out = np.zeros((len(texts), BITS), dtype=np.int32)
    who, votes, step = np.arange(len(texts)), np.zeros((BITS, len(texts)), dtype=np.int32), 0
    while len(who) > FEW:
        for _ in range(BITS):
            row = step & (PERIOD - 1)
            now = data[at]
            votes[step & (BITS - 1)] += _votes[row][now]
            at += _moves[row][now]
            step += 1
        left = data[at] != 0
        if not left.all():
            out[who[~left]] = votes[:, ~left].T
            who, at, votes = who[left], at[left], np.ascontiguousarray(votes[:, left])
    stored = data.tobytes()
    for k, i in enumerate(who):
        own = votes[:, k].tolist()
        _walk_alone(stored, int(at[k]), step, own)
        out[i] = own
    return [x.tobytes().hex() for x in np.packbits(out > 0, axis=1)]


def with_fingerprints(docs: DataFrame, columns: dict[str, str], *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs``, and a fingerprint for each (fingerprint column: text column) in ``columns``.

    Null and empty texts have an empty fingerprint. Equal texts have equal ones.
    """
    narrow = docs.select(*keep, *[F.col(text).alias(f"_{k}") for k, text in enumerate(columns.values())])
    schema = docs.select(*keep, *[F.lit("").alias(c) for c in columns]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t for c in batch.columns[len(keep):] for t in c.to_pylist()]
            found, part, size = [""] * len(texts), [], 0
            for i, text in enumerate(texts):
                if text:
                    part.append(i)
                    size += len(text)
                if part and (size > BATCH_CHARS or i == len(texts) - 1):
                    for k, value in zip(part, fingerprints([texts[k] for k in part])):
                        found[k] = value
                    part, size = [], 0
            if part:
                for k, value in zip(part, fingerprints([texts[k] for k in part])):
                    found[k] = value
            n = len(batch)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], *[pa.array(found[k * n:(k + 1) * n], pa.string()) for k in range(len(columns))]],
                schema.names)
    return narrow.mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of equal votes behind two fingerprints, 0 to 1; an empty one is like empty ones only."""
    def part(x: Column, k: int) -> Column:
        return F.conv(F.substring(x, 16 * k + 1, 16), 16, -10).cast("long")
    differ = sum((F.bit_count(part(a, k).bitwiseXOR(part(b, k))) for k in range(BITS // 64)), F.lit(0))
    return (F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0)
            .otherwise(F.greatest(F.lit(0.0), F.cos(differ * (math.pi / BITS)))))


def _bands_for(at_least: float, band_bits: int, recall: float) -> int:
    """Bands after which two fingerprints of likeness ``at_least`` share a band value with probability ``recall``."""
    equal = BITS - math.floor(math.acos(at_least) * BITS / math.pi)
    return math.ceil(math.log(1 - recall) / math.log1p(-math.comb(equal, band_bits) / math.comb(BITS, band_bits)))


def near_duplicate_classes(prints: DataFrame, at_least: float = 0.9, recall: float = 0.92, band_bits: int = 24,
                           id_col: str = "doc_id", print_col: str = "fingerprint") -> DataFrame:
    """Each row's id and ``component_id``, the smallest id that links of likeness ``at_least`` reach.

    A band is a fixed sample of the fingerprint's bits; there are enough for a pair at
    the limit to agree on one with probability ``recall``. Documents that agree are
    first compared with two of them, so a group of copies costs two comparisons each;
    then those still in different components are compared with one another. Equal
    fingerprints count once. Empty texts link with nothing.
    """
    rng = np.random.default_rng(1)
    samples = [rng.choice(BITS, band_bits, replace=False) for _ in range(_bands_for(at_least, band_bits, recall))]
    rows = prints.select(F.col(id_col).alias("id"), F.col(print_col).alias("print")).withColumn("node", F.xxhash64("print"))
    nodes = materialize(rows.where("print != ''").groupBy("node").agg(F.min("id").alias("least"), F.min("print").alias("print")),
                        "nodes")

    def band_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = np.frombuffer(bytes.fromhex("".join(batch["print"].to_pylist())), dtype=np.uint8)
            bits = np.unpackbits(data).reshape(-1, BITS).astype(np.int64)
            for k, sample in enumerate(samples):
                value = bits[:, sample] @ (1 << np.arange(band_bits)) + (k << band_bits)
                yield pa.RecordBatch.from_arrays([batch["node"], pa.array(value)], ["node", "band"])

    def alike(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("print").alias(f"{side}_print")), side)
        return materialize(pairs.where(likeness(F.col("a_print"), F.col("b_print")) >= at_least).select("a", "b"), "links")

    entries = nodes.select("node", "print").mapInArrow(band_values, "node long, band long")
    ends = entries.groupBy("band").agg(F.min("node").alias("x"), F.max("node").alias("y")).where("x < y")
    shared = materialize(entries.join(materialize(ends, "bands"), "band"), "shared-bands")
    links = alike(shared.select(F.explode(F.array("x", "y")).alias("a"), F.col("node").alias("b")).where("a != b").distinct())
    found = materialize(connected_components(links, "a", "b"), "classes")
    placed = shared.select("band", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    placed = materialize(placed.join(split.select("band"), "band", "left_semi"), "shared-bands")
    rest = (placed.select("band", F.col("node").alias("a"), F.col("component").alias("a_component"))
            .join(placed.select("band", F.col("node").alias("b"), F.col("component").alias("b_component")), "band")
            .where("a_component < b_component").select("a", "b").distinct())
    found = materialize(connected_components(links.unionByName(alike(rest)), "a", "b"), "classes")
    classed = nodes.select("node", "least").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = classed.groupBy("component").agg(F.min("least").alias("c"))
    classed = classed.join(first, "component").select("node", "c")
    return rows.join(classed, "node", "left").select(F.col("id").alias(id_col), F.coalesce("c", "id").alias("component_id"))
