"""Near-copies of target stretches elsewhere in the genome, on either strand.

Words of 100 bases are alike when at most 5 bases differ. Two alike words share
several short exact words at the same offset, so exact words find the candidates:
a stretch of target bases laid against one other place. Only these are compared
base by base, in batches, and runs that go on into the next stretch are joined.
Lower-case bases (repeats) and N belong to no word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitesift.operators.genome import PIECE, genome_words, overlapping_pieces
from sitesift.operators.intervals import merge_intervals
from sitesift.session import materialize, ship_package

WORD, MAX_DIFFERENT = 100, 5
#: Length of the exact words. A difference spoils at most SEED of a word's 85 exact words, so five are left.
SEED = 16
SHARED_SEEDS = WORD - SEED + 1 - MAX_DIFFERENT * SEED
#: Words in a stretch, and the bases that they cover.
STRETCH = 500
SPAN = STRETCH + WORD - 1

PLACE = ["chrom", "start", "strand", "other_chrom", "other_low"]
RUNS = pa.schema([("chrom", pa.string()), ("strand", pa.string()), ("other_chrom", pa.string()), ("diagonal", pa.int64()),
                  ("first", pa.int64()), ("last", pa.int64()), ("different", pa.int64()), ("different_after", pa.int64())])
RUNS_DDL = ("chrom string, strand string, other_chrom string, diagonal long, first long, last long,"
            " different long, different_after long")


def _reverse_complement(seq: str) -> Column:
    return F.reverse(F.translate(seq, "ACGT", "TGCA"))


def _bases(low: Column) -> Column:
    """``SPAN`` bases of the piece (``piece_start``, ``piece``) from ``low`` on; N before and after the contig."""
    inside = F.substring("piece", (F.greatest(low, F.lit(0)) - F.col("piece_start") + 1).cast("int"), F.lit(SPAN))
    return F.substring(F.rpad(F.concat(F.repeat(F.lit("N"), F.greatest(-low, F.lit(0)).cast("int")), inside), SPAN, "N"), 1, SPAN)


def target_stretches(regions: DataFrame, pieces: DataFrame) -> DataFrame:
    """Merged regions cut into stretches of at most ``STRETCH`` words: chrom, start, words and seq (``SPAN`` bases)."""
    merged = merge_intervals(regions)
    cut = merged.select("chrom", F.col("start").alias("from"), "end", F.explode(F.sequence(
        F.floor(F.col("start") / STRETCH), F.floor((F.col("end") - 1) / STRETCH))).alias("k"))
    start = F.greatest("from", F.col("k") * STRETCH)
    cut = cut.select("chrom", start.alias("start"), (F.least("end", (F.col("k") + 1) * STRETCH) - start).cast("int").alias("words"),
                     (F.floor(start / PIECE) * PIECE).alias("piece_start"))
    return cut.join(pieces, ["chrom", "piece_start"]).select("chrom", "start", "words", _bases(F.col("start")).alias("seq"))


def candidates(stretches: DataFrame, genome: DataFrame) -> DataFrame:
    """Places to compare: a stretch, the strand, and the lowest of the ``SPAN`` bases that it is laid against."""
    seeds = stretches.select("chrom", "start", "seq", F.explode(F.sequence(F.lit(0), F.lit(SPAN - SEED))).alias("at"))
    seeds = (seeds.select("chrom", "start", "at", F.substring("seq", F.col("at") + 1, F.lit(SEED)).alias("seed"))
             .where(~F.col("seed").contains("N")))
    both = (seeds.withColumn("strand", F.lit("+"))
            .unionByName(seeds.withColumn("seed", _reverse_complement("seed")).withColumn("strand", F.lit("-"))))
    words = genome_words(genome, SEED).select(F.col("kmer").alias("seed"), F.col("chrom").alias("other_chrom"),
                                              (F.col("pos") - 1).alias("other"))
    low = F.when(F.col("strand") == "+", F.col("other") - F.col("at")).otherwise(
        F.col("other") + SEED + F.col("at") - SPAN)
    # Words grow out of few long rows, so Spark takes both sides for small; neither fits one machine.
    met = both.join(words.hint("merge"), "seed").select("chrom", "start", "strand", "other_chrom", low.alias("other_low"))
    itself = (F.col("strand") == "+") & (F.col("chrom") == F.col("other_chrom")) & (F.col("start") == F.col("other_low"))
    return met.where(~itself).groupBy(*PLACE).count().where(F.col("count") >= SHARED_SEEDS).drop("count")


def _matrix(column: pa.Array) -> np.ndarray:
    """Strings of ``SPAN`` ASCII characters as rows of bytes."""
    return np.frombuffer("".join(column.to_pylist()).encode("ascii"), np.uint8).reshape(-1, SPAN)


def _windows(flags: np.ndarray) -> np.ndarray:
    """For each word of each row, how many of its bases are flagged."""
    sums = np.zeros((len(flags), SPAN + 1), np.int32)
    np.cumsum(flags, axis=1, out=sums[:, 1:])
    return sums[:, WORD:] - sums[:, :-WORD]


def _alike_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        column = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
        a, b = _matrix(column["seq"]), _matrix(column["other_seq"])
        differ = a != b
        alike = (_windows(differ) <= MAX_DIFFERENT) & (_windows((a == ord("N")) | (b == ord("N"))) == 0)
        alike &= np.arange(STRETCH) < column["words"].to_numpy()[:, None]
        edges = np.diff(np.pad(alike, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, first = np.nonzero(edges == 1)
        last = np.nonzero(edges == -1)[1] - 1
        sums = np.pad(np.cumsum(differ, axis=1), ((0, 0), (1, 0)))
        start = column["start"].to_numpy()[row]
        values = [column[c].take(pa.array(row)) for c in ("chrom", "strand", "other_chrom", "diagonal")]
        values += [start + first, start + last, sums[row, last + 1] - sums[row, first],
                   sums[row, last + WORD] - sums[row, last + 1]]
        yield pa.RecordBatch.from_arrays([pa.array(v, f.type) if isinstance(v, np.ndarray) else v.cast(f.type)
                                          for v, f in zip(values, RUNS)], schema=RUNS)


def near_copies(tiles: DataFrame, regions: DataFrame) -> DataFrame:
    """Longest runs of alike words between ``regions`` and any other place of the genome.

    chrom, start, end (0-based, half-open) enclose the run's target words,
    other_chrom, other_start, other_end the words that they resemble; on strand
    '-' these are read backwards and complemented. identity is the share of
    equal bases. A word belongs to ``regions`` if its first base lies there. On
    strand '+' a word isn't compared with itself.
    """
    ship_package(tiles.sparkSession)
    # Anything but A, C, G, T in upper case reads N from here on.
    genome = tiles.withColumn("seq", F.regexp_replace("seq", "[^ACGT]", "N"))
    pieces = materialize(overlapping_pieces(genome, SPAN).select("chrom", F.col("start").alias("piece_start"),
                                                                 F.col("seq").alias("piece")), "genome-pieces")
    stretches = materialize(target_stretches(regions, pieces), "target-stretches")
    places = materialize(candidates(stretches, genome), "near-copy-candidates")

    low = F.col("other_low")
    others = pieces.withColumnRenamed("chrom", "other_chrom")
    laid = (places.withColumn("piece_start", F.floor(F.greatest(low, F.lit(0)) / PIECE) * PIECE)
            .join(others, ["other_chrom", "piece_start"])
            .select(*PLACE, _bases(low).alias("other_seq")).join(stretches, ["chrom", "start"]))
    forwards = F.col("strand") == "+"
    # What stays equal along a run: the distance of paired bases on '+', their sum on '-'.
    diagonal = F.when(forwards, low - F.col("start")).otherwise(low + SPAN - 1 + F.col("start"))
    laid = laid.select("chrom", "start", "words", "seq", "strand", "other_chrom", diagonal.alias("diagonal"),
                       F.when(forwards, F.col("other_seq")).otherwise(_reverse_complement("other_seq")).alias("other_seq"))
    runs = laid.mapInArrow(_alike_runs, RUNS_DDL)

    line = ["chrom", "strand", "other_chrom", "diagonal"]
    along = Window.partitionBy(*line).orderBy("first")
    new = F.coalesce(F.lag("last").over(along) + 1 != F.col("first"), F.lit(True))
    runs = runs.withColumn("new", new.cast("int")).withColumn("run", F.sum("new").over(along))
    whole = runs.groupBy(*line, "run").agg(
        F.min("first").alias("start"), (F.max("last") + WORD).alias("end"),
        (F.sum("different") + F.max_by("different_after", "last")).alias("different"))
    other_start = F.when(forwards, F.col("start") + F.col("diagonal")).otherwise(F.col("diagonal") - F.col("end") + 1)
    length = F.col("end") - F.col("start")
    return whole.select("chrom", "start", "end", "other_chrom", other_start.alias("other_start"),
                        (other_start + length).alias("other_end"), "strand", ((length - F.col("different")) / length).alias("identity"))
