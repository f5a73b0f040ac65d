"""Raw reads: validation, pairing, per-file quality-control tables and trimming.

QC tables are aggregates per lane file (``fastq_id``) and mate. Per-cycle
tables explode a read into its bases and immediately count them in a map-side
combined aggregate keyed by (file, mate, cycle, value), whose key space is
bounded by read length × alphabet, so the shuffle carries histograms, not bases.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitesift.session import ship_package

FILE_KEYS = ["fastq_id", "mate"]


def chars(col: Column | str) -> Column:
    """Characters of a string as array<string>; empty for ''."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) > 0, F.split(c, "")).otherwise(F.array().cast("array<string>"))


def quals(col: Column | str) -> Column:
    """Phred+33 qualities of a string as array<int>."""
    return F.transform(chars(col), lambda ch: F.ascii(ch) - 33)


def pair_name(read_name: Column | str) -> Column:
    c = F.col(read_name) if isinstance(read_name, str) else read_name
    return F.regexp_replace(c, "/[12]$", "")


def distinct_reads(reads: DataFrame) -> DataFrame:
    return reads.select("fastq_id", "read_name", "mate", "seq", "qual").dropDuplicates()


def validate(reads: DataFrame, lanes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid reads tagged with their library, and invalid ones with a reason.

    ``lanes`` maps fastq_id → sample_id (the sheet, one row per lane file).
    """
    # ``lanes`` has one row per lane file of the sheet.
    d = distinct_reads(reads).join(F.broadcast(lanes.select("fastq_id", "sample_id")), "fastq_id", "left")
    reason = (F.when(F.col("sample_id").isNull(), F.lit("lane not in sample sheet"))
              .when(~F.coalesce(F.col("mate").isin(1, 2), F.lit(False)), F.lit("mate is not 1 or 2"))
              .when(~F.coalesce(F.col("seq").rlike("^[ACGTNacgtn]+$"), F.lit(False)),
                    F.lit("seq empty or not ACGTN"))
              .when(F.coalesce(F.length("qual") != F.length("seq"), F.lit(True)),
                    F.lit("qual length differs from seq"))
              .when(~F.col("qual").rlike("^[!-~]*$"), F.lit("qual character outside 33-126")))
    d = d.withColumn("reason", reason)
    valid = (d.filter(F.col("reason").isNull())
             .select("sample_id", "fastq_id", "read_name", pair_name("read_name").alias("pair_name"),
                     "mate", F.upper("seq").alias("seq"), "qual"))
    return valid, d.filter(F.col("reason").isNotNull())


def pair_mates(reads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mate 1 and mate 2 side by side per (fastq_id, pair_name), and conflicting names.

    Orphans (one mate absent) are kept with NULLs; a name with two distinct
    rows for one mate is a conflict and gets no pair row.
    """
    d = distinct_reads(reads).filter(F.col("mate").isin(1, 2)).withColumn("pair_name", pair_name("read_name"))
    m1, m2 = F.col("mate") == 1, F.col("mate") == 2
    g = d.groupBy("fastq_id", "pair_name").agg(
        F.count_if(m1).alias("_n1"), F.count_if(m2).alias("_n2"),
        F.max(F.when(m1, F.col("seq"))).alias("seq1"), F.max(F.when(m1, F.col("qual"))).alias("qual1"),
        F.max(F.when(m2, F.col("seq"))).alias("seq2"), F.max(F.when(m2, F.col("qual"))).alias("qual2"))
    conflict = (F.col("_n1") > 1) | (F.col("_n2") > 1)
    pairs = (g.filter(~conflict)
             .select("fastq_id", "pair_name", "seq1", "qual1", "seq2", "qual2",
                     ((F.col("_n1") == 0) | (F.col("_n2") == 0)).alias("orphan")))
    return pairs, g.filter(conflict).select("fastq_id", "pair_name", "_n1", "_n2")


# ---------------------------------------------------------------- QC tables

def _bases(reads: DataFrame) -> DataFrame:
    """One row per base: fastq_id, mate, cycle (1-based), base (upper case), q."""
    z = F.arrays_zip(chars(F.upper("seq")).alias("b"), chars("qual").alias("c"))
    return (distinct_reads(reads).select(*FILE_KEYS, "read_name", F.posexplode(z).alias("_i", "_z"))
            .select(*FILE_KEYS, "read_name", (F.col("_i") + 1).cast("int").alias("cycle"),
                    F.col("_z.b").alias("base"), (F.ascii(F.col("_z.c")) - 33).cast("int").alias("q")))


def _count_bases(seq: Column, letters: str) -> Column:
    return F.length(F.regexp_replace(F.upper(seq), f"[^{letters}]", ""))


def basic_stats(reads: DataFrame) -> DataFrame:
    d = distinct_reads(reads)
    gc, acgt = _count_bases(F.col("seq"), "GC"), _count_bases(F.col("seq"), "ACGT")
    out = d.groupBy(*FILE_KEYS).agg(
        F.count("*").alias("n_reads"), F.sum(F.length("seq")).alias("n_bases"),
        F.min(F.length("seq")).cast("int").alias("min_len"), F.max(F.length("seq")).cast("int").alias("max_len"),
        F.sum(gc).alias("_gc"), F.sum(acgt).alias("_acgt"))
    return out.select(*FILE_KEYS, "n_reads", "n_bases", "min_len", "max_len",
                      F.when(F.col("_acgt") > 0, F.col("_gc") * 100.0 / F.col("_acgt")).alias("gc_percent"))


def base_quality(reads: DataFrame, percents: tuple[int, ...] = (10, 25, 50, 75, 90)) -> DataFrame:
    """Per cycle: reads reaching it, mean quality and lower percentiles from a quality histogram."""
    hist = _bases(reads).groupBy(*FILE_KEYS, "cycle", "q").agg(F.count("*").alias("_k"))
    w = Window.partitionBy(*FILE_KEYS, "cycle").orderBy("q").rowsBetween(Window.unboundedPreceding, 0)
    hist = (hist.withColumn("_cum", F.sum("_k").over(w))
            .withColumn("_n", F.sum("_k").over(Window.partitionBy(*FILE_KEYS, "cycle"))))
    aggs = [F.first("_n").alias("n"), (F.sum(F.col("q") * F.col("_k")) / F.first("_n")).alias("mean_q")]
    aggs += [F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * p, F.col("q"))).cast("int").alias(f"p{p}")
             for p in percents]
    return hist.groupBy(*FILE_KEYS, "cycle").agg(*aggs).withColumn("n", F.col("n").cast("bigint"))


def tile_quality(reads: DataFrame) -> DataFrame:
    """Per tile and cycle: mean quality minus the file's mean at that cycle."""
    parts = F.split("read_name", ":")
    with_tile = distinct_reads(reads).filter(F.size(parts) >= 5).withColumn("tile", parts[4])
    z = F.arrays_zip(chars("qual").alias("c"))
    b = with_tile.select(*FILE_KEYS, "tile", F.posexplode(z).alias("_i", "_z")).select(
        *FILE_KEYS, "tile", (F.col("_i") + 1).cast("int").alias("cycle"),
        (F.ascii(F.col("_z.c")) - 33).alias("q"))
    per_tile = b.groupBy(*FILE_KEYS, "tile", "cycle").agg(F.sum("q").alias("_s"), F.count("*").alias("_n"))
    w = Window.partitionBy(*FILE_KEYS, "cycle")
    return per_tile.select(*FILE_KEYS, "tile", "cycle",
                           (F.col("_s") / F.col("_n") - F.sum("_s").over(w) / F.sum("_n").over(w))
                           .alias("deviation"))


def read_quality(reads: DataFrame) -> DataFrame:
    q = quals("qual")
    d = distinct_reads(reads).filter(F.length("qual") > 0)
    mean_q = F.floor(F.aggregate(q, F.lit(0).cast("bigint"), lambda a, x: a + x) / F.size(q)).cast("int")
    return d.groupBy(*FILE_KEYS, mean_q.alias("mean_q")).agg(F.count("*").alias("n_reads"))


def base_content(reads: DataFrame) -> DataFrame:
    b = _bases(reads).filter(F.col("base").isin("A", "C", "G", "T"))
    g = b.groupBy(*FILE_KEYS, "cycle").agg(
        F.count("*").alias("_n"), *[F.count_if(F.col("base") == x).alias(f"_{x}") for x in "ACGT"])
    return g.select(*FILE_KEYS, "cycle", *[(F.col(f"_{x}") * 100.0 / F.col("_n")).alias(f"pct_{x.lower()}")
                                           for x in "ACGT"])


def gc_content(reads: DataFrame) -> DataFrame:
    gc, acgt = _count_bases(F.col("seq"), "GC"), _count_bases(F.col("seq"), "ACGT")
    pct = F.floor((gc * 200 + acgt) / (acgt * 2)).cast("int")
    d = distinct_reads(reads).withColumn("_acgt", acgt).filter(F.col("_acgt") > 0)
    return d.groupBy(*FILE_KEYS, pct.alias("gc")).agg(F.count("*").alias("n_reads"))


def n_content(reads: DataFrame) -> DataFrame:
    b = _bases(reads)
    g = b.groupBy(*FILE_KEYS, "cycle").agg(F.count("*").alias("_n"), F.count_if(F.col("base") == "N").alias("_k"))
    return g.select(*FILE_KEYS, "cycle", (F.col("_k") * 100.0 / F.col("_n")).alias("pct_n"))


def length_distribution(reads: DataFrame) -> DataFrame:
    return (distinct_reads(reads).groupBy(*FILE_KEYS, F.length("seq").cast("int").alias("length"))
            .agg(F.count("*").alias("n_reads")))


def _key_counts(reads: DataFrame) -> DataFrame:
    key = F.upper(F.substring("seq", 1, 50))
    return distinct_reads(reads).groupBy(*FILE_KEYS, key.alias("key")).agg(F.count("*").alias("c"))


DUPLICATION_LEVELS = [  # (lower bound of reads per sequence, level label)
    (1, "1"), (2, "2"), (3, "3"), (4, "4"), (5, "5"), (6, "6"), (7, "7"), (8, "8"), (9, "9"),
    (10, ">10"), (50, ">50"), (100, ">100"), (500, ">500"), (1000, ">1k"), (5000, ">5k"), (10000, ">10k"),
]


def duplication_levels(reads: DataFrame) -> DataFrame:
    level = None
    for lower, label in reversed(DUPLICATION_LEVELS):
        cond = F.col("c") >= lower
        level = F.when(cond, F.lit(label)) if level is None else level.when(cond, F.lit(label))
    per = _key_counts(reads).withColumn("level", level)
    g = per.groupBy(*FILE_KEYS, "level").agg(F.count("*").alias("_keys"), F.sum("c").alias("_reads"))
    w = Window.partitionBy(*FILE_KEYS)
    return g.select(*FILE_KEYS, "level",
                    (F.col("_keys") * 100.0 / F.sum("_keys").over(w)).alias("pct_distinct"),
                    (F.col("_reads") * 100.0 / F.sum("_reads").over(w)).alias("pct_total"))


def overrepresented(reads: DataFrame, fraction: float = 0.001) -> DataFrame:
    kc = _key_counts(reads)
    totals = distinct_reads(reads).groupBy(*FILE_KEYS).agg(F.count("*").alias("_total"))
    # One row per lane file and mate: a table the size of the sample sheet.
    j = kc.join(F.broadcast(totals), FILE_KEYS)
    return (j.filter(F.col("c") > F.col("_total") * fraction)
            .select(*FILE_KEYS, F.col("key").alias("sequence"), F.col("c").alias("n_reads"),
                    (F.col("c") * 100.0 / F.col("_total")).alias("pct")))


def adapter_content(reads: DataFrame, adapters: list[tuple[str, str]], probe_len: int = 12) -> DataFrame:
    """Cumulative share of reads in which each adapter's probe has begun by each cycle."""
    d = distinct_reads(reads)
    by_name: dict[str, set[str]] = {}
    for name, seq in adapters:
        by_name.setdefault(name, set()).add(seq[:probe_len].upper())
    probes = (F.array(*[F.struct(F.lit(n).alias("name"), F.array(*[F.lit(p) for p in sorted(ps)]).alias("probes"))
                        for n, ps in sorted(by_name.items())])
              if by_name else F.array().cast("array<struct<name:string,probes:array<string>>>"))

    def first_start(a: Column) -> Column:
        hits = F.filter(F.transform(a["probes"], lambda p: F.instr(F.col("_s"), p)), lambda x: x > 0)
        return F.coalesce(F.array_min(hits), F.lit(0))

    starts = d.select(*FILE_KEYS, F.upper("seq").alias("_s")).select(
        *FILE_KEYS, F.inline(F.transform(probes, lambda a: F.struct(
            a["name"].alias("adapter"), first_start(a).alias("start")))))
    per_start = starts.groupBy(*FILE_KEYS, "adapter", "start").agg(F.count("*").alias("_k"))
    files = d.groupBy(*FILE_KEYS).agg(F.count("*").alias("_total"), F.max(F.length("seq")).alias("_max"))
    names = F.array(*[F.lit(n) for n in sorted(by_name)]) if by_name else F.array().cast("array<string>")
    grid = files.select(*FILE_KEYS, "_total", F.explode(names).alias("adapter"),
                        F.explode(F.sequence(F.lit(1), F.col("_max"))).alias("cycle"))
    hits = per_start.filter(F.col("start") > 0).select(*FILE_KEYS, "adapter", F.col("start").alias("cycle"), "_k")
    j = grid.join(hits, [*FILE_KEYS, "adapter", "cycle"], "left")
    w = Window.partitionBy(*FILE_KEYS, "adapter").orderBy("cycle").rowsBetween(Window.unboundedPreceding, 0)
    return j.select(*FILE_KEYS, "adapter", F.col("cycle").cast("int").alias("cycle"),
                    (F.sum(F.coalesce(F.col("_k"), F.lit(0))).over(w) * 100.0 / F.col("_total")).alias("pct"))


def approx_distinct_sequences(reads: DataFrame, rsd: float = 0.005) -> DataFrame:
    d = distinct_reads(reads)
    g = d.groupBy(*FILE_KEYS).agg(F.count("*").alias("n_reads"),
                                  F.approx_count_distinct(F.upper("seq"), rsd).alias("distinct_seqs"))
    return g.withColumn("duplicate_share", 1 - F.col("distinct_seqs") / F.col("n_reads"))


# ----------------------------------------------------------------- trimming

def trim_span(qual: str, leading: int = 3, trailing: int = 3, window: int = 4,
              window_quality: int = 20) -> tuple[int, int]:
    """1-based start and length kept by leading, trailing and sliding-window trimming.

    Leading drops bases from the start while q < ``leading``; trailing drops
    from the end while q < ``trailing``. The sliding window then finds the first
    run of ``window`` bases with mean q below ``window_quality`` (a shorter read
    is one run): if it starts at the first base the read is dropped, else bases
    are kept through the run's end and low bases are dropped back to its start.
    """
    q = np.frombuffer(qual.encode("latin-1"), dtype=np.uint8).astype(np.int64) - 33
    good = np.flatnonzero(q >= leading)
    if good.size == 0:
        return 1, 0
    a = int(good[0])
    tail = np.flatnonzero(q[a:] >= trailing)
    b = a + int(tail[-1])
    q1 = q[a:b + 1]
    n1 = q1.size
    w = min(window, n1)
    sums = np.convolve(q1, np.ones(w, dtype=np.int64), mode="valid")
    low = np.flatnonzero(sums < w * window_quality)
    if low.size == 0:
        return a + 1, n1
    i = int(low[0])
    if i == 0:
        return a + 1, 0
    keep = i + w
    while keep > i and q1[keep - 1] < window_quality:
        keep -= 1
    return a + 1, keep


def quality_trim(reads: DataFrame, leading: int = 3, trailing: int = 3, window: int = 4,
                 window_quality: int = 20, min_len: int = 100) -> DataFrame:
    """Leading, trailing and sliding-window quality trimming, then a minimum length.

    Adds ``keep_from`` / ``keep_len`` (1-based start and length kept) and
    ``survives``; ``seq``/``qual`` are cut alike. The per-read scan runs in an
    Arrow-batched pandas UDF; reads stay in their Spark partitions.
    """
    @F.pandas_udf("struct<keep_from:int,keep_len:int>")
    def spans(qual: pd.Series) -> pd.DataFrame:
        out = [trim_span(x, leading, trailing, window, window_quality) if isinstance(x, str) else (1, 0)
               for x in qual]
        return pd.DataFrame(out, columns=["keep_from", "keep_len"], dtype="int32")

    ship_package(reads.sparkSession)
    d = reads.withColumn("_span", spans("qual"))
    start, length = F.col("_span.keep_from"), F.col("_span.keep_len")
    return (d.withColumn("survives", length >= min_len)
            .withColumn("keep_from", start)
            .withColumn("keep_len", length)
            .withColumn("seq", F.when(length > 0, F.substring("seq", start, length)).otherwise(F.lit("")))
            .withColumn("qual", F.when(length > 0, F.substring("qual", start, length)).otherwise(F.lit("")))
            .drop("_span"))


def route_trimmed(trimmed: DataFrame) -> DataFrame:
    """Label survivors 1P/2P when both mates survive, else 1U/2U (orphans too)."""
    d = trimmed.withColumn("pair_name", pair_name("read_name"))
    w = Window.partitionBy("fastq_id", "pair_name")
    m1 = F.max(F.when((F.col("mate") == 1) & F.col("survives"), 1).otherwise(0)).over(w)
    m2 = F.max(F.when((F.col("mate") == 2) & F.col("survives"), 1).otherwise(0)).over(w)
    both = (m1 == 1) & (m2 == 1)
    route = F.concat(F.col("mate").cast("string"), F.when(both, F.lit("P")).otherwise(F.lit("U")))
    return d.filter(F.col("survives")).withColumn("route", route)


def trim_summary(trimmed: DataFrame) -> DataFrame:
    """Per lane: pairs with both mates present and how they fared."""
    d = trimmed.withColumn("pair_name", pair_name("read_name"))
    p = d.groupBy("fastq_id", "pair_name").agg(
        F.count_if(F.col("mate") == 1).alias("_n1"), F.count_if(F.col("mate") == 2).alias("_n2"),
        F.max(F.when(F.col("mate") == 1, F.col("survives").cast("int"))).alias("_s1"),
        F.max(F.when(F.col("mate") == 2, F.col("survives").cast("int"))).alias("_s2"))
    # Orphans are left out by the counts, not by a filter: a lane that has nothing else keeps its row.
    paired = (F.col("_n1") > 0) & (F.col("_n2") > 0)
    p = p.withColumn("_s1", F.when(paired, F.col("_s1"))).withColumn("_s2", F.when(paired, F.col("_s2")))
    g = p.groupBy("fastq_id").agg(
        F.count_if(paired).alias("input_pairs"),
        F.count_if((F.col("_s1") == 1) & (F.col("_s2") == 1)).alias("both_surviving"),
        F.count_if((F.col("_s1") == 1) & (F.col("_s2") == 0)).alias("forward_only"),
        F.count_if((F.col("_s1") == 0) & (F.col("_s2") == 1)).alias("reverse_only"),
        F.count_if((F.col("_s1") == 0) & (F.col("_s2") == 0)).alias("dropped"))
    def pct(c: str) -> Column:
        return F.when(F.col("input_pairs") > 0, F.col(c) * 100.0 / F.col("input_pairs"))

    return g.select("fastq_id", "input_pairs", "both_surviving", "forward_only", "reverse_only", "dropped",
                    pct("both_surviving").alias("both_pct"), pct("forward_only").alias("forward_pct"),
                    pct("reverse_only").alias("reverse_pct"), pct("dropped").alias("dropped_pct"))
