"""Jobs over raw reads: ingestion, pairing, per-file QC tables and trimming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesift.jobs.writers import write_reads, write_table
from sitesift.operators import clipping as cp
from sitesift.operators import reads as rd
from sitesift.operators.samples import MAX_SHEET_ROWS, collect_sheet, normalize_sheet
from sitesift.session import materialize
from sitesift.sources.tables import Tables
from sitesift.storage import fresh_folder


def _lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """fastq_id → (sample_id, targetlib), one row per lane file of the sheet."""
    return (normalize_sheet(Tables(spark, data_dir).sample_sheet)
            .groupBy("fastq_id").agg(F.first("sample_id").alias("sample_id"),
                                     F.first("targetlib").alias("targetlib")))


def _adapters(spark: SparkSession, data_dir: str) -> list[tuple[str, str]]:
    rows = Tables(spark, data_dir).adapters.distinct().limit(MAX_SHEET_ROWS + 1).collect()
    if len(rows) > MAX_SHEET_ROWS:
        raise ValueError("adapter table is larger than an adapter set")
    return sorted((r["name"], r["seq"]) for r in rows if r["name"] is not None and r["seq"] is not None)


def ingest_reads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid reads with their library, stored by lane; invalid ones are stored with a reason.

    A rerun with the same ``out_dir`` goes on with the lanes that are not finished.
    """
    out = out_dir or fresh_folder(spark, "reads")
    valid, invalid = rd.validate(Tables(spark, data_dir).fastq_reads, _lanes(spark, data_dir))
    write_table(invalid, f"{out}/rejected_reads")
    return write_reads(valid, out)


def merge_lanes(spark: SparkSession, data_dir: str, report: bool = True) -> DataFrame:
    """Reads of every lane of a library, tagged with library and role.

    Reads whose lane is not in the sheet are left out and, with ``report``,
    counted per lane (an aggregate with one row per unknown lane).
    """
    reads = rd.distinct_reads(Tables(spark, data_dir).fastq_reads)
    lanes = F.broadcast(_lanes(spark, data_dir))  # one row per lane file of the sheet
    if report:
        unknown = reads.join(lanes, "fastq_id", "left_anti").groupBy("fastq_id").count()
        for r in collect_sheet(unknown, "lanes that the sample sheet doesn't list"):
            print(f"{r['count']} reads of lane {r['fastq_id']} are not in the sample sheet")
    return (reads.join(lanes, "fastq_id")
            .select("sample_id", "targetlib", "fastq_id", "read_name", "mate", "seq", "qual"))


def pair_mates(spark: SparkSession, data_dir: str, report: bool = True) -> DataFrame:
    """Mates side by side per pair name; names with conflicting rows are reported and left out."""
    pairs, conflicts = rd.pair_mates(Tables(spark, data_dir).fastq_reads)
    if report:
        n = conflicts.count()
        if n:
            print(f"{n} read names have conflicting rows for one mate and were left out")
    return pairs


def qc_basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.basic_stats(Tables(spark, data_dir).fastq_reads)


def qc_base_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.base_quality(Tables(spark, data_dir).fastq_reads)


def qc_tile_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.tile_quality(Tables(spark, data_dir).fastq_reads)


def qc_read_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.read_quality(Tables(spark, data_dir).fastq_reads)


def qc_base_content(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.base_content(Tables(spark, data_dir).fastq_reads)


def qc_gc_content(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.gc_content(Tables(spark, data_dir).fastq_reads)


def qc_n_content(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.n_content(Tables(spark, data_dir).fastq_reads)


def qc_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.length_distribution(Tables(spark, data_dir).fastq_reads)


def qc_duplication_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.duplication_levels(Tables(spark, data_dir).fastq_reads)


def qc_overrepresented(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.overrepresented(Tables(spark, data_dir).fastq_reads)


def qc_adapter_content(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.adapter_content(Tables(spark, data_dir).fastq_reads, _adapters(spark, data_dir))


def approx_distinct_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.approx_distinct_sequences(Tables(spark, data_dir).fastq_reads)


def write_fastq(reads: DataFrame, folder: str) -> None:
    """Write reads as gzip FASTQ, by lane and route, in name order. ``folder`` must be new."""
    fastq = F.concat_ws("\n", F.concat(F.lit("@"), F.col("read_name")), F.col("seq"), F.lit("+"), F.col("qual"))
    key = ["fastq_id", "route", "read_name"]
    (reads.repartitionByRange(*key).sortWithinPartitions(*key).select("fastq_id", "route", fastq.alias("value"))
     .write.partitionBy("fastq_id", "route").option("compression", "gzip").text(folder))


def quality_trim_reads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reads that survive quality trimming, with their route; also written as FASTQ."""
    trimmed = rd.route_trimmed(rd.quality_trim(rd.distinct_reads(Tables(spark, data_dir).fastq_reads)))
    trimmed = materialize(trimmed.select("fastq_id", "read_name", "mate", "route", "seq", "qual"), "trimmed")
    write_fastq(trimmed, f"{out_dir or fresh_folder(spark, 'trimmed')}/fastq")
    return trimmed


def trim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.trim_summary(rd.quality_trim(rd.distinct_reads(Tables(spark, data_dir).fastq_reads)))


# ------------------------------------------------------------- clipping

def clip_adapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every read cut before its first adapter hit (seeded, quality-weighted)."""
    reads = rd.distinct_reads(Tables(spark, data_dir).fastq_reads)
    return cp.clip_adapters(reads, [s for _, s in _adapters(spark, data_dir)]).select(
        "fastq_id", "read_name", "mate", "seq", "qual", "clipped_at")


def clip_read_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete pairs with their insert length; read-through pairs keep mate 1 cut to the insert."""
    pairs, _ = rd.pair_mates(Tables(spark, data_dir).fastq_reads)
    return cp.clip_read_through(pairs.filter(~F.col("orphan")), cp.prefix_pairs(_adapters(spark, data_dir)))


def clip_pairs(reads: DataFrame, adapters: list[tuple[str, str]]) -> DataFrame:
    """Reads without the adapters behind short inserts; the second mate of such a pair goes.

    Reads without a mate, and those whose name has several different rows for one mate, stay as they are.
    """
    reads = rd.distinct_reads(reads)
    pairs, _ = rd.pair_mates(reads)
    clipped = cp.clip_read_through(pairs.where("not orphan"), cp.prefix_pairs(adapters)).where("insert_len is not null")
    cut = clipped.select("fastq_id", "pair_name", "insert_len")
    named = reads.withColumn("pair_name", rd.pair_name("read_name")).join(cut, ["fastq_id", "pair_name"], "left")
    kept = F.coalesce("insert_len", F.length("seq"))
    return named.where("insert_len is null or mate = 1").select(
        "fastq_id", "read_name", "mate", *[F.substring(c, F.lit(1), kept).alias(c) for c in ("seq", "qual")])


# ------------------------------------------------------------ QC summary

def _stage_summary(reads: DataFrame, adapters: list[tuple[str, str]], stage: str) -> DataFrame:
    """Headline metrics and pass/warn/fail verdicts of one stage, one row per file and mate."""
    keys = rd.FILE_KEYS

    def verdict(fail, warn):
        return F.when(fail, F.lit("fail")).when(warn, F.lit("warn")).otherwise(F.lit("pass"))

    basic = rd.basic_stats(reads)
    bq = rd.base_quality(reads).groupBy(*keys).agg(F.min("p25").alias("_p25"), F.min("p50").alias("_p50"))
    rq = (rd.read_quality(reads).groupBy(*keys)
          .agg(F.max_by("mean_q", "n_reads").alias("_mode_q")))
    bc = (rd.base_content(reads).groupBy(*keys)
          .agg(F.max(F.greatest(F.abs(F.col("pct_a") - F.col("pct_t")),
                                F.abs(F.col("pct_g") - F.col("pct_c")))).alias("_bias")))
    nc = rd.n_content(reads).groupBy(*keys).agg(F.max("pct_n").alias("_max_n"))
    ld = rd.length_distribution(reads).groupBy(*keys).agg(
        F.count("*").alias("_n_lengths"), F.min("length").alias("_min_length"))
    uniq = (rd.distinct_reads(reads).groupBy(*keys).agg(
        (F.count_distinct(F.upper(F.substring("seq", 1, 50))) * 100.0 / F.count("*")).alias("pct_unique")))
    ov = rd.overrepresented(reads).groupBy(*keys).agg(F.max("pct").alias("_max_over"))
    ac = rd.adapter_content(reads, adapters).groupBy(*keys).agg(F.max("pct").alias("_max_adapter"))
    j = basic
    for t in (bq, rq, bc, nc, ld, uniq, ov, ac):
        j = j.join(t, keys, "left")
    return j.select(
        *keys, F.lit(stage).alias("stage"), "n_reads", "gc_percent", "min_len", "max_len", "pct_unique",
        F.lit("pass").alias("basic_statistics"),
        verdict((F.col("_p25") < 5) | (F.col("_p50") < 20), (F.col("_p25") < 10) | (F.col("_p50") < 25))
        .alias("per_base_quality"),
        verdict(F.col("_mode_q") < 20, F.col("_mode_q") < 27).alias("per_sequence_quality"),
        verdict(F.col("_bias") > 20, F.col("_bias") > 10).alias("per_base_content"),
        verdict(F.col("_max_n") > 20, F.col("_max_n") > 5).alias("n_content"),
        verdict(F.col("_min_length") == 0, F.col("_n_lengths") > 1).alias("length_distribution"),
        verdict(F.col("pct_unique") < 50, F.col("pct_unique") < 70).alias("duplication"),
        verdict(F.coalesce(F.col("_max_over") > 1, F.lit(False)),
                F.coalesce(F.col("_max_over") > 0.1, F.lit(False))).alias("overrepresented"),
        verdict(F.coalesce(F.col("_max_adapter") > 10, F.lit(False)),
                F.coalesce(F.col("_max_adapter") > 5, F.lit(False))).alias("adapter_content"))


def trimmed_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read-through clipping, adapter clipping, quality trimming; survivors with their route (1P, 2P, 1U, 2U)."""
    adapters = _adapters(spark, data_dir)
    clipped = cp.clip_adapters(clip_pairs(Tables(spark, data_dir).fastq_reads, adapters), [s for _, s in adapters]).drop("clipped_at")
    return rd.route_trimmed(rd.quality_trim(clipped)).select(
        "fastq_id", "read_name", "mate", "route", "seq", "qual")


def qc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per lane file, mate and stage (raw, trimmed) with metrics and module verdicts."""
    adapters = _adapters(spark, data_dir)
    raw = _stage_summary(Tables(spark, data_dir).fastq_reads, adapters, "raw")
    trimmed = _stage_summary(trimmed_reads(spark, data_dir).drop("route"), adapters, "trimmed")
    return raw.unionByName(trimmed)


def prepare_reads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trimmed reads of every lane, ready for mapping.

    They are written as FASTQ by lane and route, with the QC summary of raw and
    trimmed reads and the trim summary beside them.
    """
    out = (out_dir or fresh_folder(spark, "prepared")).rstrip("/")
    reads = materialize(trimmed_reads(spark, data_dir), "trimmed")
    write_fastq(reads, f"{out}/fastq")
    adapters = _adapters(spark, data_dir)
    stages = {"raw": Tables(spark, data_dir).fastq_reads, "trimmed": reads.drop("route")}
    raw, trimmed = (_stage_summary(df, adapters, name) for name, df in stages.items())
    write_table(raw.unionByName(trimmed), f"{out}/qc_summary")
    write_table(trim_summary(spark, data_dir), f"{out}/trim_summary")
    return reads
