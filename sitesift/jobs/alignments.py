"""Jobs over alignment records: health checks, control-region depth, library ratios and pileup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitesift.functions.columns import ieee_divide, is_finite
from sitesift.jobs.writers import coordinates, write_alignments, write_table, write_with_rejects
from sitesift.operators import alignments as al
from sitesift.operators.intervals import point_shards, regions_of_kind, spans_in_regions
from sitesift.operators.ranking import global_rank
from sitesift.operators.samples import MAX_SHEET_ROWS, library_ids, library_sizes, normalize_sheet
from sitesift.plans.paralog import ParalogAnalysis
from sitesift.session import materialize
from sitesift.sources.bam import read_bam
from sitesift.sources.tables import Tables
from sitesift.storage import fresh_folder


def _libraries(spark: SparkSession, data_dir: str) -> list[str]:
    rows = library_ids(Tables(spark, data_dir).sample_sheet).limit(MAX_SHEET_ROWS + 1).collect()
    if len(rows) > MAX_SHEET_ROWS:
        raise ValueError("sample sheet has too many libraries")
    return sorted(r["sample_id"] for r in rows)


# ----------------------------------------------------------- record checks

def usable_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.usable(Tables(spark, data_dir).alignments).select(
        "sample_id", "read_id", "flag", "chrom", "pos", "mapq", "cigar", "ref_span", "end_pos")


def ingest_alignments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid records with end positions, stored by library in coordinate order; invalid ones with a reason."""
    valid, invalid = al.validate(Tables(spark, data_dir).alignments)
    valid = write_with_rejects(valid, invalid, out_dir or fresh_folder(spark, "alignments"), "alignments", ("sample_id",), coordinates())
    return valid.select("sample_id", "read_id", "flag", "chrom", "pos", "end_pos", "mapq", "cigar")


def ingest_bam(spark: SparkSession, paths: list[str], out_dir: str | None = None) -> DataFrame:
    """The records of users' BAM files, stored by library in coordinate order.

    Nothing is returned unless every file was read to its end; a truncated or damaged one is named.
    """
    return write_alignments(read_bam(spark, paths), f"{out_dir or fresh_folder(spark, 'from-bam')}/alignments")


def flagstat(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.flagstat(Tables(spark, data_dir).alignments)


def split_by_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.pair_status(Tables(spark, data_dir).alignments).select("sample_id", "read_id", "status")


def alignment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.alignment_summary(Tables(spark, data_dir).alignments)


def alignments_in_regions(spark: SparkSession, data_dir: str, kind: str = "target") -> DataFrame:
    """Records whose reference span touches a region of ``kind``, each once."""
    t = Tables(spark, data_dir)
    recs = al.with_span(al.distinct_alignments(t.alignments)
                        .filter(F.col("chrom").isNotNull() & (F.col("cigar") != "*")))
    recs = recs.select("sample_id", "read_id", "flag", "chrom", "pos", "cigar", "end_pos").dropDuplicates()
    hits = spans_in_regions(recs, regions_of_kind(t.bed_regions, kind))
    return hits.select("sample_id", "read_id", "flag", "chrom", "pos", "cigar")


def sort_alignments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coordinate rank per library, unmapped records last, ties by read_id, flag, cigar.

    The whole records are stored by library in this order.
    """
    recs = al.distinct_alignments(Tables(spark, data_dir).alignments)
    recs = write_table(recs, f"{out_dir or fresh_folder(spark, 'sorted')}/alignments", ("sample_id",), (*coordinates(), "cigar"))
    ranked = global_rank(recs, order=[F.col("chrom").asc_nulls_last(), "pos", "read_id", "flag", "cigar"],
                         group=["sample_id"])
    return ranked.select("sample_id", "rank", "read_id", "flag", "chrom", "pos")


# ------------------------------------------------------ control-region depth

def control_site_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return al.site_depth(t.alignments, regions_of_kind(t.bed_regions, "control"), _libraries(spark, data_dir))


def median_library_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    libs = _libraries(spark, data_dir)
    return al.library_medians(control_site_depth(spark, data_dir), libs)


def sample_control_sites(spark: SparkSession, data_dir: str, n: int = 100, n_slices: int = 10000,
                         seed: int = 42) -> DataFrame:
    """Up to ``n`` covered control positions per control slice, the same for every library.

    Positions are ranked within their slice by a seeded hash and the first
    ``n`` kept; Spark pushes that per-slice limit below the shuffle.
    """
    t = Tables(spark, data_dir)
    control = regions_of_kind(t.bed_regions, "control")
    # Read twice: once to choose positions, once for their depths.
    depth = materialize(control_site_depth(spark, data_dir), "control-depth")
    positions = point_shards(depth.select("chrom", "pos").distinct(), control, n_slices)
    w = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), "chrom", "pos"), "chrom", "pos")
    chosen = positions.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")
    return depth.join(chosen, ["chrom", "pos"]).select("shard", "chrom", "pos", "sample_id", "depth")


def sampled_median_library_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    libs = _libraries(spark, data_dir)
    return al.library_medians(sample_control_sites(spark, data_dir).select("sample_id", "depth"), libs)


def _ratio_table(spark: SparkSession, data_dir: str, medians: DataFrame) -> DataFrame:
    sheet = normalize_sheet(Tables(spark, data_dir).sample_sheet)
    roles = sheet.select("individual_id", "sample_id", "targetlib").distinct()
    j = roles.join(medians, "sample_id", "left")
    per = j.groupBy("individual_id").agg(
        F.max(F.when(F.col("targetlib"), F.col("median_depth"))).alias("target_median"),
        F.max(F.when(~F.col("targetlib"), F.col("median_depth"))).alias("control_median"))
    return per.select("individual_id", "target_median", "control_median",
                      ieee_divide("target_median", "control_median").alias("ratio"))


def ratio_from_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precise-mode ratio: median control-region depth of target over control library."""
    return _ratio_table(spark, data_dir, median_library_depth(spark, data_dir))


def ratio_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    approx = library_sizes(Tables(spark, data_dir).sample_sheet, 0.0).select(
        "individual_id", F.col("ratio").alias("approx_ratio"))
    precise = ratio_from_depth(spark, data_dir).select("individual_id", F.col("ratio").alias("precise_ratio"))
    j = approx.join(precise, "individual_id", "full")
    ok = is_finite("approx_ratio") & is_finite("precise_ratio") & (F.col("approx_ratio") != 0)
    return j.select("individual_id", "approx_ratio", "precise_ratio",
                    F.when(ok, (F.col("precise_ratio") - F.col("approx_ratio")) / F.col("approx_ratio"))
                    .alias("rel_diff"))


def paralog_filter_precise(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Kept sites with ratios from control-region depth; see ``ParalogAnalysis.write`` for what is stored."""
    t = Tables(spark, data_dir)
    out = out_dir or fresh_folder(spark, "filter")
    medians = write_table(median_library_depth(spark, data_dir), f"{out}/library_medians")
    a = ParalogAnalysis(spark, t.target_calls, t.control_calls, t.sample_sheet, t.bed_regions,
                        ratios=_ratio_table(spark, data_dir, medians))
    return a.write(out)


# ------------------------------------------------------------------ pileup

def pileup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return al.pileup(t.alignments, regions_of_kind(t.bed_regions, "target"))


def pileup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.pileup_stats(pileup(spark, data_dir))



