"""Jobs over the genotype tables: typed sites, depths, mismapping, thresholds and filtering.

Each job takes a session and the folder holding the working tables and
returns a DataFrame; nothing is collected except sample lists and per-individual
aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesift.functions.columns import gt_called, gt_alleles
from sitesift.jobs.writers import write_sites, write_table
from sitesift.operators.samples import library_sizes
from sitesift.operators.sites import (
    basic_filter_pass, distinct_records, single_record_sites, typed_records, with_allele_stats,
)
from sitesift.plans.paralog import FilterParams, ParalogAnalysis
from sitesift.sources.tables import Tables
from sitesift.storage import fresh_folder


def analysis(spark: SparkSession, data_dir: str, ratios: DataFrame | None = None,
             params: FilterParams = FilterParams()) -> ParalogAnalysis:
    t = Tables(spark, data_dir)
    return ParalogAnalysis(spark, t.target_calls, t.control_calls, t.sample_sheet, t.bed_regions,
                           ratios=ratios, params=params)


# -------------------------------------------------------------- typed sites

def ingest_site_calls(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both cohorts' records, deduplicated and typed, stored by cohort and contig."""
    t = Tables(spark, data_dir)
    parts = [typed_records(distinct_records(df)).select(F.lit(name).alias("cohort"), "*")
             for name, df in (("target", t.target_calls), ("control", t.control_calls))]
    return write_sites(parts[0].unionByName(parts[1]), f"{out_dir or fresh_folder(spark, 'ingested')}/sites")


def genotype_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-library depth (FORMAT/DP) at every non-indel site of both cohorts."""
    t = Tables(spark, data_dir)
    parts = []
    for name, df in (("target", t.target_calls), ("control", t.control_calls)):
        parts.append(single_record_sites(df).select(
            F.lit(name).alias("cohort"), "chrom", "pos", F.inline("calls"))
            .select("cohort", "chrom", "pos", F.col("sample").alias("sample_id"),
                    F.col("dp").alias("depth")))
    return parts[0].unionByName(parts[1])


def gather_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct target records numbered in genome order (chrom, pos, non-indel first, ref, alt)."""
    from sitesift.operators.ranking import global_rank

    recs = distinct_records(Tables(spark, data_dir).target_calls).select(
        "chrom", "pos", F.array_contains(F.split("info", ";"), "INDEL").alias("is_indel"), "ref", "alt")
    ranked = global_rank(recs, order=["chrom", "pos", "is_indel", "ref", "alt"])
    return ranked.select("rank", "chrom", "pos", "is_indel", "ref", "alt")


# ------------------------------------------------------------------ ratios

def ratio_from_library_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return library_sizes(Tables(spark, data_dir).sample_sheet, 0.0)


# ------------------------------------------------------------- mismapping

def mismap_rate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Depths and MMCT of every individual at every site, stored."""
    return write_table(analysis(spark, data_dir).mismap(), f"{out_dir or fresh_folder(spark, 'filter')}/mismap")


def mean_mismap(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).mean_mismap()


def mismap_by_individual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per individual: grid sites, sites with MMCT > 0, mean and largest MMCT."""
    return (analysis(spark, data_dir).mismap().groupBy("individual_id").agg(
        F.count("*").alias("n_sites"),
        F.count_if(F.col("mmct") > 0).alias("n_positive"),
        F.avg("mmct").alias("mean_mmct"),
        F.max("mmct").alias("max_mmct")))


# ------------------------------------------------------------- single copy

def singlecopy_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).singlecopy()


def singlecopy_thresholds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Median single-copy depth and limit of every individual, stored; individuals without one are reported."""
    a = analysis(spark, data_dir)
    missing = a.individuals_without_threshold()
    if missing:
        print("individuals without a clean single-copy site: " + ", ".join(missing))
    return write_table(a.thresholds(), f"{out_dir or fresh_folder(spark, 'filter')}/thresholds")


def _singlecopy_groupings(sc: DataFrame) -> DataFrame:
    """Single-copy rows with depth, replicated into the three groupings."""
    rows = sc.filter(F.col("depth").isNotNull())
    g = F.explode(F.array(F.lit("individual"), F.lit("region"), F.lit("individual_region")))
    rows = rows.withColumn("grouping", g)
    return rows.select(
        "grouping",
        F.when(F.col("grouping") != "region", F.col("individual_id")).alias("individual_id"),
        F.when(F.col("grouping") != "individual", F.col("region")).alias("region"),
        "depth", "mmct")


def singlecopy_summary(spark: SparkSession, data_dir: str, factor: float = 2.0) -> DataFrame:
    """Median single-copy depth and limit by individual, region and both, all rows and clean rows."""
    rows = _singlecopy_groupings(analysis(spark, data_dir).singlecopy())
    clean = F.when(F.col("mmct") == 0, F.col("depth"))
    return (rows.groupBy("grouping", "individual_id", "region").agg(
        F.count("*").alias("n_all"),
        F.median("depth").cast("double").alias("median_all"),
        F.count(clean).alias("n_clean"),
        F.median(clean).cast("double").alias("median_clean"))
        .withColumn("max_all", F.col("median_all") * factor)
        .withColumn("max_clean", F.col("median_clean") * factor)
        .select("grouping", "individual_id", "region", "n_all", "median_all", "max_all",
                "n_clean", "median_clean", "max_clean"))


def depth_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Single-copy depth in ``bins`` equal bins over the shared range, split by mismapping.

    The range is one pass of min/max; its two numbers come back as literals, so
    binning is a projection and the histogram a map-side combined count.
    """
    rows = _singlecopy_groupings(analysis(spark, data_dir).singlecopy())
    lo_hi = rows.agg(F.min("depth").alias("lo"), F.max("depth").alias("hi")).first()
    if lo_hi is None or lo_hi["lo"] is None:
        lo = hi = 0.0
    else:
        lo, hi = float(lo_hi["lo"]), float(lo_hi["hi"])
    width = (hi - lo) / bins
    if hi == lo:
        b = F.lit(1)
    else:
        b = F.least(F.floor((F.col("depth") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins))
    out = (rows.withColumn("bin", b.cast("int")).withColumn("mismapped", F.col("mmct") != 0)
           .groupBy("grouping", "individual_id", "region", "mismapped", "bin").agg(F.count("*").alias("n")))
    low = F.lit(lo) + (F.col("bin") - 1) * F.lit(width)
    return out.select("grouping", "individual_id", "region", "mismapped", "bin",
                      low.cast("double").alias("bin_low"), (low + F.lit(width)).cast("double").alias("bin_high"),
                      "n")


def depth_pass_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).depth_pass_count()


# ------------------------------------------------------------ site classes

def allele_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = with_allele_stats(single_record_sites(Tables(spark, data_dir).target_calls))
    return s.select("chrom", "pos", "ac", "an", "n_samples", "call_rate", "maf")


def split_invariant_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    s = with_allele_stats(single_record_sites(Tables(spark, data_dir).target_calls))
    return s.filter(F.col("site_class").isNotNull()).select("chrom", "pos", "site_class")


def basic_site_filter(spark: SparkSession, data_dir: str, min_call_rate: float = 0.8,
                      min_qual: float = 30.0) -> DataFrame:
    s = with_allele_stats(single_record_sites(Tables(spark, data_dir).target_calls))
    return (s.filter(basic_filter_pass(min_call_rate, min_qual))
            .select("chrom", "pos", "site_class", "call_rate", "qual"))


# ------------------------------------------------------- filter and audit

def annotate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).annotated()


def filter_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis(spark, data_dir).flagged().select(
        "chrom", "pos", "fail_mq", "fail_mq0f", "fail_mmmct", "fail_ndp", "kept")


def paralog_filter_approx(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Kept sites with library-size ratios; see ``ParalogAnalysis.write`` for what is stored."""
    return analysis(spark, data_dir).write(out_dir or fresh_folder(spark, "filter"))


def site_filter_audit(spark: SparkSession, data_dir: str, params: FilterParams = FilterParams()) -> DataFrame:
    """Number of target sites removed by each rule (a site may count under several)."""
    f = analysis(spark, data_dir, params=params).flagged()
    reasons = [
        ("total", F.lit(True)),
        ("unclassified", F.col("site_class").isNull()),
        ("call_rate", F.coalesce(F.col("call_rate") < params.min_call_rate, F.lit(False))),
        ("qual", (F.col("site_class") == "variant") & F.coalesce(F.col("qual") < params.min_qual, F.lit(True))),
        ("mq", F.col("fail_mq")),
        ("mq0f", F.col("fail_mq0f")),
        ("mmmct", F.col("fail_mmmct")),
        ("ndp", F.col("fail_ndp")),
        ("kept", F.col("basic_pass") & F.col("kept")),
    ]
    counts = f.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in reasons])
    stack = ", ".join(f"'{name}', `{name}`" for name, _ in reasons)
    return counts.selectExpr(f"stack({len(reasons)}, {stack}) as (reason, n_sites)")


def contig_mismap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target contig: sites, sites with MMMCT > 0, mean MMMCT, kept sites and kept share."""
    f = analysis(spark, data_dir).flagged()
    kept = F.col("basic_pass") & F.col("kept")
    return (f.groupBy("chrom").agg(
        F.count("*").alias("n_sites"),
        F.count_if(F.col("mmmct") > 0).alias("n_mismapped"),
        F.avg("mmmct").alias("mean_mmmct"),
        F.count_if(kept).alias("n_kept"))
        .withColumn("kept_share", F.col("n_kept") / F.col("n_sites")))


# ------------------------------------------------------- library summaries

def sample_call_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort and library: call rate, mean depth and heterozygosity at non-indel sites."""
    t = Tables(spark, data_dir)
    parts = []
    for name, df in (("target", t.target_calls), ("control", t.control_calls)):
        calls = single_record_sites(df).select(F.inline("calls"))
        alleles = gt_alleles(F.col("gt"))
        called = F.coalesce(gt_called(F.col("gt")), F.lit(False))
        het = called & (F.size(F.array_distinct(alleles)) > 1)
        parts.append(calls.groupBy(F.col("sample").alias("sample_id")).agg(
            F.count("*").alias("n_sites"),
            F.count_if(called).alias("n_called"),
            F.avg("dp").alias("mean_dp"),
            F.count_if(het).alias("n_het"))
            .select(F.lit(name).alias("cohort"), "*"))
    out = parts[0].unionByName(parts[1])
    return out.select("cohort", "sample_id", "n_sites", "n_called",
                      (F.col("n_called") / F.col("n_sites")).alias("call_rate"), "mean_dp", "n_het",
                      F.when(F.col("n_called") > 0, F.col("n_het") / F.col("n_called")).alias("het_rate"))


def approx_depth_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th depth percentiles per target library (exact counts)."""
    calls = single_record_sites(Tables(spark, data_dir).target_calls).select(F.inline("calls"))
    q = F.percentile_approx("dp", [0.05, 0.5, 0.95], accuracy)
    return (calls.filter(F.col("dp").isNotNull()).groupBy(F.col("sample").alias("sample_id"))
            .agg(F.count("*").alias("n"), q.alias("_q"))
            .select("sample_id", "n", F.col("_q")[0].cast("double").alias("q05"),
                    F.col("_q")[1].cast("double").alias("q50"), F.col("_q")[2].cast("double").alias("q95")))

