"""Genotype records: deduplication, typing and per-site allele statistics.

A record is one row of an all-sites genotype table (VCF fields plus an array
of calls, one per library). Shards may arrive twice, so identical rows count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitesift.functions.columns import (
    alt_alleles, called_alleles, gt_alleles, info_double, info_has_flag, info_int,
)
from sitesift.operators.distinct import distinct_rows, tasks_for

RECORD_COLUMNS = ["chrom", "pos", "ref", "alt", "qual", "info", "calls"]


def is_indel() -> Column:
    return info_has_flag("info", "INDEL")


def distinct_records(calls: DataFrame) -> DataFrame:
    """Identical repeated rows count once."""
    return calls.select(*RECORD_COLUMNS).dropDuplicates()


def single_record_sites(calls: DataFrame, tasks: int | None = None) -> DataFrame:
    """Non-indel records, one per site.

    Indel records are dropped; after deduplication a site (chrom, pos) with
    more than one distinct non-indel record is ambiguous and dropped too.
    Records are dealt out by site once, to ``tasks`` tasks or as many as they
    need; tables with the same number join on the site key without an exchange.
    """
    recs = distinct_rows(calls.filter(~is_indel()).select(*RECORD_COLUMNS), "chrom", "pos", tasks=tasks or tasks_for(calls))
    n = F.count(F.lit(1)).over(Window.partitionBy("chrom", "pos"))
    return recs.withColumn("_n", n).filter(F.col("_n") == 1).drop("_n")


def typed_records(records: DataFrame) -> DataFrame:
    """Parse INFO and genotype strings into typed columns.

    Adds is_indel, alts, dp, mq, mq0f and turns each call into
    struct(sample_id, alleles, phased, dp, gq, pl), keeping call order.
    """
    calls = F.transform("calls", lambda c: F.struct(
        c["sample"].alias("sample_id"),
        gt_alleles(c["gt"]).alias("alleles"),
        F.coalesce(c["gt"].contains("|"), F.lit(False)).alias("phased"),
        c["dp"].alias("dp"),
        c["gq"].alias("gq"),
        c["pl"].alias("pl")))
    return records.select(
        "chrom", "pos",
        is_indel().alias("is_indel"),
        "ref",
        alt_alleles("alt").alias("alts"),
        "qual",
        info_int("info", "DP").alias("dp"),
        info_int("info", "MQ").alias("mq"),
        info_double("info", "MQ0F").alias("mq0f"),
        calls.alias("calls"))


def with_allele_stats(sites: DataFrame) -> DataFrame:
    """Add ac, an, n_samples, call_rate, maf and site_class to single-record sites.

    ac[i] counts called alleles equal to i over all calls (0 is REF), one entry
    per listed allele; an counts all called alleles. A site is 'invariant' when
    an > 0 and no ALT is listed or some listed allele is unobserved (sites fixed
    for ALT included); 'variant' when an ALT is listed and every listed allele
    is observed; otherwise it has no class.
    """
    alleles = called_alleles("calls")
    n_alts = F.size(alt_alleles("alt"))
    ac = F.transform(F.sequence(F.lit(0), n_alts),
                     lambda i: F.size(F.filter(alleles, lambda a: a == i)).cast("int"))
    out = (sites
           .withColumn("ac", ac)
           .withColumn("an", F.size(alleles).cast("int"))
           .withColumn("n_samples", F.size("calls").cast("int")))
    out = (out
           .withColumn("call_rate", F.try_divide(F.col("an").cast("double"), (F.col("n_samples") * 2).cast("double")))
           .withColumn("maf", F.when(F.col("an") > 0, F.array_min("ac") / F.col("an"))))
    has_alt = n_alts > 0
    site_class = (F.when((F.col("an") > 0) & (~has_alt | (F.array_min("ac") == 0)), F.lit("invariant"))
                  .when(has_alt & (F.array_min("ac") >= 1), F.lit("variant")))
    return out.withColumn("site_class", site_class)


def basic_filter_pass(min_call_rate: float = 0.8, min_qual: float = 30.0) -> Column:
    """Call rate on both branches, QUAL on the variant branch only (NULL QUAL fails)."""
    return (F.col("site_class").isNotNull()
            & (F.col("call_rate") >= F.lit(min_call_rate))
            & ((F.col("site_class") == "invariant")
               | F.coalesce(F.col("qual") >= F.lit(min_qual), F.lit(False))))


def call_samples(calls: DataFrame) -> DataFrame:
    """Distinct library names found in the calls of a genotype table (its header samples)."""
    return calls.select(F.explode("calls.sample").alias("sample_id")).distinct()
