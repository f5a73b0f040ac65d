"""Mismapping of control reads onto target sites: MMCT, MMMCT, thresholds and NDP.

Both cohorts' genotype tables are reduced to one record per site and joined
once on (chrom, pos). Every later statistic is computed on that per-site row
from a literal list of individuals, so the grid of sites × individuals never
needs a join: an individual's depths are looked up in the site's call array.

MMCT of an individual at a site, with control depth c, target depth t and the
individual's library ratio r, first matching rule:

* c = 0, or r NULL, NaN or 0  → 0
* t = 0, or r infinite        → 1
* otherwise                   → (c / t) * r, not capped at 1
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesift.operators.samples import Cohort, ratio_literal


def pair_site_records(target_sites: DataFrame, control_sites: DataFrame) -> DataFrame:
    """Full outer join of the two cohorts' single-record sites on (chrom, pos).

    The target record's fields (ref, alt, qual, info) ride along, so the final
    filter reads everything it needs from this one table.

    Both inputs come out of a window partitioned by site, so Spark reuses that
    partitioning and the join adds no exchange of its own.
    """
    t = target_sites.select("chrom", "pos", "ref", "alt", "qual", "info", F.col("calls").alias("t_calls"),
                            F.lit(True).alias("in_target"))
    c = control_sites.select("chrom", "pos", F.col("calls").alias("c_calls"))
    return (t.join(c, ["chrom", "pos"], "full")
            .withColumn("in_target", F.coalesce(F.col("in_target"), F.lit(False))))


def call_dp(calls: Column, sample: Column) -> Column:
    """dp of the call of ``sample`` in a call array; NULL when absent."""
    return F.try_element_at(calls["dp"], F.nullif(F.array_position(calls["sample"], sample), F.lit(0)).cast("int"))


def _individuals_literal(cohort: Cohort) -> Column:
    inds = cohort.with_target
    if not inds:
        return F.array().cast("array<struct<individual_id:string,target_sample:string,"
                              "control_sample:string,ratio:double>>")
    return F.array(*[F.struct(
        F.lit(i.individual_id).alias("individual_id"),
        F.lit(i.target_sample).cast("string").alias("target_sample"),
        F.lit(i.control_sample).cast("string").alias("control_sample"),
        ratio_literal(i.ratio).alias("ratio")) for i in inds])


def mmct_expr(c: Column, t: Column, ratio: Column) -> Column:
    c, t = c.cast("double"), t.cast("double")
    return (F.when((c == 0) | ratio.isNull() | F.isnan(ratio) | (ratio == 0), F.lit(0.0))
            .when((t == 0) | (F.abs(ratio) == F.lit(float("inf"))), F.lit(1.0))
            .otherwise((c / t) * ratio))


def site_mismap(paired: DataFrame, cohort: Cohort) -> DataFrame:
    """Per site, the array ``mm`` of each target individual's depths and MMCT.

    ``mm`` holds struct(individual_id, target_sample, target_depth_raw,
    target_depth, control_depth, mmct): raw target depth is NULL without a record, call or
    dp; target_depth and control_depth count those as 0.

    Calls are looked up in a first pass, as a lambda works out an expression
    again wherever it is used, and MMCT uses each depth several times.
    """
    def depths(i: Column) -> Column:
        return F.struct(i.alias("i"), call_dp(F.col("t_calls"), i["target_sample"]).alias("raw"),
                        F.coalesce(call_dp(F.col("c_calls"), i["control_sample"]), F.lit(0)).alias("c"))

    def per_individual(x: Column) -> Column:
        i, t = x["i"], F.coalesce(x["raw"], F.lit(0))
        return F.struct(i["individual_id"].alias("individual_id"), i["target_sample"].alias("target_sample"),
                        x["raw"].alias("target_depth_raw"),
                        t.alias("target_depth"), x["c"].alias("control_depth"),
                        mmct_expr(x["c"], t, i["ratio"]).alias("mmct"))

    return paired.withColumn("mm", F.transform(F.transform(_individuals_literal(cohort), depths), per_individual))


def mismap_long(site_mm: DataFrame) -> DataFrame:
    """One row per site and individual: chrom, pos, individual_id, depths and mmct."""
    return site_mm.select("chrom", "pos", F.inline("mm")).drop("target_sample")


def mmmct_column() -> Column:
    """MMMCT: mean MMCT over the ``mm`` array; zeros count in the denominator."""
    total = F.aggregate("mm", F.lit(0.0), lambda acc, x: acc + x["mmct"])
    n = F.size("mm")
    return F.when(n > 0, total / n)


def mean_mismap_columns() -> list[Column]:
    """MMMCT with the number of individuals and of those with MMCT > 0."""
    n = F.size("mm")
    return [
        mmmct_column().alias("mmmct"),
        n.cast("int").alias("n_individuals"),
        F.size(F.filter("mm", lambda x: x["mmct"] > 0)).cast("int").alias("n_positive"),
    ]


def singlecopy_rows(site_mm: DataFrame, singlecopy_regions: DataFrame) -> DataFrame:
    """Depth and MMCT of every individual at grid sites inside single-copy regions.

    One row per region, site and individual; overlapping regions repeat a site.
    """
    from sitesift.operators.intervals import sites_in_regions

    inside = sites_in_regions(site_mm.select("chrom", "pos", "mm"),
                              singlecopy_regions.select("chrom", "start", "end", "region"))
    return inside.select("chrom", "pos", "region", "region_start", "region_end",
                         F.inline("mm")).select(
        "chrom", "pos", "region", "region_start", "region_end", "individual_id",
        F.col("target_depth_raw").alias("depth"), "mmct")


def thresholds(singlecopy: DataFrame, factor: float = 2.0) -> DataFrame:
    """Per individual, the exact median depth over clean single-copy rows and its limit.

    Clean rows have that individual's mmct = 0 and a non-null depth. The median
    aggregate keeps a count per distinct depth value, so one individual holding
    most rows still combines map-side.
    """
    clean = singlecopy.filter((F.col("mmct") == 0) & F.col("depth").isNotNull())
    return (clean.groupBy("individual_id")
            .agg(F.count("*").alias("n_sites"), F.median("depth").cast("double").alias("median_gdepth"))
            .withColumn("max_gdepth", F.col("median_gdepth") * F.lit(float(factor))))


def ndp_column(limits: dict[str, float], min_gdepth: float = 1.0) -> Column:
    """NDP from ``mm``: individuals whose target depth lies in [min_gdepth, their limit]."""
    if not limits:
        return F.lit(0)
    limit_map = F.create_map(*[x for k, v in sorted(limits.items()) for x in (F.lit(k), F.lit(float(v)))])

    def passes(x: Column) -> Column:
        lim = F.try_element_at(limit_map, x["individual_id"])
        d = x["target_depth_raw"]
        return d.isNotNull() & lim.isNotNull() & (d >= F.lit(float(min_gdepth))) & (d <= lim)

    return F.size(F.filter("mm", passes)).cast("int")


def call_mmct_column() -> Column:
    """Each call's MMCT, in the record's call order, matched by the individual's target sample.

    ``mm`` entries carry the individual; ``t_calls`` the sample names. A call
    whose sample is no individual's target library gets NULL.
    """
    return F.transform("t_calls", lambda c: F.try_element_at(
        F.filter("mm", lambda x: x["target_sample"] == c["sample"]), F.lit(1))["mmct"])
