"""The paralog filter: target sites free of mismapping, single-copy and of basic quality.

One ``ParalogAnalysis`` holds the inputs and parameters and builds every table
of the product lazily: mismap grid, MMMCT, single-copy rows, thresholds, NDP,
annotated and filtered sites. The per-site mismap table is the one heavy
intermediate with several readers; it is written as Parquet to the session's
shared checkpoint folder before the thresholds are taken, so those readers
never recompute the deduplication and cohort join, read only the columns they
need, and a lost executor re-reads the stored table instead of the raw shards.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesift.operators import mismap as mm
from sitesift.operators.distinct import tasks_for
from sitesift.operators.intervals import regions_of_kind
from sitesift.operators.samples import (
    Cohort, collect_cohort, collect_ratios, collect_sheet, library_sizes,
)
from sitesift.operators.sites import (
    basic_filter_pass, single_record_sites, with_allele_stats,
)
from sitesift.functions.columns import info_double, info_int
from sitesift.session import materialize
from sitesift.storage import stored


class MissingThresholdError(RuntimeError):
    """Raised when an individual with target calls has no single-copy depth threshold."""


@dataclass(frozen=True)
class FilterParams:
    min_call_rate: float = 0.8
    min_qual: float = 30.0
    min_mq: float = 30.0
    max_mq0f: float = 0.25
    max_mmmct: float = 0.0
    min_ndp: int = 1
    min_gdepth: float = 1.0
    factor_max_gdepth: float = 2.0
    fraction_targetseq_in_targetlib: float = 0.0


class ParalogAnalysis:
    """All tables of the paralog filter for one cohort.

    ``ratios`` is a per-individual table (individual_id, ratio); by default the
    approximate-mode library-size ratios of the sheet are used.
    """

    def __init__(self, spark: SparkSession, target_calls: DataFrame, control_calls: DataFrame,
                 sheet: DataFrame, bed: DataFrame, ratios: DataFrame | None = None,
                 params: FilterParams = FilterParams(), checkpoint: bool = True):
        self.spark = spark
        self.target_calls = target_calls
        self.control_calls = control_calls
        self.sheet = sheet
        self.bed = bed
        self.params = params
        self._ratios = ratios
        self._checkpoint = checkpoint

    # ------------------------------------------------------------ cohort
    @cached_property
    def ratios(self) -> DataFrame:
        if self._ratios is not None:
            return self._ratios
        return library_sizes(self.sheet, self.params.fraction_targetseq_in_targetlib)

    @cached_property
    def cohort(self) -> Cohort:
        return collect_cohort(self.sheet).with_ratios(collect_ratios(self.ratios))

    # ------------------------------------------------------------- sites
    @cached_property
    def _site_tasks(self) -> int:
        return tasks_for(self.target_calls, self.control_calls)

    @cached_property
    def target_sites(self) -> DataFrame:
        return single_record_sites(self.target_calls, self._site_tasks)

    @cached_property
    def control_sites(self) -> DataFrame:
        return single_record_sites(self.control_calls, self._site_tasks)

    @cached_property
    def site_mm(self) -> DataFrame:
        """Per site: t_calls, c_calls, in_target and the ``mm`` array of MMCT per individual."""
        paired = mm.pair_site_records(self.target_sites, self.control_sites)
        out = mm.site_mismap(paired, self.cohort)
        if self._checkpoint:
            out = materialize(out, "site_mismap")
        return out

    # ----------------------------------------------------------- mismap
    def mismap(self) -> DataFrame:
        return mm.mismap_long(self.site_mm).select(
            "chrom", "pos", "individual_id", "target_depth", "control_depth", "mmct")

    def mean_mismap(self) -> DataFrame:
        return self.site_mm.select("chrom", "pos", *mm.mean_mismap_columns())

    # ------------------------------------------------------- single copy
    @cached_property
    def singlecopy_regions(self) -> DataFrame:
        return regions_of_kind(self.bed, "singlecopy")

    def singlecopy(self) -> DataFrame:
        return mm.singlecopy_rows(self.site_mm, self.singlecopy_regions)

    def thresholds(self) -> DataFrame:
        return mm.thresholds(self.singlecopy(), self.params.factor_max_gdepth)

    @cached_property
    def limits(self) -> dict[str, float]:
        """Per-individual depth limits, collected (one row per individual at most)."""
        rows = collect_sheet(self.thresholds(), "depth thresholds")
        return {r["individual_id"]: float(r["max_gdepth"]) for r in rows}

    def individuals_without_threshold(self) -> list[str]:
        return sorted(i.individual_id for i in self.cohort.with_target if i.individual_id not in self.limits)

    def check_thresholds(self) -> None:
        """Fail naming every individual with target calls but no threshold."""
        # Sample names of the target calls, read from the checkpointed per-site
        # table rather than from a second scan of the raw shards.
        names = (self.site_mm.filter(F.col("in_target")).select(F.explode("t_calls.sample").alias("sample_id"))
                 .distinct())
        samples = {r["sample_id"] for r in collect_sheet(names, "sample names in the target calls")}
        missing = sorted(i.individual_id for i in self.cohort.with_target
                         if i.target_sample in samples and i.individual_id not in self.limits)
        if missing:
            raise MissingThresholdError(
                "no clean single-copy site, so no depth threshold, for individual(s): " + ", ".join(missing))

    # --------------------------------------------------------------- NDP
    def target_site_mm(self) -> DataFrame:
        return self.site_mm.filter(F.col("in_target"))

    def depth_pass_count(self) -> DataFrame:
        self.check_thresholds()
        return self.target_site_mm().select(
            "chrom", "pos", mm.ndp_column(self.limits, self.params.min_gdepth).alias("ndp"))

    # ------------------------------------------------------ annotations
    def annotated(self) -> DataFrame:
        """Every target site with MMMCT, NDP and each call's MMCT (before the final filter)."""
        self.check_thresholds()
        return self.target_site_mm().select(
            "chrom", "pos",
            mm.mmmct_column().alias("mmmct"),
            mm.ndp_column(self.limits, self.params.min_gdepth).alias("ndp"),
            mm.call_mmct_column().alias("call_mmct"))

    def classified(self) -> DataFrame:
        """Target sites of the mismap table with allele statistics and class."""
        return with_allele_stats(self.target_site_mm().withColumnRenamed("t_calls", "calls"))

    def flagged(self) -> DataFrame:
        """Target sites with every statistic and each exclusion flag of the final filter."""
        self.check_thresholds()
        p = self.params
        j = self.classified().select(
            "chrom", "pos", "ref", "alt", "qual", "site_class", "call_rate",
            info_int("info", "MQ").alias("mq"), info_double("info", "MQ0F").alias("mq0f"),
            mm.mmmct_column().alias("mmmct"),
            mm.ndp_column(self.limits, self.params.min_gdepth).alias("ndp"))
        return (j
                .withColumn("fail_mq", F.coalesce(F.col("mq") < F.lit(p.min_mq), F.lit(False)))
                .withColumn("fail_mq0f", F.coalesce(F.col("mq0f") > F.lit(p.max_mq0f), F.lit(False)))
                .withColumn("fail_mmmct", F.coalesce(F.col("mmmct") > F.lit(p.max_mmmct), F.lit(False)))
                .withColumn("fail_ndp", F.coalesce(F.col("ndp") < F.lit(p.min_ndp), F.lit(False)))
                .withColumn("kept", ~(F.col("fail_mq") | F.col("fail_mq0f") | F.col("fail_mmmct")
                                      | F.col("fail_ndp")))
                .withColumn("basic_pass", F.coalesce(basic_filter_pass(p.min_call_rate, p.min_qual),
                                                     F.lit(False))))

    def filtered(self) -> DataFrame:
        """The product: surviving target sites with their annotations."""
        return (self.flagged().filter(F.col("basic_pass") & F.col("kept"))
                .select("chrom", "pos", "ref", "alt", "qual", "site_class", "mq", "mq0f", "mmmct", "ndp"))

    def filtered_calls(self) -> DataFrame:
        """Surviving sites with each call annotated by its individual's MMCT."""
        keep = self.filtered().select("chrom", "pos")
        ann = self.target_site_mm().select(
            "chrom", "pos", F.arrays_zip(F.col("t_calls").alias("call"),
                                         mm.call_mmct_column().alias("mmct")).alias("calls"))
        return ann.join(keep, ["chrom", "pos"], "left_semi")

    # ---------------------------------------------------------- outputs
    def write(self, out_dir: str) -> DataFrame:
        """Store filtered sites in genome order, annotated calls, mismap and thresholds; returns the sites."""
        out = out_dir.rstrip("/")
        stored(self.spark, f"{out}/thresholds", self.thresholds)
        stored(self.spark, f"{out}/mismap", self.mismap)
        stored(self.spark, f"{out}/filtered_calls", self.filtered_calls)
        return stored(self.spark, f"{out}/filtered_sites", self.filtered, sort_by=("chrom", "pos"))
