"""Jobs over the genome tiles and genotype likelihoods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesift.operators import genome as gn
from sitesift.operators.frequency import allele_frequency
from sitesift.operators.intervals import regions_of_kind
from sitesift.operators.near_copies import near_copies
from sitesift.operators.sites import single_record_sites
from sitesift.sources.tables import Tables


def sequence_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return gn.sequence_dictionary(Tables(spark, data_dir).genome_tiles)


def seed_index(spark: SparkSession, data_dir: str, k: int = 21, max_hits: int = 100) -> DataFrame:
    return gn.seed_index(Tables(spark, data_dir).genome_tiles, k, max_hits)


def target_repeats(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Target positions where a whole read of ``k`` bases, the shortest that trimming keeps, also fits elsewhere.

    Control reads must be mismapped there, whatever the mapper.
    """
    t = Tables(spark, data_dir)
    return gn.repeated_words(t.genome_tiles, regions_of_kind(t.bed_regions, "target"), k)


def paralog_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where else in the genome each target stretch has a near-copy: the paralogs that mismapped reads come from."""
    t = Tables(spark, data_dir)
    return near_copies(t.genome_tiles, regions_of_kind(t.bed_regions, "target"))


def attach_reference_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genome base at each non-indel target site and whether it equals the record's REF."""
    t = Tables(spark, data_dir)
    sites = single_record_sites(t.target_calls).select("chrom", "pos", "ref")
    j = gn.reference_base(sites, t.genome_tiles)
    return j.select("chrom", "pos", "ref", "genome_base",
                    F.when(F.col("genome_base").isNotNull(), F.col("genome_base") == F.upper("ref"))
                    .alias("matches"))


def allele_frequency_em(spark: SparkSession, data_dir: str) -> DataFrame:
    return allele_frequency(single_record_sites(Tables(spark, data_dir).target_calls))
