"""Jobs over region lists, the sample sheet and per-site diversity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitesift.jobs.writers import write_with_rejects
from sitesift.operators import diversity as dv
from sitesift.operators import intervals as iv
from sitesift.operators.samples import collect_sheet, libraries, unpaired_individuals
from sitesift.operators.sites import call_samples, single_record_sites
from sitesift.sources.tables import Tables
from sitesift.storage import fresh_folder


# ------------------------------------------------------------ sample sheet

def ingest_sample_sheet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One validated, normalized row per library, stored with the rejected libraries beside them.

    Rejected libraries and unpaired individuals are reported.
    """
    accepted, rejected = libraries(Tables(spark, data_dir).sample_sheet)
    accepted = write_with_rejects(accepted, rejected, out_dir or fresh_folder(spark, "sheet"), "libraries")
    for r in collect_sheet(rejected, "rejected libraries"):
        print(f"rejected library {r['sample_id']}: {r['reason']}")
    for r in collect_sheet(unpaired_individuals(accepted), "individuals"):
        print(f"individual {r['individual_id']} lacks a {r['missing_role']} library")
    return accepted


# --------------------------------------------------------------- intervals

def ingest_intervals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid distinct region lines, stored with the invalid ones and their reasons beside them."""
    valid, invalid = iv.clean_intervals(Tables(spark, data_dir).bed_regions)
    return write_with_rejects(valid, invalid, out_dir or fresh_folder(spark, "intervals"), "intervals")


def _target(spark: SparkSession, data_dir: str) -> DataFrame:
    return iv.regions_of_kind(Tables(spark, data_dir).bed_regions, "target")


def make_windows(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    return iv.make_windows(_target(spark, data_dir), size)


def rank_contigs(spark: SparkSession, data_dir: str) -> DataFrame:
    return iv.rank_contigs(_target(spark, data_dir))


def split_intervals(spark: SparkSession, data_dir: str, n_target: int = 1000,
                    n_control: int = 10000) -> DataFrame:
    bed = Tables(spark, data_dir).bed_regions
    parts = [iv.split_intervals(iv.regions_of_kind(bed, kind), n, kind)
             for kind, n in (("target", n_target), ("control", n_control))]
    return parts[0].unionByName(parts[1])


# --------------------------------------------------------------- diversity

def _populations(spark: SparkSession, data_dir: str) -> list[dv.Population]:
    t = Tables(spark, data_dir)
    return dv.collect_populations(t.populations, call_samples(t.target_calls))


def site_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return dv.site_differences(single_record_sites(t.target_calls), _populations(spark, data_dir))
