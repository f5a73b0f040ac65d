"""Where the ingested and derived tables are stored; a rerun adds no rows (see ``sitesift.storage``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesift.operators import diversity as dv
from sitesift.operators import intervals as iv
from sitesift.operators.samples import collect_sheet
from sitesift.storage import stored, stored_by_key


def coordinates() -> tuple:
    """Coordinate order of each library's alignments."""
    return "sample_id", F.col("chrom").asc_nulls_last(), "pos", "read_id", "flag"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), sort_by: tuple = ()) -> DataFrame:
    """Store ``df`` at ``path``, unless that is done already, and read it back."""
    return stored(df.sparkSession, path, lambda: df, partition_by, sort_by, df.schema).select(*df.columns)


def write_with_rejects(accepted: DataFrame, rejected: DataFrame, out_dir: str, name: str,
                       partition_by: tuple[str, ...] = (), sort_by: tuple = ()) -> DataFrame:
    """Store the accepted rows, and the rejected ones with their reasons beside them; returns the accepted."""
    write_table(rejected, f"{out_dir}/rejected_{name}")
    return write_table(accepted, f"{out_dir}/{name}", partition_by, sort_by)


def write_sites(sites: DataFrame, path: str) -> DataFrame:
    """Genotype records by cohort, contig and position. Ranges of the full key spread a large contig over many tasks."""
    return write_table(sites, path, ("cohort", "chrom"), ("cohort", "chrom", "pos"))


def write_alignments(aln: DataFrame, path: str) -> DataFrame:
    """Alignments by library in coordinate order, unmapped last."""
    return write_table(aln, path, ("sample_id",), coordinates())


def write_reads(reads: DataFrame, out_dir: str, at_once: int = 1000) -> DataFrame:
    """Store validated reads by lane; lanes that an earlier call completed are not written again."""
    lanes = sorted(r["fastq_id"] for r in collect_sheet(reads.select("fastq_id").distinct(), "lanes"))
    return stored_by_key(reads.sparkSession, f"{out_dir}/reads", lambda part: reads.where(F.col("fastq_id").isin(part)),
                         "fastq_id", lanes, reads.schema, ("sample_id", "read_name", "mate"), at_once)


def write_diversity(report: DataFrame, target_regions: DataFrame, out_dir: str) -> DataFrame:
    """Store the window statistics, the karyotype table and the plotting tracks; returns the statistics."""
    report = write_table(report, f"{out_dir}/window_stats")
    write_table(iv.rank_contigs(target_regions), f"{out_dir}/karyotype")
    write_table(dv.window_tracks(report), f"{out_dir}/window_tracks")
    return report
