"""Jobs that place reads on the genome and store them per library in coordinate order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitesift.jobs.reads import merge_lanes
from sitesift.jobs.writers import write_alignments
from sitesift.operators import alignments as al
from sitesift.operators import genome as gn
from sitesift.operators import mapping as mp
from sitesift.session import materialize
from sitesift.sources.tables import Tables


def _index(spark: SparkSession, data_dir: str, k: int = 21) -> DataFrame:
    """The seed index, stored so that its true size decides how reads meet it."""
    return materialize(gn.seed_index(Tables(spark, data_dir).genome_tiles, k=k, max_hits=100), "seed-index")


def map_paired_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of every lane placed on the whole genome, with flags, MAPQ and mate fields."""
    return mp.map_paired(merge_lanes(spark, data_dir), _index(spark, data_dir), Tables(spark, data_dir).genome_tiles)


def map_long_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads placed one by one (single-end), with insertions and deletions, as long reads are."""
    return mp.map_single(merge_lanes(spark, data_dir), _index(spark, data_dir), Tables(spark, data_dir).genome_tiles)


def align_and_sort_reads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Map every library's pooled lanes and report flag statistics; with ``out_dir``,
    write the alignments per library in coordinate order first."""
    aln = map_paired_reads(spark, data_dir)
    if out_dir is not None:
        aln = write_alignments(materialize(aln, "unsorted-alignments"), out_dir)
    return al.flagstat(aln)
