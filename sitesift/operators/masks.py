"""Runs of neighbouring positions with one status, over regions of any length.

A contig is worked on in bins of bounded length. Only the runs that touch the
edge of a bin, two at most, can go on in the next one; they alone are joined in
a second step, so no task walks a whole contig.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitesift.operators.intervals import BIN_SIZE, merge_intervals, point_bin, region_bins, sites_in_regions


def _joined(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Join runs of equal status that abut, within each group of ``keys``."""
    along = Window.partitionBy(*keys).orderBy("start")
    same = (F.lag("end").over(along) == F.col("start")) & (F.lag("status").over(along) == F.col("status"))
    return (runs.withColumn("new", (~F.coalesce(same, F.lit(False))).cast("int")).withColumn("run", F.sum("new").over(along))
            .groupBy(*keys, "run", "status").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run"))


def status_runs(sites: DataFrame, regions: DataFrame, default: str, bin_size: int = BIN_SIZE) -> DataFrame:
    """Divide ``regions`` into longest runs of positions with one status: chrom, start, end, status.

    ``sites`` holds at most one row per chrom and pos, with its status; all other
    positions have ``default``. start is 0-based, end exclusive. Overlapping
    regions count once and runs go on where regions abut. Sites elsewhere are ignored.
    """
    merged = merge_intervals(regions.select("chrom", "start", "end"))
    lo, hi = F.greatest("start", F.col("_bin") * bin_size), F.least("end", (F.col("_bin") + 1) * bin_size)
    pieces = region_bins(merged, bin_size).select("chrom", "_bin", lo.alias("lo"), hi.alias("hi"))
    inside = sites_in_regions(sites.select("chrom", "pos", "status"), merged, bin_size, region_prefix="r_")
    inside = inside.select("chrom", point_bin(F.col("pos"), bin_size).alias("_bin"), "pos", "status",
                           F.greatest("r_start", point_bin(F.col("pos"), bin_size) * bin_size).alias("lo"))
    # Each piece ends with a mark, so that the stretch after its last site is seen too.
    marks = pieces.select("chrom", "_bin", (F.col("hi") + 1).alias("pos"), F.lit(None).cast("string").alias("status"), "lo")
    along = Window.partitionBy("chrom", "_bin", "lo").orderBy("pos")
    before: Column = F.coalesce(F.lag("pos").over(along), F.col("lo"))
    steps = inside.unionByName(marks).withColumn("before", before)
    runs = steps.select("chrom", "_bin", F.inline(F.array(
        F.struct(F.col("before").alias("start"), (F.col("pos") - 1).alias("end"), F.lit(default).alias("status")),
        F.struct((F.col("pos") - 1).alias("start"), F.col("pos").alias("end"), F.col("status").alias("status")))))
    runs = _joined(runs.where("start < end and status is not null"), ["chrom", "_bin"])
    at_edge = (F.col("start") == F.col("_bin") * bin_size) | (F.col("end") == (F.col("_bin") + 1) * bin_size)
    runs = runs.withColumn("at_edge", at_edge)
    across = _joined(runs.where("at_edge").drop("_bin", "at_edge"), ["chrom"])
    return across.select("chrom", "start", "end", "status").unionByName(
        runs.where("not at_edge").select("chrom", "start", "end", "status"))
