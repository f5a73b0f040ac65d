"""Region lists: cleaning, merging, binned range joins, slicing and windows.

Coordinates: ``start``/``end`` are 0-based half-open, ``pos`` is 1-based, and a
site lies in a region when ``start < pos <= end``.

Spark plans an inequality join as a nested loop, so every range join here is
an equi-join on ``(chrom, bin)`` with the inequality as a residual filter. Each
region is replicated into the bins it touches; each point falls in one bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitesift.operators.broadcast import bounded_broadcast

KINDS = ("target", "control", "singlecopy")

#: Width of the join bins in bases. Large enough that a read or a region
#: touches few bins, small enough that one bin holds a bounded number of sites.
BIN_SIZE = 100_000

#: A region table at most this many (region, bin) rows is broadcast to the
#: point side; larger tables are joined by shuffling both sides on the bin.
BROADCAST_MAX_ROWS = 2_000_000


def clean_intervals(bed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid distinct region lines, and invalid lines with a reason.

    A line is invalid when start < 0, end <= start or kind is unknown. Identical
    repeated lines count once; overlapping lines are kept as they are.
    """
    reason = (F.when(F.col("start").isNull() | F.col("end").isNull() | F.col("chrom").isNull(),
                     F.lit("missing field"))
              .when(F.col("start") < 0, F.lit("start < 0"))
              .when(F.col("end") <= F.col("start"), F.lit("end <= start"))
              .when(~F.coalesce(F.col("kind").isin(*KINDS), F.lit(False)), F.lit("unknown kind")))
    d = bed.select("kind", "chrom", "start", "end", "region").dropDuplicates().withColumn("reason", reason)
    valid = (d.filter(F.col("reason").isNull())
             .select("kind", "chrom", "start", "end", "region", (F.col("end") - F.col("start")).alias("length")))
    invalid = d.filter(F.col("reason").isNotNull())
    return valid, invalid


def regions_of_kind(bed: DataFrame, kind: str) -> DataFrame:
    """Valid distinct lines of one kind: chrom, start, end, region."""
    valid, _ = clean_intervals(bed)
    return valid.filter(F.col("kind") == kind).select("chrom", "start", "end", "region")


def merge_intervals(regions: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Merge overlapping or abutting intervals per chrom (and per ``group_cols``).

    A running maximum of ``end`` over the earlier rows of the chrom marks where a
    new merged run starts; runs are then collapsed by a grouped min/max.
    """
    keys = [*group_cols, "chrom"]
    w = Window.partitionBy(*keys).orderBy("start", "end")
    prev_end = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts_run = F.when(prev_end.isNull() | (F.col("start") > prev_end), 1).otherwise(0)
    runs = (regions.select(*keys, "start", "end")
            .withColumn("_new", starts_run)
            .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return runs.groupBy(*keys, "_run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_run")


def region_bins(regions: DataFrame, bin_size: int = BIN_SIZE) -> DataFrame:
    """Replicate each region into every bin of ``bin_size`` bases it touches."""
    first = F.floor(F.col("start") / bin_size)
    last = F.floor((F.col("end") - 1) / bin_size)
    return regions.withColumn("_bin", F.explode(F.sequence(first.cast("bigint"), last.cast("bigint"))))


def point_bin(pos: Column, bin_size: int = BIN_SIZE) -> Column:
    return F.floor((pos - 1) / bin_size).cast("bigint")


def _maybe_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after counting it below ``max_rows``; otherwise shuffle-join."""
    return bounded_broadcast(df, max_rows)


def sites_in_regions(points: DataFrame, regions: DataFrame, bin_size: int = BIN_SIZE,
                     region_prefix: str = "region_", how: str = "inner") -> DataFrame:
    """Point-in-interval join: every (point, region) pair with ``start < pos <= end``.

    ``regions`` holds chrom, start, end and optionally region; they come out as
    ``region_start``, ``region_end`` and ``region``. Overlapping regions repeat
    the point, once per region. ``how='left_semi'`` keeps each point once.
    """
    cols = regions.columns
    r = region_bins(regions, bin_size).select(
        F.col("chrom").alias("_rchrom"), F.col("_bin").alias("_rbin"),
        F.col("start").alias(f"{region_prefix}start"), F.col("end").alias(f"{region_prefix}end"),
        *([F.col("region")] if "region" in cols else []))
    r = _maybe_broadcast(r, BROADCAST_MAX_ROWS)
    p = points.withColumn("_pbin", point_bin(F.col("pos"), bin_size))
    cond = ((p["chrom"] == r["_rchrom"]) & (p["_pbin"] == r["_rbin"])
            & (r[f"{region_prefix}start"] < p["pos"]) & (p["pos"] <= r[f"{region_prefix}end"]))
    joined = p.join(r, cond, how)
    drop = ["_pbin"] + ([] if how in ("left_semi", "left_anti") else ["_rchrom", "_rbin"])
    return joined.drop(*drop)


def span_hits(spans: DataFrame, regions: DataFrame, bin_size: int = BIN_SIZE) -> DataFrame:
    """Rows whose 1-based closed span [pos, end_pos] shares a position with a region, once per bin where it does.

    Adds the first and last bin of the span, ``_b0`` and ``_b1``. However many
    regions it touches in a bin, a row comes out once.
    """
    merged = merge_intervals(regions.select("chrom", "start", "end"))
    r = region_bins(merged, bin_size).select(
        F.col("chrom").alias("_rchrom"), F.col("_bin").alias("_rbin"),
        F.col("start").alias("_rs"), F.col("end").alias("_re"))
    r = _maybe_broadcast(r, BROADCAST_MAX_ROWS)
    first = point_bin(F.col("pos"), bin_size)
    last = point_bin(F.col("end_pos"), bin_size)
    s = (spans.withColumn("_b0", first).withColumn("_b1", last)
         .withColumn("_sbin", F.explode(F.sequence(F.col("_b0"), F.col("_b1")))))
    # Overlap of the span with the region inside this bin only.
    lo = F.greatest(F.col("pos"), F.col("_rs") + 1, F.col("_sbin") * bin_size + 1)
    hi = F.least(F.col("end_pos"), F.col("_re"), (F.col("_sbin") + 1) * bin_size)
    cond = (s["chrom"] == r["_rchrom"]) & (s["_sbin"] == r["_rbin"]) & (lo <= hi)
    return s.join(r, cond, "left_semi").drop("_sbin")


def spans_in_regions(spans: DataFrame, regions: DataFrame, bin_size: int = BIN_SIZE) -> DataFrame:
    """Rows whose 1-based closed span [pos, end_pos] shares a position with a region.

    Each span row is returned once however many regions or bins it touches;
    spans must be distinct rows, as the few that cross a bin edge are deduplicated.
    """
    hits = span_hits(spans, regions, bin_size)
    # Only the few spans that cross a bin edge can match twice; deduplicate just those.
    single = hits.filter(F.col("_b0") == F.col("_b1")).drop("_b0", "_b1")
    multi = hits.filter(F.col("_b0") != F.col("_b1")).drop("_b0", "_b1").dropDuplicates()
    return single.unionByName(multi)


def make_windows(target: DataFrame, size: int = 1000) -> DataFrame:
    """1-based closed windows of ``size`` anchored at position 1 over target regions.

    Window k spans k*size+1 .. min((k+1)*size, largest end of the chrom's
    regions); a window is listed once if it holds a position of some region.
    """
    max_end = target.groupBy("chrom").agg(F.max("end").alias("_max_end"))
    ks = (target.select("chrom", F.explode(F.sequence(F.floor(F.col("start") / size).cast("bigint"),
                                                    F.floor((F.col("end") - 1) / size).cast("bigint"))).alias("k"))
          .distinct())
    return (ks.join(bounded_broadcast(max_end), "chrom")
            .select("chrom",
                    (F.col("k") * size + 1).alias("window_pos_1"),
                    F.least((F.col("k") + 1) * size, F.col("_max_end")).alias("window_pos_2")))


def rank_contigs(target: DataFrame) -> DataFrame:
    """Karyotype table: one row per target chrom, longest (largest end) first.

    The window runs over one row per contig, a table bounded by the genome's
    contig count, not by the data volume.
    """
    per = target.groupBy("chrom").agg(F.max("end").alias("end"))
    w = Window.orderBy(F.desc("end"), F.asc("chrom"))
    return per.select("chrom", F.lit(0).cast("bigint").alias("start"), "end",
                      F.row_number().over(w).cast("int").alias("rank"))


def interval_offsets(regions: DataFrame, n: int) -> DataFrame:
    """Merged intervals with their base offset and the slice length s = ceil(T / n).

    Bases are numbered 0..T-1 over merged intervals ordered by (chrom, start).
    Offsets come from two small prefix sums: one within each chrom and one over
    the per-chrom totals (a table with one row per contig).
    """
    merged = merge_intervals(regions.select("chrom", "start", "end"))
    merged = merged.withColumn("_len", F.col("end") - F.col("start"))
    w_in = Window.partitionBy("chrom").orderBy("start")
    merged = merged.withColumn("_local", F.sum("_len").over(w_in.rowsBetween(Window.unboundedPreceding, -1)))
    totals = merged.groupBy("chrom").agg(F.sum("_len").alias("_chrom_len"))
    w_all = Window.orderBy("chrom")
    totals = (totals.withColumn("_chrom_off", F.coalesce(
        F.sum("_chrom_len").over(w_all.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_total", F.sum("_chrom_len").over(Window.partitionBy())))
    return (merged.join(bounded_broadcast(totals), "chrom")
            .select("chrom", "start", "end", "_len",
                    (F.col("_chrom_off") + F.coalesce(F.col("_local"), F.lit(0))).alias("_off"),
                    F.ceil(F.col("_total") / F.lit(n)).alias("_s")))


def split_intervals(regions: DataFrame, n: int, kind: str | None = None) -> DataFrame:
    """Cut merged regions into ``n`` slices of equal length s = ceil(T / n).

    Base b goes to slice b div s. One row per slice and maximal run of its bases
    inside one merged interval, as 0-based half-open chrom, start, end.
    """
    m = interval_offsets(regions, n)
    first = F.floor(F.col("_off") / F.col("_s"))
    last = F.floor((F.col("_off") + F.col("_len") - 1) / F.col("_s"))
    pieces = m.withColumn("shard", F.explode(F.sequence(first.cast("bigint"), last.cast("bigint"))))
    lo = F.greatest(F.col("shard") * F.col("_s"), F.col("_off"))
    hi = F.least((F.col("shard") + 1) * F.col("_s"), F.col("_off") + F.col("_len"))
    width = len(str(n))
    out = pieces.select(
        F.col("shard").cast("int").alias("shard"),
        F.lpad(F.col("shard").cast("string"), width, "0").alias("shard_label"),
        "chrom",
        (F.col("start") + lo - F.col("_off")).alias("start"),
        (F.col("start") + hi - F.col("_off")).alias("end"))
    if kind is not None:
        out = out.select(F.lit(kind).alias("kind"), *out.columns)
    return out


def point_shards(points: DataFrame, regions: DataFrame, n: int) -> DataFrame:
    """Attach the slice number of ``split_intervals(regions, n)`` to each point inside a region."""
    m = interval_offsets(regions, n)
    inside = sites_in_regions(points, m.select("chrom", "start", "end", F.col("_off").alias("region"),
                                               ), region_prefix="_m_")
    s_val = m.select(F.first("_s").alias("_s"))
    s = s_val.first()
    step = int(s["_s"]) if s is not None and s["_s"] is not None else 1
    b = F.col("region") + (F.col("pos") - 1 - F.col("_m_start"))
    return inside.withColumn("shard", F.floor(b / F.lit(step)).cast("int")).drop("region", "_m_start", "_m_end")
