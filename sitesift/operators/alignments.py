"""Alignment records: flag filters, CIGAR geometry, per-base coverage and pileup.

Reads are never grouped per position with their bases collected. Coverage and
pileup explode only the aligned blocks that fall inside the requested regions
(after a binned range join), and every per-position statistic is a map-side
combined aggregate, so a position covered by a third of all reads is summed in
parallel before its single reducer sees one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitesift.functions.columns import flag_clear, flag_set, placing_blocks, query_length, ref_span
from sitesift.operators.distinct import distinct_rows, tasks_for
from sitesift.operators.intervals import (
    BIN_SIZE, BROADCAST_MAX_ROWS, _maybe_broadcast, merge_intervals, point_bin, region_bins, span_hits,
)
from sitesift.session import materialize

UNMAPPED, SECONDARY, QC_FAIL, DUPLICATE, SUPPLEMENTARY = 0x4, 0x100, 0x200, 0x400, 0x800
PAIRED, PROPER, MATE_UNMAPPED, REVERSE, READ1, READ2 = 0x1, 0x2, 0x8, 0x10, 0x40, 0x80
EXCLUDED_FOR_DEPTH = UNMAPPED | SECONDARY | QC_FAIL | DUPLICATE
#: Bases within which running depths are summed; reads that cross into the next stretch count in both.
DEPTH_BIN = 10_000
#: Read bases that one task of a pileup lists.
BASES_PER_TASK = 1_000_000


def distinct_alignments(aln: DataFrame) -> DataFrame:
    """Identical repeated records count once."""
    return aln.dropDuplicates()


def with_span(aln: DataFrame) -> DataFrame:
    """Add ref_span (M, D, N, =, X) and end_pos = pos + ref_span - 1."""
    return (aln.withColumn("ref_span", ref_span("cigar"))
            .withColumn("end_pos", F.col("pos") + F.col("ref_span") - 1))


def usable(aln: DataFrame) -> DataFrame:
    """Records fit for depth counting: not unmapped, secondary, QC-failed or duplicate."""
    return with_span(distinct_rows(aln, "sample_id", "read_id")
                     .filter(flag_clear("flag", EXCLUDED_FOR_DEPTH) & F.col("chrom").isNotNull()))


def validate(aln: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid records with end positions, and invalid ones with a reason."""
    d = distinct_alignments(aln).withColumn("_qlen", query_length("cigar")).withColumn("_rspan", ref_span("cigar"))
    mapped = flag_clear("flag", UNMAPPED)
    reason = (F.when((F.col("seq") != "*") & (F.col("cigar") != "*") & (F.length("seq") != F.col("_qlen")),
                     F.lit("seq length differs from CIGAR query length"))
              .when((F.col("qual") != "*") & (F.length("qual") != F.length("seq")), F.lit("qual length differs from seq"))
              .when((F.col("mapq") < 0) | (F.col("mapq") > 255), F.lit("mapq out of range"))
              .when(mapped & F.col("chrom").isNull(), F.lit("mapped record without chrom"))
              .when(mapped & (F.col("pos") < 1), F.lit("mapped record with pos < 1"))
              .when(mapped & ((F.col("cigar") == "*") | F.col("cigar").isNull()), F.lit("mapped record without CIGAR")))
    d = d.withColumn("reason", reason)
    valid = (d.filter(F.col("reason").isNull())
             .withColumn("end_pos", F.when(mapped, F.col("pos") + F.col("_rspan") - 1))
             .drop("_qlen", "_rspan", "reason"))
    invalid = d.filter(F.col("reason").isNotNull()).drop("_qlen", "_rspan")
    return valid, invalid


def flagstat(aln: DataFrame) -> DataFrame:
    """Counts of records by flag category per library and QC-pass state."""
    d = distinct_alignments(aln)
    f = F.col("flag")
    secondary, supplementary = flag_set(f, SECONDARY), flag_set(f, SUPPLEMENTARY)
    primary = ~secondary & ~supplementary
    mapped = flag_clear(f, UNMAPPED)
    paired = primary & flag_set(f, PAIRED)
    both = paired & mapped & flag_clear(f, MATE_UNMAPPED)
    other_chrom = both & F.coalesce((F.col("mate_chrom") != F.col("chrom")) & (F.col("mate_chrom") != "="),
                                    F.lit(False))
    c = F.count_if
    return (d.withColumn("qc_passed", flag_clear(f, QC_FAIL))
            .groupBy("sample_id", "qc_passed").agg(
                F.count("*").alias("total"),
                c(primary).alias("primary_total"),
                c(secondary).alias("secondary"),
                c(supplementary).alias("supplementary"),
                c(flag_set(f, DUPLICATE)).alias("duplicates"),
                c(primary & flag_set(f, DUPLICATE)).alias("primary_duplicates"),
                c(mapped).alias("mapped"),
                c(primary & mapped).alias("primary_mapped"),
                c(paired).alias("paired"),
                c(paired & flag_set(f, READ1)).alias("read1"),
                c(paired & flag_set(f, READ2)).alias("read2"),
                c(paired & flag_set(f, PROPER) & mapped).alias("properly_paired"),
                c(both).alias("both_mapped"),
                c(paired & mapped & flag_set(f, MATE_UNMAPPED)).alias("singletons"),
                c(other_chrom).alias("mate_other_chrom"),
                c(other_chrom & (F.col("mapq") >= 5)).alias("mate_other_chrom_q5")))


def pair_status(aln: DataFrame) -> DataFrame:
    """Per library and read: status from primary records plus secondary/mapping facts.

    status is 'unpaired' (no primary record paired), 'unaligned' (every primary
    record unmapped), 'concordant' (a read-1 and a read-2 primary record both
    mapped and proper) or 'discordant'.
    """
    d = distinct_alignments(aln)
    f = F.col("flag")
    primary = flag_clear(f, SECONDARY | SUPPLEMENTARY)
    mapped = flag_clear(f, UNMAPPED)
    g = d.groupBy("sample_id", "read_id").agg(
        F.count_if(primary).alias("_n_primary"),
        F.count_if(primary & flag_set(f, PAIRED)).alias("_n_paired"),
        F.count_if(primary & mapped).alias("_n_mapped"),
        F.count_if(primary & flag_set(f, READ1) & mapped & flag_set(f, PROPER)).alias("_r1_proper"),
        F.count_if(primary & flag_set(f, READ2) & mapped & flag_set(f, PROPER)).alias("_r2_proper"),
        F.count_if(primary & flag_set(f, READ1) & mapped).alias("_r1_mapped"),
        F.count_if(primary & flag_set(f, READ2) & mapped).alias("_r2_mapped"),
        F.count_if(flag_set(f, SECONDARY)).alias("_n_secondary"))
    g = g.filter(F.col("_n_primary") > 0)
    status = (F.when(F.col("_n_paired") == 0, F.lit("unpaired"))
              .when(F.col("_n_mapped") == 0, F.lit("unaligned"))
              .when((F.col("_r1_proper") > 0) & (F.col("_r2_proper") > 0), F.lit("concordant"))
              .otherwise(F.lit("discordant")))
    return g.withColumn("status", status)


def alignment_summary(aln: DataFrame) -> DataFrame:
    """Pairs per library aligned concordantly once or more, discordantly, or not at all."""
    s = pair_status(aln).filter(F.col("status") != "unpaired")
    conc, disc = F.col("status") == "concordant", F.col("status") == "discordant"
    no_sec = F.col("_n_secondary") == 0
    both = (F.col("_r1_mapped") > 0) & (F.col("_r2_mapped") > 0)
    out = s.groupBy("sample_id").agg(
        F.count("*").alias("pairs"),
        F.count_if(conc & no_sec).alias("concordant_once"),
        F.count_if(conc & ~no_sec).alias("concordant_multi"),
        F.count_if(disc & both & no_sec).alias("discordant_once"),
        F.sum("_n_mapped").alias("_mapped"))
    return out.select(
        "sample_id", "pairs", "concordant_once", "concordant_multi", "discordant_once",
        (F.col("pairs") - F.col("concordant_once") - F.col("concordant_multi") - F.col("discordant_once"))
        .alias("not_aligned"),
        (F.col("_mapped") / (F.col("pairs") * 2)).alias("overall_rate"))


def _region_table(regions: DataFrame, bin_size: int) -> DataFrame:
    merged = merge_intervals(regions.select("chrom", "start", "end"))
    r = region_bins(merged, bin_size).select(
        F.col("chrom").alias("_rchrom"), F.col("_bin").alias("_rbin"),
        F.col("start").alias("_rs"), F.col("end").alias("_re"))
    return _maybe_broadcast(r, BROADCAST_MAX_ROWS)


def placed_blocks(records: DataFrame, regions: DataFrame, keep: list[str], bin_size: int = BIN_SIZE) -> DataFrame:
    """The stretches ``_lo`` to ``_hi`` inside ``regions`` where a record places read bases.

    M, = and X blocks are cut to the merged regions within each bin (``_sbin``),
    so a position lies in one stretch of a record however the regions overlap.
    """
    blocks = records.select(*keep, "pos", F.explode(placing_blocks("cigar")).alias("_b"))
    blocks = (blocks.withColumn("_bs", F.col("pos") + F.col("_b.ref_off"))
              .withColumn("_be", F.col("_bs") + F.col("_b.n") - 1)
              .filter(F.col("_b.n") > 0))
    blocks = blocks.withColumn("_sbin", F.explode(F.sequence(point_bin(F.col("_bs"), bin_size),
                                                             point_bin(F.col("_be"), bin_size))))
    r = _region_table(regions, bin_size)
    lo = F.greatest(F.col("_bs"), F.col("_rs") + 1, F.col("_sbin") * bin_size + 1)
    hi = F.least(F.col("_be"), F.col("_re"), (F.col("_sbin") + 1) * bin_size)
    j = blocks.join(r, (blocks["chrom"] == r["_rchrom"]) & (blocks["_sbin"] == r["_rbin"]) & (lo <= hi))
    return j.select(*keep, "_bs", "_b", "_sbin", lo.alias("_lo"), hi.alias("_hi"))


def site_depth(aln: DataFrame, regions: DataFrame, library_list: list[str]) -> DataFrame:
    """Depth of every listed library at every covered position of ``regions``.

    One row per library and position covered by at least one library; other
    libraries show 0 there. Both mates count where they overlap.

    Depth changes only where a block begins or ends. These edges are summed per
    library, with map-side combining, and running sums over them give the depth
    between two edges, so bases are neither shuffled nor sorted. What any
    library covers is found in the same way and cuts every library's stretches.
    """
    if not library_list:
        return aln.sparkSession.createDataFrame([], "chrom string, pos bigint, sample_id string, depth int")
    # Bases only tell records apart here, and their digests do so in a tenth of the space.
    told_apart = aln.withColumns({c: F.unhex(F.sha2(c, 256)) for c in ("seq", "qual")})
    u = usable(told_apart).filter(F.col("sample_id").isin(*library_list))
    place, key = ["chrom", "_sbin"], ["chrom", "_sbin", "sample_id"]
    ends = F.array(F.struct(F.col("_lo").alias("_at"), F.lit(1).alias("_change")),
                   F.struct((F.col("_hi") + 1).alias("_at"), F.lit(-1).alias("_change")))
    edges = (placed_blocks(u, regions, keep=["sample_id", "chrom"], bin_size=DEPTH_BIN).select(*key, F.inline(ends))
             .groupBy(*key, "_at").agg(F.sum("_change").alias("_change")))
    edges = materialize(edges, "depth-edges")  # read for all libraries together and for each

    along = Window.partitionBy(*place).orderBy("_at")
    covered = (edges.groupBy(*place, "_at").agg(F.sum("_change").alias("_change"))
               .withColumn("_on", (F.sum("_change").over(along) > 0).cast("int"))
               .withColumn("_cover", F.col("_on") - F.coalesce(F.lag("_on").over(along), F.lit(0))).where("_cover != 0"))
    covered = covered.select(*place, F.explode(F.array(*[F.lit(x) for x in library_list])).alias("sample_id"), "_at",
                             F.lit(0).cast("bigint").alias("_change"), "_cover")
    both = (edges.withColumn("_cover", F.lit(0)).unionByName(covered)
            .groupBy(*key, "_at").agg(F.sum("_change").alias("_change"), F.sum("_cover").alias("_cover")))
    along = Window.partitionBy(*key).orderBy("_at")
    runs = both.select(*key, "_at", F.lead("_at").over(along).alias("_next"), F.sum("_change").over(along).cast("int").alias("depth"),
                       F.sum("_cover").over(along).alias("_covered")).where("_covered > 0")
    return runs.select("chrom", F.explode(F.sequence(F.col("_at"), F.col("_next") - 1)).alias("pos"), "sample_id", "depth")


def library_medians(depth: DataFrame, library_list: list[str]) -> DataFrame:
    """Per library: count and exact median of its depth rows (NULL median without rows)."""
    libs = depth.sparkSession.createDataFrame([(s,) for s in library_list], "sample_id string")
    # Equal depths are counted first: a library has many positions, but few depths.
    counts = depth.groupBy("sample_id", "depth").agg(F.count("*").alias("_n"))
    med = counts.groupBy("sample_id").agg(F.sum("_n").alias("n_sites"),
                                          F.expr("percentile(depth, 0.5, _n)").cast("double").alias("median_depth"))
    return (libs.join(med, "sample_id", "left")
            .select("sample_id", F.coalesce(F.col("n_sites"), F.lit(0)).alias("n_sites"), "median_depth"))


def pileup(aln: DataFrame, regions: DataFrame) -> DataFrame:
    """Every read base at every position in ``regions`` with base quality of at least 1.

    Records used: mapped, primary-or-supplementary, QC-passed, not duplicate,
    and properly paired when paired. Where both mates place a base at one
    position only the higher base quality counts, read 1 on ties.

    Only records that reach into ``regions`` are shuffled: a mate elsewhere has
    no base to compare there. Mates meet as whole records, and each base is then
    compared with the mate's base at its position. Only names with more than two
    records have their bases sorted. Records are dealt out in genome order
    before their bases are listed, so that counts per position combine within a
    task, and to as many tasks as their bases need: a record is small, its bases are not.
    """
    fit = aln.filter(flag_clear("flag", EXCLUDED_FOR_DEPTH) & F.col("chrom").isNotNull()
                     & (flag_clear("flag", PAIRED) | flag_set("flag", PROPER)))
    # A record that crosses a bin edge may come out twice; equal records count once anyway.
    near = span_hits(with_span(fit), regions).select(*aln.columns)
    (bases,) = near.agg(F.sum(F.length("seq"))).first()
    tasks = max(aln.sparkSession.sparkContext.defaultParallelism, -(-(bases or 0) // BASES_PER_TASK))
    recs = distinct_rows(near, "sample_id", "read_id", tasks=tasks_for(aln))
    name = Window.partitionBy("sample_id", "read_id")
    order = name.orderBy("flag", "chrom", "pos", "cigar", "mapq", "seq", "qual")
    me = F.struct("flag", "chrom", "pos", "cigar", "qual", (F.col("pos") + ref_span("cigar")).alias("end"))
    recs = recs.select("sample_id", "read_id", "flag", "chrom", "pos", "mapq", "cigar", "seq", "qual",
                       F.count("*").over(name).alias("_records"), F.lag(me).over(order).alias("_before"), F.lead(me).over(order).alias("_after"))
    mate = F.coalesce("_before", "_after")
    meets = (mate["chrom"] == F.col("chrom")) & (mate["pos"] < F.col("pos") + ref_span("cigar")) & (F.col("pos") < mate["end"])
    recs = recs.select("sample_id", "read_id", "flag", "chrom", "pos", "mapq", "cigar", "seq", "qual", "_records",
                       F.when((F.col("_records") <= 2) & meets, F.struct(
                           mate["pos"].alias("pos"), _quality_by_position(mate["cigar"], mate["qual"]).alias("qual"),
                           _mate_wins_ties(mate["flag"], F.col("_before").isNotNull()).alias("wins_ties"))).alias("_mate"))
    bases = _read_bases(recs.where("_records <= 2").repartitionByRange(tasks, "chrom", "pos", "read_id"), regions)

    several = _read_bases(recs.where("_records > 2"), regions)
    w = Window.partitionBy("sample_id", "chrom", "pos", "read_id").orderBy(
        F.desc("baseq"), F.desc(flag_set("flag", READ1).cast("int")), F.asc("flag"))
    return bases.unionByName(several.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn"))


def _read_bases(records: DataFrame, regions: DataFrame) -> DataFrame:
    """Every base in ``regions`` with a quality of at least 1 that the mate's base there doesn't replace.

    Texts are cut to a stretch and split into letters once, as finding the i-th letter takes i steps.
    """
    blocks = placed_blocks(records.where("qual != '*'"), regions,
                           keep=["sample_id", "read_id", "flag", "chrom", "pos", "mapq", "seq", "qual", "_mate"])
    size = (F.col("_hi") - F.col("_lo") + 1).cast("int")
    start = (F.col("_b.read_off") + F.col("_lo") - F.col("_bs") + 1).cast("int")
    ahead = (F.col("_mate.pos") - F.col("_lo")).cast("int")
    mate = F.concat(F.repeat(F.lit("!"), F.least(ahead, size)), F.substring("_mate.qual", F.greatest(1 - ahead, F.lit(1)), size))
    letters = blocks.select(
        "sample_id", "chrom", "read_id", "flag", "mapq", F.when(flag_set("flag", REVERSE), F.lit("-")).otherwise(F.lit("+")).alias("strand"),
        F.coalesce("_mate.wins_ties", F.lit(False)).alias("_ties"), F.sequence("_lo", "_hi").alias("pos"),
        F.split(F.upper(F.substring("seq", start, size)), "").alias("base"), F.split(F.substring("qual", start, size), "").alias("q"),
        F.split(F.substring(F.coalesce(mate, F.lit("")), F.lit(1), size), "").alias("mate_q"))
    rows = letters.select("sample_id", "chrom", "read_id", "flag", "mapq", "strand", "_ties", F.inline(F.arrays_zip("pos", "base", "q", "mate_q")))
    # '!' is quality 0, as is a missing letter: such a base never counts.
    wins = (F.col("mate_q") > F.col("q")) | ((F.col("mate_q") == F.col("q")) & F.col("_ties"))
    return rows.where((F.col("q") > "!") & ~F.coalesce(wins, F.lit(False))).select(
        "sample_id", "chrom", "pos", "read_id", "flag", F.coalesce("base", F.lit("")).alias("base"),
        (F.ascii("q") - 33).alias("baseq"), "mapq", "strand")


def _quality_by_position(cigar: Column, qual: Column) -> Column:
    """Qualities laid along the reference from the record's position on, with '!' (0) where it places no base."""
    laid = F.aggregate(placing_blocks(cigar), F.lit(""), lambda q, b: F.concat(
        F.rpad(q, b["ref_off"].cast("int"), F.lit("!")), F.substring(qual, b["read_off"] + 1, b["n"])))
    return F.when(qual != "*", laid)


def _mate_wins_ties(mate_flag: Column, mate_is_before: Column) -> Column:
    """True where the mate's base counts at equal quality: read 1, then the smaller flag, then the earlier record."""
    first, mate_first = (flag_set(f, READ1).cast("int") for f in (F.col("flag"), mate_flag))
    return F.struct(mate_first, F.col("flag"), mate_is_before.cast("int")) > F.struct(first, mate_flag, F.lit(0))


def pileup_stats(pile: DataFrame) -> DataFrame:
    """Per position: depth, mean MAPQ (rounded half up), share of MAPQ 0 and depth per library."""
    per_lib = pile.groupBy("chrom", "pos", "sample_id").agg(
        F.count("*").alias("dp"), F.sum("mapq").alias("_mq_sum"), F.count_if(F.col("mapq") == 0).alias("_mq0"))
    per_pos = per_lib.groupBy("chrom", "pos").agg(
        F.sum("dp").alias("dp"), F.sum("_mq_sum").alias("_mq_sum"), F.sum("_mq0").alias("_mq0"),
        F.sort_array(F.collect_list(F.struct("sample_id", F.col("dp").cast("int").alias("dp")))).alias("sample_dp"))
    return per_pos.select(
        "chrom", "pos", F.col("dp").cast("int").alias("dp"),
        F.floor((F.col("_mq_sum") * 2 + F.col("dp")) / (F.col("dp") * 2)).cast("int").alias("mq"),
        (F.col("_mq0") / F.col("dp")).alias("mq0f"),
        "sample_dp")
