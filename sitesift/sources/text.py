"""Readers for the genomics text formats users bring: CSV sheets, BED and
population lists, FASTA, FASTQ, SAM, VCF and wide depth or mismap matrices.

Every reader returns a DataFrame with the same schema as the working tables,
so jobs run unchanged on text inputs. Line-oriented formats whose records span
lines (FASTA, FASTQ) are numbered without a single-task window: each file block
is read in order, and a small table of per-block line counts gives each block's
first line number by a prefix sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitesift.operators.broadcast import bounded_broadcast
from sitesift.functions.columns import normalize_id
from sitesift.sources.tables import SCHEMAS

#: Lines per join bin when attaching FASTA lines to their contig header.
LINE_BIN = 1_000_000
#: Contig headers per FASTA above which they are joined by shuffle, not broadcast.
HEADER_BROADCAST_MAX = 1_000_000


# ------------------------------------------------------------ delimited text

def read_sample_sheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """The sample sheet CSV; columns are found by their header names, bam and library_size may be absent."""
    raw = spark.read.csv(path, header=True)
    optional = {"bam", "library_size"}
    missing = [f.name for f in SCHEMAS["sample_sheet"] if f.name not in raw.columns and f.name not in optional]
    if missing:
        raise ValueError(f"sample sheet lacks column(s): {', '.join(missing)}")
    return raw.select(*[(F.col(f.name) if f.name in raw.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                        for f in SCHEMAS["sample_sheet"]])


def read_populations_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless sample → population list, ids as the genotype tables spell them."""
    df = spark.read.csv(path, sep="\t", schema=SCHEMAS["populations"])
    return df.filter(F.col("sample_id").isNotNull()).withColumn("sample_id", normalize_id("sample_id"))


def read_bed(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """BED3 or BED4 (a header line is skipped) or an interval list ('@' lines skipped).

    Interval lists are 1-based and closed; they are converted to 0-based
    half-open so every region table means the same thing.
    """
    raw = spark.read.text(path).select(F.split("value", "\t").alias("f"))
    is_interval_list = raw.filter(F.col("f")[0].startswith("@")).limit(1).count() > 0
    rows = raw.filter(~F.col("f")[0].startswith("@") & ~F.col("f")[0].startswith("#")
                      & F.col("f")[1].rlike("^[0-9]+$") & F.col("f")[2].rlike("^[0-9]+$"))
    start = F.col("f")[1].cast("bigint")
    return rows.select(
        F.col("f")[0].alias("chrom"),
        (start - 1 if is_interval_list else start).alias("start"),
        F.col("f")[2].cast("bigint").alias("end"),
        F.when(F.size("f") > 3, F.col("f")[3]).alias("region") if not is_interval_list
        else F.lit(None).cast("string").alias("region"),
        F.lit(kind).alias("kind"))


def read_site_matrix(spark: SparkSession, path: str, value: str = "depth",
                     id_name: str = "sample_id", value_type: str = "double") -> DataFrame:
    """A wide TSV (CHROM, POS, one column per sample or individual) in long form.

    Header-only shards give no rows. A trailing mean column, if present, is dropped.
    """
    wide = spark.read.csv(path, sep="\t", header=True, nullValue="NA", inferSchema=False)
    ids = [c for c in wide.columns if c not in ("CHROM", "POS") and not c.endswith("_mean")]
    return matrix_to_long(wide, ids, value, id_name, value_type)


def matrix_to_long(wide: DataFrame, ids: list[str], value: str, id_name: str = "sample_id",
                   value_type: str = "double") -> DataFrame:
    """Unpivot per-sample columns into (chrom, pos, id, value) rows."""
    typed = wide.select(F.col("CHROM").alias("chrom"), F.col("POS").cast("bigint").alias("pos"),
                        *[F.col(f"`{i}`").cast(value_type).alias(i) for i in ids])
    return typed.unpivot(["chrom", "pos"], ids, id_name, value)


def long_to_matrix(long: DataFrame, ids: list[str], value: str, id_name: str = "sample_id") -> DataFrame:
    """Pivot (chrom, pos, id, value) rows into one column per listed id (explicit list, no scan)."""
    return (long.groupBy(F.col("chrom").alias("CHROM"), F.col("pos").alias("POS"))
            .pivot(id_name, ids).agg(F.first(value)))


def _lines_by_file(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))


# ---------------------------------------------------------------- alignments

def read_sam(spark: SparkSession, path: str, sample_id: str | None = None) -> DataFrame:
    """SAM text records; the library is ``sample_id``, else the sample of the record's read group.

    Read groups are looked up in the record's own file. A record without an RG tag
    gets the file's sample if the file names just one.
    """
    lines = _lines_by_file(spark, path)
    header = F.col("value").rlike(r"^@[A-Z]{2}(\t|$)")
    body = lines.filter(~header)
    sample = F.lit(sample_id).cast("string")
    if sample_id is None:
        group, name = (F.regexp_extract("value", rf"\t{tag}:([^\t]*)", 1) for tag in ("ID", "SM"))
        groups = (lines.filter(header & F.col("value").startswith("@RG")).groupBy("file")
                  .agg(F.map_from_entries(F.collect_set(F.struct(group, name))).alias("groups"),
                       F.min(name).alias("least"), F.max(name).alias("most")))
        body = body.join(groups, "file", "left")
        sample = F.coalesce(F.col("groups")[F.regexp_extract("value", r"\tRG:Z:([^\t]*)", 1)],
                            F.when(F.col("least") == F.col("most"), F.col("least")))
    body = body.select(F.split("value", "\t").alias("f"), sample.alias("sample"))
    sample = F.col("sample")
    f = F.col("f")
    mate_chrom = F.when(f[6] == "=", f[2]).when(f[6] == "*", F.lit(None)).otherwise(f[6])
    return body.select(
        normalize_id(sample).alias("sample_id"), f[0].alias("read_id"), f[1].cast("int").alias("flag"),
        F.when(f[2] != "*", f[2]).alias("chrom"), f[3].cast("bigint").alias("pos"),
        f[4].cast("int").alias("mapq"), f[5].alias("cigar"), mate_chrom.alias("mate_chrom"),
        f[7].cast("bigint").alias("mate_pos"), f[8].cast("bigint").alias("tlen"),
        f[9].alias("seq"), f[10].alias("qual"))


# ---------------------------------------------------------------- genotypes

def read_vcf(spark: SparkSession, path: str) -> DataFrame:
    """Multi-sample VCF text as genotype records (the layout of target_calls).

    Sample names come from the '#CHROM' header line of the record's own file; each call's GT, DP, GQ and
    PL are looked up by the record's FORMAT keys. Missing values become NULL.
    """
    lines = _lines_by_file(spark, path)
    headers = (lines.filter(F.col("value").startswith("#CHROM")).groupBy("file")
               .agg(F.split(F.min("value"), "\t").alias("h")))
    body = (lines.filter(~F.col("value").startswith("#")).join(headers, "file", "left")
            .select(F.split("value", "\t").alias("f"), F.coalesce("h", F.array().cast("array<string>")).alias("h")))
    f = F.col("f")
    keys = F.split(F.get(f, F.lit(8)), ":")

    def field(parts: Column, key: str, keep_dot: bool = False) -> Column:
        i = F.array_position(keys, key)
        v = F.when(i > 0, F.try_element_at(parts, i.cast("int")))
        return v if keep_dot else F.when(v != ".", v)

    def call(name: Column, value: Column) -> Column:
        parts = F.split(value, ":")
        pl = field(parts, "PL")
        return F.struct(name.alias("sample"), field(parts, "GT", keep_dot=True).alias("gt"),
                        field(parts, "DP").try_cast("int").alias("dp"), field(parts, "GQ").try_cast("int").alias("gq"),
                        F.when(pl.isNotNull(), F.transform(F.split(pl, ","), lambda x: x.try_cast("int")))
                        .alias("pl"))

    calls = F.zip_with(F.slice("h", 10, 1 << 30), F.slice(f, 10, 1 << 30), call)
    return body.select(f[0].alias("chrom"), f[1].cast("bigint").alias("pos"), f[3].alias("ref"), f[4].alias("alt"),
                       F.when(f[5] != ".", f[5].try_cast("double")).alias("qual"), f[7].alias("info"),
                       calls.alias("calls"))


# --------------------------------------------------------- ordered line files

def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with their 0-based line number within their file.

    Rows of one file block arrive in order within their task. Counts per
    (file, block, task) give each block's first line by a prefix sum over a
    table with one row per block, which is joined back by broadcast.
    """
    raw = (spark.read.text(path)
           .select("value", F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("_block"))
           .withColumn("_pid", F.spark_partition_id())
           .withColumn("_mid", F.monotonically_increasing_id()))
    stats = raw.groupBy("file", "_block", "_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (raw.join(bounded_broadcast(stats), ["file", "_block", "_pid"])
            .select("file", (F.col("_before") + F.col("_mid") - F.col("_first")).alias("line_no"), "value"))


def read_fastq(spark: SparkSession, path: str, fastq_id: Column | None = None, mate: int | None = None) -> DataFrame:
    """FASTQ records (name, seq, '+', qual) as reads; a quality line may start with '@'.

    Records are told apart by line number, never by the '@' prefix. The lane
    id defaults to the file name without its FASTQ extensions. Mate 2 is marked by
    '/2' or ' 2:' in the read name or by the file name.
    """
    lines = numbered_lines(spark, path).withColumn("_rec", F.floor(F.col("line_no") / 4)) \
        .withColumn("_k", (F.col("line_no") % 4).cast("int"))
    recs = lines.groupBy("file", "_rec").agg(
        F.max(F.when(F.col("_k") == 0, F.col("value"))).alias("_name"),
        F.max(F.when(F.col("_k") == 1, F.col("value"))).alias("seq"),
        F.max(F.when(F.col("_k") == 3, F.col("value"))).alias("qual"))
    name = F.regexp_replace(F.split(F.substring("_name", 2, 1 << 20), " ")[0], r"\s+$", "")
    lane = fastq_id if fastq_id is not None else F.regexp_replace(
        F.element_at(F.split("file", "/"), -1), r"(_R?[12])?(_001)?\.f(ast)?q(\.gz)?$", "")
    second = (name.endswith("/2") | F.col("_name").rlike(r"^\S+\s+2:")
              | F.col("file").rlike(r"_R?2(_001)?\.f(ast)?q(\.gz)?$"))
    m = F.lit(mate) if mate is not None else F.when(second, F.lit(2)).otherwise(F.lit(1))
    return recs.select(lane.alias("fastq_id"), name.alias("read_name"), m.cast("tinyint").alias("mate"),
                       "seq", "qual")


def read_fasta(spark: SparkSession, path: str, tile: int = 5000) -> DataFrame:
    """FASTA as genome tiles (chrom, start, seq) of ``tile`` bases, case kept.

    Each sequence line finds its contig through a binned join with the header
    lines; its offset in the contig is a prefix sum of line lengths, done per
    bin of lines and then across bins on a table with one row per bin. Lines
    are cut at tile edges and each tile is assembled from at most a tile's
    worth of pieces.
    """
    lines = numbered_lines(spark, path).withColumn("_lbin", F.floor(F.col("line_no") / LINE_BIN))
    headers = (lines.filter(F.col("value").startswith(">"))
               .select("file", F.col("line_no").alias("_h"),
                       F.split(F.substring("value", 2, 1 << 20), r"\s")[0].alias("chrom")))
    last = lines.groupBy("file").agg((F.max("line_no") + 1).alias("_end"))
    w_next = Window.partitionBy("file").orderBy("_h")
    spans = (headers.join(bounded_broadcast(last), "file")
             .withColumn("_next", F.coalesce(F.lead("_h").over(w_next), F.col("_end"))))
    spans = spans.withColumn("_hbin", F.explode(F.sequence(F.floor(F.col("_h") / LINE_BIN),
                                                           F.floor((F.col("_next") - 1) / LINE_BIN))))
    n_headers = headers.limit(HEADER_BROADCAST_MAX + 1).count()
    spans = F.broadcast(spans) if n_headers <= HEADER_BROADCAST_MAX else spans
    seq_lines = lines.filter(~F.col("value").startswith(">") & (F.length("value") > 0))
    j = seq_lines.join(spans, (seq_lines["file"] == spans["file"]) & (seq_lines["_lbin"] == spans["_hbin"])
                       & (spans["_h"] < seq_lines["line_no"]) & (seq_lines["line_no"] < spans["_next"]))
    j = j.select("chrom", "line_no", "_lbin", F.trim("value").alias("value"))
    # Offsets: running length within each (contig, line bin), then across bins.
    w_in = Window.partitionBy("chrom", "_lbin").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    j = j.withColumn("_local", F.coalesce(F.sum(F.length("value")).over(w_in), F.lit(0)))
    per_bin = j.groupBy("chrom", "_lbin").agg(F.sum(F.length("value")).alias("_bin_len"))
    w_bins = Window.partitionBy("chrom").orderBy("_lbin").rowsBetween(Window.unboundedPreceding, -1)
    per_bin = per_bin.withColumn("_bin_off", F.coalesce(F.sum("_bin_len").over(w_bins), F.lit(0)))
    j = j.join(per_bin.select("chrom", "_lbin", "_bin_off"), ["chrom", "_lbin"])
    j = j.withColumn("_off", F.col("_bin_off") + F.col("_local"))
    # Cut each line at tile edges: a line of at most a tile's length touches one or two tiles.
    first = F.floor(F.col("_off") / tile)
    last = F.floor((F.col("_off") + F.length("value") - 1) / tile)
    pieces = j.withColumn("_tile", F.explode(F.sequence(first, last)))
    lo = F.greatest(F.col("_tile") * tile, F.col("_off"))
    hi = F.least((F.col("_tile") + 1) * tile, F.col("_off") + F.length("value"))
    pieces = pieces.select("chrom", "_tile", lo.alias("_lo"),
                           F.substring("value", (lo - F.col("_off") + 1).cast("int"), (hi - lo).cast("int"))
                           .alias("_piece"))
    tiles = pieces.groupBy("chrom", "_tile").agg(
        F.sort_array(F.collect_list(F.struct("_lo", "_piece"))).alias("_parts"))
    return tiles.select("chrom", (F.col("_tile") * tile).cast("bigint").alias("start"),
                        F.array_join(F.transform("_parts", lambda p: p["_piece"]), "").alias("seq"))

