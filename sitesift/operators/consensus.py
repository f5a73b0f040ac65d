"""Each library's own sequence of the target regions, window by window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One letter for each pair of different bases.
PAIR_CODES = {"AG": "R", "CT": "Y", "CG": "S", "AT": "W", "GT": "K", "AC": "M"}
#: The letter of each genotype whose two bases are known, in either order.
GENOTYPE_CODES = ({f"{b}/{b}": b for b in "ACGT"}
                  | {f"{x}/{y}": code for (a, b), code in PAIR_CODES.items() for x, y in ((a, b), (b, a))})


def genotype_letter(call: Column, ref: Column, alt: Column) -> Column:
    """The base of a homozygous call, the IUPAC code of a heterozygous one; null if a base is missing or depth is 0.

    Letters are looked up, as every call of every site needs one.
    """
    alleles = F.concat(F.array(F.upper(ref)), F.split(F.upper(alt), ","))
    indexes = F.split(call["gt"], "[/|]")
    first, second = (F.try_element_at(alleles, F.get(indexes, F.lit(k)).try_cast("int") + 1) for k in (0, 1))
    codes = F.create_map(*[F.lit(x) for pair in GENOTYPE_CODES.items() for x in pair])
    known = (F.size(indexes) == 2) & F.coalesce(call["dp"] != 0, F.lit(True))
    return F.when(known, F.try_element_at(codes, F.concat(first, F.lit("/"), second)))


def window_sequences(sites: DataFrame, windows: DataFrame, samples: list[str], size: int) -> DataFrame:
    """One row per library and window: seq, with a letter for every position, and n_called.

    ``sites`` holds chrom, pos, ref, alt and calls, once per position. Positions
    without a site or a usable call read N, so a window's sequences line up.
    """
    calls = sites.select("chrom", "pos", "ref", "alt", F.inline("calls")).where(F.col("sample").isin(samples))
    letter = genotype_letter(F.struct("gt", "dp"), F.col("ref"), F.col("alt"))
    start = F.floor((F.col("pos") - 1) / size) * size + 1
    letters = (calls.select(F.col("sample").alias("sample_id"), "chrom", start.alias("window_pos_1"), "pos", letter.alias("letter"))
               .where("letter is not null").groupBy("sample_id", "chrom", "window_pos_1")
               .agg(F.sort_array(F.collect_list(F.struct("pos", "letter"))).alias("letters")))  # at most ``size`` of them
    grid = windows.withColumn("sample_id", F.explode(F.array(*[F.lit(s) for s in samples]).cast("array<string>")))
    known = F.coalesce("letters", F.array().cast("array<struct<pos:bigint,letter:string>>"))
    seq = F.aggregate(known, F.lit(""), lambda seq, x: F.concat(
        seq, F.repeat(F.lit("N"), (x["pos"] - F.col("window_pos_1") - F.length(seq)).cast("int")), x["letter"]))
    length = (F.col("window_pos_2") - F.col("window_pos_1") + 1).cast("int")
    return grid.join(letters, ["sample_id", "chrom", "window_pos_1"], "left").select(
        "sample_id", "chrom", "window_pos_1", "window_pos_2", F.rpad(seq, length, F.lit("N")).alias("seq"),
        F.size(known).cast("bigint").alias("n_called"))


def fasta_lines(sequences: DataFrame, size: int) -> DataFrame:
    """The lines of one FASTA file per library (sample_id, chrom, window_pos_1, value), whole contigs with N between windows."""
    ends = sequences.groupBy("sample_id", "chrom").agg(F.max("window_pos_1").alias("last"))
    every = ends.select("sample_id", "chrom", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("last"), F.lit(size).cast("bigint"))).alias("window_pos_1"))
    seq = F.coalesce("seq", F.repeat(F.lit("N"), size))
    lines = F.when(F.col("window_pos_1") == 1, F.array(F.concat(F.lit(">"), "chrom"), seq)).otherwise(F.array(seq))
    return (every.join(sequences, ["sample_id", "chrom", "window_pos_1"], "left")
            .select("sample_id", "chrom", "window_pos_1", F.posexplode(lines).alias("line", "value")))
