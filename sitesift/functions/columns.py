"""Column expressions shared by the operators.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation on the executors; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ---------------------------------------------------------------- identifiers


def normalize_id(col: Column | str) -> Column:
    """Sample and individual ids as the genotype tables spell them: spaces become '_'."""
    return F.translate(_c(col), " ", "_")


def split_sample_id(col: Column | str) -> Column:
    """``<individual>-<tissue>`` → struct(individual_id, tissue_type), split at the last hyphen.

    Used only when no sample sheet is at hand; a name without a hyphen is all individual.
    """
    c = _c(col)
    has_hyphen = F.instr(c, "-") > 0
    return F.struct(
        F.when(has_hyphen, F.regexp_extract(c, r"^(.*)-[^-]*$", 1)).otherwise(c).alias("individual_id"),
        F.when(has_hyphen, F.regexp_extract(c, r"-([^-]*)$", 1)).alias("tissue_type"),
    )


# ----------------------------------------------------------------- arithmetic


def ieee_divide(a: Column | str, b: Column | str) -> Column:
    """Division with IEEE results for a zero divisor: x/0 = ±Infinity, 0/0 = NaN.

    NULL in either operand gives NULL. Spark's ANSI mode would raise instead.
    """
    a, b = _c(a).cast("double"), _c(b).cast("double")
    return (F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
            .when((b == 0) & ((a == 0) | F.isnan(a)), F.lit(float("nan")))
            .when((b == 0) & (a > 0), F.lit(float("inf")))
            .when(b == 0, F.lit(float("-inf")))
            .otherwise(a / b))


def is_finite(col: Column | str) -> Column:
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


# ----------------------------------------------------------------- VCF fields


def info_entries(info: Column | str) -> Column:
    return F.split(_c(info), ";")


def info_has_flag(info: Column | str, flag: str) -> Column:
    """True when the ';'-separated INFO string holds the bare entry ``flag``."""
    return F.array_contains(info_entries(info), flag)


def info_value(info: Column | str, key: str) -> Column:
    """String value of ``key=`` in an INFO string; NULL when the key is absent."""
    found = F.regexp_extract(F.concat(F.lit(";"), _c(info)), f";{key}=([^;]*)", 1)
    has = F.concat(F.lit(";"), _c(info)).rlike(f";{key}=")
    return F.when(has, found)


def info_int(info: Column | str, key: str) -> Column:
    return info_value(info, key).try_cast("int")


def info_double(info: Column | str, key: str) -> Column:
    return info_value(info, key).try_cast("double")


def alt_alleles(alt: Column | str) -> Column:
    """Listed alternate alleles: empty for '.', else the ','-separated entries."""
    a = _c(alt)
    return F.when(a == ".", F.array().cast("array<string>")).otherwise(F.split(a, ","))


def gt_alleles(gt: Column) -> Column:
    """Allele indices of a genotype string; '.' gives a NULL element."""
    return F.transform(F.split(gt, "[/|]"),
                       lambda x: F.when(x == ".", F.lit(None).cast("int")).otherwise(x.try_cast("int")))


def gt_called(gt: Column) -> Column:
    """True when no allele of the genotype is missing."""
    return ~F.exists(F.split(gt, "[/|]"), lambda x: x == ".")


def called_alleles(calls: Column | str) -> Column:
    """All non-missing allele indices over every call of a record, flattened."""
    return F.filter(F.flatten(F.transform(_c(calls), lambda c: gt_alleles(c["gt"]))),
                    lambda a: a.isNotNull())


# ---------------------------------------------------------------------- CIGAR

REF_OPS = "MDN=X"
QUERY_OPS = "MIS=X"
PLACING_OPS = "M=X"


def cigar_ops(cigar: Column | str) -> Column:
    """array<struct<n:int, op:string>> of a CIGAR string; empty for '*' or NULL."""
    c = _c(cigar)
    lens = F.regexp_extract_all(c, F.lit(r"(\d+)[MIDNSHP=X]"), 1)
    ops = F.regexp_extract_all(c, F.lit(r"\d+([MIDNSHP=X])"), 1)
    zipped = F.arrays_zip(lens.alias("n"), ops.alias("op"))
    return F.transform(zipped, lambda z: F.struct(z["n"].cast("int").alias("n"), z["op"].alias("op")))


def _sum_ops(cigar: Column | str, consuming: str) -> Column:
    return F.aggregate(cigar_ops(cigar), F.lit(0).cast("bigint"),
                       lambda acc, o: acc + F.when(F.lit(consuming).contains(o["op"]), o["n"]).otherwise(0))


def ref_span(cigar: Column | str) -> Column:
    """Reference bases covered: summed lengths of M, D, N, = and X."""
    return _sum_ops(cigar, REF_OPS)


def query_length(cigar: Column | str) -> Column:
    """Read bases described: summed lengths of M, I, S, = and X."""
    return _sum_ops(cigar, QUERY_OPS)


def placing_blocks(cigar: Column | str) -> Column:
    """Blocks where read bases sit on reference bases (M, = and X).

    array<struct<ref_off:bigint, read_off:int, n:int>>: ``ref_off`` is the
    0-based offset from the alignment position, ``read_off`` the 0-based offset
    into the stored read sequence (soft clips count, hard clips don't).
    """
    block_t = "array<struct<ref_off:bigint,read_off:int,n:int>>"
    init = F.struct(F.lit(0).cast("bigint").alias("ref"), F.lit(0).alias("rd"),
                    F.array().cast(block_t).alias("blocks"))

    def step(acc, o):
        op, n = o["op"], o["n"]
        places = F.lit(PLACING_OPS).contains(op)
        blocks = F.when(places, F.array_append(acc["blocks"], F.struct(
            acc["ref"].alias("ref_off"), acc["rd"].alias("read_off"), n.alias("n")))).otherwise(acc["blocks"])
        return F.struct(
            (acc["ref"] + F.when(F.lit(REF_OPS).contains(op), n).otherwise(0)).alias("ref"),
            (acc["rd"] + F.when(F.lit(QUERY_OPS).contains(op), n).otherwise(0)).alias("rd"),
            blocks.alias("blocks"))

    return F.aggregate(cigar_ops(cigar), init, step)["blocks"]


# ---------------------------------------------------------------------- flags


def flag_set(flag: Column | str, bits: int) -> Column:
    return (_c(flag).bitwiseAND(F.lit(bits)) != 0)


def flag_clear(flag: Column | str, bits: int) -> Column:
    return (_c(flag).bitwiseAND(F.lit(bits)) == 0)


def phred_scores(qual: Column | str) -> Column:
    """Base qualities of a Phred+33 string as array<int>."""
    return F.transform(F.split(_c(qual), ""), lambda ch: F.ascii(ch) - 33)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
