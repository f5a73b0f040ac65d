"""The sample sheet: libraries, individuals and their library-size ratios.

The sheet is a small, fixed-size table (one row per lane file). Operators here
keep it as a DataFrame; ``Cohort`` collects the per-individual summary to the
driver, which is the only place the library pulls rows back, because literal
lists of a few dozen ids let the per-site operators work without joins.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesift.functions.columns import ieee_divide, normalize_id

#: Upper bound on sheet rows the driver will collect. A cohort sheet has one
#: row per lane file; anything larger is not a sample sheet.
MAX_SHEET_ROWS = 100_000


def normalize_sheet(sheet: DataFrame) -> DataFrame:
    """Sheet rows with ids spelled as in the genotype tables (spaces → '_'), case kept."""
    return (sheet
            .withColumn("individual_id", normalize_id("individual_id"))
            .withColumn("sample_id", normalize_id("sample_id")))


def libraries(sheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One validated row per library, and the rejected libraries with a reason.

    Rows group by normalized ``sample_id``. A library is rejected when its rows
    disagree on individual or role, or a row lacks fastq_id, fq1 or fq2. Lane
    rows repeat the library size, so the largest value is taken, never a sum.
    """
    s = normalize_sheet(sheet)
    grouped = (s.groupBy("sample_id").agg(
        F.count_distinct("individual_id").alias("_n_ind"),
        F.count_distinct("targetlib").alias("_n_role"),
        F.count_if(F.col("fastq_id").isNull() | F.col("fq1").isNull() | F.col("fq2").isNull()).alias("_n_missing"),
        F.count_if(F.col("individual_id").isNull() | F.col("targetlib").isNull()).alias("_n_null_key"),
        F.max("individual_id").alias("individual_id"),
        F.max(F.col("targetlib").cast("int")).cast("boolean").alias("targetlib"),
        F.count("*").cast("int").alias("n_lanes"),
        F.sort_array(F.collect_list("fastq_id")).alias("fastq_ids"),
        F.max("bam").alias("bam"),
        F.max(F.when(~F.isnan("library_size"), F.col("library_size"))).alias("library_size"),
    ))
    reason = (F.when(F.col("_n_ind") > 1, F.lit("rows disagree on individual_id"))
              .when(F.col("_n_role") > 1, F.lit("rows disagree on targetlib"))
              .when(F.col("_n_null_key") > 0, F.lit("row lacks individual_id or targetlib"))
              .when(F.col("_n_missing") > 0, F.lit("row lacks fastq_id, fq1 or fq2")))
    grouped = grouped.withColumn("reason", reason)
    rejected = grouped.filter(F.col("reason").isNotNull()).select("sample_id", "reason")
    accepted = grouped.filter(F.col("reason").isNull())
    roles = accepted.groupBy("individual_id").agg(F.count_distinct("targetlib").alias("_n_roles"))
    # One row per individual of the sheet.
    accepted = (accepted.join(F.broadcast(roles), "individual_id", "left")
                .withColumn("paired", F.col("_n_roles") == 2)
                .select("sample_id", "individual_id", "targetlib", "n_lanes", "fastq_ids", "bam",
                        "library_size", "paired"))
    return accepted, rejected


def unpaired_individuals(accepted: DataFrame) -> DataFrame:
    """Individuals lacking an accepted control or target library, with what is missing."""
    return (accepted.groupBy("individual_id").agg(
        F.max(F.col("targetlib").cast("int")).alias("_t"),
        F.min(F.col("targetlib").cast("int")).alias("_c"))
        .filter((F.col("_t") == 0) | (F.col("_c") == 1))
        .select("individual_id",
                F.when(F.col("_t") == 0, F.lit("target")).otherwise(F.lit("control")).alias("missing_role")))


def library_sizes(sheet: DataFrame, fraction: float = 0.0) -> DataFrame:
    """Approximate-mode ratio per individual: target size × (1 − fraction) / control size.

    One row per individual of the sheet. A library's size is the largest
    non-null value over its lane rows; a missing library or size gives NULL.
    """
    s = normalize_sheet(sheet)
    size = F.when(~F.isnan("library_size"), F.col("library_size"))
    per_ind = s.groupBy("individual_id").agg(
        F.max(F.when(F.col("targetlib"), size)).alias("target_size"),
        F.max(F.when(~F.col("targetlib"), size)).alias("control_size"))
    return per_ind.select(
        "individual_id", "target_size", "control_size",
        ieee_divide(F.col("target_size") * F.lit(1.0 - fraction), F.col("control_size")).alias("ratio"))


def library_ids(sheet: DataFrame) -> DataFrame:
    """Distinct libraries of the sheet: sample_id, individual_id, targetlib."""
    return (normalize_sheet(sheet).groupBy("sample_id")
            .agg(F.first("individual_id").alias("individual_id"),
                 F.max(F.col("targetlib").cast("int")).cast("boolean").alias("targetlib")))


@dataclass(frozen=True)
class Individual:
    individual_id: str
    target_sample: str | None
    control_sample: str | None
    ratio: float | None = None


@dataclass(frozen=True)
class Cohort:
    """Per-individual library ids of a sheet, held on the driver (a few dozen rows)."""

    individuals: tuple[Individual, ...]
    libraries: tuple[str, ...]

    @property
    def with_target(self) -> tuple[Individual, ...]:
        return tuple(i for i in self.individuals if i.target_sample is not None)

    def target_sample_to_individual(self) -> dict[str, str]:
        return {i.target_sample: i.individual_id for i in self.with_target}

    def control_sample_to_individual(self) -> dict[str, str]:
        return {i.control_sample: i.individual_id for i in self.individuals if i.control_sample is not None}

    def with_ratios(self, ratios: dict[str, float | None]) -> "Cohort":
        return Cohort(tuple(Individual(i.individual_id, i.target_sample, i.control_sample,
                                       ratios.get(i.individual_id)) for i in self.individuals),
                      self.libraries)


def collect_sheet(df: DataFrame, what: str) -> list:
    """Collect a table with at most a row per library or individual; a larger one is an error, never cut."""
    rows = df.limit(MAX_SHEET_ROWS + 1).collect()
    if len(rows) > MAX_SHEET_ROWS:
        raise ValueError(f"more than {MAX_SHEET_ROWS} {what}")
    return rows


def collect_cohort(sheet: DataFrame) -> Cohort:
    """Collect library ids per individual; refuses anything that is not sheet-sized."""
    libs = library_ids(sheet)
    rows = collect_sheet(libs, "libraries in the sample sheet")
    by_ind: dict[str, dict[str, str]] = {}
    for r in sorted(rows, key=lambda r: r["sample_id"]):
        slot = by_ind.setdefault(r["individual_id"], {})
        role = "target" if r["targetlib"] else "control"
        if slot.setdefault(role, r["sample_id"]) != r["sample_id"]:
            raise ValueError(f"individual {r['individual_id']} has two {role} libraries: "
                             f"{slot[role]} and {r['sample_id']}")
    individuals = tuple(Individual(ind, v.get("target"), v.get("control"))
                        for ind, v in sorted(by_ind.items()))
    return Cohort(individuals, tuple(sorted(r["sample_id"] for r in rows)))


def collect_ratios(ratios: DataFrame) -> dict[str, float | None]:
    """Per-individual ratios (one row per sheet individual) as a driver-side dict."""
    rows = ratios.select("individual_id", "ratio").limit(MAX_SHEET_ROWS + 1).collect()
    if len(rows) > MAX_SHEET_ROWS:
        raise ValueError("ratio table is larger than a sample sheet")
    out: dict[str, float | None] = {}
    for r in rows:
        v = r["ratio"]
        out[r["individual_id"]] = None if v is None else float(v)
    return out


def ratio_literal(value: float | None):
    """A Spark literal for a ratio that keeps NaN and infinities."""
    if value is None:
        return F.lit(None).cast("double")
    if math.isnan(value):
        return F.lit(float("nan"))
    return F.lit(float(value))


def select_libraries(df: DataFrame, sheet: DataFrame, role: str = "all") -> DataFrame:
    """Rows of ``df`` (keyed by sample_id) whose library is a control, target or any sheet library.

    A semi join against the sheet's libraries, which are one row each and broadcast.
    """
    libs = library_ids(sheet)
    if role == "target":
        libs = libs.filter(F.col("targetlib"))
    elif role == "control":
        libs = libs.filter(~F.col("targetlib"))
    elif role != "all":
        raise ValueError(f"role must be 'target', 'control' or 'all', not {role!r}")
    return df.join(F.broadcast(libs.select("sample_id")), "sample_id", "left_semi")


def rename_samples(records: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Relabel each call's sample with sheet ids (names missing from ``mapping`` stay as they are)."""
    if not mapping:
        return records
    m = F.create_map(*[x for k, v in sorted(mapping.items()) for x in (F.lit(k), F.lit(v))])
    return records.withColumn("calls", F.transform(
        "calls", lambda c: c.withField("sample", F.coalesce(F.try_element_at(m, c["sample"]), c["sample"]))))
