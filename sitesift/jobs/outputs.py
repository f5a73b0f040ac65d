"""Exports of the filtered product: an ordered VCF and wide per-site matrices.

The export jobs write text files and return their rows (ordered VCF body lines,
the wide mismap matrix).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesift.jobs.sites import analysis
from sitesift.operators.mismap import mmmct_column
from sitesift.operators.ranking import global_rank
from sitesift.operators.samples import collect_sheet
from sitesift.operators.sites import call_samples
from sitesift.plans.paralog import ParalogAnalysis
from sitesift.session import materialize
from sitesift.storage import fresh_folder

#: Header lines declaring the fields the filter adds to a VCF.
ANNOTATION_HEADER = [
    '##INFO=<ID=MMMCT,Number=1,Type=Float,Description="Mean over individuals of the mismapping rate of control reads">',
    '##INFO=<ID=NDP,Number=1,Type=Integer,Description="Number of individuals whose depth lies in their single-copy range">',
    '##FORMAT=<ID=MMCT,Number=1,Type=Float,Description="Mismapping rate of control reads of this individual">',
]


def six_places(value: Column | str) -> Column:
    """A number with six decimals and no thousands separators."""
    return F.translate(F.format_number(value, 6), ",", "")


def vcf_lines(a: ParalogAnalysis) -> tuple[list[str], DataFrame]:
    """Header lines and the ranked body lines of the filtered, annotated VCF. Samples stand in name order."""
    kept = a.filtered().select("chrom", "pos", "mmmct", "ndp")
    calls = a.filtered_calls()
    body = kept.join(calls, ["chrom", "pos"]).join(
        a.target_site_mm().select("chrom", "pos", "ref", "alt", "qual", "info"), ["chrom", "pos"])
    # Records may list their calls in different orders, so columns look theirs up by name.
    names = sorted(r[0] for r in collect_sheet(call_samples(a.target_calls), "sample names"))

    def column(name: Column) -> Column:
        c = F.try_element_at(F.filter("calls", lambda c: c["call"]["sample"] == name), F.lit(1))
        return F.concat_ws(":", F.coalesce(c["call"]["gt"], F.lit("./.")), F.coalesce(c["call"]["dp"].cast("string"), F.lit(".")),
                           F.coalesce(six_places(c["mmct"]), F.lit(".")))

    fmt = F.transform(F.array(*[F.lit(n) for n in names]).cast("array<string>"), column)
    line = F.concat_ws(
        "\t", "chrom", F.col("pos").cast("string"), F.lit("."), "ref", "alt",
        F.coalesce(F.col("qual").cast("string"), F.lit(".")), F.lit("PASS"),
        F.concat_ws(";", "info", F.concat(F.lit("MMMCT="), six_places("mmmct")),
                    F.concat(F.lit("NDP="), F.col("ndp").cast("string"))),
        F.lit("GT:DP:MMCT"), F.array_join(fmt, "\t"))
    header = ["##fileformat=VCFv4.2", *ANNOTATION_HEADER,
              "\t".join(["#CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO", "FORMAT", *names])]
    ranked = global_rank(body.select("chrom", "pos", line.alias("line")), order=["chrom", "pos"])

    return header, ranked.select("rank", "chrom", "pos", "line")


def export_filtered_vcf(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Body lines of the filtered VCF, numbered in genome order. The file's parts are written to ``out_dir``."""
    header, body = vcf_lines(analysis(spark, data_dir))
    body = materialize(body, "vcf-lines")
    write_vcf(header, body, out_dir or fresh_folder(spark, "vcf"))
    return body


def write_vcf(header: list[str], body: DataFrame, out_dir: str) -> None:
    """Write a header part and gzip body parts in rank order under ``out_dir``, which must not hold them yet."""
    spark = body.sparkSession
    spark.createDataFrame([(h,) for h in header], "value string").coalesce(1) \
        .write.text(f"{out_dir.rstrip('/')}/header")
    (body.repartitionByRange("rank").sortWithinPartitions("rank").select(F.col("line").alias("value"))
     .write.option("compression", "gzip").text(f"{out_dir.rstrip('/')}/body"))


def site_matrices(a: ParalogAnalysis) -> dict[str, DataFrame]:
    """The mismap, depth and NDP tables in wide form: a column per individual or sample."""
    place = [F.col("chrom").alias("CHROM"), F.col("pos").alias("POS")]
    people = list(enumerate(a.cohort.with_target))
    mmct = [F.col("mm")[k]["mmct"].alias(i.individual_id) for k, i in people]
    depth = [F.col("mm")[k]["target_depth"].alias(i.target_sample) for k, i in people]
    return {"mismap": a.site_mm.select(*place, *mmct, mmmct_column().alias("mismapping_control_targetseq_mean")),
            "depth": a.target_site_mm().select(*place, *depth), "ndp": a.depth_pass_count()}


def export_site_matrices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The mismap matrix: one MMCT column per individual, then the mean.

    All three matrices are written to ``out_dir`` as tab-separated files in genome order.
    """
    matrices = site_matrices(analysis(spark, data_dir))
    out = (out_dir or fresh_folder(spark, "matrices")).rstrip("/")
    for name, matrix in matrices.items():
        key = matrix.columns[:2]
        (matrix.repartitionByRange(*key).sortWithinPartitions(*key).write.option("sep", "\t").option("header", True)
         .option("nullValue", "NA").csv(f"{out}/{name}"))
    return matrices["mismap"]
