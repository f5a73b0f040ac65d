"""Readers for the cohort's working tables, each with an explicit schema.

Every table is a Parquet dataset ``<data_dir>/<name>.parquet``. Reading with a
declared schema keeps empty shards and evolving files from changing types, and
lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CALL = T.StructType([
    T.StructField("sample", T.StringType()),
    T.StructField("gt", T.StringType()),
    T.StructField("dp", T.IntegerType()),
    T.StructField("gq", T.IntegerType()),
    T.StructField("pl", T.ArrayType(T.IntegerType())),
])

SCHEMAS: dict[str, T.StructType] = {
    "sample_sheet": T.StructType([
        T.StructField("fastq_id", T.StringType()),
        T.StructField("targetlib", T.BooleanType()),
        T.StructField("individual_id", T.StringType()),
        T.StructField("sample_id", T.StringType()),
        T.StructField("fq1", T.StringType()),
        T.StructField("fq2", T.StringType()),
        T.StructField("bam", T.StringType()),
        T.StructField("library_size", T.DoubleType()),
    ]),
    "populations": T.StructType([
        T.StructField("sample_id", T.StringType()),
        T.StructField("pop", T.StringType()),
    ]),
    "adapters": T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("seq", T.StringType()),
    ]),
    "bed_regions": T.StructType([
        T.StructField("chrom", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]),
    "genome_tiles": T.StructType([
        T.StructField("chrom", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("seq", T.StringType()),
    ]),
    "fastq_reads": T.StructType([
        T.StructField("fastq_id", T.StringType()),
        T.StructField("read_name", T.StringType()),
        T.StructField("mate", T.ByteType()),
        T.StructField("seq", T.StringType()),
        T.StructField("qual", T.StringType()),
    ]),
    "alignments": T.StructType([
        T.StructField("sample_id", T.StringType()),
        T.StructField("read_id", T.StringType()),
        T.StructField("flag", T.IntegerType()),
        T.StructField("chrom", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("mapq", T.IntegerType()),
        T.StructField("cigar", T.StringType()),
        T.StructField("mate_chrom", T.StringType()),
        T.StructField("mate_pos", T.LongType()),
        T.StructField("tlen", T.LongType()),
        T.StructField("seq", T.StringType()),
        T.StructField("qual", T.StringType()),
    ]),
    "target_calls": T.StructType([
        T.StructField("chrom", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("ref", T.StringType()),
        T.StructField("alt", T.StringType()),
        T.StructField("qual", T.DoubleType()),
        T.StructField("info", T.StringType()),
        T.StructField("calls", T.ArrayType(CALL)),
    ]),
}
SCHEMAS["control_calls"] = SCHEMAS["target_calls"]
SCHEMAS["panel_reads"] = SCHEMAS["degraded_reads"] = SCHEMAS["fastq_reads"]
SCHEMAS["panel_alignments"] = SCHEMAS["alignments"]
SCHEMAS["long_reads"] = T.StructType([f for f in SCHEMAS["fastq_reads"] if f.name != "mate"])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one working table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).alignments``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
