"""Stored tables hold the rows they were given, and a rerun adds none."""

from __future__ import annotations

from sitesift.jobs import writers
from sitesift.storage import complete_writes, stored


def test_sites_and_alignments_come_back_once(spark, tmp_path):
    sites = [("target", "c1", p) for p in range(50)] + [("control", "c2", 3), ("control", "c1", None)]
    aln = [("01", "c1", p, f"r{p}", 0) for p in range(50)] + [("L2", None, 0, "u", 4)]
    for write, rows, schema in [
            (writers.write_sites, sites, "cohort string, chrom string, pos long"),
            (writers.write_alignments, aln, "sample_id string, chrom string, pos long, read_id string, flag int")]:
        df = spark.createDataFrame(rows, schema)
        for _ in range(2):
            got = write(df, str(tmp_path / write.__name__))
            assert sorted(map(str, got.collect())) == sorted(map(str, df.collect()))


def test_complete_lanes_are_not_written_again(spark, tmp_path):
    rows = [("L1", lane, f"r{k}", mate) for lane in ("01", "b") for k in range(20) for mate in (1, 2)]
    reads = spark.createDataFrame(rows, "sample_id string, fastq_id string, read_name string, mate int")
    out = str(tmp_path)
    assert writers.write_reads(reads.where("fastq_id = '01'"), out).count() == 40
    for _ in range(2):
        assert sorted(map(tuple, writers.write_reads(reads, out).collect())) == sorted(rows)
        assert len(complete_writes(spark, f"{out}/reads")) == 2


def test_what_a_stopped_run_left_is_ignored(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(5).write.parquet(f"{path}/write=stopped")
    (tmp_path / "t" / "write=stopped" / "_SUCCESS").unlink()
    assert stored(spark, path, lambda: spark.range(3)).count() == 3
    assert stored(spark, path, lambda: 1 / 0).count() == 3
