"""BAM files: round trips at every range size, the published layout, and damaged files."""

from __future__ import annotations

import gzip
import random
import struct
import zlib

import pytest

from sitesift.sources.bam import END_BLOCK, DamagedBam, fits_bam, read_bam, write_bam
from sitesift.sources.tables import SCHEMAS


def made_up_rows(n: int, seed: int = 3) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for k in range(n):
        size = rng.choice([0, 1, 30, 151, 151, 4000])
        seq = "".join(rng.choices("ACGTN", k=size)) or "*"
        qual = "*" if seq == "*" or k % 7 == 0 else "".join(chr(rng.randint(43, 126)) for _ in seq)
        mapped = seq != "*" and k % 5 != 0
        rows.append((f"s {k % 2}", f"read:{k}", rng.randint(0, 4095), rng.choice(["c1", "c2"]) if mapped else None,
                     rng.randint(1, 10**6) if mapped else 0, rng.randint(0, 255), f"{size}M" if mapped else "*",
                     rng.choice(["c1", "c3", None]), rng.randint(0, 10**6), rng.randint(-900, 900), seq, qual))
    return rows


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["alignments"])


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    return write_bam(table(spark, made_up_rows(900)), str(tmp_path_factory.mktemp("bam")))


def test_rows_return_whatever_the_ranges(spark, files):
    assert len(files) == 2
    expected = sorted(made_up_rows(900), key=str)
    for size in (1 << 26, 100_000, 9_000):
        assert collected(read_bam(spark, files, size)) == expected


def test_files_are_sorted_and_plain_gzip(files):
    for path in files:
        data = gzip.open(path).read()
        at = 8 + struct.unpack_from("<I", data, 4)[0]
        assert data[:4] == b"BAM\1" and b"SO:coordinate" in data[:at]
        contigs, at = struct.unpack_from("<I", data, at)[0], at + 4
        for _ in range(contigs):
            at += 8 + struct.unpack_from("<I", data, at)[0]
        places = []
        while at < len(data):
            size, contig, pos = struct.unpack_from("<Iii", data, at)
            places.append((contig if contig >= 0 else contigs, pos))
            at += 4 + size
        assert len(places) == 450 and places == sorted(places)


def block(content: bytes) -> bytes:
    """A compressed block with a further field before the one that holds its size."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    packed = packer.compress(content) + packer.flush()
    extra = b"XY\x03\x00abc" + b"BC\x02\x00"
    size = 12 + len(extra) + 2 + len(packed) + 8
    return (b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", len(extra) + 2) + extra + struct.pack("<H", size - 1)
            + packed + struct.pack("<II", zlib.crc32(content), len(content)))


def test_file_written_by_hand(spark, tmp_path):
    """Tiny blocks cut records anywhere; two samples in one file; tags of all kinds; a long CIGAR in its tag."""
    text = b"@HD\tVN:1.6\n@RG\tID:g1\tSM:first\n@RG\tID:g2\tSM:second\n"
    head = b"BAM\1" + struct.pack("<I", len(text)) + text + struct.pack("<II", 1, 3) + b"c1\0" + struct.pack("<I", 5000)

    def record(name, cigar, tags):
        body = name + b"\0" + cigar + bytes([0x12, 0x4F, 0x80]) + bytes([0, 30, 93, 1, 2]) + tags
        return struct.pack("<iiiBBHHHiiii", 32 + len(body), 0, 99, len(name) + 1, 60, 4681, len(cigar) // 4, 99, 5, 0, 199, 105) + body
    tags = b"NMC\x05" + b"MDZ5\0" + b"ZBBs" + struct.pack("<Ihh", 2, -1, 7) + b"ASi" + struct.pack("<i", 9)
    plain, long = struct.pack("<I", 5 << 4), struct.pack("<II", 5 << 4 | 4, 6 << 4 | 3)
    data = head + (record(b"a", plain, tags + b"RGZg1\0") + record(
        b"b", long, tags + b"CGBI" + struct.pack("<IIII", 3, 2 << 4, 1 << 4 | 2, 3 << 4) + b"RGZg2\0")) * 40
    path = tmp_path / "hand.bam"
    path.write_bytes(b"".join(block(data[k:k + 61]) for k in range(0, len(data), 61)) + block(b"") + END_BLOCK)
    ends = (99, "c1", 100, 60), ("c1", 200, 105, "ACGNT", "!?~\"#")
    first = ("first", "a", *ends[0], "5M", *ends[1])
    second = ("second", "b", *ends[0], "2M1D3M", *ends[1])
    for size in (1 << 20, 700):
        assert collected(read_bam(spark, [str(path)], size)) == [first] * 40 + [second] * 40


def test_damaged_files_are_named(spark, files, tmp_path):
    data = open(files[0], "rb").read()
    for name, content in {"cut.bam": data[:len(data) // 2], "empty.bam": b"", "text.bam": block(b"hello") + END_BLOCK}.items():
        (tmp_path / name).write_bytes(content)
    with pytest.raises(DamagedBam) as error:
        read_bam(spark, [files[1], *(str(tmp_path / n) for n in ("cut.bam", "empty.bam", "text.bam"))])
    assert all(n in str(error.value) for n in ("cut.bam", "empty.bam", "text.bam")) and files[1] not in str(error.value)
    middle = len(data) // 2
    (tmp_path / "flipped.bam").write_bytes(data[:middle] + bytes([data[middle] ^ 1]) + data[middle + 1:])
    with pytest.raises(Exception, match="flipped.bam"):
        read_bam(spark, [str(tmp_path / "flipped.bam")]).collect()


def test_rows_that_do_not_fit(spark):
    good = made_up_rows(4)[3]
    changes = [{0: None}, {1: "a b"}, {2: 70000}, {4: -1}, {6: "5Q"}, {9: 2**31}, {10: "AC.T"}, {11: "! "}, {10: None}]
    rows = [good] + [tuple(c.get(i, v) for i, v in enumerate(good)) for c in changes]
    df = table(spark, rows)
    assert [tuple(r) for r in df.where(fits_bam(df)).collect()] == [good]


def test_no_rows(spark, tmp_path):
    assert write_bam(table(spark, []), str(tmp_path)) == []
    assert read_bam(spark, []).count() == 0
