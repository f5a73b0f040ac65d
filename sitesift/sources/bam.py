"""BAM files: read in ranges by many tasks, and written one file per library.

A BAM file is a chain of records in a chain of compressed blocks, and neither
chain can be entered from the middle by an index alone. A task therefore looks
for the first whole block in its range of bytes, and in it for the first place
from which records follow each other properly. It finds the start of the next
range in the same way and must arrive exactly there; if not, or if a checksum
is wrong, the file is named as damaged. Files are opened with pyarrow, which
knows local paths and the usual remote ones.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesift.functions.arrow_rows import batches_of, rows_of
from sitesift.functions.columns import ref_span
from sitesift.session import materialize, ship_package
from sitesift.sources.tables import SCHEMAS

#: The empty block that ends every complete file.
END_BLOCK = bytes.fromhex("1f8b08040000000000ff0600424302001b0003000000000000000000")
BLOCK_START = b"\x1f\x8b\x08\x04"
#: Bytes of content in a written block; the format allows 65,536 with the compressed size.
BLOCK_CONTENT = 65_280
RANGE = 64 << 20
#: Size after itself, contig, position, name length, mapq, bin, CIGAR operations, flag, bases, mate's contig and position, tlen.
RECORD = struct.Struct("<iiiBBHHHiiii")
#: Codes of CIGAR operations and of bases, in the format's order.
OPERATIONS, BASES = "MIDNSHP=X", "=ACMGRSVTWYHKDBN"
HEX = "0123456789abcdef"
HEX_TO_BASE, BASE_TO_HEX = str.maketrans(HEX, BASES), str.maketrans(BASES, HEX)
QUAL_TO_TEXT = bytes((i + 33) % 256 for i in range(256))
TEXT_TO_QUAL = bytes((i - 33) % 256 for i in range(256))
#: Bytes of a tag's value by type.
TAG_BYTES = dict(A=1, c=1, C=1, s=2, S=2, i=4, I=4, f=4)
ROW = pa.schema([("sample_id", pa.string()), ("read_id", pa.string()), ("flag", pa.int32()), ("chrom", pa.string()),
                 ("pos", pa.int64()), ("mapq", pa.int32()), ("cigar", pa.string()), ("mate_chrom", pa.string()),
                 ("mate_pos", pa.int64()), ("tlen", pa.int64()), ("seq", pa.string()), ("qual", pa.string())])


class DamagedBam(ValueError):
    """A file that is truncated, or breaks the format."""


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if re.match(r"\w+:/", path) else (fs.LocalFileSystem(), path)


# ------------------------------------------------------------------ reading

def _block_size(head: bytes) -> int | None:
    """The size of the block that starts with ``head``, from its BC field."""
    if len(head) < 18 or not head.startswith(BLOCK_START):
        return None
    at, end = 12, 12 + int.from_bytes(head[10:12], "little")
    while at + 4 <= min(end, len(head)):
        length = int.from_bytes(head[at + 2:at + 4], "little")
        if head[at:at + 2] == b"BC" and length == 2:
            return int.from_bytes(head[at + 4:at + 6], "little") + 1
        at += 4 + length
    return None


def _content(block: bytes) -> bytes | None:
    """What a block holds, or None if it isn't a whole, sound block."""
    try:
        data = zlib.decompress(block[12 + int.from_bytes(block[10:12], "little"):-8], -15)
    except zlib.error:
        return None
    return data if struct.pack("<II", zlib.crc32(data), len(data)) == block[-8:] else None


def _tag(data: bytes, at: int, end: int, wanted: bytes) -> bytes | None:
    """The raw value of an optional tag between ``at`` and ``end``; arrays without their type and length."""
    while at + 3 <= end:
        name, kind, at = data[at:at + 2], chr(data[at + 2]), at + 3
        if kind in "ZH":
            until = data.index(0, at) + 1
        elif kind == "B":
            until = at + 5 + TAG_BYTES[chr(data[at])] * int.from_bytes(data[at + 1:at + 5], "little")
            at += 5
        else:
            until = at + TAG_BYTES[kind]
        if name == wanted:
            return data[at:until]
        at = until
    return None


@lru_cache(maxsize=100_000)
def _cigar_text(packed: bytes) -> str:
    return "".join(f"{x >> 4}{OPERATIONS[x & 15]}" for (x,) in struct.iter_unpack("<I", packed)) or "*"


class _Stream:
    """The contents of successive blocks as one run of bytes; ``at`` is the place in ``data``."""

    def __init__(self, blocks: Iterator[tuple[int, bytes]], stop: tuple[int, int] | None = None):
        self.blocks, self.stop = blocks, stop
        self.data, self.at = b"", 0
        #: Bytes before ``data``, and where ``stop`` (a block and a place in it) lies once it is read.
        self.before, self.end = 0, None

    def has(self, n: int) -> bool:
        """Whether ``n`` more bytes follow; reads them."""
        parts, have = [self.data[self.at:]], len(self.data) - self.at
        if have >= n:
            return True
        self.before, self.at = self.before + self.at, 0
        while have < n:
            offset, part = next(self.blocks, (None, b""))
            if offset is None:
                break
            if self.stop and offset == self.stop[0]:
                self.end = self.before + have + self.stop[1]
            parts.append(part)
            have += len(part)
        self.data = b"".join(parts)
        return have >= n


class _File:
    """An open BAM file with its contigs and samples."""

    def __init__(self, path: str):
        self.path = path
        system, name = _open(path)
        self.file = system.open_input_file(name)
        self.size = self.file.size()
        if self.size < len(END_BLOCK) or self.file.read_at(len(END_BLOCK), self.size - len(END_BLOCK)) != END_BLOCK:
            raise self.damaged("truncated, as the end mark is missing")
        stream = _Stream(self.blocks(0))
        if self._take(stream, 4) != b"BAM\1":
            raise self.damaged("not a BAM file")
        text = self._take(stream, self._number(stream)).rstrip(b"\0").decode()
        self.contigs = []
        for _ in range(self._number(stream)):
            self.contigs.append(self._take(stream, self._number(stream))[:-1].decode())
            self._number(stream)
        self.header_bytes = stream.before + stream.at
        groups = [dict(f.split(":", 1) for f in line.split("\t")[1:] if ":" in f)
                  for line in text.splitlines() if line.startswith("@RG\t")]
        self.sample_of = {g.get("ID"): g.get("SM") for g in groups}

    def damaged(self, why: str) -> DamagedBam:
        return DamagedBam(f"{self.path}: {why}")

    def _take(self, stream: _Stream, n: int) -> bytes:
        if n < 0 or not stream.has(n):
            raise self.damaged("ends within its header")
        stream.at += n
        return stream.data[stream.at - n:stream.at]

    def _number(self, stream: _Stream) -> int:
        return int.from_bytes(self._take(stream, 4), "little", signed=True)

    def blocks(self, at: int) -> Iterator[tuple[int, bytes]]:
        """Offset and content of each block from the one at ``at`` on."""
        held, start = b"", at
        while at < self.size:
            if start + len(held) < min(self.size, at + (1 << 16)):
                held, start = self.file.read_at(min(1 << 20, self.size - at), at), at
            size = _block_size(held[at - start:at - start + (1 << 16)])
            data = _content(held[at - start:at - start + size]) if size else None
            if data is None:
                raise self.damaged(f"no sound block at byte {at}")
            yield at, data
            at += size

    def _follows(self, data: bytes, at: int, complete: bool) -> bool | None:
        """Whether proper records follow each other from ``at`` on; None if ``data`` is too short to tell."""
        for _ in range(3):
            if complete and at == len(data):
                return True
            if at + RECORD.size > len(data):
                return False if complete else None
            size, contig, pos, name, _, _, operations, _, bases, mate, mate_pos, _ = RECORD.unpack_from(data, at)
            if not (-1 <= contig < len(self.contigs) and -1 <= mate < len(self.contigs) and pos >= -1 and mate_pos >= -1
                    and name > 0 and bases >= 0 and size >= 32 + name + 4 * operations + (bases + 1) // 2 + bases):
                return False
            text = data[at + RECORD.size:at + RECORD.size + name]
            if len(text) == name and not (text[-1] == 0 and re.fullmatch(rb"[!-~]*", text[:-1])):
                return False
            at += 4 + size
            if at > len(data):
                return False if complete else None
        return True

    def first_record(self, at: int) -> tuple[int, int] | None:
        """Block, and place in it, of the first record in the blocks that start at byte ``at`` or later."""
        near = self.file.read_at(min(1 << 17, max(0, self.size - at)), at)
        found = near.find(BLOCK_START)
        while found >= 0 and not ((size := _block_size(near[found:])) and _content(near[found:found + size]) is not None):
            found = near.find(BLOCK_START, found + 1)
        if found < 0:
            return None
        data, starts, place = b"", [], 0
        blocks = self.blocks(at + found)
        complete = False
        while not complete:
            offset, part = next(blocks, (None, b""))
            complete = offset is None
            starts.append((len(data), offset))
            data += part
            while place < len(data) and (follows := self._follows(data, place, complete)) is not None:
                if follows:
                    begin, block = max(s for s in starts if s[0] <= place and s[1] is not None)
                    return block, place - begin
                place += 1
        return None

    def records(self, at: int, length: int) -> Iterator[tuple]:
        """The rows whose records start in the ``length`` bytes from ``at`` on."""
        start = self.first_record(at) if at else (0, self.header_bytes)
        stop = self.first_record(at + length) if at + length < self.size else None
        if start is None or start == stop:
            return
        stream = _Stream(self.blocks(start[0]), stop)
        stream.has(start[1])
        stream.at = start[1]
        samples = set(self.sample_of.values())
        sample = samples.pop() if len(samples) == 1 else None
        contigs = [*self.contigs, None]
        while True:
            more = stream.has(4)
            if stream.end is not None and stream.before + stream.at >= stream.end:
                if stream.before + stream.at > stream.end:
                    raise self.damaged(f"records don't meet near byte {stop[0]}")
                return
            if not more and stream.at == len(stream.data):
                return
            if not more or not stream.has(4 + int.from_bytes(stream.data[stream.at:stream.at + 4], "little")):
                raise self.damaged("ends within a record")
            data, begin = stream.data, stream.at
            size, contig, pos, name, mapq, _, operations, flag, bases, mate, mate_pos, tlen = RECORD.unpack_from(data, begin)
            cigar_at = begin + RECORD.size + name
            seq_at = cigar_at + 4 * operations
            qual_at = seq_at + (bases + 1) // 2
            end = begin + 4 + size
            if qual_at + bases > end or max(contig, mate) >= len(self.contigs):
                raise self.damaged("a record breaks the format")
            cigar = data[cigar_at:seq_at]
            if operations == 2 and cigar[:4] == struct.pack("<I", bases << 4 | 4) and cigar[4] & 15 == 3:
                # More operations than the field can count stand in a tag.
                cigar = _tag(data, qual_at + bases, end, b"CG") or cigar
            own = sample
            if own is None and self.sample_of:
                group = _tag(data, qual_at + bases, end, b"RG")
                own = self.sample_of.get(group[:-1].decode()) if group else None
            qual = data[qual_at:qual_at + bases]
            yield (own, data[begin + RECORD.size:cigar_at - 1].decode("ascii"), flag, contigs[contig], pos + 1, mapq,
                   _cigar_text(cigar), contigs[mate], mate_pos + 1, tlen,
                   data[seq_at:qual_at].hex().translate(HEX_TO_BASE)[:bases] or "*",
                   "*" if not qual or qual[0] == 255 else qual.translate(QUAL_TO_TEXT).decode("ascii"))
            stream.at = end


def _problems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each file's size, or what is wrong with its header or end."""
    def rows() -> Iterator[tuple]:
        for (path,) in rows_of(batches):
            try:
                yield path, _File(path).size, None
            except DamagedBam as error:
                yield path, None, str(error)
    yield from batches_of(rows(), pa.schema([("path", pa.string()), ("size", pa.int64()), ("problem", pa.string())]))


def _read_ranges(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for path, at in rows_of(batches) for row in _File(path).records(at, length))
        yield from batches_of(rows, ROW)
    return run


def read_bam(spark: SparkSession, paths: list[str], range_bytes: int = RANGE) -> DataFrame:
    """The records of BAM files as an alignments table; tags are left out.

    sample_id is the sample of the record's read group. chrom and mate_chrom are
    null, positions 0, and cigar, seq and qual ``*`` where absent. Files that are
    truncated or have no proper header are named before anything is read; damage
    further inside stops the job that reads the rows, again with the file's name.
    """
    ship_package(spark)
    if not paths:
        return spark.createDataFrame([], SCHEMAS["alignments"])
    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(min(len(paths), 1000))
    files = materialize(files.mapInArrow(_problems, "path string, size long, problem string"), "bam-files")
    problems = [r.problem for r in files.where("problem is not null").orderBy("path").limit(100).collect()]
    if problems:
        raise DamagedBam("; ".join(problems))
    ranges = files.select("path", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))).alias("at"))
    tasks = files.agg(F.sum(F.ceil(F.col("size") / range_bytes))).first()[0]
    return (ranges.repartition(int(min(tasks, 100_000)), "path", "at")
            .mapInArrow(_read_ranges(range_bytes), SCHEMAS["alignments"]))


# ------------------------------------------------------------------ writing

def _block(content: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    packed = packer.compress(content) + packer.flush()
    return (END_BLOCK[:16] + struct.pack("<H", len(packed) + 25) + packed
            + struct.pack("<II", zlib.crc32(content), len(content)))


def _bin(begin: int, end: int) -> int:
    """The smallest bin of the format's index that holds the 0-based span: six levels, from 2^29 bases down to 2^14."""
    for shift, first in ((14, 4681), (17, 585), (20, 73), (23, 9), (26, 1)):
        if begin >> shift == (end - 1) >> shift:
            return (first + (begin >> shift)) & 0xFFFF
    return 0


@lru_cache(maxsize=100_000)
def _cigar_packed(text: str) -> tuple[bytes, int]:
    """Packed operations, and how many reference bases they span."""
    parts = [(int(n), op) for n, op in re.findall(r"(\d+)(\D)", text)]
    return (b"".join(struct.pack("<I", n << 4 | OPERATIONS.index(op)) for n, op in parts),
            sum(n for n, op in parts if op in "MDN=X"))


def _packed(row: tuple, contigs: dict[str, int]) -> bytes:
    """One record; ``row`` has the columns of an alignments table after sample_id."""
    name, flag, chrom, pos, mapq, cigar, mate, mate_pos, tlen, seq, qual = row
    operations, span = _cigar_packed(cigar)
    seq = "" if seq == "*" else seq.upper()
    tags = b""
    if len(operations) > 4 * 0xFFFF:
        tags = b"CGBI" + struct.pack("<I", len(operations) // 4) + operations
        operations = struct.pack("<II", len(seq) << 4 | 4, span << 4 | 3)
    bases = bytes.fromhex(seq.translate(BASE_TO_HEX) + "0" * (len(seq) % 2))
    quals = b"\xff" * len(seq) if qual == "*" else qual.encode("ascii").translate(TEXT_TO_QUAL)
    body = name.encode("ascii") + b"\0" + operations + bases + quals + tags
    return RECORD.pack(32 + len(body), contigs.get(chrom, -1), pos - 1, len(name) + 1, mapq,
                       _bin(pos - 1, pos - 1 + max(1, span)), len(operations) // 4, flag, len(seq),
                       contigs.get(mate, -1), mate_pos - 1, tlen) + body


def fits_bam(aln: DataFrame) -> Column:
    """Whether the format can hold a row of ``aln``: number ranges, characters, and no nulls but in the contig names."""
    def within(low: int, high: int, *columns: str) -> Column:
        return F.forall(F.array(*[F.col(c).cast("long") for c in columns]), lambda x: x.between(low, high))
    return F.coalesce(
        F.col("sample_id").rlike(r"^[^\t\r\n]+$") & F.col("read_id").rlike("^[!-~]{1,254}$")
        & within(0, 0xFFFF, "flag") & within(0, 255, "mapq") & within(0, 2**31 - 1, "pos", "mate_pos")
        & within(-2**31, 2**31 - 1, "tlen") & F.col("cigar").rlike(r"^(\*|([1-9]\d{0,7}[MIDNSHP=X])+)$")
        & F.col("seq").rlike(f"^(\\*|[{BASES}{BASES[1:].lower()}]+)$")
        & ((F.col("qual") == "*") | (F.col("qual").rlike("^[!-~]+$") & (F.length("qual") == F.length("seq")) & (F.col("seq") != "*"))),
        F.lit(False))


def write_bam(aln: DataFrame, folder: str) -> list[str]:
    """Write each library's rows to a BAM file in coordinate order, and return the files' paths.

    All rows must fit (see ``fits_bam``). Ranges of the sort order are packed by
    many tasks; one task per library then only joins the packed parts. Contigs
    stand in the header in the order of their names, as long as rows reach. Every
    attempt writes files of its own, so a repeated task disturbs nothing.
    """
    spark = aln.sparkSession
    ship_package(spark)
    reach = aln.select(F.explode(F.array(
        F.struct(F.col("chrom").alias("name"), (F.col("pos") + ref_span("cigar")).alias("end")),
        F.struct(F.col("mate_chrom").alias("name"), F.col("mate_pos").alias("end")))).alias("c")).where("c.name is not null")
    # Every BAM header lists all contigs, so they fit in memory wherever such a file can be used.
    lengths = sorted((r.name, max(1, r.end)) for r in reach.groupBy("c.name").agg(F.max("c.end").alias("end")).collect())
    contigs = {name: k for k, (name, _) in enumerate(lengths)}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), []
        sample, out, held = None, None, bytearray()

        def close() -> None:
            if held:
                out.write(_block(bytes(held)))
                held.clear()
            out.close()
        for row in rows_of(batches):
            if out is None or row[0] != sample:
                if out:
                    close()
                sample = row[0]
                system, name = _open(f"{folder}/parts/{uuid.uuid4().hex}")
                system.create_dir(name.rsplit("/", 1)[0])
                out = system.open_output_stream(name)
                done.append((sample, part, f"{folder}/parts/{name.rsplit('/', 1)[1]}"))
            held += _packed(row[1:], contigs)
            while len(held) >= BLOCK_CONTENT:
                out.write(_block(bytes(held[:BLOCK_CONTENT])))
                del held[:BLOCK_CONTENT]
        if out:
            close()
        yield from batches_of(done, pa.schema([("sample_id", pa.string()), ("part", pa.int32()), ("path", pa.string())]))

    def join(parts: pd.DataFrame) -> pd.DataFrame:
        sample = parts["sample_id"].iloc[0]
        text = "".join(["@HD\tVN:1.6\tSO:coordinate\n", *(f"@SQ\tSN:{n}\tLN:{e}\n" for n, e in lengths),
                        f"@RG\tID:{sample}\tSM:{sample}\n"]).encode()
        head = b"BAM\1" + struct.pack("<I", len(text)) + text + struct.pack("<I", len(lengths)) + b"".join(
            struct.pack("<I", len(n.encode()) + 1) + n.encode() + b"\0" + struct.pack("<I", e) for n, e in lengths)
        path = f"{folder}/{re.sub(r'[^A-Za-z0-9_.-]', '_', sample)}-{uuid.uuid4().hex}.bam"
        system, name = _open(path)
        with system.open_output_stream(name) as out:
            for k in range(0, len(head), BLOCK_CONTENT):
                out.write(_block(head[k:k + BLOCK_CONTENT]))
            for part in parts.sort_values("part")["path"]:
                system, name = _open(part)
                with system.open_input_stream(name) as source:
                    while piece := source.read(1 << 20):
                        out.write(piece)
            out.write(END_BLOCK)
        return pd.DataFrame({"path": [path]})

    order = ["sample_id", F.col("chrom").asc_nulls_last(), "pos", "read_id", "flag"]
    rows = aln.select(*ROW.names).repartitionByRange(*order).sortWithinPartitions(*order)
    parts = materialize(rows.mapInArrow(pack, "sample_id string, part int, path string"), "bam-parts")
    files = materialize(parts.groupBy("sample_id").applyInPandas(join, "path string"), "bam-files")
    return sorted(r.path for r in files.collect())
