"""Removal of repeated passages: lines and sentences are hashed, and later occurrences of long runs are cut.

Units are lines, split further at sentence ends, so a passage pasted into the
middle of a paragraph is found too. Digests ignore case and white space. Of equal
units in the whole corpus the first (smallest document id, then place) is the
original; the others are repeats. A shared passage may begin and end inside a
sentence, so a run of neighbouring repeats is extended word by word into the units
around it, as far as they agree with those around the originals. The passage is cut
when it has ``MIN_WORDS`` words, so short stock sentences stay where they are. What
is cut always agrees with an earlier place, and nothing is cut from the original of
another repeat, so a whole first copy of each unit remains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitesift.llm.text_hash import hash_runs, hash_spans, slabs, word_spans
from sitesift.llm.names import free_names
from sitesift.session import materialize

MIN_WORDS = 25
#: Fewer words at a run's end agree by chance: they count for the length, but stay with their own sentence.
MIN_END_WORDS = 4
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def _units(texts: pa.Array) -> Iterator[tuple]:
    """Per slab: first row, bytes, text offsets, word starts, and first word, text and digest of each unit, hashes of the words."""
    for row, data, offsets in slabs(texts):
        starts, ends, first = word_spans(data, offsets)
        n = len(starts)
        if not n:
            continue
        lines = np.concatenate([[0], np.cumsum(data == 10)])
        stop = np.isin(data[ends - 1], [33, 46, 63])
        stop[:-1] |= lines[starts[1:]] > lines[ends[:-1]]
        stop[first[1:][first[1:] > 0] - 1] = True
        last = np.flatnonzero(stop)
        begin = np.concatenate([[0], last[:-1] + 1])
        doc = np.searchsorted(first, begin, side="right") - 1
        words = hash_spans(data, starts, ends)
        yield row, data, offsets, starts, begin, doc, hash_runs(words, begin, last + 1), words


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, _, _, _, begin, doc, digest, _ in _units(batch["text"]):
            place = np.arange(len(begin)) - np.searchsorted(doc, doc)
            yield pa.RecordBatch.from_arrays(
                [pa.array(digest.view(np.int64)), batch["id"].take(pa.array(doc + row)), pa.array(place.astype(np.int32))],
                ["digest", "id", "unit"])


def _runs(units: list[int]) -> list[np.ndarray]:
    """Runs of neighbouring units."""
    units = np.array(sorted(units))
    return np.split(units, np.flatnonzero(np.diff(units) > 1) + 1)


def _run_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last unit of each run of repeats, with the digest and document of its original."""
    for batch in batches:
        out = []
        for doc, units in zip(batch["_id"].to_pylist(), batch["_units"].to_pylist()):
            known = {u["unit"]: u for u in units}
            for run in _runs([*known]):
                out += [(doc, int(u), after, known[u]["digest"], known[u]["origin"]) for u, after in ((run[0], False), (run[-1], True))]
        kinds = [pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.int64()]
        columns = zip(*out) if out else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["_id", "unit", "after", "digest", "origin"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of the units before and after each wanted unit."""
    for batch in batches:
        wanted = batch["wanted"].to_pylist()
        for row, _, _, starts, begin, doc, digest, words in _units(batch["text"]):
            edges, digest, out = np.append(begin, len(starts)), digest.view(np.int64), []
            for k in np.unique(doc):
                a, b = np.searchsorted(doc, [k, k + 1])
                places = {d: a + i for i, d in reversed([*enumerate(digest[a:b].tolist())])}
                for d in wanted[row + k]:
                    if (at := places.get(d)) is not None:
                        before = words[edges[at - 1]:edges[at]] if at > a else words[:0]
                        after = words[edges[at + 1]:edges[at + 2]] if at + 1 < b else words[:0]
                        out.append((d, before.view(np.int64), after.view(np.int64)))
            if out:
                kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*out), kinds)],
                                                 ["digest", "before", "after"])


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two runs of word hashes have in common from their start."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def _cut(data: bytes, starts: np.ndarray, begin: np.ndarray, words: np.ndarray, repeats: list[int],
         originals: set[int], ends: list[dict]) -> tuple[str, list[dict]]:
    """The text without its long repeated passages, and their code-point offsets. ``originals`` stay whole."""
    edges = np.append(begin, len(starts))
    places = np.append(starts, len(data))
    around = {(e["unit"], e["after"]): np.array(e["words"], dtype=np.int64).view(np.uint64) for e in ends}
    none, passages = words[:0], []
    for run in _runs(repeats):
        a, b = int(edges[run[0]]), int(edges[run[-1] + 1])
        left = words[edges[run[0] - 1]:a] if run[0] else none
        right = words[b:edges[run[-1] + 2]] if run[-1] + 2 < len(edges) else none
        before = _agreeing(left[::-1], around.get((run[0], False), none)[::-1])
        after = _agreeing(right, around.get((run[-1], True), none))
        if before + b - a + after >= MIN_WORDS:
            a -= before * (before >= MIN_END_WORDS and run[0] - 1 not in originals)
            b += after * (after >= MIN_END_WORDS and run[-1] + 1 not in originals)
            if passages and a <= passages[-1][1]:
                a = passages.pop()[0]
            passages.append((a, b))
    kept, spans, at, chars = [], [], 0, 0
    for a, b in passages:
        before, gone = data[at:places[a]].decode(), data[places[a]:places[b]].decode()
        kept.append(before)
        spans.append({"start": chars + len(before), "end": chars + len(before) + len(gone)})
        chars, at = spans[-1]["end"], places[b]
    return "".join(kept) + data[at:].decode(), spans


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    spans_col: str = "removed") -> DataFrame:
    """``docs`` with repeated passages cut from the text and their original offsets in ``spans_col``.

    A document that repeats earlier ones throughout keeps its row with what is
    left, maybe an empty text. Null texts stay null. Rows with equal ids count as
    one document; null ids count as one id that comes first. An existing
    ``spans_col`` is replaced.
    """
    docs = docs.drop(spans_col)
    units = docs.select(F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("id")).mapInArrow(
        _digests, "digest long, id long, unit int")
    place = F.struct("id", "unit")
    groups = (units.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
              .where("first != last").select("digest", "first"))
    repeated = ~place.eqNullSafe(F.col("first"))
    repeats = (units.join(groups, "digest").groupBy(F.col("id").alias("_id"))
               .agg(F.collect_set(F.when(repeated, F.struct("unit", "digest", F.col("first.id").alias("origin")))).alias("_units"),
                    F.collect_set(F.when(~repeated, F.col("unit"))).alias("_originals")).where("size(_units) > 0"))
    repeats = materialize(repeats, "repeats")
    ends = materialize(repeats.mapInArrow(_run_ends, "_id long, unit int, after boolean, digest long, origin long"), "run-ends")
    wanted = ends.select("origin", "digest").distinct().groupBy("origin").agg(F.collect_list("digest").alias("wanted"))
    around = (docs.select(F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("id"))
              .join(wanted, F.col("id").eqNullSafe(F.col("origin"))).select("text", "wanted")
              .mapInArrow(_surroundings, "digest long, before array<long>, after array<long>")
              .groupBy("digest").agg(F.first(F.struct("before", "after")).alias("around")))
    # Stored, so that the join on a very common unit's digest can be split.
    around = materialize(around, "surroundings")
    words = F.when(F.col("after"), F.col("around.after")).otherwise(F.col("around.before"))
    ends = (ends.join(around, "digest").select(F.col("_id").alias("_end_id"), F.struct("unit", "after", words.alias("words")).alias("end"))
            .where("size(end.words) > 0").groupBy("_end_id").agg(F.collect_list("end").alias("ends")))
    repeats = materialize(repeats.join(ends, F.col("_id").eqNullSafe(F.col("_end_id")), "left").select(
        "_id", F.struct(F.col("_units.unit").alias("units"), F.col("_originals").alias("originals"), "ends").alias("_repeats")), "repeats")
    of, found = free_names(docs, "of", "found")
    joined = docs.join(repeats.toDF(of, found), F.col(id_col).cast("long").eqNullSafe(F.col(of)), "left").drop(of)
    schema = T.StructType([*docs.schema.fields, T.StructField(spans_col, SPANS)])
    at = docs.columns.index(text_col)
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column(batch.num_columns - 1)
            spans: list[list[dict]] = [[] for _ in range(len(batch))]
            rows = np.flatnonzero(marks.is_valid().to_numpy(zero_copy_only=False))
            columns = list(batch.columns[:-1])
            if len(rows):
                new, texts = columns[at].to_pylist(), columns[at].take(pa.array(rows))
                for row, data, offsets, starts, begin, doc, _, hashes in _units(texts):
                    for k in np.unique(doc):
                        a, b = np.searchsorted(doc, [k, k + 1])
                        own = slice(begin[a], begin[b] if b < len(begin) else len(starts))
                        i = rows[row + k]
                        mark = marks[int(i)].as_py()
                        new[i], spans[i] = _cut(data[offsets[k]:offsets[k + 1]].tobytes(), starts[own] - offsets[k],
                                                begin[a:b] - begin[a], hashes[own], mark["units"], set(mark["originals"]), mark["ends"] or [])
                columns[at] = pa.array(new, columns[at].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, span_type)], schema.names)
    return joined.mapInArrow(run, schema)
