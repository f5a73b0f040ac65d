"""Spelling variants: words of a corpus one edit apart, and the usual form of each.

The vocabulary is a minimised finite acceptor. Composing it with a transducer
that makes one edit, and with itself again, accepts exactly the pairs of words
that differ by one inserted, deleted or replaced character. Two words that do so
share their first or their last half, so the composition is split by the
initial state that a shared half leads to: each part is built and searched on
its own, and holds only the words that begin (or end) alike.

Pairs are counted where they are found, so that what leaves a part is one row a
word: its number of near words and the most frequent one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesift.session import materialize, ship_package

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BATCH = 20_000

Acceptor = tuple[bool, tuple]  # (a word may end here, ((character, next state), ...))


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """word and n: how often each run of letters occurs in all texts, A-Z lower-cased. Null texts have no words."""
    runs = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(LETTERS), F.lit(0))).alias("run"))
    return (runs.groupBy("run").agg(F.count("*").alias("n"))
            .groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n")))


def acceptor(words: list[str], known: dict[tuple, Acceptor]) -> Acceptor:
    """The minimal acceptor of sorted words; equal states are one object."""
    ends = bool(words) and not words[0]
    rest = words[1:] if ends else words
    arcs = []
    for c, group in groupby(rest, key=lambda w: w[0]):
        arcs.append((c, acceptor([w[1:] for w in group], known)))
    return known.setdefault((ends, *((c, id(to)) for c, to in arcs)), (ends, tuple(arcs)))


class OneEdit:
    """The composition of an acceptor, the one-edit transducer and the acceptor again."""

    def __init__(self) -> None:
        self.found: dict[tuple[int, int, bool], frozenset[tuple[str, str]]] = {}

    def pairs(self, a: Acceptor, b: Acceptor, edited: bool = False) -> frozenset[tuple[str, str]]:
        """Accepted pairs of endings from this state: equal ones once the edit is made, else one edit apart."""
        key = id(a), id(b), edited
        if key not in self.found:
            out = {("", "")} if edited and a[0] and b[0] else set()
            others = dict(b[1])
            for c, to in a[1]:
                if c in others:
                    out.update((c + x, c + y) for x, y in self.pairs(to, others[c], edited))
                if not edited:
                    out.update((c + x, y) for x, y in self.pairs(to, b, True))
                    for d, other in b[1]:
                        if c != d:
                            out.update((c + x, d + y) for x, y in self.pairs(to, other, True))
            if not edited:
                for d, other in b[1]:
                    out.update((x, d + y) for x, y in self.pairs(a, other, True))
            self.found[key] = frozenset(out)
        return self.found[key]


def near_pairs(words: list[str]) -> frozenset[tuple[str, str]]:
    """Every ordered pair of different words that are one edit apart."""
    # Both searches go one call deeper for each character of a word.
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 1000 + 2 * max(map(len, words), default=0)))
    known: dict[tuple, Acceptor] = {}
    start = acceptor(sorted(set(words)), known)
    return OneEdit().pairs(start, start)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    held: dict[str, list] = {"word": [], "n_near": [], "near_n": [], "near": []}
    for (half, length, from_end), group in groupby(rows(), key=lambda r: r[:3]):
        counts = {rest: n for _, _, _, rest, n in group}
        if len(counts) > 1:
            near: dict[str, list] = {}
            for x, y in near_pairs(list(counts)):
                # Pairs of the longer length belong to the next part; those that also begin alike to the other one.
                shorter = min(len(x), len(y)) + len(half) == length
                if shorter and not (from_end and _as_word(half, x, True)[:len(half)] == _as_word(half, y, True)[:len(half)]):
                    near.setdefault(x, []).append(y)
            for x, others in near.items():
                n, form = min((-counts[y], _as_word(half, y, from_end)) for y in others)
                for column, value in zip(held.values(), (_as_word(half, x, from_end), len(others), -n, form)):
                    column.append(value)
        if len(held["word"]) >= BATCH:
            yield pa.RecordBatch.from_pydict(held)
            held = {name: [] for name in held}
    yield pa.RecordBatch.from_pydict(held, schema=pa.schema([
        ("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())]))


def _as_word(half: str, rest: str, from_end: bool) -> str:
    return (half + rest)[::-1] if from_end else half + rest


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near and its most frequent near word (near, near_n; ties: the first in code-point order).

    ``words`` has distinct words of two characters or more, and n. Words without a near word are left out.
    """
    ship_package(words.sparkSession)
    size = F.length("word")
    # A word meets words of its own length and one more, and, as the longer one, words of one less.
    parts = words.select("n", F.explode(F.array(
        *[F.struct(F.lit(back).alias("from_end"), (F.reverse("word") if back else F.col("word")).alias("w"),
                   (size - less).alias("length")) for back in (False, True) for less in (0, 1)])).alias("p"))
    half = F.floor(F.col("p.length") / 2).cast("int")
    keyed = parts.select(F.substring("p.w", F.lit(1), half).alias("half"), "p.length", "p.from_end",
                         F.substring("p.w", half + 1, F.length("p.w")).alias("rest"), "n")
    found = (keyed.repartition("half", "length", "from_end").sortWithinPartitions("half", "length", "from_end")
             .mapInArrow(_search, "word string, n_near long, near_n long, near string"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", (-F.col("best.less")).alias("near_n"), "best.near"))


def spelling_variants(counts: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every frequent word with its usual form.

    ``counts`` has distinct words and their counts n. Words of ``min_length``
    characters and ``min_count`` occurrences are compared. form is the most
    frequent near word, if it is ``ratio`` times as frequent as the word itself;
    root is the last word reached by following forms, the word itself if it has
    none. An empty table gives no rows; null words are ignored.
    """
    words = materialize(counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count)).select("word", "n"),
                        "vocabulary")
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("near_n") >= ratio * F.col("n")
    now = materialize(near.select(
        "word", F.when(is_form, F.col("near")).alias("form"), F.coalesce(F.when(is_form, F.col("near")), "word").alias("root"),
        "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n")), "forms")
    # Each form is more frequent than its word, so there are no circles, and each step doubles the distance followed.
    # Only words whose form has a form itself go on.
    while True:
        steps = now.where("root != word").select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = now.join(steps, "root", "left")
        moved = materialize(moved.select("word", "form", F.coalesce("further", "root").alias("root"), "n", "n_near", "form_n",
                                         F.col("further").isNotNull().alias("moved")), "forms")
        now = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return now
