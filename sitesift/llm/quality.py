"""Quality rules: text shape counts, and the distance of a text's histograms from its language's.

Every document gets two histograms: the shares of its character classes, and the
shares of common words among its words. Each language's reference is the mean
histogram over all its documents. A text far from its reference in
Jensen-Shannon distance is unlike running prose: symbol noise, shouting,
tables, word salad. Short texts have noisy histograms, so that verdict needs a
minimum number of words. Everything is SQL expressions; the only shuffle is of
partial means, and the references (a row per language) are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesift.llm.names import free_names
from sitesift.session import materialize

#: Frequent words of English, German, French and Spanish.
COMMON_WORDS = ("the of and to in is that for "
                "der die und das von den ist mit "
                "le de la les et des un est "
                "el que los en y las del una").split()
#: What is not an upper-case letter, a digit, a sentence mark, a symbol. Two more classes follow:
#: white space, and the rest, mostly lower-case letters.
NOT_IN_CLASS = (r"[^\p{Lu}]+", r"[^\p{Nd}]+", r"[^.,;:?'\"()\-]+", r"[^\p{S}#*%&!/\\@_\[\]{}]+")
SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[^#*$%&|<>]+"
#: Words in a window; window hashes are built by doubling, so this is a power of two.
WINDOW = 8

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Words from which histograms are judged, and the largest accepted distances.
MIN_JUDGED_WORDS = 30
MAX_CLASS_DISTANCE = 0.17
MAX_WORD_DISTANCE = 0.85


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda s, x: s + x)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE + "+"), "")


def repeated_words(words: Column) -> Column:
    """Words covered by windows of eight words that occur at least twice in the text."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _let(placed, lambda p: F.filter(p, lambda x, k: F.coalesce(
            (F.get(p, k + 1)["h"] == x["h"]) | (F.get(p, k - 1)["h"] == x["h"]),
            F.get(p, k + 1)["h"] == x["h"], F.get(p, k - 1)["h"] == x["h"], F.lit(False))))
        starts = F.sort_array(F.transform(again, lambda x: x["i"]))
        return _let(starts, lambda s: _total(F.transform(s, lambda x, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - x, F.lit(WINDOW))).cast("long"))))

    def pairs(hashes: Column, step: int) -> Column:
        return _let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))

    def of(w: Column) -> Column:
        hashes = pairs(pairs(pairs(F.transform(w, lambda x: F.xxhash64(x)), 1), 2), 4)
        return F.when(F.size(w) > WINDOW, _let(F.slice(hashes, 1, F.size(w) - WINDOW + 1), lambda h: F.when(
            F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))
        ).otherwise(F.lit(0).cast("long"))
    return _let(words, of)


def _class_shares(text: Column, word_chars: Column) -> Column:
    n = F.greatest(F.length(text), F.lit(1))
    shares = [F.length(F.regexp_replace(text, c, "")) / n for c in NOT_IN_CLASS]
    return _let(F.array(*shares, (F.length(text) - word_chars) / n),
                lambda s: F.concat(s, F.array(F.lit(1.0) - F.aggregate(s, F.lit(0.0), lambda a, x: a + x))))


def _word_shares(words: Column) -> Column:
    """Shares of each common word among all common words of the text; a last bin is 1 if it has none."""
    hits = F.filter(words, lambda w: w.isin(COMMON_WORDS))
    return _let(hits, lambda h: F.concat(F.transform(F.array(*map(F.lit, COMMON_WORDS)), lambda c: (
        F.size(h) - F.size(F.array_remove(h, c))) / F.greatest(F.size(h), F.lit(1))),
        F.array((F.size(h) == 0).cast("double"))))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two histograms of equal length."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    total = F.aggregate(F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x)), F.lit(0.0), lambda s, x: s + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _histograms(text: Column, words: Column, word_chars: Column) -> list[Column]:
    return [_class_shares(text, word_chars).alias("c"), _word_shares(words).alias("w")]


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Reference histograms per language over all texts with words; the row with a null language covers all.

    Class shares are medians, so that junk does not shift them while it is the
    smaller part of a language; shares of common words are means.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    shares = (docs.select(F.coalesce(F.col(lang_col), F.lit("")).alias("lang"),
                          _let(_words(text), lambda w: F.struct(
                              *_histograms(text, w, F.length(F.array_join(w, ""))))).alias("h"))
              .where("h.c[4] < 1"))
    medians = F.array(*[F.percentile_approx(F.col("h.c")[i], 0.5, 1000) for i in range(len(NOT_IN_CLASS) + 2)])
    means = F.array(*[F.avg(F.col("h.w")[i]) for i in range(len(COMMON_WORDS) + 1)])
    return (shares.rollup("lang").agg(medians.alias("c"), means.alias("w"))
            .withColumn("c", _let(F.col("c"), lambda c: F.transform(
                c, lambda x: x / F.aggregate(c, F.lit(0.0), lambda s, y: s + y)))))


def with_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` with a struct column ``quality`` of counts, distances and the verdict ``kept``.

    A null text counts as empty; it and any text under 20 words fail. A document
    without a language, or in one that has no reference, is compared with the
    reference over all languages. Rows are neither added nor lost; a column
    already named ``quality`` is replaced.
    """
    own, overall_reference, ref_lang = free_names(docs, "own", "overall", "ref_lang")
    references = materialize(language_references(docs, text_col, lang_col), "references")
    known = F.broadcast(references.where("lang is not null and lang != ''").select(
        F.col("lang").alias(ref_lang), F.struct("c", "w").alias(own)))
    overall = F.broadcast(references.where("lang is null").select(F.struct("c", "w").alias(overall_reference)))
    docs = (docs.drop("quality").join(known, F.col(lang_col) == F.col(ref_lang), "left").drop(ref_lang)
            .join(overall, F.lit(True), "left"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    reference = F.coalesce(own, overall_reference)
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def measured(w: Column) -> Column:
        return _let(F.length(F.array_join(w, "")).cast("long"), lambda chars: F.struct(
            F.size(w).cast("long").alias("n_words"), chars.alias("word_chars"),
            F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"), *_histograms(text, w, chars)))

    def judged(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
        distances = F.struct(js_distance(m["c"], reference["c"]).alias("c"),
                             js_distance(m["w"], reference["w"]).alias("w"))
        return _let(distances, lambda d: F.struct(
            *[m[c].alias(c) for c in counts], failed.alias("base_failed"),
            d["c"].alias("class_distance"), d["w"].alias("word_distance"),
            (~failed & ((m["n_words"] < MIN_JUDGED_WORDS)
                        | ((d["c"] <= MAX_CLASS_DISTANCE) & (d["w"] <= MAX_WORD_DISTANCE)))).alias("kept")))
    return docs.withColumn("quality", _let(_let(_words(text), measured), judged)).drop(own, overall_reference)
