"""Similarity classes against a plain all-pairs comparison of n-gram sets."""

from __future__ import annotations

import random
import re

import pytest

from sitesift.llm.ngram_join import similarity_classes


def word_sets(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def classes_by_all_pairs(rows, width, percent):
    sets = {i: word_sets(t, width) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_equals_all_pairs(spark, width, percent):
    rng = random.Random(width)
    vocabulary = [f"w{k}" for k in range(300)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "One"), (4, "one"), (5, "one two"), (6, "Ünï one"), (7, "ünï one")]
    for group in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([6, 30, 90, 400]))]
        for _ in range(rng.choice([1, 5, 12])):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(words) // 40)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows), rng.choice([" ", "\n", "  "]).join(words[: len(words) - rng.randrange(3)])))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, node string, size int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_classes(docs, width, percent).collect()}
    assert got == classes_by_all_pairs(rows, width, percent)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert similarity_classes(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(4, "a b c d e f"), (4, "a b c d e f"), (None, "A b c d e f"), (9, None)], schema)
    got = sorted((r.doc_id or 0, r.component_id) for r in similarity_classes(docs).collect())
    assert got == [(0, 4), (4, 4), (4, 4), (9, 9)]


def test_texts_that_share_an_id_do_not_join_their_classes(spark):
    one, two = (" ".join(f"{x}{k}" for k in range(60)) for x in "pq")
    rows = [(5, one), (5, two), (2, one + " end"), (3, two + " end")]
    got = similarity_classes(spark.createDataFrame(rows, "doc_id long, text string"), width=3, percent=90).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(2, 2), (3, 3), (5, 2), (5, 3)]
