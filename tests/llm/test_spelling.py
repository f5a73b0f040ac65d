"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import permutations

from sitesift.llm.spelling import near_pairs, near_words, spelling_variants, word_counts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(seed, n, letters="abé", low=6, high=11):
    rng = random.Random(seed)
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randint(low, high))) for _ in range(n)})


def test_composition_accepts_the_pairs_one_edit_apart():
    for seed, low in ((1, 0), (2, 1), (3, 4)):
        words = made_up_words(seed, 150, low=low, high=low + 3)
        assert near_pairs(words) == {(a, b) for a, b in permutations(words, 2) if one_edit(a, b)}
    assert near_pairs([]) == near_pairs(["one"]) == frozenset()
    long = "ab" * 2000
    assert near_pairs([long, long[:-1], long[3:]]) == {(long, long[:-1]), (long[:-1], long)}


def test_forms_and_roots_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    counts = {w: rng.choice([5, 6, 30, 31, 200, 5000]) for w in made_up_words(4, 900)}
    got = spelling_variants(spark.createDataFrame([*counts.items(), ("short", 99), ("rareword", 4), (None, 9)],
                                                  "word string, n long")).collect()
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    forms = {w: v for w, v in forms.items() if counts[v] >= 5 * counts[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    assert {tuple(r) for r in got} == {
        (w, forms.get(w), root(w), n, len(near[w]), counts[forms[w]] if w in forms else None) for w, n in counts.items()}
    assert any(forms.get(f) for f in forms.values())


def test_counts_are_of_whole_texts(spark):
    texts = [None, "", "Straße straße STRASSE", "l'Été\nl'été 3été", "naïve" * 3 + " x"]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    assert {r.word: r.n for r in word_counts(docs).collect()} == {
        "straße": 2, "strasse": 1, "l": 2, "Été": 1, "été": 2, "naïvenaïvenaïve": 1, "x": 1}
    assert near_words(word_counts(docs.limit(0))).count() == 0
    assert spelling_variants(word_counts(docs.limit(0))).count() == 0
