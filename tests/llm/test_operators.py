"""Round trips and brute-force versions for the training-text operators, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitesift.llm import ans
from sitesift.llm.edit_embedding import likeness, near_duplicate_classes, with_fingerprints
from sitesift.llm.jobs import mix_documents, pack_apart
from sitesift.llm.licenses import documents_with_licenses, license_spans
from sitesift.llm.line_dedup import without_repeats
from sitesift.llm.mixing import mixed
from sitesift.llm.packing import pack, packed_sequences
from sitesift.llm.pseudonyms import permuted, pseudonymise, replacer
from sitesift.llm.quality import with_quality
from sitesift.llm.tokens import Encoder
from sitesift.llm.url_filters import fitting_rule, host_of, judged_urls, page_links, path_of

SCHEMA = "doc_id long, text string, lang string, source string, node string, size int"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", "x", 1) for i, t in enumerate(texts)], SCHEMA)


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n)).capitalize() + "."


@pytest.mark.parametrize("n", [0, 1, 63, 5000, 70_001])
def test_coded_ids_come_back(n):
    rng = np.random.default_rng(n)
    for ids in (rng.zipf(1.2, n) % 50_000, np.full(n, 9), rng.integers(0, ans.MAX_ID, n)):
        run = ans.encode(ids.astype(np.uint32))
        assert (ans.decode(run) == ids).all()
    if n:
        run.checksums[0] ^= 1
        with pytest.raises(ValueError, match="checksum"):
            ans.decode(run)


def test_feistel_permutes_and_pseudonyms_keep_the_format(spark):
    assert sorted(permuted(v, 1000, b"k", "t") for v in range(1000)) == list(range(1000))
    # Made-up personal data: a card with a valid check digit, one without, a phone number, a date, an address.
    text = "é card 4111111111111111 or 4111111111111112, +1 (201) 555-0123, 2020-02-29, 10.0.0.7, jo.doe@mail.example"
    new, spans = replacer(b"k")(text)
    assert len(new) == len(text) and [s["kind"] for s in spans] == ["card", "phone", "date", "ip", "email"]
    assert "4111111111111112" in new and "4111111111111111" not in new and "jo.doe" not in new
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}, \d{4}-\d\d-\d\d, \d\d\.\d\.\d\.\d, \w\w\.\w{3}@mail\.example", new)
    rows = pseudonymise(documents(spark, [text, None, "", "plain", text]), b"k").orderBy("doc_id").collect()
    assert [r.text for r in rows] == [new, None, "", "plain", new]


def test_repeat_counts_equal_a_plain_count(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "a"] + [" ".join(rng.choice("abc") for _ in range(n)) for n in (7, 8, 9, 12, 60, 400)]
    for r in with_quality(documents(spark, texts)).collect():
        words, windows = (r.text or "").split(), defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i:i + 8])].append(i)
        covered = {j for v in windows.values() if len(v) > 1 for i in v for j in range(i, i + 8)}
        assert (r.quality.n_words, r.quality.n_repeat_words) == (len(words), len(covered))
    assert with_quality(documents(spark, ["x"]).limit(0)).count() == 0


def test_later_copies_of_a_passage_go(spark):
    rng = random.Random(2)
    passage = " ".join(sentence(rng, 9) for _ in range(7))
    own = [sentence(rng, 40) for _ in range(4)]
    texts = [None, own[0] + "\n" + passage, own[1] + " " + passage.upper() + " " + own[2], own[3], own[3], ""]
    rows = without_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [None, texts[1], own[1] + " " + own[2], own[3], "", ""]
    start, end = rows[2].removed[0]
    assert texts[2][:start] + texts[2][end:] == rows[2].text


def test_a_passage_may_begin_and_end_inside_sentences(spark):
    rng = random.Random(6)
    own = [sentence(rng, 20)[:-1] for _ in range(4)]
    passage = " ".join([sentence(rng, 12), sentence(rng, 15), sentence(rng, 12)[:-1]])
    texts = [f"{own[0]} {passage} {own[1]}.", f"{own[2]} {passage} {own[3]}."]
    rows = without_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], f"{own[2]} {own[3]}."]
    start, end = rows[1].removed[0]
    assert texts[1][start:end] == passage + " "


def test_each_sentence_that_is_cut_stays_whole_somewhere(spark):
    rng = random.Random(9)
    end = sentence(rng, 5).lower()
    twice = sentence(rng, 30)[:-1] + " " + end
    stock = [twice, *(sentence(rng, 28)[:-1] + " " + end for _ in range(3)), sentence(rng, 26)]
    # A sentence twice in a row after one that ends alike, and random mixtures.
    texts = [f"{stock[1]}\n{twice} {twice}"] + [" ".join(rng.choice(stock) for _ in range(6)) for _ in range(12)]
    rows = without_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert rows[0].text.count(twice) == 1
    left = " ".join(r.text for r in rows)
    assert all(s in left for s in stock if any(s in t for t in texts)) and len(left) < sum(map(len, texts)) / 5


def test_licences_need_their_sentences_in_order(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and files."
    notice = ("The above copyright notice and this permission notice shall be included in all copies or\n"
              "substantial portions of the Software.")
    texts = [f"Hello.\n\n{grant}\n\n{notice}", f"{notice} {grant}", "Licensed under the Apache License, Version 2.0.", None]
    rows = documents_with_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[x.license for x in r.licenses] for r in rows] == [["MIT"], [], ["Apache-2.0"], []]


@pytest.mark.parametrize(("text", "names"), [
    ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
    ("This software is released under the Apache License, Version 2.0.", ["Apache-2.0"]),
    ("// SPDX-License-Identifier: MIT\nint x;", ["MIT"]),
    ("# SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause", ["GPL-2.0-only", "BSD-3-Clause"]),
    ("Our parser is distributed under the terms of the GNU GPL, version 2.", ["GPL-2.0"]),
    ("/* This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public "
     "License as published by\n * the Free Software Foundation; either version 2 of the License, or\n * (at your option) any later "
     "version. */", ["GPL-2.0-or-later"]),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
     "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later "
     "version.", ["LGPL-2.1-or-later"]),
    ("The server is available under the GNU Affero General Public License v3.0.", ["AGPL-3.0"]),
    ("All scripts are released under GPLv3+.", ["GPL-3.0-or-later"]),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies.", ["ISC"]),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which "
     "accompanies this distribution.", ["EPL-2.0"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("The data set is published under CC0 1.0.", ["CC0-1.0"]),
    ("Text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
    ("Licensed under either of\n * Apache License, Version 2.0 (LICENSE-APACHE or http://www.apache.org/licenses/LICENSE-2.0)\n"
     " * MIT license at your option.", ["Apache-2.0", "MIT"]),
    ("Name: parser\nLicense: BSD 3-Clause\n", ["BSD-3-Clause"]),
    ("The code is not licensed under the MIT License.", []),
    ("Published by MIT Press under the old title; all copyright is theirs.", []),
])
def test_licences_are_found_in_common_wordings(text, names):
    spans = license_spans("Some words before.\n\n" + text)
    assert [s["license"] for s in spans] == names
    assert all(20 <= s["start"] < s["end"] <= 20 + len(text) for s in spans)


def test_bins_hold_no_conflicts(spark):
    rng = random.Random(3)
    rows = [(i, rng.randrange(0, 250), rng.choice("aaab"), rng.choice([None, 1, 2, i])) for i in range(600)]
    sizes, sources, clusters = zip(*[(n % 100 or 1, s, c) for _, n, s, c in rows])
    bins, offsets = pack(list(sizes), list(sources), list(clusters), 100)
    members = defaultdict(list)
    for i, b in enumerate(bins):
        members[b].append(i)
    for group in members.values():
        known = [clusters[i] for i in group if clusters[i] is not None]
        assert len(known) == len(set(known))
        places = sorted((offsets[i], sizes[i]) for i in group)
        assert all(a + n <= b for (a, n), (b, _) in zip(places, [*places[1:], (100, 0)]))
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens int, source string, cluster long")
    packed = packed_sequences(docs, 100).groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()
    assert {r.doc_id: r.n for r in packed} == {i: n for i, n, _, _ in rows if n}


def test_drawn_weights_meet_their_targets(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 7, "big").when(F.col("id") % 10 < 9, "mid").alias("source"),
        F.when(F.col("id") % 3 < 2, "en").otherwise("fr").alias("lang"))
    target = spark.createDataFrame([("big", 0.5), ("mid", 0.3), (None, 0.2)], "value string, share double")
    drawn = mixed(docs, {"source": F.col("source"), "lang": F.col("lang")}, F.lit(10), 0.4, targets={"source": target})
    counts = {r.source: r["count"] for r in drawn.groupBy("source").count().collect()}
    for value, share in (("big", 0.5), ("mid", 0.3), (None, 0.2)):
        assert counts[value] == pytest.approx(20_000 * 0.4 * share, rel=0.08)
    assert mixed(docs.limit(0), {"source": F.col("source")}, F.lit(1)).count() == 0


@pytest.fixture
def word_tokenizer(tmp_path, monkeypatch):
    """A tokenizer for which each word is one token."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    words = Tokenizer(models.WordLevel({"?": 0}, unk_token="?"))
    words.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    words.save(str(tmp_path / "word_bpe_49k.json"))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))


def test_mixing_weighs_tokens_not_characters(spark, word_tokenizer):
    texts = ["long" * 9 + " words" if i % 2 else "a b c d e" for i in range(200)]
    drawn = mix_documents(documents(spark, texts), "doc_id", "text").collect()
    assert 100 < len(drawn) < 200
    assert all(r.mix.tokens == len(r.text.split()) for r in drawn)


def test_near_copies_are_packed_apart(spark, word_tokenizer):
    rng = random.Random(5)
    base = sentence(rng, 100)
    texts = [base, base + " more", base + " other", *[sentence(rng, 50) for _ in range(9)]]
    rows = pack_apart(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert len({r.sequence_id for r in rows if r.doc_id < 3}) == 3


def test_fingerprints_follow_the_edits(spark):
    rng = random.Random(4)
    base = " ".join(sentence(rng, 12) for _ in range(20))
    texts = [base, base, base.replace("a", "b", 3), " ".join(sentence(rng, 12) for _ in range(20)), None, ""]
    prints = with_fingerprints(documents(spark, texts), {"fingerprint": "text"}, "doc_id").cache()
    first = {r.doc_id: r.x for r in prints.crossJoin(prints.where("doc_id = 0").select(F.col("fingerprint").alias("f")))
             .select("doc_id", likeness(F.col("f"), F.col("fingerprint")).alias("x")).collect()}
    assert first[0] == first[1] == 1 and first[2] > 0.8 and first[3] < 0.4 and first[4] == first[5] == 0
    classes = {r.doc_id: r.component_id for r in near_duplicate_classes(prints, 0.8).collect()}
    assert classes == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5}


def test_most_fingerprints_at_the_limit_are_linked(spark):
    rng = np.random.default_rng(7)
    bits = rng.integers(0, 2, (300, 256), dtype=np.uint8)
    near = bits.copy()
    for row in near:
        row[rng.choice(256, 36, replace=False)] ^= 1
    prints = [np.packbits(row).tobytes().hex() for row in np.concatenate([bits, near])]
    rows = near_duplicate_classes(spark.createDataFrame([*enumerate(prints)], "doc_id long, fingerprint string")).collect()
    classes = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == 600 and all(c in (i, i - 300) for i, c in classes.items())
    assert sum(classes[i + 300] == i for i in range(300)) >= 0.88 * 300


def test_rules_and_links_judge_urls(spark):
    rules = [("good.org", "/", "allow"), ("bad.net", "/", "block"), ("bad.net", "/ok/", "allow")]
    urls = ["https://WWW.good.org/a?b", "http://bad.net/x#y", "http://bad.net/ok/", "http://farm.io/", "http://friend.io", None, "x"]
    to = ["friend.io", "farm.io", "x.y", "bad.net", "good.org", "bad.net", "bad.net"]
    pages = spark.createDataFrame([(i, u, f"<a href='//{t}/'>") for i, (u, t) in enumerate(zip(urls, to))],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.filter for r in judged_urls(pages, rules, page_links(pages)).collect()}
    assert [got[i].verdict for i in range(7)] == ["allow", "block", "allow", "block", "allow", "allow", "allow"]
    assert [got[i].rule for i in range(4)] == ["good.org/", "bad.net/", "bad.net/ok/", None]
    assert (got[0].host, got[0].path, got[4].path, got[5].host) == ("www.good.org", "/a", "", "")
    one = spark.range(1).select(fitting_rule(host_of(F.lit("a://xgood.org/")), path_of(F.lit("a://xgood.org/")), rules))
    assert one.first()[0] is None


def test_ids_equal_those_of_whole_texts():
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

    # A byte-pair tokenizer over single characters, which lower-cases and splits at marks.
    letters = "abcdefghijklmnopqrstuvwxyzéßğ̇i̇.,-0123"
    vocabulary = {t: i for i, t in enumerate(dict.fromkeys(["?", *letters, *(c + "</w>" for c in letters), "ab", "ab</w>"]))}
    whole = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("a", "b</w>")], unk_token="?", end_of_word_suffix="</w>"))
    whole.normalizer = normalizers.Lowercase()
    whole.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    texts = [None, "", "AB ab. Cab, É-ß 12.3", "EĞİTİMİ. İ, İab.", "a.b. ab\nab  .", "." * 5 + " ab.,"] * 2
    got = [ids.tolist() for ids in Encoder(whole.to_str()).encode(texts)]
    assert got == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
