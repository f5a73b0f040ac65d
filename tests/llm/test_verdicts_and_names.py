"""Verdicts on junk and distant hosts, further kinds of personal data, clashing columns, and repeated ids in the pipeline."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sitesift.llm.jobs import pseudonym_key
from sitesift.llm.line_dedup import without_repeats
from sitesift.llm.mixing import mixed
from sitesift.llm.pseudonyms import replacer
from sitesift.llm.quality import with_quality
from sitesift.llm.url_filters import host_scores, judged_urls

PROSE = "the man went to the house and that is the end of a long day in the old town for all of us"


def test_random_letters_are_rejected(spark):
    rng = random.Random(1)
    junk = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 9))) for _ in range(96))
    prose = [" ".join(rng.choices(PROSE.split(), k=80)) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([junk, *prose])], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.quality.kept for r in with_quality(docs).collect()}
    assert not kept.pop(0) and all(kept.values())


def test_trust_reaches_the_end_of_a_long_chain(spark):
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}") for i in range(45)], "src string, dst string")
    hosts = spark.createDataFrame([("h0", True, False), ("h45", False, True)], "host string, trusted boolean, blocked boolean")
    scores = {r.host: (r.trust, r.distrust) for r in host_scores(hosts, links).collect()}
    assert len(scores) == 46
    for i in range(46):
        assert scores[f"h{i}"][0] == pytest.approx(0.15 * 0.85**i, abs=1e-3) and scores[f"h{i}"][0] > 0
        assert scores[f"h{i}"][1] == pytest.approx(0.15 * 0.85**(45 - i), abs=1e-3) and scores[f"h{i}"][1] > 0


def test_further_formats_get_pseudonyms():
    """All values are made up: a US date, a social security number, two accounts with right check digits."""
    replace = replacer(b"k")
    text = ("born 12/31/1999 or 1.5.2001, ssn 123-45-6789, not 000-12-3456, pay DE89 3704 0044 0532 0130 00 AND"
            " GB82WEST12345698765432, not GB83WEST12345698765432")
    new, spans = replace(text)
    assert len(new) == len(text)
    assert [s["kind"] for s in spans] == ["date", "date", "ssn", "iban", "iban"]
    assert not any(x in new for x in ("12/31/1999", "1.5.2001", "123-45-6789", "0532 0130", "GB82WEST"))
    assert all(x in new for x in ("000-12-3456", " AND ", "GB83WEST12345698765432"))
    month, day = map(int, re.search(r"born (\d\d)/(\d\d)/", new).groups())
    assert month <= 12 < day
    for account in re.search(r"pay (DE[\d ]{25}) AND (GB\d\d[A-Z]{4}\d{14})", new).groups():
        plain = account.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_different_values_get_different_pseudonyms():
    replace = replacer(b"k")
    names = [a + b for a in "0189afgzAFGZ" for b in "0189afgzAFGZ"]
    assert len({replace(f"{n}@mail.example")[0] for n in names}) == len(names)
    days = [f"{a:02}/{b:02}/1999" for a in range(1, 32) for b in range(1, 32) if min(a, b) <= 12]
    assert len({replace(d)[0] for d in days}) == len(days)


def test_pseudonyms_need_a_key(monkeypatch):
    monkeypatch.delenv("PSEUDONYM_KEY", raising=False)
    with pytest.raises(ValueError, match="PSEUDONYM_KEY"):
        pseudonym_key()


def test_the_pipeline_draws_a_secret_key_where_none_is_set(spark, monkeypatch):
    monkeypatch.delenv("PSEUDONYM_KEY", raising=False)
    # Made-up addresses.
    docs = spark.createDataFrame([(1, "ask jane.roe@mail.example"), (2, "ask jane.roe@mail.example")], "doc_id long, text string")
    runs = [[r.text for r in corpus_pipeline.replace_personal_data(spark, docs, "").collect()] for _ in range(2)]
    assert all(a == b and "jane.roe" not in a for a, b in runs) and runs[0] != runs[1]


def test_columns_may_have_any_name(spark):
    text = " ".join([PROSE] * 3) + "."
    docs = spark.createDataFrame([(1, text, "en", "http://a.b/c"), (2, text, "en", None)],
                                 "doc_id long, text string, lang string, url string")
    names = ["own", "overall", "ref_lang", "of", "found", "cell", "probability", "host", "path", "rule", "scored", "_own", "_id", "_rule"]
    docs = docs.select("*", *[F.lit(n).alias(n) for n in names])
    links = spark.createDataFrame([], "src string, dst string")
    for result in (with_quality(docs), without_repeats(docs), judged_urls(docs, [("a.b", "/", "allow")], links),
                   mixed(docs, {"lang": F.col("lang")}, F.lit(5), keep_share=1.0)):
        rows = result.collect()
        assert len(rows) == 2 and all(r[n] == n for r in rows for n in names)


def test_one_of_each_class_stays_whatever_the_ids(spark, tmp_path):
    rng = random.Random(4)
    a, b, c = (" ".join("".join(rng.choices("abcdef", k=5)) for _ in range(40)) for _ in range(3))
    rows = [(1, a), (1, a), (1, b), (None, b), (None, c), (2, c + " more"), (3, ""), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    kept = [r.text for r in corpus_pipeline.keep_one_of_each_class(spark, docs, "").collect()]
    assert len(kept) == 5 and a in kept and b in kept and (c in kept) != (c + " more" in kept)
