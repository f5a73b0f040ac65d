"""Licence notices found by their wording.

Texts are read as normalised words (lower case, no marks), so line breaks, comment
signs and punctuation don't matter. A licence is stated in one of three ways: a
sentence that puts something under a licence by name, an SPDX or ``License:``
line, or sentences of the licence's own text. The last are rules: ordered
sequences of known sentences that a document must have one after another,
unknown sentences aside.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Licences (SPDX identifiers) and their names in normalised text. Where versions differ in their terms, a name needs one.
NAMES = {
    "Apache-2.0": r"apache(?: software)?(?: license)?(?: apl| asl)?(?: version)? v? ?2(?: 0)?(?: license)?",
    "MIT": r"(?:mit|expat)(?: x11| expat)?(?: (?:open source )?license)?",
    "BSD-2-Clause": r"(?:bsd 2 clause|(?:2|two) clause bsd|simplified bsd|freebsd(?= license))(?: license)?(?: simplified)?",
    "BSD-3-Clause": r"(?:bsd 3 clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)(?: license)?(?: new| revised)?",
    "0BSD": r"(?:0bsd|bsd zero clause|zero clause bsd)(?: license)?",
    "ISC": r"isc(?: license)?",
    "MPL-1.1": r"(?:mozilla public license|mpl)(?: mpl)?(?: version)? ?v? ?1 1",
    "MPL-2.0": r"(?:mozilla public license|mpl)(?: mpl)?(?: version)? ?v? ?2(?: 0)?",
    "EPL-1.0": r"(?:eclipse public license|epl)(?: epl)?(?: version)? ?v? ?1(?: 0)?",
    "EPL-2.0": r"(?:eclipse public license|epl)(?: epl)?(?: version)? ?v? ?2(?: 0)?",
    "EUPL-1.2": r"(?:european union public license|eupl)(?: eupl)?(?: version)? ?v? ?1 2",
    "BSL-1.0": r"boost software license(?: version)?(?: v? ?1 0)?",
    "Artistic-2.0": r"artistic license(?: version)? v? ?2(?: 0)?",
    "Zlib": r"zlib(?: libpng)?(?: license)?",
    "Unlicense": r"unlicense(?: license)?",
    "WTFPL": r"(?:wtfpl|do what the fuck you want to public license)",
    "CC0-1.0": r"(?:creative commons (?:cc0|cc zero|zero)|cc0|cc zero)(?: v?1 0)?(?: universal)?(?: public domain dedication)?(?: license)?",
}
#: GNU licences: the version may stand before or after the name, and later ones may be allowed.
GNU = (r"(?:version )?(?:v?(?P<v0>[123])(?: (?P<m0>[01]))?(?P<l0> or (?:at your option )?(?:any )?(?:later|newer)(?: version)?)? of the )?"
       r"(?:gnu )?(?P<kind>(?:affero |lesser |library )?(?:general public license|gpl)|agpl|lgpl)(?: license)?(?: [al]?gpl)?"
       r"(?: as published by the free software foundation(?: inc)?)?"
       r"(?:(?: either)?(?: version)? ?v? ?(?P<v1>[123])(?: (?P<m1>[01])\b)?)?(?: of the license)?(?: license)?"
       r"(?: as published by the free software foundation(?: inc)?)?"
       r"(?P<l1> or (?:at your option )?(?:any )?(?:later|newer|higher)(?: versions?)?)?(?P<only> only)?")
#: Creative Commons licences: attribution, then further conditions, then the version.
COMMONS = (r"(?:creative commons|cc)(?: license)?(?: cc)? (?:by|attribution)(?P<nc> nc| non ?commercial)?(?P<nd> nd| no ?deriv\w*| no derivative works)?"
           r"(?P<sa> sa| share ?alike)?(?: license)?(?: version)? v?(?P<cc>[1-4]) (?P<ccm>[05])(?: international| unported| generic)?(?: public)?(?: license)?")
#: Sentences of the licences' own texts, each by the words it begins with or has in its middle.
SENTENCES = {
    "apache-compliance": r"you may not use this file except in compliance with the license",
    "apache-as-is": r"unless required by applicable law or agreed to in writing software distributed under the license "
                    r"is distributed on an as is basis",
    "apache-title": r"apache license version 2 0 january 2004",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": r"the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in "
                  r"all copies or substantial portions of the software",
    "as-is": r"the software is provided as is without warranty of any kind",
    "isc-grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is "
                 r"hereby granted provided that the above copyright notice",
    "0bsd-grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is "
                  r"hereby granted(?! provided)",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-names": r"(?:neither the names? of (?:\w+ ){1,20}?|the names? of (?:\w+ ){1,20}?may not )(?:may )?be used to endorse or promote products",
    "gpl2-title": r"gnu general public license version 2 june 1991",
    "gpl3-title": r"gnu general public license version 3 29 june 2007",
    "lgpl21-title": r"gnu lesser general public license version 2 1 february 1999",
    "lgpl3-title": r"gnu lesser general public license version 3 29 june 2007",
    "agpl3-title": r"gnu affero general public license version 3 19 november 2007",
    "mpl-notice": r"this source code form is subject to the terms of the mozilla public license v 2 0",
    "mpl-title": r"mozilla public license version 2 0 1 definitions",
    "epl1-title": r"eclipse public license v 1 0 the accompanying program is provided under the terms of this",
    "epl2-title": r"eclipse public license v 2 0 the accompanying program is provided under the terms of this",
    "unlicense-grant": r"this is free and unencumbered software released into the public domain",
    "boost-grant": r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including commercial applications",
    "cc0-title": r"cc0 1 0 universal(?: creative commons corporation)? (?:statement of purpose|is not a law firm)",
    "cc0-waiver": r"has waived all copyright and related or neighboring rights to",
}
#: Licences and the sentence sequences that state them; longer sequences are tried first. A licence
#: that a sentence names is an identifier of its own.
RULES = [
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("Apache-2.0", "apache-compliance", "apache-as-is")),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant", "as-is")),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant", "as-is")),
    ("0BSD", ("0bsd-grant",)),
    ("Unlicense", ("unlicense-grant", "as-is")),
    ("Unlicense", ("unlicense-grant",)),
    ("BSL-1.0", ("boost-grant", "as-is")),
    ("BSL-1.0", ("boost-grant",)),
    ("Apache-2.0", ("apache-title",)),
    ("GPL-2.0", ("gpl2-title",)),
    ("GPL-3.0", ("gpl3-title",)),
    ("LGPL-2.1", ("lgpl21-title",)),
    ("LGPL-3.0", ("lgpl3-title",)),
    ("AGPL-3.0", ("agpl3-title",)),
    ("MPL-2.0", ("mpl-notice",)),
    ("MPL-2.0", ("mpl-title",)),
    ("EPL-1.0", ("epl1-title",)),
    ("EPL-2.0", ("epl2-title",)),
    ("Zlib", ("zlib-grant",)),
    ("CC0-1.0", ("cc0-title",)),
    ("CC0-1.0", ("cc0-waiver",)),
]
#: Every statement has one of these, so other texts need no look.
CUE = (r"(?i)licen[sc]|copyright|permission|redistribut|public\s+domain|creative\s+commons|gpl|"
       r"under\s+(?:\w+\s+){0,4}(?:apache|mit|expat|bsd|\w+[ -]clause|isc|mpl|epl|eupl|zlib|wtfpl|cc0|cc[ -]by)\b")
_SENTENCES = [(key, re.compile(rf"\b{p}\b")) for key, p in SENTENCES.items()]
_ONE_NAME = f"(?:(?P<gnu>{GNU})|(?P<commons>{COMMONS})|" + "|".join(f"(?P<n{k}>{p})" for k, p in enumerate(NAMES.values())) + r")\b"
#: A name after words such as "the terms of either"; the file and address of a licence may stand between two names.
_NAME = re.compile(r"(?:(?: (?:license )?apache)?(?: or)? https? (?:www )?apache org licenses license 2 0(?: txt)?)?"
                   r"(?: (?:the|an?|any|one|both|either|of|terms|conditions|provisions|following|and|or|licenses?|at|your|option))*?"
                   rf" (?P<name>{_ONE_NAME})")
#: What puts a work under the licence whose name follows; a denial does not.
_UNDER = re.compile(r"\b(?:this (?:\w+ )?(?:is|are) )?(?:free software you (?:can|may) )?(?<!\bnot )(?<!\bnever )(?<!\blonger )"
                    r"(?:(?:licensed|licenses|released|distributed|redistribute|published|provided|offered|shared|available|covered)"
                    r"(?: (?!under\b)\w+){0,7}? under|governed by|subject to)(?= )")
_FIELD = re.compile(r"(?im)^[^\w\n]*licen[sc]e[ \t\"']*[:=]([^\n]+)")
_SPDX = re.compile(r"SPDX-License-Identifier:[ \t(]*([A-Za-z0-9][\w.+:-]*(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+[A-Za-z0-9][\w.+:-]*)*)", re.I)
_SPDX_PART = re.compile(r"(?:(AND|OR|WITH)[ \t(]+)?([A-Za-z0-9][\w.+:-]*)", re.I)
_WORD = re.compile(r"\w+(?:\+(?!\+))?")
_SENTENCE_END = re.compile(r"[.!?:;](?=\s|$)|\n\s*\n|$")
#: The GNU licences end with a sample notice for others' programs; it says nothing about the text at hand.
_SAMPLE, SAMPLE_CHARS = re.compile(r"how to apply these terms to your new \w+"), 2000
_KNOWN = {name.lower(): name for name in NAMES}


def _words(text: str) -> tuple[str, list[int], list[re.Match]]:
    """Normalised text with a leading space, the place of each word in it, and the words' matches in ``text``."""
    found = [*_WORD.finditer(text)]
    plain = [m[0].lower().replace("licence", "license").replace("+", " or later") for m in found]
    return " " + " ".join(plain), [*accumulate((len(w) + 1 for w in plain), initial=1)], found


def _identifier(m: re.Match) -> str | None:
    """SPDX identifier of a name, or None for a GNU name that says no version and has no such identifier."""
    if m["gnu"]:
        kind = "AGPL" if m["kind"][0] == "a" else "GPL" if m["kind"][0] == "g" else "LGPL"
        version, minor = m["v0"] or m["v1"], m["m0"] or m["m1"] or "0"
        if not version:
            # Without a version, the licences allow any that was ever published.
            return {"GPL": "GPL-1.0-or-later", "LGPL": "LGPL-2.0-or-later", "AGPL": "AGPL-3.0-or-later"}[kind]
        return f"{kind}-{version}.{minor}" + ("-or-later" if m["l0"] or m["l1"] else "-only" if m["only"] else "")
    if m["commons"]:
        parts = "".join(x for x, on in (("-NC", m["nc"]), ("-ND", m["nd"]), ("-SA", m["sa"])) if on)
        return f"CC-BY{parts}-{m['cc']}.{m['ccm']}"
    return next(name for k, name in enumerate(NAMES) if m[f"n{k}"])


def _named(plain: str, at: int) -> Iterator[tuple[int, int, str]]:
    """Start, end and identifier of the names that follow one another from ``at``."""
    while m := _NAME.match(plain, at):
        yield m.start("name"), m.end(), _identifier(m)
        at = m.end()


def known_sentences(text: str) -> list[tuple[int, int, str]]:
    """Start, end and identifier of each known sentence, in order."""
    plain, places, words = _words(text)

    def start(at: int) -> int:
        return words[bisect_right(places, at) - 1].start()

    def end(at: int) -> int:
        return words[bisect_right(places, at - 1) - 1].end()

    out, samples = [], [m.end() for m in _SAMPLE.finditer(plain)]
    for key, pattern in _SENTENCES:
        for m in pattern.finditer(plain):
            out.append((start(m.start()), _SENTENCE_END.search(text, end(m.end())).start(), key))
    own = {(a, b) for a, b, key in out if key in ("mpl-notice", "epl1-title", "epl2-title")}
    at = 0
    while m := _UNDER.search(plain, at):
        at, first = m.end(), m.start()
        for a, b, name in _named(plain, m.end()):
            inside = any(x <= start(a) < y for x, y in own) or any(x < a < x + SAMPLE_CHARS for x in samples)
            if not inside:
                out.append((start(a if first is None else first), end(b), name))
            at, first = b, None
    for m in _FIELD.finditer(text):
        line, line_places, line_words = _words(m[1])
        for k, (_, b, name) in enumerate(_named(line, 0)):
            last = line_words[bisect_right(line_places, b - 1) - 1].end()
            out.append((m.start() + len(m[0]) - len(m[0].lstrip()) + k, m.start(1) + last, name))
    for m in _SPDX.finditer(text):
        for part in _SPDX_PART.finditer(m[1]):
            if (part[1] or "").upper() != "WITH":
                name = part[2].rstrip(".:")
                out.append((m.start(), m.start(1) + part.start(2) + len(name), _KNOWN.get(name.lower(), name)))
    return sorted(set(out))


def license_spans(text: str) -> list[dict]:
    """Licences stated in ``text`` with the code-point span and the sentence identifiers of each."""
    sentences, out, at = known_sentences(text), [], 0
    while at < len(sentences):
        ids = tuple(s[2] for s in sentences[at:])
        named = None if ids[0] in SENTENCES else (ids[0], ids[:1])
        rule = next(((name, seq) for name, seq in RULES if ids[:len(seq)] == seq), named)
        if rule:
            last = sentences[at + len(rule[1]) - 1]
            out.append({"license": rule[0], "start": sentences[at][0], "end": last[1], "sentences": list(rule[1])})
        at += len(rule[1]) if rule else 1
    return out


def documents_with_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``licenses`` (licence, start, end, sentences), an empty list if none.

    Null and empty texts have none; repeated rows each keep their row.
    """
    kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("sentences", pa.list_(pa.string()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(len(batch))]
            hits = pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(batch["text"], CUE), False))
            for row, text in zip(hits.to_pylist(), batch["text"].take(hits).to_pylist()):
                found[row] = license_spans(text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], [id_col, "licenses"])
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"`{id_col}` {id_type}, licenses array<struct<license: string, start: int, end: int, sentences: array<string>>>")
