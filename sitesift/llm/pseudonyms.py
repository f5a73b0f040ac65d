"""Pseudonyms for personal data that keep each value's format.

E-mail names, phone numbers, payment cards, bank accounts (IBAN), social security
numbers, network addresses, dates and quoted access tokens are validated, read as a number within their own format, and
permuted there by a keyed Feistel network. Equal values get equal pseudonyms in
every document, different values different ones, and the text keeps its length.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ROUNDS = 8
PATTERN = re.compile(
    r"(?P<email>(?<![\w.+%-])[\w.+%-]+(?=@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}))"
    r"|(?P<secret>(?i:token|secret|password|api_?key)['\"]?\s*[:=]\s*['\"])(?P<value>[\w+/=.-]{8,})(?=['\"])"
    r"|(?<![\w.])(?:"
    r"(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?!\w|\.\d)"
    r"|(?P<date>\d{4}([-/.])\d\d?\6\d\d?|\d\d?([-/.])\d\d?\7\d{4})(?!\w)"
    r"|(?P<ssn>\d{3}-\d\d-\d{4})(?![\w-])"
    r"|(?P<iban>[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"
    r"|(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\w)"
    r"|(?P<card>\d(?:[ -]?\d){12,18})(?!\w))")
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 73_049
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))


def permuted(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of 0 .. size - 1: Feistel rounds on halves, repeated until the value is in range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for r in range(ROUNDS):
            digest = blake2b(f"{tweak}:{size}:{r}:{right}".encode(), key=key, digest_size=32).digest()
            left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def _alphabets(text: str, hexadecimal: bool) -> list[str]:
    """The sets of characters within which those of ``text`` are replaced."""
    alone = ("0123456789", "0123456789abcdef", "0123456789ABCDEF") if hexadecimal else ()
    return next(([s] for s in alone if not set(text) - set(s)),
                ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"])


def _permute_characters(text: str, key: bytes, tweak: str, hexadecimal: bool = True) -> str:
    """Permute digits among digits and ASCII letters among letters of the same case; the rest stays.

    With ``hexadecimal``, a text of hexadecimal digits stays one, and no other text becomes one.
    """
    alphabets = _alphabets(text, hexadecimal)
    while True:
        text = _permute_within(text, alphabets, key, tweak)
        if _alphabets(text, hexadecimal) == alphabets:
            return text


def _permute_within(text: str, alphabets: list[str], key: bytes, tweak: str) -> str:
    sets = [next((s for s in alphabets if c in s), c) for c in text]
    value, size = 0, 1
    for c, s in zip(text, sets):
        value, size = value * len(s) + s.index(c), size * len(s)
    value, out = permuted(value, size, key, tweak), []
    for s in reversed(sets):
        value, k = divmod(value, len(s))
        out.append(s[k])
    return "".join(reversed(out))


def _luhn_digit(digits: str) -> str:
    """The check digit that completes ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), text)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if _luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = digits[0] + _permute_characters(digits[1:-1], key, "card" + digits[0])
    return _refill(text, body + _luhn_digit(body))


def _date(text: str, key: bytes) -> str | None:
    """Year first, or day first; a date that is only valid with the month first stays one of that kind."""
    parts = re.split(r"\D", text)
    for order in ["ymd"] if len(parts[0]) == 4 else ["dmy", "mdy"]:
        given = {c: int(p) for c, p in zip(order, parts)}
        try:
            number = dt.date(given["y"], given["m"], given["d"]).toordinal() - FIRST_DAY
        except ValueError:
            continue
        while 0 <= number < DAYS:
            number = permuted(number, DAYS, key, "date")
            day = dt.date.fromordinal(FIRST_DAY + number)
            new = [str({"y": day.year, "m": day.month, "d": day.day}[c]).zfill(len(p)) for c, p in zip(order, parts)]
            if [*map(len, new)] == [*map(len, parts)] and (order != "mdy" or day.day > 12):
                return _refill(text, "".join(new))
    return None


def _ssn(text: str, key: bytes) -> str | None:
    """Area, group and serial number are never all zeros, nor the area 666 or from 900 on."""
    def valid(digits: str) -> bool:
        return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"
    digits = text.replace("-", "")
    if not valid(digits):
        return None
    while not valid(digits := f"{permuted(int(digits), 10**9, key, 'ssn'):09}"):
        pass
    return _refill(text, digits)


def _iban(text: str, key: bytes) -> str | None:
    """The account within its country and format, with new check digits. Words behind it may be part of ``text``."""
    def rest(account: str) -> int:
        return int("".join(str(int(c, 36)) for c in account)) % 97
    while len(plain := text.replace(" ", "")) >= 15:
        if rest(plain[4:] + plain[:4]) == 1:
            body = _permute_characters(plain[4:], key, "iban" + plain[:2], hexadecimal=False)
            left = iter(f"{plain[:2]}{98 - rest(body + plain[:2] + '00'):02}{body}")
            return "".join(c if c == " " else next(left) for c in text)
        text = text.rpartition(" ")[0]
    return None


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    # Each number keeps its count of digits, and so the text its length.
    ranges = [{1: (0, 10), 2: (10, 100), 3: (100, 256)}[len(str(p))] for p in parts]
    value, size = 0, 1
    for p, (a, b) in zip(parts, ranges):
        value, size = value * (b - a) + p - a, size * (b - a)
    value, out = permuted(value, size, key, "ip"), []
    for a, b in reversed(ranges):
        value, k = divmod(value, b - a)
        out.append(str(a + k))
    return ".".join(reversed(out)) if text == ".".join(map(str, parts)) else None


def _phone(text: str, key: bytes) -> str:
    country = re.match(r"\+\d{1,3}|", text)[0]
    digits = re.sub(r"\D", "", text[len(country):])
    return country + _refill(text[len(country):], _permute_characters(digits, key, "phone"))


def replacer(key: bytes) -> Callable[[str], tuple[str, list[dict]]]:
    """A function from a text to its pseudonymised text and the replaced spans."""
    kinds = {"card": _card, "date": _date, "ip": _ip, "phone": _phone, "ssn": _ssn, "iban": _iban,
             "email": lambda t, k: _permute_characters(t, k, "email"),
             "value": lambda t, k: _permute_characters(t, k, "secret")}

    @lru_cache(maxsize=100_000)
    def pseudonym(kind: str, value: str) -> str | None:
        return kinds[kind](value, key)

    def run(text: str) -> tuple[str, list[dict]]:
        parts, spans, at = [], [], 0
        for m in PATTERN.finditer(text):
            kind = m.lastgroup
            new = pseudonym(kind, m[kind])
            if new is not None:
                start = m.start(kind)
                end = start + len(new)
                parts += [text[at:start], new]
                at = end
                spans.append({"kind": "secret" if kind == "value" else kind, "start": start, "end": end})
        return "".join(parts) + text[at:], spans
    return run


def pseudonymise(docs: DataFrame, key: bytes, text_col: str = "text", spans_col: str = "pseudonyms") -> DataFrame:
    """``docs`` with personal data in the text replaced, and the replaced spans (code points) in ``spans_col``.

    Numbers that fail validation (check digits, calendar date, address range)
    stay as they are. A null text stays null with no spans. All other columns and
    rows pass unchanged; an existing ``spans_col`` is replaced.
    """
    docs = docs.drop(spans_col)
    schema = T.StructType([*docs.schema.fields, T.StructField(spans_col, SPANS)])
    at = docs.columns.index(text_col)
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replace = replacer(key)
        for batch in batches:
            texts = batch.column(at)
            spans: list[list[dict]] = [[] for _ in range(len(batch))]
            rows = pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, r"[0-9@=:]"), False)).to_pylist()
            new = texts.to_pylist() if rows else texts
            for row in rows:
                new[row], spans[row] = replace(new[row])
            columns = list(batch.columns)
            columns[at] = pa.array(new, texts.type) if rows else texts
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, span_type)], schema.names)
    return docs.mapInArrow(run, schema)
