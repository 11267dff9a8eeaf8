"""Replace personal data by pseudonyms of the same format.

Found values are encrypted within their format by a keyed Feistel network: a card number
becomes another valid card number, a date another date. Equal values get equal pseudonyms in
every document, so records stay linked, and only the holder of the key can go back.
"""

from __future__ import annotations

import hashlib
import ipaddress
import math
import re
from collections.abc import Callable, Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame

ROUNDS = 10


def permute(value: int, size: int, key: bytes, tweak: str, back: bool = False) -> int:
    """A keyed permutation of 0 .. size - 1.

    The value is cut into two digits to the base ``ceil(sqrt(size))``; each round adds a keyed
    hash of one digit to the other. Results outside the range are permuted again.
    """
    if size < 2:
        return value
    base = math.isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, base)
        for k in reversed(range(ROUNDS)) if back else range(ROUNDS):
            if back:
                left, right = (right - _hash(left, k, key, tweak)) % base, left
            else:
                left, right = right, (left + _hash(right, k, key, tweak)) % base
        value = left * base + right
        if value < size:
            return value


def _hash(digit: int, turn: int, key: bytes, tweak: str) -> int:
    said = f"{tweak}:{turn}:{digit}".encode()
    return int.from_bytes(hashlib.blake2b(said, key=key, digest_size=16).digest(), "big")


def luhn(digits: str) -> int:
    """The check digit that belongs after ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _digits(text: str, new: str) -> str:
    """``text`` with its digits replaced in order."""
    rest = iter(new)
    return re.sub("[0-9]", lambda _: next(rest), text)


def _number(digits: str, key: bytes, kind: str, back: bool) -> str:
    n = len(digits)
    return str(permute(int(digits), 10 ** n, key, f"{kind}{n}", back)).zfill(n)


# How cards are written.
_CARDS = [re.compile(x + r"(?!\d)", re.ASCII) for x in (
    r"\d{13,19}", r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}\1\d{1,3}", r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}", r"\d{4}([ -])\d{6}\1\d{4,5}")]
_GROUP = re.compile("(?<![0-9])[0-9]")
_LONGEST = 24  # characters of a card number


def _valid(text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    return luhn(digits[:-1]) == int(digits[-1])


def _cards(run: str, start: int, end: int) -> list[tuple[int, int]]:
    """Where valid card numbers begin in this part of a run of digits."""
    found, at = [], start
    for group in _GROUP.finditer(run, start):
        if group.start() >= end:
            break
        if group.start() >= at:
            card = next((m for m in (x.match(run, group.start()) for x in _CARDS) if m and _valid(m[0])), None)
            if card:
                found.append(card.span())
                at = card.end()
    return found


def _card(m: re.Match, key: bytes, back: bool) -> list[tuple[int, int, str]]:
    """An expiry date, a security code or another number may stand beside a card. One in ten rows of
    four numbers has a right check digit by chance, so numbers in groups count only if they are half of the run.

    A pseudonym that would make the run read differently is permuted again, so that the way back finds the same cards.
    """
    run = m[0]
    found = _cards(run, 0, len(run))
    rare = 2 * sum(b - a for a, b in found) < len(run)
    before = [0, *(b for _, b in found)]
    changed = []
    for (a, b), last in zip(found, before):
        if rare and not run[a:b].isdigit():
            continue
        # No other card begins between the last one and this. The character before shows whether a number is cut.
        start = max(last, a - _LONGEST)
        cut = min(start, 1)
        left, card, right = run[start - cut:a], run[a:b], run[b:b + _LONGEST]
        while True:
            digits = re.sub("[^0-9]", "", card)
            body = digits[0] + _number(digits[1:-1], key, "card", back)
            card = _digits(card, f"{body}{luhn(body)}")
            if _cards(left + card + right, cut, len(left + card)) == [(len(left), len(left + card))]:
                break
        changed.append((m.start() + a, m.start() + b, card))
    return changed


# Ten digits, or three groups of them, are a phone number only after such a word.
_CALL = re.compile(r"\b(?:call|dial|ring|text|sms|fax|cell|contact|whatsapp|t[eé]l|phone|mobil)", re.I)
_NEAR = 30  # characters before the number that may hold the word
_DASHED = re.compile(r"\d{3}([.-])\d{3}\1\d{4}", re.ASCII)


def _phone(m: re.Match, key: bytes, back: bool) -> str | None:
    told = m["country"] or m["code"] or "(" in m[0] or _DASHED.fullmatch(m[0])
    if not told and not _CALL.search(m.string, max(0, m.start() - _NEAR), m.start()):
        return None
    country = m["country"] or m["code"] or m["first"] or ""
    rest = m[0][len(country):]
    digits = re.sub("[^0-9]", "", rest)
    return country + _digits(rest, _number(digits, key, "phone", back))


def _social(m: re.Match, key: bytes, back: bool) -> str | None:
    return _digits(m[0], _number(re.sub("-", "", m[0]), key, "social", back))


def _address(m: re.Match, key: bytes, back: bool) -> str | None:
    try:
        number = int(ipaddress.IPv4Address(m[0]))
    except ValueError:
        return None
    return str(ipaddress.IPv4Address(permute(number, 1 << 32, key, "ip", back)))


_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def _email(m: re.Match, key: bytes, back: bool) -> str | None:
    """Letters and digits of the part before the @ change, each within its kind."""
    name = m["name"].lower()
    sizes = [10 if c.isdigit() else 26 if c in _LETTERS else 1 for c in name]
    value, size = 0, 1
    for c, n in zip(name, sizes, strict=True):
        value, size = value * n + (int(c) if n == 10 else _LETTERS.index(c) if n == 26 else 0), size * n
    value = permute(value, size, key, "email" + re.sub("[a-z]", "a", re.sub("[0-9]", "0", name)), back)
    out = []
    for c, n in zip(reversed(name), reversed(sizes), strict=True):
        value, digit = divmod(value, n)
        out.append(str(digit) if n == 10 else _LETTERS[digit] if n == 26 else c)
    return "".join(reversed(out)) + m["host"]


_FIRST, _LAST = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


_MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December"]
_SHORT = [x[:3] for x in _MONTHS]


def _read_date(text: str) -> tuple[list[tuple[str, int | str]], int] | None:
    """How a date is written, and its day. Of two ways to read it, the month comes first unless dots part the numbers."""
    parts = re.findall("[0-9]+|[A-Za-z]+|[^0-9A-Za-z]+", text)
    name = next((x for x in parts if x.isalpha()), None)
    if name:
        orders = ["dy"]
    elif len(parts[0]) == 4:
        orders = ["ymd"]
    else:
        orders = ["dmy"] if parts[1] == "." else ["mdy", "dmy"]
    for order in orders:
        rest, form, value = iter(order), [], {}
        for x in parts:
            if x.isdigit():
                unit = next(rest)
                value[unit] = int(x)
                form.append((unit, len(x)))
            elif x.isalpha():
                names = _MONTHS if x in _MONTHS else _SHORT
                value["m"] = names.index(x) + 1
                form.append(("name", len(names[0])))
            else:
                form.append(("", x))
        try:
            day = date(value["y"], value["m"], value["d"]).toordinal()
        except ValueError:
            continue
        if _FIRST <= day <= _LAST:
            return form, day
    return None


def _write_date(form: list[tuple[str, int | str]], day: int) -> str:
    at = date.fromordinal(day)
    units = {"y": at.year, "m": at.month, "d": at.day}
    names = {len(x[0]): x[at.month - 1] for x in (_MONTHS, _SHORT)}
    return "".join(how if not unit else names[how] if unit == "name" else str(units[unit]).zfill(how) for unit, how in form)


def _date(m: re.Match, key: bytes, back: bool) -> str | None:
    """Days that would be read differently in the same form are permuted again."""
    known = _read_date(m[0])
    if known is None:
        return None
    form, day = known
    while True:
        day = _FIRST + permute(day - _FIRST, _LAST - _FIRST + 1, key, "date", back)
        new = _write_date(form, day)
        if _read_date(new) == (form, day):
            return new


_MONTH = f"(?:{'|'.join(_MONTHS + _SHORT)})"
_CODE = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"  # country calling codes

# In this order: a later kind doesn't look inside an earlier kind's finds.
KINDS: dict[str, tuple[str, Callable[[re.Match, bytes, bool], str | list[tuple[int, int, str]] | None]]] = {
    "email": (r"(?P<name>[A-Za-z0-9._%+-]+)(?P<host>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})", _email),
    "ip": (r"(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\w]|\.\d)", _address),
    "date": (r"(?<![\w-])(?:\d{4}(?P<a>[-/.])\d\d(?P=a)\d\d|\d{1,2}(?P<b>[-/.])\d{1,2}(?P=b)\d{4}|"
             rf"\d{{1,2}}\.? {_MONTH},? \d{{4}}|{_MONTH}\.? \d{{1,2}},? \d{{4}})(?:(?=T\d)|(?![\w-]))", _date),
    "social": (r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])", _social),
    "card": (r"(?<![\w.+-])\d(?:[ -]?\d){12,}(?![\w-])", _card),
    "phone": (r"(?<![\w.-])(?:(?P<country>\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]?\d{3,4}|"
              rf"(?P<code>{_CODE})(?:[ .()/-]{{0,3}}\d){{6,12}}|(?P<first>1?[2-9])\d{{9}})(?![\w-])", _phone),
}
_PATTERNS = {kind: re.compile(pattern, re.ASCII) for kind, (pattern, _) in KINDS.items()}
_MAYBE = re.compile(rf"@|\d[\d .()/-]{{5}}|{_MONTH}\.? \d|\d\.? {_MONTH}", re.ASCII)


_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _matches(kind: str, text: str) -> Iterator[re.Match]:
    """The kind's candidates. Those of e-mail addresses are sought from the @, as a long text
    without spaces would otherwise be read again from each of its characters."""
    if kind != "email":
        yield from _PATTERNS[kind].finditer(text)
        return
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _NAME:
            start -= 1
        m = _PATTERNS[kind].match(text, start) if start < at else None
        if m:
            yield m
        last = m.end() if m else at + 1
        at = text.find("@", last)


def pseudonymise(text: str, key: bytes, back: bool = False) -> tuple[str, dict[str, int]]:
    """The text with pseudonyms, and how many values of each kind were replaced."""
    counts = dict.fromkeys(KINDS, 0)
    if not _MAYBE.search(text):
        return text, counts
    found: list[tuple[int, int, str]] = []
    open_ = text  # with earlier finds blanked out
    for kind, (_, change) in KINDS.items():
        here = []
        for m in _matches(kind, open_):
            new = change(m, key, back)
            here += [(m.start(), m.end(), new)] if isinstance(new, str) else new or []
        if here:
            rest, at = [], 0
            for a, b, _ in here:
                rest += open_[at:a], "_" * (b - a)
                at = b
            open_ = "".join(rest) + open_[at:]
        found += here
        counts[kind] = len(here)
    parts, at = [], 0
    for a, b, new in sorted(found):
        parts += text[at:a], new
        at = b
    return "".join(parts) + text[at:], counts


def replace_personal_data(docs: DataFrame, key: bytes, back: bool = False) -> DataFrame:
    """For ``docs`` (doc_id, text): doc_id, the text with pseudonyms, and ``n_<kind>`` for each kind.

    Null text stays null, with counts of 0. ``back`` restores the values from their pseudonyms.
    E-mail names come back in lower case.
    """
    def change(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [(None, dict.fromkeys(KINDS, 0)) if t is None else pseudonymise(t, key, back) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": [t for t, _ in done]}
                               | {f"n_{k}": [c[k] for _, c in done] for k in KINDS})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        change, f"doc_id {kind}, text string, " + ", ".join(f"n_{k} long" for k in KINDS))
