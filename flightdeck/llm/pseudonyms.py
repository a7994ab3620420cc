"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A value is found by its pattern and then validated, so other numbers stay as
they are; of phone numbers the format alone decides. It is replaced by another
valid value in the same format. The
replacement is a keyed permutation, a Feistel network over all values of the
kind: equal values get equal pseudonyms in every document and in every
spelling, and different values never share one. Nobody can undo it or link it
to the value without the key.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Callable, Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyz"

CARD = r"(?P<card>\d(?:[ -]?\d){12,18}(?![\w]|[.-]\d))"
PATTERN = re.compile(
    r"""
      (?P<email>\b[A-Za-z0-9][\w.+-]{0,63}(?=@[\w-]+(?:\.[\w-]+)+))
    | (?P<iban>\b[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b)
    | (?P<hex>(?<![0-9A-Za-z])(?=[a-f]*\d)(?=\d*[a-f])[0-9a-f]{32,64}(?![0-9A-Za-z]))
    | (?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d))
    | (?P<date>(?<![\d/.-])(?:\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4})(?![\d/-]|\.\d))
    | (?P<ssn>(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-]))
    | (?P<phone>(?<![\w+])(?:\+1[ .-]?)?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d))
    | (?<![\w.-])"""
    + CARD,
    re.VERBOSE,
)
CARD_INSIDE = re.compile(CARD)
# Numbers in the groups that cards are printed in.
PRINTED_CARD = re.compile(
    r"(?<!\d)(?=(\d{13,19}(?!\d)|\d{4}([ -])\d{4}\2\d{4}\2\d{4}(?!\d)|\d{4}([ -])\d{6}\3\d{4,5}(?!\d)))"
)


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A permutation of the numbers below ``size``, one for each key and kind."""
    half = isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, half)
        for i in range(ROUNDS):
            mixed = hashlib.blake2b(f"{kind}|{size}|{i}|{right}".encode(), key=key).digest()
            left, right = right, (left + int.from_bytes(mixed, "big")) % half
        value = left * half + right
        if value < size:
            return value


def _among(value: int, size: int, key: bytes, kind: str, valid: Callable[[int], bool]) -> int:
    """A permutation of only those numbers below ``size`` that are valid."""
    value = permute(value, size, key, kind)
    while not valid(value):
        value = permute(value, size, key, kind)
    return value


def _refill(text: str, characters: str) -> str:
    """``text`` with its letters and digits replaced in turn."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in text)


def luhn_digit(digits: str) -> str:
    """The check digit of a card number without it."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if len(digits) < 13 or luhn_digit(digits[:-1]) != digits[-1] or not digits.strip("0"):
        return None
    n = len(digits) - 2
    body = digits[0] + f"{permute(int(digits[1:-1]), 10**n, key, 'card' + digits[0]):0{n}d}"
    return _refill(text, body + luhn_digit(body))


def _phone(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    return _refill(text, digits[:-10] + f"{permute(int(digits[-10:]), 10**10, key, 'phone'):010d}")


def _ssn(text: str, key: bytes) -> str | None:
    valid = lambda x: x // 10**6 not in (0, 666) and x < 9 * 10**8 and x // 10**4 % 100 > 0 and x % 10**4 > 0
    value = int(text.replace("-", ""))
    return _refill(text, f"{_among(value, 10**9, key, 'ssn', valid):09d}") if valid(value) else None


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip")
    return ".".join(map(str, value.to_bytes(4, "big")))


def _iban_valid(code: str) -> bool:
    return int("".join(str(ALPHABET.index(c)) for c in (code[4:] + code[:4]).lower())) % 97 == 1


def _iban(text: str, key: bytes) -> str | None:
    code = text.replace(" ", "")
    places = [i for i in range(4, len(code)) if code[i].isdigit()]
    if not _iban_valid(code) or not places:
        return None
    frame = re.sub(r"\d", "#", code)
    digits = "".join(code[i] for i in places)
    new = list(code)
    for i, d in zip(places, f"{permute(int(digits), 10 ** len(places), key, frame):0{len(places)}d}", strict=True):
        new[i] = d
    body = "".join(new)
    return _refill(text, next(c for n in range(2, 99) if _iban_valid(c := f"{body[:2]}{n:02d}{body[4:]}")))


def _date(text: str, key: bytes) -> str | None:
    mark = "-" if "-" in text else "/" if "/" in text else "."
    order = {"-": "ymd", "/": "mdy", ".": "dmy"}[mark]
    parts = text.split(mark)
    for order in (order, "dmy") if mark == "/" else (order,):
        numbers = dict(zip(order, map(int, parts), strict=True))
        try:
            day = datetime.date(numbers["y"], numbers["m"], numbers["d"]).toordinal() - FIRST_DAY
        except ValueError:
            continue
        if not 0 <= day < DAYS:
            return None
        # Short fields have no room for a longer number, so all are written in full.
        new = datetime.date.fromordinal(permute(day, DAYS, key, "date") + FIRST_DAY)
        return mark.join({"y": f"{new.year}", "m": f"{new.month:02d}", "d": f"{new.day:02d}"}[c] for c in order)
    return None


def _letters(text: str, key: bytes, base: int, kind: str) -> str | None:
    characters = "".join(c for c in text.lower() if c in ALPHABET[:base])
    if not characters:
        return None
    value, new = permute(int(characters, base), base ** len(characters), key, f"{kind}{len(characters)}"), ""
    for _ in characters:
        value, digit = divmod(value, base)
        new = ALPHABET[digit] + new
    return "".join((new[0], new := new[1:])[0] if c.lower() in ALPHABET[:base] else c for c in text)


REPLACE: dict[str, Callable[[str, bytes], str | None]] = {
    "card": _card,
    "phone": _phone,
    "ssn": _ssn,
    "ip": _ip,
    "iban": _iban,
    "date": _date,
    "email": lambda text, key: _letters(text, key, 36, "email"),
    "hex": lambda text, key: _letters(text, key, 16, "hex"),
}


def _card_end(text: str, start: int, end: int, key: bytes) -> int | None:
    """Where the card that starts a run of digit groups ends. The longest valid
    number counts, unless a card in its usual groups starts later inside it."""
    for stop in reversed([start + g.end() for g in re.finditer(r"\d+", text[start:end])]):
        if _card(text[start:stop], key):
            usual = PRINTED_CARD.match(text, start)
            later = () if usual and usual[1] == text[start:stop] else PRINTED_CARD.finditer(text, start + 1, end + 24)
            if not any(c.start() < stop and _card(c[1], key) for c in later):
                return stop
    return None


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms, and how many it has. Where no card starts a run
    of digit groups, the search goes on at its second group."""
    parts, copied, at, count, inside = [], 0, 0, 0, False
    while found := (inside and (PATTERN.match(text, at) or CARD_INSIDE.match(text, at))) or PATTERN.search(text, at):
        (start, end), inside = found.span(), False
        at = end
        if found.lastgroup == "card":
            at = _card_end(text, start, end, key)
            if at is None:
                second = re.compile(r"\d+[ -]").match(text, start, end)
                at, inside = (second.end(), True) if second else (end, False)
                continue
        new = REPLACE[found.lastgroup](text[start:at], key)
        if new is not None:
            parts += [text[copied:start], new]
            copied = at
            count += 1
    return "".join(parts) + text[copied:], count


def pseudonymise_documents(
    docs: DataFrame, key: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Replace, in every text, valid payment cards (Luhn), IBANs (mod 97),
    social security numbers, all numbers in a North American phone format, IPv4 addresses and
    calendar dates, as well as the names in e-mail addresses and hexadecimal
    secrets of 32 characters or more.

    Returns the id, ``text`` and ``n_pseudonyms``. A null text stays null. Rows
    that share an id are all returned, other columns are not."""
    secret = hashlib.blake2b(key.encode()).digest()
    kind = docs.schema[id_column].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(None, 0) if t is None else pseudonymise(t, secret) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([t for t, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())],
                names=["id", "text", "n_pseudonyms"],
            )

    return (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .mapInArrow(apply, f"id {kind}, text string, n_pseudonyms long")
        .withColumnRenamed("id", id_column)
    )
