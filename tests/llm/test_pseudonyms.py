"""Pseudonyms of made-up personal data: formats, links and permutations."""

from __future__ import annotations

import re

from flightdeck.llm.pseudonyms import luhn_digit, permute, pseudonymise, pseudonymise_documents

# All values are made up for the test.
PRIVATE = [
    "4111 1111 1111 1111", "4111111111111111", "+1 (389) 555-5010", "389-555-5010", "192.168.10.7", "123-45-6789",
    "2015-02-28", "02/28/2015", "28.2.2015", "GB82 WEST 1234 5698 7654 32", "Ann.Lee+1@mail.example.com",
    "24be64439e3e49cf46b2d7c90f3602a3d0b907ff",
]
OTHER = ["4111111111111112", "999.1.1.1", "2015-02-30", "000-12-3456", "GB83 WEST 1234 5698 7654 32", "1234567", "1.2.3", "a@b", "§ 12/13"]


def test_permutes_all_values():
    for size in (1, 2, 10, 97, 1000):
        assert sorted(permute(x, size, b"k", "t") for x in range(size)) == list(range(size))


def test_formats_and_links(spark):
    new = [pseudonymise(f"x {v}, y", b"k") for v in PRIVATE]
    for value, (text, count) in zip(PRIVATE, new, strict=True):
        assert count == 1 and value not in text
        if value != "28.2.2015":
            assert re.sub("[a-zA-Z0-9]", "#", text) == re.sub("[a-zA-Z0-9]", "#", f"x {value}, y") or "." in value
    found = [t[2:-3] for t, _ in new]
    assert found[0].replace(" ", "") == found[1] and luhn_digit(found[1][:-1]) == found[1][-1]
    assert re.sub(r"\D", "", found[2])[1:] == re.sub(r"\D", "", found[3])
    year, month, day = found[6].split("-")
    assert (found[7], found[8]) == (f"{month}/{day}/{year}", f"{day}.{month}.{year}")
    for value in OTHER:
        assert pseudonymise(value, b"k") == (value, 0)
    rows = [(1, None, 5), (2, "", 5), (3, " ".join(PRIVATE), 5), (3, "é" * 9, None)]
    got = pseudonymise_documents(spark.createDataFrame(rows, "doc_id long, text string, id int"), "k").collect()
    assert [(r.text is None, r.n_pseudonyms) for r in got] == [(True, 0), (False, 0), (False, len(PRIVATE)), (False, 0)]


def test_any_area_code():
    # Made-up numbers, of which no exchange would give out the first two.
    for value in ("+1 (017) 555-7713", "123-055-0199", "(999) 999-9999"):
        text, count = pseudonymise(f"call {value}.", b"k")
        assert count == 1 and value not in text and re.sub(r"\d", "#", text) == re.sub(r"\d", "#", f"call {value}.")


def test_numbers_beside_a_card():
    # Made-up dates and codes around a card number for tests.
    for card in ("4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"):
        new = pseudonymise(card, b"k")[0]
        for text in ("{} 12/27", "{} 123", "77 {}", "77-{}", "12 345 {} 123", "{0} {0}"):
            assert pseudonymise(text.format(card), b"k")[0] == text.format(new)
    text, count = pseudonymise("1234567 389-555-5010", b"k")
    assert count == 1 and text.startswith("1234567 ") and "389-555-5010" not in text
