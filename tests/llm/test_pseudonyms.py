"""Pseudonyms: format, links and reversal. All personal values are made up for the test."""

from __future__ import annotations

import datetime
import random
import re

import pytest

from yieldcast.llm.pseudonyms import luhn_sum, permuted, pseudonymise, pseudonymised

KEY = b"a key for tests"
# invented values, none of them real
VALUES = {
    "card": ["4111 1111 1111 1111", "5500-0000-0000-0004", "378282246310005"],
    "email": ["Jane.Doe99@mail.example.com", "x@example.org"],
    "phone": ["+1 (017) 555-7713", "212-555-0147", "+49 170 1234567"],
    "ip": ["97.51.17.173", "255.255.255.255"],
    "date": ["2021-02-28", "31.12.1999", "02/29/2000", "25/12/2011"],
    "ssn": ["123-45-6789", "665-01-0001", "899-99-9999"],
    "iban": ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"],
    "secret": ["ede43f42c939b6405768150e0411590525cf889e"],
}


@pytest.mark.parametrize("n", [1, 2, 7, 100, 1000])
def test_permutation_covers_every_number(n):
    assert sorted(permuted(x, n, KEY, "f") for x in range(n)) == list(range(n))
    assert all(permuted(permuted(x, n, KEY, "f"), n, KEY, "f", back=True) == x for x in range(n))


@pytest.mark.parametrize("form", VALUES)
def test_values_keep_their_format_and_come_back(form):
    for value in VALUES[form]:
        text = f"Ask ({value}), or {value}."
        new, forms = pseudonymise(text, KEY)
        assert forms == [form, form]
        found = new[5 : 5 + len(value)]
        assert value not in new
        if form != "ip":
            assert new == f"Ask ({found}), or {found}."
            assert re.sub("[A-Za-z]", "a", re.sub("[0-9]", "9", found)) == re.sub("[A-Za-z]", "a", re.sub("[0-9]", "9", value)) or form == "secret"
        if form == "card":
            assert luhn_sum(re.sub("[^0-9]", "", found)) % 10 == 0
        assert pseudonymise(new, KEY, back=True)[0] == text


def test_what_is_not_valid_stays():
    text = "4111111111111112 999.1.1.1 2021-02-30 000-12-3456 GB00WEST12345698765432 1.2 version 3. 12345"
    assert pseudonymise(text, KEY) == (text, [])


@pytest.mark.parametrize(
    ("before", "value", "after"),
    [  # invented values, none of them real
        ("", "4111 1111 1111 1111", " 12/25"), ("", "4111111111111111", " 123"), ("123 ", "4111 1111 1111 1111", ""), ("12 34 ", "4111 1111 1111 1111", " 99 x"),
        ("", "3782 822463 10005", " 1234"), ("", "AT61 1904 3002 3457 3201", " BIC"), ("AB12 CDEF ", "AT61 1904 3002 3457 3201", " BIC CODE"),
        ("", "212-555-0147", " 4112"), ("No 7 ", "4111-1111-1111-1111", "-"),
    ],
)
def test_neighbours_do_not_hide_a_number(before, value, after):
    new, forms = pseudonymise(before + value + after, KEY)
    assert (new, len(forms)) == (before + pseudonymise(value, KEY)[0] + after, 1)
    assert value not in new


def test_a_date_has_one_pseudonym_in_all_notations():
    seen = set()
    for n in range(0, 73_000, 37):
        day = datetime.date(1900, 1, 1) + datetime.timedelta(n)
        y, m, d = day.year, day.month, day.day
        notations = [f"{y}-{m:02d}-{d:02d}", f"{d:02d}.{m:02d}.{y}", f"{d}.{m}.{y}", f"{m}/{d}/{y}", f"{m:02d}/{d:02d}/{y}"]
        if d > 12:
            notations.append(f"{d}/{m}/{y}")
        new = [pseudonymise(v, KEY)[0] for v in notations]
        iso = new[0]
        y2, m2, d2 = (int(x) for x in iso.split("-"))
        assert new[1:5] == [f"{d2:02d}.{m2:02d}.{y2}", f"{d2}.{m2}.{y2}", f"{m2}/{d2}/{y2}", f"{m2:02d}/{d2:02d}/{y2}"]
        assert new[5:] == [f"{d2}/{m2}/{y2}"][: len(new) - 5]
        assert [len(v) for v in new] == [len(v) for v in notations]
        assert [pseudonymise(v, KEY, back=True)[0] for v in new] == notations
        seen.add(iso)
    assert len(seen) == len(range(0, 73_000, 37))


def test_numbers_side_by_side():
    values = ["212-555-0147", "4111 1111 1111 1111", "5500 0000 0000 0004"]  # invented
    assert pseudonymise(" ".join(values), KEY) == (" ".join(pseudonymise(v, KEY)[0] for v in values), ["phone", "card", "card"])


def test_documents(spark):
    r = random.Random(2)
    rows = [(1, None), (2, ""), (3, "clean text"), (4, "Call 212-555-0147"), (5, "x" * 200_000 + " 212-555-0147"), (5, "a@b.cd " * 3), (None, str(r.random()))]
    got = pseudonymised(spark.createDataFrame([(i, t, "f") for i, t in rows], "doc_id long, text string, forms string"), KEY).collect()
    assert [len(x.forms) for x in got][:6] == [0, 0, 0, 1, 1, 3]
    assert [x.text for x in got][:3] == [None, "", "clean text"]
    assert pseudonymised(spark.createDataFrame([], "doc_id long, text string"), KEY).collect() == []
    assert got[3].text[-12:] == got[4].text[-12:] != "212-555-0147"
