"""Replacement of personal data; all names, numbers and addresses are made up for the test."""

import re

import pytest

from quarry.llm import surrogates
from quarry.llm.surrogates import find_personal, render, replace_personal, surrogate

KEY = b"test key"


@pytest.mark.parametrize("text, want", [
    ("mail to ann.34@mail7.example.com.", [("email", "ann.34@mail7.example.com")]),
    ("call +1 (017) 555-7713 or 212-555-0100 now", [("phone", "10175557713"), ("phone", "2125550100")]),
    ("card 4929348385146306, id 078-05-1120", [("account", "4929348385146306"), ("social", "078051120")]),
    ("from 43.21.141.162*** and 1.2.3.4.5 and 999.1.1.1", [("ip", "43.21.141.162")]),
    ("Mr. John Smith and Frau Weber; Smith left", [("name-m-latin", "john"), ("name-s-latin", "smith"), ("name-s-latin", "weber"), ("name-s-latin", "smith")]),
    ("Госпожа Анна Иванова", [("name-f-cyrillic", "анна"), ("name-s-cyrillic", "иванова")]),
    ("@ a@b in 2019 2020 version 1.2.3, 12:30", []), ("", []),
])
def test_finds_personal_data(text, want):
    assert [e[:2] for e in find_personal(text)] == want


def test_surrogates_keep_type_and_format():
    made = surrogate("account", "4929348385146306", 0, KEY)
    assert len(made) == 16 and made.isdigit() and surrogates._checked([int(d) for d in made]) % 10 == surrogates._checked([int(d) for d in "4929348385146306"]) % 10
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", render("+1 (017) 555-7713", surrogate("phone", "10175557713", 0, KEY), "phone"))
    assert render("ИВАНОВА", surrogate("name-s-cyrillic", "иванова", 0, KEY), "name-s-cyrillic").endswith("ДОВ")
    assert surrogate("name-f-latin", "ann", 0, KEY).endswith("na")


def test_documents_keep_coreference_and_distinctness(spark, monkeypatch):
    real = surrogates.surrogate
    # Early attempts are made to clash, with each other and with a value of the documents.
    monkeypatch.setattr(surrogates, "surrogate", lambda k, v, a, key: "9.9.9.9" if k == "ip" and a < 2 else "5.5.5.5" if k == "ip" and a < 3 else real(k, v, a, key))
    rows = [(1, "a 1.1.1.1 b +1 (017) 555-7713", "x"), (2, "1.1.1.1 and 2.2.2.2 and 5.5.5.5, +10175557713", "x"), (3, None, "x"), (4, "", "x"), (5, "clean", "x"), (5, "clean", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_replaced string")
    got = {r.doc_id: (r.text, r.n_replaced) for r in replace_personal(docs, KEY).collect()}
    assert replace_personal(docs, KEY).count() == 6
    one, two = re.findall(r"\d+(?:\.\d+){3}", got[1][0]), re.findall(r"\d+(?:\.\d+){3}", got[2][0])
    assert one[0] == two[0] and len({*two}) == 3 and not {"1.1.1.1", "2.2.2.2", "5.5.5.5", "9.9.9.9"} & {*two[1:]}
    phone = re.sub(r"\D", "", got[1][0].split(" b ")[1])
    assert got[2][0].endswith("+" + phone) and phone != "10175557713"
    assert (got[1][1], got[2][1], got[3], got[4], got[5]) == (2, 4, (None, 0), ("", 0), ("clean", 0))
    assert replace_personal(docs.limit(0), KEY).count() == 0


@pytest.mark.parametrize("kind, values", [
    ("phone", [f"4{i:04d}" for i in range(0, 10_000, 7)] + [f"44{i:03d}" for i in range(1000)]),
    ("social", [f"{i:02d}" for i in range(100)]), ("account", [f"{i:04d}" for i in range(10_000)]), ("ip", [f"255.0.7.{i}" for i in range(256)]),
])
def test_numbers_of_a_format_have_distinct_surrogates(kind, values):
    values = sorted({*values})
    made = {v: surrogate(kind, v, 0, KEY) for v in values}
    assert len({*made.values()}) == len(values) and all(v != m and surrogates.number_format(kind, v) == surrogates.number_format(kind, m) for v, m in made.items())


def test_a_crowded_format_ends_with_distinct_surrogates(spark):
    # Six thousand of the thousand thousand numbers after +49 and of the ten thousand after +351, all invented.
    numbers = [f"+351 {i:04d}" for i in range(6000)] + [f"+49 {i:06d}" for i in range(6000)]
    rows = spark.createDataFrame([("phone", re.sub(r"\D", "", n)) for n in numbers], "kind string, value string")
    made = {r.value: r.surrogate for r in surrogates.assign_surrogates(rows, KEY).collect()}
    assert len(made) == len({*made.values()}) == 12_000
    assert all(v != m and len(v) == len(m) and v[:2] == m[:2] for v, m in made.items())
    assert not {m for m in made.values() if m.startswith("49")} & {*made}


def test_a_long_text(spark):
    text = "call +44 20 7946 0000 or mail ann@mail.example.com; " * 20_000
    row = replace_personal(spark.createDataFrame([(1, text)], "doc_id long, text string"), KEY).first()
    assert row.n_replaced == 40_000 and len({*row.text.split("; ")[:-1]}) == 1 and row.text.startswith("call +44 ") and "7946" not in row.text[:30]
