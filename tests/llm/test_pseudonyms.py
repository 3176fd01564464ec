"""Pseudonyms keep their format, stay linked and leave other text alone."""

import datetime as dt

import pytest

from layerflow.llm.pseudonyms import Permutation, _check_digit, pseudonymise, replace_personal_data

# All personal values here are made up for the test.
PERSONAL = [
    "4539578763621486",
    "4539 5787 6362 1486",
    "bosbt.42@mail8.example.com",
    "+1 (017) 555-7713",
    "42.144.35.254",
    "2021-02-28",
    "31/12/1999",
    "12/31/1999",
    "DE89 3704 0044 0532 0130 00",
    "123-45-6789",
    "b44e15e09fd311c3cf3163b66d5a9875b883d8ce",
]
PLAIN = ["4539578763621487", "version 2.0.", "CC BY-NC 4.0.", "300.1.2.3", "2021-02-30", "12345", "a@b", "DE00 3704 0044 0532 0130 00", "", "+1"]


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_permutation_is_one_to_one_without_fixed_points(size):
    permute = Permutation("k")
    images = [permute(x, size, "t") for x in range(size)]
    assert sorted(images) == list(range(size))
    assert all(x != y for x, y in enumerate(images))


@pytest.mark.parametrize("value", PERSONAL)
def test_values_keep_their_format(value):
    permute = Permutation("k")
    new = pseudonymise(f"call {value}, or {value}%%%", permute)
    first = new[5 : new.index(", or ")]
    assert new == f"call {first}, or {first}%%%"
    assert first != value
    if value != "42.144.35.254":
        assert [c.isdigit() for c in first] == [c.isdigit() for c in value] or value.startswith("b44e")
    if value.startswith("4539"):
        digits = first.replace(" ", "")
        assert _check_digit(digits[:-1]) == digits[-1]
    if value == "2021-02-28":
        dt.date.fromisoformat(first)
    assert pseudonymise(value, Permutation("other key")) != first


@pytest.mark.parametrize("text", PLAIN)
def test_other_text_stays(text):
    assert pseudonymise(text, Permutation("k")) == text


def test_odd_rows(spark):
    rows = [(1, None, 1), (None, PERSONAL[0], 2), (2, PERSONAL[0], None), (2, PERSONAL[0], None), (3, "", 3), (4, "1" * 300_000 + "@" * 9, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, before int")
    out = replace_personal_data(docs)
    assert out.schema == docs.schema
    found = out.collect()
    assert len(found) == len(rows)
    assert len({r.text for r in found if r.text and len(r.text) == 16}) == 1
    assert {r.text for r in found if r.doc_id in (1, 3)} == {None, ""}
    assert replace_personal_data(docs.limit(0)).count() == 0


def test_values_are_linked_by_the_key_alone(spark):
    docs = spark.createDataFrame([(1, "at 2021-02-28"), (2, "at 2021-02-28")], "doc_id long, text string")
    first, again, *drawn = [{r.text for r in replace_personal_data(docs, key).collect()} for key in ("k", "k", None, None, None)]
    assert first == again and all(len(texts) == 1 for texts in [first, *drawn])
    assert len(set.union(*drawn)) > 1
