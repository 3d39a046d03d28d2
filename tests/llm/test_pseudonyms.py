"""Pseudonyms: right formats, linked values, clean text untouched.  All personal data here is made up."""

from __future__ import annotations

import datetime
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from orderlens.llm import pseudonyms


def luhn(digits: str) -> bool:
    return sum(int(c) if n % 2 == 0 else sum(divmod(2 * int(c), 10)) for n, c in enumerate(reversed(digits))) % 10 == 0


@pytest.fixture(scope="module")
def replaced(make_docs):
    def replace(*texts, key="k1"):
        docs = make_docs([(n, t) for n, t in enumerate(texts)], ("a", "key", "row"))
        out = pseudonyms.pseudonymise(docs, key)
        assert out.columns == docs.columns
        return [r.text for r in out.orderBy("doc_id").collect()]

    return replace


def test_formats_and_links(replaced):
    cases = {
        "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}",
        "4111111111111111": r"\d{16}",
        "378282246310005": r"\d{15}",
        "+1 (017) 555-7713": r"\+1 \(\d{3}\) \d{3}-\d{4}",
        "97.51.17.173": r"\d+\.\d+\.\d+\.\d+",
        "219-09-9999": r"\d{3}-\d\d-\d{4}",
        "2021-02-28": r"\d{4}-\d\d-\d\d",
        "28/02/2021": r"\d\d/\d\d/\d{4}",
        "28.2.2021": r"\d\d\.\d\d\.\d{4}",
        "Jo.é.55@mail4.example.com": r"user-[0-9a-f]{16}@example.invalid",
        "04dbebab91ab85687d33eeaaf9ac699e1188f962": r"[0-9a-f]{40}",
    }
    found = replaced(*(f'Some "{value}"!! more, {value}.' for value in cases))
    values = {}
    for (value, shape), text in zip(cases.items(), found, strict=True):
        match = re.fullmatch(rf'Some "({shape})"!! more, ({shape})\.', text)
        assert match and match[1] == match[2] != value, text
        values[value] = match[1]
    digits = lambda s: re.sub(r"\D", "", s)
    assert digits(values["4111 1111 1111 1111"]) == values["4111111111111111"] and luhn(values["4111111111111111"]) and luhn(values["378282246310005"])
    assert all(int(n) < 256 for n in values["97.51.17.173"].split("."))
    day = datetime.date.fromisoformat(values["2021-02-28"])
    assert day.strftime("%d/%m/%Y") == values["28/02/2021"] and day.strftime("%d.%m.%Y") == values["28.2.2021"]
    assert replaced(*cases, key="k2") != replaced(*cases)


def test_valid_numbers_stay_valid(replaced):
    """The permutation of social security numbers, worked out again without Spark, on thousands of them."""
    rng = random.Random(2)
    areas = [n for n in range(1, 900) if n != 666]
    numbers = {(rng.choice(areas), rng.randrange(1, 100), rng.randrange(1, 10_000)) for _ in range(3000)} | {(1, 1, 1), (899, 99, 9999), (665, 5, 5), (667, 5, 5)}

    def expected(area, group, serial):
        a, b, of_a, of_b = areas.index(area), (group - 1) * 9999 + serial - 1, 898, 99 * 9999
        for number in range(1, pseudonyms.ROUNDS + 1):
            digest = hashlib.sha256(f"k1|{number}|{of_a}|{b}".encode()).hexdigest()
            a, b, of_a, of_b = b, (a + int(digest[:15], 16) % of_a) % of_a, of_b, of_a
        return f"{areas[a]:03}-{b // 9999 + 1:02}-{b % 9999 + 1:04}"

    found = replaced(*("%03d-%02d-%04d" % number for number in sorted(numbers)))
    assert found == [expected(*number) for number in sorted(numbers)] and len(set(found)) == len(numbers)


def test_clean_text_stays(replaced):
    clean = [None, "", "No data.", "4111111111111112 has a wrong check digit", "2021-02-30 is no day", "1.2 and 300.1.1.1", "a@b", "version 12, $5", "x" * 200_000, "7 " * 50_000, "Ünï 🙂\n\r\n"]
    assert replaced(*clean) == clean


def test_neighbours_and_long_texts(replaced):
    two = "4111111111111111 4111111111111111\n97.51.17.173, 97.51.17.173"
    (out, long) = replaced(two, "word " * 40_000 + "97.51.17.173" + " word" * 40_000)
    assert re.fullmatch(r"(\d{16}) \1\n([\d.]+), \2", out) and "97.51" not in long and len(long) > 399_000


def test_phones_end_before_other_numbers(replaced):
    phones = ["+1 (826) 555-4081", "+18265554081", "+44 20 7946 0958", "+34 912 345 678", "+45 12 34 56 78", "+49 30 123456", "+4512345678", "+49 1511 2345678"]
    others = ["190.137.223.204", "2021-02-28", "219-09-9999", "4111 1111 1111 1111"]
    alone = replaced(*phones, *others)
    pairs = [(p, o) for p in range(len(phones)) for o in range(len(phones), len(alone))]
    values = phones + others
    assert replaced(*(f"{values[p]} {values[o]}" for p, o in pairs)) == [f"{alone[p]} {alone[o]}" for p, o in pairs]
    assert replaced(*(f"{p} 190 items" for p in phones)) == [f"{p} 190 items" for p in alone[: len(phones)]]


def test_phones_are_replaced_to_their_last_group(replaced):
    phones = ["+49 89 123 456 78", "+36 20 123 45 67", "+39 06 698 123 45", "+91 98765 43210", "+33.12.34.56.78", "+1 826 555 4081-22"]
    digits = [re.sub(r"\D", "", p) for p in phones]
    spaced, plain = replaced(*(f"{p}, call" for p in phones)), replaced(*(f"+{d}" for d in digits))
    assert [re.sub(r"\D", "", text) for text in spaced] == [text[1:] for text in plain] != digits


def test_permutation_is_exact(spark):
    every = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    moved = every.withColumn("p", pseudonyms.permuted_digits(F.col("d"), "k")).withColumn("back", pseudonyms.permuted_digits(F.col("p"), "k", undo=True)).collect()
    assert len({r.p for r in moved}) == 1000 and all(r.back == r.d for r in moved) and sum(r.p == r.d for r in moved) < 20


def test_empty_table(make_docs):
    assert pseudonyms.pseudonymise(make_docs([]), "k").count() == 0
