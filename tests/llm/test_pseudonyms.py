"""Pseudonyms keep formats, checks and links. All values are made up."""

import datetime
import re

from pyspark.sql import functions as F

from skein.llm.pseudonyms import permuted_digits, pseudonymise


def valid_card(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in pseudonymise(docs, key).orderBy("doc_id").collect()]


def test_permutation_merges_nothing(spark):
    for n in (2, 3, 4):
        got = spark.range(10 ** n).select(permuted_digits(F.lpad(F.col("id").cast("string"), n, "0"), "k", "x").alias("d")).collect()
        assert {r.d for r in got} == {str(i).zfill(n) for i in range(10 ** n)}


def test_formats_and_links(spark):
    text = ("Call +1 (017) 555-7713, mail é.a.34@mail7.example.com. From 97.51.17.173 on 2021-02-28 or 28.02.2021; "
            "card 4417744280351547, 4417 7442 8035 1547, no 123-45-6789\n")
    a, b, other = replaced(spark, [text, "x" + text * 2, text])[:2] + replaced(spark, [text], "other key")
    assert b == "x" + a * 2 and a != other
    shape = re.fullmatch(r"Call \+1 \((\d{3})\) (\d{3}-\d{4}), mail ([a-z]+@[a-z]+\.example)\. From ([\d.]+) on (\d{4}-\d\d-\d\d) or (\d\d\.\d\d\.\d{4}); "
                         r"card (\d{16}), (\d{4} \d{4} \d{4} \d{4}), no (\d{3}-\d\d-\d{4})\n", a)
    assert shape
    area, local, mail, address, day, same_day, card, same_card, social = shape.groups()
    assert all(int(p) < 256 for p in address.split(".")) and address != "97.51.17.173"
    assert datetime.date.fromisoformat(day) == datetime.datetime.strptime(same_day, "%d.%m.%Y").date() != datetime.date(2021, 2, 28)
    assert valid_card(card) and card == same_card.replace(" ", "") != "4417744280351547"
    assert (area, local) != ("017", "555-7713") and social != "123-45-6789"


def test_cards_beside_other_numbers(spark):
    card = "4111 1111 1111 1111"
    other, joined = replaced(spark, [card, card.replace(" ", "")])
    assert valid_card(other) and joined == other.replace(" ", "") != card.replace(" ", "")
    around = ["{} 12/26", "7 {}", "{} 123", "2023 {} 99", "{0} {0}", "{} 2021-02-30", "1 2 3 {}-7 8 {} 5"]
    assert replaced(spark, [a.format(card, card) for a in around]) == [a.format(other, other) for a in around]
    assert replaced(spark, ["4111111111111111 123"]) == [joined + " 123"]
    after = replaced(spark, [card + " 12/25/2023", card + " 555-123-4567", card + " 12ab@x.com", "12/25/2023", "555-123-4567", "12ab@x.com"])
    assert after[:3] == [f"{other} {value}" for value in after[3:]]
    long = "12 " * 5000
    assert len(replaced(spark, [long])[0]) == len(long)


def test_plain_phones_and_month_first_dates(spark):
    phones = ["555-123-4567", "555.123.4567", "1-555-123-4567", "030 1234567", "01 42 68 53 00", "020 7946 0958"]
    for old, new in zip(phones, replaced(spark, phones)):
        assert old != new and re.sub(r"\d", "0", old) == re.sub(r"\d", "0", new)
    days = [datetime.date(2023, m, d).strftime("%m/%d/%Y") for m in range(1, 13) for d in range(13, 29)]
    moved = replaced(spark, days)
    assert len(set(moved)) == len(days) and moved != days
    assert all(datetime.datetime.strptime(d, "%m/%d/%Y").day > 12 for d in moved)


def test_what_fails_its_check_stays(spark):
    texts = [None, "", "no values é", "4417744280351548 300.1.1.1 2021-02-30 99.99.2021 1.2.3.4.5 Version 2.0. 12345 a@b", "  1999 \n\n  @ "]
    assert replaced(spark, texts) == texts


def test_runs_without_python(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    assert "Python" not in pseudonymise(docs, "k")._jdf.queryExecution().toString()
