import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import DOCS, ODD, documents
from tripmart.llm import personal

# Invented addresses and numbers that belong to nobody.
PLANTED = [
    (20, "ñ a.b+c@mail.example.com, x@y and a@b@c.de"), (21, "a@b.co_x@c.de"), (22, "1.2.3.4 999.1.1.1 1.2.3.4.5.6.7.8"),
    (23, "4708096362725454 4111 1111 1111 1111 4111-1111-1111-1112"), (24, "+1 (389) 555-5010 +1 2 +12345678901234567 x"),
    (25, "é 0001.002.0255.7"), (26, "a" * 50_000), (27, "1" * 50_000), (28, "a." * 20_000 + "@" + "b." * 20_000 + "c"),
]


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        d = d * 2 if i % 2 else d
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def brute(text):
    text, found = text or "", []
    if len(set(text)) > 2:
        found += [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                  if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        found += [("card", *m.span())] if 16 <= len(digits) <= 19 and luhn(digits) else []
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def check(pairs, result):
    got = sorted((str(r.doc_id), [(k, s.start, s.end) for k in personal.KINDS for s in r[k]]) for r in result.collect())
    assert got == sorted((str(i), brute(t)) for i, t in pairs)


def test_planted_and_odd_rows(spark):
    check(ODD + PLANTED, personal.find_personal_data(documents(spark, ODD + PLANTED)))


def test_random_mixtures(spark):
    rng = random.Random(5)
    parts = ["a@b.de", "@", ".", "12", "4111111111111111", " ", "-", "+", "(", ")", "1.2.3.4", "256", "é", "x_", "%", "\n"]
    pairs = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 40)))) for i in range(600)]
    check(pairs, personal.find_personal_data(documents(spark, pairs)))


@pytest.fixture(scope="module")
def whole(spark, sf_small):
    return personal.run_find_personal_data(spark, sf_small).collect()


def test_whole_table_holds_every_strict_span(spark, sf_small, whole):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()}
    assert len(whole) == len(texts) and sum(r.n_email for r in whole) > 0
    for r in whole:
        spans = [f"{k}:{s}:{e}" for k, s, e in brute(texts[r.doc_id])]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(r.spans.split(",")) | {""}


def test_trees_find_numbers_that_strict_formats_miss(spark):
    rng = random.Random(2)
    word = lambda: rng.choice(["tree", "river", "stone", "cloud"])
    phone = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    rows = [(i, f"{word()} call +1 {phone()} {word()}") for i in range(150)]
    rows += [(i, f"{word()} part {rng.randint(10, 99)} {rng.randint(10, 99)} {word()}") for i in range(150, 300)]
    model = personal.train(documents(spark, rows))
    tests = documents(spark, [(1, f"river call {phone()} tree"), (2, "stone part 12 34 cloud"), (3, None)])
    found = {r.doc_id: [s.kind for s in r.added] for r in personal.find_personal_data(tests, model=model).collect()}
    assert found == {1: ["phone"], 2: [], 3: []}


def test_trees_learn_from_all_parts_of_a_table(spark):
    # Invented numbers; only the last documents hold phone numbers.
    rng = random.Random(6)
    rows = [(i, f"stone part {rng.randint(10, 99)} {rng.randint(10, 99)} cloud") for i in range(1800)]
    rows += [(i, f"river call +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} tree") for i in range(1800, 2400)]
    docs = documents(spark, rows)
    model = personal.train(docs.coalesce(4), most=400)
    tests = documents(spark, [(1, "river call (389) 555-5010 tree"), (2, "stone part 12 34 cloud")])
    found = {r.doc_id: [s.kind for s in r.added] for r in personal.find_personal_data(tests, model=model).collect()}
    assert found == {1: ["phone"], 2: []}
    again = personal.train(docs.repartition(7), most=400)
    assert again.threshold == model.threshold and again.weights == model.weights


def test_trees_learn_from_every_span(spark):
    # Invented part numbers, more than fit in any small selection, and a single invented phone number.
    docs = documents(spark, [(i, "part 12 34, " * 500) for i in range(60)] + [(60, "call +1 (389) 555-5010")])
    counted = personal.counted_spans(docs)
    found = {r.label: r.n for r in counted.groupBy("label").agg(F.sum("spans").alias("n")).collect()}
    assert found[0] == 30_000 and found[1] >= 1
    assert counted.count() < 20


def test_threshold_counts_every_span_of_a_score():
    assert personal.lowest_threshold([(0.9, 98, 100), (0.5, 1, 1), (0.1, 0, 50)], 0.98) == 0.5
    assert personal.lowest_threshold([(0.9, 1, 100)], 0.98) == float("inf")


def test_time_grows_with_the_text(spark):
    # A long list of invented numbers and addresses, as in a log.
    text = "".join(f"{i:05d} 10.0.{i % 200}.7 4111111111111111\n" for i in range(25_000))
    rng = random.Random(2)
    rows = [(i, f"river call +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} tree, part 12 34") for i in range(200)]
    model = personal.train(documents(spark, rows))
    began = time.monotonic()
    found = personal.find_personal_data(documents(spark, [(1, text)]), model=model).first()
    assert time.monotonic() - began < 60
    assert [(s.start, s.end) for s in found.card] == [(s, e) for k, s, e in brute(text) if k == "card"]
    assert len(found.ip) == 25_000


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], DOCS)
    assert personal.train(empty) is None
    assert personal.find_personal_data(empty).count() == 0
