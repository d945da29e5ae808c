"""Personal data spans against plain searches; all addresses and numbers are made up for the tests."""

import hashlib
import random
import re

import pytest

from basketry.llm import personal_data

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def digits(value):
    return re.sub("[^0-9]", "", value)


def checksum(number):
    return sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(number))) % 10 == 0


CHECKS = (
    (EMAIL, lambda m: True),
    (IP, lambda m: all(int(x) <= 255 for x in m.split("."))),
    (CARD, lambda m: 13 <= len(digits(m)) <= 19 and checksum(digits(m))),
    (PHONE, lambda m: 9 <= len(digits(m)) <= 15),
)


def plain_search(text):
    return [(k, m.start(), m.end()) for k, (p, good) in enumerate(CHECKS) for m in re.finditer(p, text or "") if good(m[0])]


def found_by(spark, rows, **options):
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, row string, kind int").repartition(3)
    return personal_data.find_personal_data(documents, **options).collect()


def made_up(dice):
    card = "".join(str(dice.randrange(10)) for _ in range(15))
    card = next(card + x for x in "0123456789" if checksum(card + x))
    phone = f"+1 ({dice.randrange(100, 999)}) 555-{dice.randrange(1000, 9999)}"
    ip = ".".join(str(dice.randrange(1, 255)) for _ in range(4))
    return {2: card, 3: phone, 1: ip, 0: f"name.{dice.randrange(99)}@mail.example.com"}


def test_patterns_find_what_a_plain_search_finds(spark):
    dice = random.Random(4)
    pieces = ["1.2.3.4", "300.1.2.3.4.5", "007.000.1.0255", "a@b.c", "%d@e.f", "@", "x@y", "..", "+", "4111 1111-1111 1111", "+44 (0)20 7946-0000", "9" * 20, "12", " ", "  ", "-", "é", "\n", "(", "0"]
    texts = ["".join(dice.choices(pieces, k=dice.randint(1, 14))) for _ in range(400)]
    texts += [None, "", "a" * 4_000, "1" * 4_000, "1 " * 4_000, "a.b@" + "c." * 20_000 + "d", "+" + "(" * 50_000]
    rows = [(None if i == 3 else i, t, "x", 1) for i, t in enumerate(texts)] + [(0, texts[0], "x", 1)]
    found = [(r.doc_id, [tuple(s[:3]) for s in r.spans if not s.added]) for r in found_by(spark, rows)]
    assert sorted(found, key=str) == sorted(((i, plain_search(t)) for i, t, *_ in rows), key=str)


def test_the_report_counts_each_kind(spark):
    texts = ["a@b.c d@e.f 1.2.3.4", "4111 1111 1111 1111", "+44 20 7946 0000, +44 20 7946 0001 and a@b.c", "1.2.3.4, 1.2.3.5, 1.2.3.6", "none", None]
    found = personal_data.personal_data_report(spark.createDataFrame(enumerate(texts), "doc_id bigint, text string")).collect()
    for row in found:
        spans = plain_search(texts[row.doc_id])
        assert tuple(row)[1:5] == tuple(sum(k == kind for k, *_ in spans) for kind in range(4))
        written = ",".join(f"{personal_data.KINDS[k]}:{start}:{end}" for k, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
    assert len(found) == len(texts)


@pytest.fixture(scope="module")
def learnt(spark):
    """Spans of texts in which two numbers adjoin, in a corpus where most stand alone."""
    dice = random.Random(5)
    rows, truth = [], {}
    for i in range(240):
        parts = made_up(dice)
        rows.append((i, " and ".join(["some words", *parts.values(), f"order {dice.randrange(10**11, 10**12)} of 2024-05-{dice.randrange(10, 28)} 10:30"]), "x", 1))
    for i, (a, b) in enumerate([(3, 1), (3, 2), (2, 2), (3, 3)] * 5, 1000):
        first, second = made_up(dice)[a], made_up(dice)[b]
        rows.append((i, f"see {first} {second} here", "x", 1))
        truth[i] = {(a, 4, 4 + len(first)), (b, 5 + len(first), 5 + len(first) + len(second))}
    return {r.doc_id: r.spans for r in found_by(spark, rows)}, truth


def test_adjoining_numbers_are_told_apart(learnt):
    found, truth = learnt
    right = sum({tuple(s[:3]) for s in found[i]} == spans for i, spans in truth.items())
    assert right >= 0.9 * len(truth)


def test_other_numbers_are_left_alone(learnt):
    found, _ = learnt
    assert not any(s.added for i in range(240) for s in found[i])


def test_all_spans_are_learnt_from(spark):
    dice = random.Random(6)
    values = {".".join(str(dice.randrange(1, 255)) for _ in range(4)) for _ in range(1_200)}
    parts = spark.createDataFrame([(1, v, "from ", " on", None) for v in values], "kind int, value string, before string, after string, whole boolean")
    assert values <= {r.value for r in personal_data._examples(parts).collect()}


def test_a_corpus_without_numbers_and_an_empty_one(spark):
    documents = spark.createDataFrame([(1, "plain words"), (None, None)], "doc_id bigint, text string")
    assert [tuple(r)[1:5] for r in personal_data.personal_data_report(documents).collect()] == [(0, 0, 0, 0)] * 2
    assert personal_data.personal_data_report(documents.limit(0)).collect() == []
