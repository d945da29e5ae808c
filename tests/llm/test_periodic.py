"""Runs of repeated words against a search over every period."""

import random
import re

import numpy as np
import pytest

from basketry.llm import periodic

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words, min_words=6, min_periods=4):
    runs = []
    for period in range(1, len(words) // min_periods + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + period
                whole = i > start and length >= max(min_words, min_periods * period)
                if whole and not any(words[start : start + length - p] == words[start + p : start + length] for p in range(1, period)):
                    runs.append((start, length, period))
                start = i + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("limits", [(6, 4), (3, 2), (1, 3)])
def test_every_run_is_found_once(limits):
    dice = random.Random(7)
    for _ in range(400):
        words = [dice.randrange(dice.choice((1, 2, 3))) for _ in range(dice.randint(1, 50))]
        start, period = dice.randrange(len(words)), dice.randint(1, 6)
        looped = [w if i < start else words[min(len(words) - 1, start + (i - start) % period)] for i, w in enumerate(words)]
        for text in (words, looped):
            assert [tuple(r) for r in periodic.find_runs(np.array([*text, 99]), *limits).tolist()] == all_runs(text, *limits)


def test_texts_keep_one_period_of_each_run(spark):
    texts = [
        None,
        "",
        " \n\t",
        "one",
        "no no no no no no",
        "no no no no no",
        "\n a b\t\ta b a  b a b \n",
        "é ü é ü é ü é ü x " * 6,
        "start " + "one two three\n" * 40 + "end end end end end end end",
        " ".join(f"w{i * i % 11}" for i in range(3000)),
        "longer-than-eight-bytes longer-than-eight-bytez " * 5,
    ]
    texts += texts[4:5]
    rows = [(None if i == 5 else min(i, 10), t, "x", "y", i) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, id string, period int").repartition(3)
    found = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in periodic.collapse_runs(documents).collect()), key=str)
    expected = []
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = all_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id, runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert found == sorted(expected, key=str)
    assert periodic.run_report(documents.limit(0)).collect() == []


def test_report_names_the_run_with_most_periods(spark):
    text = "a b c " * 4 + "x " * 7 + "y " * 7
    row = periodic.run_report(spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert row[0][:6] == (1, 3, 12, 7, 1, 7000)
    assert row[1][:6] == (2, 0, None, None, None, None)


def test_a_long_looping_text_takes_seconds():
    words = np.append(np.tile(np.arange(1000), 300), -1)
    assert periodic.find_runs(words).tolist() == [[0, 300_000, 1000]]
