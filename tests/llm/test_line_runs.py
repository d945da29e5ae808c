"""Repeated lines against a version that compares every run of lines with every other."""

import random

from pyspark.sql import functions as F

from basketry.llm import line_dedup


def _expected(rows, keys):
    """Line numbers to delete in each text, by looking up every pair of lines and every long line."""
    seen, deleted = {}, {}
    texts = sorted({(i is not None, i or 0, keys[i, t], t) for i, t in rows})
    for _, i, key, text in texts:
        lines = [(n, x) for n, x in enumerate(text.split("\n")) if x.strip()]
        long = [len(x) >= line_dedup.LONG_CHARS or len(x.split()) >= line_dedup.LONG_WORDS for _, x in lines]
        runs = [[line] for line, is_long in zip(lines, long, strict=True) if is_long or len(lines) == 1]
        runs += [list(pair) for pair, both in zip(zip(lines, lines[1:]), zip(long, long[1:])) if not all(both)]
        for run in runs:
            what = tuple(x for _, x in run)
            place = (i, key, run[0][0])
            if seen.setdefault(what, place) != place:
                deleted.setdefault((i, key), set()).update(n for n, _ in run)
    return {at: sorted(numbers) for at, numbers in deleted.items()}


def test_every_repeated_run_is_found_as_by_comparing_all(spark):
    dice = random.Random(4)
    lines = [*"abcdefghijklmnop", "", "  ", "a long line " * 10, "one more long line of many words " * 4, "x" * 120]
    rows = [(dice.randint(1, 60), "\n".join(dice.choices(lines, k=dice.choice([1, 1, 2, 3, 5, 9, 30])))) for _ in range(90)]
    rows += rows[:5]  # repeated rows are one document
    rows += [(100 + i, "the same\nlittle text") for i in range(50)] + [(200, "q\nq\nq\nq"), (201, "q\nq"), (202, "only line"), (203, "only line")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    keys = {(r.doc_id, r.text): r.key for r in documents.select("*", F.xxhash64("text").alias("key")).distinct().collect()}
    found = {(r.id, r.text_key): r.repeated for r in line_dedup.repeated_lines(documents).collect()}
    assert found == _expected(rows, keys)
