"""Repeated passages against a version that compares every paragraph with every other."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from basketry.llm import passages
from basketry.llm.words import text_slices


def _paragraphs(text):
    """Place, length and shingles of each paragraph."""
    for texts in text_slices(pa.array([text])):
        found = passages.Paragraphs(texts)
        for i, (at, n) in enumerate(zip(found.at.tolist(), found.n_words.tolist(), strict=True)):
            yield at, n, frozenset(found.shingles[found.first[i] : found.first[i + 1]].tolist())


def _repeated(rows):
    """Places of all paragraphs with a near copy elsewhere, in passages that are long enough."""
    places = [(doc, at, n, shingles) for doc, (_, text) in enumerate(rows) for at, n, shingles in _paragraphs(text or "")]
    sets = list({p[3] for p in places})
    group = {s: i for i, s in enumerate(sets)}
    for i, a in enumerate(sets):
        for b in sets[:i]:
            if len(a & b) >= passages.SIMILARITY * len(a | b) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {s: new if g == old else g for s, g in group.items()}
    members = Counter(group[p[3]] for p in places)
    found, passage = [], []
    for place in [*sorted(p[:3] for p in places if members[group[p[3]]] > 1), (-1, 0, 0)]:
        if passage and (passage[-1][0] != place[0] or passage[-1][1] + passage[-1][2] != place[1]):
            if sum(p[2] for p in passage) >= passages.PASSAGE_WORDS:
                found += [(rows[doc][0], at, n) for doc, at, n in passage]
            passage = []
        passage.append(place)
    return Counter(found)


@pytest.mark.parametrize(("block", "near_copies"), [(3, False), (3, True), (1000, True)])
def test_passages_equal_those_found_by_comparing_all(spark, block, near_copies):
    dice = random.Random(12)
    words = [f"w{i}" for i in range(3000)]
    shared = [dice.choices(words, k=60) for _ in range(4)]
    rows = []
    for i in range(90):
        passage = list(dice.choice(shared))
        if near_copies and i % 3 == 0:
            passage[dice.randrange(60)] = "changed"
        text = " ".join([*dice.choices(words, k=dice.randint(0, 40)), *passage, *dice.choices(words, k=dice.randint(0, 40))])
        rows.append((None if i % 4 == 0 else i, text))
    rows += [(300, None), (301, ""), rows[1], rows[4], rows[4]]  # repeated rows, with and without an id
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"), block_paragraphs=block).collect()
    places, expected = Counter((r.doc_id, r.first_word, r.n_words) for r in found), _repeated(rows)
    if near_copies:  # bands find nearly all pairs of the least similarity, and all copies
        assert places <= expected and places.total() >= passages.RECALL * expected.total()
    else:
        assert places == expected
    kept = Counter(r.group for r in {(r.group, r.doc_id, r.first_word): r for r in found if not r.removed}.values())
    assert max(kept.values()) == 1


def test_every_pair_of_a_large_band_meets_in_some_block(spark):
    rows = [(7, i, i // 4) for i in range(18)] + [(8, i, 0) for i in range(3)]
    tasks = {}
    for r in passages._comparisons(spark.createDataFrame(rows, "band bigint, digest bigint, block bigint")).collect():
        tasks.setdefault(r.band, set()).add(r.digest)
    assert all(any({a, b} <= task for task in tasks.values()) for a in range(18) for b in range(a))
    assert max(map(len, tasks.values())) == 8
