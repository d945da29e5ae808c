"""Ranked search against the score of every document."""

import math
import random
import re

import numpy as np
import pytest

from basketry.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranking(documents, query, top):
    """(rank, id, score) of the best documents, from the scores of all."""
    words = [terms(text) for _, text in documents]
    n_documents, n_terms = sum(map(bool, words)), sum(map(len, words))
    scores = [0] * len(documents)
    for term in set(terms(query)):
        holding = sum(term in w for w in words)
        weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding + 1)))
        for i, w in enumerate(words):
            if times := w.count(term):
                length = 100 - 50 + 50 * len(w) * n_documents // n_terms
                scores[i] += weight * (1_000_000_000 * times // (1000 * times + 20 * length))
    found = sorted((-score, i is not None, i or 0) for (i, _), score in zip(documents, scores) if score)
    return [(rank, i if known else None, -score) for rank, (score, known, i) in enumerate(found[:top], 1)]


@pytest.fixture(scope="module")
def rows():
    dice = random.Random(3)
    words = [f"Wörd{k}" if k % 3 else f"w{k}-x" for k in range(60)]
    texts = [" ".join(dice.choices(words, [1 / (k + 1) for k in range(60)], k=dice.randint(1, 80))) for _ in range(150)]
    texts += [None, "", "?! --", "w0", *["the same text w3 w6"] * 9, texts[0] * 30]
    return [(None if i == 7 else i * 7919 % 1000, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("blocks", [{}, {"block_terms": 5, "index_postings": 100}])
def test_ranks_like_the_scores_of_all_documents(spark, rows, blocks):
    items = [(1, "w0 w3 w3 Wörd5"), (2, "wörd1, WöRD2: w30"), (3, None), (4, "nowhere"), (5, "same w6"), (None, "w9"), (1, "w0 w3 w3 Wörd5")]
    documents = spark.createDataFrame([(i, t, "q", 1) for i, t in rows], "doc_id bigint, text string, query string, score int").repartition(4)
    queries = spark.createDataFrame([(*x, "y") for x in items], "item_id bigint, text string, rank string")
    found = ranked_search.search_documents(documents, queries, top=12, **blocks).collect()
    expected = [(item, *row) for item, text in set(items) for row in ranking(rows, text, 12)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert found[0].asDict().keys() == {"item_id", "rank", "doc_id", "score"}


def test_empty_tables_find_nothing(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    queries = documents.selectExpr("doc_id as item_id", "text")
    assert ranked_search.search_documents(documents.limit(0), queries).collect() == []
    assert ranked_search.search_documents(documents, queries.limit(0)).collect() == []


def test_reading_in_windows_skips_no_document():
    dice = np.random.default_rng(5)
    for _ in range(60):
        lists = []
        for size in dice.choice([3, 40, 900, 2500, 6000], dice.integers(1, 9)):
            docs = np.unique(dice.integers(0, 8000, size))
            lists.append((docs, dice.integers(1, dice.choice([2, 50, 10_000]), len(docs))))
        sums = np.zeros(8000, np.int64)
        for docs, gains in lists:
            sums[docs] += gains
        order = np.lexsort((np.arange(8000), -sums))[:20]
        order = order[sums[order] > 0]
        best, scores = ranked_search.best_documents(lists, 20, window=512)
        assert best.tolist() == order.tolist() and scores.tolist() == sums[order].tolist()
