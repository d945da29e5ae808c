"""The documents that match each query best, ranked by their shared terms.

Documents never move. Each task indexes its own documents for the terms that queries use
and keeps the best of them for each query; only these meet in a shuffle. The queries' terms
are sent to every executor in blocks of about ``block_terms``, each with its own two scans:
one counts how many documents hold a term, one searches.

A search adds up the gains of its short posting lists first, into one list of documents
with their sums. That list and the long ones are then read together in order of the
documents, a window at a time. A list's highest gain bounds what it can add, so lists that
cannot lift a document among the best by themselves are only looked up for documents found
in the others, and only while these can still get there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.words import ALPHANUMERIC, LOWER, Texts, equal_words, find_words, hash_words, text_slices
from basketry.session import materialize

TOP = 50
#: Most query terms held by an executor at once, under 100 bytes each.
BLOCK_TERMS = 500_000
#: A task indexes so many postings at a time, in about 100 MB.
INDEX_POSTINGS = 2_000_000
#: The shortest lists, up to so many postings together, are summed before the others are read.
SHORT_POSTINGS = 2_000
WINDOW_DOCUMENTS = 8_192


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different terms of each (query, text) row."""
    for batch in batches:
        for texts in text_slices(batch.column(1)):
            data = LOWER[texts.data]
            starts, ends, firsts = find_words(texts, ALPHANUMERIC)
            whole = data.tobytes()
            words = [whole[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            terms = [sorted(set(words[firsts[k] : firsts[k + 1]])) for k in range(len(texts))]
            yield pa.record_batch({"query": batch.column(0).slice(texts.row, len(texts)), "terms": pa.array(terms, pa.list_(pa.binary()))})


class _Vocabulary:
    """Terms by number, found in texts by their hashes and compared byte by byte."""

    def __init__(self, terms: set[bytes]) -> None:
        words = sorted(terms)
        ends = np.cumsum([len(word) for word in words])
        data, starts = np.frombuffer(b"".join(words), np.uint8), np.append(0, ends[:-1])
        hashes = hash_words(data, starts, ends)
        order = np.argsort(hashes)
        self.data, self.starts, self.ends, self.hashes = data, starts[order], ends[order], hashes[order]
        self.number = {words[k]: i for i, k in enumerate(order.tolist())}

    def postings(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and occurrences of each posting, and all terms of each text with repeats."""
        data = LOWER[texts.data]
        starts, ends, firsts = find_words(texts, ALPHANUMERIC)
        hashes = hash_words(data, starts, ends)
        term = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = np.flatnonzero(self.hashes[term] == hashes)
        term = term[known]
        same = equal_words(data, starts[known], ends[known], self.data, self.starts[term], self.ends[term])
        text = np.searchsorted(firsts, known[same], "right") - 1
        pairs, times = np.unique(text * len(self.hashes) + term[same], return_counts=True)
        return pairs // len(self.hashes), pairs % len(self.hashes), times, np.diff(firsts)


def _count(vocabulary):
    """How many documents of a task hold each term; -1 counts documents with terms, -2 all terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        holding, documents, terms = np.zeros(len(known.hashes), np.int64), 0, 0
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                _, term, _, sizes = known.postings(texts)
                holding += np.bincount(term, minlength=len(holding))
                documents, terms = documents + np.count_nonzero(sizes), terms + int(sizes.sum())
        found = np.flatnonzero(holding)
        yield pa.record_batch({"term": np.append(found, [-1, -2]), "n": np.append(holding[found], [documents, terms])})

    return count


@dataclass
class _Search:
    """What a task needs to search: terms with their weights, queries by term numbers, corpus statistics."""

    vocabulary: _Vocabulary
    queries: dict[int, np.ndarray]
    weights: np.ndarray
    documents: int
    terms: int
    top: int
    #: A score that ``top`` documents of this task reach, by query.
    reached: dict[int, int] = field(default_factory=dict)


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], top: int, reached: int = 1, window: int = WINDOW_DOCUMENTS) -> tuple[np.ndarray, np.ndarray]:
    """Documents with the highest sums of gains, and these sums, highest first, then by document.

    Each list has ascending document numbers and their positive gains. At most ``top``
    documents are returned, and none below ``reached``.
    """
    lists = sorted(lists, key=lambda x: len(x[0]))
    short = int(np.searchsorted(np.cumsum([len(docs) for docs, _ in lists]), SHORT_POSTINGS, "right"))
    if short > 1:
        docs, at = np.unique(np.concatenate([docs for docs, _ in lists[:short]]), return_inverse=True)
        sums = np.zeros(len(docs), np.int64)
        np.add.at(sums, at, np.concatenate([gains for _, gains in lists[:short]]))
        lists = [(docs, sums), *lists[short:]]
        if len(sums) >= top:  # the other lists only add to these
            reached = max(reached, int(np.partition(sums, -top)[-top]))
    lists.sort(key=lambda x: -int(x[1].max()))
    # what a list and all after it can add at most
    rest = np.append(np.cumsum([int(gains.max()) for _, gains in lists][::-1])[::-1], 0)
    best, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    for low in range(0, 1 + max(int(docs[-1]) for docs, _ in lists), window):
        spans = [slice(*np.searchsorted(docs, (low, low + window))) for docs, _ in lists]
        sums, leading = np.zeros(window, np.int64), int(np.count_nonzero(rest[:-1] >= reached))
        for (docs, gains), span in zip(lists[:leading], spans, strict=False):
            sums[docs[span] - low] += gains[span]
        found = np.flatnonzero(sums)
        sums = sums[found]
        for k in range(leading, len(lists)):
            hopeful = sums + rest[k] >= reached
            found, sums = found[hopeful], sums[hopeful]
            docs, gains = lists[k][0][spans[k]] - low, lists[k][1][spans[k]]
            if not len(found) or not len(docs):
                continue
            at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            sums = sums + np.where(docs[at] == found, gains[at], 0)
        best, scores = np.append(best, found + low), np.append(scores, sums)
        order = np.lexsort((best, -scores))[:top]
        best, scores = best[order], scores[order]
        if len(scores) == top:
            reached = max(reached, int(scores[-1]))
    return best[scores >= reached], scores[scores >= reached]


def _search_index(search: _Search, ids: pa.Array, parts: list[tuple[np.ndarray, ...]], sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The best of some documents for every query."""
    doc, term, times = (np.concatenate([part[k] for part in parts]) for k in range(3))
    by_id = pc.sort_indices(ids, null_placement="at_start").to_numpy()
    place = np.empty(len(by_id), np.int64)
    place[by_id] = np.arange(len(by_id))
    length = 50 + 50 * sizes * search.documents // max(search.terms, 1)
    gains = search.weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
    order = np.argsort(term * len(ids) + place[doc])
    order = order[gains[order] > 0]
    doc, gains = place[doc][order], gains[order]
    bounds = np.searchsorted(term[order], np.arange(len(search.weights) + 1))
    for query, terms in search.queries.items():
        lists = [(doc[a:b], gains[a:b]) for a, b in zip(bounds[terms].tolist(), bounds[terms + 1].tolist(), strict=True) if a < b]
        if not lists:
            continue
        best, scores = best_documents(lists, search.top, search.reached.get(query, 1))
        if len(best) == search.top:
            search.reached[query] = int(scores[-1])
        if len(best):
            yield pa.record_batch({"query": np.full(len(best), query), "id": ids.take(pa.array(by_id[best])), "score": scores})


def _find_best(shared, index_postings: int):
    """The best documents of a task for every query, from (id, text) rows."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        search = _Search(known.vocabulary, known.queries, known.weights, known.documents, known.terms, known.top)
        ids, parts, sizes, held = [], [], [], 0
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                doc, term, times, words = search.vocabulary.postings(texts)
                ids.append(batch.column(0).slice(texts.row, len(texts)))
                parts.append((doc + sum(map(len, sizes)), term, times))
                sizes.append(words)
                held += len(doc)
                if held >= index_postings:
                    yield from _search_index(search, pa.concat_arrays(ids), parts, np.concatenate(sizes))
                    ids, parts, sizes, held = [], [], [], 0
        if ids:
            yield from _search_index(search, pa.concat_arrays(ids), parts, np.concatenate(sizes))

    return find


def search_documents(
    documents: DataFrame,
    queries: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_col: str = "item_id",
    query_text_col: str = "text",
    top: int = TOP,
    block_terms: int = BLOCK_TERMS,
    index_postings: int = INDEX_POSTINGS,
) -> DataFrame:
    """The ``top`` documents for each query: the query column, ``rank``, the id column and ``score``.

    Terms are runs of letters and digits with A-Z lower-cased. A term weighs more the fewer
    documents hold it, and adds more the more often it stands in a document, short documents
    before long ones. Only documents that share a term of some weight are ranked, from 1;
    equal scores go by ascending id, a null id first. Null texts have no terms, and a query
    without terms finds nothing. Equal rows of ``queries`` are one query; rows that agree in
    id alone are ranked each by itself. Repeated documents are ranked each. Other columns
    are ignored.
    """
    spark = documents.sparkSession
    asked = queries.select(F.col(query_col).alias("asked"), F.col(query_text_col).cast("string").alias("text")).distinct()
    asked = materialize(asked.withColumn("query", F.monotonically_increasing_id()))
    terms = materialize(asked.select("query", "text").mapInArrow(_query_terms, "query bigint, terms array<binary>").where(F.size("terms") > 0))
    blocks = max(1, -(-(terms.agg(F.sum(F.size("terms"))).first()[0] or 0) // block_terms))

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"query bigint, id {texts.schema['id'].dataType.simpleString()}, score bigint"
    found = []
    for block in range(blocks):
        rows = terms.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).collect()  # about block_terms terms
        if not rows:
            continue
        vocabulary = _Vocabulary({bytes(term) for row in rows for term in row.terms})
        counted = texts.select("text").mapInArrow(_count(spark.sparkContext.broadcast(vocabulary)), "term bigint, n bigint")
        n = dict(counted.groupBy("term").agg(F.sum("n")).collect())
        holding = [n.get(k, 0) for k in range(len(vocabulary.hashes))]
        weights = np.array([math.floor(1000 * math.log((2 * n.get(-1, 0) + 2) / (2 * df + 1))) for df in holding], np.int64)
        numbered = {row.query: np.array([vocabulary.number[bytes(term)] for term in row.terms]) for row in rows}
        search = _Search(vocabulary, numbered, weights, n.get(-1, 0), n.get(-2, 0), top)
        found.append(texts.mapInArrow(_find_best(spark.sparkContext.broadcast(search), index_postings), schema))
    if not found:
        found = [texts.select(F.lit(0).cast("bigint").alias("query"), "id", F.lit(0).cast("bigint").alias("score")).limit(0)]
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    in_order = Window.partitionBy("query").orderBy(F.desc("score"), "id")  # at most ``top`` rows from each task and index
    ranked = best.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= top)
    return ranked.join(asked.select("query", "asked"), "query").select(
        F.col("asked").alias(query_col), "rank", F.col("id").alias(id_col), "score"
    )
