"""Benchmark passages in training documents, found by a broadcast set of n-grams.

The benchmark's windows of ``window_words`` words are hashed and sent to every
executor in blocks of at most ``block_windows`` windows. Documents never move:
each task hashes the word windows of its own texts, looks them up, compares the
words of every hit with the benchmark's, and marks them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.words import ALPHANUMERIC, LOWER, Texts, find_words, hash_windows, hash_words, text_slices
from basketry.session import materialize

WINDOW_WORDS = 10
#: Most benchmark windows held by an executor at once, about 200 bytes each.
BLOCK_WINDOWS = 500_000


def _lowered(texts: Texts) -> Texts:
    return Texts(texts.row, LOWER[texts.data], texts.bounds)


def _benchmark_windows(window_words: int):
    """(item, length, hash, words) of each window; an item of fewer words is one window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in map(_lowered, text_slices(batch.column(1))):
                starts, ends, firsts = find_words(texts, ALPHANUMERIC)
                hashes, data = hash_words(texts.data, starts, ends), texts.data.tobytes()
                words = [data[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                for k in range(len(texts)):
                    first, last = int(firsts[k]), int(firsts[k + 1])
                    if length := min(window_words, last - first):
                        windows = hash_windows(hashes[first:last], length)
                        yield pa.record_batch(
                            {
                                "item": [str(batch.column(0)[texts.row + k].as_py() or "")] * len(windows),
                                "length": np.full(len(windows), length, np.int32),
                                "hash": windows.view(np.int64),
                                "words": [b" ".join(words[i : i + length]) for i in range(first, first + len(windows))],
                            }
                        )

    return cut


class _Windows:
    """Benchmark windows by length, ready for lookups."""

    def __init__(self, rows: list) -> None:
        self.items = {(row.length, row.hash & 0xFFFFFFFFFFFFFFFF, bytes(row.words)): row.items for row in rows}
        self.hashes = {
            length: np.unique(np.array([h for n, h, _ in self.items if n == length], np.uint64))
            for length in {n for n, _, _ in self.items}
        }

    def hits(self, texts: Texts, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int, int, list[str]]]:
        """Text number, first word, length and items of every window that occurs."""
        hashes = hash_words(texts.data, starts, ends)
        for length, known in self.hashes.items():
            windows = hash_windows(hashes, length)
            at = np.minimum(np.searchsorted(known, windows), len(known) - 1)
            found = np.flatnonzero(known[at] == windows)
            text = np.searchsorted(firsts, found, "right") - 1
            whole = found + length <= firsts[text + 1]
            for i, k in zip(found[whole].tolist(), text[whole].tolist(), strict=True):
                words = b" ".join(texts.data[starts[j] : ends[j]].tobytes() for j in range(i, i + length))
                if items := self.items.get((length, int(windows[i]), words)):
                    yield k, i, length, items


def _scan(known):
    """Number of words, positions of hit words and items of each (id, text, key) row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = known.value
        for batch in batches:
            for texts in map(_lowered, text_slices(batch.column(1))):
                starts, ends, firsts = find_words(texts, ALPHANUMERIC)
                hit, items = [set() for _ in range(len(texts))], [set() for _ in range(len(texts))]
                for k, i, length, names in windows.hits(texts, starts, ends, firsts):
                    hit[k].update(range(i - int(firsts[k]), i - int(firsts[k]) + length))
                    items[k].update(names)
                yield pa.record_batch(
                    {
                        "id": batch.column(0).slice(texts.row, len(texts)),
                        "key": batch.column(2).slice(texts.row, len(texts)),
                        "n_words": np.diff(firsts),
                        "hit_words": pa.array([sorted(x) for x in hit], pa.list_(pa.int64())),
                        "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                    }
                )

    return scan


def _clean(known, text_at: int):
    """Pass on the rows whose text has none of the windows."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = known.value
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            for texts in map(_lowered, text_slices(batch.column(text_at))):
                for k, *_ in windows.hits(texts, *find_words(texts, ALPHANUMERIC)):
                    keep[texts.row + k] = False
            yield batch.filter(pa.array(keep))

    return clean


def _broadcast_blocks(benchmark: DataFrame, window_words: int, block_windows: int) -> Iterator:
    """The benchmark's different windows, as broadcasts of about ``block_windows`` each."""
    windows = benchmark.mapInArrow(_benchmark_windows(window_words), "item string, length int, hash bigint, words binary")
    windows = materialize(windows.groupBy("length", "hash", "words").agg(F.collect_set("item").alias("items")))
    blocks = max(1, -(-windows.count() // block_windows))
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("hash"), F.lit(blocks)) == block)
        yield benchmark.sparkSession.sparkContext.broadcast(_Windows(part.collect()))


def _benchmark_texts(benchmark: DataFrame, item_col: str, item_text_col: str) -> DataFrame:
    return benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text"))


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Words of each document that stand inside a benchmark window.

    Returns the id column, ``n_words``, ``hit_words`` (positions from 0) and
    ``items`` (ids of the benchmark items that occur, as strings). Words are runs of
    letters and digits with A-Z lower-cased. An item of fewer than ``window_words``
    words is one window; an item without words occurs nowhere. Null texts have no
    words, repeated rows each get a row, and an empty benchmark gives no hits. An
    item with a null id is reported as the empty string. Other columns are ignored.
    """
    id_type = documents.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, key bigint, n_words bigint, hit_words array<bigint>, items array<string>"
    text = F.col(text_col).cast("string")
    keyed = documents.select(F.col(id_col), text.alias("text"), F.xxhash64(text).alias("key"))
    known = _broadcast_blocks(_benchmark_texts(benchmark, item_col, item_text_col), window_words, block_windows)
    scans = [keyed.mapInArrow(_scan(block), schema) for block in known]
    found = scans[0]
    if len(scans) > 1:
        for scan in scans[1:]:
            found = found.union(scan)
        found = found.groupBy("id", "key", "n_words").agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
            (F.count("*") / len(scans)).cast("int").alias("copies"),
        )
        found = found.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return found.select(F.col("id").alias(id_col), "n_words", "hit_words", F.array_sort("items").alias("items"))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns.

    Null and empty texts have no words and stay, and an empty benchmark removes nothing.
    Repeated rows stay or go together.
    """
    at, schema = documents.columns.index(text_col), documents.schema
    for n, known in enumerate(_broadcast_blocks(_benchmark_texts(benchmark, item_col, item_text_col), window_words, block_windows)):
        if n:  # one block in memory at a time: the next pass starts from stored rows
            documents = materialize(documents)
        documents = documents.mapInArrow(_clean(known, at), schema)
    return documents


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: hit words, number of items and a digest of their ids."""
    n_hit = F.size("hit_words").cast("long")
    return benchmark_hits(documents, benchmark).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
