"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered index.

A fingerprint has 64 bits; two documents are linked when at most ``MAX_BITS`` of
them differ. All linked pairs are found without comparing all fingerprints:

* The fingerprint's eight bytes are rearranged so that two of them come last, in
  each of the 28 ways to choose two. Two differing bits touch at most two bytes,
  so for at least one arrangement the linked fingerprints share all six leading
  bytes: they lie under one upper node of that arrangement's index.
* Under a node the fingerprints are sorted by Gray rank, which keeps equal
  leading bits together, and every further four bits form a level of nodes.
  Whole pairs of groups are dropped as soon as the differences summed on the way
  down exceed the limit.

An upper node holds at most 65,536 different fingerprints whatever the corpus,
so no task meets an unbounded group. Equal fingerprints are one entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketry.llm.components import connected_components, merge_labels
from basketry.llm.picking import pick_documents
from basketry.llm.words import LOWER, SPACED, find_words, text_slices
from basketry.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

#: Byte orders, most significant first, with each pair of bytes last in turn.
ORDERS = np.array([[b for b in range(8) if b not in last] + list(last) for last in combinations(range(8), 2)])
_FREE_BITS = 16
_LEVEL_BITS = 4
#: Pairs of groups compared at once, to bound memory.
_PAIRS_AT_ONCE = 1 << 18


def fingerprints(column: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text: a bit is 1 if over half of the shingle hashes have it.

    Shingles are lower-cased (A-Z) words joined by one space, repeats included. A
    text of fewer words is one shingle; a text without words gives zero.
    """
    found = [np.empty(0, np.uint64)]
    for texts in text_slices(column):
        starts, ends, firsts = find_words(texts)
        # rewrite the text with one space after each word, so that a shingle is a slice
        kept = SPACED[texts.data]
        after = ends[ends < len(texts.data)]
        kept[after] = True
        moved = np.concatenate(([0], np.cumsum(kept)))
        data = np.where(SPACED, LOWER, 0x20).astype(np.uint8)[texts.data[kept]].tobytes()
        starts, ends = moved[starts], moved[ends]

        counts = np.diff(firsts)
        shingles = np.where(counts, np.maximum(1, counts - shingle_words + 1), 0)
        first = np.repeat(firsts[:-1] - (np.cumsum(shingles) - shingles), shingles) + np.arange(shingles.sum())
        last = np.minimum(first + shingle_words, np.repeat(firsts[1:], shingles)) - 1
        hashes = np.fromiter(
            (xxh64_intdigest(data[a:b], HASH_SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist(), strict=True)),
            np.uint64,
            len(first),
        )
        result = np.zeros(len(texts), np.uint64)
        if len(hashes):
            some = np.flatnonzero(shingles)
            bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
            ones = np.add.reduceat(bits, (np.cumsum(shingles) - shingles)[some], axis=0, dtype=np.int32)
            result[some] = np.packbits(2 * ones > shingles[some, None], axis=1).view(">u8").ravel()
        found.append(result)
    return np.concatenate(found)


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch.column(0).to_numpy().view(np.uint64).astype(">u8").view(np.uint8).reshape(-1, 8)
        for k, order in enumerate(ORDERS):
            ranks = _gray_rank(np.ascontiguousarray(codes[:, order]).view(">u8").ravel().astype(np.uint64))
            yield pa.record_batch(
                {
                    "arrangement": np.full(len(ranks), k, np.int32),
                    "node": (ranks >> np.uint64(_FREE_BITS)).view(np.int64),
                    "gray": (ranks & np.uint64((1 << _FREE_BITS) - 1)).astype(np.int32),
                }
            )


def linked_in_nodes(nodes: np.ndarray, ranks: np.ndarray, max_bits: int) -> np.ndarray:
    """Smallest index linked to each entry, directly or through others of its node.

    ``nodes`` numbers the upper node of each entry; entries are sorted by node and
    Gray rank and all differ.
    """
    codes = ranks ^ (ranks >> np.uint64(1))
    labels = np.arange(len(ranks))
    # the groups of each level start here; every level splits the groups of the one before
    levels, new = [], np.concatenate(([True], nodes[1:] != nodes[:-1]))
    levels.append(np.flatnonzero(new))
    for shift in range(_FREE_BITS - _LEVEL_BITS, -1, -_LEVEL_BITS):
        prefix = ranks >> np.uint64(shift)
        new = new | np.concatenate(([True], prefix[1:] != prefix[:-1]))
        levels.append(np.flatnonzero(new))
    sizes = np.diff(np.append(levels[0], len(ranks)))
    shared = np.flatnonzero(sizes > 1)
    waiting = [(0, shared, shared, np.zeros(len(shared), np.int64))]
    while waiting:
        level, a, b, differences = waiting.pop()
        if not len(a):
            continue
        if level == len(levels) - 1:
            merge_labels(labels, a, b)
            continue
        below = np.searchsorted(levels[level + 1], np.append(levels[level], len(ranks)))
        left, right = below[a + 1] - below[a], below[b + 1] - below[b]
        pairs = left * right
        if len(a) > 1 and pairs.sum() > _PAIRS_AT_ONCE:
            half = len(a) // 2
            waiting += [(level, a[:half], b[:half], differences[:half]), (level, a[half:], b[half:], differences[half:])]
            continue
        pair = np.repeat(np.arange(len(a)), pairs)
        nth = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        x, y = below[a][pair] + nth // right[pair], below[b][pair] + nth % right[pair]
        shift = np.uint64(_FREE_BITS - _LEVEL_BITS * (level + 1))
        pattern = (codes[levels[level + 1]] >> shift) & np.uint64((1 << _LEVEL_BITS) - 1)
        total = differences[pair] + np.bitwise_count(pattern[x] ^ pattern[y])
        near = (total <= max_bits) & ((x < y) | ((x == y) & (level + 1 < len(levels) - 1)))
        waiting.append((level + 1, x[near], y[near], total[near]))
    return labels


def _links(max_bits: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), np.int64)
        for batch in batches:
            rows = np.column_stack([batch.column(k).to_numpy().astype(np.int64) for k in range(3)])
            rows = np.concatenate((held, rows))
            if not len(rows):
                continue
            # the last node may go on in the next batch
            last = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
            cut = last[-1] + 1 if len(last) else 0
            held = rows[cut:]
            yield from found(rows[:cut])
        yield from found(held)

    def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(rows) < 2:
            return
        new = np.concatenate(([True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
        nodes = np.cumsum(new)
        alone = new & np.append(new[1:], True)
        rows, nodes = rows[~alone], nodes[~alone]
        if not len(rows):
            return
        ranks = (rows[:, 1].astype(np.uint64) << np.uint64(_FREE_BITS)) | rows[:, 2].astype(np.uint64)
        labels = linked_in_nodes(nodes, ranks, max_bits)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        codes = (ranks ^ (ranks >> np.uint64(1))).astype(">u8").view(np.uint8).reshape(-1, 8)
        back = np.argsort(ORDERS, axis=1)[rows[:, 0]]
        codes = np.ascontiguousarray(np.take_along_axis(codes, back, axis=1)).view(">u8").ravel().astype(np.uint64).view(np.int64)
        yield pa.record_batch({"fingerprint": codes[linked], "other": codes[labels[linked]]})

    return search


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges that connect all fingerprints within ``max_bits`` (2 at most) of each other.

    ``distinct`` has one BIGINT column of different fingerprints. The result has
    enough edges for the same components as all pairs would give, not every pair.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("the index finds up to 2 differing bits")
    entries = distinct.mapInArrow(_index_entries, "arrangement int, node bigint, gray int")
    return (
        entries.repartition("arrangement", "node")
        .sortWithinPartitions("arrangement", "node", "gray")
        .mapInArrow(_links(max_bits), "fingerprint bigint, other bigint")
    )


def simhash_groups(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns the id column, ``text_key`` (a hash of the text), ``fingerprint`` (BIGINT),
    ``component`` (a fingerprint that names the group) and ``component_id``, the
    smallest id that links of at most ``max_bits`` differing bits reach. A null
    text counts as empty; texts without words have fingerprint zero and are linked
    like any others. Repeated rows each get a row. Null ids never name a group, so
    a group of null ids only has a null ``component_id``. Other columns are ignored.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = fingerprints(batch.column(2), shingle_words).view(np.int64)
            yield pa.record_batch([batch.column(0), batch.column(1), prints], ["id", "text_key", "fingerprint"])

    id_type = documents.schema[id_col].dataType.simpleString()
    text = F.col(text_col).cast("string")
    keyed = documents.select(F.col(id_col), F.xxhash64(text), text)
    prints = materialize(keyed.mapInArrow(hashed, f"id {id_type}, text_key bigint, fingerprint bigint"))
    groups = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    linked = connected_components(link_fingerprints(groups.select("fingerprint"), max_bits))
    linked = groups.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    names = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = linked.join(names, "component").select("fingerprint", "component", "component_id")
    return prints.join(names, "fingerprint").select(F.col("id").alias(id_col), "text_key", "fingerprint", "component", "component_id")


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Columns stay as they are. Repeated rows are reduced to one as well. A document
    without an id stays only where no other of its group has one.
    """
    groups = simhash_groups(documents, id_col, text_col, **options)
    place = F.struct(F.isnull(id_col).alias("last"), id_col, "text_key")
    kept = groups.groupBy("component").agg(F.min(place).alias("kept")).select(f"kept.{id_col}", "kept.text_key")
    return pick_documents(documents, kept, [id_col], text_col)


def group_report(documents: DataFrame) -> DataFrame:
    """One row per document: its fingerprint in hexadecimal and its group."""
    return simhash_groups(documents).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
