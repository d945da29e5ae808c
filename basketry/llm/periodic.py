"""Stretches of words that repeat with a period, and texts with one period left of each.

A run is a stretch of consecutive words in which words ``period`` apart are equal, with
no smaller period, that no neighbouring word extends. Runs come from looping generators,
stuck templates and tables without content.

All runs of a text are found from its sorted suffixes. Neighbouring suffixes are joined to
classes by decreasing length of their common prefix, and each class keeps its start
positions in order. Two positions that become neighbours in a class, no further apart than
their common prefix is long, are one period apart in a run.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.words import find_words, number_words, text_slices

MIN_WORDS = 6
MIN_PERIODS = 4


def _sorted_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all suffixes in order, and each one's common prefix with the one before.

    The last symbol of every text must occur nowhere else.
    """
    order = np.argsort(symbols, kind="stable").astype(np.int32)
    slots, keys = np.arange(len(symbols)), symbols[order].astype(np.int64)
    rank, length, ranks = np.empty(len(symbols), np.int32), 1, []
    while True:
        starts = np.concatenate([[True], keys[1:] != keys[:-1]])
        group = np.flatnonzero(starts)
        rank[order[slots]] = slots[np.repeat(group, np.diff(np.append(group, len(slots))))]
        ranks.append((length, rank.copy()))
        # suffixes that differ from all others are in place
        slots = slots[~(starts & np.append(starts[1:], True))]
        if not len(slots):
            break
        tied = order[slots]
        keys = rank[tied].astype(np.int64) * len(symbols) + rank[tied + length]
        by_key = np.argsort(keys, kind="stable")
        order[slots], keys = tied[by_key], keys[by_key]
        length *= 2
    left, right = order[:-1].astype(np.int64), order[1:].astype(np.int64)
    common = np.zeros(len(left), np.int64)
    for length, rank in reversed(ranks):
        common += np.where(rank[left + common] == rank[right + common], length, 0)
    return order, np.append(0, common)


def _seeds(order: np.ndarray, common: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(position, later position, common prefix) of newly neighbouring members of a class."""
    joints = np.flatnonzero(common >= least)
    joints = joints[np.argsort(-common[joints], kind="stable")]
    parent, members = {}, {}
    for slot in np.union1d(joints, joints - 1).tolist():
        parent[slot], members[slot] = slot, [int(order[slot])]

    def root(slot: int) -> int:
        while (above := parent[slot]) != slot:
            parent[slot] = slot = parent[above]
        return slot

    for slot, shared in zip(joints.tolist(), common[joints].tolist(), strict=True):
        large, small = root(slot - 1), root(slot)
        if len(members[large]) < len(members[small]):
            large, small = small, large
        parent[small] = large
        positions, added = members[large], members.pop(small)
        for i, x in enumerate(added):
            at = bisect_left(positions, x)
            if at and not (i and added[i - 1] > positions[at - 1]) and x - positions[at - 1] <= shared:
                yield positions[at - 1], x, shared
            if at < len(positions) and not (i + 1 < len(added) and added[i + 1] < positions[at]) and positions[at] - x <= shared:
                yield x, positions[at], shared
        if len(added) * 16 < len(positions):
            for x in added:
                insort(positions, x)
        else:
            positions += added
            positions.sort()


def find_runs(symbols: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """Start, length and period of every run of at least ``min_words`` and ``min_periods`` periods.

    ``symbols`` are numbered words; each text must end in a symbol of its own. Rows are
    ordered by start, then period. ``min_periods`` is 2 or more.
    """
    order, common = _sorted_suffixes(symbols)
    least = min(max(min_words - period, (min_periods - 1) * period) for period in range(1, min_words + 1))
    seeds = np.array(list(_seeds(order, common, least)), np.int64).reshape(-1, 3)
    start, period = seeds[:, 0], seeds[:, 1] - seeds[:, 0]
    length = period + seeds[:, 2]
    whole = (length >= np.maximum(min_words, min_periods * period)) & (symbols[start - 1] != symbols[start + period - 1])
    runs = np.stack([start, length, period], axis=1)[whole]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(min_words: int, min_periods: int):
    """Runs and remaining words of (id, text) rows."""

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                starts, ends, firsts = find_words(texts)
                text = np.repeat(np.arange(len(texts)), np.diff(firsts))
                # one symbol of its own after each text
                symbols = np.empty(len(starts) + len(texts), np.int64)
                symbols[np.arange(len(starts)) + text] = number_words(texts.data, starts, ends)
                closing = firsts[1:] + np.arange(len(texts))
                symbols[closing] = len(starts) + np.arange(len(texts))
                runs = find_runs(symbols, min_words, min_periods)
                of_text = np.searchsorted(closing, runs[:, 0])
                runs[:, 0] -= of_text  # counted in words of the slice

                change = np.zeros(len(starts) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                followed = np.append(text[kept][1:] == text[kept][:-1], False)[: len(kept)]
                # the separator after a word becomes a space if another word follows
                data, edges = np.append(texts.data, np.uint8(0)), np.zeros(len(texts.data) + 2, np.int8)
                data[ends[kept[followed]]] = 0x20
                edges[starts[kept]] += 1
                edges[ends[kept] + followed] -= 1
                stays = np.cumsum(edges[:-1], dtype=np.int8) > 0
                bounds = np.append(0, np.cumsum(stays))[texts.bounds]
                runs[:, 0] -= firsts[of_text]
                counts = np.searchsorted(of_text, np.arange(len(texts) + 1))
                yield pa.record_batch(
                    {
                        "id": batch.column(0).slice(texts.row, len(texts)),
                        "runs": pa.ListArray.from_arrays(
                            pa.array(counts, pa.int32()),
                            pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in range(3)], ["start", "length", "period"]),
                        ),
                        "text": pa.StringArray.from_buffers(
                            len(texts), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data[stays])
                        ),
                    }
                )

    return collapse


def collapse_runs(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS
) -> DataFrame:
    """Every document with its ``runs`` and its ``text`` without their repetitions.

    ``runs`` is an array of (start, length, period) in words, counted from 0 and ordered
    by start, then period. ``text`` has the words that are left, joined by one space: a
    word goes if it stands in a run after that run's first period. Words are separated by
    white space and compared exactly. Null and empty texts have no runs and become empty;
    repeated rows and rows without an id each get a row. Other columns are ignored.
    """
    id_type = documents.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string"
    found = documents.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(_collapse(min_words, min_periods), schema)
    return found.select(F.col("id").alias(id_col), "runs", "text")


def run_report(documents: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the one with most periods, and digests of runs and remaining text."""

    def more_periods(run: Column, best: Column) -> Column:
        return best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])

    found = collapse_runs(documents)
    # runs are in order, so the first of equal ones stays
    best = F.aggregate("runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), lambda b, r: F.when(more_periods(r, b), r).otherwise(b))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
