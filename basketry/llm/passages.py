"""Repeated passages inside documents, exact or nearly so.

Paragraph marks are unreliable in collected text, and a quoted passage often stands
in the middle of a new paragraph. So paragraphs are cut where the words say so: at
word pairs whose hash is the smallest within ``CUT_REACH`` words on either side, and
where a run of the same one or two words begins or ends. A
passage of over 50 words is cut alike wherever it stands, and its inner paragraphs
can be compared as wholes.

Each paragraph has a set of five-word shingles and a MinHash signature, cut into
bands. Paragraphs that agree in a band are compared shingle by shingle, and those
with a Jaccard similarity of ``SIMILARITY`` or more are linked. A band that very many
different paragraphs share is cut into blocks, and every two blocks are compared in a
task of their own. Of each connected group the first paragraph in order of document and
position stays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.components import connected_components, merge_labels
from basketry.llm.words import LOWER, Texts, find_words, hash_windows, hash_words, mix, text_slices
from basketry.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
BAND_ROWS = 2
CUT_REACH = 8
#: A repeated passage counts from this many words on, over all its adjoining paragraphs.
PASSAGE_WORDS = 20
#: A band with more different paragraphs than this is compared in blocks of as many.
BLOCK_PARAGRAPHS = 1000
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def tune_bands(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = BAND_ROWS) -> int:
    """Fewest bands of ``rows`` hashes that find a pair of this similarity with chance ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


class Paragraphs:
    """Paragraphs of some texts with the shingles of each: ``shingles[first[i]:first[i + 1]]``."""

    def __init__(self, texts: Texts) -> None:
        texts = Texts(texts.row, LOWER[texts.data], texts.bounds)
        starts, ends, firsts = find_words(texts)
        words = hash_words(texts.data, starts, ends)
        text = np.searchsorted(firsts, np.arange(len(words)), "right") - 1
        pairs = np.full(len(words), _NONE)  # of each word with the one before it
        pairs[1:] = np.where(text[1:] == text[:-1], hash_windows(words, 2), _NONE)
        cut = pairs < _NONE
        for k in range(1, CUT_REACH + 1):
            inside = text[k:] == text[:-k]
            cut[k:] &= ~inside | (pairs[k:] < pairs[:-k])
            cut[:-k] &= ~inside | (pairs[:-k] <= pairs[k:])
        # one or two words repeated on and on have no smallest pair: cut at both ends of such a run
        again = np.zeros(len(words) + 1, bool)
        again[2:-1] = (text[2:] == text[:-2]) & (pairs[2:] == pairs[:-2]) & (pairs[2:] < _NONE)
        ends_of_runs = np.flatnonzero(again[1:] != again[:-1]).reshape(-1, 2) + 1
        ends_of_runs = ends_of_runs[ends_of_runs[:, 1] - ends_of_runs[:, 0] >= CUT_REACH].ravel()
        cut[ends_of_runs[ends_of_runs < len(words)]] = True
        cut[firsts[:-1][firsts[:-1] < firsts[1:]]] = True
        first_word = np.flatnonzero(cut)
        n_words = np.diff(np.append(first_word, len(words)))
        long_enough = n_words >= SHINGLE_WORDS
        self.first_word, self.n_words = first_word[long_enough], n_words[long_enough]
        self.text = text[self.first_word]
        self.at = self.first_word - firsts[self.text]

        n_shingles = self.n_words - SHINGLE_WORDS + 1
        self.first = np.concatenate(([0], np.cumsum(n_shingles)))
        where = np.repeat(self.first_word - self.first[:-1], n_shingles) + np.arange(self.first[-1])
        self.shingles = hash_windows(words, SHINGLE_WORDS)[where] if len(where) else np.empty(0, np.uint64)
        self.digest = np.add.reduceat(mix(self.shingles), self.first[:-1]) if len(where) else np.empty(0, np.uint64)

    def different(self) -> np.ndarray:
        """One paragraph of each digest, so that copies are folded before they are moved."""
        return np.unique(self.digest, return_index=True)[1]

    def bands(self, bands: int) -> Iterator[np.ndarray]:
        for band in range(bands):
            key = np.full(len(self.digest), band, np.uint64)
            for row in range(BAND_ROWS):
                seed = mix(np.array([band * BAND_ROWS + row + 1], np.uint64))[0]
                key = mix(key * np.uint64(31) + np.minimum.reduceat(mix(self.shingles ^ seed), self.first[:-1]))
            yield key


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column(0)):
            found = Paragraphs(texts)
            if len(found.digest):
                once = found.different()
                for key in found.bands(tune_bands()):
                    yield pa.record_batch({"band": key[once].view(np.int64), "digest": found.digest[once].view(np.int64)})


def _colliding(batches: Iterator[pa.RecordBatch], block_size: int) -> Iterator[pa.RecordBatch]:
    """Of different rows sorted by band, those whose band has another row, with their block."""
    held = np.empty((0, 2), np.int64)  # the last row, until its successor is known
    place = 0  # its place in its band

    def found(rows: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"band": rows[:, 0], "digest": rows[:, 1], "block": places // block_size})

    for batch in batches:
        rows = np.concatenate((held, np.column_stack((batch.column(0).to_numpy(), batch.column(1).to_numpy()))))
        rows = rows[np.concatenate(([True], (rows[1:] != rows[:-1]).any(axis=1)))] if len(rows) else rows
        if not len(rows):
            continue
        same = rows[1:, 0] == rows[:-1, 0]
        numbers = np.arange(len(rows))
        first = np.maximum.accumulate(np.where(np.append(False, same), 0, numbers))
        places = numbers - first + np.where(first == 0, place, 0)
        keep = (places > 0) | np.append(same, False)
        yield found(rows[:-1][keep[:-1]], places[:-1][keep[:-1]])
        held, place = rows[-1:], int(places[-1])
    if place:
        yield found(held, np.array([place]))


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column(0)):
            found = Paragraphs(texts)
            # four bytes of each hash are enough to tell the shingles of two paragraphs apart
            short = (found.shingles >> np.uint64(32)).astype(np.uint32).tobytes()
            first = (4 * found.first).tolist()
            once = found.different()
            sets = [short[first[i] : first[i + 1]] for i in once.tolist()]
            yield pa.record_batch({"digest": found.digest[once].view(np.int64), "shingles": pa.array(sets, pa.binary())})


def linked_sets(sets: list[np.ndarray], similarity: float = SIMILARITY) -> np.ndarray:
    """Smallest index that links of this Jaccard similarity reach from each set.

    Each set is compared with all that are not yet in its group, so that in a group
    of near copies almost every set is compared once.
    """
    sizes = np.array([len(s) for s in sets])
    owner, flat = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    labels = np.arange(len(sets))
    for k, own in enumerate(sets):
        apart = labels != labels[k]
        if not apart.any():
            break
        rest = apart[owner]
        shared = np.bincount(owner[rest][np.isin(flat[rest], own)], minlength=len(sets))
        near = np.flatnonzero(apart & (shared >= similarity * (sizes + len(own) - shared)))
        merge_labels(labels, np.full(len(near), k), near)
    return labels


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each band, from rows of band, digest and shingles sorted by band."""
    band, digests, sets = None, [], []

    def links() -> Iterator[pa.RecordBatch]:
        if len(sets) > 1:
            labels = linked_sets(sets)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            ids = np.array(digests, np.int64)
            yield pa.record_batch({"digest": ids[linked], "other": ids[labels[linked]]})

    for batch in batches:
        for key, digest, shingles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if key != band:
                yield from links()
                band, digests, sets = key, [], []
            digests.append(digest)
            sets.append(np.unique(np.frombuffer(shingles, np.uint32)))
    yield from links()


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column(3)):
            found = Paragraphs(texts)
            rows = pa.array(found.text + texts.row)
            yield pa.record_batch(
                {
                    "id": batch.column(0).take(rows),
                    "text_key": batch.column(1).take(rows),
                    "part": batch.column(2).take(rows),
                    "first_word": found.at.astype(np.int64),
                    "n_words": found.n_words.astype(np.int64),
                    "digest": found.digest.view(np.int64),
                }
            )


def _comparisons(colliding: DataFrame) -> DataFrame:
    """Deal each band to one task, or one for every two blocks of it: ``band`` and ``digest``."""
    large = materialize(colliding.where("block > 0").groupBy("band").agg(F.max("block").alias("last")))
    if large.isEmpty():
        return colliding.select("band", "digest")
    dealt = colliding.join(large, "band", "left")
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("last", F.lit(0)))).alias("other")
    dealt = dealt.select("band", "digest", "block", "last", others)
    # with a single block there is nothing else to meet; otherwise two different blocks cover each one's own pairs too
    dealt = dealt.where(F.col("last").isNull() | (F.col("block") != F.col("other")))
    return dealt.select(F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("band"), "digest")


def repeated_passages(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_paragraphs: int = BLOCK_PARAGRAPHS
) -> DataFrame:
    """Every paragraph that has a copy or near copy elsewhere, one row per place.

    Returns the id column, ``first_word`` and ``n_words`` (its place in the text),
    ``group`` (one for all linked paragraphs), ``first_id`` (the document whose paragraph
    stays) and ``removed`` (false for the one that stays). Common phrases are left alone:
    adjoining paragraphs that are repeated must have ``PASSAGE_WORDS`` words together. Null
    and empty texts have none. Repeated rows repeat their paragraphs. Rows that agree
    in id and text are one document; those without an id come first.
    """
    text = F.col(text_col).cast("string")
    bands = documents.select(text).mapInArrow(_band_rows, "band bigint, digest bigint")
    colliding = materialize(
        bands.repartition("band")
        .sortWithinPartitions("band", "digest")
        .mapInArrow(partial(_colliding, block_size=block_paragraphs), "band bigint, digest bigint, block bigint")
    )
    wanted = colliding.select("digest").distinct()
    shingles = documents.select(text).mapInArrow(_shingle_rows, "digest bigint, shingles binary")
    shingles = shingles.join(wanted, "digest", "left_semi").groupBy("digest").agg(F.first("shingles").alias("shingles"))
    members = _comparisons(colliding).join(shingles, "digest").select("band", "digest", "shingles")
    links = members.repartition("band").sortWithinPartitions("band", "digest").mapInArrow(_verified, "digest bigint, other bigint")
    groups = connected_components(links).toDF("_digest", "component")

    id_type = documents.schema[id_col].dataType.simpleString()
    # ids can be missing or repeated, so a text is told from others by its hash as well; rows
    # that repeat both are gathered only within the part of the input that they stand in
    places = documents.select(id_col, F.xxhash64(text), F.spark_partition_id(), text).mapInArrow(
        _places, f"id {id_type}, text_key bigint, part int, first_word bigint, n_words bigint, digest bigint"
    )
    places = places.join(groups, F.col("digest") == F.col("_digest"), "left").withColumn("group", F.coalesce("component", "digest"))
    first = places.groupBy("group").agg(F.min(F.struct("id", "text_key", "first_word")).alias("first"), F.count("*").alias("places"))
    first = first.where("places > 1").withColumnRenamed("group", "_group")
    repeated = places.join(first, F.col("group") == F.col("_group"))
    own_text = Window.partitionBy("id", "text_key", "part")
    end = F.col("first_word") + F.col("n_words")
    # repeated rows stand side by side, so ranges of places are compared rather than single rows
    before = own_text.orderBy("first_word").rangeBetween(Window.unboundedPreceding, -1)
    repeated = repeated.withColumn("starts", F.when(F.col("first_word") == F.max(end).over(before), 0).otherwise(1))
    up_to_here = own_text.orderBy("first_word").rangeBetween(Window.unboundedPreceding, 0)
    repeated = repeated.withColumn("passage", F.sum("starts").over(up_to_here))
    passage = Window.partitionBy("id", "text_key", "part", "passage")
    repeated = repeated.withColumn("words", F.max(end).over(passage) - F.min("first_word").over(passage))
    return repeated.where(F.col("words") >= PASSAGE_WORDS).select(
        F.col("id").alias(id_col),
        "first_word",
        "n_words",
        "group",
        F.col("first.id").alias("first_id"),
        (~F.struct("id", "text_key", "first_word").eqNullSafe(F.col("first"))).alias("removed"),
    )
