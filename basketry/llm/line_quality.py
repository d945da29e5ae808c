"""Quality of documents from a conditional random field over their lines.

Every line is good or bad. How likely each is depends on what the line and its two
neighbours look like, and neighbouring lines tend to be alike. The model is trained
on documents labelled good or bad, each line taking its document's label, and gives
the chance that a line is good given the whole text (forward-backward). A document's
score is the mean of these chances, weighted by the lines' length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.words import Texts, find_words, hash_windows, hash_words, text_slices

#: Bound of the training sample: documents of each class.
TRAIN_DOCUMENTS = 1500
#: Longer texts are learnt in stretches of so many lines, all of them.
STRETCH_LINES = 64

_BYTES = np.arange(256)
_SYMBOL = np.isin(_BYTES, np.frombuffer(b"#*$%&|<>{}[]\\^~_=+@", np.uint8))
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LETTER = _UPPER | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_PUNCTUATION = np.isin(_BYTES, np.frombuffer(b"!?;:\"'()-/", np.uint8))


@dataclass
class Lines:
    """Features and length of every line, and the number of lines before each text."""

    features: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray


def _repeats(groups: np.ndarray, values: np.ndarray, later_only: bool) -> np.ndarray:
    """Whether each value occurs again in its group, or occurred before."""
    order = np.lexsort((np.arange(len(values)), values, groups))
    same = (groups[order][1:] == groups[order][:-1]) & (values[order][1:] == values[order][:-1])
    found = np.zeros(len(values), bool)
    found[order[1:][same]] = True
    if not later_only:
        found[order[:-1][same]] = True
    return found


def line_features(texts: Texts) -> Lines:
    """What each line looks like; an empty text has one empty line."""
    data, bounds = texts.data, texts.bounds
    breaks = np.flatnonzero(data == 0x0A)
    # a line starts with its text or after a line feed of its text
    text_of = np.concatenate((np.arange(len(texts)), np.searchsorted(bounds, breaks, "right") - 1))
    order = np.lexsort((np.concatenate((bounds[:-1], breaks + 1)), text_of))
    starts, text_of = np.concatenate((bounds[:-1], breaks + 1))[order], text_of[order]
    firsts = np.searchsorted(text_of, np.arange(len(texts) + 1))
    ends = np.append(starts[1:], len(data))

    def count(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(kind[data])))
        return (total[ends] - total[starts]).astype(float)

    lengths = (ends - starts).astype(float)
    word_starts, word_ends, first_words = find_words(texts)
    words = hash_words(data, word_starts, word_ends)
    line_of = np.searchsorted(starts, word_starts, "right") - 1
    n_words = np.bincount(line_of, minlength=len(starts)).astype(float)
    repeated = np.zeros(len(words), bool)
    windows = hash_windows(words, 3)
    if len(windows):
        group = np.searchsorted(first_words, np.arange(len(windows)), "right") - 1
        whole = np.arange(len(windows)) + 3 <= first_words[group + 1]
        again = np.flatnonzero(whole)[_repeats(group[whole], windows[whole], later_only=False)]
        for k in range(3):
            repeated[again + k] = True
    in_repeats = np.bincount(line_of[repeated], minlength=len(starts))
    line_hash = np.zeros(len(starts), np.uint64)
    np.add.at(line_hash, line_of, words * (np.arange(len(words), dtype=np.uint64) - np.searchsorted(word_starts, starts)[line_of].astype(np.uint64) + np.uint64(1)))
    letters, some = count(_LETTER), np.maximum(n_words, 1)
    own = np.column_stack(
        (
            np.minimum(count(_SYMBOL) / some, 2),
            count(_UPPER) / np.maximum(letters, 1),
            in_repeats / some,
            _repeats(text_of, line_hash, later_only=True),
            count(_DIGIT) / np.maximum(lengths, 1),
            np.minimum(count(_PUNCTUATION) / some, 2),
            np.log1p(n_words) / 5,
            np.minimum(letters / some, 20) / 20,
        )
    )
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[firsts[:-1]] = own[firsts[:-1]]
    after[firsts[1:] - 1] = own[firsts[1:] - 1]
    near = (before + after)[:, :4] / 2
    return Lines(np.column_stack((np.ones(len(own)), own, near)), lengths, firsts)


@dataclass
class Chain:
    """Weights of the features for good over bad, and of two neighbours being alike."""

    weights: np.ndarray
    alike: float

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Chance that each line is good, and that it is like the next one of its text.

        All texts advance together, the longest first, so none is padded. Messages
        are log-odds of good over bad.
        """
        odds, firsts, same = lines.features @ self.weights, lines.firsts, np.exp(self.alike)
        counts = np.diff(firsts)
        order = np.argsort(-counts, kind="stable")
        starts, counts = firsts[:-1][order], counts[order]
        steps = int(counts[0]) if len(counts) else 0
        running = np.searchsorted(-counts, -np.arange(steps), "left")  # texts with more lines than each step

        def passed(message: np.ndarray) -> np.ndarray:
            e = np.exp(np.clip(message, -500, 500))
            return np.log((1 + same * e) / (same + e))

        forward, backward = odds.copy(), np.zeros_like(odds)
        for t in range(1, steps):
            at = starts[: running[t]] + t
            forward[at] += passed(forward[at - 1])
        for t in range(steps - 1, 0, -1):
            at = starts[: running[t]] + t
            backward[at - 1] = passed(odds[at] + backward[at])
        total = np.clip(forward + backward, -500, 500)
        good = 1 / (1 + np.exp(-total))
        here, ahead = np.clip(forward[:-1], -300, 300), np.clip((odds + backward)[1:], -300, 300)
        both = np.logaddexp(0, here + ahead) + self.alike
        return good, 1 / (1 + np.exp(np.clip(np.logaddexp(here, ahead) - both, -500, 500)))

    def scores(self, lines: Lines) -> np.ndarray:
        """Mean chance of good lines of each text, weighted by length."""
        weight = lines.lengths + 1e-9
        at = lines.firsts[:-1]
        return np.add.reduceat(self.marginals(lines)[0] * weight, at) / np.add.reduceat(weight, at)


def train(lines: Lines, good: np.ndarray, weight: np.ndarray, rounds: int = 150, rate: float = 0.2, penalty: float = 1e-3) -> Chain:
    """Fit the chain to texts of known quality (1 or 0) by gradient ascent on the likelihood.

    ``weight`` says how much each text counts.
    """
    model = Chain(np.zeros(lines.features.shape[1]), 0.0)
    if not len(good):
        return model
    counts = np.diff(lines.firsts)
    labels = np.repeat(good, counts)
    inner = np.ones(len(labels), bool)  # lines with a next line in their text
    inner[lines.firsts[1:] - 1] = False
    share = np.repeat(weight / counts, counts) / weight.sum()
    first, second = np.zeros(len(model.weights) + 1), np.zeros(len(model.weights) + 1)
    for step in range(1, rounds + 1):
        chance, alike = model.marginals(lines)
        slope = np.append(((labels - chance) * share) @ lines.features, ((1 - alike) * share[:-1])[inner[:-1]].sum())
        slope -= penalty * np.append(model.weights, 10 * model.alike)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        model = Chain(model.weights + move[:-1], model.alike + move[-1])
    return model


def _training_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch.column(1)):
            lines = line_features(texts)
            for k in range(len(texts)):
                first, last = int(lines.firsts[k]), int(lines.firsts[k + 1])
                for start in range(first, last, STRETCH_LINES):
                    rows = lines.features[start : min(last, start + STRETCH_LINES)].astype(np.float32)
                    yield pa.record_batch(
                        {
                            "good": batch.column(0).slice(texts.row + k, 1),
                            # every text counts once, however many lines it has
                            "weight": [len(rows) / (last - first)],
                            "features": pa.array([rows.ravel()], pa.list_(pa.float32())),
                        }
                    )


def held_out(id_column: Column) -> Column:
    """A third of all ids, fixed by their checksum, from which nothing is learnt."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_line_model(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", train_documents: int = TRAIN_DOCUMENTS
) -> Chain:
    """Train on up to ``train_documents`` good and as many bad documents that are not held out.

    They are drawn by a hash of their ids, so the same tables give the same model. Null
    ids and labels are passed over. Without labels every score is one half.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_good")).where(F.col("_good").isin(0, 1) & ~held_out(F.col("_id")))
    chosen = [known.where(F.col("_good") == k).orderBy(F.xxhash64("_id"), "_id").limit(train_documents) for k in (0, 1)]
    sample = chosen[0].union(chosen[1])  # bounded by the limits
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = texts.join(F.broadcast(sample), F.col("id") == F.col("_id")).select("_good", "text")
    rows = rows.mapInArrow(_training_lines, "good int, weight double, features array<float>").toArrow().combine_chunks()
    width = line_features(Texts(0, np.empty(0, np.uint8), np.zeros(2, np.int64))).features.shape[1]
    good = rows["good"].to_numpy().astype(float)
    features = rows["features"].combine_chunks()
    counts = np.diff(features.offsets.to_numpy()) // width if len(good) else np.empty(0, int)
    flat = features.flatten().to_numpy().astype(float).reshape(-1, width)
    return train(Lines(flat, np.ones(len(flat)), np.concatenate(([0], np.cumsum(counts))).astype(int)), good, rows["weight"].to_numpy())


def _scores(model: Chain, column: pa.Array) -> np.ndarray:
    found = [model.scores(line_features(texts)) for texts in text_slices(column)]
    return np.concatenate(found) if found else np.empty(0)


def score_documents(documents: DataFrame, model: Chain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``score``, from 0 to 1, of every document; higher is better.

    Only the text is looked at. A null text is empty, and an empty text is one empty
    line. Repeated rows each get a row. Other columns are ignored.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(_scores(model, batch.column(1)))], ["id", "score"])

    id_type = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, F.col(text_col).cast("string")).mapInArrow(scored, f"id {id_type}, score double").toDF(id_col, "score")


def keep_good_documents(documents: DataFrame, model: Chain, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``, with all their columns.

    Null and empty texts are judged as one empty line. Repeated rows stay or go together.
    """
    at = documents.columns.index(text_col)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch.column(at)) >= least))

    return documents.mapInArrow(kept, documents.schema)


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: whether it was held out, its score and the predicted label."""
    scores = score_documents(documents, fit_line_model(documents, labels))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
