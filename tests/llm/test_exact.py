"""Cutoffs, line marginals and mix targets against exact sums over every case."""

import random
from fractions import Fraction
from itertools import product
from math import comb, exp, floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import line_quality, mixing, quality_rules


def _tail(k, n, p):
    p = Fraction(p)
    return float(sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_binomial_tails_equal_exact_sums(spark):
    cases = [(k, n, p) for n in (1, 2, 7, 60, 400) for k in {0, 1, n // 50, n // 9, n // 2} if k <= n for p in (0.013, 0.04, 0.3)]
    rows = spark.createDataFrame(cases, "k bigint, n bigint, p double")
    found = rows.select("*", quality_rules.binomial_tail(F.col("k"), F.col("n"), F.col("p")).alias("tail")).collect()
    for k, n, p, tail in found:
        assert tail == (1.0 if k >= n * p else pytest.approx(_tail(k, n, p), rel=1e-6))


def test_verdicts_follow_the_cutoffs_that_exact_sums_allow(spark):
    dice = random.Random(4)
    words = [f"w{i}" for i in range(5000)]
    rows, labels = [], []
    for i in range(4000):
        good = i % 3 > 0
        symbols = dice.choice([0, 0, 1, 3]) if good and dice.random() < 0.995 else dice.randint(0, 40)
        text = " ".join(dice.sample(words, 60 if i % 50 else 40)) + " " + "#" * symbols
        rows.append((i, text, dice.choice(["en", "en", "en", None, "fr"]) if i > 20 else "de"))
        labels += [(i, int(good))] if i % 7 else [(i, None)] * (i % 2)
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.quality_report(documents, spark.createDataFrame(labels, "doc_id bigint, quality int")).collect()}

    # texts neither repeat lines nor words, so only symbols can reject
    share = {i: text.count("#") / len(text.split()) for i, text, _ in rows}
    stratum = {i: lang for i, _, lang in rows}
    known = [(stratum[i], good, share[i]) for i, good in labels if good is not None]
    tests = 3 * len(quality_rules.CUTOFFS) * len({s for s, _, _ in known})
    cutoff = {}
    for s in set(stratum.values()):
        n_good = sum(good for t, good, _ in known if t == s)
        safe = []
        for c in quality_rules.CUTOFFS:
            hit = [good for t, good, x in known if t == s and x > c]
            if len(hit) > sum(hit) and _tail(sum(hit), n_good, quality_rules.MAX_FALSE_REJECTION / 3) <= 0.05 / tests:
                safe.append((len(hit) - sum(hit), c))
        cutoff[s] = max(safe, default=(0, float("inf")))[1]
    assert cutoff["en"] < 1 and cutoff["de"] == float("inf")
    short = {i: len(text.split()) < 50 for i, text, _ in rows}
    assert found == {i: (short[i], not short[i] and share[i] <= cutoff[stratum[i]]) for i in share}


def test_chances_of_lines_equal_sums_over_all_labelings():
    dice = np.random.default_rng(3)
    counts = [1, 6, 3, 2, 5]
    firsts = np.concatenate(([0], np.cumsum(counts)))
    lines = line_quality.Lines(dice.normal(size=(firsts[-1], 3)), dice.integers(0, 90, firsts[-1]).astype(float), firsts)
    model = line_quality.Chain(np.array([0.7, -1.2, 2.0]), 0.8)
    good, alike = model.marginals(lines)
    scores = model.scores(lines)
    odds = lines.features @ model.weights
    for text, (first, last) in enumerate(zip(firsts, firsts[1:], strict=False)):
        total, each, pairs = 0.0, np.zeros(last - first), np.zeros(last - first - 1)
        for labels in product((0, 1), repeat=int(last - first)):
            same = np.equal(labels[1:], labels[:-1])
            weight = exp(odds[first:last] @ labels + model.alike * same.sum())
            total += weight
            each += weight * np.array(labels)
            pairs += weight * same
        assert good[first:last] == pytest.approx(each / total)
        assert alike[first : last - 1] == pytest.approx(pairs / total)
        assert scores[text] == pytest.approx(np.average(each / total, weights=lines.lengths[first:last] + 1e-9))


def _reshared(sizes, weights, total, most):
    """Targets by dealing out what is left until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, total * sum(sizes.values())
    while True:
        open_weight = sum(weight[s] for s in names if s not in full)
        share = {s: (left - sum(full.values())) * weight[s] / open_weight for s in names if s not in full}
        above = {s: most * sizes[s] for s, x in share.items() if x > most * sizes[s]}
        if not above:
            return full | share
        full |= above
        if len(full) == len(names):
            return full


@pytest.mark.parametrize("total", [0.3, 1.5, 2.0, 3.0])
def test_targets_equal_repeated_resharing(spark, total):
    dice = random.Random(total)
    for n in (1, 4, 9):
        sizes = {s: dice.choice([0, 5, 80, 1000, 30_000]) + 1 for s in [None, "B", "a", "é", *map(str, range(9))][:n]}
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
        found = {r.source: r.target for r in mixing.source_targets(rows, total=total).collect()}
        assert found == pytest.approx(_reshared(sizes, mixing.WEIGHTS, total, mixing.MAX_REPEATS))


def test_every_stretch_of_a_source_is_taken_as_often_as_expected(spark):
    dice = random.Random(1)
    rows = [(i, " ".join("w" * dice.randint(1, 30)), dice.choice("aaaaab")) for i in range(3000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(7)).collect()
    for source in "ab":
        copies = [r.copies for r in sorted((r for r in mixed if r.source == source), key=lambda r: (r.size, r.doc_id))]
        expected = next(r.target / r.source_size for r in mixed if r.source == source)
        offsets = [sum(copies[:n]) - n * expected for n in range(len(copies) + 1)]
        # one offset for the whole source: all boundaries lie within one document's step of it
        assert max(offsets) - min(offsets) < 1 + 1e-6
        assert set(copies) <= {floor(expected), floor(expected) + 1}
