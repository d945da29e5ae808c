"""Quality rules whose cutoffs are proven on labelled documents.

Each rule rejects documents in which some share (symbols per word, repeated
lines, repeated words) lies above a cutoff. Cutoffs are chosen per
stratum, by default per language, on documents labelled good: a cutoff is safe
when an exact binomial bound shows, with all rules, strata and cutoffs tried taken
together at ``confidence``, that it rejects at most its part of
``max_false_rejection`` of the good documents. Of the safe cutoffs, the one that
rejects the most bad documents is used, the laxest one on a tie. A stratum with too
few labels to prove anything has no cutoff and rejects nothing.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.session import materialize

MAX_FALSE_REJECTION = 0.04
CONFIDENCE = 0.95
#: Cutoffs tried for each rule, as shares; fixed in advance, so that the bound holds.
CUTOFFS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8, 1.0, 1.5)

_SPACE = r"[ \t\n\x0B\f\r]+"
_SYMBOLS = r"[#*$%&|<>]"
#: Windows pack a hash into the upper bits and the position into the lower ones; a text has under 2^30 words.
_POSITION_BITS = 30
_SHARES = ("symbol_share", "line_share", "word_share")


def text_counts(documents: DataFrame, keep: Sequence[str], text_col: str = "text") -> DataFrame:
    """Counts over each whole text, beside the ``keep`` columns.

    ``n_words``; ``word_chars``: characters in words; ``n_symbols``;
    ``n_lines`` and ``n_dup_lines``: lines with a word, and those equal to an
    earlier line; ``n_repeat_words``: words inside a 3-word window that occurs twice
    or more in the text. Null texts have no words.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    cut = documents.select(
        *keep,
        F.filter(F.split(text, _SPACE), lambda word: word != "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: F.trim(F.translate(line, "\t\x0b\f\r", "    ")) != "").alias("_lines"),
        F.regexp_count(text, F.lit(_SYMBOLS)).cast("long").alias("n_symbols"),
    )
    windows = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("_words") - 2, F.lit(1))),
        lambda i: F.xxhash64(F.get("_words", i - 1), F.get("_words", i), F.get("_words", i + 1)),
    )
    counted = cut.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "_words",
        windows.alias("_windows"),
    )
    # most texts repeat no window and are done here
    packed = F.sort_array(F.transform("_windows", lambda x, i: F.shiftleft(x, _POSITION_BITS).bitwiseOR((i + 1).cast("long"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    counted = counted.withColumn("_windows", F.when(repeats, packed).otherwise(F.array().cast("array<bigint>")))

    # neighbours in hash order that may be equal
    alike = F.zip_with(
        "_windows",
        F.slice("_windows", 2, F.greatest(F.size("_windows"), F.lit(1))),
        lambda a, b: F.when(F.shiftright(a.bitwiseXOR(b), _POSITION_BITS) == 0, F.array(a, b)),
    )
    alike = F.array_distinct(F.flatten(F.array_compact(alike)))
    position = F.lit((1 << _POSITION_BITS) - 1)
    likely = counted.withColumn(
        "_windows",
        F.sort_array(
            F.transform(
                alike,
                lambda x: F.struct(
                    *(F.get("_words", x.bitwiseAND(position).cast("int") + k).alias(f"w{k + 1}") for k in (-1, 0, 1)),
                    x.bitwiseAND(position).cast("int").alias("at"),
                ),
            )
        ),
    )

    def same_words(a: Column, b: Column) -> Column:
        return F.coalesce((a.w0 == b.w0) & (a.w1 == b.w1) & (a.w2 == b.w2), F.lit(False))

    repeated = likely.withColumn(
        "_windows",
        F.sort_array(
            F.transform(
                F.filter(
                    "_windows",
                    lambda x, i: same_words(x, F.get("_windows", i + 1)) | same_words(x, F.get("_windows", i - 1)),
                ),
                lambda x: x["at"],
            )
        ),
    )
    # each window adds its words up to the start of the next one
    covered = F.aggregate(
        F.transform("_windows", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_windows", i + 1) - at, F.lit(3)))),
        F.lit(0),
        lambda total, words: total + words,
    )
    return repeated.withColumn("n_repeat_words", covered.cast("long")).drop("_words", "_windows")


def _log_gamma(x: Column) -> Column:
    """ln gamma(x) for x >= 1, by Stirling's series beyond 8."""
    y = x + 8.0
    below = F.ln(x * (x + 1) * (x + 2) * (x + 3)) + F.ln((x + 4) * (x + 5) * (x + 6) * (x + 7))
    series = 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * F.pow(y, F.lit(5.0)))
    return (y - 0.5) * F.ln(y) - y + 0.9189385332046727 + series - below


def binomial_tail(k: Column, n: Column, p: Column) -> Column:
    """Chance of at most ``k`` hits in ``n`` tries of chance ``p``; 1 where ``k`` reaches the mean."""
    k, n = k.cast("double"), n.cast("double")
    top = _log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1) + k * F.ln(p) + (n - k) * F.ln(1 - p)
    # below the mean the terms shrink from k down; beyond 12 deviations they no longer count
    terms = F.least(k, F.ceil(12 * F.sqrt(n * p * (1 - p))) + 60).cast("long")
    ratios = F.aggregate(
        F.when(terms > 0, F.sequence(F.lit(0), terms - 1)).otherwise(F.array().cast("array<bigint>")),
        F.struct(F.lit(1.0).alias("sum"), F.lit(1.0).alias("term")),
        lambda a, i: F.struct(
            (a["sum"] + a["term"] * (k - i) * (1 - p) / ((n - k + i + 1) * p)).alias("sum"),
            (a["term"] * (k - i) * (1 - p) / ((n - k + i + 1) * p)).alias("term"),
        ),
        lambda a: a["sum"],
    )
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.exp(top) * ratios)


def safe_cutoffs(
    labelled: DataFrame,
    rules: Sequence[str] = _SHARES,
    cutoffs: Sequence[float] = CUTOFFS,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """The cutoff of each ``stratum`` and ``rule`` that can be proven safe.

    ``labelled`` has ``stratum``, ``good`` (1, 0) and a column per rule. Columns:
    ``stratum``, ``rule``, ``cutoff``, ``n_good``, ``good_rejected``, ``bad_rejected``.
    """
    one_each = labelled.select("stratum", "good", F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.col(r).alias("share")) for r in rules))).alias("x"))
    # how many cutoffs a document exceeds; counted first, so that little is shuffled
    passed = sum((F.when(F.col("x.share") > c, 1).otherwise(0) for c in cutoffs), F.lit(0))
    counts = one_each.groupBy("stratum", F.col("x.rule").alias("rule"), passed.alias("passed")).agg(
        F.sum(F.when(F.col("good") == 1, 1).otherwise(0)).alias("good"), F.sum(F.when(F.col("good") == 0, 1).otherwise(0)).alias("bad")
    )
    tried = counts.select(
        "*", F.explode(F.array(*(F.struct(F.lit(i).alias("place"), F.lit(float(c)).alias("cutoff")) for i, c in enumerate(cutoffs)))).alias("c")
    )
    above = F.col("passed") > F.col("c.place")
    tried = tried.groupBy("stratum", "rule", F.col("c.cutoff").alias("cutoff")).agg(
        F.sum("good").alias("n_good"),
        F.sum(F.when(above, F.col("good")).otherwise(0)).alias("good_rejected"),
        F.sum(F.when(above, F.col("bad")).otherwise(0)).alias("bad_rejected"),
    )
    tests = tried.crossJoin(tried.agg(F.count("*").alias("tests")))  # one row
    chance = binomial_tail(F.col("good_rejected"), F.col("n_good"), F.lit(max_false_rejection / len(rules)))
    safe = tests.where((chance <= (1 - confidence) / F.col("tests")) & (F.col("bad_rejected") > 0))
    best = F.max_by(F.struct("cutoff", "n_good", "good_rejected", "bad_rejected"), F.struct("bad_rejected", "cutoff"))
    return safe.groupBy("stratum", "rule").agg(best.alias("best")).select("stratum", "rule", "best.*")


def judge_documents(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    label_col: str = "quality",
    max_false_rejection: float = MAX_FALSE_REJECTION,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Counts of every document and whether the rules keep it.

    ``labels`` has the id column and ``label_col`` (1 good, 0 bad; null counts as
    neither). Returns the id column, the counts of :func:`text_counts`,
    ``base_failed`` (under 50 words, or over half of the words in repeated 3-word
    windows), ``failed_rules`` and ``kept``. A null stratum is one of its own.
    Repeated rows each get a row; a repeated label counts once each time. Without
    labels only the base rule decides.
    """
    counted = text_counts(documents.select(id_col, F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"), text_col), [id_col, "stratum"], text_col)
    words = F.greatest(F.col("n_words"), F.lit(1))
    counted = materialize(
        counted.withColumn("symbol_share", F.col("n_symbols") / words)
        .withColumn("line_share", F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)))
        .withColumn("word_share", F.col("n_repeat_words") / words)
    )
    known = labels.select(F.col(id_col).alias("_labelled"), F.col(label_col).alias("good")).where("good is not null")
    labelled = counted.join(known, F.col(id_col) == F.col("_labelled"))
    cutoffs = safe_cutoffs(labelled, max_false_rejection=max_false_rejection, confidence=confidence)
    # one row per stratum
    cutoffs = cutoffs.groupBy(F.col("stratum").alias("_stratum")).agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cutoffs"))
    failed = F.array_compact(F.array(*(F.when(F.col(r) > F.col("_cutoffs")[r], F.lit(r)) for r in _SHARES)))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        counted.join(cutoffs, F.col("stratum") == F.col("_stratum"), "left")
        .withColumn("base_failed", base_failed)
        .withColumn("failed_rules", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("_stratum", "_cutoffs", *_SHARES)
    )


def quality_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document with its counts and verdict."""
    return judge_documents(documents, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )
