"""Personal data in texts: email and network addresses, card and phone numbers.

Strict patterns find what stands by itself. They miss numbers that run into others, such
as a phone number before a network address, since one match then takes both and fails its
check. For these, every stretch of numbers is cut into all spans of neighbouring digit groups
that could be personal, and boosted trees judge each by its format and surroundings.

The trees learn from the corpus itself: spans that the strict patterns found are written
alone, beside one another and without country code, and of all spans proposed there only the true ones are
right. Every different span is used; examples with equal features are counted, so that the
trees learn from few rows however large the corpus is. On examples kept apart, the lowest score is found from which on a kind's choices are right in ``PRECISION`` of all cases.

Everything runs in Spark's own functions and classifier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.ranking import rank_by
from basketry.session import materialize

PRECISION = 0.98
CONTEXT_CHARS = 40

KINDS = ("email", "ip", "card", "phone")
IP, CARD, PHONE, NUMBERS = 1, 2, 3, 4
#: One for each of ``KINDS``, then any stretch of numbers. Possessive, so that no text makes them backtrack.
PATTERNS = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    r"[0-9](?:[\x20-]?[0-9]){12,}+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    r"[+(0-9][0-9().+\x20-]{8,}+",
)
_IP = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
#: Most digit groups in a proposed span; numbers are not written in more.
_GROUPS = 8
_FEATURES = (
    *("kind", "n_digits", "n_groups", "longest", "shortest", "first", "last", "spaces", "hyphens", "dots", "plus", "bracket"),
    *("joined_before", "joined_after", "letter_before", "letter_after", "phone_word", "card_word"),
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _checksum(digits: Column) -> Column:
    """Whether the last of up to 19 digits is the check digit of the others, as in card numbers."""
    from_last = F.rpad(F.reverse(digits), 19, "0")
    places = [F.ascii(F.substring(from_last, i, 1)) - 48 for i in range(1, 20)]
    total = sum((F.when(x > 4, 2 * x - 9).otherwise(2 * x) if i % 2 else x for i, x in enumerate(places)), F.lit(0))
    return total % 10 == 0


def _holds(kind: Column, value: Column, digits: Column) -> Column:
    """Whether a match of a pattern passes the check of its kind."""
    n = F.char_length(digits)
    return (
        F.when(kind == IP, value.rlike(_IP))
        .when(kind == CARD, n.between(13, 19) & _checksum(digits))
        .when(kind == PHONE, n.between(9, 15))
        .when(kind == NUMBERS, n >= 9)
        .otherwise(True)
    )


def _matches(text: Column, kind: int) -> Column:
    """Each match of a pattern, with the number of characters since the one before and some context."""
    between = F.transform(
        F.split(text, PATTERNS[kind], -1),
        lambda x: F.struct(F.char_length(x).alias("gap"), F.right(x, F.lit(CONTEXT_CHARS)).alias("before"), F.substring(x, 1, CONTEXT_CHARS).alias("after")),
    )
    whole = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    sides = F.zip_with(whole, between, lambda m, x: F.struct(m.alias("value"), x["gap"].alias("gap"), x["before"].alias("before")))
    found = F.zip_with(
        F.filter(sides, lambda x: x["value"].isNotNull()),
        F.slice(between, 2, F.greatest(F.size(between) - 1, F.lit(0))),
        lambda m, x: F.struct(F.lit(kind).alias("kind"), m["value"].alias("value"), m["gap"].alias("gap"), m["before"].alias("before"), x["after"].alias("after")),
    )
    return F.when(text.rlike(PATTERNS[kind]), found).otherwise(F.array().cast("array<struct<kind:int,value:string,gap:int,before:string,after:string>>"))


def _propose(stretches: DataFrame, keep: Sequence[str]) -> DataFrame:
    """All spans in stretches of numbers that could be personal, with their features.

    ``stretches`` has ``row``, ``start``, ``value``, ``before``, ``after`` and the columns
    ``keep``. ``start`` and ``end`` of a span count from the start of the row's text.
    """
    cut = stretches.select(
        "row",
        F.col("start").alias("stretch"),
        *keep,
        "before",
        F.concat(F.regexp_extract("value", "[^0-9]*$", 0), "after").alias("after"),
        F.posexplode(F.regexp_extract_all("value", F.lit("[^0-9]*[0-9]++"), F.lit(0))).alias("place", "group"),
    )
    in_order = Window.partitionBy("row", "stretch").orderBy("place")
    cut = cut.select(
        "*",
        (F.col("stretch") + F.sum(F.char_length("group")).over(in_order) - F.char_length("group")).alias("from"),
        F.collect_list("group").over(in_order.rowsBetween(0, _GROUPS)).alias("groups"),
    )
    # texts are built inside the arrays, once each
    joined = F.transform(F.sequence(F.lit(1), F.least(F.size("groups"), F.lit(_GROUPS))), lambda n: F.array_join(F.slice("groups", 1, n), ""))
    built = F.transform(
        joined,
        lambda x, i: F.struct(
            (i + 1).alias("n_groups"),
            F.char_length(x).alias("width"),
            F.regexp_extract(x, r"[+(]*[0-9].*", 0).alias("value"),
            _digits(x).alias("digits"),
        ),
    )
    spans = cut.select("*", F.inline(F.filter(built, lambda x: F.char_length(x["digits"]).between(4, 19))))
    spans = spans.withColumn("start", F.col("from") + F.col("width") - F.char_length("value"))
    value, n = F.col("value"), F.char_length("digits")
    kinds = F.array(
        F.when(n.between(4, 12) & value.rlike(_IP), F.lit(IP)),
        F.when(n.between(13, 19) & _checksum(F.col("digits")) & value.rlike(r"^[0-9](?:[\x20-]?[0-9])++$"), F.lit(CARD)),
        F.when(n.between(9, 15) & value.rlike(r"^(?:\+|\(|00)[0-9]"), F.lit(PHONE)),
    )
    spans = spans.withColumn("kind", F.explode(F.array_compact(kinds)))

    sizes = F.transform(F.regexp_extract_all(value, F.lit("[0-9]++"), F.lit(0)), lambda x: F.char_length(x))
    following, alone = F.get("groups", F.col("n_groups")), F.col("place") == 0
    features = {
        "n_digits": n,
        "longest": F.array_max(sizes),
        "shortest": F.array_min(sizes),
        "first": F.get(sizes, F.lit(0)),
        "last": F.element_at(sizes, -1),
        "spaces": F.regexp_count(value, F.lit(" ")),
        "hyphens": F.regexp_count(value, F.lit("-")),
        "dots": F.regexp_count(value, F.lit(r"\.")),
        "plus": value.startswith("+"),
        "bracket": value.contains("("),
        "joined_before": ~alone & (F.col("start") - F.col("from") < 2),
        "joined_after": following.rlike("^[^0-9]{0,1}[0-9]"),
        "letter_before": alone & F.col("before").rlike(r"[\p{L}_]$"),
        "letter_after": following.isNull() & F.col("after").rlike(r"^[\p{L}_]"),
        "phone_word": F.col("before").rlike(r"(?i)\b(?:tel|phone|call|fax|mobile|handy|m[oó]vil|appel)"),
        "card_word": F.col("before").rlike(r"(?i)\b(?:card|visa|master|credit|karte|carte|tarjeta)"),
    }
    spans = spans.withColumn("end", F.col("start") + F.char_length("value")).withColumns(features)
    return spans.select("row", "start", "end", *keep, *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in _FEATURES))


def _examples(parts: DataFrame) -> DataFrame:
    """Stretches of numbers made from found spans, with the ``truth``: kind, start and end of the right ones."""
    distinct = parts.where(F.col("kind") > 0).groupBy("kind", "value", "whole").agg(F.min("before").alias("before"), F.min("after").alias("after"))
    plain = ~F.col("value").rlike(r"[+(]") & ~F.coalesce("whole", F.lit(False)) & (F.char_length(_digits(F.col("value"))) <= 19)
    chosen = materialize(distinct.where((F.col("kind") < NUMBERS) | plain))
    # neighbours are spans with the same place in their kind
    some = chosen.where(F.col("kind") < NUMBERS).withColumn("order", F.struct(F.xxhash64("value"), "value"))
    some = materialize(rank_by(some, "order", ["kind"], descending=False, rank_col="n").drop("order"))
    size = F.char_length("value")

    def right(*spans: tuple[Column, Column, Column]) -> Column:
        rows = [F.struct(kind.cast("double").alias("kind"), start.cast("bigint").alias("start"), end.cast("bigint").alias("end")) for kind, start, end in spans]
        return (F.array(*rows) if rows else F.array()).cast("array<struct<kind:double,start:bigint,end:bigint>>").alias("truth")

    kind, zero = F.col("kind"), F.lit(0)
    other = some.select((F.col("n") - 1).alias("n"), F.col("kind").alias("other_kind"), F.col("value").alias("other"), F.col("after").alias("other_after"))
    beside = some.join(other, "n").select(
        F.concat("value", F.lit(" "), "other").alias("value"), "before", F.col("other_after").alias("after"),
        right((kind, zero, size), (F.col("other_kind"), size + 1, size + 1 + F.char_length("other"))),
    )
    alone = some.select("value", "before", "after", right((kind, zero, size)))
    without_code = F.regexp_extract("value", r"^\+[0-9]+ (\(.*)$", 1)
    local = some.where((kind == PHONE) & (without_code != "")).select(
        without_code.alias("value"), "before", "after", right((kind, zero, F.char_length(without_code)))
    )
    harmless = chosen.where(kind == NUMBERS).select("value", "before", "after", right())
    made = beside.union(alone).union(local).union(harmless)
    return made.select(F.xxhash64("value", "before", "after").alias("row"), F.lit(0).cast("bigint").alias("start"), "*").dropDuplicates(["row"])


def _score(spans: DataFrame, model: GBTClassificationModel) -> DataFrame:
    vectors = VectorAssembler(inputCols=list(_FEATURES), outputCol="_features").transform(spans)
    scored = model.transform(vectors).withColumn("score", vector_to_array("probability")[1])
    return scored.drop("_features", "rawPrediction", "probability", "prediction")


def learn_to_judge(parts: DataFrame, precision: float = PRECISION) -> tuple[GBTClassificationModel, DataFrame] | None:
    """Trees that score proposed spans, and the lowest score (``cutoff``) to trust for each ``kind``.

    ``parts`` has ``kind``, ``value``, ``before`` and ``after`` of the spans and stretches
    that the patterns found, and whether a stretch is one span as a ``whole``. None if they hold no right or no wrong example.
    """
    is_right = F.exists("truth", lambda t: (t["kind"] == F.col("kind")) & (t["start"] == F.col("start")) & (t["end"] == F.col("end")))
    examples = _propose(_examples(parts), ["truth"]).withColumn("label", is_right.cast("double"))
    examples = examples.withColumn("held_out", F.pmod(F.xxhash64("row"), F.lit(4)) == 0)
    examples = materialize(examples.groupBy(*_FEATURES, "label", "held_out").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    seen = examples.where(~F.col("held_out"))
    if seen.select("label").distinct().count() < 2:
        return None
    vectors = VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(seen)
    model = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.4, seed=11, weightCol="weight").fit(vectors).setFeaturesCol("_features")
    # a few thousand rows at most, since the trees tell only so many cases apart
    steps = _score(examples.where("held_out"), model).groupBy("kind", "score")
    steps = steps.agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all"))
    from_top = Window.partitionBy("kind").orderBy(F.desc("score"))
    steps = steps.withColumn("share", F.sum("right").over(from_top) / F.sum("all").over(from_top))
    trusted = steps.where((F.col("share") >= precision) & (F.col("score") >= 0.5))
    return model, materialize(trusted.groupBy("kind").agg(F.min("score").alias("cutoff")))


def _choose(spans: DataFrame, known: DataFrame) -> DataFrame:
    """Spans apart from each other and from known ones.

    A span gives way to one that starts later and overlaps it, if that has a higher score,
    or the same and more characters.
    """
    mixed = spans.select("row", "start", "end", "kind", "score").unionByName(known.select("row", "start", "end", "kind", F.lit(None).cast("double").alias("score")))
    by_start = Window.partitionBy("row").orderBy("start")
    is_known = F.col("score").isNull()
    mixed = mixed.select(
        "*",
        F.max(F.when(is_known, F.col("end"))).over(by_start).alias("covered"),
        F.min(F.when(is_known, F.col("start"))).over(by_start.rangeBetween(0, Window.unboundedFollowing)).alias("next"),
    )
    free = mixed.where(~is_known & (F.coalesce("covered", F.lit(0)) <= F.col("start")) & (F.coalesce("next", F.col("end")) >= F.col("end")))
    earlier = Window.partitionBy("row").orderBy("start", "end", "kind")
    apart = F.coalesce(F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1)) <= F.col("start"), F.lit(True))
    free = free.withColumn("apart", apart.cast("int")).withColumn("cluster", F.sum("apart").over(earlier))
    # from left to right, so that each span is compared with the last one only
    in_text = F.array_sort(F.collect_list(F.struct("start", "end", "kind", "score")))

    def take(state: Column, x: Column) -> Column:
        last = state["last"]
        better = (x["score"] > last["score"]) | ((x["score"] == last["score"]) & (x["end"] - x["start"] > last["end"] - last["start"]))
        beyond = x["start"] >= last["end"]
        return F.struct(
            F.when(beyond, F.array_append(state["taken"], last)).otherwise(state["taken"]).alias("taken"),
            F.when(beyond | better, x).otherwise(last).alias("last"),
        )

    first = F.struct(F.slice("spans", 1, 0).alias("taken"), F.get("spans", F.lit(0)).alias("last"))
    chosen = F.aggregate(F.slice("spans", 2, F.size("spans")), first, take, lambda state: F.array_append(state["taken"], state["last"]))
    return (
        free.groupBy("row", "cluster")
        .agg(in_text.alias("spans"))
        .select("row", F.inline(chosen))
        .select("row", "kind", "start", "end")
    )


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", precision: float = PRECISION) -> DataFrame:
    """Every document with its ``spans``: kind, start, end and whether the trees added it.

    ``spans`` is an array of (kind, start, end, added), in order, where ``kind`` numbers
    ``KINDS``; positions count characters from 0, the end exclusive. Spans that patterns
    found may overlap those of other kinds; added ones overlap none. A null text is empty.
    Repeated rows and rows without an id each get a row. Other columns are ignored. A corpus
    too small to learn from gets no added spans.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = documents.select(F.col(id_col).alias("id"), F.concat(*(_matches(text, k) for k in range(len(PATTERNS)))).alias("found"))
    found = materialize(found.withColumn("row", F.monotonically_increasing_id()))
    so_far = Window.partitionBy("row", "kind").orderBy("pos")  # matches of one pattern in one text
    parts = found.where(F.size("found") > 0).select("row", F.posexplode("found").alias("pos", "m")).select("row", "pos", "m.*")
    parts = parts.withColumn("end", F.sum(F.col("gap") + F.char_length("value")).over(so_far)).withColumn("start", F.col("end") - F.char_length("value"))
    parts = parts.withColumn("digits", _digits(F.col("value")))
    parts = parts.where(_holds(F.col("kind"), F.col("value"), F.col("digits")))
    # a stretch that is one span by itself needs no judge
    alone = F.regexp_extract("value", "^(.*?[0-9])[^0-9]*$", 1)
    known_kind = F.when(alone.startswith("+"), F.lit(PHONE)).when(alone.contains("."), F.lit(IP)).otherwise(F.lit(CARD))
    whole = F.when(F.col("kind") == NUMBERS, _holds(known_kind, alone, F.col("digits")))
    parts = materialize(parts.withColumn("whole", whole).drop("pos", "gap", "digits"))

    known = parts.where(F.col("kind") < NUMBERS)
    spans = known.select("row", "kind", "start", "end", F.lit(False).alias("added"))
    if learnt := learn_to_judge(parts, precision):
        model, cutoffs = learnt
        judged = _score(_propose(parts.where((F.col("kind") == NUMBERS) & ~F.col("whole")), []), model).join(F.broadcast(cutoffs), "kind")  # a row for each kind
        added = _choose(judged.where("score >= cutoff").withColumn("kind", F.col("kind").cast("int")), known)
        spans = spans.union(added.select("*", F.lit(True)))
    spans = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end", "added"))).alias("spans"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return found.select("id", "row").join(spans, "row", "left").select(F.col("id").alias(id_col), F.coalesce("spans", none).alias("spans"))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """One row per document: what the patterns found of each kind, and where all spans stand."""
    names = F.array(*map(F.lit, KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: ~s["added"])

    def number(kind: int) -> Column:
        # a second parameter of the lambda would be the position in the array
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")

    counts = [number(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return find_personal_data(documents).select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
