"""Secrets in texts, with weak candidates reported only beside their other half.

Some patterns are evidence by themselves: a labelled password, a cloud access key
id, a long run of hexadecimal digits. Others are everywhere: a login name, a long
random token, a service address. These count only when a complementary part stands
beside them, with at most ``SCOPE_CHARS`` characters between the two: a login or an address needs a secret, a
token needs an access identifier or an address.

Matches of a text are cut out with Spark's own functions; only their positions
are shuffled. The parts of a scope are found by an interval join: positions fall
into buckets as wide as the scope, and each candidate looks into its own bucket and
both neighbours, where the first and last position of each role are enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import materialize

SCOPE_CHARS = 300

#: name, pattern, condition on the match ``m`` and its last group ``v``, role.
STRONG = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m, v: F.char_length(v) >= 12,
        "secret",
    ),
    ("access", r"(AKIA[A-Z0-9]+)", lambda m, v: F.char_length(m) >= 18, "identifier"),
    ("hex", r"([0-9a-f]{16,})", lambda m, v: F.lit(True), "secret"),
)
WEAK = (
    (
        "login",
        r"""(?i)\b(user(?:name)?|login|account(?:_?name)?|client_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@+/_.-]+)""",
        lambda m, v: F.char_length(v) >= 3,
        "identifier",
    ),
    (
        "random",
        r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/]{32,})(?![A-Za-z0-9+/_-])",
        lambda m, v: v.rlike("[0-9]") & v.rlike("[a-z]") & v.rlike("[A-Z]"),
        "secret",
    ),
    ("endpoint", r"""\b((?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+)""", lambda m, v: F.lit(True), "endpoint"),
)
KINDS = STRONG + WEAK
#: Roles of which one must be near for a weak part to count.
_NEEDS = {"identifier": ("secret",), "secret": ("identifier", "endpoint"), "endpoint": ("secret",)}


def _matches(text: Column, kind: int) -> Column:
    """Each match of a kind: the characters since the one before, its length, and whether it counts."""
    name, pattern, condition, _ = KINDS[kind]
    last_group = 2 if name in ("assign", "login") else 1
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(last_group))
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.char_length(x))
    found = F.zip_with(whole, value, lambda m, v: F.struct(F.char_length(m).alias("length"), condition(m, v).alias("counts")))
    found = F.transform(
        found,
        lambda x, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("nth"), F.get(gaps, i).alias("gap"), x["length"].alias("length"), x["counts"].alias("counts")
        ),
    )
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<kind:int,nth:int,gap:int,length:int,counts:boolean>>"))


def find_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """Every document with its ``spans``: kind, start and end of each secret.

    ``spans`` is an array of (start, kind, end), in order, where ``kind`` numbers
    ``KINDS``; positions count characters from 0, the end exclusive. A null text is
    empty. Repeated rows each get a row. Matches of one kind never overlap; those of
    different kinds may.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = documents.select(F.col(id_col), F.concat(*(_matches(text, k) for k in range(len(KINDS)))).alias("found"))
    found = materialize(found.withColumn("row", F.monotonically_increasing_id()))

    parts = found.where(F.size("found") > 0).select("row", F.inline("found"))
    so_far = Window.partitionBy("row", "kind").orderBy("nth")  # one kind of one text
    parts = parts.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far)).withColumn("start", F.col("end") - F.col("length"))
    role = F.element_at(F.array(*(F.lit(k[3]) for k in KINDS)), F.col("kind") + 1)
    parts = materialize(parts.where("counts").select("row", "kind", "start", "end", role.alias("role")))

    def bucket(place: Column) -> Column:
        return F.floor(place / scope_chars)

    # parts that overlap never meet: one must end before the other starts
    edges = parts.select("row", "role", F.explode(F.array(*(F.struct(F.lit(side).alias("side"), F.col(side).alias("place")) for side in ("start", "end")))).alias("edge"))
    nearby = edges.groupBy("row", "role", "edge.side", bucket(F.col("edge.place")).alias("bucket")).agg(F.min("edge.place").alias("low"), F.max("edge.place").alias("high"))
    nearby = nearby.toDF("_row", "_role", "_side", "_bucket", "low", "high")
    weak = parts.where(F.col("kind") >= len(STRONG))
    needed = F.create_map(*(x for r, n in _NEEDS.items() for x in (F.lit(r), F.array(*map(F.lit, n)))))
    reach = F.array(
        F.struct(F.lit("end").alias("side"), (F.col("start") - scope_chars).alias("from"), F.col("start").alias("to")),
        F.struct(F.lit("start").alias("side"), F.col("end").alias("from"), (F.col("end") + scope_chars).alias("to")),
    )
    looked = weak.withColumn("need", F.explode(needed[F.col("role")])).select("*", F.inline(reach))
    looked = looked.withColumn("near", F.explode(F.sequence(bucket(F.col("from")), bucket(F.col("to")))))
    linked = looked.join(
        nearby,
        (F.col("row") == F.col("_row"))
        & (F.col("need") == F.col("_role"))
        & (F.col("side") == F.col("_side"))
        & (F.col("near") == F.col("_bucket"))
        & (F.col("high") >= F.col("from"))
        & (F.col("low") <= F.col("to")),
        "left_semi",
    )
    columns = ["row", "start", "kind", "end"]
    spans = parts.where(F.col("kind") < len(STRONG)).select(columns).union(linked.select(columns).distinct())
    spans = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return found.select(id_col, "row").join(spans, "row", "left").select(id_col, F.coalesce("spans", none).alias("spans"))


def secret_report(documents: DataFrame) -> DataFrame:
    """One row per document: secrets of each kind, and where they stand."""
    names = F.array(*(F.lit(k[0]) for k in KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    strong = F.filter("spans", lambda s: s["kind"] < len(STRONG))
    return find_secrets(documents).select(
        "doc_id",
        number(0).alias("n_assign"),
        number(1).alias("n_access"),
        number(2).alias("n_hex"),
        F.sha2(written(strong), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
