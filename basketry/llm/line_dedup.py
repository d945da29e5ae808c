"""Remove lines that already stand earlier in the corpus, in runs or as long lines.

Every text is a sequence of line hashes, which is winnowed: of each window of two lines
the one with the smaller hash is selected. A run of two or more lines selects the same
lines wherever it stands, so a line selected at one place only needs no further look.
From the places of the others matches are extended to both neighbours, and from there
from window to window as far as the lines agree. A long line is selected and compared by
itself as well, and so is the only line of a text. The first place of each match in the
corpus is its original; at every later place its lines are deleted. Some copy of every
line stays.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.picking import free_name
from basketry.session import materialize

#: A line is long with so many words, or so many characters where words are not spaced.
LONG_WORDS = 20
LONG_CHARS = 100

_BLANK = r"^[ \t\x0B\f\r]*$"
_LONG = rf"^[ \t\x0B\f\r]*+(?:[^ \t\x0B\f\r]++[ \t\x0B\f\r]++){{{LONG_WORDS - 1}}}[^ \t\x0B\f\r]"


def _lines(text: Column) -> Column:
    """Hash, number and length class of each line that is not blank."""

    def line(x: Column, i: Column) -> Column:
        long = (F.char_length(x) >= LONG_CHARS) | x.rlike(_LONG)
        return F.when(~x.rlike(_BLANK), F.struct(F.xxhash64(x).alias("hash"), i.alias("number"), long.alias("long")))

    return F.filter(F.transform(F.split(text, "\n"), line), lambda x: x.isNotNull())


def _selected(lines: Column) -> Column:
    """The winnowed lines, each with the neighbours in whose windows it is the smallest.

    Of two equal lines the first is selected. A neighbour is left out where both lines
    are long, since each is then found by itself.
    """

    def around(line: Column, i: Column) -> Column:
        before, after = F.get(lines, i - 1), F.get(lines, i + 1)
        before = F.when((line["hash"] < before["hash"]) & ~(line["long"] & before["long"]), before)
        after = F.when((line["hash"] <= after["hash"]) & ~(line["long"] & after["long"]), after)
        alone = line["long"] | (F.size(lines) == 1)
        return F.struct(line["hash"].alias("hash"), line["number"].alias("number"), alone.alias("alone"), before.alias("before"), after.alias("after"))

    return F.filter(F.transform(lines, around), lambda x: x["alone"] | x["before"].isNotNull() | x["after"].isNotNull())


def _matches() -> Column:
    """What a selected line may share with other places: itself, and a run to either side."""

    def match(side: int, when: Column, *lines: Column) -> Column:
        run = F.xxhash64(F.lit(side), *(line["hash"] for line in lines))
        return F.when(when, F.struct(run.alias("run"), F.array(*(line["number"] for line in lines)).alias("numbers")))

    line, before, after = F.struct("hash", "number"), F.col("before"), F.col("after")
    found = F.array(match(1, F.col("alone"), line), match(2, before.isNotNull(), before, line), match(2, after.isNotNull(), line, after))
    return F.filter(found, lambda x: x.isNotNull())


def repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines to delete: ``id``, ``text_key`` and ``repeated``, the line numbers from 0 in order.

    Only texts with such lines have a row. Texts come in order of id and text hash.
    Blank lines are passed over: they neither match nor break a run.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = documents.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), _lines(text).alias("lines")).where(F.size("lines") > 0)
    selected = lines.select("id", "text_key", F.inline(_selected(F.col("lines"))))
    # most lines of a corpus stand at one place: two numbers a line tell, before any place is moved
    at = F.xxhash64("id", "text_key", "number")
    again = selected.groupBy("hash").agg(F.min(at).alias("low"), F.max(at).alias("high")).where("low <> high").select("hash")
    runs = materialize(selected.join(again, "hash", "left_semi").select("id", "text_key", F.inline(_matches())))
    place = F.struct("id", "text_key", F.get("numbers", F.lit(0)).alias("at"))
    first = runs.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = runs.join(first, "run").where(~place.eqNullSafe(F.col("first")))
    return later.groupBy("id", "text_key").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("numbers")))).alias("repeated"))


def drop_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their later repeated lines, with all their columns.

    A document whose every word is repeated has an empty text afterwards; no row is
    dropped. Null texts stay null. Rows that repeat both id and text are the same
    document and stay alike. A column ``n_chars``, where there is one, is brought up
    to date.
    """
    doc, key, gone, lines = (free_name(documents.columns, c) for c in ("_id", "_key", "_repeated", "_lines"))
    repeated = repeated_lines(documents, id_col, text_col).toDF(doc, key, gone)
    text = F.col(text_col).cast("string")
    same = F.col(id_col).eqNullSafe(F.col(doc)) & (F.xxhash64(F.coalesce(text, F.lit(""))) == F.col(key))
    changed = documents.join(repeated, same, "left").withColumn(lines, F.when(F.col(gone).isNotNull(), F.split(text, "\n")))
    # what stands between the deleted lines is copied in one piece each
    ends = F.concat(gone, F.array(F.size(lines)))
    pieces = F.transform(ends, lambda end, i: F.struct(F.when(i > 0, F.get(gone, i - 1) + 1).otherwise(0).alias("start"), end.alias("end")))
    kept = F.array_join(F.flatten(F.transform(pieces, lambda x: F.slice(lines, x["start"] + 1, x["end"] - x["start"]))), "\n")
    changed = changed.withColumn(text_col, F.when(F.col(gone).isNull(), text).otherwise(kept))
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.when(F.col(gone).isNull(), F.col("n_chars")).otherwise(F.char_length(text_col)))
    return changed.select(*documents.columns)


def line_report(documents: DataFrame) -> DataFrame:
    """One row per document: its text without repeated lines, and how many lines went."""
    kept = drop_repeated_lines(documents.select("doc_id", "text", F.col("text").alias("before")))
    lines = lambda c: F.when(F.length(c) > 0, F.size(F.split(c, "\n"))).otherwise(0).cast("long")
    return kept.select("doc_id", "text", (lines("before") - lines("text")).alias("n_removed_lines"))
