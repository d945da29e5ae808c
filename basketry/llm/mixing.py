"""Mix sources to target weights by systematic sampling.

Within a source every document has the same expected number of copies, the
source's target divided by its size. Laid end to end these expectations form a
line that starts at one random offset; a document is taken once for each whole
number it crosses. Documents stand in order of length, so short and long ones
are taken in proportion and the words taken stay close to the target.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.picking import free_name, pick_documents
from basketry.llm.words import count_words
from basketry.session import materialize

#: Weights dealt to the sources in order of their names, again and again.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix, as a multiple of the words there are.
TOTAL = 1.5
#: Most times that a source may be repeated.
MAX_REPEATS = 2.0
SEED = 17


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([*batch.columns[:-1], pa.array(count_words(batch.columns[-1]), pa.int64())], ["id", "key", "source", "size"])


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """Target of each source from ``source`` and ``source_size``, one row per source.

    Sources share ``total`` times all words by weight. No target exceeds
    ``max_repeats`` times its source; the excess goes to the others by weight until
    no target is above. That is the same as filling all sources to one level of
    words per weight, at which the full ones stop.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    most = F.col("source_size") * F.lit(max_repeats)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    levels = (
        sizes.withColumn("weight", weight)
        .withColumn("most", most)
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) * F.lit(total) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.col("left") / F.col("open"))
    )
    # from the first source that is not full at its level on, levels only fall
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    target = F.least("most", F.coalesce(F.col("weight") * F.col("final"), F.col("most")))
    return levels.withColumn("final", level).select("source", "source_size", target.alias("target"))


def mix_sources(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    total: float = TOTAL,
    max_repeats: float = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """How often the mix takes each document: one row per document.

    Returns the id and source columns, ``text_key`` (a hash of the text), ``size`` (words),
    ``source_size``, ``target`` (words, of its source) and ``copies``. A null text
    has no words; a null source is a source of its own, last in order. Sources
    without words have target 0 and no copies. Repeated rows each get a row. The same
    input gives the same mix.
    """
    id_type = documents.schema[id_col].dataType.simpleString()
    text = F.col(text_col).cast("string")
    sized = materialize(
        documents.select(F.col(id_col), F.xxhash64(text), F.col(source_col).cast("string"), text).mapInArrow(
            _sizes, f"id {id_type}, key bigint, source string, size bigint"
        )
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total, max_repeats)

    # number the documents of each source, however large, by adding up sorted partitions
    order = ["source", "size", "id", "key"]
    placed = materialize(
        sized.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    ).withColumn("part", F.shiftright("at", 33))
    starts = placed.groupBy(F.col("source").alias("of"), F.col("part").alias("in_part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("of").orderBy("in_part")) - F.col("n")
    starts = starts.select("of", "in_part", (before - F.col("first")).alias("shift"))
    starts = starts.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")

    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "of"), F.lit(1 << 30)) / float(1 << 30)
    nth = F.col("at") + F.col("shift")
    crossed = F.floor((nth + 1) * expected + offset) - F.floor(nth * expected + offset)
    return placed.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part"))).select(
        F.col("id").alias(id_col),
        F.col("source").alias(source_col),
        F.col("key").alias("text_key"),
        "size",
        "source_size",
        "target",
        F.least(crossed, F.ceil(expected)).alias("copies"),
    )


def mixture(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with all its columns.

    Rows that repeat id, text and source are taken as often as all of them together.
    """
    plan = mix_sources(documents, id_col, text_col, source_col, **options).where("copies > 0")
    copies = free_name(documents.columns, "_copies")
    plan = plan.select(id_col, source_col, "text_key", F.col("copies").cast("int").alias(copies))
    mixed = pick_documents(documents, plan, [id_col, source_col], text_col)
    return mixed.withColumn(copies, F.explode(F.sequence(F.lit(1), copies))).select(*documents.columns)


def mix_report(documents: DataFrame) -> DataFrame:
    """One row per document with the words that the mix takes of it, repeats counted."""
    return mix_sources(documents).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
