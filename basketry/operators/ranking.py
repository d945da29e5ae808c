"""Rank rows by a value without gathering a whole group into one task.

``rank().over(Window.orderBy(...))`` sorts every row in a single partition, and
``Window.partitionBy(g)`` sorts each group in one task, which fails when one
group holds a large share of the data. :func:`rank_by` computes the same
``rank()`` (1 + number of rows in the group with a strictly better value, ties
sharing a rank and leaving a gap, NULL values after all others) in bounded
pieces:

1. Collapse the rows to distinct (group, value) pairs with their multiplicity.
   A value shared by many rows becomes one row, so no later step is skewed.
2. Deal the pairs to partitions by ranges of (group, value) and store them, so
   every later use sees the same cut. More data simply means more ranges.
3. Count rows per (group, range); a window over at most one row per range turns
   them into the number of rows in better ranges.
4. Inside each range a window over its pairs adds the rows with a better value.
5. Join the ranks back to the rows on (group, value), NULL-safe. The ranks
   are broadcast when the input's row count (observed while it is stored)
   proves them small; otherwise the (group, value) pairs holding at least
   ``basketry.join.hotKeyRows`` rows are joined through a broadcast of their ranks
   and the rest with a sort-merge join, so a value shared by a third of the rows is
   never one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from basketry.operators.joins import broadcast_row_limit, hot_key_rows
from basketry.session import materialize
from basketry.sources.literal import literal_rows

_N = "_rank_rows"
_RANGE = "_rank_range"
_OFF = "_rank_offset"
_BEFORE = "_rank_before"


def rank_by(
    df: DataFrame,
    value: str,
    partition_by: Sequence[str] = (),
    descending: bool = True,
    rank_col: str = "rank",
    ranges: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` (BIGINT): SQL ``rank()`` of ``value`` within ``partition_by``.

    Higher values rank first when ``descending``; NULL values always rank
    last, sharing 1 + the number of non-NULL rows of their group. Rows with a NULL
    in ``partition_by`` form a group like any other. ``ranges`` fixes the number of
    pieces; by default Spark sizes them.
    """
    keys = list(partition_by)
    # The rows to rank are usually an aggregate, far smaller than its inputs: store
    # them once rather than recompute them for each pass, and count them on the way.
    observed = Observation(f"rank_input_{uuid.uuid4().hex[:8]}")
    df = materialize(df.observe(observed, F.count(F.lit(1)).alias("_rows")))

    best_first = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    pieces = [ranges] if ranges else []
    pairs = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(_N))
    pairs = materialize(pairs.repartitionByRange(*pieces, *keys, best_first).withColumn(_RANGE, F.spark_partition_id()))

    def rows_before(window: WindowSpec) -> Column:
        return F.coalesce(F.sum(_N).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    offsets = pairs.groupBy(*keys, _RANGE).agg(F.sum(_N).alias(_N))
    offsets = offsets.withColumn(_OFF, rows_before(Window.partitionBy(*keys).orderBy(_RANGE))).drop(_N)
    within = pairs.withColumn(_BEFORE, rows_before(Window.partitionBy(*keys, _RANGE).orderBy(best_first)))
    ranks = _null_safe_join(within, offsets, [*keys, _RANGE]).select(
        *keys, value, (F.lit(1) + F.col(_OFF) + F.col(_BEFORE)).cast("bigint").alias(rank_col), _N
    )
    return _attach_ranks(df, ranks, [*keys, value], observed.get["_rows"])


def running_total(df: DataFrame, value: str) -> DataFrame:
    """Add exact totals of the positive values, for a running total from the highest down.

    ``total_above`` sums all higher values, ``total_of_value`` the rows with this one, and
    ``total_of_all`` every row. Rows without a positive value get NULLs. Like :func:`rank_by`,
    it sorts distinct values into ranges, so no task holds them all.
    """
    observed = Observation(f"total_input_{uuid.uuid4().hex[:8]}")
    df = materialize(df.observe(observed, F.count(F.lit(1)).alias("_rows")))
    highest_first = F.col(value).desc()
    pairs = df.where(F.col(value) > 0).groupBy(value).agg(F.count(F.lit(1)).alias(_N), F.sum(value).alias("total_of_value"))
    pairs = materialize(pairs.repartitionByRange(highest_first).withColumn(_RANGE, F.spark_partition_id()))
    ranges = pairs.groupBy(_RANGE).agg(F.sum("total_of_value").alias("_total"))  # one row per range
    before = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(_RANGE, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias(_OFF)).crossJoin(
        F.broadcast(ranges.agg(F.sum("_total").alias("total_of_all")))
    )
    within = Window.partitionBy(_RANGE).orderBy(highest_first).rowsBetween(Window.unboundedPreceding, -1)
    totals = pairs.withColumn(_BEFORE, F.coalesce(F.sum("total_of_value").over(within), F.lit(0))).join(F.broadcast(ranges), _RANGE)
    total = df.schema[value].dataType
    totals = totals.select(
        value,
        (F.col(_OFF) + F.col(_BEFORE)).cast(total).alias("total_above"),
        F.col("total_of_value").cast(total),
        F.col("total_of_all").cast(total),
        _N,
    )
    positive = _attach_ranks(df.where(F.col(value) > 0), totals, [value], observed.get["_rows"])
    rest = df.where(~F.coalesce(F.col(value) > 0, F.lit(False)))
    return positive.unionByName(rest, allowMissingColumns=True)


def _null_safe_join(rows: DataFrame, ranks: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    left, right = rows.alias("_l"), ranks.alias("_r")
    cond = [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in cols]
    joined = left.join(right, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.select("_l.*", *[F.col(f"_r.{c}") for c in ranks.columns if c not in cols])


def _attach_ranks(df: DataFrame, ranks: DataFrame, cols: list[str], total_rows: int) -> DataFrame:
    """Join each row to the rank of its (group, value), without a hot key in one task."""
    if total_rows <= broadcast_row_limit(df):
        # distinct pairs are never more than rows: the ranks are provably small
        return _null_safe_join(df, F.broadcast(ranks.drop(_N)), cols)
    hot = ranks.where(F.col(_N) >= hot_key_rows(df))
    found = hot.drop(_N).collect()
    ranks = ranks.drop(_N)
    if not found:
        return _null_safe_join(df, ranks, cols)
    hot_ranks = F.broadcast(literal_rows(df.sparkSession, [tuple(r) for r in found], ranks.schema))
    hot_part = _null_safe_join(df, hot_ranks, cols)
    rest = _null_safe_join(df, hot_ranks, cols, "left_anti")
    return hot_part.unionByName(_null_safe_join(rest, ranks, cols))
