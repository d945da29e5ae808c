"""Incremental load: high-water marks, key assignment, latest change per key, upsert.

The order change feed holds full new order headers. Changes without an
order_id are new orders and get fresh ids above every existing one; then the
latest change per order (by ``changed_at``, then ``change_id``) is upserted
into the orders table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry import schemas
from basketry.functions import columns as C
from basketry.operators.ranking import rank_by
from basketry.operators.silver import silver_orders

ORDER_COLUMNS = list(schemas.ORDERS.fieldNames())
CHANGE_COLUMNS = list(schemas.ORDER_CHANGES.fieldNames())
_MATCHED = "_merge_matched"


def latest_order_date(orders: DataFrame) -> DataFrame:
    """One row: the greatest non-NULL order_date, NULL when there is none."""
    return orders.agg(F.max("order_date").alias("latest_order_date"))


def max_order_id(orders: DataFrame) -> DataFrame:
    """One row: the greatest order_id, NULL for an empty table."""
    return orders.agg(F.max("order_id").alias("max_order_id"))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """The feed with replayed rows (same change_id, same values) taken once.

    Deduplicating on the key alone hashes one column; partial aggregation
    folds a replayed change's copies before the shuffle.
    """
    return changes.dropDuplicates(["change_id"])


def assign_ids(
    batch: DataFrame, target: DataFrame, key: str = "order_id", order_by: str = "change_id", floor: DataFrame | None = None
) -> DataFrame:
    """Give every batch row a new ``key``: M+1, M+2, ... in ``order_by`` order.

    M is the largest ``key`` in ``target`` (0 for an empty target), or the
    one-row ``floor`` when given. ``order_by`` must be unique in the batch;
    the numbering is then the same however the data is partitioned, because
    it is the rank of each row, computed by :func:`rank_by` without moving
    the batch into one task. M is a one-row aggregate joined to every row.
    """
    if floor is None:
        floor = target.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias("_floor"))
    ranked = rank_by(batch, order_by, descending=False, rank_col="_position")
    return ranked.crossJoin(F.broadcast(floor.select(F.col(floor.columns[0]).alias("_floor")))).withColumn(
        key, (F.col("_floor") + F.col("_position")).cast("bigint")
    ).drop("_floor", "_position")


def keyless_changes(changes: DataFrame) -> DataFrame:
    """New orders from the feed: changes without an order_id, replays once."""
    return distinct_changes(changes.where(F.col("order_id").isNull()))


def assign_order_ids(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Keyless changes with consecutive order ids above every existing one."""
    return assign_ids(keyless_changes(changes), orders).select(*CHANGE_COLUMNS)


def prepare_order_batch(changes: DataFrame, orders: DataFrame, days: int = 3) -> DataFrame:
    """Keyless new orders as silver order rows, dated ``days`` after the latest order.

    The feed's own date is replaced; it is NULL when no order has a date.
    """
    assigned = assign_order_ids(changes, orders)
    mark = latest_order_date(orders)
    dated = assigned.crossJoin(F.broadcast(mark)).withColumn(
        "order_date", C.date_offset("latest_order_date", days)
    )
    return silver_orders(dated.select(*ORDER_COLUMNS))


def latest_per_key(changes: DataFrame, key: str = "order_id", order: Sequence[str] = ("changed_at", "change_id")) -> DataFrame:
    """Per key, the change with the greatest (changed_at, change_id).

    ``max_by`` over a struct is a mergeable aggregate, so an order changed
    many times is folded map-side before the shuffle.
    """
    value_cols = [c for c in changes.columns if c != key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order))
    return changes.where(F.col(key).isNotNull()).groupBy(key).agg(latest.alias("_latest")).select(
        key, *[F.col(f"_latest.{c}").alias(c) for c in value_cols]
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """The newest change of every order, and of every new order that has no id yet.

    A feed folded this way merges like the whole feed, and folding again, with
    more changes in any order or the same ones repeated, gives the same rows as
    folding all at once. Works on batches and streams.
    """
    latest = F.max_by(F.struct(*CHANGE_COLUMNS), F.struct("changed_at", "change_id"))
    return (
        changes.withColumn("_new_order", F.when(F.col("order_id").isNull(), F.col("change_id")))
        .groupBy("order_id", "_new_order")
        .agg(latest.alias("_latest"))
        .select(*[F.col(f"_latest.{c}").alias(c) for c in CHANGE_COLUMNS])
    )


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """Merge ``source`` into ``target`` by ``keys``; ``source`` has one row per key.

    Matched target rows take every source value, NULLs included; a repeated
    target row gives repeated updated rows. Unmatched source rows are inserted
    once; other target rows stay. NULL keys never match. Target rows are joined
    left-outer to the source (Spark can split a skewed target key under AQE). To
    find the source rows to insert, only target keys that the source touches are
    deduplicated.
    """
    keys = list(keys)
    value_cols = [c for c in target.columns if c not in keys]
    src = source.select(*keys, *[F.col(c).alias(f"_src_{c}") for c in value_cols]).withColumn(
        _MATCHED, F.lit(True)
    )
    updated = target.join(src, keys, "left").select(
        *keys,
        *[
            F.when(F.col(_MATCHED), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c)
            for c in value_cols
        ],
    )
    touched = target.select(*keys).join(source.select(*keys), keys, "left_semi").distinct()
    inserted = source.join(touched, keys, "left_anti").select(*keys, *value_cols)
    return updated.unionByName(inserted).select(*target.columns)


def keyed_changes(changes: DataFrame, orders: DataFrame, assigned: DataFrame | None = None) -> DataFrame:
    """The feed with every change keyed: keyless ones take their assigned id, once.

    Replays of changes that came with an order_id stay repeated.
    """
    if assigned is None:
        assigned = assign_ids(keyless_changes(changes), orders)
    return changes.where(F.col("order_id").isNotNull()).select(*CHANGE_COLUMNS).unionByName(
        assigned.select(*CHANGE_COLUMNS)
    )


def merge_changes(orders: DataFrame, changes: DataFrame, assigned: DataFrame | None = None) -> DataFrame:
    """Orders after applying the change feed, with the silver columns derived.

    ``assigned`` carries stored id assignments for the keyless changes; when
    omitted they are computed from ``orders``.
    """
    source = latest_per_key(keyed_changes(changes, orders, assigned)).select(*ORDER_COLUMNS)
    return silver_orders(upsert(orders.select(*ORDER_COLUMNS), source))


def order_history(orders: DataFrame, changes: DataFrame, assigned: DataFrame | None = None) -> DataFrame:
    """Every version of each order header with the period in which it held.

    An order's first version is its row in ``orders``, which has no ``change_id`` or
    ``valid_from``; its changes follow by time. A version holds until the next one.
    ``assigned`` carries stored ids of new orders, as in :func:`merge_changes`.
    """
    landed = orders.select(*ORDER_COLUMNS).distinct().withColumns(
        {"change_id": F.lit(None).cast("bigint"), "valid_from": F.lit(None).cast("timestamp_ntz")}
    )
    versions = landed.unionByName(distinct_changes(keyed_changes(changes, orders, assigned)).withColumnRenamed("changed_at", "valid_from"))
    in_time = Window.partitionBy("order_id").orderBy("valid_from", "change_id")  # NULLs come first
    return versions.select(
        "order_id",
        "change_id",
        "customer_id",
        "order_date",
        "order_status",
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        F.lead(F.lit(True)).over(in_time).isNull().alias("is_current"),
    )


def payment_order_status(payments: DataFrame, history: DataFrame) -> DataFrame:
    """Every payment with the status that its order had at the end of the payment's day.

    ``history`` has the versions of :func:`order_history`. The periods of an order's versions
    do not overlap, so a payment meets one version at most, in a join on the order whose
    hot orders Spark can split. Payments without a date, of an unknown order or from before
    its first version keep their row, with ``version_found`` false.
    """
    day_end = F.date_add("payment_date", 1).cast("timestamp_ntz")
    versions = history.select(
        F.col("order_id").alias("_order"), "change_id", "order_status", "valid_from", "valid_to", F.lit(True).alias("_found")
    )
    in_force = (
        (F.col("order_id") == F.col("_order"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") < day_end))
        & (F.col("valid_to").isNull() | (F.col("valid_to") >= day_end))
        & day_end.isNotNull()
    )
    return payments.join(versions, in_force, "left").select(
        "payment_id", "order_id", "payment_date", "payment_status", "amount",
        F.coalesce("_found", F.lit(False)).alias("version_found"), "change_id", "order_status",
    )


def stalled_orders(history: DataFrame, days: int = 3) -> DataFrame:
    """Open orders that went without a change for ``days`` times 24 hours or longer.

    One row per such version of :func:`order_history`. The last version of an order lasts
    until the latest change of any order. Orders are open unless delivered or cancelled.
    """
    latest = history.agg(F.max("valid_from").alias("_latest"))  # one row
    closed = F.coalesce(F.col("order_status").isin(schemas.DELIVERED, schemas.CANCELLED), F.lit(False))
    waited = F.coalesce("valid_to", "_latest") >= F.col("valid_from") + F.make_dt_interval(F.lit(days))
    return history.where(F.col("change_id").isNotNull() & ~closed).crossJoin(F.broadcast(latest)).where(waited).select(
        "order_id", "change_id", "order_status", F.col("valid_from").alias("stalled_since"), F.col("valid_to").alias("resumed_at")
    )


def status_changes_by_hour(changes: DataFrame) -> DataFrame:
    """Distinct changes, and those that made a new order, per hour and exact status."""
    return (
        distinct_changes(changes)
        .groupBy(F.date_trunc("hour", "changed_at").cast("timestamp_ntz").alias("hour"), "order_status")
        .agg(F.count(F.lit(1)).alias("changes"), F.count_if(F.col("order_id").isNull()).alias("new_orders"))
    )


def merge_upsert(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the feed's keyed changes (latest per order_id) into the order rows."""
    source = latest_per_key(changes).select(*ORDER_COLUMNS)
    return upsert(orders.select(*ORDER_COLUMNS), source)


def merge_audit(orders: DataFrame, changes: DataFrame, assigned: DataFrame | None = None) -> DataFrame:
    """One row: rows before, updated, inserted and after, and the new id range."""
    if assigned is None:
        assigned = assign_ids(keyless_changes(changes), orders)
    surviving = latest_per_key(keyed_changes(changes, orders, assigned)).select("order_id")
    target_counts = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    effect = surviving.join(target_counts, "order_id", "left").agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows_updated"),
        F.count_if(F.col("_rows").isNull()).alias("rows_inserted"),
    )
    before = orders.agg(F.count(F.lit(1)).alias("rows_before"))
    ids = assigned.agg(
        F.min("order_id").alias("new_id_min"), F.max("order_id").alias("new_id_max")
    )
    return before.crossJoin(effect).crossJoin(ids).select(
        "rows_before",
        "rows_updated",
        "rows_inserted",
        (F.col("rows_before") + F.col("rows_inserted")).alias("rows_after"),
        "new_id_min",
        "new_id_max",
    )
