"""The distributed rank equals SQL rank() on data with ties, NULLs and hot values."""

from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketry.operators.ranking import rank_by

SCHEMA = "id bigint, grp string, v decimal(12,2)"


def _native(df, descending, grouped):
    order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
    window = Window.partitionBy("grp").orderBy(order) if grouped else Window.orderBy(order)
    return df.withColumn("rank", F.rank().over(window))


def _as_set(df):
    return sorted((r.id, r.rank) for r in df.collect())


rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=0,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=rows, descending=st.booleans(), grouped=st.booleans())
def test_matches_sql_rank(spark, data, descending, grouped):
    df = spark.createDataFrame(
        [(i, g, None if v is None else D(v)) for i, (g, v) in enumerate(data)], SCHEMA
    )
    ours = rank_by(df, "v", partition_by=["grp"] if grouped else [], descending=descending, ranges=4)
    assert _as_set(ours) == _as_set(_native(df, descending, grouped))


def test_a_value_holding_a_third_of_the_rows(spark):
    data = [(i, "a", D(7)) for i in range(300)] + [(300 + i, "a", D(i % 400)) for i in range(600)]
    df = spark.createDataFrame(data, SCHEMA).repartition(5)
    for grouped in (False, True):
        ours = rank_by(df, "v", partition_by=["grp"] if grouped else [], ranges=16)
        assert _as_set(ours) == _as_set(_native(df, True, grouped))


def test_rank_column_is_bigint(spark):
    df = spark.createDataFrame([(1, "a", D(1))], SCHEMA)
    assert rank_by(df, "v").schema["rank"].dataType.simpleString() == "bigint"


def test_hot_values_are_split_when_ranks_are_large(spark):
    data = [(i, "a", D(7)) for i in range(300)] + [(300 + i, "a" if i % 2 else "b", D(i % 50)) for i in range(400)]
    data += [(700 + i, "b", None) for i in range(120)]
    df = spark.createDataFrame(data, SCHEMA).repartition(4)
    spark.conf.set("basketry.broadcast.maxRows", "0")
    spark.conf.set("basketry.join.hotKeyRows", "100")
    try:
        for grouped in (False, True):
            ours = rank_by(df, "v", partition_by=["grp"] if grouped else [], ranges=8)
            assert _as_set(ours) == _as_set(_native(df, True, grouped))
    finally:
        spark.conf.unset("basketry.broadcast.maxRows")
        spark.conf.unset("basketry.join.hotKeyRows")
