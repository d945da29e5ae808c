"""Load delivered files into growing bronze tables, each file once.

A table keeps the rows of each file in a partition named after the file, and a stored record
lists the files that are loaded whole. A load reads only files that are not on record. If it
stops on the way, the next one replaces the partitions it had begun, and readers see the
partitions on record only. Files are told apart by name, so a delivery may still hold
everything delivered before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.sources.literal import literal_rows
from basketry.sources.raw import check_schema
from basketry.sources.warehouse import Warehouse

LOADED_FILES = "loaded_files"
_RECORD = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("file_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def loaded_files(warehouse: Warehouse) -> DataFrame:
    """The record: table_name, file_name and row_count of every loaded file."""
    if warehouse.exists(LOADED_FILES):
        return warehouse.read(LOADED_FILES)
    return literal_rows(warehouse.spark, [], _RECORD)


def delivered_files(warehouse: Warehouse, folder: str) -> dict[str, str]:
    """Name and path of the Parquet files in a delivery folder."""
    path = warehouse.spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(warehouse.spark._jsc.hadoopConfiguration()).listStatus(path)
    paths = {status.getPath().getName(): status.getPath().toString() for status in found}
    return {name: where for name, where in paths.items() if name.endswith(".parquet") and name[0] not in "._"}


def load_new_files(warehouse: Warehouse, table: str, folder: str, schema: T.StructType) -> int:
    """Add the rows of files in ``folder`` that ``table`` does not have yet; returns how many files were new."""
    spark = warehouse.spark
    known = {row.file_name for row in loaded_files(warehouse).where(F.col("table_name") == table).collect()}  # one row a file
    new = {name: path for name, path in delivered_files(warehouse, folder).items() if name not in known}
    if not new:
        return 0
    for name, path in new.items():
        check_schema(spark.read.parquet(path).schema, schema, name)
    rows = spark.read.schema(schema).parquet(*new.values()).withColumn("file_name", F.element_at(F.split("_metadata.file_path", "/"), -1))
    location = warehouse.path(table)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(location)

    names = literal_rows(spark, [(name,) for name in new], T.StructType([T.StructField("file_name", T.StringType())]))
    counts = _stored(warehouse, table, schema).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    added = names.join(counts, "file_name", "left").select(
        F.lit(table).alias("table_name"), "file_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("row_count")
    )
    warehouse.write(loaded_files(warehouse).unionByName(added), LOADED_FILES)
    return len(new)


def _stored(warehouse: Warehouse, table: str, schema: T.StructType) -> DataFrame:
    partitioned = T.StructType([*schema.fields, T.StructField("file_name", T.StringType())])
    return warehouse.spark.read.schema(partitioned).parquet(warehouse.path(table))


def read_growing_table(warehouse: Warehouse, table: str, schema: T.StructType) -> DataFrame:
    """The rows of all files on record."""
    loaded = loaded_files(warehouse).where((F.col("table_name") == table) & (F.col("row_count") > 0)).select("file_name")
    if loaded.isEmpty():
        return literal_rows(warehouse.spark, [], schema)
    return _stored(warehouse, table, schema).join(F.broadcast(loaded), "file_name", "left_semi").select(*schema.fieldNames())
