"""Reading raw marketplace exports against their declared schemas.

A raw export is a Parquet file (or folder) or a CSV file with a header. Each is
read with its declared schema; when the file's own column names or types differ,
the read fails with :class:`SchemaMismatchError` before any row is processed.
For Parquet the check reads only the footer of every part file; for CSV the header is checked
against the declared names and malformed values fail the job (FAILFAST).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketry import schemas
from basketry.sources.literal import literal_rows


class SchemaMismatchError(ValueError):
    """A raw input's columns or types differ from the declared schema."""


def _described(schema: T.StructType) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in schema.fields]


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise unless ``actual`` has exactly the declared names, order and types.

    Nullability is not compared: raw files never promise non-NULL columns.
    """
    if _described(actual) != _described(declared):
        raise SchemaMismatchError(
            f"{what}: expected columns {_described(declared)}, found {_described(actual)}"
        )


#: Footers of an export's part files that are read at the same time.
FOOTERS_AT_ONCE = 32


def read_parquet(spark: SparkSession, path: str, declared: T.StructType, what: str | None = None) -> DataFrame:
    """Read a Parquet export, failing if the schema of any part file differs from ``declared``.

    Spark takes a folder's schema from one file and fills what the others lack with
    NULL, so each file is checked by itself: a job of one task that reads its footer.
    """
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, what or path)
    files = df.inputFiles()
    if len(files) > 1:
        with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
            for file, schema in zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files), strict=True):
                check_schema(schema, declared, f"{what or path}, file {file}")
    return df.select(*declared.fieldNames())


def read_csv(spark: SparkSession, path: str, declared: T.StructType, infer_schema: bool = False) -> DataFrame:
    """Read a CSV export with a header line.

    Quoted values may hold commas, line breaks and doubled quotes. An empty value or
    ``\\N`` is NULL, a quoted empty one is empty text. As a line break may stand inside
    a value, a file is never split: large exports should come as many files.
    With the declared schema the header names are checked and a value that
    does not parse as its declared type fails the job. ``infer_schema=True``
    reproduces an exploratory read: one extra pass, types taken from the data,
    then the same check against the declared schema.
    """
    reader = spark.read.options(header=True, mode="FAILFAST", multiLine=True, escape='"', nullValue="\\N")
    if infer_schema:
        df = reader.option("inferSchema", True).csv(path)
        check_schema(df.schema, declared, path)
        return df
    # enforceSchema=false makes Spark compare the header with the schema's names
    df = reader.option("enforceSchema", False).schema(declared).csv(path)
    return df


def raw_path(source_dir: str, stem: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{stem}.{fmt}"


def read_raw_table(spark: SparkSession, source_dir: str, entity: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw entity (``customers``, ``orders``, ...) from ``source_dir``."""
    stem, declared = schemas.RAW_TABLES[entity]
    path = raw_path(source_dir, stem, fmt)
    if fmt == "csv":
        return read_csv(spark, path, declared)
    return read_parquet(spark, path, declared, what=f"{entity} ({path})")


def read_order_changes(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read the order change feed as a batch."""
    path = raw_path(source_dir, schemas.ORDER_CHANGES_STEM, fmt)
    if fmt == "csv":
        return read_csv(spark, path, schemas.ORDER_CHANGES)
    return read_parquet(spark, path, schemas.ORDER_CHANGES, what=f"order_changes ({path})")


def schema_describe(spark: SparkSession, df: DataFrame) -> DataFrame:
    """A dataset's columns as rows: (position, column_name, data_type, nullable)."""
    rows = [
        (position, field.name, field.dataType.simpleString(), field.nullable)
        for position, field in enumerate(df.schema.fields, start=1)
    ]
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
            T.StructField("nullable", T.BooleanType()),
        ]
    )
    return literal_rows(spark, rows, schema)
