"""Named parquet tables in a folder, read as batches or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read the parquet table ``name`` stored in ``folder``, by ``schema`` if one is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def table_schema(spark: SparkSession, folder: str, name: str) -> StructType:
    """Schema from the parquet footer; no data is read."""
    return read_table(spark, folder, name).schema


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the files of table ``name`` in ``folder`` as a stream.

    The table may be one file or a folder of part files.  Files that arrive
    later belong to it if their name goes on with ``-`` or ``_`` and a digit, as
    in ``name-0002.parquet``.
    """
    if schema is None:
        schema = table_schema(spark, folder, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{,[-_][0-9]*}}.parquet")
