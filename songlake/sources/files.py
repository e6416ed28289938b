"""Readers for raw JSON files and for stored Parquet tables with evolving columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_json_files(
    spark: SparkSession, pattern: str | Sequence[str], schema: T.StructType | None = None
) -> DataFrame:
    """Read JSON objects (one per file or one per line) from files matching ``pattern``.

    With a declared ``schema`` there is no inference pass and column types do
    not change between runs; malformed lines give a row of nulls (permissive
    mode). Folder levels such as ``2018/11/`` are not ``key=value`` and add no
    columns.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(pattern)


def read_merged_parquet(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a table whose files carry different columns, over the union of columns.

    A column a file lacks reads as null in that file's rows. Files that give
    one column two different types make the read fail instead of returning
    rows.
    """
    df = spark.read.option("mergeSchema", True).parquet(path)
    return df.select(*columns) if columns else df

