"""Readers for the lake's stored input tables.

A lake folder holds one Parquet table per input: ``song_meta`` (one row per
song metadata file), ``listen_events`` (one row per logged app event),
``raw_json_lines`` (raw lines of song and log files) and ``data_archives``
(zip archives as a binary file listing). Reads select only the columns a job
names, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from songlake.session import join_path


def read_table(
    spark: SparkSession, lake_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read the stored table ``name`` of the lake at ``lake_dir``.

    With a declared ``schema`` the footers' types are not trusted: columns
    are read as declared, and a missing column reads as null.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(join_path(lake_dir, f"{name}.parquet"))


def song_meta(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, lake_dir, "song_meta")


def listen_events(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, lake_dir, "listen_events")


def raw_json_lines(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, lake_dir, "raw_json_lines")


def data_archives(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, lake_dir, "data_archives")
