"""Tables in very many small folders, such as songs by year and artist.

The layout is Spark's own for partitioned tables, so any reader of those reads them. Two steps are done another
way, since Spark's take too long for hundreds of thousands of folders:

* On a local or mounted file system Hadoop starts several processes for every new folder and file, to set
  their permissions. There the tasks write the files with Arrow. Other file systems get them from Spark's writer.
* Finding the partitions of a stored table takes time that grows with the square of their number. The reader
  lists the files alone and takes the partition columns from their paths.
* Opening a file costs Spark's reader many times what reading a few rows does. On a local or mounted file system
  the tasks list and read the files with Arrow; elsewhere Spark reads them, and filters on partition columns skip files.
"""

from __future__ import annotations

import os
import re
import shutil
import uuid
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
ROWS_PER_GROUP = 100_000
ROWS_PER_BATCH = 10_000
#: Column types that tasks read with Arrow.
ARROW_TYPES = {
    T.StringType(): pa.string(), T.LongType(): pa.int64(), T.IntegerType(): pa.int32(),
    T.DoubleType(): pa.float64(), T.BooleanType(): pa.bool_(),
}
_ESCAPED = {ord(c): f"%{ord(c):02X}" for c in [*map(chr, range(1, 32)), *"\"#%'*/:=?\\\x7f{[]^"]}


def local_folder(spark: SparkSession, path: str) -> str | None:
    """The plain path of ``path`` if it is on a local or mounted file system."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.makeQualified(found).toUri().getPath() if files.getUri().getScheme() == "file" else None


def _runs(batch: pa.RecordBatch, n_keys: int) -> Iterator[tuple[tuple[str, ...], pa.RecordBatch]]:
    """The rows of each folder in a sorted batch, with the folder's key values."""
    if not batch.num_rows:
        return
    new = np.zeros(batch.num_rows, dtype=bool)
    new[0] = True
    for key in batch.columns[:n_keys]:
        new[1:] |= pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(new)
    keys = zip(*[key.take(pa.array(starts)).to_pylist() for key in batch.columns[:n_keys]])
    rows = batch.select(range(n_keys, batch.num_columns))
    for values, start, end in zip(keys, starts, [*starts[1:], batch.num_rows]):
        yield values, rows.slice(start, end - start)


def _write_file(folder: str, name: str, groups: Iterator[pa.RecordBatch]) -> None:
    """Write one file, which appears under its name when it is whole."""
    os.makedirs(folder, exist_ok=True)
    draft = f"{folder}/.{name}.{TaskContext.get().taskAttemptId()}"
    held: list[pa.RecordBatch] = [next(groups)]
    with pq.ParquetWriter(draft, held[0].schema, store_schema=False, write_page_checksum=True) as file:
        for rows in groups:
            if sum(r.num_rows for r in held) >= ROWS_PER_GROUP:
                file.write_table(pa.Table.from_batches(held))
                held = []
            held.append(rows)
        file.write_table(pa.Table.from_batches(held))
    os.replace(draft, f"{folder}/{name}")


def write_local_folders(df: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
    """Write rows that are spread over tasks by folder below ``folder``, one file for each task and folder.

    A task that runs again replaces its own files. The folders are moved into place when all are written.
    """
    run = uuid.uuid4().hex
    staged = f"{folder}/_staged-{run}"
    names = list(partition_by)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"part-{TaskContext.get().partitionId():05d}-{run}.snappy.parquet"
        runs = (rows for batch in batches for rows in _runs(batch, len(names)))
        for values, group in groupby(runs, key=lambda found: found[0]):
            levels = [f"{k}={v.translate(_ESCAPED) or NO_VALUE}" for k, v in zip(names, values)]
            _write_file("/".join([staged, *levels]), name, (rows for _, rows in group))
        yield from ()

    keys = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_folder_{c}") for c in names]
    rows = df.select(*keys, *[c for c in df.columns if c not in names])
    os.makedirs(staged)
    try:
        rows.sortWithinPartitions(*[f"_folder_{c}" for c in names]).mapInArrow(write, "done boolean").collect()
        for top in os.listdir(staged):
            os.rename(f"{staged}/{top}", f"{folder}/{top}")
    finally:
        shutil.rmtree(staged, ignore_errors=True)


def _files_below(folder: str) -> Iterator[str]:
    """The data files below a folder; names that start with a dot or an underscore are not data."""
    with os.scandir(folder) as entries:
        for entry in entries:
            if entry.name.startswith((".", "_")):
                continue
            if entry.is_dir():
                yield from _files_below(entry.path)
            else:
                yield entry.path


def _rows_of_file(path: str, columns: pa.Schema, partition_by: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """The rows of one file, with the partition values of its folders as text; a column that it lacks is null."""
    values = [unquote(level.split("=", 1)[1]) for level in path.split("/")[-1 - len(partition_by) : -1]]
    with pq.ParquetFile(path) as file:
        held = [c for c in columns.names if c in file.schema_arrow.names]
        for rows in file.iter_batches(ROWS_PER_BATCH, columns=held):
            n = rows.num_rows
            data = [rows[f.name].cast(f.type) if f.name in held else pa.nulls(n, f.type) for f in columns]
            keys = [pa.repeat(pa.scalar(v, pa.string()), n) for v in values]
            yield pa.RecordBatch.from_arrays([*data, *keys], [*columns.names, *partition_by])


def _read_local_folders(spark: SparkSession, folder: str, in_files: T.StructType, partition_by: Sequence[str]) -> DataFrame:
    """Rows of the files below a local folder, listed and read by the tasks, with partition values as text."""
    columns = pa.schema([(f.name, ARROW_TYPES[f.dataType]) for f in in_files])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top in batch.column(0).to_pylist():
                for paths in batched(_files_below(top), ROWS_PER_BATCH):
                    yield pa.RecordBatch.from_pydict({"path": pa.array(paths, pa.string())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        n_rows = 0
        for batch in batches:
            for path in batch.column(0).to_pylist():
                for rows in _rows_of_file(path, columns, partition_by):
                    held.append(rows)
                    n_rows += rows.num_rows
                    if n_rows >= ROWS_PER_BATCH:
                        yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                        held, n_rows = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    tops = [(f"{folder}/{name}",) for name in sorted(os.listdir(folder)) if name.startswith(f"{partition_by[0]}=")]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    paths = spark.createDataFrame(tops, "path string").mapInArrow(find, "path string").repartition(tasks, "path")
    keys = [T.StructField(name, T.StringType()) for name in partition_by]
    return paths.mapInArrow(read, T.StructType([*in_files, *keys]))


def _unescaped(text: Column) -> Column:
    """``%41`` as ``A``; a plus sign stands for itself."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def read_folders(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str]) -> DataFrame:
    """Read a table stored in folders by ``partition_by``, with its declared types and column order."""
    in_files = T.StructType([f for f in schema if f.name not in partition_by])
    folder = local_folder(spark, path)
    if folder and os.path.isdir(folder) and all(f.dataType in ARROW_TYPES for f in in_files):
        found = _read_local_folders(spark, folder, in_files, partition_by)
        values = {c: F.nullif(F.col(c), F.lit(NO_VALUE)).cast(schema[c].dataType) for c in partition_by}
        return found.withColumns(values).select(*schema.fieldNames())
    stored = spark.read.schema(in_files).option("recursiveFileLookup", True).parquet(path)
    levels = "".join(f"/{re.escape(c)}=([^/]*)" for c in partition_by) + "/[^/]*$"

    def column(field: T.StructField) -> Column:
        if field.name not in partition_by:
            return F.col(field.name)
        text = F.regexp_extract("_metadata.file_path", levels, list(partition_by).index(field.name) + 1)
        # The path is a URI, and the folder name in it is escaped as well.
        value = _unescaped(_unescaped(text))
        return F.nullif(value, F.lit(NO_VALUE)).cast(field.dataType).alias(field.name)

    return stored.select(*[column(f) for f in schema])
