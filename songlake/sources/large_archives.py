"""Read zip archives of any size, each by several tasks, without loading one whole.

A zip file lists its members at its end and packs each for itself. So a first
job reads only these lists and cuts them into ranges of members, and a second
one reads the ranges, wherever there is a free task: it opens the archive in place,
jumps to its members and unpacks them line by line. Memory follows the longest
line, not the archive or the member. A lost task costs its own ranges.

Executors open the files themselves, through ``open_file``: by default with
pyarrow, which knows local files, HDFS, S3 and Google storage and takes
credentials from the executor's environment. For other stores pass a function that returns a seekable binary file.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from songlake.sources.archives import member_kind

RANGE = "archive string, first int, after int"
LINE = "archive string, member string, line_no long, text string"
ROWS_AT_ONCE = 10_000


class SeekableFile(io.RawIOBase):
    """A pyarrow file that refuses places before its start with an OSError, as zipfile expects."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self.file.tell()

    def seek(self, offset: int, whence: int = 0) -> int:
        at = offset + (0, self.file.tell(), self.file.size())[whence]
        if at < 0:
            raise OSError(f"place {at} is before the start of the file")
        self.file.seek(at)
        return at

    def readinto(self, buffer: memoryview) -> int:
        data = self.file.read(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def close(self) -> None:
        self.file.close()
        super().close()


def open_anywhere(path: str) -> BinaryIO:
    from pyarrow import fs

    scheme, _, rest = path.partition(":")
    uri = {"file": "file://" + "/" + rest.lstrip("/"), "s3a": "s3:" + rest, "s3n": "s3:" + rest}.get(scheme, path)
    found, name = fs.FileSystem.from_uri(uri)
    return io.BufferedReader(SeekableFile(found.open_input_file(name)))


def member_ranges(archive: zipfile.ZipFile, bytes_in_range: int) -> Iterator[tuple[int, int]]:
    """Ranges of members, first and after the last, that unpack to about ``bytes_in_range`` or are one member."""
    first = size = 0
    members = archive.infolist()
    for i, member in enumerate(members):
        if size and size + member.file_size > bytes_in_range:
            yield first, i
            first, size = i, 0
        size += member.file_size
    if members:
        yield first, len(members)


def read_large_archives(
    spark: SparkSession, location: str, bytes_in_range: int = 64 << 20, open_file: Callable[[str], BinaryIO] = open_anywhere
) -> DataFrame:
    """(archive, member, line_no, text) of every line of every JSON member of the archives at ``location``, a path or pattern.

    A damaged archive is an error. Empty archives and members without lines give no rows.
    """

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                with open_file(path) as file, zipfile.ZipFile(file) as archive:
                    found = [(path, *r) for r in member_ranges(archive, bytes_in_range)]
                if found:
                    columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.string(), pa.int32(), pa.int32()), strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["archive", "first", "after"])

    def lines_of(path: str, first: int, after: int) -> Iterator[tuple[str, str, int, str]]:
        with open_file(path) as file, zipfile.ZipFile(file) as archive:
            for member in archive.infolist()[first:after]:
                if member_kind(member.filename) == "json":
                    with archive.open(member) as lines:
                        for number, line in enumerate(lines, 1):
                            yield path, member.filename, number, line.removesuffix(b"\n").decode("utf-8", errors="replace")

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kinds = ["archive", "member", "line_no", "text"], (pa.string(), pa.string(), pa.int64(), pa.string())

        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for batch in batches:
            for part in batch.to_pylist():
                rows = []
                for row in lines_of(part["archive"], part["first"], part["after"]):
                    rows.append(row)
                    if len(rows) == ROWS_AT_ONCE:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    listed = spark.read.format("binaryFile").load(location).select("path")
    slots = 4 * spark.sparkContext.defaultParallelism
    return listed.repartition(slots).mapInArrow(ranges, RANGE).repartition(slots).mapInArrow(lines, LINE)
