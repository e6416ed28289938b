"""One archive read by several tasks."""

from __future__ import annotations

import io
import zipfile

import pyarrow as pa
import pytest
from songlake.sources.large_archives import SeekableFile, read_large_archives


class Counted(SeekableFile):
    """A file that refuses to be read whole."""

    most = 200_000

    def readinto(self, buffer):
        n = super().readinto(buffer)
        self.most -= n
        assert self.most > 0, "a task has read too much of the archive"
        return n


def open_counted(path):
    return io.BufferedReader(Counted(pa.OSFile(path.removeprefix("file:"))))


def test_a_damaged_archive_is_an_error(spark, scratch):
    with open(f"{scratch}/bad.zip", "wb") as f:
        f.write(b"PK no archive")
    with pytest.raises(Exception, match="BadZipFile"):
        read_large_archives(spark, f"{scratch}/bad.zip").count()
