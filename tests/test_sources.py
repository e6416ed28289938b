"""Raw JSON readers and the merged-schema reader."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from songlake.schemas import LOG_SCHEMA, SONG_SCHEMA
from songlake.sources.files import read_json_files, read_merged_parquet


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_song_files_in_a_nested_tree(spark, scratch):
    # Made-up song files; one sits at the wrong depth for the pattern.
    _write(f"{scratch}/song_data/A/B/C/TRA.json", '{"song_id": "S1", "year": 1999, "artist_latitude": null}')
    _write(f"{scratch}/song_data/A/B/D/TRB.json", '{"song_id": "S2", "duration": 12.5, "extra": 1}')
    _write(f"{scratch}/song_data/A/TRC.json", '{"song_id": "S3"}')
    df = read_json_files(spark, f"{scratch}/song_data/*/*/*/*.json", SONG_SCHEMA)
    assert df.schema == SONG_SCHEMA
    rows = {r.song_id: r for r in df.collect()}
    assert set(rows) == {"S1", "S2"}
    assert rows["S1"].year == 1999 and rows["S1"].artist_latitude is None
    assert rows["S2"].duration == 12.5


def test_log_lines_with_a_malformed_line(spark, scratch):
    # Made-up log lines: two good events around a truncated one.
    _write(f"{scratch}/log_data/2018/11/2018-11-01-events.json",
           '{"ts": 1, "page": "NextSong", "userId": "7"}\n{"ts": 2, "page": "Ho\n{"ts": 3, "page": "Home"}\n')
    df = read_json_files(spark, f"{scratch}/log_data/*/*/*.json", LOG_SCHEMA)
    assert df.columns == LOG_SCHEMA.fieldNames()
    got = sorted((r.ts, r.page) for r in df.collect() if r.ts is not None)
    assert got == [(1, "NextSong"), (3, "Home")]


def test_pattern_without_match_raises(spark, scratch):
    with pytest.raises(AnalysisException):
        read_json_files(spark, f"{scratch}/nothing/*/*.json", LOG_SCHEMA).collect()


def test_merged_schema_union_of_columns(spark, scratch):
    spark.createDataFrame([("f1", 1, "free")], "log_file string, ts long, level string").write.parquet(
        f"{scratch}/t")
    spark.createDataFrame([("f2", 2, 9)], "log_file string, ts long, sessionId long").write.mode(
        "append").parquet(f"{scratch}/t")
    rows = sorted(map(tuple, read_merged_parquet(spark, f"{scratch}/t", ["log_file", "ts", "level",
                                                                          "sessionId"]).collect()))
    assert rows == [("f1", 1, "free", None), ("f2", 2, None, 9)]
