"""Raw song and log files: what counts as a JSON object, damaged archives, and the star schema built from files."""

from __future__ import annotations

import json
import os
import time

import pytest
from songlake.plans import star
from songlake.streaming.jobs import read_log_stream

# Made-up texts around one made-up object.
OBJECT = '{"a": 1}'
TEXTS = {
    OBJECT: True, f" {OBJECT}\n": True, f"{OBJECT}\r\n": True, f"\t{OBJECT}\t": True, '{\n "a": 1\n}\n': True, f"{OBJECT}{OBJECT}": False,
    f"{OBJECT},{OBJECT}": False, f"{OBJECT} x": False, "[1]": False, '{"a": 1': False, "": False, " \r\n": False, "1": False,
    f"{OBJECT}]": False, f"{OBJECT}] x": False, f"{OBJECT}],[3": False, f"{OBJECT},1]": False, f"{OBJECT}]]": False, '{"a": 1, "a": 2}': False,
}


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_a_file_with_an_old_date_is_still_loaded(spark, scratch):
    def land(name, ts, age_days):
        spark.createDataFrame([(ts,)], "ts long").coalesce(1).write.parquet(f"{scratch}/{name}")
        part = next(f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".parquet"))
        os.makedirs(f"{scratch}/in", exist_ok=True)
        os.rename(f"{scratch}/{name}/{part}", f"{scratch}/in/{name}.parquet")
        changed = time.time() - age_days * 86400
        os.utime(f"{scratch}/in/{name}.parquet", (changed, changed))

    def load():
        stream = read_log_stream(spark, f"{scratch}/in").select("ts").writeStream.trigger(availableNow=True)
        stream.option("checkpointLocation", f"{scratch}/progress").format("parquet").start(f"{scratch}/out").awaitTermination()
        return sorted(r["ts"] for r in spark.read.parquet(f"{scratch}/out").collect())

    land("new", 1, 0)
    assert load() == [1]
    land("old", 2, 30)
    assert load() == [1, 2]
    assert load() == [1, 2]
