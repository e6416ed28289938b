"""Late rows, restarts and the end of the log in hourly counts, sessions and the users table."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from songlake.schemas import LISTEN_EVENTS_SCHEMA
from songlake.streaming import jobs, windows

HOUR = 3_600_000
DAY = 24 * HOUR
WEEK = 7 * DAY
T0 = 1_541_030_400_000  # 2018-11-01 00:00 UTC


def event(ts, user="7", session=1, page="NextSong", item=0, **other):
    return {"ts": ts, "userId": user, "sessionId": session, "page": page, "itemInSession": item, **other}


def frame(spark, rows):
    names = LISTEN_EVENTS_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], LISTEN_EVENTS_SCHEMA)


def random_log():
    """Made-up files with plays minutes to days apart, many of them around the seven-day limit."""
    rng = random.Random(3)
    files, top = [], T0 + 20 * DAY
    for n in range(5):
        rows = [event(None), event(top, page="Home")]
        for i in range(40):
            back = rng.choice([0, HOUR, WEEK - HOUR, WEEK, WEEK + HOUR]) + rng.randrange(-HOUR, HOUR)
            rows.append(event(top - max(back, 0), rng.choice(["7", "8", "", None]), rng.randrange(3), item=i))
        rows += rng.sample(rows, 5) + (rng.sample(files[-1], 10) if files else [])
        files.append(rows)
        top += rng.choice([HOUR // 3, 5 * HOUR, 2 * DAY])
    return files


def in_time(files, period, users_only):
    """Distinct plays whose period of the given length had not ended when their file came."""
    top, kept = None, set()
    for rows in files:
        for r in rows:
            if r["page"] != "NextSong" or r["ts"] is None or (users_only and not r["userId"]):
                continue
            end = r["ts"] if period is None else r["ts"] - r["ts"] % period + period - 1
            if top is None or end >= top - WEEK:
                kept.add((r["userId"], r["ts"], r["sessionId"], r["itemInSession"]))
        top = max([r["ts"] for r in rows if r["ts"] is not None] + ([top] if top else []))
    return kept


def as_time(ms):
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None)


def expected_hours(files):
    hours = {}
    for _, ts, _, _ in in_time(files, HOUR, users_only=False):
        hours[ts - ts % HOUR] = hours.get(ts - ts % HOUR, 0) + 1
    return sorted((as_time(h), n) for h, n in hours.items())


def expected_sessions(files):
    out = []
    for user, ts, session, _ in sorted(in_time(files, None, users_only=True)):
        if not out or out[-1][0] != user or ts - out[-1][2] > HOUR // 2:
            out.append([user, ts, ts, 0, set()])
        out[-1][2] = ts
        out[-1][3] += 1
        out[-1][4].add(session)
    return sorted((u, as_time(a), as_time(b + HOUR // 2), n, len(s)) for u, a, b, n, s in out)


JOBS = {
    "hours": (windows.take_in_hourly, windows.count_hours, windows.read_hours, expected_hours),
    "sessions": (windows.take_in_sessions, windows.count_sessions, windows.read_sessions, expected_sessions),
}


def land(spark, landing, name, rows):
    frame(spark, rows).drop("log_file").coalesce(1).write.parquet(f"{landing}/log_file={name}")


def run(spark, job, scratch):
    take_in, count, read, _ = JOBS[job]
    take_in(jobs.read_log_stream(spark, f"{scratch}/landing"), scratch).awaitTermination()
    count(spark, scratch).awaitTermination()
    return sorted(tuple(r) for r in read(spark, scratch).collect())


@pytest.mark.parametrize("job", JOBS)
def test_late_plays_and_restarts(spark, scratch, job):
    files, early = random_log(), []
    for n, rows in enumerate(files):
        land(spark, f"{scratch}/landing", n, rows)
        if n in (0, 3):  # the others arrive two files at a time
            early = run(spark, job, scratch)
    windows.end_log(spark, f"{scratch}/landing")
    got = run(spark, job, scratch)
    assert got == JOBS[job][3](files)
    assert early and set(early) < set(got)
    assert run(spark, job, scratch) == got


@pytest.mark.parametrize("job", JOBS)
def test_log_without_plays(spark, scratch, job):
    land(spark, f"{scratch}/landing", 0, [event(None), event(T0, page="Home")])
    land(spark, f"{scratch}/landing", 1, [])
    windows.end_log(spark, f"{scratch}/landing")
    assert run(spark, job, scratch) == []


def test_play_exactly_thirty_minutes_later_stays_in_its_session(spark, scratch):
    land(spark, f"{scratch}/landing", 0, [event(T0), event(T0 + HOUR // 2), event(T0 + HOUR + 1)])
    windows.end_log(spark, f"{scratch}/landing")
    assert [r[3] for r in run(spark, "sessions", scratch)] == [2, 1]


def test_users_table_survives_a_replayed_batch(spark, scratch):
    first = [event(T0 + 5, level="free"), event(None, "8", level="paid"), event(T0, "", level="free")]
    later = [event(T0 + 9, level="paid"), event(T0, "8", level="free")]
    old = [event(T0 + 1, level="free")]
    for n, rows in [(0, first), (1, later), (1, later), (2, old)]:
        jobs.upsert_users_batch(frame(spark, rows), n, scratch)
    got = {r.user_id: r.level for r in jobs.read_users(spark, scratch).collect()}
    assert got == {"7": "paid", "8": "free"}
