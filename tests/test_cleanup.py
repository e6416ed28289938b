"""Near-duplicate songs, corrected plays, clustered songs and concurrent plays."""

from __future__ import annotations

import random

import pytest

from songlake.operators.near_texts import near_pairs
from songlake.plans import activity, cleanup
from tests.oracle import assert_matches_sql


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_pairs_equal_comparison_of_all(spark):
    rng = random.Random(6)
    texts = {""} | {"".join(rng.choice("abü") for _ in range(rng.randrange(1, 14))) for _ in range(500)}
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {tuple(r) for r in near_pairs(frame, frame).collect()}
    want = {(a, b, edits(a, b)) for a in texts for b in texts if len(a) <= len(b) <= len(a) + 2 and edits(a, b) <= min(2, len(a) // 5)}
    assert found == want and len(want) > len(texts) + 100


def test_near_duplicates_of_made_up_songs(spark):
    songs = [
        ("S1", "Golden River", "A1"), ("S2", "golden river ", "A1"), ("S3", "Goldn Rivers", "A2"), ("S4", "Golden River", "A1"),
        ("S5", "Golden River", "A3"), ("S6", None, "A1"), ("S7", "Abc", "A1"), ("S8", "Abd", "A1"), ("S9", "Golden River", None),
    ]
    artists = [("A1", "Ann Lee"), ("A2", "Ann Leo"), ("A3", "Bob"), ("A4", None)]
    found = cleanup.near_duplicates(
        spark.createDataFrame(songs, "song_id string, title string, artist_id string"), spark.createDataFrame(artists, "artist_id string, name string")
    ).collect()
    # S1 and S4 are spelt alike; three letters are too few for an edit; S5 has another artist.
    assert {(r.song_id_a, r.song_id_b, r.title_edits, r.artist_edits) for r in found} == {
        ("S1", "S2", 0, 0), ("S2", "S4", 0, 0), ("S1", "S3", 2, 1), ("S2", "S3", 2, 1), ("S3", "S4", 2, 1),
    }


@pytest.mark.parametrize("folder", ["lake", "lake_odd"])
def test_play_corrections_and_peaks(spark, request, folder):
    lake = request.getfixturevalue(folder)
    assert_matches_sql(cleanup.play_corrections(spark, lake), lake, cleanup.PLAY_CORRECTIONS_SQL)
    assert_matches_sql(activity.peak_concurrent_plays(spark, lake), lake, activity.PEAK_CONCURRENT_PLAYS_SQL)
