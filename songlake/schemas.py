"""Declared schemas of the lake's inputs and outputs.

Inputs are read with these schemas instead of inferring them: inference costs
an extra pass over the data, and an all-null JSON field would be inferred as
a string and change a column's type from one run to the next.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one song metadata JSON object.
SONG_FIELDS = [
    ("num_songs", T.LongType()),
    ("artist_id", T.StringType()),
    ("artist_latitude", T.DoubleType()),
    ("artist_longitude", T.DoubleType()),
    ("artist_location", T.StringType()),
    ("artist_name", T.StringType()),
    ("song_id", T.StringType()),
    ("title", T.StringType()),
    ("duration", T.DoubleType()),
    ("year", T.LongType()),
]
SONG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SONG_FIELDS])

# Fields of one activity-log JSON object (one per line of a daily file).
LOG_FIELDS = [
    ("ts", T.LongType()),
    ("artist", T.StringType()),
    ("auth", T.StringType()),
    ("firstName", T.StringType()),
    ("gender", T.StringType()),
    ("itemInSession", T.LongType()),
    ("lastName", T.StringType()),
    ("length", T.DoubleType()),
    ("level", T.StringType()),
    ("location", T.StringType()),
    ("method", T.StringType()),
    ("page", T.StringType()),
    ("registration", T.DoubleType()),
    ("sessionId", T.LongType()),
    ("song", T.StringType()),
    ("status", T.LongType()),
    ("userAgent", T.StringType()),
    ("userId", T.StringType()),
]
LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOG_FIELDS])

# All columns of an event except the file it came from: two rows equal in
# these columns are the same event delivered twice.
EVENT_COLUMNS = [n for n, _ in LOG_FIELDS]

# listen_events: the parsed log with the daily file each row was read from.
LISTEN_EVENTS_SCHEMA = T.StructType(
    [T.StructField("log_file", T.StringType(), True)] + list(LOG_SCHEMA.fields)
)

# song_meta: the parsed song files with the file each record was read from.
SONG_META_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType(), True)] + list(SONG_SCHEMA.fields)
)

# Output tables under the compatibility rules.
SONGS_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
SONGS_SCHEMA = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("year", T.LongType()),
        T.StructField("duration", T.DoubleType()),
    ]
)
ARTISTS_COLUMNS = [
    "artist_id",
    "artist_name",
    "artist_location",
    "artist_latitude",
    "artist_longitude",
]
ARTISTS_SCHEMA = T.StructType(
    [
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_latitude", T.DoubleType()),
        T.StructField("artist_longitude", T.DoubleType()),
    ]
)
USERS_COLUMNS = ["userId", "firstName", "lastName", "gender", "level"]
TIME_COLUMNS = ["timestamp", "hour", "day", "week", "month", "year", "weekday"]
SONGPLAYS_COLUMNS = [
    "timestamp",
    "userId",
    "song_id",
    "artist_id",
    "sessionId",
    "location",
    "userAgent",
    "level",
    "month",
    "year",
    "songplay_id",
]

SONGPLAYS_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("userId", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("sessionId", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("songplay_id", T.LongType()),
    ]
)

# Output tables of the documented star schema.
DIM_SONGS_COLUMNS = SONGS_COLUMNS
DIM_ARTISTS_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
DIM_USERS_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
DIM_TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]
FACT_COLUMNS = [
    "songplay_id",
    "start_time",
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
    "year",
    "month",
]
FACT_SCHEMA = T.StructType(
    [
        T.StructField("songplay_id", T.LongType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)
