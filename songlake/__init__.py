"""songlake: a music-streaming data lake built on Spark DataFrames.

The library turns raw song metadata files and app activity logs into a Parquet
star schema (a song-play fact with song, artist, user and time dimensions) and
runs the reports, data-quality checks, streaming jobs and models that a data
team builds on top of it.

Layout:

* ``sources``   readers and writers: tables, JSON files, zip archives, sinks
* ``functions`` column expressions: calendar parts, display formats, JSON fields
* ``operators`` reusable DataFrame transforms: duplicate rules, play matching,
  skew-safe ordered scans, iterative ranking
* ``plans``     the jobs themselves, each a function of ``(spark, lake_dir)``
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
