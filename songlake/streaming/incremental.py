"""Incremental loading of daily log files into the stored song-play fact.

Each run loads the log files that landed since the previous run, in any
order. The file source's checkpoint records durably which files are done, so
a file is never loaded twice; plays already delivered by another file are
skipped (the duplicate removal of ``streaming.jobs.first_deliveries`` keeps
its state in the same checkpoint); and a run stopped midway resumes from its
last committed micro-batch, whose output is replaced, not repeated.
After every file has been offered, the fact equals that of a full refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from songlake.session import join_path
from songlake.streaming import jobs


def load_new_log_files(
    spark: SparkSession,
    landing: str,
    lookup: DataFrame,
    root: str,
    files_per_batch: int | None = None,
    wait: bool = True,
):
    """Append the plays of newly landed log files to the fact under ``root``.

    Returns the streaming query (already finished when ``wait``).
    """
    stream = jobs.read_log_stream(spark, landing, files_per_batch=files_per_batch)
    query = jobs.fact_append(stream, lookup, root, join_path(root, "_load_checkpoint"))
    if wait:
        query.awaitTermination()
    return query


def loaded_fact(spark: SparkSession, root: str) -> DataFrame:
    return jobs.read_fact(spark, root)
