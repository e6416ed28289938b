"""Rules that turn log rows into events."""

from __future__ import annotations

from songlake.operators.events import distinct_events
from songlake.schemas import LISTEN_EVENTS_SCHEMA


def test_events_are_shuffled_before_they_are_compared(spark, scratch):
    """Otherwise a task holds nearly all rows of its part of a file in memory."""
    spark.createDataFrame([("a", 1), ("b", 1), ("b", 2)], "log_file string, ts long").write.parquet(f"{scratch}/log")
    events = distinct_events(spark.read.schema(LISTEN_EVENTS_SCHEMA).parquet(f"{scratch}/log"))
    assert events.count() == 2
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan
    assert "Aggregate" not in plan[plan.rindex("Exchange"):]
