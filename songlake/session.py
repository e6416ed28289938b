"""Session-level helpers: time zone and shared scratch folders.

Every job interprets epoch milliseconds in UTC. Calendar parts are computed
without the session time zone (see ``functions.calendar``), but timestamps
that a job returns are displayed by Spark in the session zone, so the
jobs pin it to UTC.

Jobs that write intermediate or output tables without a caller-supplied
folder use a fresh folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temporary folder. Only when
the session names no checkpoint folder at all (a bare local session, as in
tests) is one created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so returned timestamps read as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, registering one if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        root = tempfile.mkdtemp(prefix="songlake-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/songlake-{name}-{uuid.uuid4().hex[:12]}"


def join_path(root: str, *parts: str) -> str:
    """Join URI or path parts with single slashes (works for s3a:// and file:/)."""
    out = root.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out
