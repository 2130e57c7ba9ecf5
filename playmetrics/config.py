"""Settings shared by every job: the game's time zone, size limits and folders."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Game servers write local time in UTC+8; report days follow that zone.
GAME_ZONE = "+08:00"
GAME_ZONE_OFFSET_MS = 8 * 3600 * 1000
DAY_MS = 86_400_000

# A dimension is broadcast only when its row count is at most this.
BROADCAST_MAX_ROWS = 2_000_000

# IP range joins bucket addresses by their top bits (address >> shift).
IP_BUCKET_SHIFT = 16

# Play-time windows split a player's day into buckets of this many seconds so
# that one very busy account never lands in a single task.
PLAYTIME_BUCKET_SECONDS = 60


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    directory).  When neither is set, it is a relative path, which Spark
    resolves on its default file system: the user's folder on a cluster's
    shared storage, the working folder on a single machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = "playmetrics-work"
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder, for job outputs and state."""
    return "/".join([checkpoint_root(spark), "playmetrics", *parts])


def source_path(spark: SparkSession, source: str, *parts: str) -> str:
    """Default output folder of a job over ``source``, kept apart from other sources.

    Reruns over the same source find their earlier output (so day-keyed
    tables replace only the days they recompute); another source never
    mixes its days into it.
    """
    key = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return work_path(spark, "sources", key, *parts)
