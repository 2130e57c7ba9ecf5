"""Key-value stores for cheat alerts.

Alerts are written from the executors, one client connection per partition,
never per row.  Keys are derived from the alert itself (player and window
end), so a retried write sets the same keys again instead of adding new
ones.

Two stores are provided: :class:`RedisStore` for a live Redis server (needs
the ``redis`` package on the executors; a client connection opens inside
each partition) and :class:`DirectoryStore`, which keeps set and delete
operations in a shared folder, written and read back with Spark.

This module is pickled by value, so executors can run the partition writer
of a client store without having the package installed.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Iterable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from playmetrics.sinks.batches import append_batch, compact_batches, read_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class DirectoryStore:
    """A key-value store kept as tables of operations under ``path`` (any file system).

    Every write appends its set and delete operations as a batch numbered by
    its time; the current value of a key is its latest operation unless that
    was a delete.  Writing goes through Spark's own file writer, so it needs
    no client on the executors.
    """

    OPS_SCHEMA = "key string, value string, op string, batch_id bigint"

    def __init__(self, path: str):
        self.path = path

    def write_frame(self, pairs: DataFrame) -> None:
        op = F.when(F.col("value").isNull(), F.lit("delete")).otherwise(F.lit("set"))
        append_batch(pairs.select("key", "value", op.alias("op")), self.path, None, time.time_ns() // 1000)

    def read(self, spark: SparkSession) -> DataFrame:
        """Current ``key, value`` pairs."""
        ops = read_batches(spark, self.path, self.OPS_SCHEMA)
        latest = ops.groupBy("key").agg(F.max_by(F.struct("op", "value"), "batch_id").alias("last"))
        return latest.where(F.col("last.op") == "set").select("key", F.col("last.value").alias("value"))

    def compact(self, spark: SparkSession) -> None:
        """Merges the files of earlier writes; every pair stays."""
        compact_batches(spark, self.path, self.OPS_SCHEMA)


class RedisStore:
    """A Redis server as the alert store (string keys and values)."""

    def __init__(self, host: str, port: int = 6379, db: int = 0, password: str | None = None):
        self.host, self.port, self.db, self.password = host, port, db, password

    def connect(self) -> "_RedisClient":
        try:
            import redis
        except ImportError as exc:
            raise ImportError("RedisStore needs the 'redis' package on every executor") from exc
        return _RedisClient(redis.Redis(host=self.host, port=self.port, db=self.db, password=self.password))


class _RedisClient:
    def __init__(self, conn):
        self._conn = conn
        self._pipe = conn.pipeline(transaction=False)

    def set(self, key: str, value: str) -> None:
        self._pipe.set(key, value)

    def delete(self, key: str) -> None:
        self._pipe.delete(key)

    def close(self) -> None:
        self._pipe.execute()
        self._conn.close()


def _apply(store, rows: Iterable[Row]) -> None:
    client = None
    try:
        for row in rows:
            if client is None:
                client = store.connect()
            if row["value"] is None:
                client.delete(row["key"])
            else:
                client.set(row["key"], row["value"])
    finally:
        if client is not None:
            client.close()


def write_key_values(pairs: DataFrame, store) -> None:
    """Sets every ``key, value`` pair (a null value deletes the key).

    A store that Spark can write itself (``write_frame``) takes the pairs as
    a DataFrame; any other store is written on the executors with one client
    connection per non-empty partition.
    """
    if hasattr(store, "write_frame"):
        store.write_frame(pairs.select("key", "value"))
        return

    def per_partition(rows: Iterator[Row]) -> None:
        _apply(store, rows)

    pairs.select("key", "value").foreachPartition(per_partition)
