"""Sorted sets of (member, score), as kept by Redis.

``publish_scores`` reduces the rows to one score per member first (the last
write of a member replaces its score, so only one value per member can
survive), then writes each partition in pipelined batches.

Two targets share the interface: a Redis server through the ``redis`` client
(used when the package is installed; one connection per task, ``ZADD`` in
pipelines), or a folder of Parquet files holding one sorted set per key,
which is what the tests use.
"""

from __future__ import annotations

import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SET_SCHEMA = "member STRING, score DOUBLE"


def one_score_per_member(df: DataFrame, member: str = "member", score: str = "score") -> DataFrame:
    """One row per member; when a member repeats, its greatest score is kept."""
    return df.groupBy(F.col(member).alias("member")).agg(F.max(F.col(score).cast("double")).alias("score"))


class FileSortedSets:
    """Sorted sets stored as ``<root>/<key>/v<n>/`` Parquet folders of (member, score).

    Every publish writes a complete new version folder of the set and never
    modifies or deletes an earlier one; readers use the newest version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _subdirs(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())

    def _versions(self, key: str) -> list[int]:
        return sorted(int(n[1:]) for n in self._subdirs(f"{self.root}/{key}") if n[:1] == "v" and n[1:].isdigit())

    def publish(self, df: DataFrame, key: str) -> None:
        """Write the set ``key``: existing members' scores are replaced, others added."""
        incoming = one_score_per_member(df).where(F.col("member").isNotNull())
        versions = self._versions(key)
        if versions:
            old = self.spark.read.schema(SET_SCHEMA).parquet(f"{self.root}/{key}/v{versions[-1]}")
            incoming = old.join(incoming.select("member"), "member", "left_anti").unionByName(incoming)
        nxt = (versions[-1] + 1) if versions else 1
        incoming.write.mode("errorifexists").parquet(f"{self.root}/{key}/v{nxt}")

    def keys(self, pattern: str = "*") -> list[str]:
        return [k for k in self._subdirs(self.root) if fnmatch.fnmatchcase(k, pattern) and self._versions(k)]

    def read(self, pattern: str = "*") -> DataFrame:
        """(member, score) from every set whose key matches the glob ``pattern``."""
        paths = [f"{self.root}/{k}/v{self._versions(k)[-1]}" for k in self.keys(pattern)]
        if not paths:
            return self.spark.createDataFrame([], SET_SCHEMA)
        return self.spark.read.schema(SET_SCHEMA).parquet(*paths)


def publish_to_redis(df: DataFrame, key: str, host: str, port: int = 6379, batch: int = 1000, **client_args) -> None:
    """``ZADD key score member`` for every row, pipelined per task (needs ``redis``)."""

    def write_partition(rows):
        import redis

        client = redis.Redis(host=host, port=port, **client_args)
        pipe = client.pipeline(transaction=False)
        n = 0
        for r in rows:
            pipe.zadd(key, {r["member"]: float(r["score"])})
            n += 1
            if n % batch == 0:
                pipe.execute()
        pipe.execute()

    one_score_per_member(df).where(F.col("member").isNotNull()).foreachPartition(write_partition)


def group_keys(keys: list[str], groups: int) -> list[list[str]]:
    """Split set keys into at most ``groups`` lists of near-equal length, in key order."""
    keys = sorted(keys)
    groups = max(1, min(groups, len(keys)))
    size, extra = divmod(len(keys), groups)
    out, start = [], 0
    for i in range(groups):
        end = start + size + (1 if i < extra else 0)
        if end > start:
            out.append(keys[start:end])
        start = end
    return out


def register_redis_reader(spark: SparkSession) -> None:
    """Register the ``redis_sorted_sets`` data source (needs the ``redis`` package on workers).

    ``spark.read.format("redis_sorted_sets").option("host", h).option("pattern", "member_*").load()``
    returns (member, score) of every sorted set whose key matches the glob;
    the keys are listed once and split over ``partitions`` input partitions
    (option, default 8), each read with ``ZSCAN`` by one task.
    """
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    class _Reader(DataSourceReader):
        def __init__(self, options):
            self.options = dict(options)

        def _client(self):
            import redis

            return redis.Redis(host=self.options.get("host", "localhost"), port=int(self.options.get("port", 6379)))

        def partitions(self):
            keys = [k.decode("utf-8") for k in self._client().scan_iter(match=self.options.get("pattern", "*"))]
            chunks = group_keys(keys, int(self.options.get("partitions", 8)))
            return [InputPartition(chunk) for chunk in chunks] or [InputPartition([])]

        def read(self, partition):
            client = self._client()
            for key in partition.value:
                for member, score in client.zscan_iter(key):
                    yield (member.decode("utf-8"), float(score))

    class RedisSortedSets(DataSource):
        @classmethod
        def name(cls):
            return "redis_sorted_sets"

        def schema(self):
            return SET_SCHEMA

        def reader(self, schema):
            return _Reader(self.options)

    spark.dataSource.register(RedisSortedSets)
