"""Upserts on plain Parquet, for clusters without a transactional table format."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wearline.partitioning import get_parallelism, get_top_n_per_group
from wearline.storage import Folder, create_local_dataframe

_MAX_BUCKETS = 1_024

# Data folders per bucket: a base snapshot followed by the deltas that override it, oldest first.
Manifest = list[list[str]]


class KeyedTable:
    """A merge-on-read table with one row per key, hash-bucketed on the key column ``bucket_by``.

    Each commit writes a delta and then publishes a manifest of every bucket's folders, so an interrupted commit leaves
    the table readable. Versions that are already committed are skipped, which makes replays idempotent. A bucket is
    compacted once it has ``compact_every`` deltas, and buckets can be read independently. The first commit fixes the
    bucket count at one per shuffle partition, up to 1,024. Concurrent writers are not supported, and the column name
    ``bucket`` is reserved.

    The latest write for a key wins, unless ``ranked_by`` is set, in which case the row with the highest values in
    those columns is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        bucket_by: str | None = None,
        compact_every: int = 16,
        ranked_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self.compact_every = compact_every
        self._folder = Folder(spark, path)
        self._bucket_by = bucket_by
        self._ranked_by = ranked_by
        self.n_buckets = len(self._manifest()) or (
            min(get_parallelism(spark), _MAX_BUCKETS) if bucket_by else 1
        )
        self._replaced: dict[int, list[str]] = {}

    def bucket(self) -> Column:
        """Return the expression that computes a row's ``bucket``."""
        return F.expr(
            f"int(pmod(xxhash64({self._bucket_by or 0}), {self.n_buckets})) AS bucket"
        )

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the distinct buckets that the keys in ``df`` hash to."""
        return [bucket for (bucket,) in df.select(self.bucket()).distinct().collect()]

    def by_writer(self, df: DataFrame, piece: str) -> DataFrame:
        """Add a ``writer`` partition ID and repartition on it, so each task writes to only a few buckets.

        Adaptive query execution normally colocates a bucket's rows, but it is disabled in stateful micro-batches, where
        every task would write a file to every bucket. ``piece`` is a SQL expression that numbers the chunks of a large
        ``bucket_by`` group; the chunks are assigned to consecutive partitions.
        """
        n_writers = self.n_buckets * math.ceil(
            get_parallelism(self.spark) / self.n_buckets
        )
        writer_id = F.expr(
            f"int(pmod(pmod(xxhash64({self._bucket_by or 0}), {n_writers}) + ({piece}), {n_writers}))"
        )
        return df.withColumn("writer", writer_id).repartitionById(n_writers, "writer")

    def next_version(self) -> int:
        """Return the last committed version plus one, or 0 if the table does not exist yet."""
        return max(
            (
                int(name.removesuffix(".json")) + 1
                for name in self._folder.names("[0-9]*.json")
            ),
            default=0,
        )

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to ``buckets``."""
        return self._merged(
            self._manifest(), range(self.n_buckets) if buckets is None else buckets
        )

    def upsert(self, updates_df: DataFrame, version: int) -> None:
        """Insert or replace rows by key as commit ``version``. Keys in ``updates_df`` must be unique."""
        last_version = self.next_version() - 1
        if version <= last_version:
            return
        manifest = self._manifest() or [[] for _ in range(self.n_buckets)]
        name, updated_buckets = self._write(updates_df, version)
        for bucket in updated_buckets:
            manifest[bucket].append(name)

        # Retain compacted folders until the next compaction, because readers may still be scanning them.
        expired = set()
        if buckets_to_compact := [
            bucket
            for bucket in updated_buckets
            if len(manifest[bucket]) > self.compact_every
        ]:
            name, _ = self._write(self._merged(manifest, buckets_to_compact), version)
            for bucket in buckets_to_compact:
                expired.update(self._replaced.get(bucket, ()))
                self._replaced[bucket], manifest[bucket] = manifest[bucket], [name]
        self._folder.write_bytes(
            _format_manifest_name(version), json.dumps(manifest).encode()
        )
        for name in (
            _format_manifest_name(last_version - 1),
            *expired.difference(*manifest, *self._replaced.values()),
        ):
            self._folder.discard(name)

    def _manifest(self) -> Manifest:
        version = self.next_version() - 1
        return (
            json.loads(self._folder.read_bytes(_format_manifest_name(version)))
            if version >= 0
            else []
        )

    def _write(self, df: DataFrame, version: int) -> tuple[str, list[int]]:
        """Write a new data folder and return its name and the buckets it contains."""
        name = f"{version:012d}-{uuid.uuid4().hex}"
        df = df.to(StructType.fromDDL(self.schema))
        bucketed = df.select("*", self.bucket())
        self._folder.write_once(
            name,
            bucketed.hint("rebalance", "bucket") if self._bucket_by else bucketed,
            "bucket",
        )
        return name, [
            int(partition.removeprefix("bucket="))
            for partition in self._folder.names(f"{name}/bucket=*")
        ]

    def _merged(self, manifest: Manifest, buckets: Sequence[int]) -> DataFrame:
        def get_paths(span: slice) -> list[str]:
            return [
                self._folder / f"{name}/bucket={bucket}"
                for bucket in buckets
                for name in manifest[bucket][span]
            ]

        def scan(paths: list[str]) -> DataFrame:
            return (
                self.spark.read.schema(self.schema)
                .parquet(*paths)
                .selectExpr("*", "_metadata.file_path AS _file")
            )

        if not manifest or not (snapshot_paths := get_paths(slice(1))):
            return create_local_dataframe(self.spark, [], self.schema)
        df = scan(snapshot_paths)
        if delta_paths := get_paths(slice(1, None)):
            deltas = scan(delta_paths)
            if self._ranked_by:
                candidates = df.join(deltas, self.keys, "left_semi").unionByName(deltas)
                latest_df = get_top_n_per_group(candidates, self.keys, self._ranked_by)
            else:
                latest_df = (
                    get_top_n_per_group(deltas, self.keys, ["_file"])
                    if get_paths(slice(2, None))
                    else deltas
                )
            df = df.join(deltas, self.keys, "left_anti").unionByName(latest_df)
        return df.select(*StructType.fromDDL(self.schema).names)


def _format_manifest_name(version: int) -> str:
    return f"{version:012d}.json"
