"""Helpers for the cluster's shared folder, and file system operations that Spark's readers and writers lack."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearline import __version__


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset.

    It then gets a temporary folder of its own, from which no later session resumes.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="wearline-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if set, otherwise a unique path for this run under the shared folder."""
    return (
        output_dir
        or f"{get_shared_folder(spark)}/wearline/{job_name}/{uuid.uuid4().hex}"
    )


def get_progress_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return the folder where long-running fits save progress. Unlike the default output folder, runs share it."""
    return f"{output_dir or get_shared_folder(spark) + '/wearline'}/progress"


def fingerprint(*inputs: object) -> str:
    """Hash the library version and the given settings and DataFrame contents, for use as a folder name."""
    summaries = [
        (
            tuple(
                value.selectExpr(
                    "count(*)", "sum(CAST(xxhash64(*) AS decimal(28)))"
                ).first()
            )
            if isinstance(value, DataFrame)
            else value
        )
        for value in inputs
    ]
    return hashlib.sha256(repr([__version__, *summaries]).encode()).hexdigest()[:32]


def load_or_compute(
    spark: SparkSession, folder: str, name: str, compute_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Read table ``name`` from ``folder``, computing and writing it first if it does not exist."""
    store = Folder(spark, folder)
    if not store.has(name):
        store.write_once(name, compute_fn())
    return spark.read.parquet(store / name)


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder, so it is computed once and survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def staged(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet in the shared folder and read it back.

    Prefer this to :func:`checkpoint_dataframe` for wide rows, where downstream steps benefit from column pruning.
    """
    path = resolve_output_folder(frame.sparkSession, None, "staged")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or a learning curve, that can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct).coalesce(1)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


class Folder:
    """A folder on any Hadoop-compatible file system.

    Each instance tracks the entries it created and only ever deletes those.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._created: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _entry(self, name: str):
        return self._hadoop_path(self / name)

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob."""
        statuses = self._files.globStatus(self._entry(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def read_bytes(self, name: str) -> bytes:
        with closing(self._files.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file atomically."""
        with self._publishing(name) as tmp_path, closing(
            self._files.create(self._hadoop_path(tmp_path))
        ) as stream:
            stream.write(content)

    def claim(self, input_name: str, input_fingerprint: str) -> None:
        """Record an input's fingerprint on first use, and raise if the folder was built with a different one."""
        marker_name = f"_made-from-{input_name}"
        if not self.has(marker_name):
            self.write_bytes(marker_name, input_fingerprint.encode())
        if self.read_bytes(marker_name).decode() != input_fingerprint:
            raise ValueError(
                f"{self.path} was made from other {input_name}, or by another version. Use a new folder."
            )

    def write_once(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Write a Parquet folder atomically, unless it already exists."""
        if not self.has(name):
            with self._publishing(name) as tmp_path:
                df.write.parquet(tmp_path, partitionBy=partition_by)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` with :meth:`write_once` and read the stored table back."""
        self.write_once(name, df)
        return self.spark.read.schema(df.schema).parquet(self / name)

    @contextmanager
    def _publishing(self, name: str) -> Iterator[str]:
        """Yield a hidden temporary path to write to, then rename it to ``name``.

        If another run has published ``name`` in the meantime, its output is kept.
        """
        tmp_name = f"_draft-{uuid.uuid4().hex}"
        self._created.add(tmp_name)
        try:
            yield self / tmp_name
            if not self.has(name):
                if not self._files.rename(self._entry(tmp_name), self._entry(name)):
                    raise OSError(f"Could not publish {self / name}.")
                self._created.add(name)
        finally:
            self.discard(tmp_name)

    def discard(self, name: str) -> None:
        """Delete ``name`` if this instance created it; otherwise do nothing."""
        if name in self._created:
            self._created.remove(name)
            self._files.delete(self._entry(name), True)
