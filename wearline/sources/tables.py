"""Shared input loaders for all jobs: read a table by name from Parquet or from delivered text files."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.sources.lines import parse_valid_keys, convert_lines_to_telemetry
from wearline.sources.schemas import TABLE_SCHEMAS
from wearline.sources.text_files import read_lines, read_truth_files
from wearline.sources.truth import keyed_truth
from wearline.storage import (
    fingerprint,
    get_shared_folder,
    create_local_dataframe,
    staged,
)

log = logging.getLogger(__name__)

_BYTES_PER_BATCH = 256 * 2**30


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its fixed schema.

    If the table is missing, telemetry and ground truth fall back to the text files in ``data_dir``. In that case
    ``data_dir`` may also be a glob that selects a subset of a folder's files.
    """
    readers = [lambda spark, path: read_parquet(spark, f"{path}/{name}.parquet", name)]
    if name in _TEXT_LOADERS:
        readers.append(_TEXT_LOADERS[name])
    for reader in readers:
        try:
            return reader(spark, data_dir)
        except FileNotFoundError:
            continue
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    fallback_hint = (
        " nor the text files that it is made from" if name in _TEXT_LOADERS else ""
    )
    raise FileNotFoundError(
        f"Input {name} is absent: {data_dir} holds no {name}.parquet{fallback_hint}."
    )


def load_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an optional input with :func:`load`, returning an empty DataFrame if it is missing."""
    try:
        return load(spark, data_dir, name)
    except FileNotFoundError as error:
        log.warning("%s Going on without it.", error)
        return create_local_dataframe(spark, [], TABLE_SCHEMAS[name])


def load_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load telemetry for failed engines as ``train`` and for in-service engines as ``test``."""
    return {
        dataset: load(spark, data_dir, f"{dataset}_cycles")
        for dataset in ("train", "test")
    }


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` with the schema of table ``name``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def load_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream that picks up files added to the folder.

    A backlog is processed in bounded micro-batches, which limits the work lost to an interruption.
    """
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _BYTES_PER_BATCH}
    )
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(**limit)
    # The file source rejects a plain path to a single file, but accepts a glob matching either a file or a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the modification time, path and size of each file :func:`load` reads for a table, without opening any."""
    try:
        files = spark.read.load(f"{data_dir}/{name}.parquet", "binaryFile")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        files = spark.read.load(data_dir, "binaryFile", pathGlobFilter="*.txt*")
    return files.selectExpr(
        "unix_millis(modificationTime) AS modified", "path", "length"
    )


def resolve_job_state_folder(
    spark: SparkSession,
    job_name: str,
    stream_files: DataFrame | None,
    *static_inputs: DataFrame,
) -> str:
    """Return the job's state folder under the shared folder, keyed by its inputs so that reruns can resume.

    ``stream_files`` lists the files of a streamed table. Appending files keeps the same folder, while replacing the
    table yields a new one. Any change to ``static_inputs`` (tables or file listings) also yields a new folder.
    """
    oldest_file = (
        None
        if stream_files is None
        else stream_files.selectExpr("min(struct(*))").first()[0]
    )
    return f"{get_shared_folder(spark)}/wearline/{job_name}/{fingerprint(oldest_file, *static_inputs)}"


def _load_telemetry_from_text(
    spark: SparkSession, path: str, kinds: tuple[str, ...]
) -> DataFrame:
    """Parse telemetry text files and stage the result in the shared folder, since most jobs scan it repeatedly."""
    lines = read_lines(spark, path, kinds)
    _require_unique_engine_ids(parse_valid_keys(lines.filter("file_kind <> 'patch'")))
    return staged(convert_lines_to_telemetry(lines))


def _load_truth_from_text(spark: SparkSession, path: str) -> DataFrame:
    truth_df = keyed_truth(
        read_truth_files(spark, path, required=True), read_lines(spark, path, ("test",))
    )
    rejected_row = truth_df.filter("status <> 'ok'").first()
    if rejected_row:
        raise ValueError(
            f"The truth file of delivery {rejected_row.delivery_id} is refused: {rejected_row.status}."
        )
    _require_unique_engine_ids(truth_df)
    return truth_df.select("engine_id", "true_rul")


def _require_unique_engine_ids(df: DataFrame) -> None:
    """Raise if an engine ID appears in more than one delivery.

    Telemetry and ground truth identify engines by ID alone, so a reused ID would merge two different engines.
    """
    id_ranges = df.groupBy("engine_id").agg(
        F.expr("min(delivery_id) AS one"), F.expr("max(delivery_id) AS other")
    )
    if conflict := id_ranges.filter("one < other").orderBy("engine_id").first():
        raise ValueError(
            f"Deliveries {conflict.one} and {conflict.other} both bring an engine {conflict.engine_id}. Read one delivery at a "
            "time with a glob, or renumber the engines; restated cycles belong in patch files."
        )


_TEXT_LOADERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "telemetry_lines": read_lines,
    "delivered_rul": read_truth_files,
    "train_cycles": partial(_load_telemetry_from_text, kinds=("train", "patch")),
    "test_cycles": partial(_load_telemetry_from_text, kinds=("test",)),
    "engine_truth": _load_truth_from_text,
}
