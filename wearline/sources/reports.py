"""Write a job's result tables to its output folder."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wearline.storage import resolve_output_folder

log = logging.getLogger(__name__)

_CONCURRENT_WRITES = 6

# RFC 4180 quoting, with whitespace preserved.
_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV report. Unquoted empty fields become null and quoted empty fields become empty strings."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_FORMAT, multiLine=True, nullValue="\0")
        .csv(path)
    )


class ReportWriter:
    """Writes named reports to one folder. Reusing a name overwrites only that report.

    Each method reads back the data it wrote, so downstream steps use the files instead of recomputing the result.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, job_name: str):
        self.spark = spark
        self.folder = resolve_output_folder(spark, output_dir, job_name)

    def table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``<name>.parquet``."""
        path = self._announce(f"{name}.parquet")
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(path, partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``<name>.csv`` with a header. Doubles are written at full precision."""
        path = self._announce(f"{name}.csv")
        df.write.mode("overwrite").options(**_CSV_FORMAT).csv(path)
        return read_csv(self.spark, path, df.schema)

    def write_all(
        self,
        *,
        csv: Mapping[str, DataFrame] | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ) -> dict[str, DataFrame]:
        """Write independent reports as concurrent Spark jobs, so small writes do not block each other."""
        with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(write_fn), name, df
                )
                for write_fn, reports in ((self.table, tables), (self.csv, csv))
                for name, df in (reports or {}).items()
            }
            return {name: future.result() for name, future in futures.items()}

    def _announce(self, name: str) -> str:
        path = f"{self.folder}/{name}"
        log.info("Writing %s", path)
        return path
