"""Schemas and loaders for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.partitioning import ensure_min_partitions

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``doc_id`` and ``text`` of every document, with enough partitions to use all cores."""
    return ensure_min_partitions(
        load(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )
