"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the last
preserves its input schema. Nulls, duplicate rows and empty tables are handled as documented by each operator in
``wearline.llm``; a document whose lines or words are all removed is retained with empty text.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm import packing
from wearline.llm.bpe import Vocabulary
from wearline.llm.frames import unwrap_row
from wearline.llm.line_dedup import drop_common_lines
from wearline.llm.repetition import filter_by_quality
from wearline.llm.reports import DOCUMENT_VOCABULARY, END_OF_DOCUMENT
from wearline.llm.simhash import LshConfig, drop_near_duplicates
from wearline.llm.substring_dedup import remove_repeated_passages
from wearline.llm.tables import load
from wearline.partitioning import ensure_min_partitions
from wearline.sources.tables import list_table_files
from wearline.storage import Folder, fingerprint, resolve_output_folder, load_or_compute


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply the operator to ``text`` and recompute ``n_chars``, leaving all other columns unchanged."""
    passthrough = F.struct("*").withField("text", F.lit(""))
    cleaned = operator(docs.select("doc_id", "text", passthrough.alias("others")))
    with_lengths = cleaned.select(
        F.col("others").alias("row"),
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
    )
    return unwrap_row(with_lengths, "text", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short or repetitive documents, including those with null or empty text."""
    return filter_by_quality(ensure_min_partitions(docs, "doc_id"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping each only in the last of those documents."""
    return _apply_text_operator(docs, drop_common_lines)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of SimHash fingerprints linked by a Hamming distance of at most 2."""
    return drop_near_duplicates(
        ensure_min_partitions(docs, "doc_id"),
        shingle_words=3,
        grids=LshConfig(max_distance=2),
    )


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every remaining passage of 35 or more words that occurs more than once."""
    return _apply_text_operator(
        ensure_min_partitions(docs, "doc_id"), remove_repeated_passages
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its tokens, checksum and position in a 2,048-token sequence."""
    texts = ensure_min_partitions(docs.select("doc_id", "text"), "doc_id")
    packed = packing.pack_sequences(
        packing.tokenize_and_split(
            texts, Vocabulary.named(DOCUMENT_VOCABULARY), END_OF_DOCUMENT
        )
    )
    checksum = F.crc32("tokens").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "tokens",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to Parquet as the next stage's input.

    Results are written to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Passing
    the ``output_dir`` of an interrupted run resumes after its last completed stage. A directory created from
    different input files or by a different version is rejected.
    """
    folder = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    docs = load(spark, sf_dir, "documents")
    Folder(spark, folder).claim(
        "documents", fingerprint(list_table_files(spark, sf_dir, "documents"))
    )
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, folder, f"{name}.parquet", partial(stage, spark, docs, sf_dir)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="folder for each stage's result")
    given = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(),
        given.data_dir,
        given.output_dir,
    )
