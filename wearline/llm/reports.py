"""Audit reports: each runs one operator over a full table in a data directory and summarizes its output as digests.

Reports are small enough to retain. Two runs agree on a document if and only if their report rows for it are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm import bpe, packing, vector_codes
from wearline.llm.filter_audit import DuplicateFilter, audit_filters
from wearline.llm.frames import skew_safe_left_join
from wearline.llm.line_dedup import drop_common_lines
from wearline.llm.repetition import evaluate_quality
from wearline.llm.sharding import assign_shards, shard_for_key
from wearline.llm.simhash import find_near_duplicates
from wearline.llm.substring_dedup import remove_repeated_passages
from wearline.llm.suffix_dedup import remove_repeated_bytes
from wearline.llm.tables import load, load_texts
from wearline.llm.text import null_to_empty, normalize_whitespace, extract_words
from wearline.partitioning import ensure_min_partitions
from wearline.storage import staged

# The vocabulary used to tokenize documents, and the end-of-document token ID used in packed sequences.
DOCUMENT_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 0


def _sha256(text: str | Column, alias: str) -> Column:
    return F.sha2(text, 256).alias(alias)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's length and repetition metrics, and whether it passes the quality rules."""
    base_cols = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return evaluate_quality(load_texts(spark, data_dir)).select(
        *base_cols, "kept", "n_covered_words", "longest_repeat"
    )


def common_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of boilerplate lines dropped per document, with a digest of the remaining text."""
    cleaned_df = drop_common_lines(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text", "kept_sha256")
    )


def near_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash, in hexadecimal, and the smallest ``doc_id`` among its near duplicates."""
    components_df = find_near_duplicates(load_texts(spark, data_dir))
    return components_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words removed per document as repeated passages, with a digest of the remaining words."""
    cleaned_df = remove_repeated_passages(load_texts(spark, data_dir))
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256(normalize_whitespace("text"), "kept_sha256"),
    )


def tokenization_report(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token IDs and decoded text."""
    vocabulary = bpe.Vocabulary.named(DOCUMENT_VOCABULARY, tokenizer_dir)
    return bpe.decode(
        bpe.encode(load_texts(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " "), "ids_sha256"),
        _sha256("decoded", "decoded_sha256"),
    )


def packing_report(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document chunk's position in the packed training sequences, with a checksum of its token IDs."""
    vocabulary = bpe.Vocabulary.named(DOCUMENT_VOCABULARY, tokenizer_dir)
    chunks_df = packing.tokenize_and_split(
        load_texts(spark, data_dir), vocabulary, END_OF_DOCUMENT
    )
    return packing.pack_sequences(
        chunks_df.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    )


def sharding_report(
    spark: SparkSession, data_dir: str, *, n_shards: int = 16
) -> DataFrame:
    """Report each document's shard, slot, size including a terminator, checksum, and shard under ``n_shards + 1``.

    ``law`` names the sharding strategy, which is always ``key``.
    """
    content = null_to_empty("text").cast("binary")
    manifest_df = load(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(manifest_df, n_shards).withColumn(
        "grown_shard", shard_for_key("doc_id", n_shards + 1)
    )


def vector_codes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each valid embedding's code and quantization error, its label's total error, and a codebook digest.

    Unlabeled embeddings form a single group. A total is null if it, or any error in it, overflows a bigint.
    """
    embeddings_df = load(spark, data_dir, "embeddings")
    codebooks = vector_codes.fit_codebooks(embeddings_df)
    encoded_df = staged(
        vector_codes.encode(embeddings_df, codebooks).select(
            "vec_id", "code", "error", "label"
        )
    )
    encoded_df = encoded_df.withColumn("label", F.struct("label"))
    totals_df = encoded_df.groupBy("label").agg(
        F.expr("if(count(error) = count(*), try_sum(error), NULL) AS label_error")
    )
    return skew_safe_left_join(encoded_df, totals_df, "label", salt_by="vec_id").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of repeated bytes and spans removed per document, with a digest of the remaining bytes."""
    return remove_repeated_bytes(load_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        _sha256("kept_bytes", "kept_sha256"),
    )


def filter_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-language removal counts at each step of all 120 permutations of five common filters.

    A document fails A if it has fewer than 100 words, B if under 80% of its words are distinct, C if over 10% of its
    characters are uppercase, D if it contains a markup symbol, and E if an earlier document has the same text.
    ``good_lost`` and ``toxic_lost`` count the removed documents labeled good and toxic, respectively.
    """
    text = null_to_empty("text")
    labels_df = load(spark, data_dir, "labels")
    filters = {
        "A": F.size(extract_words(text)) < 100,
        "B": 100.0 * F.size(F.array_distinct(extract_words(text)))
        < 80.0 * F.size(extract_words(text)),
        "C": 100.0 * F.regexp_count(text, F.lit("[A-Z]")) > 10.0 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
        "E": DuplicateFilter(text),
    }
    label_subsets = {
        "good": labels_df.filter("quality = 1"),
        "toxic": labels_df.filter("toxic = 1"),
    }
    docs = ensure_min_partitions(
        load(spark, data_dir, "documents").select("doc_id", "text", "lang"), "doc_id"
    )
    return audit_filters(docs, filters, part="lang", marks=label_subsets)
