"""Deduplicate boilerplate lines that appear in many documents, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm.frames import wrap_row, document_join_key, unwrap_row
from wearline.llm.text import WHITESPACE, ascii_lower, null_to_empty
from wearline.partitioning import get_parallelism
from wearline.storage import checkpoint_dataframe


def drop_common_lines(
    docs: DataFrame, min_documents: int = 5, min_chars: int = 40
) -> DataFrame:
    """Remove common lines from ``text``, and add ``n_lines`` (the original line count) and ``n_dropped``.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line is common if it has at least
    ``min_chars`` code points and appears under at least ``min_documents`` distinct ``doc_id`` values. Only the document
    with the largest ``doc_id`` retains it, with all of its occurrences. A null or empty text is one empty line.
    Duplicate rows count once. Rows with a null ``doc_id`` do not count toward the threshold, but still have common
    lines removed.

    Lines are shuffled as 128-bit hashes. Each text is shuffled once, to join it with the line positions to drop.
    """
    lines = checkpoint_dataframe(_hash_lines(docs, min_chars))
    # Pre-aggregate document counts by salt so that no single task processes every copy of a frequent line.
    line_window = Window.partitionBy("line_hash")
    common_lines = (
        lines.groupBy("line_hash", "salt")
        .agg(
            F.count_distinct("document.doc_id").alias("n_documents"),
            F.max("document.doc_id").alias("keeper"),
        )
        .withColumns(
            {
                "n_documents": F.sum("n_documents").over(line_window),
                "keeper": F.max("keeper").over(line_window),
            }
        )
        .filter(F.col("n_documents") >= min_documents)
    )
    positions_to_drop = (
        lines.join(common_lines, ["line_hash", "salt"])
        .filter("document.doc_id IS DISTINCT FROM keeper")
        .groupBy("document")
        .agg(F.collect_set("position").alias("dropped"))
    )
    joined = wrap_row(docs, document=document_join_key()).join(
        positions_to_drop, "document", "left"
    )
    return unwrap_row(_reassemble_text(joined), "text", "n_lines", "n_dropped")


def _split_lines(text_col: str) -> Column:
    return F.split(null_to_empty(text_col), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    trimmed_lines = F.transform(
        _split_lines("text"), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )
    line_hash = F.unhex(F.md5(ascii_lower(F.col("line"))))
    doc_hash = F.xxhash64(
        "document.doc_id",
        F.when(F.isnull("document.doc_id"), F.col("document.text_hash")),
    )
    salt = F.pmod(doc_hash, F.lit(get_parallelism(docs.sparkSession)))
    return (
        docs.select(document_join_key().alias("document"), "text")
        .select("document", F.posexplode(trimmed_lines).alias("position", "line"))
        .filter(F.length("line") >= min_chars)
        .select(
            "document", "position", salt.alias("salt"), line_hash.alias("line_hash")
        )
    )


def _reassemble_text(df: DataFrame) -> DataFrame:
    retained_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), position -> lines[position])"
    )
    return df.withColumn("lines", _split_lines("row.text")).select(
        "row",
        F.when(F.isnull("dropped"), null_to_empty("row.text"))
        .otherwise(F.array_join(retained_lines, "\n"))
        .alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )
