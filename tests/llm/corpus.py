"""Synthetic test documents and helpers for running operators on them."""

import hashlib
import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from wearline.llm.tables import TABLES
from wearline.storage import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\twords\n",
    "no\u00a0break\u2003here \x1c\x85 nor\x00there",
    "ÀÉÎ Straße İstanbul ΟΔΟΣ 漢字 🙂 e\u0301",
    "a a a a a a a a a a a a",
    "#*$%&|<> line\n#*$%&|<> line\n\n\n #*$%&|<> line",
]


def split_into_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return text.encode().lower().decode()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(seed, n_words, n_distinct=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(n_distinct)}" for _ in range(n_words))


def documents(spark, rows, partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(partitions)


def with_conflicting_columns(docs, *names):
    """Add columns that collide with an operator's intermediate columns, plus one whose name needs quoting."""
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in ("row", "document", "a.b", *names))
    )


def assert_input_columns_preserved(result, *names):
    assert {
        row[name]
        for row in result.collect()
        for name in ("row", "document", "a.b", *names)
    } == {"mine"}


def read_document_texts(data_dir):
    table = pq.read_table(Path(data_dir, "documents.parquet"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.sql(f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'")
        return pa.table(conn.sql(sql))


def get_executed_plan(df):
    """Return the current physical plan as a string, excluding the AQE initial plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
