"""Compare a Spark result with that of a DuckDB query over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from wearline.sources.schemas import TABLE_SCHEMAS


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.sql(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(conn.sql(sql))


def _requires_exact_match(field):
    """Return whether to compare a field exactly rather than with a rounding tolerance.

    Computed doubles may differ in their last digits, but ``dropout`` is a configured value and part of a key.
    """
    return field.name == "dropout" or not (
        pa.types.is_floating(field.type) or pa.types.is_list(field.type)
    )


def assert_same_rows(df, expected, rtol=1e-8, atol=1e-8):
    """Assert that schemas and rows match, ignoring row order and comparing floats within a tolerance."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    exact_cols = [
        field.name for field in expected.schema if _requires_exact_match(field)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols])
        for table in (actual, expected)
    )
    for name in expected.column_names:
        left = actual[name].combine_chunks()
        right = expected[name].combine_chunks()
        while pa.types.is_list(right.type):
            assert left.value_lengths() == right.value_lengths(), name
            left, right = left.flatten(), right.flatten()
        assert left.type == right.type, name
        if name in exact_cols:
            assert left.to_pylist() == right.to_pylist(), name
        else:
            assert left.is_null() == right.is_null(), name
            tolerance = max(rtol, 1e-6) if right.type == pa.float32() else rtol
            np.testing.assert_allclose(
                left.fill_null(0), right.fill_null(0), tolerance, atol, False, name
            )


def collect_rows_by_key(df, *key_cols):
    """Collect rows into a dict keyed by the given columns, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def read_report(folder, name):
    """Read a saved report with pandas, concatenating its part files in order."""
    path = Path(folder, name)
    if path.suffix != ".csv":
        return pd.read_parquet(path)
    parts = [
        pd.read_csv(part, float_precision="round_trip")
        for part in sorted(path.glob("*.csv"))
    ]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)
