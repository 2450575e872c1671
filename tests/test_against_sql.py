"""Check that every job with a reference SQL query matches it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.comparing import assert_same_rows, run_sql
from wearline.cli import JOBS


def get_reference_sql(job):
    """Return the SQL constant named after the job from its sibling ``_sql`` module, or None if there is none."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


REFERENCE_SQL = {
    name: get_reference_sql(job) for name, job in JOBS.items() if get_reference_sql(job)
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, job, sample_dir, awkward_dir, empty_dir):
    def assert_matches_sql(data_dir):
        try:
            assert_same_rows(
                JOBS[job](spark, data_dir),
                run_sql(REFERENCE_SQL[job], data_dir),
                atol=1e-7,
            )
        except Exception as exc:
            exc.add_note(f"on the tables in {data_dir}")
            raise

    with ThreadPoolExecutor() as pool:
        list(pool.map(assert_matches_sql, [sample_dir, awkward_dir, empty_dir]))
