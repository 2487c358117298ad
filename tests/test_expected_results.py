"""Tests that compare each job with its reference SQL query, where one exists."""

from importlib.resources import files

import pytest

from starmill.cli import discover_jobs
from starmill.expected import load_expected_sql
from starmill.slices.queries import label_maturity, labels_by_horizon
from tests.support import assert_matches_duckdb


def get_job_package(job) -> str:
    return job.__module__.rpartition(".")[0]


JOBS_WITH_EXPECTED_SQL = [
    job
    for name, job in discover_jobs().items()
    if (files(get_job_package(job)) / "expected" / f"{name}.sql").is_file()
]
MART_JOBS = [
    job
    for job in JOBS_WITH_EXPECTED_SQL
    if get_job_package(job) in ("starmill.reports", "starmill.models")
]


@pytest.mark.parametrize("job", JOBS_WITH_EXPECTED_SQL)
@pytest.mark.parametrize("tables", ["sample_folder", "shop_folder"])
def test_job_matches_expected_sql(spark, request, tables, job):
    """Exercise the small-table plans with the sample dataset and the large-table plans with the shop dataset."""
    source_dir = request.getfixturevalue(tables)
    if tables == "shop_folder":
        request.getfixturevalue("no_broadcasts")
    assert_matches_duckdb(
        job(spark, source_dir),
        source_dir,
        load_expected_sql(get_job_package(job), job.__name__),
    )


@pytest.mark.parametrize("job", [*MART_JOBS, label_maturity, labels_by_horizon])
def test_report_from_warehouse_matches_expected_sql(spark, shop_folder, shop_star, job):
    assert_matches_duckdb(
        job(spark, shop_star.folder),
        shop_folder,
        load_expected_sql(get_job_package(job), job.__name__),
    )
