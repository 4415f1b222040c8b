"""Check each job that has a reference SQL query against that query on the sample tables."""

import pytest

from pricemill import crosscheck
from pricemill.jobs import JOBS
from pricemill.operators.ordered import MIN_BUCKET_ROWS_SETTING
from tests.support import assert_same_records, settings, run_reference_query


@pytest.fixture(scope="module")
def data_dir(spark, sample_dir):
    """Yield the sample directory with a bucket size that splits only some of its sequences."""
    with settings(spark, {MIN_BUCKET_ROWS_SETTING: "500"}):
        yield sample_dir


@pytest.mark.parametrize("name", list(filter(crosscheck.covers, JOBS)))
def test_job_matches_reference_sql(result_of, data_dir, name):
    expected = run_reference_query(data_dir, name)
    assert expected
    assert_same_records(result_of(name), expected)
