"""Every job with reference SQL returns exactly the rows its SQL states."""

import os

import pytest

from dataward.plans.oracles import CHECKS
from rows import diff_summary, duck_rows, duck_views, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_dir):
    """The regular tables, then a small copy with nulls, repeated rows and repeated keys."""
    root = os.path.join(data_dir, request.param)
    return root, duck_views(root)


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_job_matches_reference_sql(spark, dataset, name):
    root, con = dataset
    job, sql = CHECKS[name]
    df = job(spark, root)
    cols, want = duck_rows(con, sql)
    assert df.columns == cols
    got = spark_rows(df)
    assert got == want, diff_summary(got, want)
