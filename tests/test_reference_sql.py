"""Every job with reference SQL returns exactly what its SQL returns."""

import pytest

from compare import diff, duck
from creditlake.plans import jobs
from creditlake.plans.sql import available, query_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    got = getattr(jobs, name)(spark, root).collect()
    want = duck(root).execute(query_sql(name)).fetchall()
    assert diff(got, want) == []
