"""Each job with a SQL statement beside it returns the same rows as DuckDB."""

import importlib

import pytest

from roadflow.plans import job_sql, jobs_with_sql
from tests.compare import assert_same_rows

MODULES = ["roadflow.plans.enrichment", "roadflow.plans.reports", "roadflow.plans.quality",
           "roadflow.plans.legacy", "roadflow.plans.timeseries", "roadflow.plans.forecasting",
           "roadflow.plans.history"]


def _job(name):
    for m in MODULES:
        try:
            mod = importlib.import_module(m)
        except ModuleNotFoundError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", jobs_with_sql())
def test_matches_sql_small_scale(spark, sf_small, name):
    assert_same_rows(_job(name)(spark, sf_small), sf_small, job_sql(name))


@pytest.mark.parametrize("name", jobs_with_sql())
def test_matches_sql_odd_rows(spark, odd_dir, name):
    assert_same_rows(_job(name)(spark, odd_dir), odd_dir, job_sql(name))
