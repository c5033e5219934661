"""Every job that has an SQL restatement returns the same rows as DuckDB does
on the test tables, including the table copy with nulls and repeated keys."""

import pytest

from parcelstat.plans import (check_jobs, exploration_jobs, followup_jobs, model_jobs, profiling,
                              question_jobs, stream_jobs)
from parcelstat.plans.sql import load_sql, sql_names

from compare import assert_same

JOB_MODULES = [question_jobs, model_jobs, check_jobs, exploration_jobs, followup_jobs, profiling,
               stream_jobs]


def job_for(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


NAMES = [n for n in sql_names() if not n.startswith("q")]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf001, odd, name):
    job = job_for(name)
    for data_dir in (sf001, odd):
        assert_same(job(spark, data_dir), data_dir, load_sql(name))
