"""Check that every batch job with a reference SQL statement matches its result exactly, including edge-case rows."""

import pytest

from gatelag.__main__ import discover_jobs
from gatelag.models import sql as models_sql
from gatelag.plans import sql as plans_sql
from gatelag.reports import sql as reports_sql
from gatelag.sources import sql as sources_sql
from tests.comparing import assert_matches_sql

JOBS = discover_jobs()
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for name in JOBS
    for module in [sources_sql, plans_sql, reports_sql, models_sql]
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(spark, odd_dir, capsys, name):
    result = JOBS[name](spark, odd_dir)
    assert_matches_sql(result, SQL_STATEMENTS[name], odd_dir)

    result.explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan
        for node in [
            "CartesianProduct",
            "NestedLoop",
            "SinglePartition",
            "BatchEvalPython",
        ]
    )
