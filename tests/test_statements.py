"""Every job with a reference SQL statement returns the same result as that statement."""

import pytest

from pricedesk.cli import JOBS
from pricedesk.plans.statements import get_statement, statement_texts
from tests.comparing import assert_same_table, run_sql, stated


@pytest.fixture(scope="module")
def results(spark, data_dir, side_by_side):
    return side_by_side(lambda name: JOBS[name](spark, data_dir).toArrow())


@pytest.mark.parametrize("name", [name for name in statement_texts() if name in JOBS])
def test_job_matches_reference_sql(results, data_dir, name):
    expected = stated(name, data_dir)
    assert expected.num_rows > 0
    assert_same_table(results[name].result(), expected)


def test_expanded_statement_runs_standalone(odd_dir):
    assert_same_table(
        run_sql(get_statement("wording_changes"), odd_dir),
        stated("wording_changes", odd_dir),
    )
