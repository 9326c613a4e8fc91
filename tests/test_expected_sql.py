"""Compare every query that has reference SQL with the result of running that SQL in DuckDB."""

import pytest

from playlytics.expected_sql import has_expected_sql
from playlytics.reports import QUERIES
from playlytics.session import run_concurrently
from tests.support import assert_results_equal, get_physical_plan, run_sql


@pytest.fixture(scope="module")
def sessions(spark, usual, hostile, empty):
    """Create one session per dataset, isolating temp views so checks can run concurrently."""
    return {data_dir: spark.newSession() for data_dir in (usual, hostile, empty)}


@pytest.mark.parametrize("name", list(filter(has_expected_sql, QUERIES)))
def test_query_matches_expected_sql_on_each_dataset(spark, sessions, name):
    def check_dataset(data_dir: str) -> None:
        try:
            result_df = QUERIES[name](sessions[data_dir], data_dir)
            assert_results_equal(result_df, run_sql(data_dir, f"SELECT * FROM {name}"))
            assert "CartesianProduct" not in get_physical_plan(result_df)
            assert "BroadcastNestedLoopJoin" not in get_physical_plan(result_df)
        except Exception as exc:
            exc.add_note(f"on the dataset {data_dir}")
            raise

    run_concurrently(spark, check_dataset, sessions)
