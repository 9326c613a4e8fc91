"""Test that jobs that salt keys, number rows, iterate or write tolerate repeated executor loss."""

import pytest

from playlytics.reports import QUERIES
from tests.support import assert_results_equal, collect_sorted_rows, run_sql


@pytest.mark.parametrize(
    "name",
    [
        "load_catch_up",
        "stream_user_profile_upsert",
        "stage_compaction",
        "user_level_history",
        "linked_accounts",
    ],
)
def test_result_matches_expected_sql_despite_executor_loss(
    spark, hostile, losing_executors, name
):
    assert_results_equal(
        QUERIES[name](spark, hostile), run_sql(hostile, f"SELECT * FROM {name}")
    )


def test_pagerank_scores_sum_to_one_despite_executor_loss(
    spark, usual, losing_executors
):
    scores = collect_sorted_rows(QUERIES["song_pagerank"](spark, usual), "score")
    assert sum(score for (score,) in scores) == pytest.approx(1, rel=1e-12)
