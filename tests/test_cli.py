"""End-to-end CLI tests, from raw message ingestion to reports."""

import re
from pathlib import Path

import pytest

from playlytics.cli import main
from playlytics.reports import QUERIES
from playlytics.sources.dataset import Dataset
from playlytics.sources.stage import Stage
from playlytics.topics import PAGE_VIEWS
from tests.support import (
    assert_results_equal,
    get_file_mtimes,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda *args: main([*map(str, args), "--root", str(tmp_path)], spark)


@pytest.mark.parametrize(
    ("words", "complaint"),
    [
        (["load", "listen_events"], "required: day"),
        (["load", "songs", "01.03.2024"], "unknown topic"),
        (["load", "listen_events", "2024-03-01"], "dd.mm.yyyy"),
        (["ingest"], "--brokers --replay --json-lines is required"),
        (["query", "nothing"], "invalid choice"),
    ],
)
def test_rejects_invalid_arguments(run, capsys, words, complaint):
    with pytest.raises(SystemExit, match="2"):
        run(*words)
    assert complaint in capsys.readouterr().err


def test_commands_load_raw_messages_into_marts(spark, run, usual, tmp_path, capsys):
    run("create-tables")
    run("ingest", "--replay", usual, "--drain")
    run("load", "listen_events", "30.03.2024")
    run("load-daily", "--run-date", "01.04.2024")
    run("catch-up", "listen_events", "02.04.2024", "05.04.2024")
    run("reload-late", "listen_events", "30.03.2024", "05.04.2024")
    run("sql", "SELECT * FROM music_dm.v_top_songs", "--output", tmp_path / "by_sql")
    run("query", "mart_top_songs", "--output", tmp_path / "by_name")
    expected = run_sql(usual, "SELECT * FROM topics_to_marts")
    for output in ("by_sql", "by_name"):
        assert_results_equal(spark.read.parquet(str(tmp_path / output)), expected)

    run("query", "high_water_marks")
    assert "|auth_events     |2024-03-31|" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="with themselves"):
        run("create-tables", "--replace-with", tmp_path)
    run("create-tables", "--replace")
    assert spark.table("music_dm.v_top_songs").isEmpty()


def test_queries_exclude_closed_accounts_after_erasure(spark, run, large, tmp_path):
    run("ingest", "--replay", large, "--drain", "--topic", "page_view_events")
    mtimes_after_ingest = get_file_mtimes(tmp_path, "data/**/*")
    run("compact", "page_view_events", "01.01.1970", "01.04.2024")
    run("erase-closed-accounts")
    retained_rows_sql = """
        SELECT * FROM ingest_page_views v WHERE NOT EXISTS (
            SELECT 1 FROM ingest_page_views c
            WHERE c.userId = v.userId AND c.page = 'Close Account'
        )
    """
    assert_results_equal(
        Dataset(spark, str(tmp_path)).staged(PAGE_VIEWS),
        run_sql(large, retained_rows_sql),
    )
    assert not Stage(spark, str(tmp_path / "stage")).closed_accounts().read().isEmpty()
    assert get_file_mtimes(tmp_path, "data/**/*") == mtimes_after_ingest
    daily_counts = collect_sorted_rows(
        QUERIES["stage_compaction"](spark, str(tmp_path)), "row_count"
    )
    assert sum(row_count for (row_count,) in daily_counts) == len(
        run_sql(large, retained_rows_sql)
    )


def test_persists_storage_format_and_warns_about_in_memory_catalog(
    run, usual, tmp_path, caplog
):
    run(
        "create-tables",
        "--format",
        "orc",
        "--core-database",
        "in_orc",
        "--replace-with",
        usual,
    )
    assert "catalog is in memory" in caplog.text
    run(
        "migrate", tmp_path / "moved", "--format", "parquet", "--database", "in_parquet"
    )
    assert (
        len(get_file_mtimes(tmp_path, "*.orc"))
        == len(get_file_mtimes(tmp_path / "moved", "*.parquet"))
        > 50
    )
    with pytest.raises(SystemExit, match="stored as orc"):
        run("create-tables", "--format", "parquet")


def test_delta_table_is_readable_without_running_stream(spark, run, usual, tmp_path):
    run("live", "user_visits", "--replay", usual, "--drain", "--partitions", "3")
    run("read-live", "user_visits", "--output", tmp_path / "visits")
    expected = run_sql(usual, "SELECT * FROM stream_user_visits")
    assert_results_equal(spark.read.parquet(str(tmp_path / "visits")), expected)


def test_live_table_is_plain_parquet(spark, run, usual, tmp_path):
    run("live", "daily_users", "--replay", usual, "--drain")
    stored_df = spark.read.parquet(str(tmp_path / "live/daily_users/data"))
    expected = run_sql(usual, "SELECT * FROM stream_daily_users")
    assert collect_sorted_rows(
        stored_df, *expected.column_names
    ) == collect_sorted_rows(expected)


def test_ingests_json_lines_without_broker(spark, run, tmp_path):
    topic_dir = tmp_path / "lines" / PAGE_VIEWS.name
    topic_dir.mkdir(parents=True)
    # The second line is deliberately truncated test data.
    (topic_dir / "events.json").write_text('{"ts": 0, "page": "Home"}\n{"ts": 0, "pa\n')
    run(
        "ingest",
        "--json-lines",
        topic_dir.parent,
        "--drain",
        "--topic",
        PAGE_VIEWS.name,
    )
    staged_df = Stage(spark, str(tmp_path / "stage")).read(PAGE_VIEWS)
    assert collect_sorted_rows(staged_df, "page", "year") == [
        ("Home", 1970),
        (None, None),
    ]
