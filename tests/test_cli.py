"""Tests for the CLI, run against the shared test SparkSession."""

from __future__ import annotations

import shutil

import pytest

from tillroll import cli
from tillroll.queries import QUERIES
from tillroll.schema import TABLES


@pytest.fixture
def tillroll(spark, monkeypatch, capsys):
    """Provide a CLI runner that asserts the exit status and returns stdout and stderr."""
    monkeypatch.setattr(cli, "start_session", lambda settings: spark)

    def run_cli(*args, status: int = 0) -> str:
        assert cli.main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return run_cli


def test_database_lifecycle_from_deploy_to_drop(tillroll, tidy_data, tmp_path):
    assert "timestamp_ntz" in tillroll("deploy", "shop", "--location", tmp_path)
    assert "68.55" in tillroll("load", "shop", tidy_data)
    assert "reset it first" in tillroll("populate", "shop", "--orders", 10, status=1)
    assert "Large Garden" in tillroll("run", "most_popular_item", "db:shop")
    tillroll("compare", tidy_data, "db:shop")
    tillroll("reset", "shop", "--tables", "orders")
    assert "order_items, orders" in tillroll("compare", tidy_data, "db:shop", status=1)
    tillroll("drop", "shop")
    assert not list(tmp_path.rglob("*.parquet"))


def test_empty_feeds_leave_database_unchanged(
    tillroll, database, tidy_data, empty_data
):
    files_before = {table: set(database[table].inputFiles()) for table in TABLES}
    assert "new_accounts" in tillroll("take-in", database.name, empty_data)
    assert "refused" in tillroll("insert-batches", database.name, empty_data)
    assert all(
        files_before[table] <= set(database[table].inputFiles()) for table in TABLES
    )
    tillroll("migrate", database.name, empty_data, "--load-time", "2025-01-02 03:04")
    tillroll("backfill", database.name)
    tillroll("compare", tidy_data, f"db:{database.name}")


def test_reinserting_a_batch_reports_duplicates(spark, tillroll, database, tmp_path):
    batch_path = str(tmp_path / "batch")
    spark.sql("SELECT 'Yeast' AS name, 'kg' AS unit").write.parquet(batch_path)
    assert "Yeast" in tillroll("insert", database.name, "ingredients", batch_path)
    assert "name:repeated" in tillroll(
        "insert", database.name, "ingredients", batch_path, status=1
    )


def test_sampled_clustered_and_indexed_copies_can_be_queried(tillroll, tidy_data):
    tillroll("sample", "small_shop", tidy_data, "--share", 1)
    tillroll("cluster", "fast_shop", "db:small_shop")
    assert "11.43" in tillroll("run", "average_order_value", "db:fast_shop")
    tillroll("index", "fast_shop", "db:small_shop")
    assert "Kai" in tillroll("find", "fast_shop", "email", "c@example.com")
    assert "4.03" in tillroll("find", "fast_shop", "customer_id", 3)


def test_missing_source_is_reported_without_traceback(tillroll, tmp_path):
    assert "Path does not exist" in tillroll("run", "busiest_hours", tmp_path, status=1)


def test_rejected_load_fails_and_names_the_rejection_report(tillroll, awkward_data):
    assert "rejected_orders" in tillroll("load", "torn_shop", awkward_data, status=1)
    assert "store_id:unknown" in tillroll("findings", "torn_shop", "rejected_orders")


def test_results_are_published_in_the_output_folder(
    spark, tillroll, tidy_data, tmp_path
):
    tillroll("run", "store_hour_profile", tidy_data, "--output", tmp_path)
    output = tillroll("run", "masked_customer_export", tidy_data, "--output", tmp_path)
    for name, expected_count in (("store_hour_profile", 6), ("masked_customers", 4)):
        assert str(tmp_path / name) in output
        assert spark.read.parquet(str(tmp_path / name)).count() == expected_count


def test_follow_once_processes_available_files(tillroll, small_data, tmp_path):
    (tmp_path / "new_orders").mkdir()
    shutil.copyfile(
        small_data / "new_orders.parquet", tmp_path / "new_orders" / "1.parquet"
    )
    args = ("hourly_orders", small_data, tmp_path, tmp_path / "state", "--once")
    assert "late_orders" in tillroll("follow", *args)


def test_every_query_is_listed_with_a_summary(tillroll):
    summaries = dict(
        line.split(maxsplit=1) for line in tillroll("queries").splitlines()
    )
    assert list(summaries) == list(QUERIES)
