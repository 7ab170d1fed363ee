"""Stored outputs: safe replacement, and student terms that are grouped without a shuffle."""

from __future__ import annotations

import pytest

from cohortlens import jobs
from cohortlens.plans import cohort
from cohortlens.sources import store
from cohortlens.sources.tables import Warehouse
from helpers import spark_bag

ROLL_UPS = ["term_hours", "term_numbering", "term_hours_pivot", "window_completions",
            "first_year_activity", "pell_status", "full_part_time"]


def test_a_stopped_run_leaves_the_old_summary_readable(spark, small_dir, monkeypatch):
    before = spark_bag(jobs.student_summary(spark, small_dir))

    def stopped(summary, path):
        summary.limit(5).write.parquet(path)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(store, "write_summary", stopped)
        with pytest.raises(KeyboardInterrupt):
            jobs.student_summary(spark, small_dir)
    open_reader = jobs.stored_student_summary(spark, small_dir)
    assert spark_bag(open_reader) == before
    jobs.student_summary(spark, small_dir)  # a newer version
    assert spark_bag(open_reader) == before


@pytest.mark.parametrize("name", ROLL_UPS)
def test_roll_ups_group_stored_terms_without_a_shuffle(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line)
    first = max(i for i, line in enumerate(lines[:scan]) if "Aggregate" in line)
    assert "Bucketed: true" in lines[scan]
    assert not [line for line in lines[first:scan] if "Exchange" in line], plan


@pytest.mark.parametrize("name", ROLL_UPS)
def test_stored_terms_change_no_result(spark, small_dir, name):
    direct = getattr(cohort, name)(Warehouse.load(spark, small_dir))
    assert spark_bag(getattr(jobs, name)(spark, small_dir)) == spark_bag(direct)


def test_another_application_reads_the_buckets(spark, tmp_path):
    rows = spark.range(100).selectExpr("id % 7 as k", "id")
    store.write_bucketed(rows, f"{tmp_path}/abc", "k", 3)
    spark.sql("DROP TABLE stage_abc")
    again = store.read_bucketed(spark, f"{tmp_path}/abc", "k", 3).groupBy("k", "id").count()
    assert "Exchange" not in again._jdf.queryExecution().executedPlan().toString()
    assert again.count() == 100


def test_larger_inputs_get_more_and_not_larger_tasks(spark, tmp_path, monkeypatch):
    spark.range(0, 20_000, 1, 4).write.parquet(f"{tmp_path}/dim_term.parquet")
    names = [store.SHUFFLE_PARTITIONS, "spark.sql.files.maxPartitionBytes"]
    before = [spark.conf.get(n) for n in names]
    w = Warehouse.load(spark, str(tmp_path))
    with w.sized_tasks():
        assert spark.conf.get(names[0]) == before[0]
    monkeypatch.setattr(store, "TASK_BYTES", 1000)
    with pytest.raises(KeyboardInterrupt), w.sized_tasks():
        assert int(spark.conf.get(names[0])) > 4 * int(before[0])
        assert spark.read.parquet(f"{tmp_path}/dim_term.parquet").rdd.getNumPartitions() > 4
        raise KeyboardInterrupt
    assert [spark.conf.get(n) for n in names] == before


def test_rows_of_one_file_are_not_sorted_to_write_them(spark, tmp_path):
    store.write_bucketed(spark.range(100).selectExpr("id % 7 as k", "id"), f"{tmp_path}/unsorted", "k", 3)
    write = "EXPLAIN INSERT INTO stage_unsorted SELECT id % 7, id FROM range(9)"
    assert "Sort [" in spark.sql(write).first()[0]
    with store.sized_tasks(spark, 3):
        assert "Sort [" not in spark.sql(write).first()[0]
