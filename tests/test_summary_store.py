"""The versioned summary store on hand-built versions: what a run inserted and removed."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from helpers import spark_bag
from pyspark.sql import functions as F

from cohortlens.incremental.summary_store import (
    SummaryStore,
    change_log,
    refresh,
    summary_by_terms,
    version_diff,
)
from cohortlens.plans import cohort
from cohortlens.sources import store as sources
from cohortlens.sources.store import SUMMARY_SCHEMA
from cohortlens.sources.tables import Warehouse

COLUMNS = [f.name for f in SUMMARY_SCHEMA.fields]


def _row(person_id: str, campus: int, hours: str, **overrides):
    values = {f.name: None for f in SUMMARY_SCHEMA.fields}
    values.update(hei_person_id=person_id, institution_code="OSU1", institution_key=1,
                  campus_code=f"C{campus}", campus_key=campus, first_time="Y",
                  first_inst_enroll_term_key=2102, academic_year=2010,
                  ft_sch_att=Decimal(hours))
    values.update(overrides)
    return tuple(values[c] for c in COLUMNS)


def _store(spark, tmp_path, versions):
    store = SummaryStore(spark, str(tmp_path / "summary"))
    for n, rows in enumerate(versions, start=1):
        store.commit(n, spark.createDataFrame(rows, SUMMARY_SCHEMA),
                     dt.datetime(2020, 1, n))
    return store


def _diff(df):
    return sorted((r["hei_person_id"], r["campus_key"], str(r["ft_sch_att"]), r["change"],
                   r["entrant_change"], r["version"]) for r in df.collect())


def test_diff_labels_new_gone_and_changed_entrants(spark, tmp_path):
    first = [_row("A", 11, "3.00"), _row("B", 11, "4.00"), _row("C", 12, "5.00")]
    # A is untouched, B's hours moved, C left, D arrived; E has a NULL race in
    # both runs, which must still match itself.
    first.append(_row("E", 12, "1.00"))
    second = [_row("A", 11, "3.00"), _row("B", 11, "6.00"), _row("D", 12, "2.00"),
              _row("E", 12, "1.00")]
    store = _store(spark, tmp_path, [first, second])
    assert _diff(version_diff(store)) == [
        ("B", 11, "4.00", "removed", "changed", 2),
        ("B", 11, "6.00", "inserted", "changed", 2),
        ("C", 12, "5.00", "removed", "gone", 2),
        ("D", 12, "2.00", "inserted", "new", 2),
    ]


def test_first_run_inserts_everything(spark, tmp_path):
    first = [_row("A", 11, "3.00"), _row("B", 11, "4.00")]
    store = _store(spark, tmp_path, [first, first])
    assert _diff(version_diff(store, 1)) == [
        ("A", 11, "3.00", "inserted", "new", 1),
        ("B", 11, "4.00", "inserted", "new", 1),
    ]
    assert version_diff(store).count() == 0


def test_change_log_spans_follow_the_diffs(spark, tmp_path):
    first = [_row("A", 11, "3.00"), _row("B", 11, "4.00")]
    second = [_row("A", 11, "3.00")]
    third = [_row("A", 11, "3.00"), _row("B", 11, "4.00")]
    store = _store(spark, tmp_path, [first, second, third])
    spans = sorted((r["hei_person_id"], r["appeared_in"], r["disappeared_in"])
                   for r in change_log(store).collect())
    # B disappears in run 2 and comes back in run 3 as a new span
    assert spans == [("A", 1, None), ("B", 1, 2), ("B", 3, None)]


def test_a_longer_history_gets_more_tasks(spark, tmp_path, monkeypatch):
    store = _store(spark, tmp_path, [[_row("A", 11, "3.00")], [_row("B", 11, "4.00")]])
    monkeypatch.setattr(sources, "TASK_BYTES", 200)
    log = change_log(store)
    assert log.rdd.getNumPartitions() > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert log.count() == 2


def test_refresh_sees_corrections_without_new_fact_rows(spark, tmp_path, small_dir):
    now = Warehouse.load(spark, small_dir)
    store = SummaryStore(spark, str(tmp_path / "summary"))
    third = F.col("person_key") % 3 == 0
    earlier = now.replace(
        dim_person=now.dim_person.withColumn("race", F.when(third, "WH").otherwise(F.col("race"))),
        mv_first_enroll=now.mv_first_enroll.where("person_key % 5 <> 0"))
    closed = now.replace(dim_campus=now.dim_campus.withColumn(
        "active_flag", F.when(F.col("campus_key") % 2 == 0, "N").otherwise(F.col("active_flag"))))
    renamed = closed.replace(dim_ipeds_cip=now.dim_ipeds_cip.withColumn(
        "subsidy_subject_field_desc", F.lit("English")))
    results = []
    for state in (earlier, now, closed, renamed):
        results.append(spark_bag(refresh(state, store)))
        assert results[-1] == spark_bag(cohort.student_summary(state))
    assert results[0] != results[1] != results[2] != results[3]
    assert store.latest().version == 4
    refresh(renamed, store)
    assert store.latest().version == 4


def test_refresh_follows_removed_rows_and_writes_only_their_years(spark, tmp_path, small_dir):
    now = Warehouse.load(spark, small_dir)
    store = SummaryStore(spark, str(tmp_path / "summary"))
    first = refresh(now, store)
    someone = first.where("ft_sch_att > 0").orderBy("hei_person_id").first()
    person = now.dim_person.where(F.col("hei_person_id") == someone.hei_person_id).first().person_key
    taken = now.fact_course_enrollments
    removed = taken.where(F.col("person_key") == person).orderBy(F.desc("credit_hours")).first()
    fewer = now.replace(fact_course_enrollments=taken.where(
        ~((F.col("person_key") == person) & (F.col("course_key") == removed.course_key))))
    second = refresh(fewer, store)
    assert spark_bag(second) == spark_bag(cohort.student_summary(fewer)) != spark_bag(first)
    years = {r.academic_year for r in first.where(F.col("hei_person_id") == someone.hei_person_id).collect()}
    written = {f.parent.name for f in (tmp_path / "summary/versions/version=2").rglob("*.parquet")}
    assert written == {f"academic_year={y}" for y in years}
    assert first.select("academic_year").distinct().count() > len(years)
    assert spark_bag(store.history().where("version = 2").drop("version")) == spark_bag(second)


def test_the_summary_of_a_refresh_starts_from_written_terms(spark, tmp_path, small_dir):
    """So that no task holds the rows of the cohort joins and of the student totals at once."""
    now = Warehouse.load(spark, small_dir)
    summary = summary_by_terms(now, SummaryStore(spark, str(tmp_path / "summary")), 1)
    assert any("terms/version=1" in f for f in summary.inputFiles())
    assert not [f for f in summary.inputFiles() if "fact_" in f]
    assert spark_bag(summary) == spark_bag(cohort.student_summary(now))
