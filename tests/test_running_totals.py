"""Running tables against a plain dictionary, and report counts that follow a changing summary."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import jobs
from cohortlens.plans import reports
from cohortlens.sources.tables import Warehouse
from cohortlens.streaming.course_streams import touched_entrants
from cohortlens.streaming.running_table import RunningSums, RunningTable
from helpers import spark_bag

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("n", T.LongType()),
                       T.StructField("note", T.StringType())])



def test_keeps_the_newest_row_of_every_key(spark, tmp_path):
    table = RunningTable(spark, str(tmp_path / "table"), SCHEMA, ["k"], merge_every=3)
    assert table.current().count() == 0
    expected, read = {}, []
    for batch in range(11):
        rows = {k: (batch, None if batch % 2 else f"b{batch}") for k in (None, batch % 4, 10 + batch)}
        expected |= rows
        update = spark.createDataFrame([(k, *v) for k, v in rows.items()], SCHEMA).coalesce(1)
        table.record(update, batch)
        if batch in (2, 4):
            table.record(update, batch)  # replayed, once right after a merge
        assert {r.k: (r.n, r.note) for r in table.current().collect()} == expected
        read.append(len({f.split("/")[-2] for f in table.current().inputFiles()}))
    assert max(read) <= 3  # one merged table and the batches after it


def test_newest_rows_of_some_keys_only(spark, tmp_path):
    table = RunningTable(spark, str(tmp_path / "table"), SCHEMA, ["k"], merge_every=2)
    some = spark.createDataFrame([(1,), (3,), (9,)], "k long")
    for batch in range(3):  # read before and right after a merge, and with a change after it
        rows = spark.createDataFrame([(k, batch, None) for k in range(batch, 5)], SCHEMA)
        assert table.record(rows, batch).count() == 5 - batch
        assert {(r.k, r.n) for r in table.current(within=some).collect()} == {(1, min(batch, 1)), (3, batch)}


def test_only_terms_that_the_summary_takes_in_touch_an_entrant(spark):
    static = Warehouse({
        "mv_first_enroll": spark.createDataFrame(
            [(1, 2101), (1, 2121), (2, 2101), (3, 2101), (4, 2101)],
            "person_key long, first_inst_enroll_term_key int"),
        "dim_person": spark.createDataFrame(
            [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, None), (5, "e")], "person_key long, hei_person_id string")})
    changed = spark.createDataFrame(
        [(1, 2130), (2, 2111), (3, 2100), (3, 2110), (4, 2101), (5, 2101)], "person_key long, term_key int")
    assert sorted(r[0] for r in touched_entrants(static, changed).collect()) == ["a", "c"]


def test_a_merge_without_its_mark_loses_nothing(spark, tmp_path):
    root = tmp_path / "table"
    table = RunningTable(spark, str(root), SCHEMA, ["k"], merge_every=2)
    first, second = ([(i, b, "x") for i in range(b, b + 3)] for b in (0, 1))
    table.record(spark.createDataFrame(first, SCHEMA), 0)
    stopped = RunningTable(spark, str(root), SCHEMA, ["k"], merge_every=99)
    stopped.record(spark.createDataFrame(second, SCHEMA), 1)
    # what a run leaves that stops while it merges: some merged rows and no mark
    spark.createDataFrame(second[:1], SCHEMA).write.parquet(f"{root}/merged/upto=1")
    expected = {(0, 0), (1, 1), (2, 1), (3, 1)}
    assert {(r.k, r.n) for r in table.current().collect()} == expected
    table.record(spark.createDataFrame(second, SCHEMA), 1)
    assert table.merged_upto() == 1
    assert {(r.k, r.n) for r in table.current().collect()} == expected


def test_sums_add_up_what_each_batch_adds(spark, tmp_path):
    schema = T.StructType(SCHEMA.fields[:2])
    table = RunningSums(spark, str(tmp_path / "table"), schema, ["k"], merge_every=3)
    expected = {}
    for batch in range(8):
        rows = {None: batch, batch % 3: 10, 10 + batch: None}
        for k, n in rows.items():
            known = [v for v in (expected.get(k), n) if v is not None]
            expected[k] = sum(known) if known else None
        update = spark.createDataFrame(list(rows.items()), schema).coalesce(1)
        table.record(update, batch)
        if batch in (2, 3, 5):
            table.record(update, batch)  # replayed, once right after a merge
        assert {r.k: r.n for r in table.current().collect()} == expected
    assert table.merged_upto() > 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_report_follows_changed_summary_rows(spark, data_root, name):
    base = f"{data_root}/{name}"
    if not os.path.isdir(base):
        pytest.skip(f"{base} not present")
    w, summary = Warehouse.load(spark, base), jobs.student_summary(spark, base)
    part = F.pmod(F.xxhash64("hei_person_id", "campus_key"), F.lit(3))
    before, after = summary.where(part < 2), summary.where(part > 0)
    cells = reports.changed_cells(*(reports.report_cells(rows, w.dim_term) for rows in (
        before, summary.where(part == 2), summary.where(part < 2))))
    cells = reports.changed_cells(cells, reports.report_cells(summary.where(part == 1), w.dim_term),
                                  reports.report_cells(summary.where("false"), w.dim_term))
    got = reports.gateway_report_of_cells(cells, w.dim_term, w.dim_campus)
    assert spark_bag(got) == spark_bag(reports.gateway_report(after, w.dim_term, w.dim_campus))
