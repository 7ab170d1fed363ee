"""Structured Streaming jobs over course and enrollment rows as they land.

Fact rows arrive as parquet files in landing folders, oldest ``loaded_at``
first; each job reads them with ``readStream`` (declared schema, by default one
file per micro-batch) and keeps its result table current. No
watermark is used anywhere: a row loaded years late still counts in full.

Every sink is idempotent per micro-batch, so a job stopped at any point and
restarted from its checkpoint neither loses nor double-counts rows:

* ``start_course_dedup`` appends only rows not already in the table
  (an anti-join on all nine columns, NULLs equal), so a replayed batch
  appends nothing twice;
* ``start_term_hours`` records what each batch adds per person and term in a
  ``RunningSums`` table, where a replayed batch takes its own place;
* ``start_summary_stream`` keeps running sums of the cohort inputs (per person
  and course term, and per distinct entry enrollment) in Spark's checkpointed
  state store and records the updated ones, recomputes the summary
  rows of the entrants a batch touches from those sums and commits summary
  version ``n + 1`` (and, optionally, the gateway report of it) through the
  versioned summary store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortlens.config import DEFAULT_RULES, CohortRules
from cohortlens.incremental.summary_store import SummaryStore
from cohortlens.operators.joins import null_safe_match
from cohortlens.plans import reports
from cohortlens.plans.cohort import (
    COUNTS,
    HOURS_SUM_TYPE,
    course_row_measures,
    entry_enrollment_condition,
    entry_rows,
    student_summary,
    student_terms,
)
from cohortlens.sources.schemas import SCHEMAS
from cohortlens.sources.store import SHUFFLE_PARTITIONS, tasks_for
from cohortlens.sources.tables import Warehouse
from cohortlens.streaming.running_table import RunningSums, RunningTable, read_or_none

COURSE_COLUMNS = [f.name for f in SCHEMAS["fact_course_enrollments"].fields]
ENROLLMENT_COLUMNS = [f.name for f in SCHEMAS["fact_enrollments"].fields]


def read_landed_stream(spark: SparkSession, landing_dir: str, table: str,
                       files_per_batch: int | None = 1) -> DataFrame:
    """Stream the files landing in ``landing_dir`` as rows of input ``table``.

    With ``files_per_batch`` None, a micro-batch takes in all files that have
    landed since the last one. That suits loads of many files each, since
    every batch also reads the result table.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


STATE_STORE = "spark.sql.streaming.stateStore"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Bytes of landed files for each state store. Its rows lie on disk, so it may be larger than a task.
STORE_BYTES = 16 << 20


def _start(stream: DataFrame, sink, checkpoint_dir: str, output_mode: str = "append",
           run_once: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if run_once else writer
    return writer.start()


def _start_totals(totals: DataFrame, landings: list[str], sink, checkpoint_dir: str,
                  run_once: bool) -> StreamingQuery:
    """Start a stream of running totals, whose state lies on disk rather than in memory.

    Every batch opens and commits a store for each shuffle partition, so there
    is one for each core, and more only where the landed rows need them. The
    query copies the session's settings when it starts and records the state
    store and the number of partitions in its checkpoint, so the session's
    own values are put back right after. The stores do not count their rows,
    which would take another lookup for every row written.
    """
    spark = totals.sparkSession
    stores = max(spark.sparkContext.defaultParallelism, tasks_for(spark, landings, STORE_BYTES))
    settings = {f"{STATE_STORE}.providerClass": ROCKSDB_PROVIDER,
                f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
                SHUFFLE_PARTITIONS: str(stores)}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return _start(totals, sink, checkpoint_dir, output_mode="update", run_once=run_once)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# --------------------------------------------------------------------------
# Exact-repeat removal
# --------------------------------------------------------------------------

def start_course_dedup(spark: SparkSession, landing_dir: str, table_dir: str,
                       checkpoint_dir: str, files_per_batch: int | None = 1,
                       run_once: bool = True) -> StreamingQuery:
    """Append each distinct course row to ``table_dir`` once, however late it lands.

    The table is partitioned by ``term_key``. Each batch first lists its
    distinct terms (at most the term calendar, so a short list) and reads
    only those partitions of the table for the anti-join, so the cost of a
    batch follows its own terms, not the size of the table.
    """
    schema = SCHEMAS["fact_course_enrollments"]

    def append_unseen(rows: DataFrame) -> None:
        stored = read_or_none(spark, table_dir, schema)
        if stored is not None:
            terms = [r[0] for r in rows.select("term_key").distinct().collect()]
            known = [t for t in terms if t is not None]
            in_batch = F.col("term_key").isin(*known) if known else F.lit(False)
            if len(known) < len(terms):
                in_batch = in_batch | F.col("term_key").isNull()
            stored = stored.where(in_batch)
            rows = rows.join(stored, null_safe_match(rows, stored, COURSE_COLUMNS), "left_anti")
        rows.write.mode("append").partitionBy("term_key").parquet(table_dir)

    def append_new(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*COURSE_COLUMNS).distinct().persist()
        try:
            append_unseen(rows)
        finally:
            rows.unpersist()

    stream = read_landed_stream(spark, landing_dir, "fact_course_enrollments", files_per_batch)
    return _start(stream, append_new, checkpoint_dir, run_once=run_once)


def deduplicated_courses(spark: SparkSession, table_dir: str) -> DataFrame:
    stored = read_or_none(spark, table_dir, SCHEMAS["fact_course_enrollments"])
    if stored is None:
        return spark.createDataFrame([], SCHEMAS["fact_course_enrollments"])
    return stored.select(*COURSE_COLUMNS)


# --------------------------------------------------------------------------
# Running hours per person and term
# --------------------------------------------------------------------------

TERM_HOURS_SCHEMA = T.StructType([
    T.StructField("person_key", T.LongType()), T.StructField("term_key", T.IntegerType()),
    T.StructField("course_rows", T.LongType()),
    T.StructField("hours_attempted", T.DecimalType(15, 2)),
    T.StructField("hours_completed", T.DecimalType(15, 2)),
])


def term_hours_table(spark: SparkSession, table_dir: str, merge_every: int = 20) -> RunningSums:
    return RunningSums(spark, table_dir, TERM_HOURS_SCHEMA, ["person_key", "term_key"], merge_every)


def start_term_hours(spark: SparkSession, landing_dir: str, table_dir: str,
                     checkpoint_dir: str, files_per_batch: int | None = 1,
                     run_once: bool = True, merge_every: int = 20) -> StreamingQuery:
    """Running course rows and hours per (person, term) from streamed course rows.

    Each batch is summed by itself and the table adds the batches up, so the
    cost of a batch follows its own rows.
    """
    table = term_hours_table(spark, table_dir, merge_every)
    completed = F.sum(F.when(F.col("course_completion_flag") == "Y", F.col("credit_hours")))

    def add(batch: DataFrame, batch_id: int) -> None:
        table.record(batch.groupBy("person_key", "term_key").agg(
            F.count(F.lit(1)).alias("course_rows"),
            F.sum("credit_hours").cast(HOURS_SUM_TYPE).alias("hours_attempted"),
            F.coalesce(completed, F.lit(0)).cast(HOURS_SUM_TYPE).alias("hours_completed")), batch_id)

    stream = read_landed_stream(spark, landing_dir, "fact_course_enrollments", files_per_batch)
    return _start(stream, add, checkpoint_dir, run_once=run_once)


def current_term_hours(spark: SparkSession, table_dir: str) -> DataFrame:
    """The running totals per (person, term)."""
    return term_hours_table(spark, table_dir).current()


# --------------------------------------------------------------------------
# Student summary and gateway report
# --------------------------------------------------------------------------

# Additive cohort inputs, one row per (person, kind, term, institution, campus,
# Pell flag). Course rows ("course") keep their summed measures per person and
# course term; entry enrollments ("entry") keep how many identical rows arrived
# in ``course_rows``. ``loaded_us`` is the latest load time folded in, in
# microseconds since the epoch.
PART_KEY = ["person_key", "kind", "term_key", "institution_key", "campus_key",
            "pell_efc_elig_flag"]
PART_SUMS = ["course_rows", "sch_att", "sch_cpl", *COUNTS]
_PART_TYPES: dict[str, T.DataType] = {
    "person_key": T.LongType(), "kind": T.StringType(), "term_key": T.IntegerType(),
    "institution_key": T.LongType(), "campus_key": T.LongType(),
    "pell_efc_elig_flag": T.StringType(), "course_rows": T.LongType(),
    "sch_att": T.DecimalType(20, 2), "sch_cpl": T.DecimalType(20, 2),
    **{c: T.LongType() for c in COUNTS}, "loaded_us": T.LongType(),
}
PART_SCHEMA = T.StructType([T.StructField(n, t) for n, t in _PART_TYPES.items()])

def _course_parts(static: Warehouse, courses: DataFrame, rules: CohortRules) -> DataFrame:
    """Streamed course rows matched to their subject (static lookups) as additive parts."""
    rows = (course_row_measures(static, rules, courses, carry=("loaded_at",))
            .withColumn("loaded_us", F.unix_micros("loaded_at")))
    return rows.select(*[
        F.lit("course").alias(n) if n == "kind"
        else F.col("course_term_key").alias(n) if n == "term_key"
        else F.col(n).cast(t).alias(n) if n in rows.columns
        else F.lit(None).cast(t).alias(n)
        for n, t in _PART_TYPES.items()])


def _entry_parts(enrollments: DataFrame, rules: CohortRules) -> DataFrame:
    """Streamed enrollment rows that can open a cohort entry, one part each."""
    rows = (enrollments.where(entry_enrollment_condition(rules))
            .select("person_key", "term_key", "institution_key", "campus_key",
                    "pell_efc_elig_flag", F.unix_micros("loaded_at").alias("loaded_us")))
    return rows.select(*[
        F.lit("entry").alias(n) if n == "kind"
        else F.lit(1).cast(t).alias(n) if n == "course_rows"
        else F.col(n).cast(t).alias(n) if n in rows.columns
        else F.lit(None).cast(t).alias(n)
        for n, t in _PART_TYPES.items()])


class SummaryStream:
    """Folders of one summary stream: summed inputs, summary store, reports, checkpoint."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.parts_root = f"{self.root}/parts"
        self.summary_root = f"{self.root}/summary"
        self.cells = f"{self.root}/report_cells"
        self.reports = f"{self.root}/gateway_report"
        self.checkpoint = f"{self.root}/checkpoint"


def summary_parts(spark: SparkSession, folders: SummaryStream, merge_every: int = 20) -> RunningTable:
    """The summed cohort inputs of all persons so far."""
    return RunningTable(spark, folders.parts_root, PART_SCHEMA, PART_KEY, merge_every)


def touched_entrants(static: Warehouse, parts: DataFrame,
                     rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Ids (``hei_person_id``) of the entrants whose summary rows the changed ``parts`` can change.

    The summary takes in enrollments of an entry term and courses of the
    follow-up window that starts with it. Later terms of a student change nothing.
    """
    first = static.mv_first_enroll.select(
        "person_key", F.col("first_inst_enroll_term_key").alias("entry_term"))
    changed = parts.select(F.col("person_key").alias("changed_person"), "term_key")
    in_window = ((F.col("changed_person") == F.col("person_key"))
                 & (F.col("term_key") >= F.col("entry_term"))
                 & (F.col("term_key") < F.col("entry_term") + rules.window_width))
    persons = first.join(changed, in_window, "left_semi").select("person_key")
    return (static.dim_person.join(persons, "person_key", "left_semi")
            .where(F.col("hei_person_id").isNotNull()).select("hei_person_id").distinct())


def summary_of_parts(static: Warehouse, table: RunningTable, ids: DataFrame,
                     rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Summary rows of entrant ``ids`` from the ``table`` of summed parts and the static tables."""
    persons = (static.dim_person.join(ids, "hei_person_id", "left_semi")
               .select("person_key").distinct())
    parts = table.current(within=persons)
    measures = parts.where(F.col("kind") == "course").select(
        "person_key", F.col("term_key").alias("course_term_key"), *PART_SUMS)
    enrollments = parts.where(F.col("kind") == "entry").select(
        "person_key", F.col("term_key").alias("first_inst_enroll_term_key"),
        "institution_key", "campus_key", "pell_efc_elig_flag",
        F.col("course_rows").alias("copies"))
    scoped = static.replace(**{
        name: static.table(name).join(persons, "person_key", "left_semi")
        for name in ("mv_first_enroll", "dim_person")
    })
    terms = student_terms(scoped, rules,
                          entries=entry_rows(scoped, rules, enrollments=enrollments),
                          measures=measures)
    return student_summary(scoped, rules, terms=terms).join(ids, "hei_person_id", "left_semi")


def _report_cells(spark: SparkSession, folders: SummaryStream, store: SummaryStore, version: int,
                  previous: int | None, dim_term: DataFrame) -> DataFrame:
    """Write and read the report's counts as of ``version``.

    The rows that this version put in are added to the counts before it, and
    those it took out subtracted. Where there are no counts yet, the whole
    summary is counted.
    """
    before = None if previous is None else read_or_none(
        spark, f"{folders.cells}/version={previous}", reports.CELL_SCHEMA)
    if before is None:
        cells = reports.report_cells(store.read_version(version), dim_term)
    else:
        inserted, removed = store.replaced(version)
        cells = reports.changed_cells(before, reports.report_cells(inserted, dim_term),
                                      reports.report_cells(removed, dim_term))
    path = f"{folders.cells}/version={version}"
    cells.write.mode("overwrite").parquet(path)
    return spark.read.schema(reports.CELL_SCHEMA).parquet(path)


def start_summary_stream(spark: SparkSession, static: Warehouse, course_landing: str,
                         enrollment_landing: str, folders: SummaryStream,
                         with_report: bool = False, rules: CohortRules = DEFAULT_RULES,
                         files_per_batch: int | None = 1, run_once: bool = True,
                         merge_every: int = 20) -> StreamingQuery:
    """Keep the student summary (and optionally the gateway report) current.

    ``static`` supplies the non-streamed inputs. Arriving course rows are
    matched to their subject and arriving enrollment rows filtered to those
    that can open an entry (stream-static joins and filters), then summed per
    person and term. Each micro-batch records the sums it changed; the
    summary rows that they can change are recomputed from the sums
    and the static tables, put in place of the earlier ones and committed as
    version ``batch_id + 1``, which writes only the academic years they are
    in. The report follows by the summary rows that came and went. A
    replayed batch finds the sums of its own end and rewrites the same
    version, so nothing is lost or counted twice.
    """
    store = SummaryStore(spark, folders.summary_root)
    parts = summary_parts(spark, folders, merge_every)
    courses = read_landed_stream(spark, course_landing, "fact_course_enrollments",
                                 files_per_batch)
    enrollments = read_landed_stream(spark, enrollment_landing, "fact_enrollments",
                                     files_per_batch)
    sums = [F.sum(c).cast(_PART_TYPES[c]).alias(c) for c in PART_SUMS]
    totals = (_course_parts(static, courses, rules).unionByName(_entry_parts(enrollments, rules))
              .groupBy(*PART_KEY).agg(*sums, F.max("loaded_us").alias("loaded_us")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        changed = parts.record(batch, batch_id)
        mark = changed.agg(F.timestamp_micros(F.max("loaded_us"))).first()[0]
        touched = store.keep(touched_entrants(static, changed, rules), "changed_ids", version)
        previous = store.latest(before=version)
        fresh = summary_of_parts(static, parts, touched, rules)
        if previous is None:
            store.commit(version, fresh, mark)
        else:
            store.replace_entrants(version, previous.version, touched, fresh, mark)
        if with_report:
            cells = _report_cells(spark, folders, store, version,
                                  previous and previous.version, static.dim_term)
            report = reports.gateway_report_of_cells(cells, static.dim_term, static.dim_campus, rules)
            report.write.mode("overwrite").parquet(f"{folders.reports}/version={version}")

    return _start_totals(totals, [course_landing, enrollment_landing], apply, folders.checkpoint,
                         run_once)


def current_summary(spark: SparkSession, folders: SummaryStream) -> DataFrame:
    return SummaryStore(spark, folders.summary_root).current()


def current_gateway_report(spark: SparkSession, folders: SummaryStream) -> DataFrame:
    """The report of the newest committed summary version."""
    commit = SummaryStore(spark, folders.summary_root).latest()
    if commit is None:
        raise LookupError("the summary stream has not committed a batch yet")
    return spark.read.parquet(f"{folders.reports}/version={commit.version}")
