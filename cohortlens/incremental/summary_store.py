"""A versioned store of the student summary, refreshed incrementally.

Layout under one root folder (on a cluster, inside the shared checkpoint
folder):

* ``versions/version=<n>/academic_year=<y>/...``: the summary rows of each
  academic year that run ``n`` changed;
* ``years/version=<n>/``: for every academic year of the summary as of run
  ``n``, the version whose folder holds its rows;
* ``marks/version=<n>/``: one row per committed run: the load mark reached
  (largest ``loaded_at`` taken in) and the number of rows written;
* ``fingerprints/version=<n>/``, ``changed_ids/version=<n>/``,
  ``courses/version=<n>/``, ``terms/version=<n>/``, ``fresh/version=<n>/`` and
  ``gone/version=<n>/``: hashes of the inputs, the entrants that the run
  recomputed, their course and cohort measures per term, their new rows and
  their old ones.

A run writes its version first and its mark last, so a version without a
mark is ignored; a rerun after a stop rewrites the same version number and
then commits it. Old versions are kept: they are the history that
``change_log`` reads.

Refresh replaces whole entrants. The summary is distinct over its columns,
so two person keys sharing one ``hei_person_id`` can merge into one row;
therefore rows are replaced by ``hei_person_id``: every id carried by a
person with changed inputs is recomputed from all persons carrying that id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.config import DEFAULT_RULES, CohortRules
from cohortlens.incremental import changes
from cohortlens.plans import cohort
from cohortlens.sources.store import (
    SUMMARY_PARTITION,
    SUMMARY_SCHEMA,
    partitions_for,
    write_summary,
)
from cohortlens.sources.tables import Warehouse

SUMMARY_COLUMNS = [f.name for f in SUMMARY_SCHEMA.fields]
MARK_SCHEMA = T.StructType([
    T.StructField("load_mark", T.TimestampType(), True),
    T.StructField("summary_rows", T.LongType(), True),
    T.StructField("version", T.LongType(), True),
])
VERSIONED_SCHEMA = T.StructType(SUMMARY_SCHEMA.fields + [
    T.StructField("version", T.LongType(), True)])
YEARS_SCHEMA = "academic_year int, held_in bigint"
#: Folder of the rows without an academic year.
NO_YEAR = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Commit:
    version: int
    load_mark: object


class SummaryStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def versions_path(self) -> str:
        return f"{self.root}/versions"

    @property
    def marks_path(self) -> str:
        return f"{self.root}/marks"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(MARK_SCHEMA).parquet(self.marks_path)
        except AnalysisException:
            return self.spark.createDataFrame([], MARK_SCHEMA)

    def latest(self, before: int | None = None) -> Commit | None:
        """The newest committed run (optionally older than version ``before``)."""
        marks = self.commits()
        if before is not None:
            marks = marks.where(F.col("version") < before)
        row = marks.orderBy(F.col("version").desc()).select("version", "load_mark").first()
        return None if row is None else Commit(int(row["version"]), row["load_mark"])

    def years(self, version: int) -> DataFrame:
        """``academic_year`` and the version that its rows are ``held_in``, as of one run."""
        return self.spark.read.schema(YEARS_SCHEMA).parquet(f"{self.root}/years/version={version}")

    def read_version(self, version: int) -> DataFrame:
        folders = [f"{self.versions_path}/version={r.held_in}/{SUMMARY_PARTITION}="
                   f"{NO_YEAR if r.academic_year is None else r.academic_year}"
                   for r in self.years(version).collect()]  # no more than the calendar has years
        if not folders:
            return self.spark.createDataFrame([], SUMMARY_SCHEMA)
        return (self.spark.read.schema(VERSIONED_SCHEMA).option("basePath", self.versions_path)
                .parquet(*folders).select(*SUMMARY_COLUMNS))

    def current(self) -> DataFrame:
        commit = self.latest()
        if commit is None:
            return self.spark.createDataFrame([], SUMMARY_SCHEMA)
        return self.read_version(commit.version)

    def history(self) -> DataFrame:
        """Every committed version's rows, with a ``version`` column."""
        try:
            rows = self.spark.read.schema(VERSIONED_SCHEMA).parquet(self.versions_path)
            years = self.spark.read.schema(YEARS_SCHEMA + ", version bigint").parquet(f"{self.root}/years")
        except AnalysisException:
            return self.spark.createDataFrame([], VERSIONED_SCHEMA)
        years = years.join(self.commits().select("version"), "version", "left_semi").select(
            F.col("academic_year").alias("year"), "held_in", F.col("version").alias("as_of"))
        held = rows.join(years, (rows.version == years.held_in) & rows.academic_year.eqNullSafe(years.year))
        return held.select(*SUMMARY_COLUMNS, F.col("as_of").alias("version"))

    def keep(self, rows: DataFrame, kind: str, version: int) -> DataFrame:
        """Write what a run found out under ``<kind>/version=<n>``; returns the written rows."""
        path = f"{self.root}/{kind}/version={version}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def fingerprints(self, version: int) -> DataFrame | None:
        """Input fingerprints of a run, or None when it kept none."""
        path = f"{self.root}/fingerprints/version={version}"
        try:
            return self.spark.read.schema(changes.FINGERPRINT_SCHEMA).parquet(path)
        except AnalysisException:
            return None

    def commit(self, version: int, summary: DataFrame, load_mark,
               untouched: DataFrame | None = None) -> DataFrame:
        """Write ``summary`` as ``version``, then record its mark; returns the stored rows.

        ``untouched`` lists academic years (as ``years`` does) that the version
        takes over from earlier ones, and that ``summary`` has no rows of.
        """
        path = f"{self.versions_path}/version={version}"
        write_summary(summary, path)
        years = (self.spark.read.schema(SUMMARY_SCHEMA).parquet(path).select(SUMMARY_PARTITION).distinct()
                 .withColumn("held_in", F.lit(version).cast("bigint")))
        self.keep(years if untouched is None else years.unionByName(untouched), "years", version)
        stored = self.read_version(version)
        mark = stored.agg(F.count(F.lit(1)).alias("summary_rows")).select(
            F.lit(load_mark).cast("timestamp").alias("load_mark"), "summary_rows")
        mark.write.mode("overwrite").parquet(f"{self.marks_path}/version={version}")
        return stored

    def replace_entrants(self, version: int, previous: int, ids: DataFrame, fresh: DataFrame,
                         load_mark) -> DataFrame:
        """Commit version ``previous`` with ``fresh`` in place of all rows of ``ids``.

        Only academic years in which these entrants had or have rows are written.
        """
        fresh = self.keep(fresh.select(*SUMMARY_COLUMNS), "fresh", version)
        before = self.read_version(previous)
        gone = self.keep(before.join(ids, "hei_person_id", "left_semi"), "gone", version)
        touched = gone.select(SUMMARY_PARTITION).unionByName(fresh.select(SUMMARY_PARTITION)).distinct()
        year = F.coalesce(SUMMARY_PARTITION, F.lit(-1))
        within = year.isin([-1 if r[0] is None else r[0] for r in touched.collect()])
        kept = before.where(within).join(ids, "hei_person_id", "left_anti").select(*SUMMARY_COLUMNS)
        return self.commit(version, kept.unionByName(fresh), load_mark, self.years(previous).where(~within))

    def replaced(self, version: int) -> tuple[DataFrame, DataFrame]:
        """The rows that ``replace_entrants`` put into a version, and those it took out."""
        inserted, removed = (self.spark.read.schema(SUMMARY_SCHEMA).parquet(
            f"{self.root}/{kind}/version={version}") for kind in ("fresh", "gone"))
        return inserted, removed


def load_mark(w: Warehouse) -> object:
    """Largest ``loaded_at`` over the two fact tables (one scalar)."""
    marks = (w.fact_course_enrollments.select("loaded_at")
             .unionByName(w.fact_enrollments.select("loaded_at")))
    return marks.agg(F.max("loaded_at")).first()[0]


def summary_by_terms(w: Warehouse, store: SummaryStore, version: int,
                     rules: CohortRules = DEFAULT_RULES,
                     measures: DataFrame | None = None) -> DataFrame:
    """The student summary of ``w``, with the measures per student and term written first.

    In one go, a task would hold the sorted and hashed rows of both steps at once.
    """
    terms = store.keep(cohort.student_terms(w, rules, measures=measures), "terms", version)
    return cohort.student_summary(w, rules, terms)


def summary_for_ids(w: Warehouse, store: SummaryStore, version: int, ids: DataFrame,
                    rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Summary rows of the given entrant ids, computed from the persons carrying them.

    Entries start from the first enrollments, so enrollments and person
    versions of others find no partner and need not be left out before.
    """
    persons = w.dim_person.join(ids, "hei_person_id", "left_semi").select("person_key").distinct()
    first, courses = (w.table(name).join(persons, "person_key", "left_semi")
                      for name in ("mv_first_enroll", "fact_course_enrollments"))
    measures = store.keep(cohort.person_term_measures(w, rules, courses), "courses", version)
    return (summary_by_terms(w.replace(mv_first_enroll=first), store, version, rules, measures)
            .join(ids, "hei_person_id", "left_semi"))


def refresh(w: Warehouse, store: SummaryStore, rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Bring the stored summary up to date with ``w``; returns the stored rows.

    The first run builds the whole summary. Later runs recompute only the
    entrants whose inputs changed (see ``changes``); a run that finds none
    commits nothing. A version committed without fingerprints is followed by
    a whole build. Use one store per set of rules.
    """
    with w.sized_tasks():
        return _refresh(w, store, rules)


def _refresh(w: Warehouse, store: SummaryStore, rules: CohortRules) -> DataFrame:
    last = store.latest()
    mark = load_mark(w)
    version = last.version + 1 if last else 1
    before = store.fingerprints(last.version) if last else None
    after = store.keep(changes.fingerprints(w), "fingerprints", version)
    if before is None or last.load_mark is None:
        return store.commit(version, summary_by_terms(w, store, version, rules), mark)
    persons = changes.changed_persons(w, before, after)
    ids = store.keep(changes.entrant_ids(before, after, persons), "changed_ids", version)
    if ids.isEmpty() and mark == last.load_mark:
        return store.read_version(last.version)
    return store.replace_entrants(
        version, last.version, ids, summary_for_ids(w, store, version, ids, rules), mark)


ENTRANT_KEY = ["hei_person_id", "campus_key", "first_inst_enroll_term_key"]


def version_diff(store: SummaryStore, version: int | None = None) -> DataFrame:
    """The summary rows one run inserted and removed, against the run before it.

    ``version`` defaults to the newest committed run; against no earlier run
    every row is inserted. Each differing row comes out once with
    ``change`` ('inserted' or 'removed') and, per entrant, campus and entry
    term, ``entrant_change``: 'new' when the key only gained rows, 'gone'
    when it only lost them and 'changed' when it did both (a profile, hour
    or flag value moved).

    Rows are matched on all summary columns with NULLs equal by one
    aggregate over the tagged union of the two versions (map-side partial
    sums, then one shuffle by row); the key-level label is a window over
    the entrant key. Nothing is collected and no row pairs are formed.
    """
    if version is None:
        latest = store.latest()
        if latest is None:
            raise ValueError("the store holds no committed run")
        version = latest.version
    previous = store.latest(before=version)
    rows = store.read_version(version).withColumn("side", F.lit(1))
    if previous is not None:
        rows = rows.unionByName(
            store.read_version(previous.version).withColumn("side", F.lit(-1)))
    net = (rows.groupBy(*SUMMARY_COLUMNS).agg(F.sum("side").alias("net"))
           .where(F.col("net") != 0))
    change = F.when(F.col("net") > 0, F.lit("inserted")).otherwise(F.lit("removed"))
    per_key = Window.partitionBy(*ENTRANT_KEY)
    gained = F.max(F.col("net") > 0).over(per_key)
    lost = F.max(F.col("net") < 0).over(per_key)
    return net.select(
        *SUMMARY_COLUMNS, change.alias("change"),
        F.when(gained & lost, F.lit("changed")).when(gained, F.lit("new"))
        .otherwise(F.lit("gone")).alias("entrant_change"),
        F.lit(version).cast("bigint").alias("version"))


def change_log(store: SummaryStore) -> DataFrame:
    """Each stored summary row with the runs in which it appeared and disappeared.

    A row present in consecutive versions forms one span; ``disappeared_in``
    is the first version without it, NULL while it is still current. A row
    that comes back later starts a new span. The rows are dealt out by the
    size of the stored versions, so that a longer history gets more tasks.
    """
    latest = store.latest()
    tasks = partitions_for(store.spark, [store.versions_path])
    history = store.history().repartition(tasks, *SUMMARY_COLUMNS)
    span = Window.partitionBy(*SUMMARY_COLUMNS).orderBy("version")
    spans = history.withColumn("span", F.col("version") - F.row_number().over(span))
    runs = (spans.groupBy(*SUMMARY_COLUMNS, "span")
            .agg(F.min("version").alias("appeared_in"), F.max("version").alias("last_seen")))
    newest = F.lit(latest.version if latest else 0)
    return runs.select(*SUMMARY_COLUMNS, "appeared_in",
                       F.when(F.col("last_seen") < newest, F.col("last_seen") + 1)
                       .cast("bigint").alias("disappeared_in"))
