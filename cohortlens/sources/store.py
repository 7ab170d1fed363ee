"""Stored tables: the student summary and other job outputs.

Outputs live under a *workspace*: ``<spark.checkpoint.dir>/cohortlens`` on a
cluster, so every executor and later job sees them. Only a local session
(a laptop run, a test) without a checkpoint folder gets a fresh temporary
one; on a cluster a missing setting is an error.

The student summary is written partitioned by ``academic_year`` and read
back with its declared schema; reports read it instead of recomputing it.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY_SCHEMA = T.StructType([
    T.StructField(name, dtype, True) for name, dtype in [
        ("hei_person_id", T.StringType()), ("institution_code", T.StringType()),
        ("institution_key", T.LongType()), ("campus_code", T.StringType()),
        ("campus_key", T.LongType()), ("first_time", T.StringType()),
        ("pell_efc_eligible", T.StringType()), ("full_time", T.StringType()),
        ("part_time", T.StringType()), ("age", T.IntegerType()),
        ("age_range", T.StringType()), ("race", T.StringType()),
        ("appalachian", T.StringType()), ("first_inst_enroll_term_key", T.IntegerType()),
        ("academic_year", T.IntegerType()),
        ("ft_sch_att", T.DecimalType(15, 2)), ("ft_sch_cpl", T.DecimalType(15, 2)),
        ("st_sch_att", T.DecimalType(15, 2)), ("st_sch_cpl", T.DecimalType(15, 2)),
        ("tt_sch_att", T.DecimalType(15, 2)), ("tt_sch_cpl", T.DecimalType(15, 2)),
        ("college_math_taken", T.StringType()), ("college_english_taken", T.StringType()),
        ("dev_math_taken", T.StringType()), ("dev_english_taken", T.StringType()),
        ("college_math_complete", T.StringType()),
        ("college_english_complete", T.StringType()),
    ]
])
SUMMARY_PARTITION = "academic_year"


def workspace_dir(spark: SparkSession) -> str:
    """Shared folder for stored outputs, from the session's checkpoint setting."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/") + "/cohortlens"
    current = spark.sparkContext.getCheckpointDir()
    if current is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder every executor can reach; "
                "stored outputs and streaming state are kept under it")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlens-"))
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") + "/cohortlens"


def dataset_tag(*parts: object) -> str:
    """Short stable name for a stored output derived from its inputs."""
    return hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:16]


def output_path(spark: SparkSession, kind: str, *parts: object) -> str:
    return f"{workspace_dir(spark)}/{kind}/{dataset_tag(*parts)}"


def input_signature(spark: SparkSession, paths: list[str]) -> str:
    """Size, file count and modification time of each input path, from file-system metadata.

    A stored output derived from these inputs is tagged with this value, so
    rewriting an input in place leads to a new output instead of a stale
    one. Only directory listings are read, never data.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        if not fs.exists(hpath):
            parts.append(f"{path}:missing")
            continue
        summary = fs.getContentSummary(hpath)
        modified = fs.getFileStatus(hpath).getModificationTime()
        parts.append(f"{path}:{summary.getLength()}:{summary.getFileCount()}:{modified}")
    return dataset_tag(*parts)


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
#: Stored or shuffled bytes that one task of a job over large inputs takes in. In memory
#: they take several times that, in each of the sorts and aggregates that a task holds at once.
TASK_BYTES = 4 << 20
#: Files that one task writes side by side; only for more it sorts its rows by file first.
OPEN_FILES = 8


def tasks_for(spark: SparkSession, paths: list[str], task_bytes: int | None = None) -> int:
    """Tasks of ``task_bytes`` (``TASK_BYTES`` by default) that the files under ``paths`` make."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    size = 0
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        if fs.exists(hpath):
            size += fs.getContentSummary(hpath).getLength()
    return -(-size // (task_bytes or TASK_BYTES))


def partitions_for(spark: SparkSession, paths: list[str]) -> int:
    """Shuffle partitions for a job over these inputs: more than the session's for large ones.

    With a fixed number the memory of each task would grow with the inputs.
    """
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS)), tasks_for(spark, paths))


@contextmanager
def sized_tasks(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Jobs started inside shuffle into ``partitions``, and no task takes in much over ``TASK_BYTES``.

    The session's own settings are put back afterwards.
    """
    settings = {SHUFFLE_PARTITIONS: str(partitions),
                "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES),
                "spark.sql.files.maxPartitionBytes": str(TASK_BYTES),
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES)}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Write a new version of the output at ``path`` and make it the current one.

    ``write`` fills a new folder. Only when it is complete does a row in
    ``published`` point to it, so readers keep the version before until then,
    also when a run stops half-way. Older versions stay for open readers and
    are left to the workspace's retention.
    """
    folder = f"{path}/{uuid.uuid4().hex}"
    write(folder)
    (spark.range(0, 1, 1, 1).select(F.lit(time.time_ns()).alias("at"), F.lit(folder).alias("folder"))
     .write.mode("append").parquet(f"{path}/published"))
    return folder


def published(spark: SparkSession, path: str) -> str | None:
    """Folder of the current version at ``path``, or None before the first."""
    try:
        versions = spark.read.schema("at long, folder string").parquet(f"{path}/published")
        return versions.agg(F.max_by("folder", "at")).first()[0]
    except AnalysisException:
        return None


def _bucket_table(folder: str) -> str:
    return f"stage_{folder.rsplit('/', 1)[-1]}"


def write_bucketed(df: DataFrame, folder: str, key: str, buckets: int) -> None:
    """Store ``df`` in ``buckets`` files by a hash of ``key``."""
    (df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", folder)
     .saveAsTable(_bucket_table(folder)))


def read_bucketed(spark: SparkSession, folder: str, key: str, buckets: int) -> DataFrame:
    """Rows stored by ``write_bucketed``; grouping them by ``key`` and more needs no shuffle."""
    table = _bucket_table(folder)
    if not spark.catalog.tableExists(table):  # stored by another application
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                            for f in spark.read.parquet(folder).schema.fields)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet "
                  f"CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{folder}'")
    return spark.table(table)


def clustered_for_write(df: DataFrame, partition_col: str, *spread_cols: str) -> DataFrame:
    """Range-partition ``df`` on (``partition_col``, ``spread_cols``...) before a partitioned write.

    After a hash shuffle every task holds rows of every folder value and
    writes one file per value, so thousands of tasks give thousands of files
    per folder. Range partitioning gives each task a contiguous slice, so it
    writes into one or two folders; ``spread_cols`` split a large folder
    value, and a large value of the first spread column, over several tasks.
    """
    return df.repartitionByRange(partition_col, *spread_cols)


def write_summary(summary: DataFrame, path: str) -> None:
    rows = clustered_for_write(summary.select(*[f.name for f in SUMMARY_SCHEMA.fields]),
                               SUMMARY_PARTITION, "hei_person_id", "campus_key",
                               "first_inst_enroll_term_key")
    rows.write.mode("overwrite").partitionBy(SUMMARY_PARTITION).parquet(path)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    return stored.select(*[f.name for f in SUMMARY_SCHEMA.fields])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table_back(spark: SparkSession, path: str, schema: T.StructType,
                    columns: list[str] | None = None) -> DataFrame:
    stored = spark.read.schema(schema).parquet(path)
    return stored.select(*(columns or [f.name for f in schema.fields]))
