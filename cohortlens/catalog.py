"""Running the reports on named catalog tables and publishing them by name."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_RULES, CohortRules
from cohortlens.plans import cohort, reports
from cohortlens.sources.schemas import TABLE_NAMES
from cohortlens.sources.store import workspace_dir
from cohortlens.sources.tables import Warehouse, table_path


def ensure_schema(spark: SparkSession, schema: str) -> None:
    """Create ``schema`` under the workspace unless the catalog has it."""
    if not spark.catalog.databaseExists(schema):
        spark.sql(f"CREATE DATABASE {schema} LOCATION '{workspace_dir(spark)}/catalog/{schema}'")


def register_inputs(spark: SparkSession, base_dir: str, schema: str) -> None:
    """Make the input files of ``base_dir`` available as tables of ``schema``.

    The tables point at the files; tables that exist already are left alone
    and only have their file listing renewed.
    """
    ensure_schema(spark, schema)
    for name in TABLE_NAMES:
        table = f"{schema}.{name}"
        if spark.catalog.tableExists(table):
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, path=table_path(base_dir, name), source="parquet")


def _publish(rows: DataFrame, schema: str, name: str) -> DataFrame:
    """Replace ``schema.name``; its files go to a new folder, so open readers keep theirs."""
    spark = rows.sparkSession
    folder = f"{workspace_dir(spark)}/published/{name}-{uuid.uuid4().hex[:12]}"
    rows.write.mode("overwrite").option("path", folder).saveAsTable(f"{schema}.{name}")
    return spark.table(f"{schema}.{name}")


def publish_reports(spark: SparkSession, source_schema: str, target_schema: str,
                    institution_code: str | None = None,
                    rules: CohortRules = DEFAULT_RULES) -> DataFrame:
    """Publish ``student_summary`` and ``gateway_report`` in ``target_schema``.

    The nine inputs are read by name from ``source_schema``. With an
    ``institution_code`` the report covers that institution alone; the
    summary always covers all. Returns each published table's row count.
    """
    w = Warehouse.from_schema(spark, source_schema)
    ensure_schema(spark, target_schema)
    summary = _publish(cohort.student_summary(w, rules), target_schema, "student_summary")
    report = _publish(reports.gateway_report(summary, w.dim_term, w.dim_campus, rules,
                                             institution_code), target_schema, "gateway_report")

    def counted(table: DataFrame, name: str) -> DataFrame:
        return table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")

    return counted(summary, "student_summary").unionByName(counted(report, "gateway_report"))
