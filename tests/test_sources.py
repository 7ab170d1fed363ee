"""Opening inputs: declared schemas are enforced and new files are never missed."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortlens.sources.schemas import SCHEMAS
from cohortlens.sources.tables import SchemaMismatch, Warehouse


def _terms(spark, keys):
    rows = [(k, "AU", 2010, 2009, "AU 2009", dt.date(2009, 9, 1), dt.date(2009, 12, 15))
            for k in keys]
    return spark.createDataFrame(rows, SCHEMAS["dim_term"])


def test_rows_landing_later_are_read(spark, tmp_path):
    base = str(tmp_path)
    _terms(spark, [2102]).write.parquet(f"{base}/dim_term.parquet")
    assert Warehouse.load(spark, base).dim_term.count() == 1
    _terms(spark, [2104, 2106]).write.mode("append").parquet(f"{base}/dim_term.parquet")
    assert Warehouse.load(spark, base).dim_term.count() == 3


def test_changed_column_type_fails_at_open(spark, tmp_path):
    base = str(tmp_path)
    terms = _terms(spark, [2102])
    wrong = terms.withColumn("academic_year", terms["academic_year"].cast("string"))
    wrong.write.parquet(f"{base}/dim_term.parquet")
    with pytest.raises(SchemaMismatch, match="academic_year"):
        Warehouse.load(spark, base).dim_term
