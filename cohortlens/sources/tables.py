"""Opening the warehouse inputs.

``read_table`` opens one input by name under a base location (a folder of
``<name>.parquet`` datasets, local or on a cluster file system) and checks it
against its declared schema. ``Warehouse`` bundles the nine inputs so that
plans receive DataFrames, never paths; a job that needs a modified input
(a stream's landed rows, an earlier snapshot) swaps it with
``Warehouse.replace``.
"""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.schemas import SCHEMAS
from cohortlens.sources.store import input_signature, partitions_for, sized_tasks


class SchemaMismatch(ValueError):
    """An input lacks a declared column or stores it with another type."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of ``name`` and project it.

    Raises ``SchemaMismatch`` on a missing column or a type difference;
    extra columns are dropped, so scans read only declared columns.
    """
    declared = SCHEMAS[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read input ``name`` from ``base_dir`` with its declared schema."""
    return conform(spark.read.parquet(table_path(base_dir, name)), name)


_OPENED: dict[tuple[str, str, str, str], DataFrame] = {}


def open_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``read_table``, remembered per session while the input's files stay the same.

    A DataFrame fixes its file listing when it is created, so the memo is
    keyed by the input's size, file count and modification time as well:
    files landing in or replacing an input give a fresh read, never a stale
    listing. Checking that costs one metadata call, not a schema read.
    """
    path = table_path(base_dir, name)
    key = (spark.sparkContext.applicationId, path, name, input_signature(spark, [path]))
    if key not in _OPENED:
        _OPENED[key] = read_table(spark, base_dir, name)
    return _OPENED[key]


class Warehouse:
    """The nine inputs; each is opened (and its schema checked) on first use."""

    def __init__(self, tables: dict[str, DataFrame] | None = None,
                 spark: SparkSession | None = None, base_dir: str | None = None):
        self._tables = dict(tables or {})
        self._spark = spark
        self._base_dir = base_dir

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "Warehouse":
        return cls(spark=spark, base_dir=base_dir)

    @classmethod
    def from_schema(cls, spark: SparkSession, schema: str) -> "Warehouse":
        """The inputs as tables of the catalog schema ``schema``."""
        return cls({name: conform(spark.table(f"{schema}.{name}"), name) for name in SCHEMAS})

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._tables:
            if self._spark is None:
                raise KeyError(f"{name} was not given")
            self._tables[name] = open_table(self._spark, self._base_dir, name)
        return self._tables[name]

    def sized_tasks(self) -> AbstractContextManager[None]:
        """Jobs started inside have tasks of about one size, and more of them for larger inputs.

        Inputs without a base location keep the session's settings.
        """
        if self._base_dir is None:
            return nullcontext()
        paths = [table_path(self._base_dir, name) for name in SCHEMAS]
        return sized_tasks(self._spark, partitions_for(self._spark, paths))

    def replace(self, **tables: DataFrame) -> "Warehouse":
        """A warehouse with some inputs swapped, e.g. streamed or earlier rows."""
        unknown = set(tables) - set(SCHEMAS)
        if unknown:
            raise KeyError(sorted(unknown))
        out = Warehouse(self._tables, self._spark, self._base_dir)
        out._tables.update({n: conform(df, n) for n, df in tables.items()})
        return out

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)
