"""A table of running totals, kept current by the updates of a stream.

Layout under one root folder:

* ``changes/after=<m>/batch_id=<n>/``: the rows that micro-batch ``n`` recorded,
  after the last merge at batch ``m`` (-1 before the first);
* ``merged/upto=<m>/``: the row of every key as of batch ``m``;
* ``marks/``: one row for each finished merge.

Readers take the newest marked merge and the changes after it, so what they
read does not grow with the number of batches. A merge without a mark counts
for nothing: the batch that made it is replayed after a stop and merges again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Column with the micro-batch that a row comes from.
BATCH = "batch_id"


def read_or_none(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


class RunningTable:
    """Rows of ``schema``, one for each value of ``keys``, of which NULL is one.

    Each batch gives whole new rows for the keys it touches. All changes are
    merged into one table every ``merge_every`` batches.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str],
                 merge_every: int = 20):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.keys, self.merge_every = list(keys), merge_every

    def merged_upto(self) -> int:
        """The last batch that the newest finished merge holds; -1 before the first."""
        marks = read_or_none(self.spark, f"{self.root}/marks", "upto bigint")
        newest = None if marks is None else marks.agg(F.max("upto")).first()[0]
        return -1 if newest is None else newest

    def record(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Take in the updated ``rows`` of a batch; a replayed batch changes nothing.

        Returns the same rows, read from the table where they were written to it.
        """
        upto = self.merged_upto()
        if upto >= batch_id:
            return rows
        path = f"{self.root}/changes/after={upto}/{BATCH}={batch_id}"
        rows.select(*self.schema.names).write.mode("overwrite").parquet(path)
        if batch_id - upto >= self.merge_every:
            self.current().write.mode("overwrite").parquet(f"{self.root}/merged/upto={batch_id}")
            (self.spark.range(batch_id, batch_id + 1, 1, 1).select(F.col("id").alias("upto"))
             .write.mode("append").parquet(f"{self.root}/marks"))
        return self.spark.read.schema(self.schema).parquet(path)

    def current(self, within: DataFrame | None = None) -> DataFrame:
        """The row of every key as of the last batch.

        ``within`` keeps only keys that agree with one of its rows in the
        columns it has. They are picked before changes are put together.
        """
        def picked(rows: DataFrame) -> DataFrame:
            return rows if within is None else rows.join(within, within.columns, "left_semi")

        upto = self.merged_upto()
        dated = T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])
        rows = read_or_none(self.spark, f"{self.root}/changes/after={upto}", dated)
        if upto >= 0:
            merged = self.spark.read.schema(self.schema).parquet(f"{self.root}/merged/upto={upto}")
            if rows is None:
                return picked(merged)
            rows = rows.unionByName(merged.withColumn(BATCH, F.lit(upto).cast("bigint")))
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        return self._by_key(picked(rows)).select(*self.schema.names)

    def _by_key(self, rows: DataFrame) -> DataFrame:
        """One row per key from the recorded ``rows``, each with its batch."""
        # column by column, since numbers can be aggregated by hash and a struct has to be sorted
        return rows.groupBy(*self.keys).agg(*[
            F.max_by(c, BATCH).alias(c) for c in self.schema.names if c not in self.keys])


class RunningSums(RunningTable):
    """A running table of which each batch gives what it adds to its keys.

    Nothing about earlier batches has to be known to record one, so a stream
    of sums needs no state beside this table. A sum of NULLs alone is NULL.
    """

    def _by_key(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[
            F.sum(f.name).cast(f.dataType).alias(f.name)
            for f in self.schema.fields if f.name not in self.keys])
