"""Helpers shared by the operators: stored intermediate tables and word splitting."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.store import workspace_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once under the shared workspace and read it back.

    Later steps then start from the files instead of recomputing ``df``, also
    after executors are lost, and Spark knows the table's size when it plans
    a join. The folder is new for each call and is left to the workspace's
    retention.
    """
    path = f"{workspace_dir(df.sparkSession)}/llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column | str) -> Column:
    """A short key under which equal texts meet: two 64-bit hashes of different seeds."""
    text = F.col(text) if isinstance(text, str) else text
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit("key"), text).alias("b"))


def set_aside(documents: DataFrame, *working: str) -> tuple[DataFrame, dict[str, str]]:
    """Free the names of an operator's ``working`` columns, which the input may have as well.

    Returns the renamed table, and what ``withColumnsRenamed`` takes to undo it.
    """
    taken, back = {c.lower() for c in (*documents.columns, *working)}, {}
    for column in documents.columns:
        if column.lower() in working:
            name = f"{column}_"
            while name.lower() in taken:
                name += "_"
            taken.add(name.lower())
            back[name] = column
    return documents.withColumnsRenamed({old: new for new, old in back.items()}), back


def split_words(text: Column | str, separators: str) -> Column:
    """Words between runs of the ``separators`` character class; NULL for a NULL text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(text, f"[{separators}]+"), "")
