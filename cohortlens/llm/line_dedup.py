"""Removing boilerplate lines that spread over many sites.

Each distinct line carries a HyperLogLog sketch of the sites it stands on;
sketches merge as Spark aggregates. Lines whose estimate lies near the
threshold get an exact distinct count. A line on at least ``min_sites`` sites
is boilerplate and goes from every document, with one exception: the lines of
a document that was copied to many sites are widespread as well, and such
copies stay whole for near-duplicate removal. A document is a copy if more
than half of it would go and its whole text, or a long run of its lines in
order, also stands in another document. A long licence is such a run too, but
it also stands under pages that hold more than it.

Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import set_aside, stored, text_key

#: Sketch size as a power of two, and the relative error beyond which an estimate is trusted:
#: six standard errors of 1.04 / sqrt(2 ** 12).
SKETCH_LG_K, TRUSTED_ERROR = 12, 0.1
#: Lines in a row, blank ones left out, that show a copy.
RUN = 8


def _lines(text: str):
    return F.split(text, "\n")


def _key(line):
    """Lines are compared without the white space around them; blank lines have no key."""
    bare = F.btrim(line, F.lit(" \t\r\v\f"))
    return F.when(bare != "", F.xxhash64(bare))


def widespread_lines(documents: DataFrame, min_sites: int, site: str = "source",
                     text: str = "text") -> DataFrame:
    """Keys of the lines that stand on at least ``min_sites`` sites, as ``line``.

    A NULL site counts for none. Lines that differ only in surrounding white
    space are one line.
    """
    lines = (documents.select(F.col(site).cast("string").alias("site"),
                              F.explode(_lines(text)).alias("line"))
             .select("site", _key(F.col("line")).alias("line"))
             .filter("line is not null and site is not null"))
    margin = max(1, round(min_sites * TRUSTED_ERROR))
    spread = stored(
        lines.groupBy("line").agg(F.hll_sketch_agg("site", SKETCH_LG_K).alias("sites"))
        .select("line", F.hll_sketch_estimate("sites").alias("sites"))
        .filter(F.col("sites") >= min_sites - margin))
    sure = spread.filter(F.col("sites") > min_sites + margin).select("line")
    near = spread.filter(F.col("sites") <= min_sites + margin).select("line")
    counted = (lines.join(near, "line", "left_semi").groupBy("line")
               .agg(F.countDistinct("site").alias("sites"))
               .filter(F.col("sites") >= min_sites).select("line"))
    return sure.unionByName(counted)


def _kept(text: str):
    """The lines of a text that are not among its ``shared_lines``."""
    return F.filter(_lines(text), lambda x: ~F.coalesce(
        F.array_contains("shared_lines", _key(x)), F.lit(False)))


def _copies(documents: DataFrame, found: DataFrame, text: str) -> DataFrame:
    """``text_key`` of the texts that are copies, among those with ``shared_lines``."""
    keys = F.filter(F.transform(_lines(text), _key), F.isnotnull)
    runs = F.when(F.size("keys") >= RUN, F.transform(
        F.filter(F.transform(F.sequence(F.lit(1), F.size("keys") - RUN + 1),
                             lambda i: F.slice("keys", i, RUN)),
                 lambda run: F.forall(run, lambda x: F.array_contains("shared_lines", x))),
        lambda run: F.xxhash64(run)))
    passages = stored(
        documents.select(F.col(text), text_key(text).alias("text_key")).join(found, "text_key")
        .select("text_key", "shared_lines", keys.alias("keys"),
                (2 * F.length(F.array_join(_kept(text), "\n")) < F.length(text)).alias("mostly"))
        .filter(F.col("mostly") | (F.size("shared_lines") > 1))
        .withColumn("runs", F.coalesce(runs, F.array().cast("array<bigint>")))
        .select("text_key", "mostly", F.explode(F.array_distinct(F.when(
            F.col("mostly"), F.array_append("runs", F.xxhash64("keys"))).otherwise(F.col("runs"))))
            .alias("passage")))
    copied = stored(passages.groupBy("passage")
                    .agg(F.count(F.lit(1)).alias("texts"), F.avg(F.col("mostly").cast("int")).alias("share"))
                    .filter("texts > 1 and share > 0.5").select("passage"))
    return passages.filter("mostly").join(copied, "passage", "left_semi").select("text_key").distinct()


def remove_boilerplate(documents: DataFrame, min_sites: int = 10, site: str = "source",
                       text: str = "text") -> DataFrame:
    """``documents`` without boilerplate lines, with ``n_lines`` and ``n_removed``.

    All other columns and all rows stay. A NULL text stays NULL with no lines;
    an empty text is one blank line. Existing columns of the two added names
    are replaced.
    """
    documents, names = set_aside(documents.drop("n_lines", "n_removed"), "text_key", "shared_lines", "kept")
    columns = documents.columns
    boilerplate = stored(widespread_lines(documents, min_sites, site, text))
    found = stored(documents.select(text_key(text).alias("text_key"), F.explode(_lines(text)).alias("l"))
             .select("text_key", _key(F.col("l")).alias("line"))
             .join(boilerplate, "line")
             .groupBy("text_key").agg(F.collect_set("line").alias("shared_lines")))
    cleaned = found.join(_copies(documents, found, text), "text_key", "left_anti")
    marked = (documents.select(*columns, text_key(text).alias("text_key"))
              .join(cleaned, "text_key", "left")
              .withColumn("kept", F.when(F.col("shared_lines").isNotNull(), _kept(text))))
    lines = _lines(text)
    return marked.select(
        *[F.coalesce(F.array_join("kept", "\n"), F.col(text)).alias(text) if c == text else c
          for c in columns],
        F.when(F.col(text).isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).cast("long").alias("n_removed")
    ).withColumnsRenamed(names)
