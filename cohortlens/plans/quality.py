"""Input checks: row counts, exact repeats, broken keys and dimension anomalies.

These explain why students drop out of, or are counted twice in, the
cohort: point-in-time lookups against overlapping or gapped versions,
dimensions with no or several current rows, and course rows that cannot
be placed in a subject.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.joins import active_rows, lookup
from cohortlens.sources.schemas import JOIN_KEYS, TABLE_NAMES
from cohortlens.sources.store import clustered_for_write
from cohortlens.sources.tables import Warehouse


def table_quality(df: DataFrame, name: str, keys: tuple[str, ...]) -> DataFrame:
    """One row: rows, rows beyond the first copy of each distinct row, rows with a NULL key.

    Groups by every column once (NULLs compare equal), so the counts need a
    single shuffle of pre-aggregated rows.
    """
    missing = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(missing, F.col("copies")).otherwise(0)), F.lit(0))
        .cast("bigint").alias("null_key_rows"))


def input_quality_counts(w: Warehouse) -> DataFrame:
    parts = [table_quality(w.table(n), n, JOIN_KEYS[n]) for n in TABLE_NAMES]
    return reduce(DataFrame.unionByName, parts)


def unmatched_course_rows(w: Warehouse) -> DataFrame:
    """Course rows with no offering, or no subject version valid at their term."""
    offerings = w.dim_course.select("course_key", "term_key", "ipeds_cip_key").distinct()
    subjects = lookup(
        w.dim_ipeds_cip.select("ipeds_cip_key", "begin_term_key", "end_term_key"))
    placed = (offerings.join(subjects, "ipeds_cip_key")
              .where(F.col("term_key").between(F.col("begin_term_key"), F.col("end_term_key")))
              .select("course_key", "term_key").distinct()
              .withColumn("has_subject", F.lit(True)))
    offered = (offerings.select("course_key", "term_key").distinct()
               .withColumn("has_offering", F.lit(True)))
    rows = (w.fact_course_enrollments
            .join(lookup(offered), ["course_key", "term_key"], "left")
            .join(lookup(placed), ["course_key", "term_key"], "left"))
    reason = (F.when(F.col("has_offering").isNull(), "no_offering")
              .when(F.col("has_subject").isNull(), "no_subject"))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*w.fact_course_enrollments.columns, "reason"))


def course_rows_dedup(w: Warehouse) -> DataFrame:
    """Course enrollment rows with exact repeats removed (NULLs compare equal).

    The distinct runs first, with map-side partial aggregation, so even a
    group of copies holding a large share of the table leaves each map task
    as one row. The distinct rows are then range-partitioned by term,
    person, course and load time for a write partitioned by term: each task
    writes into one or two term folders, and the extra columns split a
    person with very many rows in one term over several tasks.
    """
    return clustered_for_write(w.fact_course_enrollments.distinct(), "term_key",
                               "person_key", "course_key", "loaded_at")


def _ordered_versions(versions: DataFrame, key: str) -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.col("begin_term_key").asc_nulls_last(),
                                            F.col("end_term_key").asc_nulls_last())
    return versions.withColumns({
        "prev_end": F.lag("end_term_key").over(order),
        "is_later": F.row_number().over(order) > 1,
    })


def _terms_up_to(dim_term: DataFrame) -> tuple[DataFrame, int, int, int]:
    """A dense map from every key in the calendar's span to the terms at or before it.

    Returns the map (columns ``x``, ``terms_up_to``) and the first key, the
    last key and the number of terms. The calendar is a small dimension; its
    span (last key minus first) bounds the map's size.
    """
    calendar = dim_term.select("term_key").where(F.col("term_key").isNotNull()).distinct()
    first, last, total = calendar.agg(
        F.min("term_key"), F.max("term_key"), F.count(F.lit(1))).first()
    in_order = Window.orderBy("term_key")
    dense = (calendar
             .select("term_key", F.row_number().over(in_order).alias("terms_up_to"),
                     F.lead("term_key").over(in_order).alias("next_key"))
             .select(F.explode(F.sequence(
                         "term_key", F.coalesce(F.col("next_key") - 1, F.col("term_key"))))
                     .alias("x"), "terms_up_to"))
    return dense, first, last, total


def _gap_marks(pairs: DataFrame, dim_term: DataFrame, key: str) -> DataFrame:
    """Version pairs with some calendar term strictly between previous end and next begin.

    The terms strictly between ``prev_end`` and ``begin_term_key`` number
    ``terms_up_to(begin - 1) - terms_up_to(prev_end)``; both counts are
    equality lookups in the dense calendar map, so no range join is needed.
    """
    dense, first, last, total = _terms_up_to(dim_term)
    if not total:
        return pairs.where(F.lit(False))

    def count_at(df: DataFrame, at, name: str) -> DataFrame:
        probe = f"_{name}_probe"
        found = lookup(dense.select(F.col("x").alias(probe), F.col("terms_up_to").alias(name)))
        df = df.withColumn(probe, F.least(at, F.lit(last))).join(found, probe, "left")
        value = (F.when(at < first, F.lit(0)).when(at >= last, F.lit(total))
                 .otherwise(F.coalesce(F.col(name), F.lit(0))))
        return df.withColumn(name, value).drop(probe)

    counted = count_at(pairs, F.col("begin_term_key") - 1, "upto_begin")
    counted = count_at(counted, F.col("prev_end"), "upto_prev_end")
    gap = F.col("upto_begin") - F.col("upto_prev_end") > 0
    return counted.where(gap).drop("upto_begin", "upto_prev_end")


def _version_anomalies(versions: DataFrame, dim_term: DataFrame, key: str) -> DataFrame:
    """Per key: overlapping and gapped consecutive versions and open (NULL) ends."""
    ordered = _ordered_versions(versions, key)
    pairs = ordered.where(F.col("is_later") & F.col("prev_end").isNotNull())
    base = ordered.select(
        key,
        F.when(F.col("is_later") & (F.col("begin_term_key") <= F.col("prev_end")), 1)
        .otherwise(0).alias("overlap"),
        F.lit(0).alias("gap"),
        F.when(F.col("end_term_key").isNull(), 1).otherwise(0).alias("null_end"))
    gaps = _gap_marks(pairs, dim_term, key).select(
        key, F.lit(0).alias("overlap"), F.lit(1).alias("gap"), F.lit(0).alias("null_end"))
    return (base.unionByName(gaps).groupBy(key)
            .agg(F.sum("overlap").cast("bigint").alias("overlaps"),
                 F.sum("gap").cast("bigint").alias("gaps"),
                 F.sum("null_end").cast("bigint").alias("null_ends")))


def person_version_anomalies(w: Warehouse) -> DataFrame:
    copies = (w.dim_person.groupBy(*w.dim_person.columns)
              .agg(F.count(F.lit(1)).alias("copies")))
    repeats = copies.groupBy("person_key").agg(
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeated_rows"))
    anomalies = _version_anomalies(copies.drop("copies"), w.dim_term, "person_key")
    out = repeats.join(anomalies, "person_key")
    return out.where((F.col("repeated_rows") > 0) | (F.col("overlaps") > 0)
                     | (F.col("gaps") > 0) | (F.col("null_ends") > 0))


def subject_version_anomalies(w: Warehouse) -> DataFrame:
    versions = w.dim_ipeds_cip.distinct()
    out = _version_anomalies(versions, w.dim_term, "ipeds_cip_key")
    return out.where((F.col("overlaps") > 0) | (F.col("gaps") > 0) | (F.col("null_ends") > 0))


def _active_row_check(dimension: DataFrame, key: str) -> DataFrame:
    counts = dimension.groupBy(key).agg(
        F.count_if(F.col("active_flag") == "A").alias("active_rows"),
        F.count(F.lit(1)).alias("all_rows"))
    return counts.where(F.col("active_rows") != 1)


def campus_active_row_check(w: Warehouse) -> DataFrame:
    return _active_row_check(w.dim_campus, "campus_key")


def institution_active_row_check(w: Warehouse) -> DataFrame:
    return _active_row_check(w.dim_institution, "institution_key")


def campus_name_collisions(w: Warehouse) -> DataFrame:
    return (active_rows(w.dim_campus).groupBy("campus_name")
            .agg(F.countDistinct("campus_key").alias("campus_keys"))
            .where(F.col("campus_keys") > 1))


def shared_person_ids(w: Warehouse) -> DataFrame:
    return (w.dim_person.groupBy("hei_person_id")
            .agg(F.countDistinct("person_key").alias("person_keys"))
            .where(F.col("person_keys") > 1))


def utc_date(ts):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def late_loaded_rows(w: Warehouse, grace_days: int = 30) -> DataFrame:
    """Course rows loaded more than ``grace_days`` after their term ended, per term."""
    terms = lookup(w.dim_term.select("term_key", "term_end_date"))
    days = F.datediff(utc_date(F.col("loaded_at")), F.col("term_end_date"))
    late = (w.fact_course_enrollments.select("term_key", "loaded_at").join(terms, "term_key")
            .withColumn("days_late", days).where(F.col("days_late") > grace_days))
    return late.groupBy("term_key").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max("days_late").cast("int").alias("max_days_late"))
