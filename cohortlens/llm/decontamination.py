"""Finding benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of ``WINDOW`` consecutive words. The
shingles of a window are ordered by how rare they are in the documents. To
contain the whole window a document must contain every shingle, so the rarest
one is the only prefix a join needs. Its place in the document fixes where the
window would start: the window must fit into the text there, and its words
must then be equal one by one.

Only built-in Spark functions are used. The benchmark side of the joins is
broadcast in blocks of a measured size, so a larger benchmark takes more
blocks rather than larger broadcasts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import set_aside, split_words, stored, text_key

WINDOW = 13
SHINGLE = 4
#: Characters that separate words: all of ASCII but letters and digits.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
BLOCK_BYTES = 16 << 20


def _plain_case(words: Column) -> Column:
    """Lower-case A to Z only."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    joined = F.translate(F.array_join(words, " "), upper, upper.lower())
    return F.when(F.size(words) > 0, F.split(joined, " ")).otherwise(words)


def _with_shingles(rows: DataFrame, words: str, width: int) -> DataFrame:
    """Add ``shingles``: hashes of all runs of ``width`` words (up to ``SHINGLE``), in any case.

    Each step is a column of its own, so that Spark computes it once.
    """

    def joined(column: str, by: int) -> Column:
        rest = F.greatest(F.size(column) - by, F.lit(0))
        return F.zip_with(F.slice(column, 1, rest), F.slice(column, by + 1, rest),
                          lambda a, b: F.xxhash64(a, b))

    rows = rows.withColumn("shingles", F.transform(words, lambda w: F.xxhash64(F.lower(w))))
    for by in {1: (), 2: (1,), 3: (1, 1), 4: (1, 2)}[width]:
        rows = rows.withColumn("shingles", joined("shingles", by))
    return rows


def _windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of all items with the items they come from."""
    words = benchmark.select(
        "item_id", _plain_case(split_words("text", SEPARATORS)).alias("w")).filter("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - WINDOW + 1, F.lit(1)))
    return (words.select("item_id", "w", F.explode(starts).alias("start"))
            .select("item_id", F.slice("w", F.col("start"), WINDOW).alias("words"))
            .groupBy("words").agg(F.collect_set("item_id").alias("items")))


def _blocks(table: DataFrame, key: str, row_bytes: Column) -> list[DataFrame]:
    """Split ``table`` by ``key`` into parts of about ``BLOCK_BYTES`` at most, to be broadcast."""
    size = table.agg(F.sum(row_bytes)).first()[0] or 0
    n = -(-int(size) // BLOCK_BYTES)
    return [F.broadcast(table.filter(F.pmod(F.xxhash64(key), F.lit(n)) == i)) for i in range(n)]


def _by_rarest_shingle(documents: DataFrame, windows: DataFrame, width: int, text: str) -> DataFrame:
    """Each window with the shingle of it that occurs least often in the documents."""
    listed = (_with_shingles(windows, "words", width)
              .select("words", "items", F.posexplode_outer("shingles").alias("offset", "shingle")))
    distinct = stored(listed.select("shingle").distinct())
    found = (_with_shingles(documents.select(split_words(text, SEPARATORS).alias("w")), "w", width)
             .select(F.explode_outer("shingles").alias("shingle")))
    counts = [found.join(block, "shingle").groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
              for block in _blocks(distinct, "shingle", F.lit(16))]
    ranked = listed.join(reduce(DataFrame.unionByName, counts), "shingle")
    # a window with a shingle that no document has cannot occur
    return (ranked.groupBy("words")
            .agg(F.min(F.struct("n", "offset", "shingle")).alias("rarest"),
                 F.first("items").alias("items"),
                 F.count(F.lit(1)).alias("present"))
            .filter(F.col("present") == F.size("words") - width + 1)
            .select("words", "items", "rarest.offset", "rarest.shingle"))


def _occurrences(documents: DataFrame, benchmark: DataFrame, text: str) -> DataFrame | None:
    """Places where a window occurs: ``text_key``, first word ``start``, ``length``, ``items``."""
    windows = stored(_windows(benchmark))
    length = F.size("words")
    widths = sorted(r[0] for r in windows.select(F.least(length, F.lit(SHINGLE))).distinct()
                    .collect())
    found = []
    for width in widths:
        of_width = windows.filter(F.least(length, F.lit(SHINGLE)) == width)
        index = stored(_by_rarest_shingle(documents, of_width, width, text))
        texts = documents.select(text_key(text).alias("text_key"),
                                 split_words(text, SEPARATORS).alias("doc_words"))
        placed = _with_shingles(texts, "doc_words", width).select(
            "text_key", "doc_words", F.posexplode_outer("shingles").alias("at", "shingle"))
        bytes_of = F.octet_length(F.array_join("words", " ")) + 16 * F.size("words") + 100
        for block in _blocks(index, "shingle", bytes_of):
            start = F.col("at") - F.col("offset")
            fits = (start >= 0) & (start + length <= F.size("doc_words"))
            there = F.slice("doc_words", F.greatest(start, F.lit(0)) + 1, length)
            found.append(placed.join(block, "shingle").filter(fits)
                         .filter(_plain_case(there) == F.col("words"))
                         .select("text_key", start.alias("start"), length.alias("length"), "items"))
    return reduce(DataFrame.unionByName, found) if found else None


def mark_contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                       one_in: int = 20) -> DataFrame:
    """``documents`` with the benchmark words and items that each text holds.

    Adds ``n_words``; ``n_hit``, the words inside any occurrence of a window;
    ``items``, the sorted ids of the items with such windows, as strings; and
    ``contaminated``, whether at least one word in ``one_in`` is such a hit.
    Existing columns of these names are replaced. NULL and empty texts hold no
    words and are clean. Items without words are never found; an item shorter
    than a window is found as a whole. Letter case of A to Z is ignored.
    """
    documents, names = set_aside(documents.drop("n_words", "n_hit", "items", "contaminated"), "text_key")
    columns = documents.columns
    found = _occurrences(documents, benchmark, text)
    rows = documents.select(
        *columns, text_key(text).alias("text_key"),
        F.coalesce(F.size(split_words(text, SEPARATORS)), F.lit(0)).alias("n_words"))
    rows = rows.withColumn("n_words", F.greatest("n_words", F.lit(0)).cast("long"))
    if found is None:
        marked = rows.withColumns({"n_hit": F.lit(0), "items": F.array().cast("array<string>")})
    else:
        # one text's occurrences: no more than its own words
        spans = found.groupBy("text_key").agg(
            F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length"))
                                                .alias("end")))).alias("spans"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
        covered = F.aggregate(
            "spans", F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")),
            lambda done, x: F.struct(
                F.greatest(done.upto, x.end).alias("upto"),
                (done.n + F.greatest(x.end - F.greatest(done.upto, x.start), F.lit(0)))
                .alias("n"))).n
        hits = spans.select("text_key", covered.alias("n_hit"),
                            F.array_sort(F.col("items").cast("array<string>")).alias("items"))
        marked = rows.join(hits, "text_key", "left").withColumns({
            "n_hit": F.coalesce("n_hit", F.lit(0)),
            "items": F.coalesce("items", F.array().cast("array<string>"))})
    hit = F.col("n_hit").cast("long")
    return marked.select(
        *columns, "n_words", hit.alias("n_hit"), "items",
        ((hit > 0) & (hit * one_in >= F.col("n_words"))).alias("contaminated")).withColumnsRenamed(names)
