"""One job per operator, each taking (spark, base_dir) and returning a DataFrame.

``base_dir`` holds ``documents``, ``benchmark``, ``labels`` and ``embeddings``
as ``<name>.parquet``. The jobs run their operator over the whole table and
condense its output to one row per document or query.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.byte_bpe import BpeColumns
from cohortlens.llm.decontamination import mark_contamination
from cohortlens.llm.edited_counts import edited_counts
from cohortlens.llm.line_dedup import remove_boilerplate
from cohortlens.llm.near_duplicates import near_duplicates
from cohortlens.llm.neighbours import nearest, usable_vectors
from cohortlens.llm.quality import ByteCnn, labelled_sample, quality_model, quality_score
from cohortlens.llm.ranked_search import best_documents
from cohortlens.llm.sharding import interleave
from cohortlens.llm.similarity_join import similar_documents
from cohortlens.llm.substring_dedup import remove_repeats
from cohortlens.llm.toxicity import ToxicityModel, letter_model, toxicity_score
from cohortlens.llm.toxicity import fit as fit_toxicity
from cohortlens.llm.whitening import fit_whitening, whiten, whole_vectors


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def vocabulary_path() -> Path:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept out of training, to measure models on it."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def training_rows(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Texts and labels of the labelled documents that models may learn from."""
    known = labels.filter(~held_out()).select("doc_id", F.col(label).alias("label"))
    return documents.select("doc_id", "text").join(known, "doc_id").select("text", "label")


def trained_quality(spark: SparkSession, base_dir: str) -> ByteCnn:
    return quality_model(training_rows(_table(spark, base_dir, "documents"),
                                       _table(spark, base_dir, "labels"), "quality"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability of being good; 1 is predicted from 0.7."""
    score = quality_score(trained_quality(spark, base_dir))
    return _scored(_table(spark, base_dir, "documents"), score, 0.7)


def trained_toxicity(spark: SparkSession, base_dir: str, sample_rows: int = 8000,
                     sample_bytes: int = 40 << 20) -> ToxicityModel:
    """A letter model of all documents, and word weights from a bounded labelled sample."""
    documents = _table(spark, base_dir, "documents")
    texts, labels = labelled_sample(
        training_rows(documents, _table(spark, base_dir, "labels"), "toxic"),
        sample_rows, sample_bytes)
    return fit_toxicity(letter_model(documents), [t.decode("utf-8") for t in texts], labels)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability of being toxic; 1 is predicted from 0.3."""
    score = toxicity_score(trained_toxicity(spark, base_dir))
    return _scored(_table(spark, base_dir, "documents"), score, 0.3)


def _scored(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    return (documents.select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count, and digests of the token ids and of the text decoded from them."""
    bpe = BpeColumns(spark, vocabulary_path())
    encoded = (_table(spark, base_dir, "documents")
               .select("doc_id", bpe.encode("text").alias("ids")))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"))


def interleaved_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in 24 shards that each match the mixture of sources."""
    documents = _table(spark, base_dir, "documents").select(
        "doc_id", "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return interleave(documents, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def boilerplate_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that stand on ten or more sources."""
    documents = _table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(documents, min_sites=10)


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's benchmark words and items, and whether they contaminate it."""
    marked = mark_contamination(_table(spark, base_dir, "documents").select("doc_id", "text"),
                                _table(spark, base_dir, "benchmark"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = usable_vectors(_table(spark, base_dir, "embeddings"))
    return nearest(vectors, vectors.filter("id % 20 = 0"), k=20)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's words that remain when passages of earlier documents are removed."""
    documents = _table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeats(documents, length=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similarity_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's class of near copies and its number of links to other texts."""
    return similar_documents(_table(spark, base_dir, "documents"))


def redacted_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token count before and after private data is replaced."""
    documents = _table(spark, base_dir, "documents").select("doc_id", "text")
    return edited_counts(documents, vocabulary_path()).drop("text")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable embedding on the 16 strongest components, whitened, one row for each.

    A deviation that a long cannot hold (from some 10^8 distinct vectors on) is NULL.
    """
    vectors = whole_vectors(_table(spark, base_dir, "embeddings"))
    model = fit_whitening(vectors)
    explained = F.array(*map(F.lit, model.explained)) if model.explained else F.array().cast("array<double>")
    return (whiten(vectors, model).select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"),
                    F.lit(model.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
                    "whitened", F.get(explained, "place").alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return best_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), k=20)


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of near copies by two-word shingles, of which one is kept."""
    return near_duplicates(_table(spark, base_dir, "documents"), percent=80, width=2)
