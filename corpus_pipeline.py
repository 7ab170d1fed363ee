"""From raw documents to encoded training text, in five stages.

Each stage takes the documents that the one before it kept. Their table is
written between stages, so a stage never recomputes an earlier one. Further
columns of the documents pass through unchanged, whatever their names; only the
last stage replaces those that it adds itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import jobs
from cohortlens.llm.byte_bpe import BpeColumns
from cohortlens.llm.decontamination import mark_contamination
from cohortlens.llm.line_dedup import remove_boilerplate
from cohortlens.llm.quality import quality_score
from cohortlens.llm.similarity_join import without_near_copies
from cohortlens.llm.tables import stored


def _whole_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` beside the whole ``row``, so that what an operator adds replaces nothing in it."""
    return docs.select(F.struct(*docs.columns).alias("row"), *columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    score = quality_score(jobs.trained_quality(spark, sf_dir))
    return _whole_rows(docs, "text").withColumn("score", score).filter("score >= 0.7").select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that stand on ten or more sources."""
    cleaned = remove_boilerplate(_whole_rows(docs, "source", "text"), min_sites=10)
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.select(F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
                          .alias("row")).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies, the one with the smallest id.

    Different texts under one id are different documents. Those without an id all stay.
    """
    return without_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return mark_contamination(_whole_rows(docs, "text"), benchmark).filter("not contaminated").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids, their number, and whether they decode to the text."""
    bpe = BpeColumns(spark, jobs.vocabulary_path())
    return (docs.withColumn("ids", bpe.encode("text")).withColumn("n_tokens", F.size("ids"))
            .withColumn("decodes", bpe.decode("ids") == F.coalesce("text", F.lit(""))))


STAGES = [
    ("quality", keep_good),
    ("line dedup", drop_boilerplate),
    ("near copies", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
