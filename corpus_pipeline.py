"""From raw documents to packed training sequences.

Each stage reads what the stage before it kept. Run it with ``run(spark, folder)``,
where the folder holds the Parquet tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm import contamination, language, near_duplicates, packing, toxicity
from cartwheel.llm.workers import prepare_workers
from cartwheel.session import fresh_dir


def keep_civil(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents."""
    prepare_workers(spark)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity_model(docs, labels))


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    prepare_workers(spark)
    return language.drop_unidentified(docs, language.fit_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    prepare_workers(spark)
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of a benchmark."""
    prepare_workers(spark)
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokens of what is left into training sequences."""
    prepare_workers(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", keep_civil),
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of all documents that pass every stage."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
